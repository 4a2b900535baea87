"""Review jobs over a table of raw review fields (no file layout).

The input has the columns review_id, star_rating, helpful_votes, total_votes,
vine, verified_purchase and review_body, as text. Features are parsed as for
review files, the keyed 70/30 split is applied to review_id, and the preset's
fixed domains are used. The fields are scanned once: everything else runs on
the collapsed (side, features, label) counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeframe.operators import features as FT
from treeframe.operators import stats
from treeframe.plans import review_model as RM


def _counts(fields: DataFrame) -> DataFrame:
    feats = FT.features_from_fields(fields, keep=("review_id",))
    return RM.split_counts(feats)


def root_gains(fields: DataFrame) -> DataFrame:
    """Gain and rank of each feature on the training side: attribute, n_train, entropy, gain, rank."""
    spark = fields.sparkSession
    counts = _counts(fields)
    train = counts.where("is_train")
    g = stats.information_gain(train, RM.FEATURES, RM.LABEL, RM.preset_domain_table(spark), weight="n")
    return g.select("attribute", F.col("n_rows").alias("n_train"), "entropy", "gain", "rank")


def review_tree(fields: DataFrame, leaf_threshold: int = 10_000) -> DataFrame:
    """The ID3 node table grown on the training side."""
    spark = fields.sparkSession
    counts = _counts(fields)
    return RM.fit_reviews(
        counts.where("is_train"), RM.preset_domain_table(spark), RM.REVIEW_LABEL_TEXTS, leaf_threshold, weight="n"
    )


def review_job(fields: DataFrame, leaf_threshold: int = 10_000) -> DataFrame:
    """Split, fit, score the test side and report: n_train, n_test, n_correct,
    accuracy_pct, n_splits, n_leaves."""
    spark = fields.sparkSession
    counts = _counts(fields)
    nodes = RM.fit_reviews(
        counts.where("is_train"), RM.preset_domain_table(spark), RM.REVIEW_LABEL_TEXTS, leaf_threshold, weight="n"
    )
    scored = RM.score_counts(counts.where(~F.col("is_train")), nodes)
    acc = RM.accuracy_of(scored)
    n_train = counts.where("is_train").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_train"))
    kinds = RM.node_kind_counts(nodes)
    return RM.one_row(n_train, acc, kinds).select(
        "n_train", "n_test", "n_correct", "accuracy_pct", "n_splits", "n_leaves"
    )
