"""The track record of reviewers and products, alone and as features of the tree. ``f(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeframe.functions import parsing as P
from treeframe.operators import current
from treeframe.operators import domains as D
from treeframe.operators import features as FT
from treeframe.operators.history import with_earlier_counts
from treeframe.plans import review_model as RM
from treeframe.plans.trees import SWEEP_THRESHOLDS, THRESHOLD, every_variant
from treeframe.session import read_table, scratch_path, write_table

GROUPS = ("customer", "product")


def review_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many reviews each review's customer and product had before its day, and how many of them were helpful.

    One row per review, by its newest delivery: review_id, customer_id, product_id, review_date,
    n_customer, n_customer_helpful, n_product, n_product_helpful. A review without a valid date has 0
    in all counts and is earlier than none.
    """
    return _reviews_with_record(spark, tables_dir).drop(RM.LABEL)


def _reviews_with_record(spark: SparkSession, tables_dir: str, features: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``review_track_record`` with the label and any ``features``."""
    kept = ("customer_id", "product_id", "review_date")
    columns = (*kept, *features, RM.LABEL)
    files = read_table(spark, tables_dir, "review_files").select("file_name", "modified_at")
    feats = FT.review_features(RM.review_lines(spark, tables_dir), keep=kept)
    newest = current.newest_records(feats.join(files, "file_name", "left"), columns)
    reviews = newest.select("review_id", *[f"newest.{c}" for c in columns]).withColumn("review_date", P.iso_date("review_date"))
    found = write_table(reviews, "current-reviews")  # read three times below
    for of in GROUPS:
        found = with_earlier_counts(found, f"{of}_id", "review_date", F.col(RM.LABEL), f"n_{of}")
        found = found.withColumnRenamed(f"n_{of}_flagged", f"n_{of}_helpful")
    return found


RECORD_FEATURES = tuple(f"{of}_record" for of in GROUPS)
RECORD_VALUES = ("none", "good", "poor")


def record_category(n: str, n_helpful: str) -> Column:
    """'none' without earlier reviews, 'good' if more than half of them are helpful, else 'poor'."""
    return F.when(F.col(n) == 0, "none").when(2 * F.col(n_helpful) > F.col(n), "good").otherwise("poor")


def track_record_job(spark: SparkSession, tables_dir: str, features_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """Whether the tree predicts held-out reviews better when it knows the reviewer's and the product's track record.

    One row per feature set ('review': the four review features, 'track_record': those and
    both records) and leaf threshold, with the tree's size and held-out accuracy. Only a
    review's newest delivery counts. The feature table goes to ``features_path``, and the tree with
    track records and the default threshold to ``model_path``; without them, to fresh
    locations under the session's checkpoint folder.
    """
    features = [*RM.FEATURES, *RECORD_FEATURES]
    reviews = _reviews_with_record(spark, tables_dir, tuple(RM.FEATURES))
    reviews = reviews.withColumns({f"{of}_record": record_category(f"n_{of}", f"n_{of}_helpful") for of in GROUPS})
    features_path = features_path or scratch_path(spark, "track-record-features")
    reviews.select("review_id", *features, RM.LABEL).write.parquet(features_path)
    counts = RM.split_counts(spark.read.parquet(features_path), RECORD_FEATURES)
    train, test = counts.where("is_train"), counts.where(~F.col("is_train"))

    records = [(f, v, i + 1) for f in RECORD_FEATURES for i, v in enumerate(RECORD_VALUES)]
    domains = RM.feature_domains(spark, tables_dir).unionByName(spark.createDataFrame(records, D.DOMAIN_SCHEMA))
    variants = [(name, threshold) for name in ("review", "track_record") for threshold in SWEEP_THRESHOLDS]
    unused = {"review": F.array(*map(F.lit, RECORD_FEATURES)), "track_record": F.array().cast("array<string>")}
    trees = F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature_set"), F.lit(t).cast("long").alias("leaf_threshold"), unused[name].alias("_excluded"))
        for name, t in variants
    ]))
    nodes = RM.fit_reviews(
        train.select("*", trees), domains, RM.label_values(spark, tables_dir), "leaf_threshold",
        features=features, weight="n", tree_keys=("feature_set", "leaf_threshold", "_excluded"), excluded="_excluded",
    ).drop("_excluded")
    chosen = (F.col("feature_set") == "track_record") & (F.col("leaf_threshold") == THRESHOLD)
    RM.save_model(nodes.where(chosen).drop("feature_set", "leaf_threshold"), model_path or scratch_path(spark, "track-record-model"))

    keys = ("feature_set", "leaf_threshold")
    scored = RM.score_counts(test.select("*", trees), nodes, features, keys)
    found = RM.node_kind_counts(nodes, keys).join(RM.accuracy_of(scored, keys), list(keys), "left")
    n_train = train.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return every_variant(found, "feature_set string, leaf_threshold long", variants, test).select(
        *keys, F.lit(n_train).cast("long").alias("n_train"), "n_test", "n_splits", "n_leaves", "n_empty", "n_correct", "accuracy_pct"
    )
