"""The review preset: its tables, domains, training rows and tree wrappers.

Jobs over the review tables share these steps. The expensive one is the
single scan that turns raw lines into feature rows; ``split_counts`` collapses
it at once to one row per (side, features, label), at most 144 rows, from
which trees are fitted and scored without reading the lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeframe.operators import domains as D
from treeframe.operators import features as FT
from treeframe.operators import subsets, tree
from treeframe.operators.stats import compress
from treeframe.session import materialize, read_table

FEATURES = list(FT.REVIEW_FEATURES)
LABEL = FT.REVIEW_LABEL
WIDE_FEATURES = FEATURES + ["marketplace", "product_category"]

# Declared domains of the review preset, in order, as used when no domain
# table is at hand: verified and vine (true, false), body_bucket (1, 2, 3),
# star_bucket (1, 2, 5); label helpful (true, false).
REVIEW_DOMAIN_VALUES = {
    "verified": ["true", "false"],
    "vine": ["true", "false"],
    "body_bucket": ["1", "2", "3"],
    "star_bucket": ["1", "2", "5"],
}
REVIEW_LABEL_TEXTS = ["true", "false"]

REVIEW_NODE_COLUMNS = (
    "node_id",
    "parent_id",
    "depth",
    "branch_value",
    "path",
    "kind",
    "split_attribute",
    "gain",
    "n_rows",
    "n_helpful",
    "prediction",
)


def review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_lines")


def arrival_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The UTC month (YYYY-MM) in which each listed file arrived: file_name, arrival_month."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    month = F.date_format(F.to_utc_timestamp(F.col("modified_at"), tz), "yyyy-MM")
    return read_table(spark, tables_dir, "review_files").select("file_name", month.alias("arrival_month"))


def preset_domain_table(spark: SparkSession) -> DataFrame:
    """The review preset's feature domains as a small table built from the constants above."""
    rows = [(a, v, i + 1) for a, vals in REVIEW_DOMAIN_VALUES.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, D.DOMAIN_SCHEMA)


def feature_domains(spark: SparkSession, tables_dir: str, preset: str = "review") -> DataFrame:
    return D.declared_domains(read_table(spark, tables_dir, "attribute_domains"), preset, "feature")


def label_values(spark: SparkSession, tables_dir: str, preset: str = "review") -> list:
    labels = D.declared_domains(read_table(spark, tables_dir, "attribute_domains"), preset, "label")
    vals = D.label_values_from(labels, LABEL)
    return vals or list(REVIEW_LABEL_TEXTS)


def with_side(feats: DataFrame) -> DataFrame:
    return feats.withColumn("is_train", subsets.is_train("review_id"))


def split_counts(feats: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (is_train, extra..., features, label) with count ``n``; materialized."""
    return materialize(compress(with_side(feats), ["is_train", *extra, *FEATURES, LABEL]))


def review_nodes(nodes: DataFrame, labels: list, keys: tuple[str, ...] = ()) -> DataFrame:
    """A fitted node table in the review layout, with n_helpful for the true label."""
    texts = [D.text_of(v) for v in labels]
    pos = texts.index("true") + 1 if "true" in texts else None
    n_helpful = F.element_at("label_counts", pos) if pos else F.lit(0).cast("long")
    return nodes.select(
        *keys,
        *[c for c in REVIEW_NODE_COLUMNS if c not in ("n_helpful", "prediction")],
        n_helpful.alias("n_helpful"),
        "prediction",
    )


def fit_reviews(
    rows: DataFrame,
    domains: DataFrame,
    labels: list,
    leaf_threshold: int | str = tree.DEFAULT_LEAF_THRESHOLD,
    features=None,
    weight: str | None = None,
    tree_keys: tuple[str, ...] = (),
    excluded: str | None = None,
) -> DataFrame:
    nodes = tree.fit(
        rows,
        features or FEATURES,
        LABEL,
        domains,
        labels,
        leaf_threshold=leaf_threshold,
        tree_keys=tree_keys,
        weight=weight,
        excluded=excluded,
    )
    return review_nodes(nodes, labels, tree_keys)


def save_model(nodes: DataFrame, path: str) -> DataFrame:
    """Write a node table as a reusable model and return it as read back."""
    nodes.write.parquet(path)
    return nodes.sparkSession.read.parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def score_counts(counts: DataFrame, nodes: DataFrame, features=None, tree_keys: tuple[str, ...] = ()) -> DataFrame:
    """Route collapsed rows (with count ``n``) through the tree; adds node_id, prediction, is_correct."""
    return tree.predict(counts, nodes, features or FEATURES, label=LABEL, tree_keys=tree_keys)


def accuracy_of(scored: DataFrame, by: tuple[str, ...] = (), weight: str | None = "n") -> DataFrame:
    """n_test, n_correct and accuracy_pct (NULL when there are no rows) per group."""
    w = F.col(weight) if weight else F.lit(1)
    aggs = [
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("n_test"),
        F.coalesce(F.sum(F.when(F.col("is_correct"), w).otherwise(0)), F.lit(0)).cast("long").alias("n_correct"),
    ]
    out = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    return out.withColumn(
        "accuracy_pct", F.try_divide(100.0 * F.col("n_correct").cast("double"), F.col("n_test").cast("double"))
    )


def node_kind_counts(nodes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    aggs = [
        F.count_if(F.col("kind") == "split").alias("n_splits"),
        F.count_if(F.col("kind") == "leaf").alias("n_leaves"),
        F.count_if(F.col("kind") == "empty").alias("n_empty"),
        F.count(F.lit(1)).alias("n_nodes"),
    ]
    return nodes.groupBy(*by).agg(*aggs) if by else nodes.agg(*aggs)


def one_row(*parts: DataFrame) -> DataFrame:
    """Side by side columns of several one-row results (joined on a constant key)."""
    out = parts[0].withColumn("_one", F.lit(0))
    for p in parts[1:]:
        out = out.join(p.withColumn("_one", F.lit(0)), "_one")
    return out.drop("_one")
