"""Label statistics jobs over the review and document tables: ``f(spark, tables_dir)``.

Each job reads the records once and collapses them to counts in one
aggregation (partial counts per task, one small exchange); the entropy
arithmetic runs on the collapsed table. Group-wise jobs (by marketplace,
category, review year) add the group to the same aggregation, so all groups
cost one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeframe.functions import parsing as P
from treeframe.operators import features as FT
from treeframe.operators import lines as L
from treeframe.operators import stats
from treeframe.plans import review_model as RM
from treeframe.session import materialize, read_table

LABELS = RM.REVIEW_LABEL_TEXTS


def _features(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return FT.review_features(RM.review_lines(spark, tables_dir), keep=keep)


def _counts(spark: SparkSession, tables_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Records collapsed to (by..., features, label) counts ``n``."""
    return stats.compress(_features(spark, tables_dir, keep=by), [*by, *RM.FEATURES, RM.LABEL])


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per helpful value (both values), with share of all records."""
    return stats.class_distribution(_counts(spark, tables_dir), RM.LABEL, [True, False], weight="n")


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per declared feature value, zeros included."""
    return stats.value_counts(_counts(spark, tables_dir), RM.FEATURES, RM.feature_domains(spark, tables_dir), weight="n")


def contingency_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per declared feature value and label, with the label's share within the value."""
    return stats.contingency_counts(
        _counts(spark, tables_dir), RM.FEATURES, RM.LABEL, [True, False], RM.feature_domains(spark, tables_dir), weight="n"
    )


def entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entropy in bits of the helpful label over all records."""
    e = stats.label_entropy(_counts(spark, tables_dir), RM.LABEL, weight="n", positive=True)
    return e.select("n_rows", F.col("n_positive").alias("n_helpful"), "entropy")


def _gains(spark: SparkSession, tables_dir: str, by: tuple[str, ...] = (), counts: DataFrame | None = None) -> DataFrame:
    counts = counts if counts is not None else _counts(spark, tables_dir, by)
    return stats.information_gain(
        counts, RM.FEATURES, RM.LABEL, RM.feature_domains(spark, tables_dir), by=by, weight="n"
    )


def conditional_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected label entropy after splitting on each feature."""
    return _gains(spark, tables_dir).select("attribute", "conditional_entropy")


def information_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gain and rank of each feature over all records."""
    return _gains(spark, tables_dir).select("attribute", "gain", "rank")


def majority_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent helpful value, ties to true."""
    return stats.majority_class(_counts(spark, tables_dir), RM.LABEL, [True, False], weight="n")


def best_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature with the highest gain over all records."""
    return _gains(spark, tables_dir).where(F.col("rank") == 1).select("attribute", "gain")


# Share of records kept by the sampled estimate, and its seed.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 7


def sampled_information_gain(
    spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Feature gains estimated from a repeatable hash sample of the records.

    A record is kept when a 64-bit hash of (seed, file, line) falls in the
    lowest ``fraction`` of the hash range, so the sample is the same for any
    partitioning and the filter runs inside the scan's stage.
    """
    feats = _features(spark, tables_dir)
    h = F.xxhash64(F.lit(seed), "file_name", "line_no")
    bound = int(fraction * 2**64) - 2**63
    sample = feats.where(h < F.lit(bound))
    counts = stats.compress(sample, [*RM.FEATURES, RM.LABEL])
    g = _gains(spark, tables_dir, counts=counts)
    return g.select(
        "attribute",
        F.lit(float(fraction)).alias("sample_fraction"),
        F.col("n_rows").alias("n_sampled"),
        "gain",
        "rank",
    )


def _group_gains(spark: SparkSession, tables_dir: str, group: str, group_col) -> DataFrame:
    recs = L.records(RM.review_lines(spark, tables_dir))
    raw = recs.select(
        *L.LINE_KEY,
        L.field("review_id").alias("review_id"),
        group_col.alias(group),
        *[L.field(f).alias(f) for f in L.CLASSIFIER_FIELDS],
    )
    feats = FT.features_from_fields(raw, keep=(group,))
    counts = stats.compress(feats, [group, *RM.FEATURES, RM.LABEL])
    g = _gains(spark, tables_dir, by=(group,), counts=counts)
    return g.select(group, "attribute", "n_rows", "gain", "rank")


def gain_by_marketplace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature gains within each marketplace (field 0, verbatim)."""
    return _group_gains(spark, tables_dir, "marketplace", L.field("marketplace"))


def gain_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature gains within each product category (field 6, verbatim)."""
    return _group_gains(spark, tables_dir, "product_category", L.field("product_category"))


def gain_by_review_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature gains per review year (NULL for a missing or invalid date)."""
    year = F.year(P.iso_date(L.field("review_date"))).cast("int")
    return _group_gains(spark, tables_dir, "review_year", year)


def label_rate_by_arrival_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Helpful share and label entropy of records by the UTC month their file arrived.

    Records are first counted per file, so only one row per file meets the
    file listing in the join.
    """
    feats = _features(spark, tables_dir)
    per_file = feats.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("helpful")).alias("n_helpful")
    )
    joined = per_file.join(RM.arrival_months(spark, tables_dir), "file_name")
    out = joined.groupBy("arrival_month").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_records").cast("long").alias("n_records"),
        F.sum("n_helpful").cast("long").alias("n_helpful"),
    )
    p = F.col("n_helpful") / F.col("n_records")
    q = 1 - p
    h = F.when(p > 0, -p * F.log2(p)).otherwise(0.0) + F.when(q > 0, -q * F.log2(q)).otherwise(0.0)
    return out.select(
        "arrival_month", "n_files", "n_records", "n_helpful", p.alias("helpful_share"), h.alias("entropy")
    )


# Document quality: features in tie order and the label.
DOCUMENT_FEATURES = ["lang", "source", "text_bucket"]
DOCUMENT_LABEL = "quality"


def labelled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a non-NULL quality label: lang, source, text_bucket, quality.

    Only the length bucket of the text is kept before the join, so the join
    moves small rows; Spark picks a broadcast or shuffle join by the measured
    size of the label table.
    """
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", P.text_bucket("text").alias("text_bucket")
    )
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").where(
        F.col("quality").isNotNull()
    )
    return docs.join(labels, "doc_id").select(*DOCUMENT_FEATURES, DOCUMENT_LABEL)


def document_quality_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gain and rank of lang, source and text bucket about document quality."""
    rows = labelled_documents(spark, tables_dir)
    counts = stats.compress(rows, [*DOCUMENT_FEATURES, DOCUMENT_LABEL])
    g = stats.information_gain(counts, DOCUMENT_FEATURES, DOCUMENT_LABEL, None, weight="n")
    return g.select("attribute", "n_rows", "gain", "rank")


# Customers reported by the reviewer skew profile.
TOP_REVIEWERS = 20


def reviewer_skew_profile(spark: SparkSession, tables_dir: str, top: int = TOP_REVIEWERS) -> DataFrame:
    """The customers who write the most reviews: records, helpful share and their
    share of all records, to judge how much a few reviewers weigh in training.

    One aggregation by customer (field 1; partial counts per task, so a customer
    with a large share of all records costs no more than others), then a
    distributed top-k ordered by records, ties by customer id. Columns: rank,
    customer_id, n_records, n_helpful, helpful_share, record_share.
    """
    recs = L.records(RM.review_lines(spark, tables_dir))
    raw = recs.select(
        L.field("customer_id").alias("customer_id"),
        L.field("helpful_votes").alias("helpful_votes"),
        L.field("total_votes").alias("total_votes"),
    )
    labelled = raw.select("customer_id", P.helpful_label("helpful_votes", "total_votes").alias("helpful"))
    per_customer = labelled.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if("helpful").alias("n_helpful")
    )
    per_customer = materialize(per_customer)
    total = per_customer.agg(F.sum("n_records")).first()[0]
    ranked = per_customer.orderBy(F.col("n_records").desc(), F.col("customer_id").asc()).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("n_records").desc(), F.col("customer_id").asc())).cast("int").alias("rank"),
        "customer_id",
        "n_records",
        "n_helpful",
        (F.col("n_helpful") / F.col("n_records")).alias("helpful_share"),
        (F.col("n_records") / F.lit(total)).alias("record_share"),
    )
