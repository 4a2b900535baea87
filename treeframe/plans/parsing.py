"""Jobs that parse the review landing table: each is ``f(spark, tables_dir)``.

``review_lines`` holds the lines of the delivered review files as they landed
(file_name, line_no, line). All jobs here are a single narrow pass over it
(split, parse, project), except where they aggregate, and then only one
map-side-combined aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeframe.operators import features as FT
from treeframe.operators import lines as L
from treeframe.operators import subsets
from treeframe.operators.domains import declared_domains, with_ordinals
from treeframe.operators.stats import compress
from treeframe.plans.review_model import FEATURES, LABEL, review_lines
from treeframe.session import read_table, scratch_path, write_table


def review_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed feature row of every record."""
    return FT.review_features(review_lines(spark, tables_dir))


def int_or_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating and vote fields parsed as integers, with defaults 5, 0 and 0."""
    return FT.int_fields(review_lines(spark, tables_dir))


def flag_to_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vine and verified-purchase flags as booleans."""
    return FT.flag_fields(review_lines(spark, tables_dir))


def star_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rating and its bucket 1, 2 or 5."""
    return FT.star_fields(review_lines(spark, tables_dir))


def helpful_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The helpful label of every record."""
    return FT.helpful_fields(review_lines(spark, tables_dir))


def length_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body length in UTF-16 code units and its bucket."""
    return FT.length_fields(review_lines(spark, tables_dir))


def branch_filter(spark: SparkSession, tables_dir: str, attribute: str = "body_bucket", value=3) -> DataFrame:
    """Feature rows on the branch ``attribute = value``, without that attribute."""
    return subsets.branch_filter(review_features(spark, tables_dir), attribute, value)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side of the keyed 70/30 split of every record."""
    recs = L.records(review_lines(spark, tables_dir))
    rid = L.field("review_id")
    return recs.select(*L.LINE_KEY, rid.alias("review_id"), subsets.is_train(rid).alias("is_train"))


def compressed_training_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows collapsed to counts per (features, label)."""
    feats = review_features(spark, tables_dir).where(subsets.is_train("review_id"))
    return compress(feats, [*FEATURES, LABEL], name="n_rows")


def drop_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line except exact copies of the header."""
    return L.drop_header(review_lines(spark, tables_dir)).select(*L.LINE_KEY, "line")


def drop_detected_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line except exact copies of the first line of the first file, taken as the header."""
    lines = review_lines(spark, tables_dir)
    header = L.first_line_header(lines)
    kept = lines if header is None else L.drop_header(lines, header)
    return kept.select(*L.LINE_KEY, "line")


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with ``is_train``, drawn at random with a chance of 0.7.

    The draws are written down, so the result is the same however often it is read.
    """
    records = L.records(review_lines(spark, tables_dir)).select(*L.LINE_KEY)
    return write_table(records.withColumn("is_train", F.rand() < subsets.DEFAULT_TRAIN_WEIGHT), "random-split")


def tsv_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six raw classifier fields of every record."""
    return L.tsv_project(review_lines(spark, tables_dir))


def malformed_line_quarantine(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Lines too short to parse, with field count and reason, written to their own table.

    The table goes to ``out_path``, or to a fresh location under the
    session's checkpoint folder; it is returned as read back.
    """
    q = L.quarantine(review_lines(spark, tables_dir))
    out_path = out_path or scratch_path(spark, "quarantine")
    q.write.parquet(out_path)
    return spark.read.parquet(out_path)


def parse_outcome_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counts of parse fallbacks and boundary cases."""
    return FT.parse_outcome_profile(review_lines(spark, tables_dir))


def _raw_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(attribute, value) of marketplace (field 0) and product_category (field 6) per record."""
    recs = L.records(review_lines(spark, tables_dir))
    entries = F.array(
        F.struct(F.lit("marketplace").alias("attribute"), L.field("marketplace").alias("value")),
        F.struct(F.lit("product_category").alias("attribute"), L.field("product_category").alias("value")),
    )
    return recs.select(F.inline(entries))


def domain_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw marketplace and category values, counted, in code point order."""
    counts = _raw_attributes(spark, tables_dir).groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return with_ordinals(counts, [F.col("value").asc()]).select("attribute", "value", "ordinal", "n_rows")


def out_of_domain_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw marketplace and category values the wide preset does not declare."""
    counts = _raw_attributes(spark, tables_dir).groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    declared = declared_domains(read_table(spark, tables_dir, "attribute_domains"), "review_wide").where(
        F.col("attribute").isin("marketplace", "product_category")
    )
    return counts.join(declared.select("attribute", "value"), ["attribute", "value"], "left_anti")


# Quantiles reported for body lengths.
BODY_LENGTH_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_body_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each quantile q, the least body length that a share q of the records doesn't exceed.

    Records are counted per length, so only the different lengths are ranked
    and the quantiles are exact. Without records there are no rows.
    """
    lengths = FT.length_fields(review_lines(spark, tables_dir)).where(F.col("body_length").isNotNull())
    counts = lengths.groupBy("body_length").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.select(
        F.col("body_length").cast("long").alias("body_length"),
        F.sum("n").over(Window.orderBy("body_length")).alias("up_to"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    found = ranked.agg(
        F.array(
            *[
                F.struct(
                    F.lit(float(q)).alias("q"),
                    F.min(F.when(F.col("up_to") >= q * F.col("total"), F.col("body_length"))).alias("body_length"),
                )
                for q in BODY_LENGTH_QUANTILES
            ]
        ).alias("found")
    )
    return found.select(F.inline("found")).where(F.col("body_length").isNotNull())


def review_features_with_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows plus marketplace and review_date."""
    return FT.review_features_with_dates(review_lines(spark, tables_dir))


def duplicate_review_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per side of the split: review ids that occur more than once (re-delivered
    files, doubled lines) and the extra rows they add to training or testing.

    One aggregation by review_id (map-side combined, so an id repeated many
    times costs no more than others), then a tiny one by side. Both sides are
    always present. Columns: side, n_records, n_ids, n_repeated_ids,
    n_extra_rows, extra_share.
    """
    recs = L.records(review_lines(spark, tables_dir)).select(L.field("review_id").alias("review_id"))
    per_id = recs.groupBy("review_id").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_id.withColumn(
        "side", F.when(subsets.is_train("review_id"), F.lit("train")).otherwise(F.lit("test"))
    )
    totals = per_id.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("side") == s, c)), F.lit(0)).cast("long").alias(f"{s}_{name}")
            for s in ("train", "test")
            for name, c in (
                ("n_records", F.col("n")),
                ("n_ids", F.lit(1)),
                ("n_repeated_ids", F.when(F.col("n") > 1, 1).otherwise(0)),
                ("n_extra_rows", F.col("n") - 1),
            )
        ]
    )
    rows = totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("side"),
                        F.col(f"{s}_n_records").alias("n_records"),
                        F.col(f"{s}_n_ids").alias("n_ids"),
                        F.col(f"{s}_n_repeated_ids").alias("n_repeated_ids"),
                        F.col(f"{s}_n_extra_rows").alias("n_extra_rows"),
                    )
                    for s in ("train", "test")
                ]
            )
        )
    )
    return rows.withColumn(
        "extra_share", F.try_divide(F.col("n_extra_rows").cast("double"), F.col("n_records").cast("double"))
    )
