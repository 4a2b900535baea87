"""From raw review lines to records: header removal, tab split and quarantine.

A review file is unquoted tab-separated text. Every line that is exactly the
header is dropped, wherever it appears; every other line is split on each tab
with empty fields kept (trailing ones too). A line with at least
``MIN_FIELDS`` fields is a record; a shorter one is malformed and goes to the
quarantine instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 15 field names of a review file, in file order (0-based positions).
REVIEW_FIELDS = (
    "marketplace",
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
)
REVIEW_HEADER = "\t".join(REVIEW_FIELDS)
FIELD_POSITION = {name: i for i, name in enumerate(REVIEW_FIELDS)}

# The highest position a record must have is the body (13), so 14 fields.
MIN_FIELDS = 14

LINE_KEY = ("file_name", "line_no")


def drop_header(lines: DataFrame, header: str = REVIEW_HEADER) -> DataFrame:
    """Every line that is not exactly ``header`` (case and spaces matter)."""
    return lines.where(F.col("line") != F.lit(header))


def first_line_header(lines: DataFrame) -> str | None:
    """The first line of the first file in name order, for files with an unknown header."""
    first = lines.agg(F.min(F.struct("file_name", "line_no", "line")).alias("first")).first()["first"]
    return first and first["line"]


def split_fields(line: Column | str = "line") -> Column:
    """All tab-separated fields of a line, empty ones kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, "\t", -1)


def classify_lines(lines: DataFrame, header: str = REVIEW_HEADER) -> DataFrame:
    """Adds ``fields``, ``n_fields`` and ``line_kind`` ('header', 'malformed' or 'record')."""
    fields = split_fields("line")
    return (
        lines.withColumn("fields", fields)
        .withColumn("n_fields", F.size("fields").cast("int"))
        .withColumn(
            "line_kind",
            F.when(F.col("line") == F.lit(header), F.lit("header"))
            .when(F.col("n_fields") < MIN_FIELDS, F.lit("malformed"))
            .otherwise(F.lit("record")),
        )
    )


def records(lines: DataFrame, header: str = REVIEW_HEADER) -> DataFrame:
    """Non-header lines with at least ``MIN_FIELDS`` fields, with their ``fields`` array."""
    fields = split_fields("line")
    return (
        drop_header(lines, header)
        .withColumn("fields", fields)
        .where(F.size("fields") >= MIN_FIELDS)
    )


def quarantine(lines: DataFrame, header: str = REVIEW_HEADER) -> DataFrame:
    """Non-header lines too short to be records, with their field count and a reason.

    ``reason`` is 'blank' for the empty line and 'short' otherwise.
    """
    n_fields = F.size(split_fields("line")).cast("int")
    return (
        drop_header(lines, header)
        .withColumn("n_fields", n_fields)
        .where(F.col("n_fields") < MIN_FIELDS)
        .select(
            *LINE_KEY,
            "line",
            "n_fields",
            F.when(F.col("line") == "", F.lit("blank")).otherwise(F.lit("short")).alias("reason"),
        )
    )


def field(name: str) -> Column:
    """Field ``name`` of a record's ``fields`` array, NULL when the line is shorter."""
    return F.get(F.col("fields"), FIELD_POSITION[name])


# The raw fields the classifier reads, by their output names.
CLASSIFIER_FIELDS = (
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_body",
)


def tsv_project(lines: DataFrame, header: str = REVIEW_HEADER) -> DataFrame:
    """The six raw classifier fields of every record, verbatim."""
    return records(lines, header).select(*LINE_KEY, *[field(f).alias(f) for f in CLASSIFIER_FIELDS])


def raw_review_fields(lines: DataFrame, header: str = REVIEW_HEADER, extra: tuple[str, ...] = ()) -> DataFrame:
    """Record key, review id, the classifier fields and any ``extra`` named fields."""
    names = ("review_id", *CLASSIFIER_FIELDS, *[e for e in extra if e not in CLASSIFIER_FIELDS])
    return records(lines, header).select(*LINE_KEY, *[field(f).alias(f) for f in names])
