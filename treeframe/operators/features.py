"""Typed review features from raw fields.

The review preset reduces a record to four categorical features and a boolean
label, all computed by native column expressions in one projection:

- ``verified``, ``vine``: the flag is exactly ``y`` or ``Y``;
- ``body_bucket``: the body's UTF-16 length binned at 100 and 300;
- ``star_bucket``: 1, 5 (also for an unparsable rating) or 2;
- ``helpful``: more than half of a non-zero vote total found it helpful.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeframe.functions import parsing as P
from treeframe.operators import lines as L

# Features of the review preset in tie-break order, and the label.
REVIEW_FEATURES = ("verified", "vine", "body_bucket", "star_bucket")
REVIEW_LABEL = "helpful"
# Declared value order of the label (ties go to the first).
REVIEW_LABEL_VALUES = (True, False)


def feature_expressions() -> dict:
    """The feature and label expressions, by name, over columns named as the raw fields."""
    return {
        "verified": P.flag_to_boolean("verified_purchase"),
        "vine": P.flag_to_boolean("vine"),
        "body_bucket": P.text_bucket("review_body"),
        "star_bucket": P.star_bucket("star_rating"),
        "helpful": P.helpful_label("helpful_votes", "total_votes"),
    }


def feature_columns():
    """The feature and label columns over columns named as the raw fields."""
    return [e.alias(n) for n, e in feature_expressions().items()]


def features_from_fields(fields: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature rows from a table of raw fields; ``keep`` columns are passed through."""
    return fields.select(*keep, *feature_columns())


def review_features(lines: DataFrame, keep: tuple[str, ...] = (), header: str = L.REVIEW_HEADER) -> DataFrame:
    """One feature row per record: file_name, line_no, review_id, any ``keep``
    fields (raw, by name), then the four features and the label."""
    extra = tuple(k for k in keep if k in L.FIELD_POSITION)
    recs = L.records(lines, header)
    cols = [*L.LINE_KEY, L.field("review_id").alias("review_id")]
    cols += [L.field(k).alias(k) for k in extra if k != "review_id"]
    cols += [L.field(f).alias(f) for f in L.CLASSIFIER_FIELDS if f not in extra]
    raw = recs.select(*cols)
    passthrough = (*L.LINE_KEY, "review_id", *[k for k in extra if k != "review_id"])
    return features_from_fields(raw, keep=passthrough)


def review_features_with_dates(lines: DataFrame, header: str = L.REVIEW_HEADER) -> DataFrame:
    """Feature rows plus marketplace (field 0) and review_date (field 14 as a date)."""
    feats = review_features(lines, keep=("marketplace", "review_date"), header=header)
    return feats.withColumn("review_date", P.iso_date("review_date")).select(
        *L.LINE_KEY,
        "review_id",
        "marketplace",
        "review_date",
        *REVIEW_FEATURES,
        REVIEW_LABEL,
    )


def int_fields(lines: DataFrame, header: str = L.REVIEW_HEADER) -> DataFrame:
    """Rating and vote fields parsed as integers with their defaults (5, 0, 0)."""
    return L.records(lines, header).select(
        *L.LINE_KEY,
        P.int_or_default(L.field("star_rating"), P.DEFAULT_RATING).alias("star_value"),
        P.int_or_default(L.field("helpful_votes"), 0).alias("helpful_votes_value"),
        P.int_or_default(L.field("total_votes"), 0).alias("total_votes_value"),
    )


def flag_fields(lines: DataFrame, header: str = L.REVIEW_HEADER) -> DataFrame:
    """Vine and verified-purchase flags as booleans."""
    return L.records(lines, header).select(
        *L.LINE_KEY,
        P.flag_to_boolean(L.field("vine")).alias("vine"),
        P.flag_to_boolean(L.field("verified_purchase")).alias("verified"),
    )


def star_fields(lines: DataFrame, header: str = L.REVIEW_HEADER) -> DataFrame:
    """The raw rating and its bucket."""
    return L.records(lines, header).select(
        *L.LINE_KEY,
        L.field("star_rating").alias("star_rating"),
        P.star_bucket(L.field("star_rating")).alias("star_bucket"),
    )


def helpful_fields(lines: DataFrame, header: str = L.REVIEW_HEADER) -> DataFrame:
    """The helpful label of every record."""
    return L.records(lines, header).select(
        *L.LINE_KEY, P.helpful_label(L.field("helpful_votes"), L.field("total_votes")).alias("helpful")
    )


def length_fields(lines: DataFrame, header: str = L.REVIEW_HEADER) -> DataFrame:
    """Body length in UTF-16 code units and its bucket."""
    n = P.utf16_length(L.field("review_body"))
    return L.records(lines, header).select(
        *L.LINE_KEY, n.alias("body_length"), P.length_bucket(n).alias("body_bucket")
    )


def parse_outcome_profile(lines: DataFrame, header: str = L.REVIEW_HEADER) -> DataFrame:
    """One row counting how often each parse fallback and boundary case fires.

    A single aggregation over the classified lines: partial counts are taken
    in every task and combined in one tiny exchange.
    """
    cl = L.classify_lines(lines, header)
    is_rec = F.col("line_kind") == "record"
    star = P.parse_int(L.field("star_rating"))
    h = P.parse_int(L.field("helpful_votes")).cast("long")
    t = P.parse_int(L.field("total_votes")).cast("long")
    both = h.isNotNull() & t.isNotNull()
    body = P.utf16_length(L.field("review_body"))
    flag_ok = L.field("vine").isin("Y", "N") & L.field("verified_purchase").isin("Y", "N")

    def n_if(cond):
        return F.count_if(F.coalesce(is_rec & cond, F.lit(False)))

    return cl.agg(
        F.count_if(is_rec).alias("n_records"),
        n_if(star.isNull()).alias("n_rating_unparsable"),
        n_if(star.isNotNull() & ~star.isin(1, 5)).alias("n_rating_other"),
        n_if(~both).alias("n_votes_unparsable"),
        n_if(both & (t == 0)).alias("n_total_zero"),
        n_if(both & (t != 0) & (2 * h == t)).alias("n_ratio_half"),
        n_if(body == 100).alias("n_body_100"),
        n_if(body == 300).alias("n_body_300"),
        n_if(~flag_ok).alias("n_flag_other"),
        F.count_if(F.col("line_kind") == "malformed").alias("n_malformed"),
        F.count_if(F.col("line_kind") == "header").alias("n_header"),
    )
