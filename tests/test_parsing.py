"""Field parsing and line handling on small hand-made review lines."""

from pyspark.sql import functions as F

from treeframe.functions import parsing as P
from treeframe.operators import features as FT
from treeframe.operators import lines as L


def make_line(rating="5", helpful="0", total="0", vine="N", verified="Y", body="x", date="2024-01-02", n_fields=15):
    """A made-up review line with the given raw fields."""
    fields = ["US", "c1", "R1", "P1", "PP1", "title", "Books", rating, helpful, total, vine, verified, "head", body, date]
    return "\t".join(fields[:n_fields])


def lines_df(spark, lines):
    return spark.createDataFrame(
        [("f.tsv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string"
    )


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_star_bucket_cases(spark):
    assert one_column(spark, ["1", "+1", "01"], P.star_bucket) == [1, 1, 1]
    assert one_column(spark, ["2", "3", "4", "0", "6", "-1"], P.star_bucket) == [2] * 6
    assert one_column(spark, ["5", "", "n/a", "1.0", " 1", "2147483648", "5.0", "five", None], P.star_bucket) == [5] * 9


def test_int_parsing_is_strict(spark):
    vals = ["+1", "01", " 1", "1.0", "", "1,024", "٣", "2147483648", "-2147483648", "12\n"]
    assert one_column(spark, vals, P.parse_int) == [1, 1, None, None, None, None, None, None, -2147483648, None]
    assert one_column(spark, ["x", "7"], lambda c: P.int_or_default(c, 5)) == [5, 7]


def test_helpful_label_cases(spark):
    df = spark.createDataFrame(
        [("2", "3"), ("7", "5"), ("-3", "-4"), ("1", "2"), ("0", "0"), ("3", "0"), ("x", "4"), ("3", "x"), ("", "4"), ("1,024", "2000")],
        "h string, t string",
    )
    got = [r[0] for r in df.select(P.helpful_label("h", "t")).collect()]
    assert got == [True, True, True, False, False, False, False, False, False, False]


def test_flags(spark):
    got = one_column(spark, ["y", "Y", "N", "yes", "Y ", "", "true", None], P.flag_to_boolean)
    assert got == [True, True, False, False, False, False, False, False]


def test_length_bucket_counts_utf16_units(spark):
    bodies = ["", "x" * 99, "x" * 100, "x" * 299, "x" * 300, "\U0001F600" * 50, "é" * 100]
    got = one_column(spark, bodies, P.text_bucket)
    assert got == [1, 1, 2, 2, 3, 2, 2]
    assert one_column(spark, ["\U0001F600" * 50], P.utf16_length) == [100]


def test_iso_date(spark):
    got = one_column(spark, ["2024-02-29", "2023-02-30", "2023/02/03", "", "2023-1-01"], P.iso_date)
    assert [str(d) if d else None for d in got] == ["2024-02-29", None, None, None, None]


def test_drop_header_removes_every_exact_copy(spark):
    lines = [L.REVIEW_HEADER, make_line(), L.REVIEW_HEADER, L.REVIEW_HEADER.upper(), L.REVIEW_HEADER + " ", ""]
    kept = [r["line"] for r in L.drop_header(lines_df(spark, lines)).orderBy("line_no").collect()]
    assert kept == [make_line(), L.REVIEW_HEADER.upper(), L.REVIEW_HEADER + " ", ""]


def test_tsv_project_keeps_quotes_and_empty_body(spark):
    quoted = make_line(body="after").replace("head", '"unclosed headline')
    empty_body = make_line(body="", n_fields=14)
    rows = L.tsv_project(lines_df(spark, [quoted, empty_body])).orderBy("line_no").collect()
    assert rows[0]["review_body"] == "after"
    assert rows[1]["review_body"] == ""


def test_short_lines_are_quarantined_not_records(spark):
    short = make_line(n_fields=13)
    lines = [short, "", "   ", make_line(), L.REVIEW_HEADER]
    df = lines_df(spark, lines)
    q = {r["line_no"]: (r["n_fields"], r["reason"]) for r in L.quarantine(df).collect()}
    assert q == {1: (13, "short"), 2: (1, "blank"), 3: (1, "short")}
    assert [r["line_no"] for r in L.records(df).collect()] == [4]


def test_stray_tab_cuts_the_body(spark):
    line = make_line(body="first\tsecond")
    row = FT.length_fields(lines_df(spark, [line])).first()
    assert row["body_length"] == len("first")


def test_review_features_columns_and_values(spark):
    lines = [make_line(rating="1", helpful="3", total="4", vine="y", verified="N", body="x" * 150)]
    row = FT.review_features(lines_df(spark, lines)).first()
    assert row.asDict() == {
        "file_name": "f.tsv",
        "line_no": 1,
        "review_id": "R1",
        "verified": False,
        "vine": True,
        "body_bucket": 2,
        "star_bucket": 1,
        "helpful": True,
    }


def test_parse_outcome_profile_counts(spark):
    lines = [
        L.REVIEW_HEADER,
        make_line(rating="n/a", helpful="1", total="2", body="x" * 100),
        make_line(rating="3", helpful="", total="4", vine="yes", body="x" * 300),
        make_line(rating="1", helpful="0", total="0"),
        make_line(n_fields=10),
    ]
    row = FT.parse_outcome_profile(lines_df(spark, lines)).first().asDict()
    assert row == {
        "n_records": 3,
        "n_rating_unparsable": 1,
        "n_rating_other": 1,
        "n_votes_unparsable": 1,
        "n_total_zero": 1,
        "n_ratio_half": 1,
        "n_body_100": 1,
        "n_body_300": 1,
        "n_flag_other": 1,
        "n_malformed": 1,
        "n_header": 1,
    }
