"""Label statistics on empty tables, ties and groups."""

from pyspark.sql import functions as F

from treeframe.operators import stats
from treeframe.plans import review_model as RM

SCHEMA = "a boolean, b boolean, g string, y boolean"


def domains(spark):
    rows = [(f, v, i + 1) for f in ("a", "b") for i, v in enumerate(["true", "false"])]
    return spark.createDataFrame(rows, "attribute string, value string, ordinal int")


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert tuple(stats.label_entropy(df, "y", positive=True).first()) == (0, 0, None)
    assert tuple(stats.majority_class(df, "y", [True, False]).first()) == (None, 0)
    dist = sorted(tuple(r) for r in stats.class_distribution(df, "y", [True, False]).collect())
    assert dist == [(False, 0, 0, None), (True, 0, 0, None)]
    g = stats.information_gain(df, ["a", "b"], "y", domains(spark)).collect()
    assert sorted((r["attribute"], r["conditional_entropy"], r["gain"]) for r in g) == [("a", None, None), ("b", None, None)]
    acc = RM.accuracy_of(spark.createDataFrame([], "is_correct boolean, n bigint")).first()
    assert tuple(acc) == (0, 0, None)


def test_equal_gains_rank_by_feature_order(spark):
    rows = [(True, True, "x", True), (False, False, "x", False), (True, True, "x", False), (False, False, "x", True)]
    df = spark.createDataFrame(rows * 3, SCHEMA)
    g = {r["attribute"]: r["rank"] for r in stats.information_gain(df, ["b", "a"], "y", domains(spark)).collect()}
    assert g == {"b": 1, "a": 2}
    assert stats.best_split(df, ["a", "b"], "y", domains(spark)).first()["attribute"] == "a"


def test_majority_tie_goes_to_first_declared_value(spark):
    df = spark.createDataFrame([(True, True, "x", True), (True, True, "x", False)], SCHEMA)
    assert tuple(stats.majority_class(df, "y", [True, False]).first()) == (True, 1)
    assert tuple(stats.majority_class(df, "y", [False, True]).first()) == (False, 1)


def test_groups_are_independent_and_null_is_a_group(spark):
    rows = [(True, False, "x", True), (False, True, "x", False), (True, True, None, True), (True, False, None, True)]
    df = spark.createDataFrame(rows, SCHEMA)
    g = stats.information_gain(df, ["a", "b"], "y", domains(spark), by=["g"])
    got = {(r["g"], r["attribute"]): round(r["gain"], 9) for r in g.collect()}
    assert got[("x", "a")] == 1.0 and got[("x", "b")] == 1.0
    assert got[(None, "a")] == 0.0 and got[(None, "b")] == 0.0
    e = {r["g"]: r["entropy"] for r in stats.label_entropy(df, "y", by=["g"]).collect()}
    assert e == {"x": 1.0, None: 0.0}


def test_weighted_rows_equal_repeated_rows(spark):
    rows = [(True, False, "x", True, 3), (False, True, "x", False, 2), (True, True, "x", False, 1)]
    weighted = spark.createDataFrame(rows, SCHEMA + ", w bigint")
    repeated = weighted.select("*", F.explode(F.sequence(F.lit(1), F.col("w")))).drop("col", "w")
    a = sorted(tuple(r) for r in stats.information_gain(weighted, ["a", "b"], "y", domains(spark), weight="w").collect())
    b = sorted(tuple(r) for r in stats.information_gain(repeated, ["a", "b"], "y", domains(spark)).collect())
    assert [x[:2] + (round(x[2], 9), round(x[3], 9), round(x[4], 9), x[5]) for x in a] == [
        x[:2] + (round(x[2], 9), round(x[3], 9), round(x[4], 9), x[5]) for x in b
    ]
