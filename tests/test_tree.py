"""ID3 growth and scoring against known trees and a plain recursive implementation."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from treeframe.operators import domains, stats, tree

WEATHER = [
    ("sunny", "hot", "high", "false", "false"),
    ("sunny", "hot", "high", "true", "false"),
    ("overcast", "hot", "high", "false", "true"),
    ("rain", "mild", "high", "false", "true"),
    ("rain", "cool", "normal", "false", "true"),
    ("rain", "cool", "normal", "true", "false"),
    ("overcast", "cool", "normal", "true", "true"),
    ("sunny", "mild", "high", "false", "false"),
    ("sunny", "cool", "normal", "false", "true"),
    ("rain", "mild", "normal", "false", "true"),
    ("sunny", "mild", "normal", "true", "true"),
    ("overcast", "mild", "high", "true", "true"),
    ("overcast", "hot", "normal", "false", "true"),
    ("rain", "mild", "high", "true", "false"),
]
WEATHER_FEATURES = ["outlook", "temperature", "humidity", "windy"]


def weather(spark):
    return spark.createDataFrame(WEATHER, "outlook string, temperature string, humidity string, windy string, play string")


def domain_df(spark, domains: dict):
    rows = [(a, v, i + 1) for a, vals in domains.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "attribute string, value string, ordinal int")


WEATHER_DOMAINS = {
    "outlook": ["sunny", "overcast", "rain"],
    "temperature": ["hot", "mild", "cool"],
    "humidity": ["high", "normal"],
    "windy": ["true", "false"],
}


def test_weather_gains(spark):
    g = stats.information_gain(weather(spark), WEATHER_FEATURES, "play", domain_df(spark, WEATHER_DOMAINS))
    got = {r["attribute"]: (round(r["gain"], 6), r["rank"], round(r["entropy"], 6)) for r in g.collect()}
    assert got == {
        "outlook": (0.24675, 1, 0.940286),
        "temperature": (0.029223, 4, 0.940286),
        "humidity": (0.151836, 2, 0.940286),
        "windy": (0.048127, 3, 0.940286),
    }


def test_weather_tree(spark):
    nodes = tree.fit(weather(spark), WEATHER_FEATURES, "play", domain_df(spark, WEATHER_DOMAINS), ["true", "false"], 0)
    rows = {r["path"]: r for r in nodes.collect()}
    assert rows[""]["split_attribute"] == "outlook"
    assert rows["/outlook=overcast"]["kind"] == "leaf" and rows["/outlook=overcast"]["prediction"] == "true"
    assert rows["/outlook=sunny"]["split_attribute"] == "humidity"
    assert rows["/outlook=sunny/humidity=normal"]["prediction"] == "true"
    assert rows["/outlook=sunny/humidity=high"]["prediction"] == "false"
    assert rows["/outlook=rain"]["split_attribute"] == "windy"
    assert rows["/outlook=rain/windy=false"]["prediction"] == "true"
    ids = sorted((r["node_id"], r["path"]) for r in rows.values())
    assert [i for i, _ in ids] == list(range(len(ids)))
    assert ids[:4] == [(0, ""), (1, "/outlook=sunny"), (2, "/outlook=overcast"), (3, "/outlook=rain")]


def xor_rows(spark):
    data = [(True, True, False), (True, False, True), (False, True, True), (False, False, False)]
    return spark.createDataFrame(data, "a boolean, b boolean, y boolean")


BOOL_DOMAINS = {"a": ["true", "false"], "b": ["true", "false"]}


def test_zero_gain_still_splits_on_first_attribute(spark):
    nodes = tree.fit(xor_rows(spark), ["a", "b"], "y", domain_df(spark, BOOL_DOMAINS), [True, False], 0)
    rows = {r["path"]: r for r in nodes.collect()}
    assert rows[""]["split_attribute"] == "a" and abs(rows[""]["gain"]) < 1e-12
    assert rows["/a=true"]["split_attribute"] == "b" and abs(rows["/a=true"]["gain"] - 1.0) < 1e-12


def test_exact_threshold_makes_a_tied_leaf_true(spark):
    nodes = tree.fit(xor_rows(spark), ["a", "b"], "y", domain_df(spark, BOOL_DOMAINS), [True, False], 4).collect()
    assert len(nodes) == 1 and nodes[0]["kind"] == "leaf" and nodes[0]["prediction"] is True


def test_empty_branch_predicts_null_and_is_wrong(spark):
    train = spark.createDataFrame([(1, False), (1, False), (5, True), (5, True)], "star_bucket int, helpful boolean")
    dom = domain_df(spark, {"star_bucket": ["1", "2", "5"]})
    nodes = tree.fit(train, ["star_bucket"], "helpful", dom, [True, False], 0)
    rows = {r["branch_value"]: r for r in nodes.collect() if r["depth"] == 1}
    assert rows["2"]["kind"] == "empty" and rows["2"]["prediction"] is None and rows["2"]["n_rows"] == 0
    test = spark.createDataFrame([(2, True)], "star_bucket int, helpful boolean")
    scored = tree.predict(test, nodes, ["star_bucket"], label="helpful").first()
    assert scored["prediction"] is None and scored["is_correct"] is False
    assert scored["node_id"] == rows["2"]["node_id"]


def test_no_training_rows_gives_empty_root(spark):
    train = spark.createDataFrame([], "a boolean, y boolean")
    nodes = tree.fit(train, ["a"], "y", domain_df(spark, {"a": ["true", "false"]}), [True, False], 0).collect()
    assert [(r["node_id"], r["kind"], r["n_rows"]) for r in nodes] == [(0, "empty", 0)]


def test_undeclared_value_reaches_no_child(spark):
    train = spark.createDataFrame(
        [("x", True), ("x", True), ("y", False), ("z", False)], "m string, y boolean"
    )
    nodes = tree.fit(train, ["m"], "y", domain_df(spark, {"m": ["x", "y"]}), [True, False], 0)
    rows = {r["path"]: r for r in nodes.collect()}
    assert rows[""]["n_rows"] == 4
    assert rows["/m=x"]["n_rows"] == 2 and rows["/m=y"]["n_rows"] == 1


# ---------------------------------------------------------------------------
# A plain recursive ID3 over Python rows, for comparison.


def _entropy(labels):
    n = len(labels)
    return -sum(c / n * math.log2(c / n) for c in Counter(labels).values()) if n else 0.0


def brute_id3(rows, features, domains, label_order, threshold):
    """Nodes as {path: (kind, split_attribute, n_rows, prediction)}."""
    out = {}

    def grow(sub, unused, path):
        n = len(sub)
        if n == 0:
            out[path] = ("empty", None, 0, None)
            return
        labels = [r[-1] for r in sub]
        counts = Counter(labels)
        if n <= threshold or len(counts) == 1 or not unused:
            best = max(label_order, key=lambda v: (counts.get(v, 0), -label_order.index(v)))
            out[path] = ("leaf", None, n, best)
            return
        h = _entropy(labels)
        scored = []
        for f in unused:
            i = features.index(f)
            cond = 0.0
            for v in domains[f]:
                part = [r[-1] for r in sub if r[i] == v]
                cond += len(part) / n * _entropy(part)
            scored.append((round(h - cond, 12), -features.index(f), f))
        f = max(scored)[2]
        out[path] = ("split", f, n, None)
        i = features.index(f)
        for v in domains[f]:
            grow([r for r in sub if r[i] == v], [u for u in unused if u != f], f"{path}/{f}={v}")

    grow(rows, list(features), "")
    return out


@settings(max_examples=12, deadline=None)
@given(
    seed=st.integers(0, 10_000),
    n=st.integers(0, 60),
    threshold=st.sampled_from([0, 3, 10]),
)
def test_matches_recursive_id3(spark, seed, n, threshold):
    rnd = random.Random(seed)
    features = ["p", "q", "r"]
    domains = {"p": ["a", "b"], "q": ["1", "2", "3"], "r": ["u", "v"]}
    rows = [(rnd.choice("ab"), rnd.choice("123"), rnd.choice("uv"), rnd.choice(["t", "f"])) for _ in range(n)]
    df = spark.createDataFrame(rows, "p string, q string, r string, y string")
    nodes = tree.fit(df, features, "y", domain_df(spark, domains), ["t", "f"], threshold).collect()
    got = {r["path"]: (r["kind"], r["split_attribute"], r["n_rows"], r["prediction"]) for r in nodes}
    assert got == brute_id3(rows, features, domains, ["t", "f"], threshold)


def test_several_trees_in_one_fit_equal_separate_fits(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("ab"), rnd.choice("123"), rnd.choice(["t", "f"]), rnd.choice(["k1", "k2", "k3"])) for _ in range(120)]
    df = spark.createDataFrame(rows, "p string, q string, y string, key string")
    dom = domain_df(spark, {"p": ["a", "b"], "q": ["1", "2", "3"]})
    # Gains are compared to 9 decimals: summation order differs between the two.
    together = tree.fit(df, ["p", "q"], "y", dom, ["t", "f"], 5, tree_keys=["key"]).drop("label_counts")
    together = together.withColumn("gain", F.round("gain", 9))
    for k in ["k1", "k2", "k3"]:
        alone = tree.fit(df.where(F.col("key") == k), ["p", "q"], "y", dom, ["t", "f"], 5).drop("label_counts")
        alone = alone.withColumn("gain", F.round("gain", 9))
        a = sorted(tuple(r) for r in together.where(F.col("key") == k).drop("key").collect())
        b = sorted(tuple(r) for r in alone.collect())
        assert a == b


def test_expression_and_join_scoring_agree(spark):
    nodes = tree.fit(weather(spark), WEATHER_FEATURES, "play", domain_df(spark, WEATHER_DOMAINS), ["true", "false"], 0)
    rows = weather(spark).union(
        spark.createDataFrame([("fog", "hot", "high", "false", "true")], weather(spark).schema)
    )
    by_expr = tree.predict(rows, nodes, WEATHER_FEATURES, label="play").select(*WEATHER_FEATURES, "node_id", "prediction")
    by_join = tree.predict(rows, nodes, WEATHER_FEATURES, label="play", max_expression_nodes=0).select(
        *WEATHER_FEATURES, "node_id", "prediction"
    )
    assert sorted(map(tuple, by_expr.collect())) == sorted(map(tuple, by_join.collect()))
    unseen = by_expr.where(F.col("outlook") == "fog").first()
    assert unseen["node_id"] == 0 and unseen["prediction"] is None


@pytest.mark.parametrize("threshold", [0, 2])
def test_children_counts_sum_to_parent(spark, threshold):
    nodes = tree.fit(weather(spark), WEATHER_FEATURES, "play", domain_df(spark, WEATHER_DOMAINS), ["true", "false"], threshold)
    rows = nodes.collect()
    for r in rows:
        if r["kind"] == "split":
            kids = [k for k in rows if k["parent_id"] == r["node_id"]]
            assert sum(k["n_rows"] for k in kids) == r["n_rows"]
            assert 0 <= r["gain"] <= 1


@pytest.mark.parametrize("limit", [(tree, "MAX_ROUTING_SPLITS"), (tree, "MAX_LEVEL_NODES"), (domains, "MAX_DOMAIN_ROWS")])
def test_trees_beyond_each_limit_are_the_same(spark, monkeypatch, limit):
    rnd = random.Random(11)
    rows = [(rnd.choice("ab"), rnd.choice("123"), rnd.choice("uv"), rnd.choice(["t", "f"]), rnd.choice(["k1", "k2"])) for _ in range(200)]
    df = spark.createDataFrame(rows, "p string, q string, r string, y string, key string")
    dom = domain_df(spark, {"p": ["a", "b"], "q": ["1", "2", "3"], "r": ["u", "v"]})
    by_expression = tree.fit(df, ["p", "q", "r"], "y", dom, ["t", "f"], 3, tree_keys=["key"])
    expected = sorted(tuple(r) for r in by_expression.withColumn("gain", F.round("gain", 9)).collect())
    monkeypatch.setattr(*limit, 0)
    by_join = tree.fit(df, ["p", "q", "r"], "y", dom, ["t", "f"], 3, tree_keys=["key"])
    assert sorted(tuple(r) for r in by_join.withColumn("gain", F.round("gain", 9)).collect()) == expected


def test_no_training_rows_with_large_domains(spark, monkeypatch):
    monkeypatch.setattr(domains, "MAX_DOMAIN_ROWS", 0)
    train = spark.createDataFrame([], "a boolean, y boolean")
    nodes = tree.fit(train, ["a"], "y", domain_df(spark, {"a": ["true", "false"]}), [True, False], 0).collect()
    assert [(r["node_id"], r["parent_id"], r["kind"], r["n_rows"], r["label_counts"]) for r in nodes] == [(0, None, "empty", 0, [0, 0])]


def test_visited_splits_of_large_trees_are_the_same(spark, monkeypatch):
    nodes = tree.fit(weather(spark), WEATHER_FEATURES, "play", domain_df(spark, WEATHER_DOMAINS), ["true", "false"], 0)
    rows = weather(spark).union(spark.createDataFrame([("fog", "hot", "high", "false", "true")], weather(spark).schema))
    visits = lambda: sorted(map(str, tree.visited_splits(rows, nodes, WEATHER_FEATURES).collect()))
    by_expression = visits()
    monkeypatch.setattr(tree, "MAX_EXPRESSION_NODES", 0)
    assert visits() == by_expression and len(by_expression) > len(WEATHER)


def test_one_small_tree_takes_one_job(spark):
    """All nodes are decided at once; level by level, the same tree takes jobs for each level."""
    domains_, tracker = domain_df(spark, WEATHER_DOMAINS).localCheckpoint(), spark.sparkContext.statusTracker()
    rows = weather(spark).localCheckpoint()

    def jobs(work):
        group = f"fit-{work.__name__}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            return work(), len(tracker.getJobIdsForGroup(group))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    def one():
        return tree.fit(rows, WEATHER_FEATURES, "play", domains_, ["true", "false"], 0)

    def domain_values():
        return domains.collect_domains(domains_)

    def keyed():
        return tree.fit(rows.withColumn("k", F.lit(1)), WEATHER_FEATURES, "play", domains_, ["true", "false"], 0, tree_keys=["k"])

    (nodes, n), (_, n_domains), (by_level, n_by_level) = map(jobs, (one, domain_values, keyed))
    assert sorted(map(str, nodes.collect())) == sorted(map(str, by_level.drop("k").collect()))
    assert n - n_domains <= 2 < n_by_level - n_domains
