"""Properties of the jobs that grow several trees at once, on the review tables."""

import hashlib
import os

from pyspark.sql import functions as F

from treeframe.operators import features as FT
from treeframe.operators import lines as L
from treeframe.operators import subsets
from treeframe.plans import review_model as RM
from treeframe.plans import trees


def test_threshold_sweep_shrinks_trees(spark, data_root):
    rows = trees.threshold_sweep(spark, os.path.join(data_root, "sf0.1")).orderBy("leaf_threshold").collect()
    assert [r["leaf_threshold"] for r in rows] == [100, 1000, 10000, 100000]
    sizes = [r["n_splits"] + r["n_leaves"] + r["n_empty"] for r in rows]
    assert sizes == sorted(sizes, reverse=True)
    acc = trees.accuracy(spark, os.path.join(data_root, "sf0.1")).first()
    at_default = [r for r in rows if r["leaf_threshold"] == 10000][0]
    assert (at_default["n_test"], at_default["n_correct"]) == (acc["n_test"], acc["n_correct"])


def test_cross_validation_folds_partition_the_records(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = trees.cross_validated_accuracy(spark, tables).collect()
    n = FT.review_features(RM.review_lines(spark, tables)).count()
    assert sorted(r["fold"] for r in rows) == [0, 1, 2, 3, 4]
    assert sum(r["n_test"] for r in rows) == n
    assert all(r["n_train"] + r["n_test"] == n for r in rows)


def test_hash_fold_matches_md5(spark):
    ids = ["R1", "R2", "abc", "", "Ré"]
    df = spark.createDataFrame([(i,) for i in ids], "review_id string")
    got = [r[0] for r in df.select(subsets.hash_fold("review_id", 5)).collect()]
    expected = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 5 for i in ids]
    assert got == expected
    side = [r[0] for r in df.select(subsets.is_train("review_id")).collect()]
    assert side == [hashlib.md5(f"42:{i}".encode()).hexdigest()[:8] < "b3333333" for i in ids]


def test_ablation_none_equals_the_fitted_tree(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    rows = {r["dropped_feature"]: r for r in trees.feature_ablation(spark, tables).collect()}
    assert set(rows) == {"none", "verified", "vine", "body_bucket", "star_bucket"}
    acc = trees.accuracy(spark, tables).first()
    assert rows["none"]["n_correct"] == acc["n_correct"]
    assert rows["none"]["n_nodes"] == trees.id3_fit(spark, tables).count()


def test_split_audit_agrees_with_the_tree(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    nodes = {r["node_id"]: r for r in trees.id3_fit(spark, tables).collect()}
    audit = trees.split_audit(spark, tables).collect()
    chosen = {r["node_id"]: r for r in audit if r["chosen"]}
    splits = {i for i, r in nodes.items() if r["kind"] == "split"}
    assert set(chosen) == splits
    for i, r in chosen.items():
        assert r["attribute"] == nodes[i]["split_attribute"]
        assert abs(r["gain"] - nodes[i]["gain"]) < 1e-9
        others = [a for a in audit if a["node_id"] == i and not a["chosen"]]
        assert all(round(o["gain"], 12) <= round(r["gain"], 12) for o in others)


def test_leaf_statistics_account_for_all_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    stats_rows = trees.leaf_statistics(spark, tables).collect()
    acc = trees.accuracy(spark, tables).first()
    assert sum(r["n_test"] for r in stats_rows) == acc["n_test"]
    assert sum(r["n_test_correct"] for r in stats_rows) == acc["n_correct"]
    train = RM.with_side(FT.review_features(RM.review_lines(spark, tables))).where("is_train").count()
    assert sum(r["n_train"] for r in stats_rows) == train


def test_predict_rows_agree_with_counts(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    per_row = trees.tree_predict(spark, tables)
    acc = trees.accuracy(spark, tables).first()
    assert per_row.count() == acc["n_test"]
    assert per_row.where(F.col("is_correct")).count() == acc["n_correct"]
    assert per_row.select(*L.LINE_KEY).distinct().count() == acc["n_test"]


def test_depth_profile_accounts_for_the_tree(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    rows = trees.tree_depth_profile(spark, tables).orderBy("depth").collect()
    nodes = trees.id3_fit(spark, tables).collect()
    acc = trees.accuracy(spark, tables).first()
    assert [r["depth"] for r in rows] == list(range(len(rows)))
    assert sum(r["n_nodes"] for r in rows) == len(nodes)
    assert sum(r["n_test"] for r in rows) == acc["n_test"]
    assert sum(r["n_correct"] for r in rows) == acc["n_correct"]
    assert sum(r["n_train"] for r in rows) == [n for n in nodes if n["depth"] == 0][0]["n_rows"]


def test_body_length_quantiles_within_rank_error(spark, data_root):
    import math

    from treeframe.plans import parsing

    tables = os.path.join(data_root, "sf0.01")
    lengths = sorted(r[0] for r in parsing.length_bucket(spark, tables).select("body_length").collect())
    n = len(lengths)
    got = parsing.approx_body_length_quantiles(spark, tables).orderBy("q").collect()
    assert [r["q"] for r in got] == [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    values = [r["body_length"] for r in got]
    assert values == sorted(values)
    for r in got:
        target = math.ceil(r["q"] * n)
        first = lengths.index(r["body_length"]) + 1
        last = n - lengths[::-1].index(r["body_length"])
        assert first - 0.01 * n <= target <= last + 0.01 * n
