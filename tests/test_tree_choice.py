"""Pruning, promotion, intervals, unvoted reviews and stand-in features against plain Python."""

import hashlib
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plain_reviews import FEATURES, child, iso_date, read_records, read_rows, walk
from treeframe.operators import pruning
from treeframe.plans import tree_choice, trees
from treeframe.sources import model_store


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module")
def records(tables):
    return read_records(tables)


@pytest.fixture(scope="module")
def fitted(spark, tables):
    return [r.asDict() for r in trees.id3_fit(spark, tables).orderBy("node_id").collect()]


@pytest.fixture(scope="module")
def held_out(records, fitted):
    """Test records with the way each takes through the fitted tree."""
    ways = {}
    rows = [r for r in records if not r["is_train"]]
    for r in rows:
        key = tuple(r[f] for f in FEATURES)
        if key not in ways:
            ways[key] = walk(fitted, r)
        r["way"] = ways[key]
    return rows


def pruned_in_python(nodes, ends):
    """Kept nodes as node_id: (kind, split_attribute, prediction, n_test, n_correct). ``ends``: (way, label, count)."""
    def visit(node):
        reached = [(label, n) for way, label, n in ends if node in way]
        n_test = sum(n for _, n in reached)
        if node["kind"] != "split":
            return {node["node_id"]: (node["kind"], None, node["prediction"], n_test, sum(n for y, n in reached if y is node["prediction"]))}
        below = {}
        for c in [n for n in nodes if n["parent_id"] == node["node_id"]]:
            below |= visit(c)
        correct = sum(below[c["node_id"]][4] for c in nodes if c["parent_id"] == node["node_id"])
        majority = node["n_helpful"] * 2 >= node["n_rows"]
        as_leaf = sum(n for y, n in reached if y is majority)
        if as_leaf >= correct:
            return {node["node_id"]: ("leaf", None, majority, n_test, as_leaf)}
        return {node["node_id"]: ("split", node["split_attribute"], None, n_test, correct)} | below

    return visit(nodes[0])


def kept_nodes(df):
    return {r["node_id"]: (r["kind"], r["split_attribute"], r["prediction"], r["n_test"], r["n_correct"]) for r in df.collect()}


def test_pruned_tree(spark, tables, fitted, held_out, scratch):
    ends = Counter()
    for r in held_out:
        ends[(r["way"][-1]["node_id"], r["helpful"])] += 1
    ways = {r["way"][-1]["node_id"]: r["way"] for r in held_out}
    expected = pruned_in_python(fitted, [(ways[i], y, n) for (i, y), n in ends.items()])
    path = os.path.join(scratch, "model")
    assert kept_nodes(tree_choice.pruned_tree(spark, tables, path)) == expected
    assert kept_nodes(spark.read.parquet(path)) == expected
    assert expected[0][4] >= trees.accuracy(spark, tables).first()["n_correct"]


NODES = "node_id long, parent_id long, depth int, kind string, split_attribute string, n_rows long, n_helpful long, prediction boolean"


@pytest.mark.parametrize("hits", [
    {3: (5, 0), 4: (0, 5), 2: (3, 3)},
    {3: (5, 0), 4: (4, 0), 2: (3, 3)},
    {3: (0, 5), 4: (5, 0), 2: (0, 9), 5: (7, 1)},
    {},
])
def test_pruning_of_a_small_tree(spark, hits):
    """A made-up tree of three levels with an empty node."""
    rows = [
        (0, None, 0, "split", "a", 30, 15, None), (1, 0, 1, "split", "b", 20, 12, None), (2, 0, 1, "leaf", None, 10, 3, False),
        (3, 1, 2, "leaf", None, 12, 12, True), (4, 1, 2, "leaf", None, 8, 0, False), (5, 1, 2, "empty", None, 0, 0, None),
    ]
    nodes = [dict(zip([c.split()[0] for c in NODES.split(", ")], r)) for r in rows]
    ways = {2: [0, 2], 3: [0, 1, 3], 4: [0, 1, 4], 5: [0, 1, 5]}
    ends = [(i, y, n) for i, counts in hits.items() for y, n in zip((True, False), counts) if n]
    expected = pruned_in_python(nodes, [([nodes[j] for j in ways[i]], y, n) for i, y, n in ends])
    held_out = spark.createDataFrame(ends, "node_id long, y boolean, n long")
    got = pruning.prune(spark.createDataFrame(rows, NODES), held_out, "y", [True, False], F.col("n_helpful") * 2 >= F.col("n_rows"))
    assert kept_nodes(got) == expected


def test_promotion_publishes_the_winner(spark, tables, held_out, scratch):
    store = os.path.join(scratch, "store")
    with pytest.raises(LookupError):
        model_store.published(spark, store)
    got = {r["candidate"]: r for r in tree_choice.tree_promotion_job(spark, tables, store).collect()}
    correct = {"fitted": sum(r["way"][-1]["prediction"] is r["helpful"] for r in held_out)}
    saved = read_rows(tables, "saved_trees")
    for i in {n["tree_id"] for n in saved}:
        nodes = [n for n in saved if n["tree_id"] == i]
        ends = {}
        for r in held_out:
            key = tuple(r[f] for f in FEATURES)
            if key not in ends:
                ends[key] = walk(nodes, r)[-1]["prediction"]
            correct[str(i)] = correct.get(str(i), 0) + (ends[key] is r["helpful"])
    assert {c: (r["n_test"], r["n_correct"]) for c, r in got.items()} == {c: (len(held_out), n) for c, n in correct.items()}
    best = max(correct, key=lambda c: (correct[c], c != "fitted", -int(c) if c != "fitted" else 0))
    assert [c for c, r in got.items() if r["is_winner"]] == [best]
    assert model_store.newest_release(spark, store)["name"] == best
    if best != "fitted":
        assert sorted(r["node_id"] for r in model_store.published(spark, store).collect()) == sorted(n["node_id"] for n in saved if str(n["tree_id"]) == best)


def interval(rows):
    """n, accuracy and interval of (group, is_correct) rows, draw by draw."""
    groups = {}
    for g, ok in rows:
        n, hits = groups.get(g, (0, 0))
        groups[g] = (n + 1, hits + ok)
    digests = {g: int(hashlib.sha512(f"42:{g}".encode()).hexdigest(), 16) for g in groups}
    shares = []
    for b in range(1, 513):
        drawn = [groups[g] for g, d in digests.items() if d >> (512 - b) & 1]
        if drawn:
            shares.append(100 * sum(h for _, h in drawn) / sum(n for n, _ in drawn))
    shares.sort()
    at = [shares[math.ceil(p * len(shares) / 40) - 1] for p in (1, 39)] if shares else [None, None]
    return (len(groups), len(rows), 100 * sum(ok for _, ok in rows) / len(rows) if rows else None, *at)


def test_accuracy_interval(spark, tables, held_out):
    rows = [(r["customer_id"], r["way"][-1]["prediction"] is r["helpful"]) for r in held_out]
    assert tuple(tree_choice.accuracy_interval(spark, tables).first()) == pytest.approx(interval(rows))


@pytest.mark.parametrize("rows", [[], [("a", True)], [("a", True), ("a", False), ("", True), ("é", False)]])
def test_interval_of_few_rows(spark, rows):
    got = tree_choice.interval_over_groups(spark.createDataFrame(rows, "g string, is_correct boolean"), "g").first()
    assert tuple(got) == pytest.approx(interval(rows))


def test_interval_covers_the_true_accuracy(spark):
    """Made-up customers whose reviews are all right or all wrong: most intervals must hold the true 60 %."""
    held = 0
    for trial in range(12):
        rows = []
        for c in range(150):
            ok = int(hashlib.md5(f"{trial} {c}".encode()).hexdigest()[:6], 16) / 16**6 < 0.6
            rows += [(f"{trial} {c}", ok)] * (1 + c % 7)
        _, _, _, low, high = interval(rows)
        held += low <= 60 <= high
    assert held >= 8


def test_top_unvoted_reviews(spark, tables, records, fitted):
    arrived = {r["file_name"]: r["modified_at"] for r in read_rows(tables, "review_files")}
    newest = {}
    for r in records:
        place = (arrived[r["file_name"]], r["file_name"], r["line_no"])
        if r["review_id"] not in newest or place > newest[r["review_id"]][0]:
            newest[r["review_id"]] = (place, r)
    products, shares = {}, {}
    for _, r in newest.values():
        if r["total"] == 0:
            key = tuple(r[f] for f in FEATURES)
            if key not in shares:
                leaf = walk(fitted, r)[-1]
                shares[key] = leaf["n_helpful"] / leaf["n_rows"] if leaf["kind"] == "leaf" else None
            products.setdefault(r["product_id"], []).append((shares[key], iso_date(r["review_date"]), r["review_id"]))
    expected = []
    for product, rows in products.items():
        rows.sort(key=lambda r: (-r[0] if r[0] is not None else 1, -r[1].toordinal() if r[1] else 1, r[2].encode()))
        expected += [(product, i + 1, r[2], r[0], r[1]) for i, r in enumerate(rows[:3])]
    df = tree_choice.top_unvoted_reviews(spark, tables)
    assert sorted(map(tuple, df.collect())) == sorted(expected)
    # Rows are cut down to a product's best before the shuffle, too.
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def routed_with_stand_ins(nodes, rows):
    """(node, used) for each row by the plain rules, and the votes from rows that have a branch."""
    def branch(at, row):
        c = child(nodes, at, row)
        return c if c and c["kind"] != "empty" else None

    known = {}
    for row, n in rows:
        for at in walk(nodes, row):
            if at["kind"] == "split" and at["split_attribute"]:
                c = branch(at, row)
                if c:
                    known.setdefault(at["node_id"], []).append((row, c["node_id"], n))

    def favourite(votes):
        count = Counter()
        for c, n in votes:
            count[c] += n
        return max(count.items(), key=lambda i: (i[1], -i[0]))

    def stand_in(at, row):
        seen = known[at["node_id"]]
        best = None
        for f in FEATURES:
            if f != at["split_attribute"]:
                sent = {v: favourite([(c, n) for r, c, n in seen if r[f] == v]) for v in {r[f] for r, _, _ in seen}}
                right = sum(n for _, n in sent.values())
                if best is None or right > best[0]:
                    best = (right, f, sent)
        return best[2][row[best[1]]][0] if row[best[1]] in best[2] else favourite([(c, n) for _, c, n in seen])[0]

    by_id, out = {n["node_id"]: n for n in nodes}, []
    for row, _ in rows:
        at, used = min((n for n in nodes if n["parent_id"] is None), key=lambda n: n["node_id"]), False
        while at["kind"] == "split" and at["split_attribute"]:
            c = branch(at, row)
            if c is None and at["node_id"] in known:
                c, used = by_id[stand_in(at, row)], True
            c = c or child(nodes, at, row)
            if c is None:
                break
            at = c
        out.append((at["node_id"], at["prediction"] if at["kind"] == "leaf" else None, used))
    return out


def made_up_counts():
    """Counts for every combination of feature values but some, so that some splits see no row with a branch."""
    rows = []
    for i in range(36):
        row = {"verified": i % 2 == 0, "vine": i // 2 % 2 == 0, "body_bucket": i // 4 % 3 + 1, "star_bucket": (1, 2, 5)[i // 12]}
        if i % 5:
            rows.append((row, (i * 7) % 11 + 1))
    return rows


def percent(rows):
    """Rows, rows predicted right and their share, of (prediction, label) pairs."""
    right = sum(p is y for p, y in rows)
    return len(rows), right, pytest.approx(100 * right / len(rows))


def test_evaluation_jobs_equal_plain_python(spark, tables, records, fitted, held_out):
    scored = [(r["way"][-1]["prediction"], r["helpful"]) for r in held_out]
    matrix = {(r["helpful"], r["prediction"]): r["n_rows"] for r in trees.confusion_matrix(spark, tables).collect()}
    assert matrix == Counter((y, p) for p, y in scored)

    by_place = {}
    for r, pair in zip(held_out, scored):
        by_place.setdefault(r["marketplace"], []).append(pair)
    got = {r[0]: tuple(r)[1:] for r in trees.accuracy_by_marketplace(spark, tables).collect()}
    assert got == {place: percent(pairs) for place, pairs in by_place.items()}

    train = [r for r in records if r["is_train"]]
    majority = 2 * sum(r["helpful"] for r in train) >= len(train)
    assert tuple(trees.majority_baseline_accuracy(spark, tables).first()) == (majority, *percent([(majority, y) for _, y in scored]))

    ends = {}
    for r in train:
        key = tuple(r[f] for f in FEATURES)
        if key not in ends:
            ends[key] = walk(fitted, r)[-1]["prediction"]
    own = [(ends[tuple(r[f] for f in FEATURES)], r["helpful"]) for r in train]
    got = {r[0]: tuple(r)[1:] for r in trees.train_vs_test_accuracy(spark, tables).collect()}
    assert got == {"train": percent(own), "test": percent(scored)}
