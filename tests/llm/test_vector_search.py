"""Exact vector search and hard negatives against plain Python over rows made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from treeframe.llm import hard_negatives, top_k_search
from treeframe.llm import vectors as V

SCHEMA = "vec_id long, embedding array<float>, label int, id string, shard string, vector int"


def made_up_rows(n, width=12, labels=3, seed=5, size=0.5):
    """Random vectors with ties, copies, a hot label, odd values and clashing extra columns."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        vector = [float(np.float32(rng.uniform(-size, size))) for _ in range(width)]
        if i % 3 == 1:
            vector = [0.25] * width
        rows.append([i, vector, 0 if i % 3 == 0 else rng.randrange(labels)])
    rows[4][1], rows[5][1], rows[6][1] = None, [None] * width, [float("nan")] + [0.1] * (width - 1)
    rows[8][1], rows[9][1], rows[10][1] = [0.5, -0.5], [math.inf] * width, []
    rows[12][2] = None
    rows += [rows[0], rows[7], [None, [0.5] * width, 1]]
    return [(*r, "x", "y", 1) for r in rows]


def usable(rows, scale, labelled=False):
    found = {}
    for i, vector, label, *_ in rows:
        if i is None or vector is None or any(x is None or not math.isfinite(x) for x in vector) or (labelled and label is None):
            continue
        found[i] = ([math.floor(scale * x) for x in vector], label)
    return found


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


def ranked(pairs, k):
    return sorted(pairs, key=lambda p: (-p[0], p[1]))[:k]


def expected_nearest(rows, every, k):
    found, out = usable(rows, top_k_search.SCALE), []
    for q in sorted(i for i in found if i % every == 0):
        v = found[q][0]
        others = [(product(v, w), i) for i, (w, _) in found.items() if i != q and len(w) == len(v)]
        out += [(q, r + 1, i, s) for r, (s, i) in enumerate(ranked(others, k))]
    return out


def expected_negatives(rows, every):
    found, out = usable(rows, hard_negatives.SCALE, labelled=True), []
    for a in sorted(i for i in found if i % every == 0):
        v, label = found[a]
        scored = [(product(v, w), i, other) for i, (w, other) in found.items() if i != a and len(w) == len(v)]
        for p_score, p in ranked([(s, i) for s, i, other in scored if other == label], 5):
            fit = [(s, i) for s, i, other in scored if other != label and 80 * p_score <= 100 * s <= 100 * p_score]
            out += [(a, p, r + 1, n, p_score, s) for r, (s, n) in enumerate(ranked(fit, 5))]
    return sorted(out)


@pytest.fixture(params=[False, True], ids=["one cell", "many cells"])
def cut_small(request, monkeypatch):
    """Cells, tiles and merges small enough that a few hundred rows need many of each."""
    if request.param:
        monkeypatch.setattr(V, "ROW_COMPONENTS", 400)
        monkeypatch.setattr(V, "QUERY_COMPONENTS", 100)
        monkeypatch.setattr(V, "FAN_IN", 3)


def test_nearest_equals_plain_python(spark, cut_small):
    rows = made_up_rows(300)
    got = top_k_search.nearest(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0, k=7)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected_nearest(rows, 10, 7)


def test_nearest_is_exact_for_large_components(spark):
    for size in (60.0, 900_000.0):
        rows = made_up_rows(60, width=5, size=size)
        got = top_k_search.nearest(spark.createDataFrame(rows, SCHEMA), F.col("id") % 5 == 0, k=70)
        assert sorted(map(tuple, got.collect())) == expected_nearest(rows, 5, 70)


def test_hard_negatives_equal_plain_python(spark, cut_small):
    rows = made_up_rows(300)
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0)
    expected = expected_negatives(rows, 10)
    assert len(expected) > 100
    assert sorted(map(tuple, got.collect())) == expected


def test_looked_up_scores_equal_the_matrix_product():
    rng = np.random.default_rng(1)
    for low, high, width in ((-256, 257, 64), (0, 1, 3), (-(2**40), 2**40, 9), (-1, 1, 8)):
        a, b = rng.integers(low, high, (7, width)), rng.integers(low, high, (50, width))
        got = hard_negatives.looked_up_scores(hard_negatives.subset_sums(a, np.int64), hard_negatives.bit_planes(b))
        assert (got == a @ b.T).all()


def test_tiles_keep_the_first_of_equal_scores():
    best = V.TopLists(1, 3)
    best.add(0, np.array([[5, 5, 1, 5, 5]]), np.array([1, 2, 3, 4, 5]))
    best.add(0, np.array([[5, 9]]), np.array([6, 7]))
    assert best.lists().to_pylist() == [[{"lack": -9, "id": 7}, {"lack": -5, "id": 1}, {"lack": -5, "id": 2}]]


def test_empty_tables_and_lone_queries(spark):
    empty = spark.createDataFrame([], SCHEMA)
    lone = spark.createDataFrame(made_up_rows(20)[:1], SCHEMA)
    for rows in (empty, lone):
        assert top_k_search.nearest(rows, F.col("id") % 10 == 0).count() == 0
        assert hard_negatives.mine(rows, F.col("id") % 10 == 0).count() == 0
