"""Cut points, groupings and telling words against plain Python that tries everything."""

import itertools
import os

import pytest
import regex

from plain_reviews import gain, read_records, tally
from treeframe.operators import cuts
from treeframe.plans import feature_search as S


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def records(tables):
    return read_records(tables)


def expected_edges(pairs, n_edges):
    counts, chosen, out = tally(pairs), [], []
    for step in range(1, n_edges + 1):
        best = None
        for edge in sorted(set(counts) - {min(counts, default=0)} - set(chosen)):
            parts = {}
            for value, (n, t) in counts.items():
                i = sum(value >= e for e in [*chosen, edge])
                parts[i] = tuple(map(sum, zip(parts.get(i, (0, 0)), (n, t))))
            g = gain(list(parts.values()))
            if best is None or round(g, 12) > round(best[1], 12):
                best = (edge, g)
        if best:
            chosen.append(best[0])
            out.append((step, *best))
    return out


def assert_close(got, expected):
    assert [r[:-1] for r in got] == [r[:-1] for r in expected]
    assert all(abs(a[-1] - b[-1]) < 1e-9 for a, b in zip(got, expected))


def test_body_length_edges(spark, tables, records):
    got = [tuple(r) for r in S.body_length_edges(spark, tables).orderBy("step").collect()]
    assert_close(got, expected_edges([(r["length"], r["helpful"]) for r in records], 2))


@pytest.mark.parametrize("pairs", [
    [],
    [(5, True)],
    [(1, True), (2, False)],
    [(v, v % 3 == 0) for v in range(9)] * 2,
    [(v, 3 <= v < 6) for v in range(9)],
])
def test_edges_of_few_values(spark, pairs):
    got = cuts.best_edges(spark.createDataFrame(pairs, "v long, y boolean"), "v", "y", 3)
    assert_close(got, expected_edges(pairs, 3))


def test_running_sums_over_many_parts(spark):
    rows = [(g, v, v * v) for g in "ab" for v in range(200)]
    got = cuts.running_sums(spark.createDataFrame(rows, "g string, v long, w long"), ["v"], ["w"], by=["g"])
    expected = [(g, v, w, sum(x * x for x in range(v + 1))) for g, v, w in rows]
    assert sorted(map(tuple, got.collect())) == expected


def expected_groups(pairs):
    """The best of all partings into two groups, values of one share kept together."""
    counts = tally(pairs)
    shares = sorted({t / n for n, t in counts.values()})
    best = (0.0, 0, set(counts))
    for size in range(1, len(shares)):
        for low in itertools.combinations(shares, size):
            first = {v for v, (n, t) in counts.items() if t / n in low}
            groups = [tuple(map(sum, zip(*[counts[v] for v in side]))) for side in (first, set(counts) - first)]
            if groups[0][1] / groups[0][0] > groups[1][1] / groups[1][0]:
                continue
            merit = (round(gain(groups), 12), -len(first))
            if merit > best[:2] or len(best[2]) == len(counts):
                best = (*merit, first)
    return {v: (n, t / n, 1 if v in best[2] else 2, best[0]) for v, (n, t) in counts.items()}


def test_category_grouping_is_the_best_of_all(spark, tables, records):
    got = {(r[0], r[1]): tuple(r)[2:] for r in S.category_grouping(spark, tables).collect()}
    for attribute in ("marketplace", "product_category"):
        # All partings of a dozen values can be tried; more are left to the made-up rows below.
        values = sorted({r[attribute] for r in records})
        mine = {v: row for (a, v), row in got.items() if a == attribute}
        assert sorted(mine) == values
        if len(values) <= 12:
            expected = expected_groups([(r[attribute], r["helpful"]) for r in records])
            assert {v: (*r[:3], round(r[3], 12)) for v, r in mine.items()} == expected


@pytest.mark.parametrize("counts", [
    {"a": (4, 1), "b": (4, 3), "c": (2, 1), "d": (8, 2), "e": (1, 1), "f": (5, 0)},
    {"a": (4, 2), "b": (2, 1)},
    {"a": (3, 3)},
    {"a": (2, 0), "b": (2, 1), "c": (2, 2)},
])
def test_groupings_of_few_values(spark, counts):
    pairs = [(v, i < t) for v, (n, t) in counts.items() for i in range(n)]
    rows = spark.createDataFrame([("x", *p) for p in pairs], "attribute string, value string, y boolean")
    got = {r["value"]: (r["n_rows"], r["true_share"], r["group_no"], round(r["gain"], 12)) for r in cuts.two_way_grouping(rows, "y").collect()}
    assert got == expected_groups(pairs)


def test_telling_words(spark, tables, records):
    having, buckets = {}, tally((r["body_bucket"], r["helpful"]) for r in records)
    for r in records:
        for word in {w.lower() for w in regex.findall(r"\p{L}+", r["review_body"])}:
            n, t = having.setdefault(word, {}).get(r["body_bucket"], (0, 0))
            having[word][r["body_bucket"]] = (n + 1, t + r["helpful"])
    scored = []
    for word, counts in having.items():
        g = 0.0
        for b, (n, t) in buckets.items():
            k, kt = counts.get(b, (0, 0))
            g += gain([p for p in ((k, kt), (n - k, t - kt)) if p[0]]) * n / len(records)
        scored.append((word, g, sum(k for k, _ in counts.values()), sum(t for _, t in counts.values())))
    scored.sort(key=lambda s: (-round(s[1], 12), s[0].encode()))
    got = [tuple(r) for r in S.telling_words(spark, tables).orderBy("rank").collect()]
    assert [(r[0], r[1], r[3], r[4]) for r in got] == [(w, i + 1, n, t) for i, (w, _, n, t) in enumerate(scored[:100])]
    assert all(abs(r[2] - s[1]) < 1e-9 for r, s in zip(got, scored))
