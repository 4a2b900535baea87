"""Replay, track records as features and the word model against plain Python."""

import math
import os
from collections import Counter

import pytest
import regex

from plain_reviews import FEATURES, read_records, read_rows, text
from test_track_record import newest_reviews
from test_tree import brute_id3
from treeframe.operators import word_model
from treeframe.plans import replay, track_record, word_rival
from treeframe.plans.review_model import REVIEW_DOMAIN_VALUES
from treeframe.session import read_table

DOMAINS = REVIEW_DOMAIN_VALUES | {f: ["none", "good", "poor"] for f in track_record.RECORD_FEATURES}


def grown(rows, features, threshold):
    return brute_id3([(*[text(r[f]) for f in features], text(r["helpful"])) for r in rows], list(features), DOMAINS, ["true", "false"], threshold)


def n_right(nodes, rows):
    """How many rows a tree, given by its paths, gets right."""
    right = 0
    for r in rows:
        path = ""
        while nodes[path][0] == "split":
            attribute = nodes[path][1]
            path += f"/{attribute}={text(r[attribute])}"
        right += nodes[path][3] == text(r["helpful"])
    return right


def shape(nodes):
    return {r["path"]: (r["kind"], r["split_attribute"], r["n_rows"], None if r["prediction"] is None else text(r["prediction"])) for r in nodes.collect()}


def test_model_replay(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.1")
    arrived = {r["file_name"]: f"{r['modified_at']:%Y-%m}" for r in read_rows(tables, "review_files")}
    by_month = {}
    for r in read_records(tables):
        by_month.setdefault(arrived[r["file_name"]], []).append(r)
    months, expected, seen, tree_month, in_force = sorted(by_month), [], [], None, None
    for before, month in zip(months, months[1:]):
        seen += by_month[before]
        new = grown(seen, FEATURES, 10_000)
        if in_force is None:
            tree_month, in_force = month, new
        old_hits, new_hits = n_right(in_force, by_month[month]), n_right(new, by_month[month])
        expected.append((month, tree_month, len(seen), len(by_month[month]), old_hits, new_hits))
        if new_hits > old_hits:
            tree_month, in_force = month, new
    path = os.path.join(scratch, "model")
    got = replay.model_replay_job(spark, tables, path)
    assert sorted(map(tuple, got.collect())) == expected
    assert len({r[1] for r in expected}) > 2
    assert shape(spark.read.parquet(path)) == in_force


def test_track_record_features(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    earlier = {r["review_id"]: r for r in track_record.review_track_record(spark, tables).collect()}
    reviews = newest_reviews(tables)
    for r in reviews:
        for of in ("customer", "product"):
            n, n_helpful = earlier[r["review_id"]][f"n_{of}"], earlier[r["review_id"]][f"n_{of}_helpful"]
            r[f"{of}_record"] = "none" if n == 0 else "good" if n_helpful / n > 0.5 else "poor"
    train, test = [r for r in reviews if r["is_train"]], [r for r in reviews if not r["is_train"]]
    expected = []
    for name, features in (("review", FEATURES), ("track_record", (*FEATURES, *track_record.RECORD_FEATURES))):
        for threshold in (100, 1_000, 10_000, 100_000):
            nodes = grown(train, features, threshold)
            kinds, hits = Counter(n[0] for n in nodes.values()), n_right(nodes, test)
            sizes = (kinds["split"], kinds["leaf"], kinds["empty"])
            expected.append((name, threshold, len(train), len(test), *sizes, hits, pytest.approx(100 * hits / len(test))))
    table, model = os.path.join(scratch, "features"), os.path.join(scratch, "model")
    got = track_record.track_record_job(spark, tables, table, model)
    assert sorted(map(tuple, got.collect())) == expected
    assert shape(spark.read.parquet(model)) == grown(train, (*FEATURES, *track_record.RECORD_FEATURES), 10_000)
    columns = ("review_id", "customer_record", "product_record")
    assert sorted(map(tuple, spark.read.parquet(table).select(*columns).collect())) == sorted(tuple(r[c] for c in columns) for r in reviews)


def plain_scores(train, test):
    """Scores of word sets, adding up every known word one by one. ``train``: (words, label)."""
    with_word = {True: Counter(), False: Counter()}
    for words, label in train:
        with_word[label].update(words)
    n = Counter(label for _, label in train)
    known = {w: [(with_word[y][w] + 1) / (n[y] + 2) for y in (True, False)] for w in {*with_word[True], *with_word[False]}}
    start = math.log2((n[True] + 1) / (n[False] + 1))
    return [start + math.fsum(math.log2(p / q) if w in words else math.log2((1 - p) / (1 - q)) for w, (p, q) in known.items()) for words in test]


@pytest.mark.parametrize("n_frequent", [word_model.N_FREQUENT, 20])
def test_word_model_job(spark, data_root, scratch, monkeypatch, n_frequent):
    monkeypatch.setattr(word_model, "N_FREQUENT", n_frequent)
    tables = os.path.join(data_root, "sf0.001")
    records = read_records(tables)
    for r in records:
        r["words"] = {w.lower() for w in regex.findall(r"\p{L}+", r["review_body"])}
    test = [r for r in records if not r["is_train"]]
    scores = plain_scores([(r["words"], r["helpful"]) for r in records if r["is_train"]], [r["words"] for r in test])
    expected = {(r["file_name"], r["line_no"]): (s, r["helpful"]) for r, s in zip(test, scores)}
    got = word_rival.word_model_job(spark, tables, os.path.join(scratch, "out")).collect()
    assert len(got) == len(expected)
    for r in got:
        score, helpful = expected[r["file_name"], r["line_no"]]
        assert r["score"] == pytest.approx(score, abs=1e-8)
        assert (r["prediction"], r["helpful"], r["is_correct"]) == (score >= 0, helpful, (score >= 0) == helpful)
    accuracy = spark.read.parquet(os.path.join(scratch, "out", "accuracy")).first()
    assert (accuracy["n_test"], accuracy["n_correct"]) == (len(got), sum(r["is_correct"] for r in got))


@pytest.mark.parametrize("train", [[], [(["a"], True)], [(["a", "b"], True), (["b"], False), ([], False), (None, True)]])
def test_word_model_of_few_rows(spark, train):
    """Rows without words, unknown words and no training rows at all."""
    test = [(1, ["a"]), (2, ["b", "new"]), (3, []), (4, None)]
    model = word_model.fit(spark.createDataFrame(train, "words array<string>, y boolean"), "words", "y")
    got = word_model.score(spark.createDataFrame(test, "id long, words array<string>"), model, "words", ["id"])
    expected = plain_scores([(words or [], y) for words, y in train], [words or [] for _, words in test])
    assert [r["score"] for r in got.orderBy("id").collect()] == pytest.approx(expected)


def test_jobs_without_records(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    read_table(spark, tables, "review_lines").limit(0).write.parquet(os.path.join(scratch, "review_lines.parquet"))
    for name in ("attribute_domains", "review_files"):
        read_table(spark, tables, name).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert replay.model_replay_job(spark, scratch).collect() == []
    assert word_rival.word_model_job(spark, scratch).collect() == []
    assert [(r["n_train"], r["n_empty"], r["accuracy_pct"]) for r in track_record.track_record_job(spark, scratch).collect()] == [(0, 1, None)] * 8
