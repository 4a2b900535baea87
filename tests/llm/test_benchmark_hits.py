"""Benchmark passages in documents against a search that tries every place."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from treeframe.llm import decontaminate, jobs


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_hits(text, items, window=10):
    """Number of words, the places of words that are hit, and the items they come from."""
    own, places, found = plain_words(text), set(), set()
    for item, item_text in items:
        theirs = plain_words(item_text)
        n = min(window, len(theirs))
        windows = {tuple(theirs[k : k + n]) for k in range(len(theirs) - n + 1)} if n else set()
        for k in range(len(own) - n + 1 if n else 0):
            if tuple(own[k : k + n]) in windows:
                places |= set(range(k, k + n))
                found.add(item)
    return len(own), places, found


def made_up_texts(seed):
    """Documents of few different words, so that many windows are hit by chance, with odd ones among them."""
    rnd = random.Random(seed)
    say = lambda n: "".join(rnd.choice(["a", "B", "é", "c7", "Ω"]) + rnd.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(f"item{i}", say(rnd.choice([1, 6, 12, 25]) if i else 10)) for i in range(12)] + [("blank", " .. "), ("none", None)]
    docs = [say(rnd.randrange(40)) for _ in range(60)]
    docs += [f"{say(5)}{text}{say(5)}" for _, text in items[:8]] + [None, "", "?!", say(20_000)]
    return [(i, d) for i, d in enumerate(docs + docs[:5])], [i for i in items if len(plain_words(i[1])) != 1]


@pytest.mark.parametrize("set_words", [decontaminate.SET_WORDS, 30])
def test_hits_equal_a_plain_search(spark, set_words):
    docs, items = made_up_texts(3)
    found = decontaminate.find_benchmark(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"), set_words=set_words
    )
    got = {r["doc_id"]: r["hits"] for r in found.collect()}
    for doc_id, text in docs:
        n_words, places, hit_items = plain_hits(text, items)
        assert got[doc_id]["n_words"] == n_words
        assert {k for s in got[doc_id]["spans"] for k in range(s["start"], s["end"])} == places
        assert got[doc_id]["items"] == sorted(hit_items)


def test_digests_of_the_job(spark, scratch):
    docs, items = made_up_texts(4)
    frames = {"documents": spark.createDataFrame(docs, "doc_id long, text string"), "benchmark": spark.createDataFrame(items, "item_id string, text string")}
    for name, df in frames.items():
        df.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    expected = []
    for doc_id, text in docs:
        n_words, places, hit_items = plain_hits(text, items)
        digest = hashlib.sha256(",".join(sorted(hit_items)).encode()).hexdigest()
        expected.append((doc_id, n_words, len(places), len(hit_items), digest, bool(places)))
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert sorted(map(tuple, jobs.benchmark_hits(spark, scratch).select(*columns).collect())) == expected
    assert {r[-1] for r in expected} == {True, False}


def test_a_large_benchmark_takes_no_more_steps_at_once(spark):
    """The plan left to run holds one part of the benchmark, and no documents at all are fine too."""
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(str(i), f"a b {i}") for i in range(12)], "item_id string, text string")

    def python_steps(set_words):
        found = decontaminate.find_benchmark(docs, items, set_words=set_words)
        return found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")

    assert python_steps(12) == python_steps(3) == 2
    assert decontaminate.find_benchmark(docs.where(F.lit(False)), items, set_words=3).collect() == []
