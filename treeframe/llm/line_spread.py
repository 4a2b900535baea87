"""Boilerplate lines, found by how many sites they are spread over.

A HyperLogLog sketch per line hash counts the sites that hold the line; sketches
merge in the aggregation, so a line that is everywhere costs no more than others
after the first step. Different texts that hold it are counted alike, so a text
copied to many sites doesn't make boilerplate of its own lines. Lines whose
estimate is near the threshold get an exact distinct count. What is spread over
enough sites is cut from all documents. Everything is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeframe.session import write_table

#: Estimates within this share of the threshold are counted exactly: six standard errors of the sketch.
NEAR = 0.1
#: Logarithm of a sketch's size.
SKETCH_BITS = 12

_HASH = ["hash_a", "hash_b"]


def _hashes(text: Column, names: list[str]) -> list[Column]:
    """Two independent 64-bit hashes, which together name a text."""
    return [F.xxhash64(text).alias(names[0]), F.xxhash64(F.lit(1), text).alias(names[1])]


def _lines(docs: DataFrame, *keep: str) -> DataFrame:
    """A row per line that has a character other than white space."""
    lines = docs.select(*keep, F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return lines.where(F.col("line").rlike(r"\S")).select(*keep, "place", *_hashes(F.col("line"), _HASH))


def spread_lines(docs: DataFrame, text_col: str = "text", site_col: str = "source", min_sites: int = 10) -> DataFrame:
    """(hash_a, hash_b) of each line that at least ``min_sites`` different sites and as many different texts have.

    NULL sites count as one.
    """
    text, site = F.col(f"`{text_col}`"), F.coalesce(F.col(f"`{site_col}`").cast("string"), F.lit(""))
    counted = ["site", "content"]
    lines = _lines(docs.select(text.alias("text"), site.alias("site"), F.xxhash64(text).alias("content")), *counted)
    sketches = lines.groupBy(*_HASH).agg(*(F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(SKETCH_BITS))).alias(c) for c in counted))
    likely = write_table(sketches.where(F.least(*counted) >= min_sites * (1 - NEAR)), "likely-lines")
    spread = likely.select(*_HASH)
    for c in counted:
        near = likely.where(F.col(c) <= min_sites * (1 + NEAR)).select(*_HASH)
        exact = lines.join(near, _HASH, "left_semi").groupBy(*_HASH, c).count().groupBy(*_HASH).agg(F.count("*").alias("n"))
        spread = spread.join(exact.where(F.col("n") < min_sites), _HASH, "left_anti")
    return spread


def cut_spread_lines(
    docs: DataFrame, text_col: str = "text", site_col: str = "source", min_sites: int = 10, out: str | None = None,
) -> DataFrame:
    """``docs`` with spread lines cut from the text, all rows and columns kept.

    A document without any line of its own, whose lines are all spread, is a copy
    and not a page with boilerplate, and stays as it is (document deduplication
    judges it). Lines of white space alone are never cut,
    and a NULL text stays NULL. With ``out``, that column gets the number of lines
    cut; an existing one is replaced.
    """
    spread = write_table(spread_lines(docs, text_col, site_col, min_sites), "spread-lines")
    key = ["__text_a", "__text_b"]
    text = F.col(f"`{text_col}`")
    contents = docs.select(text.alias("text"), *_hashes(text, key))
    # Copies of a text lose the same lines, so places are gathered once per text.
    places = _lines(contents, *key).join(spread, _HASH, "left_semi").groupBy(*key).agg(F.sort_array(F.collect_set("place")).alias("__cut"))
    found = docs.select("*", *_hashes(text, key)).join(write_table(places, "cut-places"), key, "left").drop(*key)
    lines = found.withColumn("__lines", F.when(F.col("__cut").isNotNull(), F.split(text, "\n")))
    # The runs of lines between those cut.
    runs = F.zip_with(
        F.concat(F.array(F.lit(-1)), "__cut"),
        F.concat("__cut", F.array(F.size("__lines"))),
        lambda a, b: F.slice("__lines", a + 2, b - a - 1),
    )
    rest = lines.withColumn("__rest", F.array_join(F.flatten(runs), "\n")).drop("__lines")
    cut = F.coalesce(F.col("__rest").rlike(r"\S"), F.lit(False))
    if out:
        rest = rest.withColumn(out, F.when(cut, F.size("__cut")).otherwise(0))
    return rest.withColumn(text_col, F.when(cut, F.col("__rest")).otherwise(text)).drop("__cut", "__rest")
