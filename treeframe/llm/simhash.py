"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint is 64 bits, one per majority vote over the hashes of a text's word
shingles. Two fingerprints are linked when they differ in at most ``radius``
bits. Equal fingerprints are collapsed first. The distinct ones are packed into
tiles of equal population count (number of set bits), and only tiles whose
population counts differ by at most ``radius`` are compared, since every other
pair must differ in more bits than that. Within a pair of tiles, numpy compares
all fingerprints by exclusive-or and bit counts. Each pair of tiles returns a
spanning forest of its links, not the links themselves, so large groups of
near copies stay cheap to connect.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeframe.llm.components import connected_components
from treeframe.session import write_table

#: Fingerprints that a tile holds on average, half a megabyte.
TILE_ROWS = 65_536
#: Shingles whose bits are counted at once.
VOTE_ROWS = 65_536


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of ``text`` as a signed 64-bit integer; zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle_words, len(words))
    starts, ends = (ends - lengths)[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    votes = np.zeros(64, np.int64)
    for k in range(0, len(starts), VOTE_ROWS):
        part = zip(starts[k : k + VOTE_ROWS], ends[k : k + VOTE_ROWS])
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in part], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(starts), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint(text: str | Column, shingle_words: int = 4) -> Column:
    """Column of SimHash fingerprints; A-Z count as lower case, words end at ASCII white space."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at most
    ``radius`` differing bits, the row's own included. A NULL or wordless text
    has fingerprint zero and is linked like any other. A row with a NULL id is
    returned and links others, but never names a component, unless the whole
    component has NULL ids. Repeated rows are returned as often as they come.
    An empty table gives an empty result. Other columns are not read.
    """
    prints = write_table(
        docs.select(F.col(f"`{id_col}`").alias("id"), fingerprint(F.col(f"`{text_col}`"), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    distinct = write_table(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), radius))
    linked = roots.select(F.col("node").alias("fingerprint"), "root").union(roots.select("root", "root").distinct())
    linked = write_table(linked.join(distinct, "fingerprint"), "linked-fingerprints")
    smallest = write_table(linked.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-ids")
    linked = linked.join(smallest, "root").select("fingerprint", "component_id")
    components = write_table(
        distinct.join(linked, "fingerprint", "left").select(
            "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
        ),
        "fingerprint-components",
    )
    return prints.join(components, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def linked_fingerprints(distinct: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` has one column of different fingerprints. The edges form a
    spanning forest per pair of tiles.
    """
    (name,) = distinct.columns
    rows = distinct.select(F.col(name).alias("fingerprint"), F.bit_count(name).alias("ones"))
    # At most 65 rows: in how many tiles the fingerprints with so many set bits are split.
    sizes = [(r["ones"], -(-r["n"] // tile_rows)) for r in rows.groupBy("ones").agg(F.count("*").alias("n")).collect()]
    if not sizes:
        return distinct.select(F.col(name).alias("a"), F.col(name).alias("b"))
    sizes = F.broadcast(distinct.sparkSession.createDataFrame(sizes, "ones int, parts long"))
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    tiles = write_table(
        rows.join(sizes, "ones").groupBy("ones", tile.alias("part")).agg(F.collect_list("fingerprint").alias("tile")),
        "fingerprint-tiles",
    )
    # Each tile is sent to every pair it belongs to, as the side with fewer set bits or as the other.
    partner = sizes.select(F.col("ones").alias("other_ones"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other_part"))
    near = F.explode(F.sequence(F.col("ones") - radius, F.col("ones") + radius)).alias("other_ones")
    sent = tiles.select("*", near).join(F.broadcast(partner), "other_ones")
    here, there = F.struct("ones", "part"), F.struct(F.col("other_ones").alias("ones"), F.col("other_part").alias("part"))
    sent = sent.select(F.least(here, there).alias("low"), F.greatest(here, there).alias("high"), "ones", "tile", (here <= there).alias("first"))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("first", ascending=False)
        left, right = (np.asarray(pair["tile"].iloc[k], np.int64).view(np.uint64) for k in (0, -1))
        return pd.DataFrame(_forest(left, right, int(pair["ones"].iloc[-1] - pair["ones"].iloc[0]), radius), columns=["a", "b"])

    return sent.groupBy("low", "high").applyInPandas(compare, "a long, b long")


def _forest(left: np.ndarray, right: np.ndarray, more_ones: int, radius: int) -> np.ndarray:
    """Pairs that span the links between two tiles; ``more_ones``: set bits that the right one has more."""
    upper = np.uint64(32)
    left, right = (x[np.argsort(np.bitwise_count(x >> upper), kind="stable")] for x in (left, right))
    left_ones, right_ones = (np.bitwise_count(x >> upper).astype(np.int64) for x in (left, right))
    nodes, places = np.unique(np.concatenate([left, right]), return_inverse=True)
    left_at, right_at = places[: len(left)], places[len(left) :]
    parent = np.arange(len(nodes))
    slack = (radius - more_ones) // 2
    for ones in np.unique(left_ones):
        # The upper halves' counts can't differ by more either, given the whole difference.
        lo = np.searchsorted(right_ones, ones - slack)
        hi = np.searchsorted(right_ones, ones + more_ones + slack, side="right")
        own = np.flatnonzero(left_ones == ones)
        for i in range(0, len(own), 64):
            rows = own[i : i + 64]
            for j in range(lo, hi, 4096):
                cols = slice(j, min(j + 4096, hi))
                close = np.bitwise_count(left[rows, None] ^ right[None, cols]) <= radius
                if close.any():
                    r, c = np.nonzero(close)
                    _unite(parent, left_at[rows][r], right_at[cols][c])
    root = _roots(parent, np.arange(len(nodes)))
    child = np.flatnonzero(root != np.arange(len(nodes)))
    return np.stack([nodes[child], nodes[root[child]]], axis=1).view(np.int64)


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    root = parent[at]
    while (parent[root] != root).any():
        root = parent[root]
    parent[at] = root
    return root


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a, b = _roots(parent, a), _roots(parent, b)
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        parent[a] = b
