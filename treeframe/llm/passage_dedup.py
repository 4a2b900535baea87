"""Repeated passages, found by content-defined chunking.

A gear hash rolls over each text's bytes, and a chunk ends where the hash is the
lowest for ``REACH`` bytes around. So ends depend on the text nearby alone: an
insertion changes the chunks it touches and none after them, and a passage is
cut alike wherever it stands. Chunks are deduplicated by digest over all
documents. A run of repeated chunks is the core of a repeated passage. Its first
and last bytes share their chunks with other text, so both ends are found by
comparing with the text around another copy. Passages that are long enough
count; the document with the smallest id keeps its copy, the others lose theirs.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeframe.session import write_table

#: Bytes on either side over which the hash at a chunk's end is the lowest. Chunks are about twice as long.
REACH = 20
#: Bytes that the rolling hash sees.
_SEEN = 16
#: Bytes of a text that are chunked at once.
_PART = 4_000_000

_GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


def chunk_ends(raw: bytes) -> np.ndarray:
    """Where the chunks of a UTF-8 text end, the text's end included; no chunk of an empty text."""
    found, around = [], _SEEN + REACH
    for k in range(0, len(raw), _PART):
        start = max(0, k - around)
        part = np.frombuffer(raw, np.uint8, min(len(raw), k + _PART + REACH + 1) - start, start)
        ends = _lowest(_rolling(part)) + start + 1
        found.append(ends[(ends > k) & (ends <= k + _PART) & (ends < len(raw))])
    ends = np.concatenate([*found, [len(raw)] if raw else []]).astype(np.int64)
    text = np.frombuffer(raw, np.uint8)
    while len(inside := np.flatnonzero((ends < len(raw)) & ((text[np.minimum(ends, len(raw) - 1)] & 0xC0) == 0x80))):
        ends[inside] += 1  # not within a character
    return ends


def _rolling(part: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the gear values of the last bytes, each shifted by its distance."""
    h = _GEAR[part]
    for step in (1, 2, 4, 8):
        h[step:] += h[:-step] << np.uint32(step)
    return h


def _lowest(h: np.ndarray) -> np.ndarray:
    """Places whose value is below the ``REACH`` before and at most those after, and that have as many."""
    if len(h) < 2 * REACH + 1 + _SEEN:
        return np.zeros(0, np.int64)
    low, span = h, 1
    while span < REACH:
        step = min(span, REACH - span)
        low, span = np.minimum(low[:-step], low[step:]), span + step
    at = np.arange(REACH, len(h) - REACH)
    at = at[(h[at] < low[at - REACH]) & (h[at] <= low[at + 1])]
    return at[at >= _SEEN - 1 + REACH]


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 160) -> DataFrame:
    """(id, text, n_shared_bytes, n_cut_bytes) for every row of ``docs``.

    ``n_shared_bytes`` are in passages of at least ``min_bytes`` that other
    documents have too, ``n_cut_bytes`` those of them that were cut from ``text``
    because a document with a smaller id keeps them. Passages begin and end with
    whole words. Copies inside one document stay. Rows equal in id and text are
    one document and have one result. A NULL id sorts first; a NULL text stays
    NULL. Other columns are not read. An empty table gives an empty result.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    docs = docs.withColumn("key", F.xxhash64("id", "text"))

    @F.pandas_udf("array<struct<start: int, end: int, digest: long>>")
    def chunks(texts: pd.Series) -> pd.Series:
        return pd.Series([_chunks(t) for t in texts], dtype="object")

    each = write_table(docs.select("id", "key", F.explode(chunks("text")).alias("c")).select("id", "key", "c.*"), "chunks")
    owner = F.struct("id", "key", "start", "end")
    owners = each.groupBy("digest").agg(F.min(owner).alias("first"), F.max(owner).alias("last"))
    repeated = write_table(owners.where(F.col("first.key") != F.col("last.key")), "repeated-chunks")

    keeps = F.col("key") == F.col("first.key")
    shared = each.join(repeated.select("digest", "first"), "digest").select("key", F.struct("start", "end", "digest", keeps.alias("keeps")).alias("c"))

    @F.pandas_udf(f"array<struct<start: int, end: int, keeps: boolean, {_EDGE}>>")
    def edges(shared: pd.Series) -> pd.Series:
        return pd.Series([_edges(chunks) for chunks in shared], dtype="object")

    shared = shared.groupBy("key").agg(F.sort_array(F.collect_set("c")).alias("shared"))
    runs = write_table(shared.select("key", F.explode(edges("shared")).alias("run")).select("key", "run.*"), "repeated-runs")

    # A document compares with the keeper's copy, the keeper with the last one.
    edge = ["digest", "after", "keeps"]
    other = F.when(F.col("keeps"), F.col("last")).otherwise(F.col("first"))
    asked = runs.select(edge).distinct().join(repeated, "digest").select(*edge, other.alias("other"))
    asked = asked.select(F.col("other.key").alias("key"), F.struct(*edge, "other.start", "other.end").alias("edge"))

    @F.pandas_udf(f"array<struct<{_EDGE}, keeps: boolean, near: string>>")
    def surroundings(texts: pd.Series, asked: pd.Series) -> pd.Series:
        return pd.Series([_surroundings(t, edges) for t, edges in zip(texts, asked)], dtype="object")

    near = docs.join(asked.groupBy("key").agg(F.collect_list("edge").alias("asked")), "key")
    near = near.select(F.explode(surroundings("text", "asked")).alias("n")).select("n.*").groupBy(edge).agg(F.min("near").alias("near"))
    found = runs.join(near, edge).groupBy("key").agg(F.collect_set(F.struct("start", "end", "keeps", "after", "near")).alias("runs"))

    @F.pandas_udf("text string, n_shared_bytes long, n_cut_bytes long")
    def without(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(t, r, min_bytes) for t, r in zip(texts, runs)], columns=["text", "n_shared_bytes", "n_cut_bytes"])

    joined = docs.join(found, "key", "left")
    return joined.select(F.col("id").alias(id_col), without("text", "runs").alias("found")).select(id_col, "found.*")


#: One end of a run: its outermost chunk, and whether the text after it is meant or that before it.
_EDGE = "digest: long, after: boolean"
#: Letters and digits of scripts that put spaces between words.
_LETTERS = r"[^\W_\u0e00-\u0eff\u2e80-\U0010ffff]+"


def _chunks(text: str | None) -> list[tuple[int, int, int]]:
    raw = (text or "").encode()
    ends = chunk_ends(raw).tolist()
    digest = lambda a, b: xxhash.xxh3_64_intdigest(raw[a:b]) - 2**63
    return [(a, b, digest(a, b)) for a, b in zip([0, *ends], ends) if b > a]


def _edges(shared: list) -> list[tuple]:
    """Both ends of each run of neighbouring chunks that are all kept here, or all kept elsewhere."""
    runs = []
    for c in shared:
        if runs and runs[-1][-1]["end"] == c["start"] and runs[-1][-1]["keeps"] == c["keeps"]:
            runs[-1].append(c)
        else:
            runs.append([c])
    return [(r[0]["start"], r[-1]["end"], r[0]["keeps"], r[k]["digest"], after) for r in runs for k, after in ((0, False), (-1, True))]


def _surroundings(text: str, asked: list) -> list[tuple]:
    """The text beside chunks, as far as a passage can go on without sharing another chunk."""
    raw = text.encode()
    ends, found = np.append(0, chunk_ends(raw)), []
    for e in asked:
        if e["after"]:
            to = ends[min(np.searchsorted(ends, e["end"], "right"), len(ends) - 1)] + REACH + 4
            near = raw[e["end"] : to]
        else:
            to = ends[max(np.searchsorted(ends, e["start"]) - 1, 0)] - REACH - _SEEN - 4
            near = raw[max(to, 0) : e["start"]]
        found.append((e["digest"], e["after"], e["keeps"], near.decode(errors="ignore")))
    return found


def _without(text: str | None, runs: list | None, min_bytes: int) -> tuple[str | None, int, int]:
    if text is None or runs is None:
        return text, 0, 0
    raw, spans = text.encode(), {}
    for r in runs:
        span = spans.setdefault((r["start"], r["end"], r["keeps"]), [r["start"], r["end"]])
        size = len(r["near"].encode())
        if r["after"]:
            ours = raw[r["end"] : r["end"] + size].decode(errors="ignore")
            span[1] += len(os.path.commonprefix([ours, r["near"]]).encode())
        else:
            ours = raw[max(r["start"] - size, 0) : r["start"]].decode(errors="ignore")
            span[0] -= len(os.path.commonprefix([ours[::-1], r["near"][::-1]]).encode())
    whole = [(*_whole_words(raw, a, b), keeps) for (_, _, keeps), (a, b) in spans.items()]
    long = sorted((a, b, keeps) for a, b, keeps in whole if b - a >= min_bytes)
    cut = _union((a, b) for a, b, keeps in long if not keeps)
    parts, at = [], 0
    for a, b in cut:
        parts.append(raw[at:a])
        at = b
    size = lambda spans: sum(b - a for a, b in spans)
    return b"".join([*parts, raw[at:]]).decode(), size(_union((a, b) for a, b, _ in long)), size(cut)


def _whole_words(raw: bytes, a: int, b: int) -> tuple[int, int]:
    """The span without a word's part at either end (other text may begin with the same letters by chance) and without white space before it."""
    inside = raw[a:b].decode()
    if re.search(_LETTERS + r"\Z", raw[max(a - 4, 0) : a].decode(errors="ignore")) and (word := re.match(_LETTERS, inside)):
        a += len(word[0].encode())
    if re.match(_LETTERS, raw[b : b + 4].decode(errors="ignore")):
        last = len(inside)
        while last and re.match(_LETTERS, inside[last - 1]):
            last -= 1
        b -= len(inside[last:].encode())
    b = max(a, b)
    return b - len(raw[a:b].lstrip()), b


def _union(spans) -> list[tuple[int, int]]:
    """Sorted spans, with overlapping ones joined."""
    joined = []
    for a, b in spans:
        if joined and a <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(b, joined[-1][1]))
        else:
            joined.append((a, b))
    return joined
