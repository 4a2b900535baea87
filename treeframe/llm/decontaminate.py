"""Benchmark decontamination: find test passages in training documents and cut them out.

The n-grams of the test texts become a hash set that every task holds. Each
document's token windows are looked up in it, all at once in numpy, and every
hit is verified word by word. Test sets are small; if one is larger than
``SET_WORDS``, it is taken in parts of that size. The hits of one part are written to the
checkpoint folder before the next is looked up, so a task holds one part, however many there are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeframe.session import materialize

#: Words of test text that one set holds at most (but always at least one item).
SET_WORDS = 5_000_000

HITS = "struct<n_words: long, spans: array<struct<start: int, end: int>>, items: array<string>>"

#: Bytes of a text as words are cut from them: ASCII letters in lower case and digits stay, other ASCII separates.
_NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = 10, out: str = "hits", set_words: int = SET_WORDS,
) -> DataFrame:
    """``docs`` with a column ``out``: number of words, word spans hit, and ids of the items they come from.

    Texts are compared as lower-case words of ASCII letters, digits and non-ASCII
    characters. An item's windows are all runs of ``window`` words, or the whole
    item if it is shorter. Spans are word positions, end exclusive, in order and
    apart. Items without words, and NULL texts, hit nothing; an item with a NULL
    id hits, but is not listed. An existing column ``out`` is replaced. An empty
    benchmark leaves every document clean.
    """
    parts = _parts(benchmark.select(F.col(f"`{item_id}`").cast("string"), F.col(f"`{item_text}`")), set_words)
    text = F.col(f"`{text_col}`")
    docs = docs.withColumn(out, _scan(text, next(parts), window))
    for items in parts:
        docs = materialize(docs)
        docs = docs.withColumn(out, _union(F.col(f"`{out}`"), _scan(text, items, window)))
    return docs


def remove_spans(text: str | Column, hits: str | Column) -> Column:
    """The text without the words that are hit; what stands between other words stays."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, found: pd.DataFrame) -> pd.Series:
        return pd.Series([_cut(t, s) for t, s in zip(texts, found["spans"])], dtype="object")

    return cleaned(text, hits)


def _parts(benchmark: DataFrame, set_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items in lists of bounded size; only one list is held at a time."""
    part, size, any_part = [], 0, False
    for item, text in benchmark.toLocalIterator():
        own = words(text)
        if part and size + len(own) > set_words:
            yield part
            part, size, any_part = [], 0, True
        if own:
            part.append((item, own))
            size += len(own)
    if part or not any_part:
        yield part


def _scan(text: Column, items: list, window: int) -> Column:
    @F.pandas_udf(HITS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = _Windows(items, window)
        for texts in batches:
            yield pd.DataFrame([index.hits(words(t)) for t in texts], columns=["n_words", "spans", "items"])

    return scan(text)


def _union(a: Column, b: Column) -> Column:
    """Hits of two sets of items in the same text."""

    @F.pandas_udf(HITS)
    def joined(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        spans = [_merged([(s["start"], s["end"]) for s in [*x, *y]]) for x, y in zip(a["spans"], b["spans"])]
        items = [sorted({*x, *y}) for x, y in zip(a["items"], b["items"])]
        return pd.DataFrame({"n_words": a["n_words"], "spans": spans, "items": items})

    return joined(a, b)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


class _Windows:
    """All windows of some items, by their length and hash."""

    def __init__(self, items: list, window: int) -> None:
        by_length: dict[int, dict[int, dict[tuple, set]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        for item, own in items:
            n = min(window, len(own))
            for k, h in enumerate(_hashes(_word_hashes(own), n).tolist()):
                by_length[n][h][tuple(own[k : k + n])].add(item)
        self.by_length = [(n, np.array(sorted(found), np.int64), found) for n, found in by_length.items()]

    def hits(self, own: list[bytes]) -> tuple[int, list, list]:
        spans, items, hashed = [], set(), _word_hashes(own)
        for n, known, found in self.by_length:
            if len(own) < n:
                continue
            hashes = _hashes(hashed, n)
            at = np.searchsorted(known, hashes)
            for k in np.flatnonzero(known[np.minimum(at, len(known) - 1)] == hashes).tolist():
                if held := found[int(hashes[k])].get(tuple(own[k : k + n])):
                    spans.append((k, k + n))
                    items |= held
        return len(own), _merged(spans), sorted(items - {None})


def _word_hashes(own: list[bytes]) -> np.ndarray:
    # Python's own hash: it differs between processes, but each process also hashes the items.
    return np.fromiter(map(hash, own), np.int64, len(own))


def _hashes(hashed: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` words."""
    total = np.zeros(len(hashed) - n + 1, np.int64)
    for k in range(n):
        total = total * np.int64(0x5851F42D4C957F2D) + hashed[k : k + len(total)]
    return total


def _cut(text: str | None, spans: list) -> str | None:
    if text is None or not len(spans):
        return text
    raw = text.encode()
    mark = np.frombuffer(raw.translate(_NORMAL), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mark, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    parts, at = [], 0
    for span in spans:
        parts.append(raw[at : starts[span["start"]]])
        at = ends[span["end"] - 1]
    return b"".join([*parts, raw[at:]]).decode()
