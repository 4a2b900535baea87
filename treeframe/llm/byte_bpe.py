"""Byte-level BPE encoding and decoding, as DuckDB queries inside each partition.

Texts are cut into words by the vocabulary's split pattern. Each different word
of a task is encoded once: its bytes become token-position rows, and a
recursive query joins neighbouring tokens to the merge table and contracts each
word's leftmost pair of the lowest rank, until no word has a pair left. Decoding
joins token ids to the vocabulary and aggregates their bytes in order. Nothing
is shuffled, and a lost task is simply run again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the published rank files cut a text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters that are encoded, and tokens that are decoded, at once.
BLOCK = 1_000_000
DECODED = 250_000
#: Different stretches of text that a task remembers before it starts afresh.
REMEMBERED = 600_000
#: Bytes from which a word's equal pairs are contracted together.
LONG_WORD = 200

# word_bytes(spot, token): spot is word << 32 | position, so that rows in order
# of spot are whole words in order. merges(pair, merged, alone): pair is
# left << 32 | right; merged is both the new token and its rank.
ENCODE_SQL = """
WITH RECURSIVE state(step, spot, token) AS (
    SELECT 0, spot, token FROM word_bytes
    UNION ALL
    (WITH pairs AS (
        SELECT spot, lead(spot) OVER along AS next_spot, token::BIGINT << 32 | lead(token) OVER along AS pair
        FROM state WINDOW along AS (ORDER BY spot)
    ), ranked AS (
        SELECT spot, next_spot, merged::BIGINT << 32 | (spot & 4294967295) AS rank_and_place
        FROM pairs JOIN merges USING (pair)
        WHERE spot >> 32 = next_spot >> 32
    ), best AS (
        SELECT spot >> 32 AS word, min(rank_and_place) AS first_lowest, arg_min(next_spot, rank_and_place) AS absorbed
        FROM ranked GROUP BY word
    )
    SELECT step + 1, spot,
        CASE WHEN (spot & 4294967295) = (first_lowest & 4294967295) THEN (first_lowest >> 32)::INT ELSE token END
    FROM state JOIN best ON spot >> 32 = word
    WHERE spot <> absorbed)
)
SELECT spot, token
FROM state JOIN (SELECT spot >> 32 AS word, max(step) AS last_step FROM state GROUP BY word) ON spot >> 32 = word
WHERE step = last_step
ORDER BY spot
"""

# The same for long words: all copies of the leftmost lowest pair are contracted
# in one step, from the left and without overlap, unless the new token may be
# part of a pair of a still lower rank (alone). Only the latest state is kept.
ENCODE_LONG_SQL = """
WITH RECURSIVE state(spot, token) USING KEY (spot) AS (
    SELECT spot, token FROM word_bytes
    UNION
    (WITH live AS (
        SELECT spot, token FROM recurring.state
        WHERE token >= 0 AND spot >> 32 IN (SELECT spot >> 32 FROM state)
    ), pairs AS (
        SELECT spot, lead(spot) OVER along AS next_spot, row_number() OVER along AS place,
            token::BIGINT << 32 | lead(token) OVER along AS pair
        FROM live WINDOW along AS (ORDER BY spot)
    ), lowest AS (
        SELECT spot, next_spot, place, merged, alone
        FROM pairs JOIN merges USING (pair)
        WHERE spot >> 32 = next_spot >> 32
        QUALIFY merged = min(merged) OVER (PARTITION BY spot >> 32)
    ), runs AS (
        SELECT *, row_number() OVER (PARTITION BY spot >> 32 ORDER BY spot) AS copy FROM lowest
    ), picked AS (
        SELECT spot, next_spot, merged FROM runs
        QUALIFY CASE WHEN alone THEN copy = 1
            ELSE row_number() OVER (PARTITION BY spot >> 32, place - copy ORDER BY spot) % 2 = 1 END
    )
    SELECT spot, merged FROM picked UNION ALL SELECT next_spot, -1 FROM picked)
)
SELECT spot, token FROM state WHERE token >= 0 ORDER BY spot
"""

# tokens(text_no, place, token); vocabulary(token, bytes), each byte written as
# the character of its number.
DECODE_SQL = """
SELECT text_no, string_agg(bytes, '') AS decoded
FROM (SELECT text_no, bytes FROM tokens JOIN vocabulary USING (token) ORDER BY place)
GROUP BY text_no
ORDER BY text_no
"""

# White space as the split pattern's \s has it, which leaves out four control characters.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_SPACES = [chr(c) for c in range(0x3001) if re.match(_SPACE, chr(c))]
#: Words never go on over white space that follows other characters, so these stretches can be cut on their own.
_STRETCHES = re.compile(f"{_SPACE}*{_OTHER}+|{_SPACE}+")
_CUT = re.compile(f"(?<={_OTHER}){_SPACE}")


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file (a base64 token and its rank on each line).

    Without a path, the multilingual vocabulary in the folder ``TOKENIZER_DIR``.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def encode(text: str | Column, ranks: bytes) -> Column:
    """The token ids of a text column, as an array; a NULL or empty text gives an empty one.

    ``ranks`` is the content of a rank file, a few megabytes at most. It must
    hold all single bytes. Special tokens are not known: their strings are text.
    """
    vocabulary = _vocabulary(ranks)
    byte_tokens, merges = np.array([vocabulary[bytes([b])] for b in range(256)], np.int32), _merges(vocabulary)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(byte_tokens, merges)
        for texts in batches:
            for part in _slices(texts, pc.binary_length(texts)):
                yield encoder.encode(part)

    return ids(text)


def decode(ids: str | Column, ranks: bytes) -> Column:
    """The bytes that an array of token ids stands for; NULL or no ids give no bytes.

    Ids that the vocabulary lacks, and NULL ids, stand for nothing.
    """

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with duckdb.connect(config={"threads": 1}) as db:
            vocabulary = _vocabulary(ranks)
            _table(db, "vocabulary", token=list(vocabulary.values()), bytes=[b.decode("latin-1") for b in vocabulary])
            for batch in batches:
                for part in _slices(batch, pc.list_value_length(batch), DECODED):
                    yield _decode(db, part)

    return decoded(ids)


def _vocabulary(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}


def _slices(rows: pa.Array, sizes: pa.Array, most: int = BLOCK) -> Iterator[pa.Array]:
    """The rows in parts of about ``most`` in size, so that what is made of a part stays small."""
    part = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(rows)]
    return (rows.slice(a, b - a) for a, b in zip(edges, edges[1:]))


def _merges(vocabulary: dict[bytes, int]) -> dict[str, np.ndarray]:
    """Columns of the merge table: all pairs of tokens that make another token."""
    merges = [
        (vocabulary[token[:k]], vocabulary[token[k:]], merged)
        for token, merged in vocabulary.items()
        for k in range(1, len(token))
        if token[:k] in vocabulary and token[k:] in vocabulary
    ]
    left, right, merged = np.array(merges or [(-1, -1, -1)], np.int64).T
    alone = np.union1d(left[merged < left], right[merged < right])
    return {"pair": left << 32 | right, "merged": merged.astype(np.int32), "alone": np.isin(merged, alone)}


def _table(db: duckdb.DuckDBPyConnection, name: str, **columns) -> None:
    db.register("given", pa.table(columns))
    db.execute(f"CREATE OR REPLACE TABLE {name} AS FROM given")
    db.unregister("given")


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class _Encodings:
    """Keys and the tokens that each stands for."""

    def __init__(self) -> None:
        self.number: dict[str, int] = {}
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.int32)

    def add(self, keys: list[str], sizes: np.ndarray, tokens: np.ndarray) -> None:
        self.number.update(zip(keys, range(len(self.number), len(self.number) + len(keys))))
        self.starts = np.concatenate([self.starts, len(self.tokens) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.tokens = np.concatenate([self.tokens, tokens])

    def of(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens each key has, and all their tokens in order."""
        at = np.fromiter(map(self.number.__getitem__, keys), np.int64, len(keys))
        return self.sizes[at], self.tokens[_gather(self.starts[at], self.sizes[at])]


class _Encoder:
    def __init__(self, byte_tokens: np.ndarray, merges: dict[str, np.ndarray]) -> None:
        self.split = regex.compile(SPLIT_PATTERN)
        self.db = duckdb.connect(config={"threads": 1})
        self.byte_tokens = byte_tokens
        _table(self.db, "merges", **merges)
        self.forget()

    def forget(self) -> None:
        self.known = _Encodings()

    def encode(self, texts: pa.Array) -> pa.Array:
        counts, parts = np.zeros(len(texts), np.int64), []
        for owners, sizes, stretches in _blocks(texts):
            self._learn(stretches)
            n, tokens = self.known.of(stretches)
            ends = np.concatenate([[0], np.cumsum(n)])[np.cumsum(sizes)]
            np.add.at(counts, owners, np.diff(ends, prepend=0))
            parts.append(tokens)
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *parts]))

    def _learn(self, stretches: list[str]) -> None:
        if len(self.known.number) > REMEMBERED:
            self.forget()
        new = list(set(stretches) - self.known.number.keys())
        if not new:
            return
        cut = [self.split.findall(s[1:] if s[0] == " " else " " + s) for s in new]
        # A stretch of one word has that word's name, so it is encoded and kept once.
        cut = [[s] if len(ws) == 1 else [_name(w) for w in ws] for s, ws in zip(new, cut)]
        words = list({w for ws in cut for w in ws} - self.known.number.keys())
        coded = [(w[1:] if w[0] == " " else " " + w).encode() for w in words]
        for long in (False, True):
            own = [k for k, w in enumerate(coded) if (len(w) >= LONG_WORD) == long]
            if own:
                sizes, tokens = self._contract([coded[k] for k in own], ENCODE_LONG_SQL if long else ENCODE_SQL)
                self.known.add([words[k] for k in own], sizes, tokens)
        joined = [k for k, ws in enumerate(cut) if len(ws) > 1]
        n, tokens = self.known.of([w for k in joined for w in cut[k]])
        ends = np.concatenate([[0], np.cumsum(n)])[np.cumsum([len(cut[k]) for k in joined], dtype=np.int64)]
        self.known.add([new[k] for k in joined], np.diff(ends, prepend=0), tokens)

    def _contract(self, words: list[bytes], query: str) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), sizes)
        spot = word << 32 | _gather(np.zeros(len(words), np.int64), sizes)
        _table(self.db, "word_bytes", spot=spot, token=self.byte_tokens[np.frombuffer(b"".join(words), np.uint8)])
        found = self.db.execute(query).fetchnumpy()
        return np.bincount(found["spot"] >> 32, minlength=len(words)), found["token"].astype(np.int32)


def _blocks(texts: pa.Array) -> Iterator[tuple[list[int], list[int], list[str]]]:
    """Stretches of about ``BLOCK`` characters in all, with the number of their text and how many it has there.

    Most begin with a space, so that one is left out; the others get one before them instead.
    """
    owners, sizes, stretches, length = [], [], [], 0
    for number, text in enumerate(texts):
        text, start = text.as_py() or "", 0
        while start < len(text):
            cut = _CUT.search(text, start + BLOCK) if len(text) - start > BLOCK else None
            end = cut.start() if cut else len(text)
            found = _stretches(text[start:end])
            owners.append(number)
            sizes.append(len(found))
            stretches += found
            length, start = length + end - start, end
            if length >= BLOCK:
                yield owners, sizes, stretches
                owners, sizes, stretches, length = [], [], [], 0
    if stretches:
        yield owners, sizes, stretches


def _name(stretch: str) -> str:
    """What a stretch of text is remembered by: one space before it is left out, or added if it has none."""
    return stretch[1:] if len(stretch) > 1 and stretch[0] == " " and stretch[1] != " " else " " + stretch


def _stretches(text: str) -> list[str]:
    if any(space + " " in text for space in _SPACES) or text[0] == " " or text[-1] == " ":
        return [_name(s) for s in _STRETCHES.findall(text)]
    found = text.split(" ")
    found[0] = " " + found[0]
    return found


def _decode(db: duckdb.DuckDBPyConnection, batch: pa.Array) -> pa.Array:
    sizes = np.diff(batch.offsets.to_numpy()) if len(batch) else np.zeros(0, np.int64)
    sizes = np.where(batch.is_valid().to_numpy(zero_copy_only=False), sizes, 0)
    tokens, owner = batch.flatten(), np.repeat(np.arange(len(batch)), sizes)
    texts: list[list[bytes]] = [[] for _ in range(len(batch))]
    for k in range(0, len(tokens), DECODED):
        part = tokens[k : k + DECODED]
        _table(db, "tokens", text_no=owner[k : k + DECODED], place=np.arange(len(part)), token=part)
        for number, text in db.execute(DECODE_SQL).fetchall():
            texts[number].append(text.encode("latin-1"))
    return pa.array(map(b"".join, texts), pa.binary(), size=len(texts))
