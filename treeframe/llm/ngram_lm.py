"""Language-model scores of documents, by a trigram model of the whole corpus.

The corpus is turned into blocks: some millions of tokens as numbers, with the
block's own word list. Blocks ask shards: each shard holds a range of words,
pairs or triples, adds up the counts of all blocks, and answers each block's list.
A shard of pairs or triples keeps its part of the model as a compact trie. Questions
name frequent words by number, which takes few bits and tells them apart for certain;
rarer words go by 32 bits of their hash, and contexts with such words by 40 bits. So the model is as
large as the corpus makes it, and no task, nor the driver, holds all of it.

The model gives word w after u and v the chance (c(uvw) + M * P(w|v)) / (c(uv) + M),
with M = MASS and P(w|v) = (c(vw) + M * P(w)) / (c(v) + M), so a context weighs more
the more often it was seen. P(w) = (c(w) + 0.5) / (N + 0.5 * (V + 1)) is the chance
of w alone. The first word of a text has only the text's start before it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeframe.llm.ngram_trie import PairTrie, count_of
from treeframe.session import write_table

#: Tokens in a block (a text is cut where a block is full).
BLOCK_TOKENS = 1_000_000
#: Questions that a shard gets, about. A context more frequent than this is spread over several shards.
SHARD_KEYS = 1_000_000
#: Weight of the chance after a shorter context, in counts of the longer one.
MASS = 10.0
#: The most frequent words, about, that questions name by number instead of by hash. A number has less than 24 bits.
NUMBERED = 262_144
#: Bytes of a text that are cut into words at once.
_PART = 4_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Stands before a text's start; no word has a space.
_OUTSIDE = b" "
#: Bits that a context's hash is cut by inside its shard; 40 are left.
_CUT = 24
_OUTSIDE_HASH = np.uint64(xxhash.xxh64_intdigest(_OUTSIDE))


def score(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are words between ASCII white space, A-Z in lower case, then one end
    of text. The model learns from rows for which ``learn`` is true. Scores are
    sums of log10 chances, of words alone (base) and after the two before them.
    A NULL text is empty and has its end only. Without any row to learn from,
    every token has chance 1. Repeated rows are all returned; other columns are
    not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(f"`{text_col}`").alias("text"))
    schema = f"block long, ids array<{kind}>, numbers array<long>, sizes array<int>, learns array<boolean>, tokens binary, words binary, n_words long"
    blocks = write_table(rows.mapInArrow(_blocks, schema), "token-blocks")
    n_words, n_tokens = blocks.agg(F.sum("n_words"), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda n, size: n + size))).first()

    word_shards = int((n_words or 0) // SHARD_KEYS) + 1
    asked = blocks.select("block", "sizes", "learns", "tokens", "words").mapInPandas(_word_questions(word_shards), _QUESTIONS)
    words = write_table(asked.groupBy("shard").applyInPandas(_word_counts(NUMBERED // word_shards + 1), "block long, shard int, answer binary, tokens long, words long, frequent binary, common binary"), "word-counts")
    totals = words.where("block < 0")
    # Few rows: one per shard, with the words that alone fill a shard of pairs, and its share of the numbered words.
    seen = totals.collect()
    train_tokens, vocabulary = sum(r["tokens"] for r in seen), sum(r["words"] for r in seen)
    frequent, common = (
        np.concatenate([np.zeros((0, 2), np.uint64), *(np.frombuffer(r[name], np.uint64).reshape(-1, 2) for r in seen)]) for name in ("frequent", "common")
    )
    frequent = frequent[np.argsort(frequent[:, 0])]
    numbered = common[np.lexsort((common[:, 0], ~common[:, 1]))][:NUMBERED, 0]

    shards = int((n_tokens or 0) // SHARD_KEYS) + 1
    asked = blocks.select("block", "sizes", "learns", "tokens", "words").mapInPandas(_gram_questions(shards, frequent, numbered), _QUESTIONS)
    grams = asked.groupBy("shard").applyInPandas(_answer_grams, "block long, shard int, answer binary")
    answers = words.where("block >= 0").select("block", F.lit("words").alias("of"), "shard", "answer").unionByName(grams.withColumn("of", F.lit("grams")))

    finish = _scores(word_shards, shards, frequent, numbered, train_tokens, vocabulary)
    schema = f"id {kind}, number long, n_tokens long, n_known long, base_score double, score double"
    parts = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(finish, schema)
    sums = parts.groupBy("number").agg(F.first("id").alias(id_col), *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    return sums.select(id_col, "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


_QUESTIONS = "shard int, block long, contexts binary, runs binary, words binary, counts binary"


def _parts(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, some at a time, and b'' for its end."""
    raw, start = (text or "").encode().lower(), 0
    while len(raw) - start > _PART:
        end = start + _PART
        while end < len(raw) and not raw[end : end + 1].isspace():
            end += 1
        yield raw[start:end].split()
        start = end
    yield [*raw[start:].split(), b""]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece of a text is its tokens after two more, the tokens that they follow."""
    first, number, block, held, b = TaskContext.get().partitionId() << 40, 0, 0, 0, _Open()
    for batch in batches:
        kind = batch.schema.field("id").type
        for key, learn, text in zip(*(batch.column(c) for c in ("id", "learn", "text"))):
            before = [_OUTSIDE, b""]
            for words in _parts(text.as_py()):
                b.add(key.as_py(), first + number, learn.as_py(), [*before, *words])
                held, before = held + len(words), [*before, *words[-2:]][-2:]
                if held >= BLOCK_TOKENS:
                    yield b.row(first + block, kind)
                    block, held, b = block + 1, 0, _Open()
            number += 1
    if held:
        yield b.row(first + block, kind)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as all their first bytes, then all their second ones and so on, compressed: Spark handles far fewer bytes."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpacked(raw: bytes, kind=np.uint32) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


class _Open:
    """A block that is being filled."""

    def __init__(self) -> None:
        self.index: dict[bytes, int] = defaultdict(count().__next__)
        self.pieces: list[tuple] = []
        self.tokens: list[np.ndarray] = []

    def add(self, key, number: int, learn: bool, words: list[bytes]) -> None:
        self.pieces.append((key, number, len(words), learn))
        self.tokens.append(np.fromiter(map(self.index.__getitem__, words), np.uint32, len(words)))

    def row(self, block: int, kind: pa.DataType) -> pa.RecordBatch:
        """The words are listed by count, and those with equal counts by hash: so small numbers and small differences prevail."""
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.index), np.uint64, len(self.index))
        tokens = np.concatenate(self.tokens)
        order = np.lexsort((hashes, -np.bincount(tokens, minlength=len(hashes))))
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order), dtype=np.uint32)
        lists = [pa.array([list(x)], pa.list_(k)) for x, k in zip(zip(*self.pieces), (kind, pa.int64(), pa.int32(), pa.bool_()))]
        binary = [pa.array([x], pa.binary()) for x in (_packed(place[tokens]), _packed(np.diff(hashes[order], prepend=np.uint64(0))))]
        names = ["block", "ids", "numbers", "sizes", "learns", "tokens", "words", "n_words"]
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), *lists, *binary, pa.array([len(hashes)], pa.int64())], names)


class _Block:
    """A block's tokens by number in its word list, and the places of the scored ones."""

    def __init__(self, row) -> None:
        self.words = np.cumsum(_unpacked(row.words, np.uint64))
        self.tokens, sizes = _unpacked(row.tokens), np.asarray(row.sizes, np.int64)
        scored, starts = np.ones(len(self.tokens), bool), np.cumsum(sizes) - sizes
        scored[starts] = scored[starts + 1] = False
        self.at, self.sizes = np.flatnonzero(scored), sizes - 2
        self.token = self.tokens[self.at]
        self.learn = np.repeat(np.asarray(row.learns, bool), self.sizes)

    def sort(self, numbered: np.ndarray) -> np.ndarray:
        """Put the word list in the order of the words' names, so that lists of grams compress well; return where each word was."""
        names, known = _names(self.words, numbered)
        order = np.argsort(names, kind="stable")
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order), dtype=np.uint32)
        self.words, self.names, self.known = self.words[order], names[order], known[order]
        self.tokens, self.token = place[self.tokens], place[self.token]
        return order

    def grams(self, frequent: np.ndarray) -> Iterator[_Grams]:
        """Different pairs (those of all neighbours, since they are contexts too), then triples."""
        ways = _ways(self.words, frequent)
        first, second, pair = _different(self.tokens[:-1], self.tokens[1:])
        before = pair[self.at - 2]
        yield _Grams(first, second, self.words, ways, pair[self.at - 1], self.learn, before)
        del pair
        context, word, triple = _different(before, self.token)
        inside = (self.words != _OUTSIDE_HASH)[self.tokens[self.at - 2]]
        keys = self.words[first] * _MIX
        keys += self.words[second]
        yield _Grams(context, word, keys, np.minimum(ways[first], ways[second]), triple, self.learn & inside)


class _Grams(NamedTuple):
    """Different pairs or triples: numbers of context and last word. By the context's number: its hash, and over how many shards it is spread."""

    context: np.ndarray
    word: np.ndarray
    keys: np.ndarray
    ways: np.ndarray
    #: For each scored token, the one that ends with it, and whether it is learned.
    of: np.ndarray
    learn: np.ndarray
    #: For each scored token, the pair before it.
    before: np.ndarray | None = None

    def shards(self, words: np.ndarray, shards: int) -> np.ndarray:
        keys = ((words * _MIX) >> np.uint64(40))[self.word]
        keys %= self.ways[self.context]
        keys += self.keys[self.context]
        return _shards(keys, shards)


def _different(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of neighbours in two lists, in order, and which of them stands at each place. Four bytes a number keep blocks small."""
    both = a.astype(np.uint64)
    both <<= np.uint64(32)
    both |= b
    order = np.argsort(both)
    both = both[order]
    new = np.concatenate([[True], both[1:] != both[:-1]])[: len(both)]
    place = np.empty(len(both), np.uint32)
    place[order] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
    del order
    both = both[new]
    return (both >> np.uint64(32)).astype(np.uint32), both.astype(np.uint32), place


def _shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return (((keys * _MIX) >> np.uint64(33)) % np.uint64(shards)).astype(np.min_scalar_type(shards))


def _ways(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Over how many shards what follows a word is spread: as many as its count fills."""
    if not len(frequent):
        return np.ones(len(words), np.uint64)
    at = np.minimum(np.searchsorted(frequent[:, 0], words), len(frequent) - 1)
    return np.where(frequent[at, 0] == words, frequent[at, 1] // np.uint64(SHARD_KEYS) + np.uint64(1), np.uint64(1))


def _by_shard(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that has keys, with their places in order."""
    order = np.argsort(shard, kind="stable")
    starts, sizes = _runs(shard[order])
    for a, n in zip(starts, sizes):
        yield int(shard[order[a]]), order[a : a + n]


def _words_by_shard(words: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that has words, with their places in the order of their hashes, whose differences take fewer bits."""
    order = np.argsort(words)
    for s, at in _by_shard(_shards(words[order], shards)):
        yield s, order[at]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places where equal neighbours begin, and how many they are."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
    return starts, np.diff(np.append(starts, len(values)))


def _word_questions(shards: int):
    def ask(batches):
        for batch in batches:
            for row in batch.itertuples():
                b = _Block(row)
                counts = np.bincount(b.token[b.learn], minlength=len(b.words)).astype(np.uint32)
                found = [(s, row.block, b"", b"", _packed(np.diff(b.words[at], prepend=np.uint64(0))), _packed(counts[at])) for s, at in _words_by_shard(b.words, shards)]
                yield pd.DataFrame(found, columns=["shard", "block", "contexts", "runs", "words", "counts"])

    return ask


def _word_counts(most: int):
    """Each block's words with their counts over all blocks; and a row (block -1) with totals, frequent words and the ``most`` most frequent."""
    return lambda asked: _count_words(asked, most)


def _count_words(asked: pd.DataFrame, most: int) -> pd.DataFrame:
    lists = [np.cumsum(_unpacked(w, np.uint64)) for w in asked["words"]]
    sizes = [len(words) for words in lists]
    words, counts = np.concatenate(lists), np.concatenate([_unpacked(c) for c in asked["counts"]])
    distinct, inverse = np.unique(words, return_inverse=True)
    total = np.bincount(inverse, counts, len(distinct)).astype(np.uint64)
    answers = np.split(total[inverse], np.cumsum(sizes)[:-1])
    often = total >= SHARD_KEYS
    shard = int(asked["shard"].iloc[0])
    top = np.argsort(~total, kind="stable")[:most]
    listed = [np.stack([distinct[at], total[at]], 1).tobytes() for at in (often, top)]
    rows = [(block, shard, _packed(a), 0, 0, b"", b"") for block, a in zip(asked["block"], answers)]
    rows.append((-1, shard, b"", int(total.sum()), int((total > 0).sum()), *listed))
    return pd.DataFrame(rows, columns=["block", "shard", "answer", "tokens", "words", "frequent", "common"])


def _names(words: np.ndarray, numbered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's number, or 32 bits of its hash if it has none; and whether it has one."""
    order = np.argsort(numbered)
    at = np.searchsorted(numbered, words, sorter=order)
    number = order[np.minimum(at, len(order) - 1)] if len(order) else np.zeros(len(words), np.int64)
    known = numbered[number] == words if len(order) else np.zeros(len(words), bool)
    return np.where(known, number.astype(np.uint64), np.maximum(words >> np.uint64(32), np.uint64(NUMBERED))), known


def _gram_questions(shards: int, frequent: np.ndarray, numbered: np.ndarray):
    """Shards of triples are numbered after those of pairs."""

    def ask(batches):
        for batch in batches:
            for row in batch.itertuples():
                b, found = _Block(row), []
                b.sort(numbered)
                names, known, pairs = b.names, b.known, None
                for level, g in enumerate(b.grams(frequent)):
                    pairs = pairs or g
                    counts = np.bincount(g.of[g.learn], minlength=len(g.word)).astype(np.uint32)
                    for s, at in _by_shard(g.shards(b.words, shards)):
                        starts, runs = _runs(g.context[at])
                        context = g.context[at[starts]]
                        if level:
                            u, v = pairs.context[context], pairs.word[context]
                            number, sure = names[u] << np.uint64(24) | names[v], known[u] & known[v]
                        else:
                            number, sure = names[context], known[context]
                        contexts = np.where(sure, number, (g.keys[context] >> np.uint64(_CUT)) + np.uint64(1 << 48))
                        parts = contexts, runs.astype(np.uint32), names[g.word[at]].astype(np.uint32), counts[at]
                        found.append((level * shards + s, row.block, *map(_packed, parts)))
                yield pd.DataFrame(found, columns=["shard", "block", "contexts", "runs", "words", "counts"])

    return ask


def _answer_grams(asked: pd.DataFrame) -> pd.DataFrame:
    """Each block's grams with the codes of their counts over all blocks. A gram that many blocks ask about is looked up once."""
    lists = [_unpacked(w) for w in asked["words"]]
    sizes = [len(words) for words in lists]
    contexts, context = np.unique(np.concatenate([_unpacked(c, np.uint64) for c in asked["contexts"]]), return_inverse=True)
    grams = np.repeat(context.astype(np.uint64) << np.uint64(32), np.concatenate([_unpacked(r) for r in asked["runs"]]))
    grams |= np.concatenate(lists)
    del lists, context
    grams, gram = np.unique(grams, return_inverse=True)
    counts = np.bincount(gram, np.concatenate([_unpacked(c) for c in asked["counts"]]), len(grams))
    context, word = (grams >> np.uint64(32)).astype(np.int64), grams.astype(np.uint32)
    learned = counts > 0
    trie = PairTrie(contexts[context[learned]], word[learned], counts[learned])
    codes = trie.find(contexts, np.bincount(context, minlength=len(contexts)), word)
    shard, answers = int(asked["shard"].iloc[0]), np.split(codes[gram], np.cumsum(sizes)[:-1])
    return pd.DataFrame([(block, shard, _packed(a)) for block, a in zip(asked["block"], answers)], columns=["block", "shard", "answer"])


def _scores(word_shards: int, shards: int, frequent: np.ndarray, numbered: np.ndarray, train_tokens: int, vocabulary: int):
    def finish(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(blocks.itertuples())
        b = _Block(row)
        answer = {(r.of, r.shard): r.answer for r in answers.itertuples()}
        counts = np.zeros(len(b.words), np.uint64)
        for s, at in _words_by_shard(b.words, word_shards):
            counts[at] = _unpacked(answer["words", s], np.uint64)
        counts = counts[b.sort(numbered)]
        pairs, seen = None, []
        for level, g in enumerate(b.grams(frequent)):
            pairs = pairs or g
            codes = np.zeros(len(g.word), np.uint8)
            for s, at in _by_shard(g.shards(b.words, shards)):
                codes[at] = _unpacked(answer["grams", level * shards + s], np.uint8)
            seen.append(count_of(codes))
        triples = g
        n = counts.astype(np.float64)
        alone = (n + 0.5) / (train_tokens + 0.5 * (vocabulary + 1))
        after_one = (np.minimum(seen[0], n[pairs.context]) + MASS * alone[pairs.word]) / (n[pairs.context] + MASS)
        context = seen[0][pairs.before]
        after_two = (np.minimum(seen[1][triples.of], context) + MASS * after_one[pairs.of]) / (context + MASS)
        ends = np.cumsum(b.sizes)
        total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)
        exact = np.array([x.sum() for x in np.split(np.log10(alone)[b.token], ends[:-1])])
        return pd.DataFrame({
            "id": row.ids, "number": row.numbers, "n_tokens": b.sizes, "n_known": total((counts > 0)[b.token]),
            "base_score": exact, "score": np.minimum(total(np.log10(after_two)), 0.0),
        })

    return finish
