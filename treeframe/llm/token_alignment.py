"""Alignment of two tokenizers' tokens over the same bytes, with link counts over all documents.

Tokens of both tokenizers cut a text's bytes at their ends. Where both cut, a group of tokens
ends; tokens whose bytes overlap are linked. One Arrow join on the keys (document, end)
finds both: ends that match close a group, and each end of either side is one link, between
the tokens that cover the bytes before it.

The documents of a task go into blocks. A block holds its links as numbers of its own pairs of
ids, and its count of each pair. Spark adds the counts up over all blocks and returns each
block the totals of its pairs, so what moves is one row per block and pair, never one per link.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeframe.session import write_table

# Characters of text in one block. An eighth of them is aligned in one join.
BLOCK_CHARS = 1 << 22
# Longer texts are cut at spaces, where no token of either side can reach over.
LONG_TEXT = 1 << 18
CUT = re.compile(r"(?<=\S) (?=\S)")

# Splits text into the stretches that byte-level BPE encodes one by one.
STRETCHES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_byte_level(path: str | None = None) -> dict[bytes, int]:
    """The tokens of a byte-level BPE tokenizer file (JSON) with their ids, special tokens left out."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        stored = json.load(f)
    # Bytes are written as characters: those that print stand for themselves, the others follow from 256 on.
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in prints}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in prints)}
    special = {t["content"] for t in stored["added_tokens"]}
    ids = {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    if sorted(ids.values()) != list(range(len(ids))):
        raise ValueError("token ids must count from 0 in the order of merging")
    return ids


def read_pieces(path: str | None = None) -> bytes:
    """The model file of a tokenizer made of text pieces."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class _Tokenizers:
    """Both tokenizers in a Python worker, with the bytes of each token."""

    def __init__(self, byte_level: dict[bytes, int], pieces: bytes):
        import sentencepiece
        import tiktoken

        self.a = tiktoken.Encoding("byte level", pat_str=STRETCHES, mergeable_ranks=byte_level, special_tokens={})
        self.one_stretch = tiktoken.Encoding("one stretch", pat_str=r"(?s).+", mergeable_ranks=byte_level, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.a_bytes = pa.array(sorted(byte_level, key=byte_level.get), pa.large_binary())
        self.b_bytes = pa.array(
            [bytes([int(n[1:-1], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)],
            pa.large_binary(),
        )
        self.cuttable = not any("▁" in n.lstrip("▁") for n in names)

    def _encode_a(self, text: str) -> np.ndarray:
        try:
            return self.a.encode_to_numpy(text)
        except ValueError:
            # The library's own splitting gives up on very long runs of white space.
            stretches = regex.findall(STRETCHES.replace(r"\s", r"\p{White_Space}"), text)
            return np.concatenate([self.one_stretch.encode_to_numpy(s) for s in stretches])

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """The ids of both tokenizers for each text with a space before it."""
        parts = [CUT.split(t) if self.cuttable and len(t) > LONG_TEXT else [t] for t in texts]
        parts = [_rejoined(p) for p in parts]
        a = [np.concatenate([self._encode_a(" " + p) for p in ps]) for ps in parts]
        b = [np.concatenate([np.array(self.b.encode(p), dtype=np.int32) for p in ps]) for ps in parts]
        return _lists(a), _lists(b)


def _rejoined(words: list[str]) -> list[str]:
    """Words put together again with spaces to parts of bounded size."""
    parts, size = [[]], 0
    for w in words:
        if size > LONG_TEXT // 2:
            parts.append([])
            size = 0
        parts[-1].append(w)
        size += len(w) + 1
    return [" ".join(p) for p in parts]


def _lists(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, ids)])
    return pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))


@functools.lru_cache(maxsize=1)
def _worker_tokenizers(key: tuple) -> _Tokenizers:
    return _Tokenizers(dict(key[0]), key[1])


def _ends(ids: pa.Array, token_bytes: pa.Array, side: str) -> pa.Table:
    """Each token with its document and end byte, from a running sum of token lengths that starts anew in each document."""
    flat, document = pc.list_flatten(ids), pc.list_parent_indices(ids)
    ends = pc.cumulative_sum(pc.take(pc.binary_length(token_bytes), flat)).to_numpy()
    starts = np.concatenate([[0], ends])[ids.offsets.to_numpy()[:-1]]
    document = document.to_numpy()
    return pa.table({"document": document, "end": ends - starts[document], side: flat})


def links(texts: list[str], tokenizers: _Tokenizers) -> pa.Table:
    """All links of some texts in order: document, a, b, a_ends and b_ends (whether the token ends with the link).

    A text has no links if a tokenizer doesn't give its bytes back.
    """
    a, b = tokenizers.encode(texts)
    whole = [(" " + t).encode() for t in texts]

    def spelled(ids: pa.Array, token_bytes: pa.Array) -> list:
        tokens = pc.take(token_bytes, pc.list_flatten(ids)).cast(pa.binary())
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets.cast(pa.int32()), tokens), b"").to_pylist()

    same = [x == y == w for x, y, w in zip(spelled(a, tokenizers.a_bytes), spelled(b, tokenizers.b_bytes), whole)]
    a_ends, b_ends = _ends(a, tokenizers.a_bytes, "a"), _ends(b, tokenizers.b_bytes, "b")
    if not all(same):
        keep = pa.array(same)
        a_ends, b_ends = (t.filter(pc.take(keep, t["document"])) for t in (a_ends, b_ends))
    found = a_ends.join(b_ends, ["document", "end"], join_type="full outer", use_threads=False)
    found = found.take(pc.sort_indices(pc.add(pc.shift_left(found["document"], 40), found["end"])))
    # An end of one side alone lies inside a token of the other: the next one that ends.
    return pa.table({
        "document": found["document"],
        "a": pc.fill_null_backward(found["a"]),
        "b": pc.fill_null_backward(found["b"]),
        "a_ends": pc.is_valid(found["a"]),
        "b_ends": pc.is_valid(found["b"]),
    })


BLOCK_SCHEMA = "block long, pairs array<long>, counts array<long>, documents binary"


def _block(number: int, ids: list[pa.Array], found: list[tuple[pa.Array, pa.Array, pa.Array]]) -> pa.RecordBatch:
    """One row for a block: its distinct pairs with their counts, and its documents with their links as numbers of those pairs."""
    lengths, pairs, flags = (pa.concat_arrays([f[i] for f in found]) for i in range(3))
    coded = pairs.dictionary_encode()
    counts = pa.table({"code": coded.indices}).group_by("code", use_threads=False).aggregate([("code", "count")]).sort_by("code")
    codes = coded.indices.to_numpy().astype(np.int64) * 4 + flags.to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths.to_numpy())])
    documents = pa.table({"id": pa.concat_arrays(ids), "links": pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(codes.astype(np.int32)))})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(documents)
    return pa.RecordBatch.from_pydict({
        "block": pa.array([number], pa.int64()),
        "pairs": pa.array([coded.dictionary.to_numpy()], pa.list_(pa.int64())),
        "counts": pa.array([counts["code_count"].to_numpy()], pa.list_(pa.int64())),
        "documents": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
    })


def _texts(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts in runs of bounded size (a longer text is a run of its own)."""
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        size = first = 0
        for i, n in enumerate(pc.fill_null(pc.utf8_length(texts), 0).to_pylist()):
            if size and size + n > most:
                yield ids.slice(first, i - first), texts.slice(first, i - first).to_pylist()
                size, first = 0, i
            size += n
        if first < len(batch):
            yield ids.slice(first), texts.slice(first).to_pylist()


def _blocks(batches: Iterable[pa.RecordBatch], key: tuple, block_chars: int) -> Iterator[pa.RecordBatch]:
    tokenizers = _worker_tokenizers(key)
    number, size, ids, found = TaskContext.get().partitionId() << 32, 0, [], []
    for some_ids, texts in _texts(batches, block_chars // 8):
        full = [i for i, t in enumerate(texts) if t]
        lengths = np.zeros(len(texts), dtype=np.int64)
        pairs, flags = pa.array([], pa.int64()), pa.array([], pa.int8())
        if full:
            table = links([texts[i] for i in full], tokenizers).combine_chunks()
            lengths[full] = np.bincount(table["document"].to_numpy(), minlength=len(full))
            a, b = table["a"].to_numpy().astype(np.int64), table["b"].to_numpy()
            pairs = pa.array(a << 32 | b)
            ends = table["a_ends"].to_numpy().astype(np.int8) * 2 + table["b_ends"].to_numpy()
            flags = pa.array(ends.astype(np.int8))
        ids.append(some_ids)
        found.append((pa.array(lengths), pairs, flags))
        size += sum(len(t or "") for t in texts)
        if size >= block_chars:
            yield _block(number, ids, found)
            number, size, ids, found = number + 1, 0, [], []
    if ids:
        yield _block(number, ids, found)


# An id as text with what follows it: another id of its side, the other side, the next group, or nothing.
SEPARATORS = (",", "|", ";", "")


@functools.lru_cache(maxsize=1)
def _spelled_ids(n: int) -> pa.Array:
    return pa.array([f"{i}{s}" for i in range(n) for s in SEPARATORS])


def _groups(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, last: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All groups' ids as texts in writing order, and how many of them there are up to each link. ``last``: a document's last link."""
    group_ends = a_ends & b_ends
    n_a, n_b = np.cumsum(a_ends), np.cumsum(b_ends)
    group = np.cumsum(group_ends) - group_ends
    a_so_far, b_so_far = n_a[group_ends], n_b[group_ends]
    b_before = np.concatenate([[0], b_so_far])
    elements = np.empty(int(a_ends.sum() + b_ends.sum()), dtype=np.int64)
    # A group's ids of the first side come after all ids of earlier groups, those of the second after them.
    elements[(n_a - 1 + b_before[group])[a_ends]] = a[a_ends] * 4
    elements[(n_b - 1 + a_so_far[group])[b_ends]] = b[b_ends] * 4
    elements[a_so_far + b_before[:-1] - 1] += 1
    elements[a_so_far + b_so_far - 1] += np.where(last[group_ends], 3, 2)
    return pc.take(_spelled_ids(int(max(a.max(), b.max())) + 1), pa.array(elements)), n_a + n_b


def _finish(blocks: pa.Table, totals: pa.Table, names: list[str], most: int) -> pa.Table:
    """The rows of a block's documents, from its links and the totals of its pairs."""
    with pa.ipc.open_stream(blocks["documents"][0].as_buffer()) as stream:
        documents = stream.read_all().combine_chunks()
    # Rows of totals stand in no order: each says which of the block's pairs it is of.
    order = np.argsort(totals["at"].to_numpy())
    pair, total, best = (totals[c].to_numpy()[order] for c in ("pair", "total", "is_best"))
    found = documents["links"].combine_chunks()
    offsets, codes = found.offsets.to_numpy(), pc.list_flatten(found).to_numpy()
    sums = {n: np.zeros(len(documents), dtype=np.int64) for n in names[1:-1]}
    texts = []
    first = 0
    while first < len(documents):
        until = max(int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1, first + 1)
        code, bounds = codes[offsets[first] : offsets[until]], offsets[first : until + 1] - offsets[first]
        at, a_ends, b_ends = code >> 2, (code & 2) > 0, (code & 1) > 0

        def by_document(values) -> np.ndarray:
            run = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
            return run[bounds[1:]] - run[bounds[:-1]]

        columns = (a_ends, b_ends, a_ends & b_ends, np.ones(len(at)), best[at], total[at])
        for n, values in zip(names[1:-1], columns):
            sums[n][first:until] = by_document(values)
        if len(at):
            last = np.zeros(len(at), dtype=bool)
            last[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
            spelled, so_far = _groups(pair[at] >> 32, pair[at] & 0xFFFFFFFF, a_ends, b_ends, last)
            cuts = np.concatenate([[0], so_far])[bounds].astype(np.int32)
            texts.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts), spelled), ""))
        else:
            texts.append(pa.array([""] * (until - first)))
        first = until
    return pa.table([documents["id"], *sums.values(), pa.chunked_array(texts, pa.string())], names)


def align(
    docs: DataFrame,
    byte_level: dict[bytes, int] | None = None,
    pieces: bytes | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Each document's token groups and links between a byte-level tokenizer (a) and one of text pieces (b).

    Returns the id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is the
    most frequent of its b id over all documents, ties included), count_sum (how often the links' pairs
    occur in all documents, summed over the links) and groups: ``a1,a2|b1;a3|b2,b3``.

    Both encode a space and the text. A text that is NULL, empty or not given back byte for byte
    has zeros and empty groups. Repeated rows count and return as often as they stand there.
    """
    byte_level, pieces = byte_level or read_byte_level(), pieces or read_pieces()
    key = (tuple(byte_level.items()), pieces)
    names = [id_column, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    blocks = docs.select(F.col(id_column), F.col(text_column)).mapInArrow(lambda batches: _blocks(batches, key, block_chars), BLOCK_SCHEMA)
    blocks = write_table(blocks, "token-links")

    counted = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "_pair"))
    counted = counted.select("block", "at", F.col("_pair.pairs").alias("pair"), F.col("_pair.counts").alias("n"))
    # All pairs of one b id lie in one task: at most as many as there are a ids.
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    totals = counted.groupBy("pair").agg(F.sum("n").alias("total"))
    totals = totals.withColumn("is_best", F.col("total") == F.max("total").over(same_b))
    known = counted.drop("n").join(totals, "pair").select(F.col("block").alias("block"), "at", "pair", "total", "is_best")

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, " + ", ".join(f"{n} long" for n in names[1:-1]) + ", groups string"
    parts = blocks.select("block", "documents").groupBy("block").cogroup(known.groupBy("block"))
    return parts.applyInArrow(lambda left, right: _finish(left, right, names, block_chars // 8), schema)
