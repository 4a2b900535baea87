"""Exact integer scores between a set of query vectors and all vectors of a table.

A vector takes part if it and its id are present and all its components are finite.
Of rows that repeat an id, the one with the smallest vector counts. Vectors are
compared only with vectors of the same length.

``cells`` lets every query meet every row: queries go into blocks, rows into shards, both
by the hash of their id, and one task works on one block and one shard. Both are bounded, so
a cell's size doesn't grow with the table, and no group of equal rows can fill one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeframe.session import write_table

# Vector components that a task holds of either side.
QUERY_COMPONENTS = 1 << 20
ROW_COMPONENTS = 1 << 22
# Small tables are cut into more shards than that takes, so that every core has one.
LEAST_ROWS_A_SHARD = 1_024

# Lists of one row that are merged in one step.
FAN_IN = 32

# Stands for "no row" in a list of scores.
NO_SCORE = np.iinfo(np.int64).min


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, keep: Sequence[str] = ()) -> DataFrame:
    """The rows that take part as (id, vector, keep...), one per id, written down."""
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    found = rows.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & finite)
    found = found.select(F.col(id_column).cast("long").alias("id"), F.struct(F.col(vector_column).alias("vector"), *keep).alias("_row"))
    return write_table(found.groupBy("id").agg(F.min("_row").alias("_row")).select("id", "_row.*"), "vectors")


def cells(queries: DataFrame, rows: DataFrame):
    """All pairs of a block of ``queries`` and a shard of ``rows`` as co-groups by (block, shard); and the number of shards."""
    def size(df: DataFrame) -> tuple[int, int]:
        return df.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()

    n_rows, components = size(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    shards = max(-(-components // ROW_COMPONENTS), min(cores, n_rows // LEAST_ROWS_A_SHARD), 1)
    blocks = max(-(-size(queries)[1] // QUERY_COMPONENTS), 1)

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.withColumn("block", part(blocks)).withColumn("shard", all_of(shards))
    # Both sides come from one table: fresh columns keep Spark from dropping them on the right.
    rows = rows.select(*[F.col(c).alias(c) for c in rows.columns])
    right = rows.withColumn("shard", part(shards)).withColumn("block", all_of(blocks))
    return left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")), shards


def by_length(table: pa.Table, scale: int) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
    """For each vector length: the rows in order of id, and their components as floor(``scale`` * x)."""
    lengths = pc.list_value_length(table["vector"])
    for n in pc.unique(lengths).to_pylist():
        part = table.filter(pc.equal(lengths, n)).sort_by("id")
        values = pc.list_flatten(part["vector"]).to_numpy().astype(np.float64)
        whole = np.clip(np.floor(values * scale), -(2.0**62), 2.0**62).astype(np.int64)
        yield n, part, whole.reshape(len(part), n)


def largest_product(a: np.ndarray, b: np.ndarray) -> float:
    """A bound on every partial sum of an inner product between rows of ``a`` and ``b``."""
    def norm(m):
        return float(np.sqrt((m.astype(np.float64) ** 2).sum(axis=1).max())) if m.size else 0.0

    return norm(a) * norm(b) * 1.001 + 1


class TopLists:
    """The ``k`` best rows of each query so far. Rows must come in ascending order of id, so that ties go to the earlier."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.scores = np.full((n_queries, k), NO_SCORE)
        self.ids = np.zeros((n_queries, k), dtype=np.int64)

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Add a tile of scores (queries from number ``first``, rows with ``ids``). -inf or NO_SCORE leaves a pair out."""
        until = first + len(scores)
        better = np.flatnonzero(scores.max(axis=1) > self.scores[first:until, -1])
        if not len(better):
            return
        new = scores[better]
        at = _largest(new, self.k)
        new = np.take_along_axis(new, at, axis=1)
        if new.dtype.kind == "f":
            new = np.where(np.isinf(new), np.float64(NO_SCORE), new).astype(np.int64)
        both = np.hstack([self.scores[first + better], new])
        both_ids = np.hstack([self.ids[first + better], ids[at]])
        order = np.argsort(~both, axis=1, kind="stable")[:, : self.k]
        self.scores[first + better] = np.take_along_axis(both, order, axis=1)
        self.ids[first + better] = np.take_along_axis(both_ids, order, axis=1)

    def lists(self) -> pa.Array:
        """Each query's list of (lack, id), where lack is the negative score, so that plain order puts the best first."""
        there = self.scores != NO_SCORE
        offsets = np.concatenate([[0], np.cumsum(there.sum(axis=1))]).astype(np.int32)
        entries = pa.StructArray.from_arrays([pa.array(-self.scores[there]), pa.array(self.ids[there])], ["lack", "id"])
        return pa.ListArray.from_arrays(pa.array(offsets), entries)


TOP_TYPE = "array<struct<lack:bigint,id:bigint>>"


def _largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's ``k`` largest scores, the first ones of equal scores, in column order."""
    n = scores.shape[1]
    if n <= k:
        return np.broadcast_to(np.arange(n), scores.shape)
    least = np.partition(scores, n - k, axis=1)[:, n - k, None]
    above, equal = scores > least, scores == least
    room = k - above.sum(axis=1, keepdims=True)
    taken = above | (equal & (np.cumsum(equal, axis=1) <= room))
    return np.nonzero(taken)[1].reshape(-1, k)


def merge_lists(tops: DataFrame, keys: Sequence[str], k: int, shards: int) -> DataFrame:
    """One list per key from the lists (``shard``, ``top``) of all shards, merged ``FAN_IN`` at a time."""
    while shards > 1:
        tops = tops.groupBy(*keys, F.floor(F.col("shard") / FAN_IN).cast("int").alias("shard")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top")
        )
        shards = -(-shards // FAN_IN)
    return tops.drop("shard")
