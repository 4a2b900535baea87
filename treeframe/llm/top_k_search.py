"""Exact search for the rows with the highest inner products, without an index.

Queries and rows meet in cells of bounded size. In a cell, one matrix product scores a tile of
queries against a tile of rows, and only rows that beat a query's list so far are selected. The
lists of all cells are merged as a tree. Scores are whole numbers: components count as
floor(scale * x), and each product uses the narrowest number type that holds all its
partial sums exactly. Scores beyond 64 bits wrap around, as Spark's own do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeframe.llm import vectors as V

SCALE = 1_024
TILE = 2_048


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two whole-number matrices, free of rounding."""
    bound = V.largest_product(a, b)
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def nearest(
    rows: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = SCALE
) -> DataFrame:
    """Each query's ``k`` best other rows: query_id, rank (from 1), vec_id, score; ties go to the smaller id.

    ``is_query`` tells queries by their ``id``. Rows without an id, a vector or a finite
    component take no part, a query without other rows has no result, and an empty table
    gives an empty one.
    """
    whole = V.whole_vectors(rows, id_column, vector_column)
    found, shards = V.cells(whole.where(is_query), whole)

    def search(queries: pa.Table, others: pa.Table) -> pa.Table:
        parts = {n: (part, m) for n, part, m in V.by_length(others, scale)}
        out = []
        for n, asked, q in V.by_length(queries, scale):
            if n not in parts:
                continue
            ids, (part, m) = asked["id"].to_numpy(), parts[n]
            row_ids, best = part["id"].to_numpy(), V.TopLists(len(ids), k)
            for i in range(0, len(m), TILE):
                for j in range(0, len(q), TILE):
                    scores = exact_products(q[j : j + TILE], m[i : i + TILE])
                    own = ids[j : j + TILE, None] == row_ids[None, i : i + TILE]
                    scores[own] = V.NO_SCORE if scores.dtype == np.int64 else -np.inf
                    best.add(j, scores, row_ids[i : i + TILE])
            out.append(pa.table({"query_id": ids, "shard": asked["shard"], "top": best.lists()}))
        return pa.concat_tables(out) if out else NOTHING

    tops = found.applyInArrow(search, f"query_id long, shard int, top {V.TOP_TYPE}")
    tops = V.merge_lists(tops, ["query_id"], k, shards)
    return tops.select("query_id", F.posexplode("top").alias("_at", "_row")).select(
        "query_id", (F.col("_at") + 1).alias("rank"), F.col("_row.id").alias("vec_id"), (-F.col("_row.lack")).alias("score")
    )


NOTHING = pa.table({
    "query_id": pa.array([], pa.int64()),
    "shard": pa.array([], pa.int32()),
    "top": pa.array([], pa.list_(pa.struct([("lack", pa.int64()), ("id", pa.int64())]))),
})
