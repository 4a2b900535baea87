"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Scores are exact inner products by the method of the Four Russians. For every eight
dimensions of an anchor, a table holds the sums of all 256 subsets of its components. A
candidate's components are written as bit planes, so that the bits of eight dimensions in one
plane are a byte, which picks the anchor's sum from the table. Adding up a plane's groups and
doubling from plane to plane gives the full score with look-ups and additions alone.

Anchors and rows meet twice in cells of bounded size: rows of an anchor's own label give its
positives, and then rows of other labels its negatives, so each pair is scored once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeframe.llm import vectors as V

SCALE = 256

# Anchors whose tables are looked up together, and candidates looked up at a time.
ANCHORS = 256
CANDIDATES = 1_024


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """Sums of all subsets of each eight dimensions: (groups, 256, anchors). Bit j of the subset number stands for dimension j."""
    n, width = anchors.shape
    groups = np.pad(anchors, ((0, 0), (0, -width % 8))).T.reshape(-1, 8, n).astype(kind)
    sums = np.zeros((len(groups), 256, n), kind)
    for j in range(8):
        sums[:, 1 << j : 2 << j] = sums[:, : 1 << j] + groups[:, j, None]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """The rows' components in two's complement: (planes from the sign down, groups of eight dimensions, rows), as bytes."""
    bits = max(int(rows.max(initial=0)).bit_length(), int(~rows.min(initial=0)).bit_length())
    planes = [np.packbits((rows >> b & 1).astype(np.uint8), axis=1, bitorder="little").T for b in range(bits, -1, -1)]
    return np.stack(planes)


def looked_up_scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all anchors with all rows: (anchors, rows)."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    for p, plane in enumerate(planes):
        total += total
        for table, subset in zip(sums, plane):
            if p == 0:
                total -= table[subset]
            else:
                total += table[subset]
    return np.ascontiguousarray(total.T)


def _score_tiles(anchors: np.ndarray, rows: np.ndarray):
    """Exact scores as (first anchor, first row, tile)."""
    kind = np.int32 if V.largest_product(anchors, rows) < 2**31 else np.int64
    planes = bit_planes(rows)
    for j in range(0, len(anchors), ANCHORS):
        sums = subset_sums(anchors[j : j + ANCHORS], kind)
        for i in range(0, len(rows), CANDIDATES):
            yield j, i, looked_up_scores(sums, planes[:, :, i : i + CANDIDATES]).astype(np.int64)


def _meetings(anchors: pa.Table, rows: pa.Table, same_label: bool):
    """Anchors and rows of one length where the rows have one label, which the anchors share or don't."""
    parts = {n: (part, m) for n, part, m in V.by_length(rows, SCALE)}
    for n, asked, a in V.by_length(anchors, SCALE):
        if n not in parts:
            continue
        part, m = parts[n]
        labels, own = part["label"].to_numpy(), asked["label"].to_numpy()
        for label in np.unique(labels):
            use, there = (own == label) == same_label, labels == label
            if use.any():
                yield asked.filter(pa.array(use)), a[use], part["id"].to_numpy()[there], m[there]


def mine(
    rows: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    least_percent: int = 80,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """The hardest negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``is_anchor`` tells anchors by their ``id``. An anchor's positives are its best
    ``n_positives`` other rows of its label. Its negatives for one of them are the best rows of
    other labels that score at least ``least_percent`` of the positive's score and not
    more than it. Ties go to the smaller id. Rows without an id, a label, a vector or a finite
    component take no part. Pairs without negatives have no rows, nor has an empty table.
    """
    label = F.col(label_column).cast("long").alias("label")
    known = rows.where(F.col(label_column).isNotNull()).select(id_column, vector_column, label)
    whole = V.whole_vectors(known, id_column, vector_column, ["label"])
    anchors = whole.where(is_anchor)

    def best_positives(asked: pa.Table, others: pa.Table) -> pa.Table:
        out = []
        for part, a, row_ids, m in _meetings(asked, others, same_label=True):
            ids, best = part["id"].to_numpy(), V.TopLists(len(part), n_positives)
            for j, i, scores in _score_tiles(a, m):
                there = row_ids[i : i + CANDIDATES]
                scores[ids[j : j + ANCHORS, None] == there[None]] = V.NO_SCORE
                best.add(j, scores, there)
            out.append(pa.table({"anchor_id": ids, "shard": part["shard"], "top": best.lists()}))
        return pa.concat_tables(out) if out else NO_POSITIVES

    met, shards = V.cells(anchors, whole)
    positives = met.applyInArrow(best_positives, f"anchor_id long, shard int, top {V.TOP_TYPE}")
    positives = V.merge_lists(positives, ["anchor_id"], n_positives, shards)
    anchors = anchors.join(positives.select(F.col("anchor_id").alias("id"), F.col("top").alias("positives")), "id")

    def best_negatives(asked: pa.Table, others: pa.Table) -> pa.Table:
        out = []
        # Rows come label by label, and ties must go to the smaller id: each label has its own lists.
        for part, a, row_ids, m in _meetings(asked, others, same_label=False):
            counts = pc.list_value_length(part["positives"]).to_numpy()
            entries = pc.list_flatten(part["positives"]).combine_chunks()
            most = np.full((len(part), n_positives), V.NO_SCORE)
            there = np.arange(n_positives) < counts[:, None]
            most[there] = -entries.field("lack").to_numpy()
            positive_ids = entries.field("id").to_numpy()
            least = np.array([-(-int(s) * least_percent // 100) for s in most.ravel()], dtype=np.int64).reshape(most.shape)
            best = [V.TopLists(len(part), n_negatives) for _ in range(n_positives)]
            for j, i, scores in _score_tiles(a, m):
                for p in range(n_positives):
                    low, high = least[j : j + ANCHORS, p, None], most[j : j + ANCHORS, p, None]
                    fit = np.where((scores >= low) & (scores <= high), scores, V.NO_SCORE)
                    best[p].add(j, fit, row_ids[i : i + CANDIDATES])
            ids, shard = part["id"].to_numpy(), part["shard"].to_numpy()
            slots = np.zeros(there.shape, dtype=np.int64)
            slots[there] = positive_ids
            for p in range(n_positives):
                use = there[:, p]
                out.append(pa.table({
                    "anchor_id": ids[use], "positive_id": slots[use, p], "positive_score": most[use, p],
                    "shard": shard[use], "top": best[p].lists().filter(pa.array(use)),
                }))
        return pa.concat_tables(out) if out else NO_NEGATIVES

    met, shards = V.cells(anchors, whole)
    keys = ["anchor_id", "positive_id", "positive_score"]
    negatives = met.applyInArrow(best_negatives, f"anchor_id long, positive_id long, positive_score long, shard int, top {V.TOP_TYPE}")
    # A shard gives a list per label, so even one shard's lists are merged.
    negatives = V.merge_lists(negatives, keys, n_negatives, max(shards, 2))
    return negatives.select(*keys, F.posexplode("top").alias("_at", "_row")).select(
        "anchor_id", "positive_id", (F.col("_at") + 1).alias("rank"), F.col("_row.id").alias("negative_id"),
        "positive_score", (-F.col("_row.lack")).alias("negative_score"),
    )


_TOP = pa.list_(pa.struct([("lack", pa.int64()), ("id", pa.int64())]))
NO_POSITIVES = pa.schema([("anchor_id", pa.int64()), ("shard", pa.int32()), ("top", _TOP)]).empty_table()
NO_NEGATIVES = pa.schema([
    ("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()), ("shard", pa.int32()), ("top", _TOP),
]).empty_table()
