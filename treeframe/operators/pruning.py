"""Cut a fitted tree back where a split doesn't pay off on rows it wasn't grown from.

One pass goes up the node table level by level, so the number of jobs grows with the depth
and not with the number of nodes, and no node table has to fit on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeframe.session import materialize


def prune(nodes: DataFrame, held_out: DataFrame, label: str, label_values: Sequence, majority: Column) -> DataFrame:
    """The nodes left of ``nodes`` after reduced-error pruning, with n_test and n_correct.

    ``held_out`` has, for rows scored with the tree, the node_id where they ended, the
    ``label`` and a count ``n``. ``majority`` is the label that a node would predict as a leaf.
    From the deepest split up, a split becomes a leaf if that gets at least as many of the rows
    reaching it right as its pruned subtree does. Nodes keep their numbers. n_test counts the rows
    reaching a node, n_correct those that the pruned tree predicts right.
    """
    reached = [f"_n{i}" for i in range(len(label_values))]
    ends = held_out.groupBy("node_id").agg(
        *[F.sum(F.when(F.col(label).eqNullSafe(F.lit(v)), F.col("n")).otherwise(0)).alias(c) for v, c in zip(label_values, reached)]
    )
    nodes = materialize(nodes.withColumn("_majority", majority).join(ends, "node_id", "left").fillna(0, reached))

    def right_as(prediction: str) -> Column:
        hits = [F.when(F.col(prediction) == F.lit(v), F.col(c)).otherwise(0) for v, c in zip(label_values, reached)]
        return sum(hits[1:], hits[0])

    depth = nodes.agg(F.max("depth")).first()[0]
    below = decided = None
    for d in range(depth if depth is not None else -1, -1, -1):
        level = nodes.where(F.col("depth") == d)
        if below is None:
            level = level.withColumn("_below", F.lit(0).cast("long"))
        else:
            sums = below.groupBy(F.col("parent_id").alias("node_id")).agg(
                *[F.sum(c).alias(f"_{c}") for c in reached], F.sum("n_correct").alias("_below")
            )
            level = level.join(sums, "node_id", "left").fillna(0, [f"_{c}" for c in reached] + ["_below"])
            level = level.withColumns({c: F.col(c) + F.col(f"_{c}") for c in reached}).drop(*[f"_{c}" for c in reached])
        as_leaf = right_as("_majority")
        is_split = F.col("kind") == "split"
        level = level.withColumn("_cut", is_split & (as_leaf >= F.col("_below")))
        correct = F.when(F.col("_cut"), as_leaf).when(is_split, F.col("_below")).when(F.col("kind") == "leaf", right_as("prediction"))
        level = level.withColumn("n_correct", F.coalesce(correct, F.lit(0)).cast("long"))
        below = materialize(level.drop("_below"))
        decided = below if decided is None else decided.unionByName(below)
    if decided is None:
        decided = nodes.withColumns({"_cut": F.lit(False), "n_correct": F.lit(0).cast("long")})

    # Down again: a node stays if its parent stays and is still a split.
    level = decided.where(F.col("depth") == 0)
    kept = level
    for d in range(1, (depth or 0) + 1):
        open_splits = level.where((F.col("kind") == "split") & ~F.col("_cut")).select(F.col("node_id").alias("parent_id"))
        level = decided.where(F.col("depth") == d).join(open_splits, "parent_id", "left_semi")
        kept = kept.unionByName(level)
    n_test = sum((F.col(c) for c in reached[1:]), F.col(reached[0])).cast("long")
    return kept.withColumns({
        "kind": F.when(F.col("_cut"), "leaf").otherwise(F.col("kind")),
        "split_attribute": F.when(~F.col("_cut"), F.col("split_attribute")),
        "prediction": F.when(F.col("_cut"), F.col("_majority")).otherwise(F.col("prediction")),
        "n_test": n_test,
    }).drop("_cut", "_majority", *reached)
