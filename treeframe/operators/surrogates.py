"""Score rows with published trees, and where a tree has no branch for a row's value go on by a stand-in feature.

The stand-in of a split is the feature that best foretells which branch rows take there. It is
learned from the rows that have a branch. Everything works on counts per combination of
feature values, so the number of rows doesn't matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeframe.operators.domains import as_text
from treeframe.operators.joins import join_on
from treeframe.operators.tree import visited_splits
from treeframe.session import materialize


def _value_of(attribute: str, features: Sequence[str]) -> Column:
    """The text value of the feature that column ``attribute`` names."""
    return F.coalesce(*[F.when(F.col(attribute) == f, as_text(f)) for f in features])


def _branches(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Each split on a known feature with its children by value: tree_id, node_id, split_attribute, _value, _child, _open.

    ``_open`` is false for an empty child, which counts as no branch.
    """
    splits = nodes.where((F.col("kind") == "split") & F.col("split_attribute").isin(list(features)))
    children = nodes.where(F.col("parent_id").isNotNull()).groupBy("tree_id", F.col("parent_id").alias("node_id"), F.col("branch_value").alias("_value")).agg(
        F.min(F.struct(F.col("node_id").alias("child"), (F.col("kind") != "empty").alias("open"))).alias("_c")
    )
    children = children.select("tree_id", "node_id", "_value", F.col("_c.child").alias("_child"), F.col("_c.open").alias("_open"))
    return join_on(children, splits.select("tree_id", "node_id", "split_attribute"), ["tree_id", "node_id"])


def stand_ins(counts: DataFrame, nodes: DataFrame, features: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The branch that the stand-in feature of each split gives each value, and the branch of most rows.

    ``counts`` has tree_id, the features and a count ``n``. Returns (tree_id, node_id,
    stand_in, _value, _child) and (tree_id, node_id, stand_in, _most).
    """
    seen = visited_splits(counts, nodes, features, ["tree_id"]).withColumnRenamed("split_node_id", "node_id")
    splits = nodes.where(F.col("kind") == "split").select("tree_id", "node_id", "split_attribute")
    seen = join_on(seen, splits, ["tree_id", "node_id"]).withColumn("_value", _value_of("split_attribute", features))
    open_branches = _branches(nodes, features).where("_open").select("tree_id", "node_id", "_value", "_child")
    known = materialize(join_on(seen, open_branches, ["tree_id", "node_id", "_value"]).drop("_value"))

    here = ["tree_id", "node_id"]
    most = F.max(F.struct("n", (-F.col("_child")).alias("child")))
    others = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(f).alias("stand_in"), as_text(f).alias("_value")) for i, f in enumerate(features)])
    votes = known.select(*here, "split_attribute", "_child", "n", F.inline(others)).where(F.col("stand_in") != F.col("split_attribute"))
    votes = votes.groupBy(*here, "place", "stand_in", "_value", "_child").agg(F.sum("n").alias("n"))
    sent = votes.groupBy(*here, "place", "stand_in", "_value").agg(most.alias("m"))
    chosen = sent.groupBy(*here, "place", "stand_in").agg(F.sum("m.n").alias("right"))
    chosen = chosen.groupBy(*here).agg(F.max(F.struct("right", -F.col("place"), "stand_in")).alias("c")).select(*here, F.col("c.stand_in").alias("stand_in"))
    sent = join_on(sent, chosen, [*here, "stand_in"]).select(*here, "stand_in", "_value", (-F.col("m.child")).alias("_child"))
    overall = known.groupBy(*here, "_child").agg(F.sum("n").alias("n")).groupBy(*here).agg(most.alias("m"))
    overall = join_on(overall, chosen, here).select(*here, "stand_in", (-F.col("m.child")).alias("_most"))
    return materialize(sent), materialize(overall)


def route_with_stand_ins(counts: DataFrame, nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Where each combination of feature values ends in each tree: tree_id, the features, node_id, prediction, used_surrogate.

    A row without a branch at a split takes the one that the stand-in gives its value, or the
    branch of most rows if no row with a branch has that value. Ties go to the smallest node and the
    earliest feature. A split that no row with a branch reached ends the way, as without stand-ins.
    ``counts`` has the features and a count ``n``; ``nodes`` are published trees with a tree_id.
    """
    nodes = materialize(nodes.dropDuplicates(["tree_id", "node_id"]).withColumn("tree_id", F.col("tree_id").cast("long")))
    roots = nodes.where(F.col("parent_id").isNull()).groupBy("tree_id").agg(F.min("node_id").alias("node_id"))
    listed = roots.agg(F.collect_list(F.struct("tree_id", "node_id")).alias("_roots")).withColumn("_one", F.lit(0))
    every = counts.withColumn("_one", F.lit(0)).join(listed, "_one").select(*features, "n", F.inline("_roots"))
    every = materialize(every)
    sent, overall = stand_ins(every.drop("node_id"), nodes, features)
    branches = materialize(_branches(nodes, features))
    info = nodes.select("tree_id", "node_id", "kind", "split_attribute", "prediction")
    here = ["tree_id", "node_id"]

    moving = every.drop("n").withColumn("used_surrogate", F.lit(False))
    ended = None
    depth = nodes.agg(F.max("depth")).first()[0] or 0
    for _ in range(depth + 1):
        at = join_on(moving, info, here, "left").withColumn("_value", _value_of("split_attribute", features))
        at = join_on(at, branches.drop("split_attribute"), [*here, "_value"], "left")
        at = join_on(at, overall, here, "left").drop("_value").withColumn("_value", _value_of("stand_in", features))
        at = join_on(at, sent.withColumnRenamed("_child", "_sent").drop("stand_in"), [*here, "_value"], "left").drop("_value")
        open_branch = F.coalesce("_open", F.lit(False))
        at = at.withColumn("_next", F.when(open_branch, F.col("_child")).otherwise(F.coalesce("_sent", "_most", "_child")))
        at = materialize(at.withColumn("_moved", ~open_branch & F.col("_most").isNotNull()))
        stops = at.where(F.col("_next").isNull()).select("tree_id", *features, "node_id", "kind", "prediction", "used_surrogate")
        ended = stops if ended is None else ended.unionByName(stops)
        moving = at.where(F.col("_next").isNotNull()).select(
            "tree_id", *features, F.col("_next").alias("node_id"), (F.col("used_surrogate") | F.col("_moved")).alias("used_surrogate")
        )
    return ended.select("tree_id", *features, "node_id", F.when(F.col("kind") == "leaf", F.col("prediction")).alias("prediction"), "used_surrogate")
