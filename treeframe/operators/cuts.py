"""Where to cut a value in two or more groups so that knowing the group says most about a yes/no label.

All work is on counts per value, and those are never sorted in one task: ``running_sums`` deals
them to tasks by range and adds what earlier ranges hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeframe.operators.joins import join_on
from treeframe.operators.stats import GAIN_DECIMALS
from treeframe.session import materialize


def running_sums(rows: DataFrame, order: Sequence[str], columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Adds ``<column>_so_far``: the sum over all rows up to this one in ``order``, among those with equal ``by`` columns."""
    group = list(by) or ["_all"]
    rows = rows if by else rows.withColumn("_all", F.lit(0))
    dealt = materialize(rows.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()))
    totals = dealt.groupBy(*group, "_part").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*group, "_part", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    here = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = dealt.withColumns({f"{c}_so_far": F.sum(c).over(here) for c in columns})
    sums = join_on(sums, before, [*group, "_part"])
    return sums.select(*[c for c in rows.columns if c != "_all"], *[(F.col(f"{c}_so_far") + F.col(f"_{c}")).alias(f"{c}_so_far") for c in columns])


def label_bits(n: Column, n_true: Column) -> Column:
    """The bits needed to tell the labels of ``n`` rows of which ``n_true`` are true: n times their entropy."""
    def part(c: Column) -> Column:
        return F.when(c > 0, -c * F.log2(c / n)).otherwise(0.0)

    return part(n_true.cast("double")) + part((n - n_true).cast("double"))


def gain_of_groups(n: Column, n_true: Column, groups: Sequence[tuple[Column, Column]]) -> Column:
    """Information gain, in bits, of parting ``n`` rows into groups, each given as (rows, rows with a true label)."""
    left = sum((label_bits(*g) for g in groups[1:]), label_bits(*groups[0]))
    return (label_bits(n, n_true) - left) / n


def best_edges(rows: DataFrame, value: str, label: str, n_edges: int) -> list[tuple[int, int, float]]:
    """Edges of a whole-number value chosen one after another, each for the highest gain about ``label``: (step, edge, gain).

    An edge parts the values below it from the others. Any value but the smallest can be
    one. Gains are compared after rounding to 12 decimals, with ties to the smaller edge.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("edge")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(label).alias("n_true")
    )
    below = running_sums(counts, ["edge"], ["n", "n_true"])
    below = materialize(below.select("edge", (F.col("n_so_far") - F.col("n")).alias("n"), (F.col("n_true_so_far") - F.col("n_true")).alias("n_true"), "n_so_far", "n_true_so_far"))
    n, n_true = below.agg(F.max("n_so_far"), F.max("n_true_so_far")).first()
    chosen: list[tuple[int, int, int]] = []
    found = []
    for step in range(1, n_edges + 1):
        candidates = below.where((F.col("n") > 0) & ~F.col("edge").isin([e for e, _, _ in chosen]))
        # Rows below each cut, in order: those chosen before and the candidate among them.
        cuts = F.array_sort(F.array(
            F.struct(F.col("n"), F.col("n_true")), *[F.struct(F.lit(c).alias("n"), F.lit(t).alias("n_true")) for _, c, t in chosen]
        ))
        below_cut = [(F.lit(0), F.lit(0)), *[(cuts[i]["n"], cuts[i]["n_true"]) for i in range(step)], (F.lit(n), F.lit(n_true))]
        groups = [(b[0] - a[0], b[1] - a[1]) for a, b in zip(below_cut, below_cut[1:])]
        gain = gain_of_groups(F.lit(n), F.lit(n_true), groups)
        scored = candidates.select(F.struct(F.round(gain, GAIN_DECIMALS), -F.col("edge"), gain.alias("gain"), "edge", "n", "n_true").alias("c"))
        best = scored.agg(F.max("c").alias("c")).first()["c"]
        if best is None:
            break
        chosen.append((best["edge"], best["n"], best["n_true"]))
        found.append((step, best["edge"], best["gain"]))
    return found


def two_way_grouping(rows: DataFrame, label: str) -> DataFrame:
    """The parting of each attribute's values into two groups that says most about ``label``.

    ``rows`` has attribute, value and the label. Of all partings, the best keeps together
    values next to each other in order of their share of true labels, so only those are tried: one per
    distinct share, however many values there are. Group 1 has the lower shares. Ties go to
    fewer values in group 1; values of one share alone are all in group 1, with gain 0.
    Columns: attribute, value, n_rows, true_share, group_no, gain.
    """
    values = materialize(rows.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(label).alias("_true")))
    values = values.withColumn("true_share", F.col("_true") / F.col("n_rows"))
    shares = values.groupBy("attribute", "true_share").agg(
        F.sum("n_rows").alias("n"), F.sum("_true").alias("n_true"), F.count(F.lit(1)).alias("n_values")
    )
    totals = values.groupBy("attribute").agg(F.sum("n_rows").alias("_n"), F.sum("_true").alias("_n_true"))
    cuts = join_on(running_sums(shares, ["true_share"], ["n", "n_true", "n_values"], by=["attribute"]), totals, ["attribute"])
    low = (F.col("n_so_far"), F.col("n_true_so_far"))
    gain = gain_of_groups(F.col("_n"), F.col("_n_true"), [low, (F.col("_n") - low[0], F.col("_n_true") - low[1])])
    cuts = cuts.where(F.col("n_so_far") < F.col("_n")).select(
        "attribute", F.struct(F.round(gain, GAIN_DECIMALS), -F.col("n_values_so_far"), gain.alias("gain"), F.col("true_share").alias("cut")).alias("c")
    )
    best = cuts.groupBy("attribute").agg(F.max("c").alias("c")).select("attribute", F.col("c.gain").alias("gain"), F.col("c.cut").alias("_cut"))
    return join_on(values, best, ["attribute"], "left").select(
        "attribute", "value", "n_rows", "true_share",
        F.when(F.col("true_share") > F.col("_cut"), 2).otherwise(1).alias("group_no"),
        F.coalesce("gain", F.lit(0.0)).alias("gain"),
    )
