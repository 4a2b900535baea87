"""What was known about a row's customer, product or other group before the row's own day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_earlier_counts(rows: DataFrame, group: str, day: str, flag: Column, out: str) -> DataFrame:
    """``rows`` with ``out``, the rows of the same ``group`` from days before, and ``<out>_flagged``, those with ``flag``.

    Rows without a ``day`` or ``group`` get 0 and count for none. Rows are added up per group and day
    first, so the running totals see one row for each day, however many rows a group has.
    """
    keys = {"_group": F.col(group), "_day": F.col(day)}
    dated = rows.where(F.col(day).isNotNull() & F.col(group).isNotNull())
    daily = dated.groupBy(*[c.alias(name) for name, c in keys.items()]).agg(F.count(F.lit(1)).alias("_n"), F.count_if(flag).alias("_flagged"))
    before = Window.partitionBy("_group").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    names = {"_n": out, "_flagged": f"{out}_flagged"}
    totals = daily.select(*keys, *[F.sum(c).over(before).alias(f"_before{c}") for c in names])
    joined = rows.join(totals, (rows[group] == totals["_group"]) & (rows[day] == totals["_day"]), "left")
    return joined.select(*[rows[c] for c in rows.columns], *[F.coalesce(f"_before{c}", F.lit(0)).cast("long").alias(name) for c, name in names.items()])
