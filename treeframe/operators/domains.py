"""Attribute domains: the ordered values each categorical attribute may take.

A domain table has one row per (attribute, value) with the value as text
(``true``/``false`` for booleans, digits for integers) and its 1-based
``ordinal`` in the declared order. Domains are small; when one is needed on
the driver (to build expressions) its size is checked first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeframe.operators.joins import join_on
from treeframe.session import materialize

# Largest domain table that is ever brought to the driver.
MAX_DOMAIN_ROWS = 100_000

DOMAIN_SCHEMA = "attribute string, value string, ordinal int"


def as_text(c: Column | str) -> Column:
    """A value as the text used in domains: booleans as true/false, numbers as digits."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def text_of(value) -> str | None:
    """The domain text of a Python value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def declared_domains(attribute_domains: DataFrame, preset: str, role: str = "feature") -> DataFrame:
    """Domain rows of one preset and role, as (attribute, value, ordinal)."""
    return (
        attribute_domains.where((F.col("preset") == preset) & (F.col("role") == role))
        .select("attribute", "value", F.col("ordinal").cast("int").alias("ordinal"))
        .dropDuplicates(["attribute", "value"])
    )


def infer_domains(df: DataFrame, attributes) -> DataFrame:
    """Distinct values of each attribute, ordered ascending with NULL first.

    Numeric attributes sort by number, others by code point.
    """
    def entry(a):
        num = F.col(a).cast("double") if _is_numeric(df, a) else F.lit(None).cast("double")
        return F.struct(F.lit(a).alias("attribute"), as_text(F.col(a)).alias("value"), num.alias("_num"))

    long = df.select(F.inline(F.array(*[entry(a) for a in attributes]))).distinct()
    return with_ordinals(long, [F.col("value").isNull().desc(), F.col("_num").asc(), F.col("value").asc()]).drop("_num")


def with_ordinals(values: DataFrame, order: Sequence[Column], by: Sequence[str] = ("attribute",)) -> DataFrame:
    """Adds ``ordinal``, the 1-based place of each row among those with equal ``by`` columns.

    Rows are dealt to partitions by range and written down, so no task ranks all
    values of a group: a row's place is its place in its own partition plus
    the rows that the group has in earlier ones.
    """
    dealt = materialize(values.repartitionByRange(*map(F.col, by), *order).withColumn("_part", F.spark_partition_id()))
    sizes = dealt.groupBy(*by, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*by, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*by, "_part").orderBy(*order))
    placed = join_on(dealt.withColumn("_place", place), before, [*by, "_part"])
    return placed.withColumn("ordinal", (F.col("_place") + F.col("_before")).cast("int")).drop("_part", "_place", "_before")


def _is_numeric(df: DataFrame, attribute: str) -> bool:
    t = df.schema[attribute].dataType.typeName()
    return t in ("integer", "long", "short", "byte")


def collect_domains(domains: DataFrame) -> dict[str, list[str | None]] | None:
    """Domain values per attribute, in declared order, on the driver; None if they are too many for it."""
    rows = domains.select("attribute", "value", "ordinal").limit(MAX_DOMAIN_ROWS + 1).collect()
    if len(rows) > MAX_DOMAIN_ROWS:
        return None
    out: dict[str, list[tuple[int, str | None]]] = {}
    for r in rows:
        out.setdefault(r["attribute"], []).append((r["ordinal"], r["value"]))
    return {a: [v for _, v in sorted(vals, key=lambda t: t[0])] for a, vals in out.items()}


def label_values_from(domains: DataFrame, label: str) -> list[str | None]:
    """Declared label values, in order, from a label domain table."""
    found = domains.where(F.col("attribute") == label).select("ordinal", "value").collect()
    return [r["value"] for r in sorted(found, key=lambda r: r["ordinal"])]
