"""Label statistics over categorical tables: counts, entropy and information gain.

Every statistic depends on the rows only through counts, so each function
first collapses its input to one row per (group, feature values, label) with
a count (or a sum of ``weight``). That aggregation is the only pass over the
data and is combined map-side, so a hot key costs no more than any other; all
entropy arithmetic then runs on the collapsed table, which has at most the
product of the domain sizes rows per group.

Optional ``by`` columns give one result per group in the same pass; the tree
learner uses them to score every node of a level at once. Values are compared
as text (``true``/``false``, digits), the form in which domains are declared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeframe.operators.domains import as_text, text_of
from treeframe.operators.joins import join_on
from treeframe.session import materialize

GAIN_DECIMALS = 12


def compress(df: DataFrame, columns: Sequence[str], weight: str | None = None, name: str = "n") -> DataFrame:
    """One row per distinct combination of ``columns`` with its count (or weight sum)."""
    w = F.sum(F.col(weight)).cast("long") if weight else F.count(F.lit(1))
    return df.groupBy(*columns).agg(w.alias(name))


def _xlogx_term(part: Column, whole: Column) -> Column:
    """-(part/whole) * log2(part/whole), with 0 log 0 = 0."""
    p = part.cast("double") / whole.cast("double")
    return F.when(part > 0, -p * F.log2(p)).otherwise(F.lit(0.0))


def _long(counts: DataFrame, keep: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Unpivot feature columns into (attribute, value-as-text) rows."""
    entries = [F.struct(F.lit(f).alias("attribute"), as_text(F.col(f)).alias("value")) for f in features]
    return counts.select(*keep, F.inline(F.array(*entries)))


def _feature_position(features: Sequence[str]) -> Column:
    return F.array_position(F.array(*[F.lit(f) for f in features]), F.col("attribute")).cast("int")


def class_distribution(
    df: DataFrame,
    label: str,
    label_values: Sequence,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Rows per label value (every declared value, zeros included) and its share.

    Columns: by..., label, n_rows, n_total, share (NULL when the group is empty).
    """
    by = list(by)
    w = F.col(weight) if weight else F.lit(1)
    texts = [text_of(v) for v in label_values]
    lab = as_text(F.col(label))
    aggs = [F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("n_total")]
    aggs += [
        F.coalesce(F.sum(F.when(lab.eqNullSafe(F.lit(t)), w)), F.lit(0)).cast("long").alias(f"_n{i}")
        for i, t in enumerate(texts)
    ]
    per_group = df.groupBy(*by).agg(*aggs)
    label_type = df.schema[label].dataType.simpleString()
    entries = [
        F.struct(F.lit(t).cast(label_type).alias(label), F.col(f"_n{i}").alias("n_rows"), F.lit(i).alias("_ord"))
        for i, t in enumerate(texts)
    ]
    out = per_group.select(*by, "n_total", F.inline(F.array(*entries)))
    return out.select(
        *by,
        label,
        "n_rows",
        "n_total",
        F.try_divide(F.col("n_rows").cast("double"), F.col("n_total").cast("double")).alias("share"),
    )


def label_entropy(
    df: DataFrame,
    label: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    positive=None,
) -> DataFrame:
    """Shannon entropy in bits of the label per group, with 0 log 0 = 0.

    Columns: by..., n_rows, [n_positive when ``positive`` is given], entropy.
    Without groups there is always one row; an empty table has NULL entropy.
    """
    by = list(by)
    per_label = compress(df, by + [label], weight, "n_y")
    per_label = per_label.withColumn("n", F.sum("n_y").over(Window.partitionBy(*by)))
    aggs = [F.coalesce(F.sum("n_y"), F.lit(0)).cast("long").alias("n_rows")]
    if positive is not None:
        is_pos = as_text(F.col(label)).eqNullSafe(F.lit(text_of(positive)))
        aggs.append(F.coalesce(F.sum(F.when(is_pos, F.col("n_y"))), F.lit(0)).cast("long").alias("n_positive"))
    aggs.append(F.sum(_xlogx_term(F.col("n_y"), F.col("n"))).alias("entropy"))
    return per_label.groupBy(*by).agg(*aggs) if by else per_label.agg(*aggs)


def _conditional_terms(
    counts: DataFrame,
    features: Sequence[str],
    label: str,
    by: Sequence[str],
    domains: DataFrame | None,
    candidates: DataFrame | None,
) -> DataFrame:
    """Per (by, attribute): sum over declared values v and labels y of
    -(n_vy / n) * log2(n_vy / n_v), before division by the group total n."""
    by = list(by)
    long = _long(counts, by + [label, "n"], features)
    if candidates is not None:
        long = join_on(long, candidates, by + ["attribute"], "left_semi")
    if domains is not None:
        d = domains.select(F.col("attribute").alias("_da"), F.col("value").alias("_dv"))
        cond = (long["attribute"] == d["_da"]) & long["value"].eqNullSafe(d["_dv"])
        long = long.join(d, cond, "left_semi")
    vy = long.groupBy(*by, "attribute", "value", label).agg(F.sum("n").alias("n_vy"))
    vy = vy.withColumn("n_v", F.sum("n_vy").over(Window.partitionBy(*by, "attribute", "value")))
    # -(n_vy/n) log2(n_vy/n_v) = (n_v/n) * -(n_vy/n_v) log2(n_vy/n_v); divide by n later.
    term = F.when(F.col("n_vy") > 0, -F.col("n_vy") * F.log2(F.col("n_vy") / F.col("n_v"))).otherwise(0.0)
    return vy.groupBy(*by, "attribute").agg(F.sum(term).alias("_cond_sum"))


def information_gain(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    domains: DataFrame | None = None,
    by: Sequence[str] = (),
    weight: str | None = None,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Entropy, conditional entropy, gain and rank of each feature, per group.

    ``domains`` restricts the values that enter the conditional entropy to the
    declared ones (others add nothing); without it every value present counts.
    ``candidates`` (by..., attribute) limits which features are scored per
    group. Rank 1 is the highest gain rounded to 12 decimals, ties going to
    the feature listed first.

    Columns: by..., attribute, n_rows, entropy, conditional_entropy, gain, rank.
    """
    by = list(by)
    features = list(features)
    # Several steps below use the counts; computed once, they cost one read of the records.
    counts = materialize(compress(df.where(F.col(label).isNotNull()), by + features + [label], weight))
    node = label_entropy(counts, label, by, weight="n")
    # Without groups, one constant group key keeps every step a keyed join.
    keys = by or ["_g"]
    if not by:
        counts = counts.withColumn("_g", F.lit(0))
        node = node.withColumn("_g", F.lit(0))
    if candidates is not None and not by:
        candidates = candidates.withColumn("_g", F.lit(0))
    cond = _conditional_terms(counts, features, label, keys, domains, candidates)
    if candidates is None:
        cands = node.select(*keys, F.explode(F.array(*[F.lit(f) for f in features])).alias("attribute"))
    else:
        cands = candidates
    scored = join_on(join_on(cands, node, keys, "inner"), cond, keys + ["attribute"], "left")
    ce = F.when(
        F.col("n_rows") > 0, F.coalesce(F.col("_cond_sum"), F.lit(0.0)) / F.col("n_rows").cast("double")
    )
    scored = scored.withColumn("conditional_entropy", ce).withColumn(
        "gain", F.col("entropy") - F.col("conditional_entropy")
    )
    order = Window.partitionBy(*keys).orderBy(
        F.round(F.col("gain"), GAIN_DECIMALS).desc_nulls_last(), _feature_position(features).asc()
    )
    scored = scored.withColumn("rank", F.row_number().over(order).cast("int"))
    return scored.select(*by, "attribute", "n_rows", "entropy", "conditional_entropy", "gain", "rank")


def conditional_entropy(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    domains: DataFrame | None = None,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Expected label entropy after splitting on each feature: by..., attribute, conditional_entropy."""
    g = information_gain(df, features, label, domains, by, weight)
    return g.select(*by, "attribute", "conditional_entropy")


def best_split(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    domains: DataFrame | None = None,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """The rank-1 feature per group with its gain: by..., attribute, gain."""
    g = information_gain(df, features, label, domains, by, weight)
    return g.where(F.col("rank") == 1).select(*by, "attribute", "gain")


def majority_class(
    df: DataFrame,
    label: str,
    label_values: Sequence,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """The most frequent label per group, ties to the earliest declared value.

    Columns: by..., label, n_rows. Without groups an empty table gives one row
    with a NULL label and n_rows 0.
    """
    by = list(by)
    dist = class_distribution(df, label, label_values, by, weight)
    ordinal = F.array_position(
        F.array(*[F.lit(text_of(v)) for v in label_values]), as_text(F.col(label))
    )
    dist = dist.withColumn("_ord", ordinal)
    best = Window.partitionBy(*by).orderBy(F.col("n_rows").desc(), F.col("_ord").asc())
    top = dist.withColumn("_rn", F.row_number().over(best)).where("_rn = 1")
    return top.select(
        *by,
        F.when(F.col("n_rows") > 0, F.col(label)).alias(label),
        "n_rows",
    )


def value_counts(
    df: DataFrame,
    features: Sequence[str],
    domains: DataFrame,
    weight: str | None = None,
) -> DataFrame:
    """Rows per declared (attribute, value), zeros included: attribute, value, ordinal, n_rows."""
    counts = compress(df, list(features), weight)
    long = _long(counts, ["n"], features).groupBy("attribute", "value").agg(F.sum("n").alias("_n"))
    d = domains.select("attribute", "value", "ordinal")
    cond = (d["attribute"] == long["attribute"]) & d["value"].eqNullSafe(long["value"])
    out = d.join(long, cond, "left").select(
        d["attribute"], d["value"], d["ordinal"], F.coalesce(long["_n"], F.lit(0)).cast("long").alias("n_rows")
    )
    return out


def contingency_counts(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    label_values: Sequence,
    domains: DataFrame,
    weight: str | None = None,
) -> DataFrame:
    """Rows per declared (attribute, value) and label value, zeros included, with the
    label's share within the value: attribute, value, label, n_rows, n_value, share."""
    counts = compress(df, list(features) + [label], weight)
    long = _long(counts, [label, "n"], features).groupBy("attribute", "value", label).agg(F.sum("n").alias("_n"))
    label_type = df.schema[label].dataType.simpleString()
    labels = F.array(*[F.lit(text_of(v)).cast(label_type) for v in label_values])
    d = domains.select("attribute", "value", "ordinal").withColumn(label, F.explode(labels))
    cond = (
        (d["attribute"] == long["attribute"])
        & d["value"].eqNullSafe(long["value"])
        & d[label].eqNullSafe(long[label])
    )
    out = d.join(long, cond, "left").select(
        d["attribute"], d["value"], d[label], F.coalesce(long["_n"], F.lit(0)).cast("long").alias("n_rows")
    )
    out = out.withColumn("n_value", F.sum("n_rows").over(Window.partitionBy("attribute", "value")))
    return out.withColumn(
        "share", F.try_divide(F.col("n_rows").cast("double"), F.col("n_value").cast("double"))
    )
