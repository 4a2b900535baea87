"""Multiway ID3 decision trees as node tables, grown and applied with DataFrames.

Training (``fit``)
    ID3 needs the data only through counts, so the training rows are read
    once and collapsed to one weighted row per (tree, feature values, label),
    which is checkpointed. The trees then grow one level at a time. One CASE
    expression, built from the splits decided so far, gives each weighted row
    the number of the node it has reached; one grouped count gives every node
    of the level its label counts per attribute value; and the gains, the
    best split and the leaf decisions are column expressions over those
    counts. The level's decisions (one row per node, size-checked) come back
    to the driver to build the next level's expression. Trees or domains too
    large for that grow by joins instead, with the same result. All nodes of all
    trees of a level are decided by one job, so the number of jobs grows with
    the depth (at most one level per feature), not with the number of nodes.
    A single tree over small domains has few possible nodes. One job decides them
    all, and the tree is made of those that its splits reach.

    Several trees can grow together: ``tree_keys`` name columns that select a
    tree (a marketplace, a fold, a threshold), and each tree gets its own
    node numbering.

Node table
    One row per node: tree keys, node_id (root 0, then breadth-first by depth,
    parent and domain order), parent_id, depth, branch_value (the parent's
    value as text), path ('/attribute=value' per step), kind ('split', 'leaf'
    or 'empty'), split_attribute and gain (splits only), n_rows, label_counts
    (rows per declared label value) and prediction (leaves only).

Rules
    A node with no rows is 'empty'. A node is a leaf predicting its majority
    label (ties to the earliest declared label value) when it has at most
    ``leaf_threshold`` rows, all its rows share one label, or no unused
    feature remains. Otherwise it splits on the unused feature with the
    highest gain rounded to 12 decimals (ties to the earliest feature), with
    one child per declared value of that feature; a row whose value is not
    declared reaches no child.

Scoring (``predict``)
    A small tree becomes one nested CASE expression evaluated in place, with
    no shuffle; a large one is applied by one pair of joins per level.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeframe.operators.domains import as_text, collect_domains, text_of, with_ordinals
from treeframe.operators import sqltext as Q
from treeframe.operators.joins import join_on
from treeframe.operators.stats import GAIN_DECIMALS
from treeframe.session import materialize

DEFAULT_LEAF_THRESHOLD = 10_000

# Above this many nodes a tree is applied by joins instead of one expression.
MAX_EXPRESSION_NODES = 2_048

NODE_COLUMNS = (
    "node_id",
    "parent_id",
    "depth",
    "branch_value",
    "path",
    "kind",
    "split_attribute",
    "gain",
    "n_rows",
    "label_counts",
    "prediction",
)


def _value_of(attribute: Column, features: Sequence[str]) -> Column:
    """The text value of the feature named by ``attribute`` (NULL for an unknown name)."""
    expr = None
    for f in features:
        v = as_text(F.col(f))
        expr = F.when(attribute == F.lit(f), v) if expr is None else expr.when(attribute == F.lit(f), v)
    return expr if expr is not None else F.lit(None).cast("string")


# These expressions are SQL text, as a fit builds hundreds of them and each Column call costs a trip to the JVM.
def _entropy_of_counts(counts: list[str], n: str) -> str:
    """Entropy in bits of label counts summing to ``n`` (0 log 0 = 0)."""
    return " + ".join(f"CASE WHEN {c} > 0 THEN -({c} / {n}) * log2({c} / {n}) ELSE 0D END" for c in counts) or "0D"


def _split_terms(counts: list[str], n_v: str) -> str:
    """Sum over labels of -n_vy * log2(n_vy / n_v) for one attribute value."""
    return " + ".join(f"CASE WHEN {c} > 0 THEN -{c} * log2({c} / {n_v}) ELSE 0D END" for c in counts) or "0D"


# Largest per-level statistics table (nodes x attribute values) decided in a
# single task; larger levels keep Spark's partitioning.
SINGLE_TASK_ROWS = 2_000_000

# Most split nodes routed by one expression built from them, and most nodes of a
# level whose decisions come to the driver. Larger trees grow by joins.
MAX_ROUTING_SPLITS = 10_000
MAX_LEVEL_NODES = 200_000

# Most pairs of declared feature values and sets of features for which one job decides
# all possible nodes. The review features have 2,304.
MAX_POSSIBLE = 10_000


def _ordinal_of(attribute: Column, features: Sequence[str], ordcol: dict) -> Column:
    """The row's declared position of the feature named by ``attribute``."""
    expr = None
    for f in features:
        test = attribute == F.lit(f)
        expr = F.when(test, F.col(ordcol[f])) if expr is None else expr.when(test, F.col(ordcol[f]))
    return expr


def _ordinal_expr(text: str, values: list) -> Column:
    """1-based position of a text value (SQL text) in a declared domain, NULL if undeclared."""
    known = ", ".join(f"{Q.literal(v)}, {i + 1}" for i, v in enumerate(values) if v is not None)
    null_pos = next((i + 1 for i, v in enumerate(values) if v is None), None)
    hit = f"element_at(map({known}), {text})" if known else "NULL"
    return F.expr(f"CAST(CASE WHEN {text} IS NULL THEN {Q.literal(null_pos)} ELSE {hit} END AS INT)")


def _possible_nodes(features: Sequence[str], ordcol: dict, strides: dict) -> Column:
    """Every node that a row may reach, whichever features are split on: its number ``_nid`` and the features ``_used`` above it.

    The number is the sum of stride x declared position; it is NULL where the row has an undeclared value.
    """
    nodes = []
    for chosen in range(2 ** len(features)):
        used = list(compress(features, (chosen >> j & 1 for j in range(len(features)))))
        number = " + ".join(["0", *(f"{strides[f]} * {Q.ident(ordcol[f])}" for f in used)])
        nodes.append(f"named_struct('_nid', {number}, '_used', {Q.literal(used, 'array<string>')})")
    return F.expr(f"inline(array({', '.join(nodes)}))")


def fit(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    domains: DataFrame,
    label_values: Sequence,
    leaf_threshold: int | str = DEFAULT_LEAF_THRESHOLD,
    tree_keys: Sequence[str] = (),
    weight: str | None = None,
    excluded: str | None = None,
) -> DataFrame:
    """Grow one ID3 tree per distinct value of ``tree_keys``; returns the node table.

    ``domains`` (attribute, value, ordinal) declares each feature's values as
    text. ``label_values`` is the label's declared order, used for ties; rows
    whose label is NULL or not declared are left out. ``leaf_threshold`` is a
    number, or the name of a tree key column holding each tree's threshold;
    ``excluded`` optionally names a tree key column holding an array of
    features that tree may not use. Without tree keys an empty input gives
    one 'empty' root.

    Internally a node is identified by its ordinal path, the declared
    positions of the values along its branch; breadth-first numbering is the
    order of (depth, ordinal path), so ids are assigned once at the end.
    """
    spark = rows.sparkSession
    features = list(features)
    keys = list(tree_keys)
    ikeys = keys or ["_g"]
    label_texts = [text_of(v) for v in label_values]
    label_type = rows.schema[label].dataType.simpleString()
    w = F.col(weight) if weight else F.lit(1)
    domains = domains.where(F.col("attribute").isin(*features))
    doms = collect_domains(domains)
    if doms is not None:
        doms = {f: doms.get(f, []) for f in features}
    ordcol = {f: f"_o{i}" for i, f in enumerate(features)}

    # One scan: collapse the rows to (tree, declared positions, label) weights. With
    # very large domains the values stay texts here and get their positions by joins.
    def position(f: str) -> Column:
        return as_text(F.col(f)) if doms is None else _ordinal_expr(Q.as_text(f), doms[f])

    label_index = _ordinal_expr(Q.as_text(label), label_texts)
    base = rows.select(
        *[F.col(k) for k in keys],
        *[position(f).alias(ordcol[f]) for f in features],
        label_index.alias("_y"),
        w.alias("_w"),
    ).where(F.col("_y").isNotNull())
    if not keys:
        base = base.withColumn("_g", F.lit(0))
    threshold = F.col(leaf_threshold) if isinstance(leaf_threshold, str) else F.lit(int(leaf_threshold))
    used0 = F.col(excluded).cast("array<string>") if excluded else F.array().cast("array<string>")
    weighted = base.groupBy(*ikeys, *ordcol.values(), "_y").agg(F.sum("_w").cast("long").alias("_w"))
    weighted = weighted.select(*ikeys, threshold.cast("long").alias("_thr"), used0.alias("_used0"), *ordcol.values(), "_y", "_w")
    sizes = [len(doms[f]) + 1 for f in features] if doms is not None else []
    at_once = not keys and doms is not None and math.prod(sizes) <= min(MAX_POSSIBLE >> len(features), MAX_LEVEL_NODES, MAX_ROUTING_SPLITS)
    # Within those limits the counts are few, whatever the number of rows, and they are read once.
    weighted = weighted.coalesce(1) if at_once else materialize(weighted)
    strides = {f: math.prod(sizes[:j]) for j, f in enumerate(features)}
    key_types = {k: weighted.schema[k].dataType.simpleString() for k in ikeys}

    n_labels = len(label_texts)

    # A node is identified by its tree key and its ordinal path (the declared
    # positions of the values along its branch). The nodes waiting to be
    # decided at a level are numbered 0, 1, ...; each row carries the number
    # of the node it has reached (``_nid``), given by one CASE expression
    # built from the splits decided so far.
    def walk(tree_splits: dict, opath: tuple, index: dict) -> str | None:
        attr = tree_splits[opath]["split_attribute"]
        whens = []
        for i in range(len(doms[attr])):
            child = opath + (i + 1,)
            if child in tree_splits:
                sub = walk(tree_splits, child, index)
            else:
                sub = str(index[child]) if child in index else None
            if sub is not None:
                whens.append(f"WHEN {Q.ident(ordcol[attr])} = {i + 1} THEN {sub}")
        return f"CASE {' '.join(whens)} END" if whens else None

    def route_to_level(splits_by_tree: dict, pending: list) -> Column:
        by_tree: dict = {}
        for nid, node in enumerate(pending):
            by_tree.setdefault(node["kv"], {})[node["opath"]] = nid
        whens = []
        for kv, index in by_tree.items():
            sub = walk(splits_by_tree[kv], (), index)
            if sub is None:
                continue
            test = " AND ".join(f"{Q.ident(k)} <=> {Q.literal(v, key_types[k])}" for k, v in zip(ikeys, kv))
            whens.append(f"WHEN {test} THEN {sub}")
        return F.expr(f"CASE {' '.join(whens)} END") if whens else F.lit(None).cast("int")

    # The level step's aggregations name columns only, so they are built once.
    # Label counts per (node, attribute, declared position); the entry with
    # attribute '' carries the node's totals, undeclared values included.
    entries = ["named_struct('a', '', 'o', CAST(NULL AS INT))"]
    entries += [f"named_struct('a', {Q.literal(f)}, 'o', {Q.ident(ordcol[f])})" for f in features]
    explode_entries = F.expr(f"inline(array({', '.join(entries)}))")
    keep_entry = F.expr("a = '' OR (o IS NOT NULL AND NOT array_contains(_used, a))")
    cont_aggs = [F.expr("sum(_w) AS n_v")]
    cont_aggs += [F.expr(f"coalesce(sum(CASE WHEN _y = {i + 1} THEN _w END), 0L) AS _c{i}") for i in range(n_labels)]
    cond_term = _split_terms([f"_c{i}" for i in range(n_labels)], "CAST(n_v AS DOUBLE)")
    node_aggs = [F.expr("max(CASE WHEN a = '' THEN n_v END) AS n_rows")]
    node_aggs += [F.expr(f"max(CASE WHEN a = '' THEN _c{i} END) AS _n{i}") for i in range(n_labels)]
    node_aggs += [F.expr(f"sum(CASE WHEN a = {Q.literal(f)} THEN {cond_term} END) AS _h{j}") for j, f in enumerate(features)]
    group_cols = [*ikeys, "_used0", "_thr", "_nid", "_used"]

    # Each unused feature's gain, then the best one, then what becomes of the node.
    n, label_cols = "CAST(n_rows AS DOUBLE)", [f"_n{i}" for i in range(n_labels)]
    candidates = [
        f"CASE WHEN NOT array_contains(_used, {Q.literal(f)}) THEN named_struct("
        f"'rg', round(_entropy - coalesce(_h{j}, 0D) / {n}, {GAIN_DECIMALS}), 'neg_pos', {-(j + 1)}, "
        f"'attribute', {Q.literal(f)}, 'gain', _entropy - coalesce(_h{j}, 0D) / {n}) END"
        for j, f in enumerate(features)
    ]
    n_present = " + ".join(f"CAST({c} > 0 AS INT)" for c in label_cols)
    n_unused = f"size(array_except({Q.literal(features, 'array<string>')}, _used))"
    with_entropy = F.expr(f"{_entropy_of_counts(label_cols, n)} AS _entropy")
    with_best = [
        F.expr(f"{f'greatest({", ".join(candidates)})' if len(candidates) > 1 else candidates[0]} AS _best"),
        F.expr(f"n_rows <= _thr OR {n_present} <= 1 OR {n_unused} = 0 AS _is_leaf"),
        F.expr(f"array({', '.join(label_cols)}) AS label_counts"),
    ]
    majority = f"element_at({Q.literal(label_texts, 'array<string>')}, CAST(array_position(label_counts, array_max(label_counts)) AS INT))"
    decided_cols = [
        *ikeys, "_used0", "_nid", "_used", "n_rows", "label_counts",
        F.expr("CASE WHEN _is_leaf THEN 'leaf' ELSE 'split' END AS kind"),
        F.expr("CASE WHEN NOT _is_leaf THEN _best.attribute END AS split_attribute"),
        F.expr("CASE WHEN NOT _is_leaf THEN _best.gain END AS gain"),
        F.expr(f"CASE WHEN _is_leaf THEN {majority} END AS _pred"),
    ]

    def decisions(frontier: DataFrame, one_task: bool = False) -> DataFrame:
        cont = frontier.select(*group_cols, "_y", "_w", explode_entries).where(keep_entry)
        cont = cont.groupBy(*group_cols, "a", "o").agg(*cont_aggs)
        cont = cont.coalesce(1) if one_task else cont
        return cont.groupBy(*group_cols).agg(*node_aggs).select("*", with_entropy).select("*", *with_best).select(*decided_cols)

    def grow_by_joins() -> DataFrame:
        return _grow_by_joins(weighted, decisions, domains, doms is None, keys, ordcol, n_labels, label_type)

    if doms is None:
        return grow_by_joins()
    n_values = sum(len(v) for v in doms.values())
    levels: list[list] = []
    splits_by_tree: dict = {}
    pending: list = []
    n_level_nodes = weighted.count() if keys else 1
    n_splits = 0
    if at_once:
        frontier = weighted.select("*", _possible_nodes(features, ordcol, strides)).where(F.col("_nid").isNotNull())
        possible = {r["_nid"]: r.asDict() for r in decisions(frontier).collect()}
    for depth in range(len(features) + 1):
        if at_once:
            pass
        elif depth == 0:
            frontier = weighted.select(
                *ikeys, "_used0", "_thr", F.lit(0).alias("_nid"), *ordcol.values(), "_y", "_w"
            ).withColumn("_used", F.col("_used0"))
        else:
            nid = route_to_level(splits_by_tree, pending)
            used_by_nid = "array(" + ", ".join(Q.literal(node["used"], "array<string>") for node in pending) + ")"
            frontier = weighted.select(
                *ikeys, "_used0", "_thr", nid.alias("_nid"), *ordcol.values(), "_y", "_w"
            ).where(F.col("_nid").isNotNull()).withColumn("_used", F.element_at(F.expr(used_by_nid), F.col("_nid") + 1))

        if at_once:
            numbers = [node["number"] for node in pending] if depth else [0]
            got = [{**possible[number], "_nid": i} for i, number in enumerate(numbers) if number in possible]
        else:
            # A level's decisions are small (one row per node, size-checked):
            # they come to the driver in one job and route the next level.
            decided = decisions(frontier, n_level_nodes * (n_values + 1) <= SINGLE_TASK_ROWS)
            got = [r.asDict() for r in decided.limit(MAX_LEVEL_NODES + 1).collect()]
            if len(got) > MAX_LEVEL_NODES:
                return grow_by_joins()
        level = []
        for d in got:
            kv = tuple(tuple(d[k]) if isinstance(d[k], list) else d[k] for k in ikeys)
            if depth == 0:
                node = {"kv": kv, "opath": (), "depth": 0, "path": "", "branch": None, "used": list(d["_used0"] or []), "number": 0}
            else:
                node = pending[d["_nid"]]
            level.append({**d, **node})
        levels.append(level)
        splits = [d for d in level if d["kind"] == "split"]
        if not splits:
            break
        n_splits += len(splits)
        n_level_nodes = sum(len(doms[d["split_attribute"]]) for d in splits)
        if n_splits > MAX_ROUTING_SPLITS or n_level_nodes > MAX_LEVEL_NODES:
            return grow_by_joins()
        pending = []
        for d in splits:
            splits_by_tree.setdefault(d["kv"], {})[d["opath"]] = d
            attr = d["split_attribute"]
            for i, v in enumerate(doms[attr]):
                step = f"/{attr}={'NULL' if v is None else v}"
                pending.append(
                    {
                        "kv": d["kv"],
                        "opath": d["opath"] + (i + 1,),
                        "depth": depth + 1,
                        "path": d["path"] + step,
                        "branch": v,
                        "used": list(d["used"]) + [attr],
                        "number": d["number"] + strides[attr] * (i + 1) if at_once else None,
                    }
                )

    return _node_table(spark, levels, keys, ikeys, key_types, doms, label_texts, label_type)


def _grow_by_joins(
    weighted: DataFrame, decisions, domains: DataFrame, texts: bool, keys: list, ordcol: dict, n_labels: int, label_type: str
) -> DataFrame:
    """The node table of trees of any size: nodes, rows and domains stay in DataFrames.

    ``_nid`` is a node's ordinal path. ``texts``: the features of ``weighted`` are
    still values, not positions.
    """
    ikeys = keys or ["_g"]
    here = [*ikeys, "_nid"]
    root = F.array().cast("array<int>").alias("_nid")
    given = domains.dropDuplicates(["attribute", "value"]).select("attribute", "value", F.col("ordinal").alias("_given"))
    domains = materialize(with_ordinals(given, [F.col("_given").asc(), F.col("value").asc()]).select("attribute", "value", "ordinal"))
    if texts:
        for f, c in ordcol.items():
            places = domains.where(F.col("attribute") == f).select(F.col("value").alias(c), F.col("ordinal").alias("_at"))
            weighted = join_on(weighted, places, [c], "left").drop(c).withColumnRenamed("_at", c)
        weighted = materialize(weighted)

    frontier = weighted.withColumn("_nid", root).withColumn("_used", F.col("_used0"))
    start = weighted.select(*ikeys).distinct() if keys else weighted.sparkSession.range(1).select(F.lit(0).alias("_g"))
    open_nodes = start.select(*ikeys, root, F.lit(None).cast("string").alias("branch_value"), F.lit("").alias("path"))
    nodes = None
    for _ in range(len(ordcol) + 1):
        level = materialize(join_on(open_nodes, decisions(frontier).drop("_used0", "_used"), here, "left"))
        nodes = level if nodes is None else nodes.unionByName(level)
        splits = level.where(F.col("kind") == "split")
        if splits.isEmpty():
            break
        step = F.concat("path", F.lit("/"), "split_attribute", F.lit("="), F.coalesce("value", F.lit("NULL")))
        open_nodes = splits.join(domains, F.col("split_attribute") == F.col("attribute")).select(
            *ikeys, F.concat("_nid", F.array("ordinal")).alias("_nid"), F.col("value").alias("branch_value"), step.alias("path")
        )
        moved = join_on(frontier, splits.select(*here, "split_attribute"), here)
        moved = moved.withColumn("_at", _ordinal_of(F.col("split_attribute"), list(ordcol), ordcol)).where(F.col("_at").isNotNull())
        moved = moved.withColumn("_nid", F.concat("_nid", F.array("_at"))).withColumn("_used", F.concat("_used", F.array("split_attribute")))
        frontier = materialize(moved.drop("_at", "split_attribute"))

    nodes = with_ordinals(nodes.withColumn("depth", F.size("_nid")), [F.col("depth").asc(), F.col("_nid").asc()], ikeys)
    nodes = materialize(nodes.withColumn("node_id", F.col("ordinal").cast("long") - 1))
    parents = nodes.select(*ikeys, F.col("_nid").alias("_up"), F.col("node_id").alias("parent_id"))
    nodes = nodes.withColumn("_up", F.when(F.col("depth") > 0, F.slice("_nid", 1, F.col("depth") - 1)))
    nodes = join_on(nodes, parents, [*ikeys, "_up"], "left").withColumns({
        "kind": F.coalesce("kind", F.lit("empty")),
        "n_rows": F.coalesce("n_rows", F.lit(0).cast("long")),
        "label_counts": F.coalesce("label_counts", F.array_repeat(F.lit(0).cast("long"), n_labels)),
        "prediction": F.col("_pred").cast(label_type),
    })
    return nodes.select(*keys, *NODE_COLUMNS)


def _node_table(spark, levels, keys, ikeys, key_types, doms, label_texts, label_type) -> DataFrame:
    """The node table from the decided levels: every split gets one child per
    declared value (those without rows are 'empty'), and ids follow
    breadth-first order, which is the order of (depth, ordinal path)."""
    decided = {(d["kv"], d["opath"]): d for level in levels for d in level}
    trees: dict[tuple, list] = {}
    for (kv, opath), d in decided.items():
        if not opath:
            trees.setdefault(kv, []).append(((), 0, "", None))
    if not keys:
        trees.setdefault((0,), [((), 0, "", None)])
    for (kv, opath), d in decided.items():
        if d["kind"] != "split":
            continue
        attr = d["split_attribute"]
        for i, v in enumerate(doms[attr]):
            step = f"/{attr}={'NULL' if v is None else v}"
            trees[kv].append((opath + (i + 1,), len(opath) + 1, d["path"] + step, v))
    zeros = [0] * len(label_texts)
    out = []
    for kv, nodes in trees.items():
        nodes.sort(key=lambda t: (t[1], t[0]))
        ids = {opath: i for i, (opath, _, _, _) in enumerate(nodes)}
        for opath, depth, path, branch in nodes:
            d = decided.get((kv, opath))
            kind = d["kind"] if d else "empty"
            out.append(
                (
                    *([list(v) if isinstance(v, tuple) else v for v in kv] if keys else []),
                    ids[opath],
                    ids[opath[:-1]] if opath else None,
                    depth,
                    branch,
                    path,
                    kind,
                    d["split_attribute"] if d and kind == "split" else None,
                    d["gain"] if d and kind == "split" else None,
                    d["n_rows"] if d else 0,
                    list(d["label_counts"]) if d else zeros,
                    d["_pred"] if d and kind == "leaf" else None,
                )
            )
    schema = ", ".join(
        [f"`{k}` {key_types[k]}" for k in keys]
        + [
            "node_id bigint", "parent_id bigint", "depth int", "branch_value string", "path string",
            "kind string", "split_attribute string", "gain double", "n_rows bigint",
            "label_counts array<bigint>", "prediction string",
        ]
    )
    nodes_df = spark.createDataFrame(out, schema)
    return nodes_df.withColumn("prediction", F.col("prediction").cast(label_type))


# ---------------------------------------------------------------------------
# Scoring


def _collect_nodes(nodes: DataFrame, keys: Sequence[str], limit: int) -> list | None:
    cols = [*keys, "node_id", "parent_id", "branch_value", "kind", "split_attribute", "prediction"]
    got = nodes.select(*cols).limit(limit + 1).collect()
    return None if len(got) > limit else got


def _tree_expression(tree_rows, features: Sequence[str], prediction_type: str, with_visits: bool = False) -> str:
    """SQL text of a struct(node_id, prediction[, visits]) routing one row through one tree.

    From the root (parent_id NULL, smallest node_id), a row moves to the first
    child, by node_id, whose branch_value equals its value of the node's split
    attribute, until it reaches a leaf or empty node or no child matches.
    ``visits`` lists the split nodes passed on the way, with their attributes.
    """
    children: dict[int, list] = {}
    for r in tree_rows:
        if r["parent_id"] is not None:
            children.setdefault(r["parent_id"], []).append(r)
    roots = sorted((r for r in tree_rows if r["parent_id"] is None), key=lambda r: r["node_id"])
    known = set(features)
    visit_type = "array<struct<node_id:bigint,split_attribute:string>>"

    def stop(node_id, prediction, visits):
        fields = [
            f"'node_id', {Q.literal(node_id, 'bigint')}",
            f"'prediction', {Q.literal(prediction, prediction_type)}",
        ]
        if with_visits:
            items = ", ".join(
                f"named_struct('node_id', {Q.literal(n, 'bigint')}, 'split_attribute', {Q.literal(a, 'string')})"
                for n, a in visits
            )
            fields.append(f"'visits', CAST(array({items}) AS {visit_type})")
        return "named_struct(" + ", ".join(fields) + ")"

    def build(r, visits):
        if r["kind"] == "leaf":
            return stop(r["node_id"], r["prediction"], visits)
        kids = sorted(children.get(r["node_id"], []), key=lambda k: k["node_id"])
        attr = r["split_attribute"]
        if r["kind"] != "split" or attr not in known or not kids or any(n == r["node_id"] for n, _ in visits):
            return stop(r["node_id"], None, visits)
        here = visits + [(r["node_id"], attr)]
        value = Q.as_text(attr)
        whens = " ".join(
            f"WHEN {value} <=> {Q.literal(k['branch_value'], 'string')} THEN {build(k, here)}" for k in kids
        )
        return f"CASE {whens} ELSE {stop(r['node_id'], None, here)} END"

    if not roots:
        return stop(None, None, [])
    return build(roots[0], [])


def route_expression(
    nodes_rows, features: Sequence[str], keys: Sequence[str], prediction_type: str, with_visits: bool = False
) -> Column:
    """One struct(node_id, prediction[, visits]) column for rows carrying ``keys``."""
    trees: dict[tuple, list] = {}
    for r in nodes_rows:
        trees.setdefault(tuple(r[k] for k in keys), []).append(r)
    if not keys:
        return F.expr(_tree_expression(trees.get((), []), features, prediction_type, with_visits))
    whens = []
    for kv, rows_ in trees.items():
        test = " AND ".join(f"{Q.ident(k)} <=> {Q.literal(v)}" for k, v in zip(keys, kv))
        whens.append(f"WHEN {test} THEN {_tree_expression(rows_, features, prediction_type, with_visits)}")
    none = _tree_expression([], features, prediction_type, with_visits)
    if not whens:
        return F.expr(none)
    return F.expr(f"CASE {' '.join(whens)} ELSE {none} END")


def visited_splits(rows: DataFrame, nodes: DataFrame, features: Sequence[str], tree_keys: Sequence[str] = ()) -> DataFrame:
    """One row per (row, split node it passes), with the attributes split on above that node.

    Columns: the row's columns, split_node_id, used (array of attributes).
    """
    keys = list(tree_keys)
    prediction_type = nodes.schema["prediction"].dataType.simpleString()
    collected = _collect_nodes(nodes, keys, MAX_EXPRESSION_NODES)
    if collected is None:
        ends = route_by_joins(rows, nodes, features, keys).withColumnRenamed("node_id", "_end")
        r = join_on(ends, _splits_down_to(nodes, keys).withColumnRenamed("node_id", "_end"), [*keys, "_end"])
    else:
        r = rows.withColumn("_route", route_expression(collected, features, keys, prediction_type, with_visits=True))
        r = r.withColumn("_visits", F.col("_route.visits")).drop("_route")
    r = r.select("*", F.posexplode("_visits").alias("_pos", "_visit"))
    used = F.transform(F.slice(F.col("_visits"), 1, F.col("_pos")), lambda v: v["split_attribute"])
    return r.select(*rows.columns, F.col("_visit.node_id").alias("split_node_id"), used.alias("used"))


def _splits_down_to(nodes: DataFrame, keys: list) -> DataFrame:
    """For each node, ``_visits``: the splits from the root down to it, itself included."""
    own = F.when(F.col("kind") == "split", F.array(F.struct("node_id", "split_attribute")))
    own = F.coalesce(own, F.array().cast("array<struct<node_id:bigint,split_attribute:string>>"))
    nodes = nodes.select(*keys, "node_id", "parent_id", own.alias("_visits"))
    level = materialize(nodes.where(F.col("parent_id").isNull()).drop("parent_id"))
    found = level
    while not level.isEmpty():
        above = level.select(*keys, F.col("node_id").alias("parent_id"), F.col("_visits").alias("_above"))
        level = join_on(nodes, above, [*keys, "parent_id"])
        level = materialize(level.select(*keys, "node_id", F.concat("_above", "_visits").alias("_visits")))
        found = found.unionByName(level)
    return found


def route_by_joins(rows: DataFrame, nodes: DataFrame, features: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Adds node_id and prediction by walking the tree with one pair of joins per level.

    Same rules as the expression path; for trees too large for one expression.
    """
    keys = list(keys)
    prediction_type = nodes.schema["prediction"].dataType.simpleString()
    info = nodes.select(*keys, "node_id", "kind", "split_attribute", "prediction", "depth")
    edges = (
        nodes.where(F.col("parent_id").isNotNull())
        .groupBy(*keys, "parent_id", "branch_value")
        .agg(F.min("node_id").alias("_child"))
    )
    roots = nodes.where(F.col("parent_id").isNull()).groupBy(*keys).agg(F.min("node_id").alias("_node"))
    max_depth = nodes.agg(F.max("depth")).first()[0] or 0
    if keys:
        cur = join_on(rows, roots, keys, "left")
    else:
        root_id = roots.first()
        cur = rows.withColumn("_node", F.lit(None if root_id is None else root_id["_node"]).cast("long"))
    for _ in range(int(max_depth)):
        step = info.select(*[F.col(k).alias(f"_ik_{k}") for k in keys], F.col("node_id").alias("_inode"), "kind", "split_attribute")
        cond = [cur[k].eqNullSafe(step[f"_ik_{k}"]) for k in keys] + [cur["_node"] == step["_inode"]]
        cur = cur.join(step, cond, "left").withColumn(
            "_value", F.when(F.col("kind") == "split", _value_of(F.col("split_attribute"), features))
        )
        e = edges.select(*[F.col(k).alias(f"_ek_{k}") for k in keys], "parent_id", "branch_value", "_child")
        econd = [cur[k].eqNullSafe(e[f"_ek_{k}"]) for k in keys]
        econd += [cur["_node"] == e["parent_id"], cur["_value"].eqNullSafe(e["branch_value"]), cur["kind"] == "split"]
        # Like the expression, stop at a split on an unknown attribute.
        econd.append(cur["split_attribute"].isin(list(features)))
        cur = cur.join(e, econd, "left").withColumn("_node", F.coalesce(F.col("_child"), F.col("_node")))
        cur = cur.drop(*[f"_ik_{k}" for k in keys], "_inode", "kind", "split_attribute", "_value",
                       *[f"_ek_{k}" for k in keys], "parent_id", "branch_value", "_child")
    fin = info.select(*[F.col(k).alias(f"_fk_{k}") for k in keys], F.col("node_id").alias("_fnode"), "kind", "prediction")
    fcond = [cur[k].eqNullSafe(fin[f"_fk_{k}"]) for k in keys] + [cur["_node"] == fin["_fnode"]]
    out = cur.join(fin, fcond, "left").withColumn(
        "_pred", F.when(F.col("kind") == "leaf", F.col("prediction")).cast(prediction_type)
    )
    return out.drop(*[f"_fk_{k}" for k in keys], "_fnode", "kind", "prediction").withColumnRenamed(
        "_node", "node_id"
    ).withColumnRenamed("_pred", "prediction")


def predict(
    rows: DataFrame,
    nodes: DataFrame,
    features: Sequence[str],
    label: str | None = None,
    tree_keys: Sequence[str] = (),
    max_expression_nodes: int = MAX_EXPRESSION_NODES,
) -> DataFrame:
    """Adds node_id, prediction and, with ``label``, is_correct to every row.

    ``is_correct`` is true when the prediction equals the label and false for
    a NULL prediction (an empty node or a value without a branch).
    """
    keys = list(tree_keys)
    prediction_type = nodes.schema["prediction"].dataType.simpleString()
    collected = _collect_nodes(nodes, keys, max_expression_nodes)
    if collected is not None:
        routed = rows.withColumn("_route", route_expression(collected, features, keys, prediction_type))
        routed = routed.withColumn("node_id", F.col("_route.node_id")).withColumn(
            "prediction", F.col("_route.prediction")
        ).drop("_route")
    else:
        routed = route_by_joins(rows, nodes, features, keys)
    if label is not None:
        routed = routed.withColumn(
            "is_correct", F.coalesce(F.col("prediction") == F.col(label), F.lit(False))
        )
    return routed
