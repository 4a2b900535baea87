"""Incremental secret scan over every version of every file.

A ledger names each text by its content (a blob) and holds which rules have
scanned which blobs, and what they found. A scan runs a rule only on blobs that
the ledger doesn't have for that rule's version, then findings are joined back
to all paths that hold the blob. Everything is built-in Spark expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from treeframe.session import write_table


class Rule(NamedTuple):
    """A kind of secret. ``group`` of a match must have ``least`` characters. Raise ``version`` with any change."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("repository_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
]


class Ledger(NamedTuple):
    """scanned: (blob, rule) pairs; findings: (blob, rule, kind, start, end), in code points, end exclusive."""

    scanned: DataFrame
    findings: DataFrame


def blob(text: str | Column) -> Column:
    """The content address of a text; NULL counts as empty."""
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256)


def scan(versions: DataFrame, text_col: str = "text", ledger: Ledger | None = None, rules: list[Rule] = RULES) -> Ledger:
    """The ledger after scanning ``versions``, which has one row per version of a file.

    Only texts new to a rule's version are scanned, each once, however many rows
    hold it. Matches of a rule are the leftmost ones that don't overlap; a match
    whose group is too short is dropped, and what it covered stays covered.
    """
    contents = versions.select(blob(F.col(f"`{text_col}`")).alias("blob"), F.coalesce(f"`{text_col}`", F.lit("")).alias("text"))
    names = F.array(*(F.lit(r.name) for r in rules))
    if ledger:
        known = write_table(ledger.scanned.groupBy("blob").agg(F.collect_set("rule").alias("known")), "known-blobs")
        contents = contents.join(known, "blob", "left")
        due = F.array_except(names, F.coalesce("known", F.array().cast("array<string>")))
        contents = contents.select("blob", "text", due.alias("due")).where(F.size("due") > 0)
    else:
        contents = contents.withColumn("due", names)
    new = contents.groupBy("blob", "due").agg(F.any_value("text").alias("text"))
    scanned = contents.select("blob", F.explode("due").alias("rule")).distinct()
    found = Ledger(write_table(scanned, "scanned-blobs"), write_table(_findings(new, rules), "findings"))
    if ledger:
        return Ledger(ledger.scanned.unionByName(found.scanned), ledger.findings.unionByName(found.findings))
    return found


def _findings(blobs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Matches with their places: a text is the stretches between matches and the matches, by turns."""
    by_rule = [
        F.when(
            F.array_contains("due", r.name) & F.col("text").rlike(r.pattern),
            F.struct(
                F.lit(r.name).alias("rule"),
                F.lit(r.kind).alias("kind"),
                F.lit(r.least).alias("least"),
                F.transform(F.split("text", r.pattern, -1), F.length).alias("before"),
                F.transform(F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)), F.length).alias("size"),
                F.transform(F.regexp_extract_all("text", F.lit(r.pattern), F.lit(r.group)), F.length).alias("group_size"),
            ),
        )
        for r in rules
    ]
    matched = blobs.select("blob", F.explode(F.array_compact(F.array(*by_rule))).alias("m"))
    each = matched.select(
        "blob", "m.rule", "m.kind", "m.least",
        F.posexplode(F.arrays_zip(F.col("m.before").alias("before"), F.col("m.size").alias("size"), F.col("m.group_size").alias("group_size"))),
    ).select("blob", "rule", "kind", "least", "pos", "col.*").where(F.col("size").isNotNull())
    end = F.sum(F.col("before") + F.col("size")).over(Window.partitionBy("blob", "rule").orderBy("pos"))
    placed = each.withColumn("end", end).where(F.col("group_size") >= F.col("least"))
    return placed.select("blob", "rule", "kind", (F.col("end") - F.col("size")).alias("start"), "end")


def by_path(versions: DataFrame, ledger: Ledger, text_col: str = "text", rules: list[Rule] = RULES, out: str = "secrets") -> DataFrame:
    """``versions`` with a column ``out``: its text's findings by current rules, as (start, rank, kind, end) in order.

    ``rank`` is the rule's place in ``rules``. Rows without findings have an
    empty array. The text column is left out; an existing column ``out`` is replaced.
    """
    rank = F.create_map(*(F.lit(x) for k, r in enumerate(rules) for x in (r.name, k)))
    found = ledger.findings.where(F.col("rule").isin([r.name for r in rules]))
    spans = found.groupBy(F.col("blob").alias("__blob")).agg(
        F.sort_array(F.collect_list(F.struct("start", rank[F.col("rule")].alias("rank"), "kind", "end"))).alias("__spans")
    )
    rows = versions.withColumn("__blob", blob(F.col(f"`{text_col}`"))).drop(text_col, out)
    joined = rows.join(write_table(spans, "spans-by-blob"), "__blob", "left")
    none = F.array().cast("array<struct<start: bigint, rank: int, kind: string, end: bigint>>")
    return joined.withColumn(out, F.coalesce("__spans", none)).drop("__blob", "__spans")
