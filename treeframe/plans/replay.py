"""Replay of past deliveries, as if the tree had been in production. ``f(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeframe.operators import features as FT
from treeframe.operators.stats import compress
from treeframe.plans import review_model as RM
from treeframe.session import materialize, scratch_path

REPLAY_SCHEMA = "arrival_month string, tree_month string, n_train long, n_test long, n_correct long, n_correct_new long"


def model_replay_job(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Month by month: score the new records with the tree in force, refit, and swap trees only for a better one.

    One row per month with records but the first. Each month's new tree learns from all
    earlier months. It takes over from the next month on if it gets more of the month's records
    right than the tree in force (``tree_month`` says when that was fitted). The tree in
    force after the last month goes to ``model_path``, or to a fresh location under the
    session's checkpoint folder.

    The records are read once and collapsed to counts per month. All trees grow in one
    fit and all score the months that they could be in force for, so the replay itself only
    looks up one number per tree and month.
    """
    feats = FT.review_features(RM.review_lines(spark, tables_dir))
    # Counted per file first, so the join with the listing sees few rows.
    per_file = compress(feats, ["file_name", *RM.FEATURES, RM.LABEL]).join(RM.arrival_months(spark, tables_dir), "file_name")
    counts = materialize(compress(per_file, ["arrival_month", *RM.FEATURES, RM.LABEL], weight="n"))
    sizes = {r["arrival_month"]: r["n"] for r in compress(counts, ["arrival_month"], weight="n").collect()}
    months = sorted(sizes)

    tree_months = F.array(*[F.lit(m) for m in months[1:]]).cast("array<string>")
    later = F.filter(tree_months, lambda m: m > F.col("arrival_month"))
    nodes = RM.fit_reviews(
        counts.withColumn("tree_month", F.explode(later)),
        RM.feature_domains(spark, tables_dir), RM.label_values(spark, tables_dir), weight="n", tree_keys=("tree_month",),
    )
    fitted = F.filter(tree_months, lambda m: m <= F.col("arrival_month"))
    scored = RM.score_counts(counts.withColumn("tree_month", F.explode(fitted)), nodes, tree_keys=("tree_month",))
    hits = {(r["tree_month"], r["arrival_month"]): r["n_correct"] for r in RM.accuracy_of(scored, by=("tree_month", "arrival_month")).collect()}

    replayed, n_train = [], 0
    in_force = months[1] if len(months) > 1 else None
    for before, month in zip(months, months[1:]):
        n_train += sizes[before]
        old, new = hits[in_force, month], hits[month, month]
        replayed.append((month, in_force, n_train, sizes[month], old, new))
        in_force = month if new > old else in_force
    RM.save_model(nodes.where(F.col("tree_month") == F.lit(in_force)).drop("tree_month"), model_path or scratch_path(spark, "replayed-model"))
    return spark.createDataFrame(replayed, REPLAY_SCHEMA)
