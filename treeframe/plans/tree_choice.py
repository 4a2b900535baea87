"""Jobs that judge the fitted tree on held-out reviews and choose what to use. ``f(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeframe.functions import parsing as P
from treeframe.operators import current, pruning, tree
from treeframe.operators import features as FT
from treeframe.plans import review_model as RM
from treeframe.plans.saved_trees import saved_trees, tree_accuracy
from treeframe.plans.trees import ReviewModel
from treeframe.session import read_table, scratch_path
from treeframe.sources import model_store


def pruned_tree(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The fitted tree without the splits that don't pay off on held-out reviews, saved as a model.

    The model goes to ``model_path``, or to a fresh location under the session's
    checkpoint folder; the table is returned as read back.
    """
    m = ReviewModel(spark, tables_dir)
    nodes = m.nodes()
    ends = RM.score_counts(m.test, nodes).select("node_id", RM.LABEL, "n")
    pruned = pruning.prune(nodes, ends, RM.LABEL, [True, False], F.col("n_helpful") * 2 >= F.col("n_rows"))
    pruned = pruned.select(
        "node_id", "parent_id", "depth", "branch_value", "path", "kind", "split_attribute", "n_rows", "prediction", "n_test", "n_correct"
    )
    saved = RM.save_model(pruned, model_path or scratch_path(spark, "pruned-model"))
    return saved.drop("branch_value")


FITTED = "fitted"


def tree_promotion_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Fit a tree, compare it with every published one on the held-out reviews and publish the winner.

    One row per candidate ('fitted' or the tree's number): n_test, n_correct, accuracy_pct, is_winner.
    On a tie a published tree beats the fitted one, and the smallest number wins. The winner's
    nodes go to the model store at ``store``, or to a fresh one under the session's checkpoint folder.
    """
    m = ReviewModel(spark, tables_dir)
    fitted, trees = m.nodes(), saved_trees(spark, tables_dir)
    own = RM.accuracy_of(RM.score_counts(m.test, fitted)).select(F.lit(None).cast("long").alias("tree_id"), "n_test", "n_correct", "accuracy_pct")
    rivals = tree_accuracy(m.test, trees).select("tree_id", F.col("n_rows").alias("n_test"), "n_correct", "accuracy_pct")
    candidates = own.unionByName(rivals)
    # The largest of these is the winner; a NULL number (the fitted tree) is smaller than any.
    merit = F.struct("n_correct", (-F.col("tree_id")).alias("precedence"))
    winner = candidates.agg(F.max(merit).alias("best")).first()["best"]["precedence"]
    won = F.col("tree_id").eqNullSafe(F.lit(None if winner is None else -winner).cast("long"))
    nodes = fitted if winner is None else trees.where(won).dropDuplicates(["node_id"])
    name = F.coalesce(F.col("tree_id").cast("string"), F.lit(FITTED))
    model_store.publish(nodes, store or scratch_path(spark, "published-trees"), FITTED if winner is None else str(-winner))
    return candidates.select(name.alias("candidate"), "n_test", "n_correct", "accuracy_pct", won.alias("is_winner"))


N_DRAWS = 512


def accuracy_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted tree's held-out accuracy with a 95% interval: n_customers, n_test, accuracy_pct, low_pct, high_pct."""
    m = ReviewModel(spark, tables_dir)
    feats = FT.review_features(RM.review_lines(spark, tables_dir), keep=("customer_id",))
    scored = tree.predict(RM.with_side(feats).where(~F.col("is_train")), m.nodes(), RM.FEATURES, label=RM.LABEL)
    return interval_over_groups(scored, "customer_id").withColumnRenamed("n_groups", "n_customers")


def interval_over_groups(scored: DataFrame, group: str, seed: int = 42) -> DataFrame:
    """Accuracy with a 95% interval that allows for rows of one ``group`` being alike: n_groups, n_test, accuracy_pct, low_pct, high_pct.

    512 draws each hold all rows of about half the groups: draw b has a group if bit b of
    the SHA-512 digest of '<seed>:<group>' is 1. So the draws need no random state and no
    second read. Rows are added up per group, and draws within tasks, before anything moves.
    """
    per_group = scored.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_correct").alias("hits"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("_group")), 512)
    words = F.transform(F.sequence(F.lit(0), F.lit(N_DRAWS // 32 - 1)), lambda i: F.conv(F.substring(digest, i * 8 + 1, F.lit(8)), 16, 10).cast("long"))
    per_group = per_group.withColumn("_words", words)
    # Draw 0 holds every group and so gives the totals.
    has_draw = F.expr(f"filter(sequence(0, {N_DRAWS}), b -> b = 0 OR (shiftright(_words[(b - 1) DIV 32], CAST(31 - (b - 1) % 32 AS INT)) & 1) = 1)")
    draws = per_group.select("n", "hits", F.explode(has_draw).alias("draw")).groupBy("draw").agg(
        F.sum("n").alias("n"), F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("groups")
    )
    share = 100.0 * F.col("hits") / F.col("n")
    whole = F.col("draw") == 0
    out = draws.agg(
        *[F.coalesce(F.max(F.when(whole, F.col(c))), F.lit(0)).alias(c) for c in ("groups", "n")],
        F.max(F.when(whole, share)).alias("accuracy_pct"),
        F.sort_array(F.collect_list(F.when(~whole, share))).alias("_shares"),
    )
    m = F.size("_shares")
    return out.select(
        F.col("groups").alias("n_groups"), F.col("n").alias("n_test"), "accuracy_pct",
        F.get("_shares", F.ceil(m / 40).cast("int") - 1).alias("low_pct"),
        F.get("_shares", F.ceil(39 * m / 40).cast("int") - 1).alias("high_pct"),
    )


N_SHOWN = 3


def top_unvoted_reviews(spark: SparkSession, tables_dir: str, n_shown: int = N_SHOWN) -> DataFrame:
    """Each product's reviews without votes that the fitted tree finds most likely helpful: product_id, rank, review_id, helpful_share, review_date.

    Only a review's newest delivery counts. Reviews are ranked by the helpful share of the leaf they
    reach, then newest first, then by id. Spark keeps a product's best rows of each task before
    it moves any, so a product with a tenth of all reviews doesn't fill one task.
    """
    nodes = ReviewModel(spark, tables_dir).nodes()
    files = read_table(spark, tables_dir, "review_files").select("file_name", "modified_at")
    feats = FT.review_features(RM.review_lines(spark, tables_dir), keep=("product_id", "total_votes", "review_date"))
    columns = ("product_id", "total_votes", "review_date", *RM.FEATURES)
    newest = current.newest_records(feats.join(files, "file_name", "left"), columns).select("review_id", *[f"newest.{c}" for c in columns])
    unvoted = newest.where(P.parse_int("total_votes") == 0).withColumn("review_date", P.iso_date("review_date"))
    shares = nodes.where(F.col("kind") == "leaf").select("node_id", (F.col("n_helpful") / F.col("n_rows")).alias("helpful_share"))
    scored = tree.predict(unvoted, nodes, RM.FEATURES).join(shares, "node_id", "left")
    order = [F.col("helpful_share").desc_nulls_last(), F.col("review_date").desc_nulls_last(), F.col("review_id").asc()]
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(*order))
    return scored.withColumn("rank", rank).where(F.col("rank") <= n_shown).select("product_id", "rank", "review_id", "helpful_share", "review_date")
