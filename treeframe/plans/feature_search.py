"""Jobs that look for better review features: length edges, telling words and groups of wide categories. ``f(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeframe.functions import parsing as P
from treeframe.operators import cuts
from treeframe.operators import features as FT
from treeframe.operators import lines as L
from treeframe.operators.stats import GAIN_DECIMALS
from treeframe.plans import review_model as RM
from treeframe.session import materialize


def body_length_edges(spark: SparkSession, tables_dir: str, n_edges: int = 2) -> DataFrame:
    """The body lengths at which cutting says most about helpfulness, one after another: step, edge, gain."""
    fields = L.raw_review_fields(RM.review_lines(spark, tables_dir))
    rows = fields.select(P.utf16_length("review_body").alias("body_length"), P.helpful_label("helpful_votes", "total_votes").alias(RM.LABEL))
    return spark.createDataFrame(cuts.best_edges(rows, "body_length", RM.LABEL, n_edges), "step int, edge long, gain double")


def category_grouping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best two groups of marketplaces and of product categories: attribute, value, n_rows, helpful_share, group_no, gain."""
    wide = ("marketplace", "product_category")
    feats = FT.review_features(RM.review_lines(spark, tables_dir), keep=wide)
    entries = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in wide])
    return cuts.two_way_grouping(feats.select(F.inline(entries), RM.LABEL), RM.LABEL).withColumnRenamed("true_share", "helpful_share")


N_WORDS = 100


def telling_words(spark: SparkSession, tables_dir: str, n_words: int = N_WORDS) -> DataFrame:
    """The words of review bodies that say most about helpfulness beyond body length: word, rank, gain, n_records, n_helpful.

    A word is a run of letters in lower case; a record has it or not. Its gain is the
    information gain of having it among records of one length bucket, averaged over the
    buckets by their records. Every word's counts are added up within the tasks first, so a word
    that most records have moves as one row per task.
    """
    fields = L.raw_review_fields(RM.review_lines(spark, tables_dir))
    rows = fields.select(
        P.text_bucket("review_body").alias("bucket"),
        P.helpful_label("helpful_votes", "total_votes").alias("helpful"),
        P.distinct_words("review_body").alias("words"),
    )
    buckets = range(1, len(P.LENGTH_EDGES) + 2)
    counts = []
    for b in buckets:
        counts.append(F.count_if(F.col("bucket") == b).alias(f"n{b}"))
        counts.append(F.count_if((F.col("bucket") == b) & F.col("helpful")).alias(f"t{b}"))
    # One read gives both: the records in all stand beside the words as the entry NULL.
    entries = F.explode(F.concat(F.array(F.lit(None).cast("string")), "words"))
    per_word = rows.select("bucket", "helpful", entries.alias("word")).groupBy("word").agg(*counts)
    per_word = materialize(per_word)
    total = per_word.where(F.col("word").isNull()).first()
    if total is None:
        return spark.createDataFrame([], "word string, rank int, gain double, n_records long, n_helpful long")
    n = sum(total[f"n{b}"] for b in buckets)
    gain = F.lit(0.0)
    for b in buckets:
        n_b, t_b = total[f"n{b}"], total[f"t{b}"]
        if n_b:
            having = (F.col(f"n{b}"), F.col(f"t{b}"))
            others = (F.lit(n_b) - having[0], F.lit(t_b) - having[1])
            gain = gain + cuts.gain_of_groups(F.lit(n_b), F.lit(t_b), [having, others]) * (n_b / n)
    found = per_word.where(F.col("word").isNotNull()).select(
        "word", gain.alias("gain"),
        sum((F.col(f"n{b}") for b in buckets[1:]), F.col("n1")).alias("n_records"),
        sum((F.col(f"t{b}") for b in buckets[1:]), F.col("t1")).alias("n_helpful"),
    )
    order = [F.round("gain", GAIN_DECIMALS).desc(), F.col("word").asc()]
    best = found.orderBy(*order).limit(n_words)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order))).select(
        "word", "rank", "gain", "n_records", "n_helpful"
    )
