"""A yes/no label predicted from every word of a text (naive Bayes on the presence of words).

The model is a table with one row per word: ``weight`` is what having the word adds to a row's
score. The row whose word is NULL counts all rows, and its weight is the score of a row without any
known word. A score is the log2 of the odds for a true label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeframe.session import materialize

# Words whose weights every task holds. Any other word is in fewer rows than each of these.
N_FREQUENT = 10_000


def _shares(n_true: int, n_false: int) -> tuple[Column, Column]:
    """The smoothed shares of true and of other rows that have a word."""
    return (F.col("n_true") + 1) / F.lit(n_true + 2), (F.col("n_false") + 1) / F.lit(n_false + 2)


def fit(rows: DataFrame, words: str, label: str) -> DataFrame:
    """The model learnt from ``rows``, whose column ``words`` holds each row's different words: word, n_true, n_false, weight.

    Counts are added up within the tasks first, so a word that most rows have moves as one row per
    task. Without rows the model is the NULL row alone, with weight 0.
    """
    entries = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.coalesce(words, F.array().cast("array<string>"))))
    counts = rows.select(label, entries.alias("word")).groupBy("word").agg(
        F.count_if(F.col(label)).alias("n_true"), F.count_if(~F.col(label)).alias("n_false")
    )
    counts = materialize(counts)
    total = counts.where(F.col("word").isNull()).first()
    n_true, n_false = (total["n_true"], total["n_false"]) if total else (0, 0)
    p, q = _shares(n_true, n_false)
    known = counts.where(F.col("word").isNotNull())
    absent = F.log2((1 - p) / (1 - q))
    start = known.agg(F.coalesce(F.sum(absent), F.lit(0.0)).alias("absent")).select(
        F.lit(None).cast("string").alias("word"), F.lit(n_true).cast("long").alias("n_true"), F.lit(n_false).cast("long").alias("n_false"),
        (F.log2(F.lit((n_true + 1) / (n_false + 1))) + F.col("absent")).alias("weight"),
    )
    return known.withColumn("weight", F.log2(p / q) - absent).unionByName(start)


def score(rows: DataFrame, model: DataFrame, words: str, keys: Sequence[str]) -> DataFrame:
    """``keys`` and ``score`` of every row. ``keys`` must tell rows apart.

    The weights of the most frequent words go to every task, where they are added up row by row. Only the
    other words of a text are shuffled to their weights, and none of those is in a large share of
    all rows, so no task gets a hot word.
    """
    start = model.where(F.col("word").isNull()).first()["weight"]
    weights = model.where(F.col("word").isNotNull())
    frequent = weights.orderBy((F.col("n_true") + F.col("n_false")).desc(), "word").limit(N_FREQUENT).select("word", "weight")
    frequent = F.broadcast(materialize(frequent))
    texts = rows.select(*keys, F.explode_outer(words).alias("word"))
    near = texts.join(frequent, "word", "left").groupBy(*keys).agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("_part"))
    rare = texts.where(F.col("word").isNotNull()).join(frequent, "word", "left_anti").join(weights.select("word", "weight"), "word")
    far = rare.groupBy(*keys).agg(F.sum("weight").alias("_part"))
    return near.unionByName(far).groupBy(*keys).agg((F.sum("_part") + F.lit(start)).alias("score"))
