"""A rival to the tree that judges reviews by their words. ``f(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeframe.functions import parsing as P
from treeframe.operators import lines as L
from treeframe.operators import subsets, word_model
from treeframe.plans import review_model as RM
from treeframe.session import scratch_path

SCORE_DECIMALS = 9


def word_model_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn from every word of the training bodies which reviews are helpful, and score the held-out ones.

    One row per held-out record: file_name, line_no, score (log2 of the odds for helpful), prediction,
    helpful, is_correct. Written to ``out_dir``, or to a fresh location under the session's checkpoint
    folder: ``words`` (every word with its weight, the model), ``scored`` (the rows returned) and
    ``accuracy`` (n_test, n_correct, accuracy_pct).
    """
    out_dir = out_dir or scratch_path(spark, "word-model")
    fields = L.raw_review_fields(RM.review_lines(spark, tables_dir))
    rows = fields.select(
        *L.LINE_KEY, subsets.is_train("review_id").alias("is_train"),
        P.helpful_label("helpful_votes", "total_votes").alias(RM.LABEL), P.distinct_words("review_body").alias("words"),
    )
    model = RM.save_model(word_model.fit(rows.where("is_train"), "words", RM.LABEL), os.path.join(out_dir, "words"))
    scored = word_model.score(rows.where(~F.col("is_train")), model, "words", [*L.LINE_KEY, RM.LABEL])
    prediction = F.round("score", SCORE_DECIMALS) >= 0
    scored = scored.select(*L.LINE_KEY, "score", prediction.alias("prediction"), RM.LABEL, (prediction == F.col(RM.LABEL)).alias("is_correct"))
    scored.write.parquet(os.path.join(out_dir, "scored"))
    scored = spark.read.parquet(os.path.join(out_dir, "scored"))
    RM.accuracy_of(scored, weight=None).write.parquet(os.path.join(out_dir, "accuracy"))
    return scored
