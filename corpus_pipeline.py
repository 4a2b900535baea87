"""Prepare raw documents for language-model training, in five stages.

Each stage is a function of (spark, docs, tables_dir) that returns a DataFrame;
``run`` writes each result to the shared checkpoint folder and reads it again as
the next stage's input. All stages but the last return the columns of their
input. Documents are rows: equal rows stay equal rows until near-duplicate
removal, which keeps one row of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeframe.llm import byte_bpe, decontaminate, language_id, line_spread, simhash
from treeframe.session import read_table, write_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language: those without a letter, or with a NULL text."""
    model = language_id.fit(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_id.identify("text", model)["lang"] != language_id.UNKNOWN)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that ten or more sources share."""
    cut = line_spread.cut_spread_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates, once.

    A document is told by its doc_id and text, so different texts that share a
    doc_id, or have none, are different documents. One without a doc_id stays only
    if its whole group has none.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"))
    named = docs.withColumn("__document", name)
    found = simhash.near_duplicates(named, id_col="__document", shingle_words=4, radius=4)
    kept = found.where(F.col("component_id") == F.col("__document")).select("__document").distinct()
    return named.dropDuplicates(["__document"]).join(kept, "__document", "left_semi").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontaminate.find_benchmark(docs.select(F.struct("*").alias("doc"), "text"), read_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("hits.spans") == 0).select("doc.*")


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts: doc_id, source, lang, n_tokens, token_ids, and whether decoding gives the text back."""
    ranks = byte_bpe.read_ranks()
    coded = docs.select("doc_id", "source", "lang", "text", byte_bpe.encode("text", ranks).alias("token_ids"))
    back = byte_bpe.decode("token_ids", ranks) == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return coded.select("doc_id", "source", "lang", F.size("token_ids").alias("n_tokens"), "token_ids", back.alias("round_trip"))


STAGES = [
    ("language ID", known_languages),
    ("line dedup", without_boilerplate),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
