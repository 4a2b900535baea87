"""The operators applied to whole ``documents`` and ``pages`` tables.

Each job is a function of (spark, tables_dir) that returns one row per document
or page, with the columns that its docstring names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeframe.llm import byte_bpe, decontaminate, language_id, line_spread, main_text, ngram_lm, passage_dedup, quality_rules, secret_scan, simhash, token_alignment, top_k_search
from treeframe.session import read_table


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, fingerprint (hex), component_id."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Each document's token ids and decoded bytes as digests: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    ranks = byte_bpe.read_ranks(ranks_path)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", byte_bpe.encode("text", ranks).alias("ids"))
    docs = docs.withColumn("decoded", byte_bpe.decode("ids", ranks))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts and verdict: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept."""
    found = quality_rules.quality(read_table(spark, tables_dir, "documents"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, base_failed.alias("base_failed"), (~base_failed & F.col("passed")).alias("kept"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in documents: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "hits.n_words",
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in documents: doc_id, n_assign, n_access, n_hex, base_sha256, spans (kind:start:end, comma-joined)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.by_path(docs, secret_scan.scan(docs))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    base = ["assign", "access", "hex"]
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(written(of(*base)), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that ten or more sources share: doc_id, text, n_cut_lines."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return line_spread.cut_spread_lines(docs, out="n_cut_lines").select("doc_id", "text", "n_cut_lines")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted languages: doc_id, held_out (not learned from), lang_pred, score."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = docs.withColumn("found", language_id.identify("text", language_id.fit(docs.where(~held_out))))
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page: page_id, url, text, n_chars."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", main_text.extract("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages that others have: doc_id, text, n_shared_bytes, n_cut_bytes."""
    return passage_dedup.cut_repeated_passages(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores: doc_id, held_out (not learned from), n_tokens, n_known, train_tokens, base_score, score."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    found = ngram_lm.score(read_table(spark, tables_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors closest to each vector whose id is divisible by 100: query_id, rank, vec_id, score."""
    return top_k_search.nearest(read_table(spark, tables_dir, "embeddings"), F.col("id") % 100 == 0)


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in each document: doc_id, the counts of ``align``, groups_sha256."""
    found = token_alignment.align(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
