"""Checks of delivered review files before anything is trained on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeframe.plans.review_model import review_lines
from treeframe.session import read_table


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed file: is it complete, and does it repeat a file delivered earlier?

    A file's content is named by its line count and two independent sums over the
    hashes of its (line_no, line) pairs, so one map-side-combined aggregation reads
    the lines once and never sorts a file. Of files with equal content the one that
    arrived first (then by name) is the original, named by ``copy_of`` of the others.
    A file without lines is no copy. Columns: file_name, n_lines, n_bytes (UTF-8,
    with a line end per line), is_complete (as many bytes as listed), copy_of.
    """
    content = ["n_lines", "hash_a", "hash_b"]
    found = review_lines(spark, tables_dir).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("line") + 1).alias("n_bytes"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("hash_a"),
        F.sum(F.xxhash64(F.lit("b"), "line", "line_no").cast("decimal(38,0)")).alias("hash_b"),
    )
    files = read_table(spark, tables_dir, "review_files").join(found, "file_name", "left")
    first = files.where(F.col("n_lines").isNotNull()).groupBy(*content).agg(F.min(F.struct("modified_at", "file_name")).alias("first"))
    named = files.join(first, content, "left")
    n_bytes = F.coalesce("n_bytes", F.lit(0)).cast("long")
    return named.select(
        "file_name",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        n_bytes.alias("n_bytes"),
        (n_bytes == F.col("size_bytes")).alias("is_complete"),
        F.when(F.col("first.file_name") != F.col("file_name"), F.col("first.file_name")).alias("copy_of"),
    )
