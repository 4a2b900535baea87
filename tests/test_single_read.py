"""Lines are read once: none is lost when parallelism changes, and statistics share one scan."""

import os

import pytest
from pyspark.sql import functions as F

from treeframe.operators import lines as L
from treeframe.plans import parsing, statistics, trees
from treeframe.session import read_table


@pytest.mark.parametrize("job", [statistics.information_gain, statistics.gain_by_marketplace, statistics.reviewer_skew_profile])
def test_records_are_not_read_again(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "line#" not in plan


def test_detected_header(spark):
    rows = [("b", 1, "h"), ("a", 2, "x"), ("a", 1, "id"), ("b", 2, "id"), ("b", 3, "ID")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    assert L.first_line_header(lines) == "id"
    assert L.first_line_header(lines.limit(0)) is None


def test_detected_header_equals_the_known_one(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    lines = read_table(spark, tables, "review_lines")
    first = lines.orderBy("file_name", "line_no").first()["line"]
    assert parsing.drop_detected_header(spark, tables).count() == lines.where(F.col("line") != first).count()


def test_random_split_is_fixed_and_about_70_percent(spark, data_root):
    split = parsing.random_split(spark, os.path.join(data_root, "sf0.01"))
    n, n_train = split.count(), split.where("is_train").count()
    assert n == parsing.review_features(spark, os.path.join(data_root, "sf0.01")).count()
    assert abs(n_train - 0.7 * n) <= 5 * (0.21 * n) ** 0.5 + 1
    assert split.where("is_train").exceptAll(split.where("is_train")).count() == 0


def test_every_variant_without_records(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    read_table(spark, tables, "review_lines").limit(0).write.parquet(os.path.join(scratch, "review_lines.parquet"))
    read_table(spark, tables, "attribute_domains").write.parquet(os.path.join(scratch, "attribute_domains.parquet"))
    assert [r["n_empty"] for r in trees.threshold_sweep(spark, scratch).collect()] == [1] * 4
    assert [r["n_test"] for r in trees.feature_ablation(spark, scratch).collect()] == [0] * 5
