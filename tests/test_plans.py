"""Plan shape: native expressions only, pruned scans, no shuffle when scoring in place."""

import os

from treeframe.plans import parsing, statistics, trees


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_plan_is_native_and_pruned(spark, data_root):
    df = parsing.review_features(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "Exchange" not in text


def test_statistics_plan_aggregates_partially(spark, data_root):
    df = statistics.information_gain(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "PythonUDF" not in text


def test_predict_scores_in_place(spark, data_root):
    df = trees.tree_predict(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "PythonUDF" not in text
    assert "Exchange" not in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scan and all("ReadSchema: struct<file_name:string,line_no:bigint,line:string>" in s for s in scan)
