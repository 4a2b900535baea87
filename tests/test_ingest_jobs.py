"""The whole review job with its quarantine, ranking of domain values, and the audit of deliveries."""

import datetime
import os
import random

from pyspark.sql import functions as F
from treeframe.operators.domains import with_ordinals
from treeframe.plans import deliveries


def test_values_are_ranked_within_their_attribute(spark):
    values = [("a", f"v{k}") for k in range(500)] + [("b", None), ("b", "x"), ("c", "")]
    random.Random(1).shuffle(values)
    got = with_ordinals(spark.createDataFrame(values, "attribute string, value string"), [F.col("value").asc()]).collect()
    expected = []
    for attribute in "abc":
        own = sorted((v for a, v in values if a == attribute), key=lambda v: (v is not None, v or ""))
        expected += [(attribute, v, i + 1) for i, v in enumerate(own)]
    assert sorted((tuple(r) for r in got), key=lambda r: (r[0], r[2])) == expected


def test_delivery_audit_on_made_up_files(spark, scratch):
    day = lambda d: datetime.datetime(2024, 1, d)
    files = [("late", day(3), 6), ("first", day(1), 6), ("same_day", day(1), 6), ("other", day(1), 7), ("empty", day(1), 0), ("empty2", day(2), 1)]
    lines = [(name, k + 1, text) for name in ("late", "first", "same_day") for k, text in enumerate(["ab", "é"])]
    lines += [("other", 1, "é"), ("other", 2, "ab")]
    spark.createDataFrame(files, "file_name string, modified_at timestamp, size_bytes long").write.parquet(f"{scratch}/review_files.parquet")
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{scratch}/review_lines.parquet")
    assert sorted(map(tuple, deliveries.delivery_audit(spark, scratch).collect())) == [
        ("empty", 0, 0, True, None),
        ("empty2", 0, 0, False, None),
        ("first", 2, 6, True, None),
        ("late", 2, 6, True, "first"),
        ("other", 2, 6, False, None),
        ("same_day", 2, 6, True, "first"),
    ]
