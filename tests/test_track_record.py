"""Earlier reviews of customers and products against plain Python."""

import datetime
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from plain_reviews import iso_date, read_records, read_rows
from treeframe.operators.history import with_earlier_counts
from treeframe.plans.track_record import review_track_record


def newest_reviews(tables):
    """Each review's record in its latest file, as plain rows."""
    arrived = {r["file_name"]: r["modified_at"] for r in read_rows(tables, "review_files")}
    newest = {}
    for r in read_records(tables):
        at = arrived.get(r["file_name"])
        place = (at is not None, at, r["file_name"], r["line_no"]) if at else (False, r["file_name"], r["line_no"])
        if r["review_id"] not in newest or place > newest[r["review_id"]][0]:
            newest[r["review_id"]] = (place, r)
    return [r for _, r in newest.values()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_track_record(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    reviews = newest_reviews(tables)
    groups = defaultdict(list)
    for r in reviews:
        if day := iso_date(r["review_date"]):
            for key in ("customer_id", "product_id"):
                groups[key, r[key]].append((day, r["helpful"]))
    expected = []
    for r in reviews:
        day, counts = iso_date(r["review_date"]), []
        for key in ("customer_id", "product_id"):
            earlier = [helpful for d, helpful in groups[key, r[key]] if day and d < day]
            counts += [len(earlier), sum(earlier)]
        expected.append((r["review_id"], r["customer_id"], r["product_id"], day, *counts))
    got = review_track_record(spark, tables)
    assert got.columns == "review_id customer_id product_id review_date n_customer n_customer_helpful n_product n_product_helpful".split()
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    assert any(r[4] for r in expected) or any(r[6] for r in expected)


def test_rows_without_day_or_group_count_for_none(spark):
    day = lambda n: datetime.date(2020, 1, n)
    rows = [("a", day(1), True), ("a", day(1), True), ("a", day(2), False), ("a", None, True), (None, day(1), True), (None, day(3), True), ("a", day(5), None)]
    df = spark.createDataFrame(rows, "who string, day date, good boolean")
    got = with_earlier_counts(df, "who", "day", F.col("good"), "n")
    expected = [(0, 0), (0, 0), (2, 2), (0, 0), (0, 0), (0, 0), (3, 2)]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([r + e for r, e in zip(rows, expected)], key=repr)
    assert with_earlier_counts(df.limit(0), "who", "day", F.col("good"), "n").collect() == []
