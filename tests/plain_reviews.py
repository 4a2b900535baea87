"""Review records, features and tree routing in plain Python, to compare jobs with."""

from __future__ import annotations

import datetime
import hashlib
import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq

from treeframe.operators.lines import REVIEW_FIELDS, REVIEW_HEADER

FEATURES = ("verified", "vine", "body_bucket", "star_bucket")


def whole_number(text):
    if re.fullmatch(r"[+-]?[0-9]+", text, re.ASCII) and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


def iso_date(text):
    try:
        return datetime.date.fromisoformat(text) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "", re.ASCII) else None
    except ValueError:
        return None


def record(file_name, line_no, line):
    """A line's raw fields with its features, or None for headers and short lines."""
    fields = line.split("\t")
    if line == REVIEW_HEADER or len(fields) < 14:
        return None
    r = dict(zip(REVIEW_FIELDS, fields + [None]), file_name=file_name, line_no=line_no)
    helpful, total, stars = (whole_number(r[c]) for c in ("helpful_votes", "total_votes", "star_rating"))
    length = len(r["review_body"].encode("utf-16-le")) // 2
    return r | {
        "length": length,
        "total": total,
        "verified": r["verified_purchase"] in ("y", "Y"),
        "vine": r["vine"] in ("y", "Y"),
        "body_bucket": 1 if length < 100 else 2 if length < 300 else 3,
        "star_bucket": 1 if stars == 1 else 5 if stars in (5, None) else 2,
        "helpful": None not in (helpful, total) and total != 0 and helpful / total > 0.5,
        "is_train": hashlib.md5(f"42:{r['review_id']}".encode()).hexdigest()[:8] < "b3333333",
    }


def read_rows(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def read_records(tables_dir):
    found = (record(r["file_name"], r["line_no"], r["line"]) for r in read_rows(tables_dir, "review_lines"))
    return [r for r in found if r]


def text(value):
    return str(value).lower() if isinstance(value, bool) else str(value)


def child(nodes, at, row):
    """The child of node ``at`` that the row's value leads to, or None."""
    fitting = [n for n in nodes if n["parent_id"] == at["node_id"] and n["branch_value"] == text(row[at["split_attribute"]])]
    return min(fitting, key=lambda n: n["node_id"]) if fitting else None


def walk(nodes, row):
    """The nodes that a row passes in a tree, from the root."""
    at, way = min((n for n in nodes if n["parent_id"] is None), key=lambda n: n["node_id"]), []
    while at:
        way.append(at)
        at = child(nodes, at, row) if at["kind"] == "split" and at["split_attribute"] else None
    return way


def bits(n, n_true):
    return -sum(c * math.log2(c / n) for c in (n_true, n - n_true) if c)


def gain(groups):
    """Information gain of groups given as (rows, rows with a true label)."""
    n, n_true = sum(g[0] for g in groups), sum(g[1] for g in groups)
    return (bits(n, n_true) - sum(bits(*g) for g in groups)) / n


def tally(pairs):
    """(rows, rows with a true label) by key."""
    n, n_true = Counter(), Counter()
    for key, label in pairs:
        n[key] += 1
        n_true[key] += label
    return {k: (n[k], n_true[k]) for k in n}
