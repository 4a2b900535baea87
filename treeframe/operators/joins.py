"""Keyed joins that treat NULL keys as equal.

Group keys such as a review year may be NULL, and a NULL group is a group
like any other, so joins on group keys compare them NULL-safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the result has the key columns once."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_on needs at least one key")
    tag = "_r_"
    r = right.select(*[F.col(c).alias(tag + c) if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(r[tag + k]) for k in keys]
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    if how not in ("inner", "left", "left_outer"):
        raise ValueError(f"join_on supports inner, left, semi and anti joins, not {how}")
    return out.drop(*[tag + k for k in keys])
