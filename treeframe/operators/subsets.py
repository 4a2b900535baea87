"""Row subsets: tree branches, the keyed train/test split and hash folds.

The split is a pure function of a key column, so it is repeatable, needs no
shuffle and does not depend on partitioning or row order: a row is on the
training side when the first 32 bits of ``md5('<seed>:' || key)`` fall below
``floor(weight * 2^32)``. Rows that share a key always land on the same side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DEFAULT_TRAIN_WEIGHT = 0.7


def _hash_prefix(key: Column | str, seed: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), k)), 1, 8)


def train_bound(weight: float) -> str:
    """The 8-digit lower-case hexadecimal bound for a training weight."""
    return format(math.floor(weight * 2**32), "08x")


def is_train(key: Column | str, weight: float = DEFAULT_TRAIN_WEIGHT, seed: int = DEFAULT_SEED) -> Column:
    """True for the rows on the training side of the keyed split."""
    return _hash_prefix(key, seed) < F.lit(train_bound(weight))


def hash_fold(key: Column | str, k: int, seed: int = DEFAULT_SEED) -> Column:
    """Fold number in 0..k-1: the first 32 hash bits, unsigned, modulo ``k``."""
    return (F.conv(_hash_prefix(key, seed), 16, 10).cast("long") % k).cast("int")


def train_test_split(
    df: DataFrame,
    key: str = "review_id",
    weight: float = DEFAULT_TRAIN_WEIGHT,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """The training and test sides of ``df``, split on the hash of ``key``."""
    flag = is_train(key, weight, seed)
    return df.where(flag), df.where(~flag)


def random_split(df: DataFrame, weights=(0.7, 0.3), seed: int = DEFAULT_SEED) -> list[DataFrame]:
    """Unkeyed split for tables without a key; repeatable only for a fixed partitioning."""
    return df.randomSplit(list(weights), seed)


def branch_filter(df: DataFrame, attribute: str, value) -> DataFrame:
    """Rows following the branch ``attribute = value``, without the tested attribute.

    The comparison is NULL-safe, so ``value=None`` selects the NULL category.
    """
    return df.where(F.col(attribute).eqNullSafe(F.lit(value))).drop(attribute)
