"""Publish node tables so that readers always find a whole one.

A model is first written in full under a name of its own. Only then does one small file
name it as the newest, so a reader sees the old model or the new one and never a part. Old
models stay for readers that began with them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NODE_COLUMNS = ("node_id", "parent_id", "depth", "branch_value", "kind", "split_attribute", "prediction")
RELEASE_SCHEMA = "version long, name string, model string"


def _releases(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema(RELEASE_SCHEMA).parquet(os.path.join(store, "releases"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RELEASE_SCHEMA)


def newest_release(spark: SparkSession, store: str):
    """version, name and model folder of what was published last, or None."""
    return _releases(spark, store).agg(F.max(F.struct("version", "name", "model")).alias("r")).first()["r"]


def publish(nodes: DataFrame, store: str, name: str) -> int:
    """Make ``nodes`` the published model of ``store``; returns its version, which counts from 1."""
    spark = nodes.sparkSession
    model = f"models/{uuid.uuid4().hex}"
    nodes.select(*NODE_COLUMNS).write.parquet(os.path.join(store, model))
    newest = newest_release(spark, store)
    version = newest["version"] + 1 if newest else 1
    release = spark.createDataFrame([(version, name, model)], RELEASE_SCHEMA)
    release.coalesce(1).write.mode("append").parquet(os.path.join(store, "releases"))
    return version


def published(spark: SparkSession, store: str) -> DataFrame:
    """The node table that was published last."""
    newest = newest_release(spark, store)
    if newest is None:
        raise LookupError(f"no model was published in {store}")
    return spark.read.parquet(os.path.join(store, newest["model"]))
