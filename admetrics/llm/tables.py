"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from admetrics.session import run_folder
from admetrics.sources.sinks import remove_own_folder

_made: list[list[str]] = []


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to a fresh shared folder and read it back.

    The lineage ends there, so a lost executor costs no earlier step, and the planner knows the
    table's real size when it chooses a join.
    """
    path = run_folder(spark, name)
    if _made:
        _made[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what `build` returns, then remove the tables that it stored on the way.

    Spark deletes a shuffle's files once the plan that wrote them has been garbage-collected. On a driver with
    memory to spare that may take until the disks are full, so both sides of the driver collect here.
    """
    _made.append([])
    path = run_folder(spark, name)
    try:
        df = build()
        df.write.parquet(path)
    finally:
        for made in _made.pop():
            remove_own_folder(spark, made)
    if _made:
        _made[-1].append(path)
    df = spark.read.schema(df.schema).parquet(path)
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return df
