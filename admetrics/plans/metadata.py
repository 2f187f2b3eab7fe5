"""Process registry jobs: promotion between environments, numbering and manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admetrics.operators import metadata
from admetrics.sources.tables import Tables


def insert_missing_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry plus incoming definitions whose names it lacks."""
    t = Tables(spark, data_dir)
    return metadata.insert_missing(t.etl_processes, t.process_updates)


def upsert_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry with incoming definitions inserted or overwriting matching names."""
    t = Tables(spark, data_dir)
    return metadata.upsert(t.etl_processes, t.process_updates)


def replace_process_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters with the full incoming set of every promoted process."""
    t = Tables(spark, data_dir)
    return metadata.replace_params(t.etl_params, t.param_updates, t.process_updates)


def number_process_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters numbered within each process category."""
    t = Tables(spark, data_dir)
    return metadata.number_process_rows(t.etl_params, t.etl_processes)


def process_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target table, its processes and parameters in numbered order."""
    t = Tables(spark, data_dir)
    return metadata.process_manifest(t.etl_processes, t.etl_params)


def process_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and length of the table segment of each process name."""
    return metadata.process_name_parts(Tables(spark, data_dir).etl_processes)
