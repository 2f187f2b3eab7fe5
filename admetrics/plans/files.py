"""Extract-file reports and table statistics over the transfer and control logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admetrics.operators import constraints, files
from admetrics.schemas import PROJECT_TABLES
from admetrics.session import run_folder
from admetrics.sources.sinks import path_exists
from admetrics.sources.tables import Tables, read_table, table_path

AS_OF = "2024-07-01 00:00:00"
SOURCE_PREFIX = "exports/prod/"
NAME_PREFIX = "etl_extract_"

# Declared parent-child column pairs of the control tables.
RELATIONSHIPS = [
    ("etl_executions", "cidw_etlprocess_id", "etl_processes", "cidw_etlprocess_id"),
    ("etl_file_transfers", "cidw_etlload_id", "etl_executions", "cidw_etlload_id"),
    ("etl_control_files", "filename", "etl_file_transfers", "filename"),
]

# What the control tables have to satisfy; `audit_control_tables` stores these rows where no constraint table exists yet.
CONTROL_CONSTRAINTS = [
    ("etl_processes", "processname", "unique", None),
    ("etl_params", "processname", "reference", "etl_processes.processname"),
    ("etl_params", "param_name", "not_null", None),
    ("etl_executions", "cidw_etlprocess_id", "reference", "etl_processes.cidw_etlprocess_id"),
    ("etl_executions", "startdttm", "range", "from 2015-02-02 22:06:59"),
    ("etl_executions", "enddttm", "not_null", None),
    ("etl_file_transfers", "source", "pattern", ".*/[0-9]{8}/[0-9]{2}/[^/]+"),
    ("etl_file_transfers", "cidw_etlload_id", "reference", "etl_executions.cidw_etlload_id"),
    ("etl_file_transfers", "rows_processed", "range", "from 1"),
    ("load_tracker_log", "isbadfile", "not_null", None),
]


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files announced by control records, with their declared totals."""
    return files.control_totals(Tables(spark, data_dir).etl_control_files)


def file_scorecard(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Scorecard of the extract files loaded in the 30 days up to `as_of`."""
    t = Tables(spark, data_dir)
    return files.file_scorecard(t.etl_file_transfers, t.etl_control_files, as_of, SOURCE_PREFIX, NAME_PREFIX)


def recent_file_transfers(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Transfers loaded within the 30 days up to `as_of`, boundary included."""
    return files.recent_transfers(Tables(spark, data_dir).etl_file_transfers, as_of)


def control_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose control totals and transfers do not reconcile."""
    t = Tables(spark, data_dir)
    return files.control_total_mismatches(t.etl_control_files, t.etl_file_transfers)


def relationship_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent/child statistics of the declared relationships between control tables."""
    out = None
    for child, child_key, parent, parent_key in RELATIONSHIPS:
        text = f"{child}.{child_key} -> {parent}.{parent_key}"
        row = files.relationship_stats(read_table(spark, data_dir, parent), parent_key,
                                       read_table(spark, data_dir, child), child_key, text)
        out = row if out is None else out.unionByName(row)
    return out


def table_stats(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Row count, stored size and compression of every project table."""
    return files.table_stats(spark, {name: table_path(data_dir, name) for name in PROJECT_TABLES}, as_of)


def load_tracker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded files of other feeds, newest first, under readable column names."""
    return files.load_tracker_report(Tables(spark, data_dir).load_tracker_log)


def feed_delivery_gaps(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Days without a delivery per feed, from the transfer log and the load log together."""
    t = Tables(spark, data_dir)
    return files.feed_delivery_gaps(t.etl_file_transfers, t.load_tracker_log, as_of)


def audit_control_tables(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Check the control tables against the constraint table in `out`; add rows to it for further checks."""
    path = f"{out or run_folder(spark, 'audit_control_tables')}/constraints"
    if not path_exists(spark, path):
        spark.createDataFrame(CONTROL_CONSTRAINTS, constraints.CONSTRAINT_SCHEMA).coalesce(1).write.parquet(path)
    return constraints.audit_tables(lambda name: read_table(spark, data_dir, name),
                                    spark.read.schema(constraints.CONSTRAINT_SCHEMA).parquet(path))
