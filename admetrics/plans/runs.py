"""Run-monitoring reports over the execution log and the process registry.

Each function takes a session and the folder holding the landed tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admetrics.operators import runs, volumes
from admetrics.sources.tables import Tables

AS_OF = "2024-07-01 00:00:00"


def _report(spark: SparkSession, data_dir: str, legacy: bool = False, newest: int | None = None) -> DataFrame:
    """The run report, of the whole log or of a recent part with at least the `newest` runs."""
    t = Tables(spark, data_dir)
    executions = runs.recent_executions(t.etl_executions, t.etl_processes, newest) if newest else t.etl_executions
    return runs.run_report(executions, t.etl_processes, legacy=legacy)


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every execution since reporting began, tagged with the end of its run."""
    return _report(spark, data_dir)


def run_report_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run report with the placeholder row of the first shipped version."""
    return _report(spark, data_dir, legacy=True)


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered execution with status label, end, duration and rows; no run tags."""
    t = Tables(spark, data_dir)
    return runs.activity_log(t.etl_executions, t.etl_processes)


def top_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest run tags: two for the current report, ten for statistics."""
    return runs.top_runs(_report(spark, data_dir, newest=10))


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run report rows of the two newest runs."""
    return runs.latest_runs(_report(spark, data_dir, newest=2), 2)


def current_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open and last finished runs, by area and source, in Pacific time."""
    return runs.current_run_report(_report(spark, data_dir, newest=2))


def current_run_report_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-run report as first shipped (placeholder, minutes and wildcard quirks)."""
    return runs.current_run_report(_report(spark, data_dir, legacy=True, newest=2), legacy=True)


def area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Succeeded executions of the current report summarised by area and source."""
    return runs.area_summary(current_run_report(spark, data_dir))


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the ten newest runs."""
    return runs.run_stats(_report(spark, data_dir, newest=10))


def run_stats_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run statistics as first shipped: completion never detected, placeholder counted."""
    return runs.run_stats(_report(spark, data_dir, legacy=True, newest=10), legacy=True)


def classify_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting area and source code of every registered process."""
    return runs.classify_activity(Tables(spark, data_dir).etl_processes)


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executions rolled up to their batches."""
    return runs.batch_summary(Tables(spark, data_dir).etl_executions)


def activity_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of successful durations per activity."""
    t = Tables(spark, data_dir)
    log = runs.activity_log(t.etl_executions, t.etl_processes,
                            keep=[F.col("enddttm").isNotNull().alias("_has_end")])
    return runs.duration_percentiles(log)


def daily_volumes(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Rows extracted per activity and UTC day over the 100 days before `as_of`."""
    return volumes.daily_volumes(_report(spark, data_dir), as_of)


def rolling_volume_stats(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Rolling sums, truncated averages and spread of daily extracted rows."""
    return volumes.rolling_volume_stats(daily_volumes(spark, data_dir, as_of))


def volume_alerts(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Activity-days outside 90-110% of their rolling averages."""
    return volumes.volume_alerts(rolling_volume_stats(spark, data_dir, as_of))


def volume_forecast_alerts(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Activity-days far from a trend forecast learned from each activity's history."""
    return volumes.forecast_alerts(volumes.daily_volumes(_report(spark, data_dir), as_of, days=None))


def refresh_process_watermarks_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry with last completion times advanced (not stored)."""
    t = Tables(spark, data_dir)
    return runs.refresh_watermarks(t.etl_processes, t.etl_executions)


def process_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a process kept failing, and the load that ended each."""
    t = Tables(spark, data_dir)
    return runs.process_outages(t.etl_executions, t.etl_processes)
