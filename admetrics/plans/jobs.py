"""Jobs that write: the fact load (full, incremental and day-by-day backfill), extract files,
table rewrites, token encryption and registry updates.

Every job writes under a folder it is given (`out`); when none is given it
takes a fresh run folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admetrics.functions.scalars import ts
from admetrics.operators import fact as fact_ops
from admetrics.operators import metadata, records, reshape, runs
from admetrics.operators.insights import compare_ad_days, delivered_days, reported_days
from admetrics.operators.layout import file_ranges, interleave, rewrite_table, store_keyed_table, store_table
from admetrics.operators.validate import is_valid_record, value_errors
from admetrics.plans.marketing import single_day_fact
from admetrics.schemas import EXTRACT_COLUMNS, FACT_COLUMNS, FACT_KEY, FACT_SCHEMA, LANDING_ORDER, RECORD_KEY
from admetrics.session import run_folder
from admetrics.sources import sinks
from admetrics.sources.tables import Tables

LOAD_TIME = "2024-07-01 00:00:00"
INSIGHTS_PROCESS = "etl_extract_ads_insights"
PARTITION_COL = "report_date"
NO_DATE = "1900-01-01"  # partition of rows without a start date, so that merges can match it like any other
# Stored alongside the fact so later landings can be recognised by any writer.
ORDER_COLS = ["_landed_at", "_record_pos"]
STORED_ORDER = ["_landed_at", "cidw_extractfilename", "_record_pos", "cidw_etlload_id"]  # a reload replaces its row


def _ntz(value: dt.datetime):
    """A zone-free timestamp literal (never shifted by the Python process's zone)."""
    return ts(value.isoformat(sep=" "))


def _folder(spark: SparkSession, out: str | None, job: str) -> str:
    return out.rstrip("/") if out else run_folder(spark, job)


def stored_fact_rows(records_df: DataFrame, load_id=1, load_time=LOAD_TIME) -> DataFrame:
    """Fact rows plus the landing order and partition columns kept in storage."""
    current = fact_ops.current_valid_records(records_df).select(
        "*", F.col("landed_at").alias("_landed_at"), F.col("record_pos").alias("_record_pos"))
    typed = fact_ops.to_fact(current, load_id=load_id, load_time=load_time, keep=ORDER_COLS)
    return typed.withColumn(PARTITION_COL, partition_date())


def checked_fact_rows(records_df: DataFrame, load_id=1, load_time=LOAD_TIME) -> DataFrame:
    """Every record in the fact's types with its landing order and its field errors; values in error may be NULL."""
    extract = records_df.select("file_name", F.col("landed_at").alias("_landed_at"), F.col("record_pos").alias("_record_pos"),
                                *reshape.extract_columns(records_df))
    # plain columns: each value is looked up in its record once, not once per rule
    checked = extract.withColumn("_errors", value_errors([F.col(f"`{name}`") for name in EXTRACT_COLUMNS]))
    return fact_ops.type_extract(checked, load_id=load_id, load_time=load_time, keep=[*ORDER_COLS, "_errors"])


def partition_date() -> Column:
    """The partition of a fact row: its report's first day."""
    return F.coalesce(F.to_date("report_start_dt"), F.lit(NO_DATE).cast("date"))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact table at `path` with its 46 columns; a load without valid records left it empty."""
    return spark.read.schema(FACT_SCHEMA).parquet(path)


def load_insights_fact(spark: SparkSession, data_dir: str, out: str | None = None, load_id: int = 1,
                       load_time: str = LOAD_TIME) -> DataFrame:
    """Validate, deduplicate, type and audit every landed record; write the fact table.

    Records are read, checked and typed once; all outputs come from that copy, which is removed at the end.
    Side outputs under `out`: rejected fields (`load_errors`) and one load-tracker
    row per landed file (`load_tracker`). Re-running with the same load id
    rewrites the same rows.
    """
    folder = _folder(spark, out, "load_insights_fact")
    checked_path = f"{folder}/checked-{uuid.uuid4().hex}"
    checked_fact_rows(Tables(spark, data_dir).insight_records, load_id, load_time).write.parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    located = checked.withColumnsRenamed({"cidw_extractfilename": "file_name", "_record_pos": "record_pos"})
    located.select("file_name", "record_pos", F.inline("_errors")).write.mode("overwrite").parquet(f"{folder}/load_errors")
    tracker = records.track_files(located.withColumn("_valid", F.size("_errors") == 0), FACT_KEY).select(
        F.lit(load_id).cast("bigint").alias("cidw_etlload_id"), "*", ts(load_time).alias("cidw_load_dttm"))
    tracker.write.mode("overwrite").parquet(f"{folder}/load_tracker")
    current = fact_ops.latest_per_key(checked.where(F.size("_errors") == 0).drop("_errors"), FACT_KEY, STORED_ORDER)
    sinks.write_table(current.withColumn(PARTITION_COL, partition_date()), f"{folder}/fact",
                      partition_by=[PARTITION_COL], sort_by=["account_id", "ad_id"])
    sinks.remove_own_folder(spark, checked_path)
    return read_fact(spark, f"{folder}/fact")


def _process_mark(processes: DataFrame, name: str):
    row = processes.filter(F.col("processname") == name).agg(
        F.max("lastcompletiondttm").alias("mark"), F.max("extractoverlap").alias("overlap")).first()
    return (row["mark"], row["overlap"] or 0) if row is not None else (None, 0)


def incremental_insights_load(spark: SparkSession, data_dir: str, out: str | None = None, process: str = INSIGHTS_PROCESS,
                              load_time: str = LOAD_TIME, load_id: int = 2) -> DataFrame:
    """Load records landed since the process mark minus its overlap and upsert them into the fact.

    The mark is the process's last completion time in the current registry of `out`, at first in the one that
    landed. It moves to the newest landing read once the fact holds the increment, so the next run with the same
    `out` reads only what landed since, and a run stopped in between is repeated without loss. An `out` without a
    fact gets one from the records landed before the mark (load 1). Returns the fact.
    """
    folder = _folder(spark, out, "incremental_insights_load")
    t = Tables(spark, data_dir)
    recs = t.insight_records
    processes, params, version = current_registry(spark, folder, t)
    mark, overlap = _process_mark(processes, process)
    fact_path = f"{folder}/fact"
    increment = recs
    if mark is not None:
        if not sinks.path_exists(spark, f"{fact_path}/_SUCCESS"):
            before = recs.filter(F.col("landed_at") < _ntz(mark))
            sinks.write_table(stored_fact_rows(before, 1, load_time), fact_path, partition_by=[PARTITION_COL])
        increment = recs.filter(F.col("landed_at") >= _ntz(mark - dt.timedelta(days=int(overlap))))
    sinks.upsert_partitions(spark, fact_path, stored_fact_rows(increment, load_id, load_time), FACT_KEY, STORED_ORDER,
                            PARTITION_COL, f"{folder}/staging")
    newest = increment.agg(F.max("landed_at").alias("_newest"))
    reached = F.when(F.col("processname") == process, F.greatest("_newest", "lastcompletiondttm")).otherwise(F.col("lastcompletiondttm"))
    moved = runs.with_one_row(processes, newest).withColumn("lastcompletiondttm", reached).select(processes.columns)
    _store_registry(folder, version + 1, moved, params)
    return read_fact(spark, fact_path)


def committed_days(spark: SparkSession, steps: str) -> list[dt.date]:
    """Landing days whose upserts are committed, oldest first; the last one is the saved mark."""
    return [dt.date.fromisoformat(n.removeprefix("day=")) for n in sinks.list_names(spark, steps) if n.startswith("day=")]


def daily_step_rows(recs: DataFrame, days: DataFrame) -> DataFrame:
    """For every landing day k: its valid records, latest per natural key, typed with load id k.

    One distributed pass computes every day's upsert rows; `days` maps each
    landing date to its step number (one row per day of the span).
    """
    valid = recs.filter(is_valid_record(recs)).withColumn("_day", F.to_date("landed_at"))
    winners = fact_ops.latest_per_key(valid, RECORD_KEY + ["_day"], LANDING_ORDER).join(days, "_day")
    winners = winners.select(
        "*", F.col("landed_at").alias("_landed_at"), F.col("record_pos").alias("_record_pos"),
        F.timestamp_add("DAY", F.lit(1), F.col("_day").cast("timestamp_ntz")).alias("_load_time"))
    typed = fact_ops.to_fact(winners, load_id=F.col("step"), load_time=F.col("_load_time"),
                             keep=ORDER_COLS + ["step", "_load_time"])
    return typed.drop("_load_time").withColumns({PARTITION_COL: partition_date(), "day": F.to_date("_landed_at")})


def backfill_insights_daily(spark: SparkSession, data_dir: str, out: str | None = None,
                            stop_after: int | None = None) -> DataFrame:
    """Rebuild the fact by replaying landing days oldest first, one upsert per day.

    Day k's upsert rows (its valid records, latest per natural key, load id k,
    load time the midnight ending day k) are computed for all days after the
    mark in one distributed pass into a staging table partitioned by day. The
    days are then committed in date order by moving each one's folder into the
    step log, whose newest day is the saved mark: a later run with the same
    `out` continues with the days after it, days that landed since included.
    The fact is the merge of all committed steps (later landing wins), compacted
    into a table partitioned by report date. `stop_after` ends the run after
    that many days.
    """
    folder = _folder(spark, out, "backfill_insights_daily")
    recs = Tables(spark, data_dir).insight_records
    steps, fact_path = f"{folder}/steps", f"{folder}/fact"
    done = committed_days(spark, steps)
    days = recs.select(F.to_date("landed_at").alias("_day")).distinct()
    if done:
        days = days.where(F.col("_day") > F.lit(done[-1]))
    # one row per landing day: bounded by the span of days, numbered in date order
    number = F.row_number().over(Window.orderBy("_day")) + len(done)
    days = days.select("_day", number.cast("int").alias("step"))
    pending = [row["_day"] for row in days.orderBy("_day").collect()]
    fs, steps_path = sinks._jvm_path(spark, steps)
    fs.mkdirs(steps_path)
    if pending:
        staged = f"{folder}/staged/{uuid.uuid4().hex}"
        sinks.write_table(daily_step_rows(recs, days).drop("step"), staged, partition_by=["day"])
        for day in pending[:stop_after]:
            _, source = sinks._jvm_path(spark, f"{staged}/day={day}")
            _, target = sinks._jvm_path(spark, f"{steps}/day={day}")
            if fs.exists(source):
                fs.rename(source, target)
            else:  # a day without valid records
                fs.mkdirs(target)
        sinks.remove_own_folder(spark, staged)
    merged = _merged_steps(spark, steps, recs)
    if stop_after is not None and stop_after < len(pending):
        return merged.select(*FACT_COLUMNS)
    sinks.write_table(merged, fact_path, partition_by=[PARTITION_COL], sort_by=["account_id", "ad_id"])
    return read_fact(spark, fact_path)


def _merged_steps(spark: SparkSession, steps: str, recs: DataFrame) -> DataFrame:
    """Latest row per natural key over every committed step."""
    schema = stored_fact_rows(recs.limit(0)).schema
    return fact_ops.latest_per_key(spark.read.schema(schema).parquet(steps).select(schema.names), FACT_KEY, STORED_ORDER)


def extract_insights_csv(spark: SparkSession, data_dir: str, out: str | None = None, prefix: str = "test",
                         run_time: dt.datetime | None = None) -> DataFrame:
    """Write the extract as one headed UTF-8 CSV named `<prefix>_extract_<yyyyMMddHHmm>.csv`.

    Rows are encoded in parallel as headerless parts, then appended into the
    single named file; the file is read back and returned.
    """
    folder = _folder(spark, out, "extract_insights_csv")
    stamp = (run_time or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d%H%M")
    extract = reshape.flatten_records(Tables(spark, data_dir).insight_records)
    parts = f"{folder}/_parts_{stamp}"
    sinks.write_csv_parts(extract, parts, header=False)
    target = f"{folder}/{prefix}_extract_{stamp}.csv"
    sinks.concat_csv(spark, parts, target, EXTRACT_COLUMNS)
    sinks.remove_own_folder(spark, parts)
    return sinks.read_large_csv(spark, target, EXTRACT_COLUMNS)


def stage_extract_files(spark: SparkSession, data_dir: str, target: str | None = None,
                        prefix: str = "extracts") -> DataFrame:
    """Land the extract as headed CSV files under `target/prefix/` and return their manifest."""
    root = _folder(spark, target, "stage_extract_files")
    folder = f"{root}/{prefix.strip('/')}"
    extract = reshape.flatten_records(Tables(spark, data_dir).insight_records)
    sinks.write_csv_parts(extract, folder, header=True)
    return sinks.file_manifest(spark, folder, EXTRACT_COLUMNS)


def _database(spark: SparkSession, folder: str) -> str:
    """The catalog's database for the tables that a run keeps in `folder`."""
    database = "layout_" + folder.rsplit("/", 1)[-1].replace("-", "_").lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/db'")
    return database


def rewrite_table_layout(spark: SparkSession, data_dir: str, out: str | None = None,
                         table: str = "etl_executions", runs_: int = 1) -> DataFrame:
    """Store the execution log as a table, then rewrite it partitioned by start date and sorted.

    The copy is written to a new location and counted; only when the counts
    agree is the catalog entry swapped to it. Otherwise the job fails and the
    original table is untouched.
    """
    folder = _folder(spark, out, "rewrite_table_layout")
    name = f"{_database(spark, folder)}.{table}"
    store_table(spark, Tables(spark, data_dir).etl_executions, name, f"{folder}/original")
    for i in range(runs_):
        rewrite_table(spark, name, f"{folder}/layout_v{i + 1}",
                      derive={"start_date": F.to_date("startdttm")}, partition_by=["start_date"],
                      sort_by=["cidw_etlload_id"])
    return spark.table(name).select(
        "cidw_etlload_id", "cidw_etlprocess_id", "status", "startdttm", "enddttm", "rowsprocessed", "context",
        "cidw_batch_id", "start_date")


def interleave_delivery_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store delivery events so that a filter on the campaign and one on the time both read few files.

    Returns each file's range of both columns.
    """
    path, columns = f"{_folder(spark, out, 'interleave_delivery_events')}/ad_events", ["campaign_id", "event_ts"]
    sinks.write_table(interleave(Tables(spark, data_dir).ad_events, columns), path)
    return file_ranges(spark.read.parquet(path), columns)


def reconcile_stored_days(spark: SparkSession, data_dir: str, out: str | None = None, buckets: int | None = None) -> DataFrame:
    """Reported against delivered impressions and spend per ad and day, from two tables distributed by ad and day.

    Once stored, both sides are summed and joined where they lie, however often the comparison is repeated.
    By default there are as many buckets as the session has shuffle partitions.
    """
    folder, key = _folder(spark, out, "reconcile_stored_days"), ["ad_id", "day"]
    database = _database(spark, folder)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sides = {"reported_days": reported_days(single_day_fact(spark, data_dir)),
             "delivered_days": delivered_days(Tables(spark, data_dir).ad_events)}
    for name, rows in sides.items():
        store_keyed_table(spark, rows, f"{database}.{name}", f"{folder}/{name}", key, buckets)
    return compare_ad_days(*[spark.table(f"{database}.{name}") for name in sides])


def current_registry(spark: SparkSession, folder: str, landed: Tables) -> tuple[DataFrame, DataFrame, int]:
    """(processes, parameters, version) of the newest registry stored in `folder`; at first those that landed.

    A version's processes are written last, so one without them was never finished and doesn't count.
    """
    versions = [int(name.removeprefix("v")) for name in sinks.list_names(spark, folder)
                if name.startswith("v") and sinks.path_exists(spark, f"{folder}/{name}/etl_processes/_SUCCESS")]
    if not versions:
        return landed.etl_processes, landed.etl_params, 0
    newest = f"{folder}/v{max(versions)}"
    return spark.read.parquet(f"{newest}/etl_processes"), spark.read.parquet(f"{newest}/etl_params"), max(versions)


def _store_registry(folder: str, version: int, processes: DataFrame, params: DataFrame) -> None:
    params.write.mode("overwrite").parquet(f"{folder}/v{version}/etl_params")
    processes.write.mode("overwrite").parquet(f"{folder}/v{version}/etl_processes")


def refresh_process_watermarks(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Advance last completion times from successful executions; the result is the current registry of `out`."""
    folder = _folder(spark, out, "refresh_process_watermarks")
    t = Tables(spark, data_dir)
    processes, params, version = current_registry(spark, folder, t)
    _store_registry(folder, version + 1, runs.refresh_watermarks(processes, t.etl_executions), params)
    return current_registry(spark, folder, t)[0]


def promote_process_metadata(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Promote process definitions and parameters; fail without changes on a repeated source name.

    The current registry of `out` and its parameters are replaced together by a new version; until that
    is complete, the previous one stays current.
    """
    folder = _folder(spark, out, "promote_process_metadata")
    t = Tables(spark, data_dir)
    updates = t.process_updates
    metadata.assert_unique_names(updates)
    processes, params, version = current_registry(spark, folder, t)
    if not metadata.same_params(params, t.param_updates, updates):  # promoted before: they keep their ids
        params = metadata.replace_params(params, t.param_updates, updates)
    _store_registry(folder, version + 1, metadata.upsert(processes, updates, check=False), params)
    return current_registry(spark, folder, t)[0]
