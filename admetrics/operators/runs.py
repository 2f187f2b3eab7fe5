"""ETL run reports over the execution log.

An ETL *run* is the set of executions that a marker execution (by default the
`VacuumFull` maintenance job) closes. `run_report` tags every execution with
the end time of the first marker that starts at or after it; the reports
below summarise the newest runs.

Tagging is a suffix minimum over start time. Instead of one unpartitioned
window (a single task over the whole log), it is computed in two levels:
a running minimum inside hourly buckets, plus the minimum over all strictly
later buckets taken from a per-bucket table whose size is bounded by the
number of hours in the log's span, not by its row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admetrics.functions.scalars import (
    OPEN_RUN_TAG,
    REPORTING_START,
    minutes_between,
    seconds_between,
    ts,
    utc_to_local,
)

MARKER = "VacuumFull"
LOCAL_TZ = "America/Los_Angeles"
ZONE_LABEL = "(PST)"

# Reporting area of each process category, in report order.
AREAS = [
    ("extract", "1) Extract"),
    ("stage", "2) Stage"),
    ("ods", "3) ODS"),
    ("core", "4) Core"),
    ("maintenance", "5) Maint"),
]
OTHER_AREA = "99) Other"

# Source code of a process by the fragment its name contains, first match wins.
SOURCES = [("_fxas_", "FXAS"), ("_fx_", "FN"), ("_fv_", "FV")]
NO_SOURCE = "--"

REPORT_COLUMNS = [
    "runendtag",
    "activity_category",
    "activity_name",
    "task_status",
    "start_time",
    "end_time",
    "activity_duration",
    "extracted_rows",
]


def task_status(status: Column) -> Column:
    return F.when(status == "S", F.lit("Succeeded")).otherwise(F.lit("Incomplete"))


def execution_columns() -> list[Column]:
    """Status label, end time, duration and rows of one joined execution."""
    return [
        F.col("processcategory").alias("activity_category"),
        F.col("processname").alias("activity_name"),
        task_status(F.col("status")).alias("task_status"),
        F.col("startdttm").alias("start_time"),
        F.coalesce(F.col("enddttm"), F.col("startdttm")).alias("end_time"),
        F.coalesce(seconds_between(F.col("startdttm"), F.col("enddttm")), F.lit(0)).cast("bigint")
        .alias("activity_duration"),
        F.col("rowsprocessed").alias("extracted_rows"),
    ]


def join_processes(executions: DataFrame, processes: DataFrame) -> DataFrame:
    """Inner equi-join of executions to the process registry; unregistered ids drop out.

    The registry is a dimension; Spark broadcasts it when its measured size is under
    the broadcast threshold and falls back to a shuffle join otherwise.
    """
    procs = processes.select("cidw_etlprocess_id", "processname", "processcategory")
    return executions.join(procs, "cidw_etlprocess_id", "inner")


def activity_log(executions: DataFrame, processes: DataFrame, since: str | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """Every registered execution with its status label, end time, duration and rows."""
    execs = executions if since is None else executions.filter(F.col("startdttm") >= ts(since))
    joined = join_processes(execs, processes)
    return joined.select("cidw_etlload_id", *execution_columns(), *(keep or []))


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row aggregate to every row (broadcast equi-join on a constant)."""
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one")
            .drop("_one"))


def marker_gate(df: DataFrame, processes: DataFrame, marker: str = MARKER) -> DataFrame:
    """`df` unchanged when the marker process is registered, else empty (a one-row semi-join)."""
    flag = processes.filter(F.col("processname") == marker).select(F.lit(1).alias("_gate")).limit(1)
    return df.withColumn("_gate", F.lit(1)).join(F.broadcast(flag), "_gate", "left_semi").drop("_gate")


def tag_runs(rows: DataFrame, marker_end: Column, bucket_unit: str = "hour") -> DataFrame:
    """Add `runendtag`: the smallest marker end among rows starting at or after this row.

    `rows` must have `startdttm`; `marker_end` is the end time on marker rows and
    NULL elsewhere. Rows with no later marker get the open tag.
    """
    staged = rows.withColumn("_mend", marker_end).withColumn("_bucket", F.date_trunc(bucket_unit, "startdttm"))
    in_bucket = Window.partitionBy("_bucket").orderBy(F.col("startdttm").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumn("_in_bucket", F.min("_mend").over(in_bucket))
    # one row per bucket: bounded by the hours the log spans
    buckets = staged.groupBy("_bucket").agg(F.min("_mend").alias("_bmin"))
    later = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("_bucket", F.min("_bmin").over(later).alias("_later"))
    tagged = staged.join(carried, "_bucket", "left")
    tag = F.coalesce(F.least(F.col("_in_bucket"), F.col("_later")), ts(OPEN_RUN_TAG))
    return tagged.withColumn("runendtag", tag).drop("_mend", "_bucket", "_in_bucket", "_later")


def run_report(executions: DataFrame, processes: DataFrame, marker: str = MARKER,
               since: str = REPORTING_START, legacy: bool = False, bucket_unit: str = "hour") -> DataFrame:
    """Executions since `since`, each tagged with the end time of the run it belongs to.

    Empty when the marker process is not registered. `legacy=True` adds the
    placeholder row that keeps an open run present.
    """
    execs = executions.filter(F.col("startdttm") >= ts(since))
    joined = join_processes(execs, processes)
    tagged = tag_runs(joined, F.when(F.col("processname") == marker, F.col("enddttm")), bucket_unit)
    report = tagged.select("runendtag", *execution_columns())
    if legacy:
        placeholder = (
            processes.filter(F.col("processname") == marker)
            .groupBy("processname")
            .agg(F.min("processcategory").alias("activity_category"))
            .select(
                ts(OPEN_RUN_TAG).alias("runendtag"),
                "activity_category",
                F.col("processname").alias("activity_name"),
                F.lit("Incomplete").alias("task_status"),
                ts(OPEN_RUN_TAG).alias("start_time"),
                ts(OPEN_RUN_TAG).alias("end_time"),
                F.lit(0).cast("bigint").alias("activity_duration"),
                F.lit(0).alias("extracted_rows"),
            )
        )
        report = report.unionByName(placeholder)
    return marker_gate(report, processes, marker)


def recent_executions(executions: DataFrame, processes: DataFrame, n: int, marker: str = MARKER,
                      since: str = REPORTING_START) -> DataFrame:
    """The part of the log that holds at least the `n` newest runs, whose run tags it leaves as they are.

    A run's tag comes from markers that start at or after its executions, so tags never fall with the
    start time: the last marker of an older run ends what can be skipped. Only the markers are read to
    find it, and the log is then filtered by start time in its scan.
    """
    ids = [row[0] for row in processes.filter(F.col("processname") == marker).select("cidw_etlprocess_id").collect()]
    markers = executions.filter((F.col("startdttm") >= ts(since)) & F.col("cidw_etlprocess_id").isin(ids))
    tagged = tag_runs(markers.select("startdttm", "enddttm"), F.col("enddttm"))
    oldest = newest_tags(tagged, n).agg(F.min("runendtag").alias("_oldest"))
    skipped = with_one_row(tagged, oldest).filter("runendtag < _oldest").agg(F.max("startdttm")).first()[0]
    return executions if skipped is None else executions.filter(F.col("startdttm") > ts(skipped.isoformat(sep=" ")))


def newest_tags(report: DataFrame, n: int) -> DataFrame:
    """The `n` greatest distinct run tags (a top-n, so at most `n` rows)."""
    return report.select("runendtag").distinct().orderBy(F.col("runendtag").desc()).limit(n)


def top_runs(report: DataFrame, sizes: tuple[int, ...] = (2, 10)) -> DataFrame:
    """(n, rank, runendtag) for each requested n, rank 1 being the newest tag."""
    out = None
    for n in sizes:
        top = newest_tags(report, n)
        ranked = top.select(
            F.lit(n).alias("n"),
            F.row_number().over(Window.orderBy(F.col("runendtag").desc())).alias("rank"),
            "runendtag",
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def latest_runs(report: DataFrame, n: int = 2) -> DataFrame:
    """Report rows of the `n` newest runs (semi-join to a top-n of at most `n` rows)."""
    return report.join(F.broadcast(newest_tags(report, n)), "runendtag", "left_semi")


def area_of(category: Column) -> Column:
    expr = None
    for cat, label in AREAS:
        expr = F.when(category == cat, F.lit(label)) if expr is None else expr.when(category == cat, F.lit(label))
    return expr.otherwise(F.lit(OTHER_AREA))


def source_of(name: Column, legacy: bool = False) -> Column:
    """Source code by name fragment; `legacy=True` uses LIKE, where `_` matches any character."""
    expr = None
    for fragment, code in SOURCES:
        cond = name.like(f"%{fragment}%") if legacy else name.contains(fragment)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(NO_SOURCE))


def classify_activity(processes: DataFrame) -> DataFrame:
    """Area and source (literal and legacy wildcard) of every registered process."""
    return processes.select(
        "cidw_etlprocess_id",
        "processname",
        area_of(F.col("processcategory")).alias("area"),
        source_of(F.col("processname")).alias("source"),
        source_of(F.col("processname"), legacy=True).alias("source_legacy"),
    )


def run_label(tag: Column, tz: str = LOCAL_TZ, label: str = ZONE_LABEL) -> Column:
    local = F.date_format(utc_to_local(tag, tz), "yyyy-MM-dd HH:mm:ss")
    return F.when(tag == ts(OPEN_RUN_TAG), F.lit("Partial Run")).otherwise(
        F.concat(F.lit("Ended "), local, F.lit(" " + label)))


def minutes(duration: Column, legacy: bool = False) -> Column:
    """Duration in minutes to two places; legacy adds the seconds to the minute's fraction."""
    d = duration.cast("decimal(20,0)")
    if legacy:
        value = d + (duration % 60).cast("decimal(20,0)") / F.lit(60).cast("decimal(20,0)")
    else:
        value = d / F.lit(60).cast("decimal(20,0)")
    return F.round(value, 2).cast("decimal(20,2)")


def current_run_report(report: DataFrame, tz: str = LOCAL_TZ, legacy: bool = False) -> DataFrame:
    """The open run and the last finished run, one row per execution, in local time."""
    if legacy:
        rows = latest_runs(report, 2)
    else:
        last_finished = report.select(
            F.max(F.when(F.col("runendtag") < ts(OPEN_RUN_TAG), F.col("runendtag"))).alias("_last"))
        rows = (
            with_one_row(report, last_finished)
            .filter((F.col("runendtag") == ts(OPEN_RUN_TAG)) | (F.col("runendtag") == F.col("_last")))
            .drop("_last")
        )
    return rows.select(
        run_label(F.col("runendtag"), tz).alias("run_tag"),
        area_of(F.col("activity_category")).alias("area"),
        source_of(F.col("activity_name"), legacy=legacy).alias("source"),
        F.col("activity_name").alias("activity"),
        F.col("task_status").alias("status"),
        utc_to_local(F.col("start_time"), tz).alias("start_pst"),
        utc_to_local(F.col("end_time"), tz).alias("end_pst"),
        minutes(F.col("activity_duration"), legacy=legacy).alias("minutes"),
        F.col("extracted_rows").alias("src_rows"),
    )


def area_summary(current: DataFrame) -> DataFrame:
    """Succeeded executions of the current report by area and source."""
    return (
        current.filter(F.col("status") == "Succeeded")
        .groupBy("area", "source")
        .agg(
            F.min("start_pst").alias("start_pst"),
            F.max("end_pst").alias("end_pst"),
            F.sum("minutes").cast("decimal(30,2)").alias("total_run_time"),
        )
    )


def run_stats(report: DataFrame, n: int = 10, marker: str = MARKER, legacy: bool = False,
              tz: str = LOCAL_TZ) -> DataFrame:
    """Per newest run: completion, elapsed minutes and text, summed seconds, success and failure counts.

    `legacy=True` compares the activity name with the lower-cased marker, so
    completion is never detected.
    """
    completed_name = marker.lower() if legacy else marker
    runs = latest_runs(report, n)
    stats = runs.groupBy("runendtag").agg(
        F.max(F.when(F.col("activity_name") == completed_name, 1).otherwise(0)).alias("_done"),
        F.min("start_time").alias("_s"),
        F.max("end_time").alias("_e"),
        F.sum("activity_duration").cast("bigint").alias("activity_duration"),
        F.count_if(F.col("task_status") == "Succeeded").alias("activity_instances_succeeded"),
        F.count_if(F.col("task_status") == "Incomplete").alias("activity_instances_failed"),
    )
    stats = stats.filter(~((F.col("runendtag") == ts(OPEN_RUN_TAG)) & (F.col("activity_instances_succeeded") == 0)))
    stats = stats.withColumn("_m", minutes_between(F.col("_s"), F.col("_e")).cast("bigint")).withColumn(
        "_sec", seconds_between(F.col("_s"), F.col("_e")).cast("bigint"))
    return stats.select(
        run_label(F.col("runendtag"), tz).alias("run_tag"),
        F.when(F.col("_done") == 1, F.lit("Yes")).otherwise(F.lit("No")).alias("completed"),
        F.col("_m").alias("run_minutes_duration"),
        F.concat(
            F.expr("_m div 60").cast("string"), F.lit("h "),
            (F.col("_m") % 60).cast("string"), F.lit("m "),
            (F.col("_sec") % 60).cast("string"), F.lit("s"),
        ).alias("run_duration"),
        "activity_duration",
        "activity_instances_succeeded",
        "activity_instances_failed",
    ).orderBy(F.col("run_tag").desc())


def batch_summary(executions: DataFrame) -> DataFrame:
    """Executions rolled up to their batch: first start, last end, loads, failures, status."""
    return (
        executions.filter(F.col("cidw_batch_id").isNotNull())
        .groupBy("cidw_batch_id")
        .agg(
            F.min("startdttm").alias("startdttm"),
            F.max("enddttm").alias("enddttm"),
            F.count(F.lit(1)).alias("loads"),
            F.count_if(~F.coalesce(F.col("status") == "S", F.lit(False))).alias("failed"),
        )
        .select(
            "cidw_batch_id",
            F.when(F.col("failed") == 0, F.lit("S")).otherwise(F.lit("F")).alias("status"),
            "startdttm", "enddttm", "loads", "failed",
        )
    )


def duration_percentiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per activity: executions, exact mean and approximate median and 95th percentile of
    successful durations. `percentile_approx` keeps a bounded sketch per group, so a hot
    activity never gathers its durations in one place; rank error is at most n / accuracy."""
    ok = log.filter((F.col("task_status") == "Succeeded") & F.col("_has_end"))
    return ok.groupBy("activity_name").agg(
        F.count(F.lit(1)).alias("executions"),
        F.avg(F.col("activity_duration").cast("double")).alias("mean_seconds"),
        F.percentile_approx("activity_duration", [0.5, 0.95], accuracy).alias("_p"),
    ).select(
        "activity_name", "executions", "mean_seconds",
        F.col("_p")[0].cast("bigint").alias("p50_seconds"),
        F.col("_p")[1].cast("bigint").alias("p95_seconds"),
    )


def refresh_watermarks(processes: DataFrame, executions: DataFrame) -> DataFrame:
    """Advance each process's last completion time to its latest successful execution end."""
    latest = (
        executions.filter((F.col("status") == "S") & F.col("enddttm").isNotNull())
        .groupBy("cidw_etlprocess_id")
        .agg(F.max("enddttm").alias("_latest"))
    )
    cols = [
        F.greatest(F.col("lastcompletiondttm"), F.col("_latest")).alias("lastcompletiondttm")
        if c == "lastcompletiondttm" else F.col(c)
        for c in processes.columns
    ]
    return processes.join(latest, "cidw_etlprocess_id", "left").select(*cols)


def process_outages(executions: DataFrame, processes: DataFrame) -> DataFrame:
    """Every stretch in which a process only failed: its first load, its length and the load that ended it.

    Executions follow each other by start time, then load id. An outage that no execution follows is open.
    """
    own = Window.partitionBy("cidw_etlprocess_id").orderBy("startdttm", "cidw_etlload_id")
    following = F.lead(F.struct(F.col("cidw_etlload_id").alias("load"), F.coalesce("enddttm", "startdttm").alias("at"))).over(own)
    failed = F.coalesce(F.col("status") != "S", F.lit(True))
    ordered = executions.select("*", failed.alias("failed"), following.alias("next"), F.count_if(~failed).over(own).alias("stretch"))
    place = F.struct("startdttm", "cidw_etlload_id")
    outages = ordered.where("failed").groupBy("cidw_etlprocess_id", "stretch").agg(
        F.min(place).alias("first"), F.max_by("next", place).alias("next"), F.count("*").alias("failures"))
    return outages.join(processes.select("cidw_etlprocess_id", "processname"), "cidw_etlprocess_id", "left").select(
        "cidw_etlprocess_id", "processname", F.col("first.cidw_etlload_id").alias("first_failed_load"),
        F.col("first.startdttm").alias("outage_start"), "failures", F.col("next.load").alias("recovered_load"),
        F.col("next.at").alias("recovered_at"), seconds_between(F.col("first.startdttm"), F.col("next.at")).alias("outage_seconds"),
        F.col("next").isNull().alias("is_open"))
