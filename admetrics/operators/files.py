"""Extract-file reconciliation and table-level data quality.

Covers control totals, the recent-file scorecard, control/transfer
mismatches, fact constraint checks, parent/child relationship statistics and
stored-table statistics.
"""

from __future__ import annotations

import re

from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admetrics.functions.scalars import ts
from admetrics.schemas import FACT_KEY
from admetrics.sources.sinks import list_files

SCORECARD_DAYS = 30


def control_totals(control: DataFrame) -> DataFrame:
    """Distinct (data file name, declared total) of the control records."""
    name = F.replace(F.col("cidw_extractfilename"), F.lit("control.txt"), F.lit("part_01.txt.gz"))
    return control.select(name.alias("filename"), "total_records").distinct()


def recent_transfers(transfers: DataFrame, as_of: str, days: int = SCORECARD_DAYS) -> DataFrame:
    """Transfers loaded at or after `as_of` minus `days` (later loads kept too)."""
    return transfers.filter(F.col("cidw_load_dttm") >= F.timestamp_add("DAY", F.lit(-days), ts(as_of)))


def file_scorecard(transfers: DataFrame, control: DataFrame, as_of: str, prefix: str, name_prefix: str,
                   exclude: str = "LTD", days: int = SCORECARD_DAYS) -> DataFrame:
    """Score each recent transfer: off-window hour, incomplete, empty, declared vs processed."""
    recent = recent_transfers(transfers, as_of, days).filter(
        F.col("source").startswith(prefix) & ~F.col("processname").contains(exclude))
    joined = recent.join(control_totals(control), "filename", "left")
    hour = F.split_part(F.col("source"), F.lit("/"), F.lit(5))
    hour_num = hour.try_cast("int")
    status = F.col("transfer_status")
    return joined.select(
        F.replace(F.col("processname"), F.lit(name_prefix), F.lit("")).alias("table_name"),
        F.split_part(F.col("source"), F.lit("/"), F.lit(4)).alias("file_date"),
        hour.alias("file_hour"),
        F.split_part(F.col("destination"), F.lit("/"), F.lit(2)).alias("file_name"),
        F.when(F.abs(hour_num % 2) == 1, 1).otherwise(0).alias("outside_processing_window"),
        F.when(status.isNotNull() & (status != "S"), 1).otherwise(0).alias("incomplete_processing_files"),
        F.when(F.col("rows_processed") == 0, 1).otherwise(0).alias("empty_file"),
        F.col("total_records").alias("total_source_records"),
        F.when(status == "S", F.col("rows_processed")).otherwise(0).alias("total_processed_records"),
        "duration_seconds",
        F.col("transfer_dtm").alias("process_start_time"),
        "cidw_load_dttm",
        F.lit("").alias("current_failure"),
    )


def control_total_mismatches(control: DataFrame, transfers: DataFrame) -> DataFrame:
    """Files with no control, never transferred successfully, conflicting totals or a differing count."""
    declared = control_totals(control).groupBy("filename").agg(
        F.count(F.lit(1)).alias("_totals"),
        F.min("total_records").alias("_total"),
    )
    moved = (
        transfers.filter(F.col("transfer_status") == "S").distinct()
        .groupBy("filename").agg(F.sum("rows_processed").cast("bigint").alias("transferred_rows"))
        .withColumn("_moved", F.lit(True))
    )
    both = declared.join(moved, "filename", "full_outer")
    issue = (
        F.when(F.col("_totals").isNull(), F.lit("no_control"))
        .when(F.col("_moved").isNull(), F.lit("not_transferred"))
        .when(F.col("_totals") >= 2, F.lit("conflicting_totals"))
        .when(F.col("_total").cast("bigint") != F.col("transferred_rows"), F.lit("count_mismatch"))
    )
    return both.select(
        "filename",
        issue.alias("issue"),
        F.when(F.col("_totals") == 1, F.col("_total")).alias("declared_total"),
        "transferred_rows",
    ).filter(F.col("issue").isNotNull())


def load_tracker_report(tracker: DataFrame) -> DataFrame:
    """The load log of other feeds under readable names, newest load first."""
    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    return tracker.orderBy(F.desc("cidw_load_dttm")).select(
        F.col("cidw_etlload_id").alias("load id"),
        F.col("cidw_etlprocess_id").alias("process id"),
        F.col("cidw_load_dttm").alias("utc time processed"),
        F.col("source").alias("data source"),
        "entity",
        F.col("cidw_extractfilename").alias("filename in error"),
        count("noofprocessedrecs").alias("records processed"),
        count("noofloadedrecs").alias("records loaded"),
        count("nooferrorrecs").alias("records in error"),
        count("noofuniquekeys").alias("number of uniques"),
        F.col("isbadfile").alias("bad file?"),
        F.coalesce("badfilereason", F.lit("N/A")).alias("bad file reason"),
    )


def feed_delivery_gaps(transfers: DataFrame, tracker: DataFrame, as_of: str) -> DataFrame:
    """Stretches of days before `as_of` on which a feed delivered nothing, from its first delivery on.

    Deliveries are reduced to one row per feed and day before the window over a feed's days.
    """
    day = F.to_date("cidw_load_dttm").alias("day")
    end = F.to_date(ts(as_of))
    days = transfers.where("transfer_status = 'S'").select(F.lit("transfer").alias("log"), F.col("processname").alias("feed"), day) \
        .unionByName(tracker.select(F.lit("tracker").alias("log"), F.concat("source", F.lit("/"), "entity").alias("feed"), day)) \
        .where(F.col("day") < end).distinct()
    following = F.coalesce(F.lead("day").over(Window.partitionBy("log", "feed").orderBy("day")), end)
    gaps = days.withColumn("_next", following).where(F.datediff("_next", "day") > 1)
    return gaps.select(
        "log", "feed", F.date_add("day", 1).alias("gap_start"), F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "day") - 1).alias("missing_days"), (F.col("_next") == end).alias("is_open"))


# (column, constraint) pairs checked by `check_quality`, in report order.
CONSTRAINTS = [
    ("ad_id", "not_null"),
    ("account_id", "not_null"),
    ("report_start_dt", "not_null"),
    ("impressions", "not_null"),
    ("impressions", "non_negative"),
    ("spend", "non_negative"),
    ("reach", "non_negative"),
    ("reach", "not_above_impressions"),
    ("frequency", "matches_ratio"),
    ("report_end_dt", "not_before_start"),
    ("natural_key", "unique"),
]


def _violation(column: str, constraint: str) -> Column:
    c = F.col(column)
    if constraint == "not_null":
        return c.isNull()
    if constraint == "non_negative":
        return c < 0
    if constraint == "not_above_impressions":
        return F.col("reach") > F.col("impressions")
    if constraint == "matches_ratio":
        ratio = F.try_divide(F.col("impressions").cast("decimal(20,0)"), F.col("reach").cast("decimal(20,0)"))
        return F.col("frequency") != F.round(ratio, 7)
    if constraint == "not_before_start":
        return F.col("report_end_dt") < F.col("report_start_dt")
    raise ValueError(f"unknown constraint {constraint}")


def check_quality(fact: DataFrame) -> DataFrame:
    """Rows breaking each fact constraint, and a pass/fail status per constraint.

    Violations are counted per natural key and summed, so the fact is built and read
    once. NULL operands break only not_null.
    """
    row_rules = [(c, k) for c, k in CONSTRAINTS if k != "unique"]
    counts = {f"_{i}": F.count_if(_violation(c, k)) for i, (c, k) in enumerate(row_rules)}
    per_key = fact.groupBy(*FACT_KEY).agg(
        *[n.alias(name) for name, n in counts.items()], F.count(F.lit(1)).alias("_rows"))
    totals = per_key.withColumn("_dup", F.when(F.col("_rows") > 1, F.col("_rows"))).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in [*counts, "_dup"]])
    stack_args = ", ".join(
        [f"'{c}', '{k}', _{i}" for i, (c, k) in enumerate(row_rules)] + ["'natural_key', 'unique', _dup"])
    rows = totals.selectExpr(
        f"stack({len(CONSTRAINTS)}, {stack_args}) as (column_name, constraint_name, cnt_rowsaffected)")
    return rows.select(
        "column_name", "constraint_name",
        F.col("cnt_rowsaffected").cast("bigint").alias("cnt_rowsaffected"),
        F.when(F.col("cnt_rowsaffected") == 0, F.lit("P")).otherwise(F.lit("F")).alias("status"),
    )


def relationship_stats(parent: DataFrame, parent_key: str, child: DataFrame, child_key: str,
                       relationship: str) -> DataFrame:
    """Parents, children, orphans, childless parents, and max/average children per parent.

    Each side is first reduced to one row per key (partial aggregation before
    the shuffle), so a key holding a large share of the children costs one row.
    """
    parents = parent.select(F.col(parent_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct() \
        .withColumn("_p", F.lit(True))
    children = child.groupBy(F.col(child_key).alias("_k")).agg(F.count(F.lit(1)).alias("_c"))
    both = parents.join(children, "_k", "full_outer")
    matched = F.col("_p").isNotNull() & F.col("_c").isNotNull()
    agg = both.agg(
        F.count_if(F.col("_p").isNotNull()).alias("cnt_parent"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("cnt_child"),
        F.coalesce(F.sum(F.when(F.col("_p").isNull(), F.col("_c"))), F.lit(0)).cast("bigint")
        .alias("cnt_orphaned_child"),
        F.count_if(F.col("_p").isNotNull() & F.col("_c").isNull()).alias("cnt_childless_parent"),
        F.max(F.when(matched, F.col("_c"))).cast("bigint").alias("max_children_per_parent"),
        F.coalesce(F.sum(F.when(matched, F.col("_c"))), F.lit(0)).alias("_matched"),
    )
    avg = F.when(
        F.col("cnt_parent") > 0,
        F.round(F.col("_matched").cast("decimal(20,0)") / F.col("cnt_parent").cast("decimal(20,0)"), 1),
    ).cast("decimal(11,1)")
    return agg.select(
        F.lit(relationship).alias("relationship"),
        "cnt_parent", "cnt_child", "cnt_orphaned_child", "cnt_childless_parent",
        "max_children_per_parent", avg.alias("avg_children_per_parent"),
    )


def _footers(batches):
    """Rows and compression of each listed Parquet file, from its footer alone."""
    for files in batches:
        found = []
        for path in files["path"]:
            # Spark's names for local and S3 addresses, as Arrow spells them
            fs, inner = FileSystem.from_uri(re.sub(r"^file:/+", "file:///", re.sub(r"^s3[an]:", "s3:", path)))
            with fs.open_input_file(inner) as file:
                footer = ParquetFile(file).metadata
            codecs = {footer.row_group(g).column(c).compression
                      for g in range(footer.num_row_groups) for c in range(footer.num_columns)}
            found.append((footer.num_rows, bool(codecs - {"UNCOMPRESSED"})))
        yield files[["length"]].assign(rows=[f[0] for f in found], compressed=[f[1] for f in found])


def table_stats(spark: SparkSession, paths: dict[str, str], as_of: str) -> DataFrame:
    """Per stored table: day of `as_of`, row count, size in MB (rounded up) and compression flag.

    Everything comes from the file listing and the Parquet footers, read on the
    executors; no row is scanned. A file without rows has no codec.
    """
    out = None
    for name, path in paths.items():
        files = list_files(spark, path, "*.parquet").mapInPandas(_footers, "length long, rows long, compressed boolean")
        row = files.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("tablerowcount"),
            F.ceil(F.coalesce(F.sum("length"), F.lit(0)) / F.lit(1048576)).cast("bigint").alias("tablesize_mb"),
            F.when(F.bool_or("compressed"), "Y").otherwise("N").alias("iscompressed"))
        row = row.select(F.to_date(ts(as_of)).alias("statsdate"), F.lit(name).alias("tablename"), "*")
        out = row if out is None else out.unionByName(row)
    return out
