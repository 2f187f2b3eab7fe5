"""Landing bookkeeping for insight records: versions, restatements, load tracking,
error summaries and the control-record profile of an extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admetrics.operators.validate import is_valid_record
from admetrics.schemas import LANDING_ORDER, RECORD_KEY


def _order_struct() -> Column:
    return F.struct(*[F.col(c) for c in LANDING_ORDER])


def dedupe_insight_records(records: DataFrame) -> DataFrame:
    """One current version per natural key, with the number of versions and copies.

    A single aggregation by key: partial aggregation merges repeated landings
    before the shuffle, and `max_by` keeps only the winning row's fields.
    """
    latest = F.max_by(
        F.struct("file_name", "record_pos", "landed_at", "impressions", "spend"), _order_struct())
    agg = records.groupBy(*RECORD_KEY).agg(
        latest.alias("_w"),
        F.count_distinct("landed_at").alias("versions"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select(
        *RECORD_KEY,
        F.col("_w.file_name").alias("file_name"),
        F.col("_w.record_pos").alias("record_pos"),
        F.col("_w.landed_at").alias("landed_at"),
        F.col("_w.impressions").alias("impressions"),
        F.col("_w.spend").alias("spend"),
        "versions",
        "copies",
    )


def restated_insights(records: DataFrame) -> DataFrame:
    """Natural keys whose numbers a later landing revised: first and latest values and the lag."""
    fields = F.struct("landed_at", "impressions", "spend")
    agg = records.groupBy(*RECORD_KEY).agg(
        F.min_by(fields, _order_struct()).alias("_f"),
        F.max_by(fields, _order_struct()).alias("_l"),
    )
    changed = (F.col("_f.landed_at") != F.col("_l.landed_at")) & (
        ~F.col("_f.impressions").eqNullSafe(F.col("_l.impressions"))
        | ~F.col("_f.spend").eqNullSafe(F.col("_l.spend"))
    )
    lag = F.floor(F.timestamp_diff("MICROSECOND", F.col("_f.landed_at"), F.col("_l.landed_at")) / 86_400_000_000)
    return agg.filter(changed).select(
        *RECORD_KEY,
        F.col("_f.landed_at").alias("first_landed_at"),
        F.col("_l.landed_at").alias("last_landed_at"),
        F.col("_f.impressions").alias("first_impressions"),
        F.col("_l.impressions").alias("last_impressions"),
        F.col("_f.spend").alias("first_spend"),
        F.col("_l.spend").alias("last_spend"),
        lag.cast("int").alias("lag_days"),
    )


def track_load(records: DataFrame, max_error_rate: float = 0.05) -> DataFrame:
    """Per landed file: processed, loaded and rejected records, unique keys loaded, bad-file flag."""
    return track_files(records.select("file_name", *RECORD_KEY, is_valid_record(records).alias("_valid")), RECORD_KEY, max_error_rate)


def track_files(checked: DataFrame, key: list[str], max_error_rate: float = 0.05) -> DataFrame:
    """The tracker's row per file, from records whose column `_valid` tells whether they passed all checks."""
    per_file = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("noofprocessedrecs"),
        F.count_if(~F.col("_valid")).alias("nooferrorrecs"),
        F.count_distinct(F.when(F.col("_valid"), F.struct(*key))).alias("noofuniquekeys"),
    )
    bad = (F.col("nooferrorrecs") / F.col("noofprocessedrecs")) > F.lit(max_error_rate)
    return per_file.select(
        "file_name",
        "noofprocessedrecs",
        (F.col("noofprocessedrecs") - F.col("nooferrorrecs")).alias("noofloadedrecs"),
        "nooferrorrecs",
        "noofuniquekeys",
        bad.alias("isbadfile"),
        F.when(bad, F.lit("error rate above threshold")).alias("badfilereason"),
    )


def load_error_summary(errors: DataFrame) -> DataFrame:
    """Rejected fields by fact column and error code: counts, files, records, an example value."""
    return errors.groupBy("column_name", "errorcode").agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct("file_name").alias("files"),
        F.count_distinct(F.struct("file_name", "record_pos")).alias("records"),
        F.min("raw_value").alias("example_value"),
    )


def profile_extract(extract: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Control record of an extract: row count, per-column nulls/min/max as JSON, and its SHA-256.

    One global aggregate (partial per partition, one small final merge), then
    the profile text is assembled from that single row.
    """
    columns = columns or extract.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        col = F.col(f"`{c}`")
        aggs += [
            F.count_if(col.isNull()).alias(f"_n{i}"),
            F.min(col).alias(f"_lo{i}"),
            F.max(col).alias(f"_hi{i}"),
        ]
    stats = extract.agg(*aggs)
    profile = F.struct(
        F.col("_rows").alias("rows"),
        F.array(*[
            F.struct(F.lit(c).alias("name"), F.col(f"_n{i}").alias("nulls"),
                     F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"))
            for i, c in enumerate(columns)
        ]).alias("columns"),
    )
    text = F.to_json(profile, {"ignoreNullFields": "false"})
    return stats.select(
        F.col("_rows").alias("total_records"),
        text.alias("data_profile"),
    ).select("total_records", "data_profile", F.sha2(F.col("data_profile"), 256).alias("data_profile_hash"))
