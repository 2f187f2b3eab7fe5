"""Hourly ad delivery from the event stream, counting events that arrive within a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admetrics.functions.scalars import normalized_event_type
from admetrics.session import run_folder
from admetrics.streaming.common import first_arrivals, read_batches, run_available, stream_table, write_batch

PARTIAL_SCHEMA = T.StructType([
    T.StructField("ad_id", T.StringType()),
    T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("link_clicks", T.LongType()),
    T.StructField("spend_micros", T.LongType()),
    T.StructField("late_dropped", T.LongType()),
])


def hourly_partials(events: DataFrame, allowed_hours: int = 24) -> DataFrame:
    """Per (ad, hour) counts of one batch; events arriving over `allowed_hours` after the hour are dropped."""
    hour = F.date_trunc("hour", F.col("event_ts")).cast("timestamp_ntz")
    deadline = F.timestamp_add("HOUR", F.lit(allowed_hours + 1), hour)
    counted = F.col("received_at") <= deadline
    kind = normalized_event_type(F.col("event_type"))
    imp = counted & (kind == "impression")
    return events.groupBy("ad_id", hour.alias("hour_start")).agg(
        F.count_if(imp).alias("impressions"),
        F.count_if(counted & (kind == "link_click")).alias("link_clicks"),
        F.sum(F.when(imp, F.col("cost_micros"))).cast("bigint").alias("spend_micros"),
        F.count_if(~counted).alias("late_dropped"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Sum the per-batch partial counts into the final per (ad, hour) delivery rows."""
    agg = partials.groupBy("ad_id", "hour_start").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("link_clicks").cast("bigint").alias("link_clicks"),
        F.coalesce(F.sum("spend_micros"), F.lit(0)).alias("_micros"),
        F.sum("late_dropped").cast("bigint").alias("late_dropped"),
    )
    spend = (F.col("_micros").cast("decimal(38,0)") / F.lit(1_000_000).cast("decimal(38,0)")).cast("decimal(28,6)")
    return agg.select("ad_id", "hour_start", "impressions", "link_clicks", spend.alias("spend"), "late_dropped")


def stream_ad_hourly_delivery(spark: SparkSession, data_dir: str, out: str | None = None,
                              max_files_per_trigger: int | None = None, allowed_hours: int = 24) -> DataFrame:
    """Impressions, link clicks and spend per ad and hour from the event stream; restartable.

    Each batch writes partial counts of the events that no earlier batch brought;
    the result sums them, so neither batch boundaries nor the order of files
    change it. How late an event may be depends on its own times alone.
    """
    folder = (out or run_folder(spark, "stream_ad_hourly_delivery")).rstrip("/")
    source = stream_table(spark, data_dir, "ad_events", max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = first_arrivals(batch, batch_id, f"{folder}/seen", "event_id", "received_at")
        write_batch(hourly_partials(fresh, allowed_hours), f"{folder}/partials", batch_id)

    run_available(source.writeStream.foreachBatch(per_batch), f"{folder}/_checkpoint")
    return merge_partials(read_batches(spark, f"{folder}/partials", PARTIAL_SCHEMA))
