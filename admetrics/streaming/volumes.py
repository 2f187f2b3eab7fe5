"""Daily execution totals per process, maintained from the execution log as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admetrics.session import run_folder
from admetrics.streaming.common import read_batches, run_available, stream_table, write_batch

TOTALS_SCHEMA = T.StructType([
    T.StructField("cidw_etlprocess_id", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("executions", T.LongType()),
    T.StructField("succeeded", T.LongType()),
    T.StructField("rows_processed", T.LongType()),
])


def daily_totals(executions: DataFrame) -> DataFrame:
    """Executions, successes and rows processed per process and start date."""
    return executions.groupBy("cidw_etlprocess_id", F.to_date("startdttm").alias("start_date")).agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_if(F.col("status") == "S").alias("succeeded"),
        F.sum("rowsprocessed").cast("bigint").alias("rows_processed"),
    )


def latest_totals(updates: DataFrame) -> DataFrame:
    """The newest running totals of every key among the per-batch updates."""
    fields = F.struct("executions", "succeeded", "rows_processed")
    agg = updates.groupBy("cidw_etlprocess_id", "start_date").agg(F.max_by(fields, F.col("batch_id")).alias("_t"))
    return agg.select("cidw_etlprocess_id", "start_date", "_t.executions", "_t.succeeded", "_t.rows_processed")


def stream_daily_volumes(spark: SparkSession, data_dir: str, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running daily totals per process in the checkpointed state store; restartable.

    The stateful aggregation emits, per micro-batch, the updated totals of the
    keys it touched (update mode); the output table keeps the newest totals per key.
    """
    folder = (out or run_folder(spark, "stream_daily_volumes")).rstrip("/")
    totals = daily_totals(stream_table(spark, data_dir, "etl_executions", max_files_per_trigger))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{folder}/updates", batch_id)

    run_available(totals.writeStream.outputMode("update").foreachBatch(per_batch), f"{folder}/_checkpoint")
    return latest_totals(read_batches(spark, f"{folder}/updates", TOTALS_SCHEMA))
