"""Landed insight records as a stream, kept current in the fact table by per-batch upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admetrics.operators.validate import split_load_errors
from admetrics.plans.jobs import LOAD_TIME, PARTITION_COL, STORED_ORDER, read_fact, stored_fact_rows
from admetrics.schemas import FACT_KEY, FACT_SCHEMA
from admetrics.session import run_folder
from admetrics.sources.sinks import path_exists, upsert_partitions
from admetrics.streaming.common import run_available, stream_table, write_batch


def stream_upsert_insights(spark: SparkSession, data_dir: str, out: str | None = None,
                           max_files_per_trigger: int | None = None, load_id: int = 1,
                           load_time: str = LOAD_TIME) -> DataFrame:
    """Upsert every micro-batch of landed records into the fact; a later landing always wins.

    Each batch sets its rejected fields aside, reduces itself to the latest
    valid record per natural key, and merges that into the touched report-date
    partitions. Replaying a batch after a failure leaves the same fact. Records
    are read from their files for each output, as they take many times the room in memory.
    """
    folder = (out or run_folder(spark, "stream_upsert_insights")).rstrip("/")
    fact_path = f"{folder}/fact"
    source = stream_table(spark, data_dir, "insight_records", max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(split_load_errors(batch), f"{folder}/quarantine", batch_id)
        rows = stored_fact_rows(batch, load_id, load_time)
        upsert_partitions(spark, fact_path, rows, FACT_KEY, STORED_ORDER, PARTITION_COL, f"{folder}/staging")

    run_available(source.writeStream.foreachBatch(per_batch), f"{folder}/_checkpoint")
    if not path_exists(spark, fact_path):  # no input yet
        return spark.createDataFrame([], FACT_SCHEMA)
    return read_fact(spark, fact_path)
