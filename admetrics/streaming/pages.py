"""Landed report pages as a stream: each page parsed once, its records flattened and appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from admetrics.operators.reshape import flatten_records
from admetrics.schemas import EXTRACT_COLUMNS
from admetrics.session import run_folder
from admetrics.sources.pages import page_records, parse_pages, quarantined_pages
from admetrics.streaming.common import first_arrivals, read_batches, run_available, stream_table, write_batch

ROW_SCHEMA = T.StructType(
    [T.StructField("page_file", T.StringType()), T.StructField("record_index", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in EXTRACT_COLUMNS])
QUARANTINE_SCHEMA = T.StructType([T.StructField("page_file", T.StringType()),
                                  T.StructField("reason", T.StringType())])


def pages_to_rows(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(extract rows with page_file and record_index, pages set aside with a reason)."""
    parsed = parse_pages(pages)
    records = page_records(parsed, keep=["page_file"]).select("page_file", "record_index", "record.*")
    rows = flatten_records(records, keep=["page_file", "record_index"])
    return rows, quarantined_pages(parsed)


def stream_ingest_pages(spark: SparkSession, data_dir: str, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse every distinct landed page once and append its extract rows; restartable from `out`.

    Copies of a page share its page_file and landing time; the names of pages
    already read are logged by landing day.
    """
    folder = (out or run_folder(spark, "stream_ingest_pages")).rstrip("/")
    source = stream_table(spark, data_dir, "report_pages", max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = first_arrivals(batch, batch_id, f"{folder}/seen", "page_file", "landed_at").persist()
        rows, bad = pages_to_rows(fresh)
        write_batch(rows, f"{folder}/rows", batch_id)
        write_batch(bad, f"{folder}/quarantine", batch_id)
        fresh.unpersist()

    run_available(source.writeStream.foreachBatch(per_batch), f"{folder}/_checkpoint")
    return read_batches(spark, f"{folder}/rows", ROW_SCHEMA).drop("batch_id")


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Pages set aside by `stream_ingest_pages` writing to `folder`."""
    return read_batches(spark, f"{folder.rstrip('/')}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")
