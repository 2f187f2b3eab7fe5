"""The report service's replies as a stream: each report followed page by page, from cursor to cursor.

How far a report has been read is the stream's state: the cursor that its next page is called with. It is
checkpointed with the stream's offsets, so after a stop every report goes on at its next page.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from admetrics.session import run_folder
from admetrics.sources.pages import page_records, parse_pages
from admetrics.streaming.common import read_batches, run_available, stream_table, write_batch

FIELDS = ["account_id", "ad_id", "date_start", "date_stop", "age", "gender", "impressions", "spend"]
PAGE = "request_id long, page_no int, body string"
PROGRESS = "page_no int, cursor string, ended boolean"


def follow_report(key: tuple, replies: Iterator[pd.DataFrame], progress: GroupState) -> Iterator[pd.DataFrame]:
    """The pages that continue a report, in order. Replies to calls already answered, or never due, give nothing."""
    page_no, cursor, ended = progress.get if progress.exists else (0, None, False)
    pages = []
    rows = pd.concat(replies).sort_values("reply_id")
    for called, following, body in zip(rows["after_cursor"], rows["following"], rows["body"]):
        called, following = (None if pd.isna(c) else c for c in (called, following))
        if ended or called != cursor:
            continue
        page_no += 1
        pages.append((key[0], page_no, body))
        ended = following is None or following == cursor
        cursor = following
    progress.update((page_no, cursor, ended))
    yield pd.DataFrame(pages, columns=["request_id", "page_no", "body"])


def stream_service_reports(spark: SparkSession, data_dir: str, out: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Every record of every report page delivered so far; restartable from `out`.

    Replies arrive in the order of `reply_id`. A report that loses a page keeps those before it. One task holds
    the replies of one report that arrive together.
    """
    folder = (out or run_folder(spark, "stream_service_reports")).rstrip("/")
    replies = stream_table(spark, data_dir, "report_replies", max_files_per_trigger).where("call = 'page' and http_status = 200")
    readable = parse_pages(replies).where("_reason is null").select(
        "request_id", "reply_id", "after_cursor", F.col("_page.paging.cursors.after").alias("following"), "body")
    pages = readable.groupBy("request_id").applyInPandasWithState(
        follow_report, PAGE, PROGRESS, "append", GroupStateTimeout.NoTimeout)

    def records(delivered: DataFrame) -> DataFrame:
        return page_records(parse_pages(delivered), ["request_id", "page_no"]).select(
            "request_id", "page_no", "record_index", *[f"record.{name}" for name in FIELDS])

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(records(batch), f"{folder}/records", batch_id)

    run_available(pages.writeStream.foreachBatch(append), f"{folder}/_checkpoint")
    return read_batches(spark, f"{folder}/records", records(spark.createDataFrame([], PAGE)).schema).drop("batch_id")
