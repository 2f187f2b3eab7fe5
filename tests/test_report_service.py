"""Reports followed as a stream and reports that replace their period, on replies made up here and on the landed ones."""

from __future__ import annotations

import datetime as dt
import json
import pickle

import pytest
from admetrics.session import rows_per_batch
from admetrics.streaming.reports import stream_service_reports

REPLY = "reply_id long, request_id long, account_id string, since string, until string, call string, after_cursor string, http_status int, body string"


def _page(*ads, after=None, **fields):
    records = [{"account_id": "7", "ad_id": ad, "date_start": "2024-01-02", "date_stop": "2024-01-02", "impressions": "5"} | fields for ad in ads]
    return json.dumps({"data": records, "paging": {"cursors": {"after": after}}})


def _replies(spark, path, rows, first=0):
    spark.createDataFrame([(first + k, *row) for k, row in enumerate(rows)], REPLY).coalesce(1).write.mode("append").parquet(f"{path}/report_replies.parquet")


def test_a_stream_goes_on_at_the_next_page(spark, tmp_path):
    def page(request, cursor, status, body):
        return request, "7", "2024-01-01", "2024-01-07", "page", cursor, status, body

    parts = [
        [page(1, None, 500, "{}"), page(1, None, 200, _page("a", "b", after="x")), page(2, None, 200, _page("m", after="y")), page(3, None, 200, '{"data":[{')],
        [page(1, None, 200, _page("again", after="z")), page(1, "x", 200, _page("c")[:30]), page(2, "z", 200, _page("lost"))],
        [page(1, "x", 200, _page("c", after="x")), page(1, "x", 200, _page("late")), page(3, None, 200, '{"data":[],"paging":{}}')],
    ]
    for k, part in enumerate(parts):
        _replies(spark, tmp_path / "in", part, 10 * k)
        found = stream_service_reports(spark, str(tmp_path / "in"), out=str(tmp_path / "out"))
    assert sorted((r["request_id"], r["page_no"], r["record_index"], r["ad_id"]) for r in found.collect()) == [
        (1, 1, 0, "a"), (1, 1, 1, "b"), (1, 2, 0, "c"), (2, 1, 0, "m")]


def _request(number, since, until, *pages):
    calls = [("submit", None, 200, '{"report_run_id":"r"}'), ("status", None, 200, '{"async_status":"Job Completed"}'), *[("page", None, *p) for p in pages]]
    return [(number, "7", since, until, *call) for call in calls]
