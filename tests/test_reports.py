"""Reading reports and what is made of them, on replies and records made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from admetrics.operators import files, reshape, volumes
from admetrics.plans import jobs
from admetrics.schemas import EXTRACT_COLUMNS
from admetrics.sources.sinks import file_manifest, write_csv_parts


def _page(*records, after=None):
    return json.dumps({"data": list(records), "paging": {"cursors": {"after": after}} if after else {}})


def _service(replies):
    """Answers each call with the next of its replies."""
    queues = {key: iter(found) for key, found in replies.items()}
    return lambda call, cursor: next(queues[cursor or call])


READY = {"submit": [(200, "{}")], "status": [(200, '{"async_status":"Job Running"}'), (200, '{"async_status":"Job Completed"}')]}


def _record(ad, impressions, spend="1.50"):
    return {"account_id": "7", "ad_id": ad, "date_start": "2024-01-01", "date_stop": "2024-01-01",
            "impressions": impressions, "spend": spend}


def test_lists_within_lists_and_structs_keep_every_element(spark):
    df = spark.createDataFrame(
        [({"tags": ["a", "b", "c"]}, [{"n": [1]}, {"n": [2, 3]}], [[1], [2, 3, 4]], "k"), (None, None, [None, []], None)],
        "s struct<tags: array<string>>, l array<struct<n: array<int>>>, m array<array<int>>, plain string")
    row = reshape.flatten_nested(df).where("plain = 'k'").first().asDict()
    assert row == {"s_tags_0": "a", "s_tags_1": "b", "s_tags_2": "c", "l_0_n_0": 1, "l_0_n_1": None, "l_1_n_0": 2,
                   "l_1_n_1": 3, "m_0_0": 1, "m_0_1": None, "m_0_2": None, "m_1_0": 2, "m_1_1": 3, "m_1_2": 4, "plain": "k"}


def test_an_added_column_changes_no_other(spark):
    df = spark.createDataFrame([("1", [("x", "5"), ("x", "6")]), (None, None)],
                               "ad_id string, actions array<struct<action_type: string, value: string>>")
    registry = {"ad_id": reshape.text_field("ad_id"), "spend": reshape.text_field("spend")}
    assert [tuple(r) for r in reshape.extract_fields(df, registry).collect()] == [("1", None), (None, None)]
    more = {"x": reshape.last_typed_value("x"), **registry, "first": reshape.first_list_value("actions")}
    assert [tuple(r) for r in reshape.extract_fields(df, more).collect()] == [("6", "1", None, "5"), (None,) * 4]


def test_files_and_tables_without_rows_are_listed(spark, tmp_path):
    empty = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in EXTRACT_COLUMNS))
    write_csv_parts(empty, str(tmp_path / "csv"))
    assert [r["row_count"] for r in file_manifest(spark, str(tmp_path / "csv"), EXTRACT_COLUMNS).collect()] == [0]
    spark.range(3).write.option("compression", "none").parquet(str(tmp_path / "plain"))
    spark.range(0).write.parquet(str(tmp_path / "empty"))
    stats = files.table_stats(spark, {"plain": str(tmp_path / "plain"), "empty": str(tmp_path / "empty")}, jobs.LOAD_TIME)
    assert [tuple(r)[1:] for r in stats.collect()] == [("plain", 3, 1, "N"), ("empty", 0, 1, "N")]


def test_large_constant_volumes_have_no_spread(spark):
    days = [("load", dt.date(2024, 1, d), 123_456_789 + (d == 31)) for d in range(1, 32)]
    daily = spark.createDataFrame(days, "activity_name string, start_date date, daily_row_count long")
    found = {r["start_date"].day: r for r in volumes.forecast_alerts(daily).collect()}
    assert found[30]["residual_sd"] == 0 and found[30]["forecast_row_count"] == 123_456_789
    assert [d for d, r in found.items() if r["forecast_alert"]] == [31]


def test_quality_counts_rows_and_repeated_keys(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("a", day, day, 10, 5, Decimal("2.0")), ("a", day, day, 10, 5, Decimal("2.1")), ("b", day, day, -4, 0, None),
            (None, day, day - dt.timedelta(1), None, 3, None), ("c", None, day, 2, 4, None)]
    fact = spark.createDataFrame(rows, "ad_id string, report_start_dt timestamp_ntz, report_end_dt timestamp_ntz, "
                                       "impressions long, reach long, frequency decimal(18,7)").selectExpr(
        "*", "'7' as account_id", "1.0 as spend", "'65+' as target_age_range", "'male' as target_gender")
    found = {tuple(r)[:2]: r["cnt_rowsaffected"] for r in files.check_quality(fact).collect() if r["status"] == "F"}
    assert found == {("ad_id", "not_null"): 1, ("report_start_dt", "not_null"): 1, ("impressions", "not_null"): 1,
                     ("impressions", "non_negative"): 1, ("reach", "not_above_impressions"): 2,
                     ("frequency", "matches_ratio"): 1, ("report_end_dt", "not_before_start"): 1,
                     ("natural_key", "unique"): 2}
    assert len(files.check_quality(fact.limit(0)).where("status = 'P'").collect()) == 11
