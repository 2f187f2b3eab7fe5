"""Hand-worked run reports: five executions of four made-up processes over two runs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from admetrics.operators import runs, volumes

T = dt.datetime


@pytest.fixture(scope="module")
def tables(spark):
    processes = spark.createDataFrame(
        [(1, "etl_extract_fx_orders", "extract"), (2, "etl_stage_fxas_orders", "stage"),
         (3, "VacuumFull", "maintenance"), (4, "etl_core_gfxmap", "core")],
        "cidw_etlprocess_id int, processname string, processcategory string")
    executions = spark.createDataFrame(
        [(1, 1, "S", T(2024, 1, 10, 8, 0, 0), T(2024, 1, 10, 8, 1, 30), 10),
         (2, 2, "S", T(2024, 1, 10, 8, 2, 0), T(2024, 1, 10, 8, 10, 0), 20),
         (3, 3, "S", T(2024, 1, 10, 9, 0, 0), T(2024, 1, 10, 9, 1, 10), 0),
         (4, 1, "S", T(2024, 1, 11, 8, 0, 59), T(2024, 1, 11, 8, 1, 1), 5),
         (5, 4, "F", T(2024, 1, 11, 8, 5, 0), None, None),
         (6, 1, "S", T(2015, 1, 1, 0, 0, 0), T(2015, 1, 1, 0, 1, 0), 1)],
        "cidw_etlload_id bigint, cidw_etlprocess_id int, status string, startdttm timestamp_ntz, "
        "enddttm timestamp_ntz, rowsprocessed int")
    return executions, processes


def test_recent_runs_are_found_from_their_markers(spark, tables):
    executions, processes = tables
    recent = runs.recent_executions(executions, processes, 1)
    # one run has ended and one is open: the newest tag that a marker carries reaches back to the first run
    assert recent.count() == 6
    later = spark.createDataFrame([(7, 3, "S", T(2024, 1, 12, 9, 0, 0), T(2024, 1, 12, 9, 1, 0), 0)], executions.schema)
    longer = executions.unionByName(later)
    recent = runs.recent_executions(longer, processes, 1)
    assert {r["cidw_etlload_id"] for r in recent.collect()} == {4, 5, 7}
    kept = {tuple(r) for r in runs.run_report(recent, processes).collect()}
    newest = runs.latest_runs(runs.run_report(longer, processes), 1)
    assert kept == {tuple(r) for r in newest.select(runs.run_report(recent, processes).columns).collect()}


def test_run_tags_and_durations(tables):
    executions, processes = tables
    rows = {r["start_time"]: r for r in runs.run_report(executions, processes).collect()}
    assert len(rows) == 5
    closed = T(2024, 1, 10, 9, 1, 10)
    assert rows[T(2024, 1, 10, 8, 0, 0)]["runendtag"] == closed
    assert rows[T(2024, 1, 11, 8, 0, 59)]["runendtag"] == T(2099, 1, 1, 0, 0, 1)
    assert rows[T(2024, 1, 11, 8, 0, 59)]["activity_duration"] == 2
    assert rows[T(2024, 1, 11, 8, 5, 0)]["activity_duration"] == 0
    assert rows[T(2024, 1, 11, 8, 5, 0)]["end_time"] == T(2024, 1, 11, 8, 5, 0)


def test_current_report_minutes_and_sources(tables):
    executions, processes = tables
    report = runs.run_report(executions, processes)
    cur = {r["activity"] + r["run_tag"]: r for r in runs.current_run_report(report).collect()}
    assert cur["etl_extract_fx_ordersEnded 2024-01-10 01:01:10 (PST)"]["minutes"] == Decimal("1.50")
    assert cur["etl_core_gfxmapPartial Run"]["source"] == "--"
    legacy = {r["activity"] + r["run_tag"]: r
              for r in runs.current_run_report(runs.run_report(executions, processes, legacy=True),
                                               legacy=True).collect()}
    assert legacy["etl_extract_fx_ordersEnded 2024-01-10 01:01:10 (PST)"]["minutes"] == Decimal("90.50")
    assert legacy["etl_core_gfxmapPartial Run"]["source"] == "FN"


def test_run_stats(tables):
    executions, processes = tables
    stats = {r["run_tag"]: r for r in runs.run_stats(runs.run_report(executions, processes)).collect()}
    partial, ended = stats["Partial Run"], stats["Ended 2024-01-10 01:01:10 (PST)"]
    assert (partial["completed"], partial["run_minutes_duration"], partial["run_duration"]) == ("No", 5, "0h 5m 1s")
    assert (partial["activity_duration"], partial["activity_instances_succeeded"],
            partial["activity_instances_failed"]) == (2, 1, 1)
    assert (ended["completed"], ended["run_minutes_duration"], ended["run_duration"]) == ("Yes", 61, "1h 1m 10s")
    assert (ended["activity_duration"], ended["activity_instances_succeeded"]) == (640, 3)
    legacy = {r["run_tag"]: r for r in runs.run_stats(runs.run_report(executions, processes, legacy=True),
                                                      legacy=True).collect()}
    assert all(r["completed"] == "No" for r in legacy.values())
    assert legacy["Partial Run"]["activity_instances_failed"] == 2


def test_unregistered_marker_empties_reports(tables):
    executions, processes = tables
    without = processes.filter("processname <> 'VacuumFull'")
    assert runs.run_report(executions, without).count() == 0
    assert runs.run_report(executions, without, legacy=True).count() == 0


def test_two_level_tagging_equals_single_window(spark, tables):
    executions, processes = tables
    # bucket by minute so that markers fall in other buckets than most rows
    a = runs.run_report(executions, processes, bucket_unit="minute").collect()
    b = runs.run_report(executions, processes, bucket_unit="year").collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_rolling_volume_example(spark):
    daily = spark.createDataFrame(
        [("a", dt.date(2024, 1, d), c) for d, c in [(1, 100), (2, 100), (3, 125), (4, 0), (5, 1)]],
        "activity_name string, start_date date, daily_row_count bigint")
    rows = {r["start_date"].day: r for r in volumes.volume_alerts(volumes.rolling_volume_stats(daily)).collect()}
    assert [rows[d]["avg_row_count"] for d in range(1, 6)] == [100, 100, 112, 62, 0]
    assert [rows[d]["avg_row_count2"] for d in range(1, 6)] == [100, 100, 108, 81, 65]
    assert [rows[d]["stddev"] for d in range(1, 6)] == [0, 0, 12, 48, 54]
    assert [rows[d]["one_day_avg_alert"] for d in range(1, 6)] == [0, 0, 1, 1, 1]
    assert rows[4]["one_day_percent_of_avg"] is None and rows[5]["one_day_percent_of_avg"] is None
