"""Input that lands later, in another order or between failures changes no result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from admetrics.operators import layout
from admetrics.operators.fact import build_fact
from admetrics.plans import extract, jobs
from admetrics.schemas import FACT_COLUMNS, FACT_KEY
from admetrics.sources import sinks
from admetrics.sources.tables import Tables
from admetrics.streaming import delivery, upserts
from tests.compare import normalized


def _first_days(spark, data_dir, days, folder):
    """A copy of the landed records of the first `days` landing days."""
    recs = Tables(spark, data_dir).insight_records
    last = sorted(r[0] for r in recs.select(F.to_date("landed_at")).distinct().collect())[days - 1]
    recs.where(F.to_date("landed_at") <= F.lit(last)).write.parquet(f"{folder}/insight_records.parquet")
    return str(folder), last


def test_backfill_continues_with_days_that_landed_since(spark, sf001, tmp_path):
    four, mark = _first_days(spark, sf001, 4, tmp_path / "four")
    seven, last = _first_days(spark, sf001, 7, tmp_path / "seven")
    out = str(tmp_path / "out")
    jobs.backfill_insights_daily(spark, four, out=out)
    assert jobs.committed_days(spark, f"{out}/steps")[-1] == mark
    resumed = jobs.backfill_insights_daily(spark, seven, out=out)
    fresh = jobs.backfill_insights_daily(spark, seven, out=str(tmp_path / "fresh"))
    assert normalized(resumed.collect()) == normalized(fresh.collect())
    assert jobs.committed_days(spark, f"{out}/steps")[-1] == last


def test_increment_replaces_every_row_it_holds(spark, sf001, tmp_path):
    fact = jobs.incremental_insights_load(spark, sf001, out=str(tmp_path))
    procs = Tables(spark, sf001).etl_processes.where(F.col("processname") == jobs.INSIGHTS_PROCESS).first()
    since = procs["lastcompletiondttm"] - dt.timedelta(days=procs["extractoverlap"])
    increment = jobs.stored_fact_rows(
        Tables(spark, sf001).insight_records.where(F.col("landed_at") >= F.lit(since.isoformat()).cast("timestamp_ntz")))
    keys = {tuple(r) for r in increment.select(*FACT_KEY).collect()}
    assert keys == {tuple(r) for r in fact.where("cidw_etlload_id = 2").select(*FACT_KEY).collect()}


def test_incremental_loads_move_on(spark, sf001, tmp_path, monkeypatch):
    recs, landed = Tables(spark, sf001).insight_records, tmp_path / "in"
    Tables(spark, sf001).etl_processes.write.parquet(f"{landed}/etl_processes.parquet")
    Tables(spark, sf001).etl_params.write.parquet(f"{landed}/etl_params.parquet")
    read, build = [], jobs.stored_fact_rows
    monkeypatch.setattr(jobs, "stored_fact_rows", lambda df, *args: read.append(df.agg(F.min("landed_at")).first()[0]) or build(df, *args))
    marks = ["2000-01-01", "2024-06-05", "2024-06-20", "2100-01-01"]
    for k, (since, until) in enumerate(zip(marks, marks[1:])):
        new = recs.where(F.col("landed_at").between(since, until) & (F.col("landed_at") < until))
        new.coalesce(1).write.mode("append").parquet(f"{landed}/insight_records.parquet")
        if k == 1:  # a run that stops before it saves its mark is repeated
            with monkeypatch.context() as stop:
                stop.setattr(jobs, "_store_registry", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
                with pytest.raises(RuntimeError):
                    jobs.incremental_insights_load(spark, str(landed), out=f"{tmp_path}/out", load_id=k + 2)
        fact = jobs.incremental_insights_load(spark, str(landed), out=f"{tmp_path}/out", load_id=k + 2)
    overlap = Tables(spark, sf001).etl_processes.where(F.col("processname") == jobs.INSIGHTS_PROCESS).first()["extractoverlap"]
    assert len(read) == 5  # the starting fact once, then one increment a run
    for seen, mark in zip(read[2:], ["2024-06-05", "2024-06-05", "2024-06-20"]):
        last = recs.where(F.col("landed_at") < mark).agg(F.max("landed_at")).first()[0]
        assert seen >= last - dt.timedelta(days=overlap)
    whole = jobs.load_insights_fact(spark, sf001, out=f"{tmp_path}/whole")
    kept = [c for c in whole.columns if c not in ("cidw_etlload_id", "cidw_rowhash")]
    assert normalized(fact.select(kept).collect()) == normalized(whole.select(kept).collect())


def test_load_without_records_gives_an_empty_fact(spark, sf001, tmp_path):
    Tables(spark, sf001).insight_records.limit(0).write.parquet(f"{tmp_path}/in/insight_records.parquet")
    fact = jobs.load_insights_fact(spark, f"{tmp_path}/in", out=f"{tmp_path}/out")
    assert fact.count() == 0 and "spend" in fact.columns


def _rows(spark, rows):
    return spark.createDataFrame(rows, "id int, version int, day date")


def test_upsert_publishes_a_merge_that_a_stopped_run_left_behind(spark, tmp_path, monkeypatch):
    monday, tuesday = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    target, staging = str(tmp_path / "t"), str(tmp_path / "s")

    def upsert(rows):
        sinks.upsert_partitions(spark, target, _rows(spark, rows), ["id"], ["version"], "day", staging)

    upsert([(1, 1, monday), (2, 1, tuesday)])
    with monkeypatch.context() as stop:
        stop.setattr(sinks, "_publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            upsert([(1, 2, monday)])
    assert len(sinks.unpublished_merges(spark, staging)) == 1
    upsert([(3, 1, tuesday)])
    found = {tuple(r) for r in spark.read.parquet(target).select("id", "version", "day").collect()}
    assert found == {(1, 2, monday), (2, 1, tuesday), (3, 1, tuesday)}
    assert sinks.unpublished_merges(spark, staging) == []


def test_upsert_reads_only_touched_partitions(spark, tmp_path):
    days = [dt.date(2024, 1, d) for d in range(1, 9)]
    target = str(tmp_path / "t")
    sinks.write_table(_rows(spark, [(d.day, 1, d) for d in days]), target, partition_by=["day"])
    before = set(spark.read.parquet(target).inputFiles())
    sinks.upsert_partitions(spark, target, _rows(spark, [(3, 2, days[2])]), ["id"], ["version"], "day", str(tmp_path / "s"))
    after = set(spark.read.parquet(target).inputFiles())
    assert len(before - after) == 1 and len(after) == 8


def test_hourly_delivery_does_not_depend_on_the_order_of_files(spark, sf001, tmp_path):
    events = Tables(spark, sf001).ad_events
    source = tmp_path / "in" / "ad_events.parquet"
    starts = ["2024-04-01", "2024-01-01", "2023-10-01", "2023-01-01"]
    for start, end in zip(starts, ["2099-01-01", *starts]):  # newest first
        part = events.where(F.col("received_at").between(start, end) & (F.col("received_at") < end))
        part.coalesce(1).write.mode("append").parquet(str(source))
    out = str(tmp_path / "out")
    split = delivery.stream_ad_hourly_delivery(spark, str(tmp_path / "in"), out=out, max_files_per_trigger=1)
    whole = delivery.merge_partials(delivery.hourly_partials(events.dropDuplicates(["event_id"])))
    assert normalized(split.collect()) == normalized(whole.collect())


def test_a_copy_in_a_later_batch_counts_once(spark, tmp_path):
    at = dt.datetime(2024, 1, 1, 10)
    event = [(7, at, at, "a", "impression", 5)]
    rows = spark.createDataFrame(
        event, "event_id long, event_ts timestamp_ntz, received_at timestamp_ntz, ad_id string, event_type string, "
               "cost_micros long")
    for _ in range(2):
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/ad_events.parquet")
        found = delivery.stream_ad_hourly_delivery(spark, str(tmp_path), out=f"{tmp_path}/out")
    assert [r["impressions"] for r in found.collect()] == [1]


def test_a_large_date_is_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "64KB")
    try:
        rows = spark.range(100_000).select("id", F.when(F.col("id") < 90_000, 0).otherwise(F.col("id") % 9 + 1).alias("day"))
        sinks.write_table(rows, str(tmp_path / "t"), partition_by=["day"])
    finally:
        spark.conf.unset(size)
    files = [f.split("day=")[1].split("/")[0] for f in spark.read.parquet(str(tmp_path / "t")).inputFiles()]
    assert files.count("0") > 1


def test_a_failed_swap_leaves_the_table(spark, tmp_path, monkeypatch):
    name = "default.swap_" + tmp_path.name.replace("-", "_").lower()
    layout.store_table(spark, spark.range(5), name, str(tmp_path / "a"))
    run = type(spark).sql

    def fail_on_swap(session, text, *args, **kwargs):
        if "RENAME" in text and "_new_" in text:
            raise RuntimeError("the catalog is away")
        return run(session, text, *args, **kwargs)

    with monkeypatch.context() as broken:
        broken.setattr(type(spark), "sql", fail_on_swap)
        with pytest.raises(RuntimeError):
            layout.rewrite_table(spark, name, str(tmp_path / "b"))
    assert spark.table(name).count() == 5


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_a_load_stores_errors_and_tracker_beside_the_fact(spark, request, which, tmp_path):
    data_dir, out = request.getfixturevalue(which), str(tmp_path / "load")
    fact = jobs.load_insights_fact(spark, data_dir, out)
    recs = Tables(spark, data_dir).insight_records
    assert normalized(fact.select(FACT_COLUMNS).collect()) == normalized(build_fact(recs).select(FACT_COLUMNS).collect())
    errors, tracker = extract.split_load_errors(spark, data_dir), extract.track_load(spark, data_dir)
    assert normalized(spark.read.parquet(f"{out}/load_errors").select(errors.columns).collect()) == normalized(errors.collect())
    assert normalized(spark.read.parquet(f"{out}/load_tracker").select(tracker.columns).collect()) == normalized(tracker.collect())
    assert sorted(p.name for p in (tmp_path / "load").iterdir()) == ["fact", "load_errors", "load_tracker"]


def test_streamed_records_are_not_held_in_memory(spark, smallest, tmp_path, monkeypatch):
    def refuse(*_):
        raise AssertionError("a batch of records was cached")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    assert upserts.stream_upsert_insights(spark, smallest, out=str(tmp_path)).count() > 0
