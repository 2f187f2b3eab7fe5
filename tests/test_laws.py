"""Laws between jobs: every way of loading the fact agrees, streams equal batch, merges repeat."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from admetrics.operators import layout, metadata
from admetrics.operators.layout import LayoutCheckError, rewrite_table, store_table
from admetrics.plans import extract, jobs, security
from admetrics.plans import metadata as meta_plans
from admetrics.schemas import FACT_COLUMNS
from admetrics.sources.tables import Tables
from admetrics.streaming import delivery, pages, upserts, volumes
from tests.compare import normalized

IGNORED = {"cidw_etlload_id", "cidw_load_dttm", "cidw_rowhash"}


def _rows(df, drop=()):
    return normalized(df.select(*[c for c in FACT_COLUMNS if c not in drop]).collect())


@pytest.fixture(scope="module")
def full_fact(spark, sf001, tmp_path_factory):
    return jobs.load_insights_fact(spark, sf001, out=str(tmp_path_factory.mktemp("fact")))


def test_fact_has_one_row_per_key_and_rerun_is_identical(spark, sf001, full_fact, tmp_path):
    keys = ["account_id", "ad_id", "report_start_dt", "report_end_dt", "target_age_range", "target_gender"]
    assert full_fact.count() == full_fact.select(F.struct(*keys)).distinct().count()
    again = jobs.load_insights_fact(spark, sf001, out=str(tmp_path))
    assert _rows(again) == _rows(full_fact)


def test_incremental_load_equals_full_load(spark, sf001, full_fact, tmp_path):
    inc = jobs.incremental_insights_load(spark, sf001, out=str(tmp_path))
    assert _rows(inc, {"cidw_etlload_id", "cidw_rowhash"}) == _rows(full_fact, {"cidw_etlload_id", "cidw_rowhash"})
    registry = jobs.current_registry(spark, str(tmp_path), Tables(spark, sf001))[0]
    newest = Tables(spark, sf001).insight_records.agg(F.max("landed_at")).first()[0]
    mark = registry.filter(F.col("processname") == jobs.INSIGHTS_PROCESS).select("lastcompletiondttm").first()[0]
    assert mark == newest


def test_backfill_resumes_and_equals_full_load(spark, sf001, full_fact, tmp_path):
    partial = jobs.backfill_insights_daily(spark, sf001, out=str(tmp_path), stop_after=5)
    assert partial.count() < full_fact.count()
    done = jobs.backfill_insights_daily(spark, sf001, out=str(tmp_path))
    assert _rows(done, IGNORED) == _rows(full_fact, IGNORED)


def test_stream_upsert_equals_full_load_across_restarts(spark, sf001, full_fact, tmp_path):
    # split the landed records into three files so the stream sees several micro-batches and a restart
    recs = Tables(spark, sf001).insight_records
    src = tmp_path / "src"
    bounds = ["2023-11-01", "2024-03-01"]
    parts = [recs.filter(F.col("landed_at") < bounds[0]),
             recs.filter((F.col("landed_at") >= bounds[0]) & (F.col("landed_at") < bounds[1])),
             recs.filter(F.col("landed_at") >= bounds[1])]
    table = src / "insight_records.parquet"
    parts[0].coalesce(1).write.mode("append").parquet(str(table))
    out = str(tmp_path / "out")
    upserts.stream_upsert_insights(spark, str(src), out=out)
    parts[1].coalesce(1).write.mode("append").parquet(str(table))
    parts[2].coalesce(1).write.mode("append").parquet(str(table))
    streamed = upserts.stream_upsert_insights(spark, str(src), out=out, max_files_per_trigger=1)
    assert _rows(streamed) == _rows(full_fact)


def test_stream_pages_equal_batch_parse(spark, sf001, tmp_path):
    out = str(tmp_path)
    streamed = pages.stream_ingest_pages(spark, sf001, out=out)
    again = pages.stream_ingest_pages(spark, sf001, out=out)
    batch = extract.read_report_pages(spark, sf001)
    assert streamed.count() == batch.count() == again.count()
    assert streamed.select("page_file", "record_index").distinct().count() == streamed.count()
    set_aside = extract.parsed_pages(spark, sf001).filter(F.col("_reason").isNotNull()).count()
    assert pages.quarantine(spark, out).count() == set_aside


def test_stream_daily_volumes_restart_counts_once(spark, sf001, tmp_path):
    execs = Tables(spark, sf001).etl_executions
    src = tmp_path / "src"
    table = src / "etl_executions.parquet"
    execs.filter(F.col("cidw_etlload_id") % 2 == 0).coalesce(1).write.mode("append").parquet(str(table))
    out = str(tmp_path / "out")
    volumes.stream_daily_volumes(spark, str(src), out=out)
    execs.filter(F.col("cidw_etlload_id") % 2 == 1).coalesce(1).write.mode("append").parquet(str(table))
    streamed = volumes.stream_daily_volumes(spark, str(src), out=out)
    batch = volumes.daily_totals(execs)
    assert normalized(streamed.collect()) == normalized(batch.select(*streamed.columns).collect())


def test_stream_hourly_delivery_equals_batch(spark, sf001, tmp_path):
    events = Tables(spark, sf001).ad_events
    streamed = delivery.stream_ad_hourly_delivery(spark, sf001, out=str(tmp_path))
    batch = delivery.merge_partials(delivery.hourly_partials(events.dropDuplicates(["event_id"])))
    assert normalized(streamed.collect()) == normalized(batch.collect())


def test_promotion_is_repeatable_and_rejects_repeated_names(spark, sf001, tmp_path):
    once = meta_plans.upsert_processes(spark, sf001)
    t = Tables(spark, sf001)
    twice = metadata.upsert(once, t.process_updates)
    assert normalized(once.collect()) == normalized(twice.collect())
    params = []
    for _ in range(2):
        promoted = jobs.promote_process_metadata(spark, sf001, out=str(tmp_path))
        params.append(normalized(jobs.current_registry(spark, str(tmp_path), t)[1].collect()))
    assert normalized(promoted.collect()) == normalized(once.collect())
    assert params[0] == params[1] == normalized(meta_plans.replace_process_params(spark, sf001).collect())
    refreshed = jobs.refresh_process_watermarks(spark, sf001, out=str(tmp_path))  # of the promoted registry
    assert refreshed.count() == promoted.count() > t.etl_processes.count()
    doubled = t.process_updates.unionByName(t.process_updates.limit(1))
    with pytest.raises(metadata.DuplicateSourceKeyError):
        metadata.upsert(t.etl_processes, doubled)




def test_layout_rewrite_swaps_only_when_counts_agree(spark, sf001, tmp_path, monkeypatch):
    name = "default.layout_law_" + tmp_path.name.replace("-", "_").lower()
    store_table(spark, Tables(spark, sf001).etl_executions, name, str(tmp_path / "orig"))
    before = normalized(spark.table(name).collect())
    with monkeypatch.context() as lossy:
        lossy.setattr(layout, "write_table", lambda df, path, **_: df.limit(1).write.parquet(path))
        with pytest.raises(LayoutCheckError):
            rewrite_table(spark, name, str(tmp_path / "bad"))
    assert normalized(spark.table(name).collect()) == before
    rewrite_table(spark, name, str(tmp_path / "v1"), derive={"start_date": F.to_date("startdttm")},
                  partition_by=["start_date"], sort_by=["cidw_etlload_id"])
    first = normalized(spark.table(name).select(sorted(spark.table(name).columns)).collect())
    rewrite_table(spark, name, str(tmp_path / "v2"), derive={"start_date": F.to_date("startdttm")},
                  partition_by=["start_date"], sort_by=["cidw_etlload_id"])
    assert normalized(spark.table(name).select(sorted(spark.table(name).columns)).collect()) == first
    assert len(first) == len(before)


def test_token_encryption_round_trip(spark, sf001, tmp_path):
    key = bytes(range(32))  # a made-up key for the test
    stored = security.encrypt_account_tokens(spark, sf001, key=key, out=str(tmp_path / "enc"))
    tokens = {r["account_id"]: r["access_token"] for r in Tables(spark, sf001).ad_accounts.collect()}
    for row in stored.collect():
        token = tokens[row["account_id"]]
        assert (row["token_cipher"] is None) == (token is None)
        if token:
            assert token.encode() not in bytes(row["token_cipher"])
    decrypted = security.decrypt_account_tokens(spark, sf001, key=key, out=str(tmp_path / "dec")).collect()
    for row in decrypted:
        assert row["access_token"] == tokens[row["account_id"]]
        assert row["wrong_key_null"] is (None if tokens[row["account_id"]] is None else True)
