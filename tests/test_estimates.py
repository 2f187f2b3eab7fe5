"""Approximate answers stay within their stated error against an exact count (DuckDB)."""

from __future__ import annotations

from admetrics.plans import marketing, runs
from tests.compare import duck


def test_reach_estimate_within_bounds(spark, sf001):
    got = {(r[0], r[1]): (r[2], r[3]) for r in marketing.approx_reach_by_campaign(spark, sf001).collect()}
    exact = duck(sf001).sql(
        "SELECT campaign_id, CAST(date_trunc('month', event_ts) AS DATE), count(DISTINCT event_id), "
        "count(DISTINCT viewer_id) FROM ad_events WHERE lower(trim(event_type)) = 'impression' GROUP BY ALL"
    ).fetchall()
    want = {(r[0], r[1]): (r[2], r[3]) for r in exact}
    assert got.keys() == want.keys()
    errors = sorted(abs(got[k][1] - want[k][1]) / want[k][1] for k in want)
    assert all(got[k][0] == want[k][0] for k in want)
    assert errors[-1] <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_duration_percentiles_within_rank_error(spark, sf001):
    got = {r["activity_name"]: r for r in runs.activity_duration_percentiles(spark, sf001).collect()}
    rows = duck(sf001).sql(
        "SELECT p.processname, list(date_diff('second', date_trunc('second', e.startdttm), "
        "date_trunc('second', e.enddttm)) ORDER BY 1) FROM etl_executions e JOIN etl_processes p "
        "USING (cidw_etlprocess_id) WHERE e.status = 'S' AND e.enddttm IS NOT NULL GROUP BY 1").fetchall()
    for name, durations in rows:
        durations = sorted(durations)
        n = len(durations)
        r = got[name]
        assert r["executions"] == n
        for q, col in ((0.5, "p50_seconds"), (0.95, "p95_seconds")):
            ranks = [i + 1 for i, v in enumerate(durations) if v == r[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
