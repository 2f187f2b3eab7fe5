"""Reports at every level from one summary, and constraints kept as rows, on small tables made up here."""

from __future__ import annotations

import datetime as dt

import pytest
from admetrics.operators.constraints import CONSTRAINT_SCHEMA, audit_tables
from admetrics.plans import marketing
from tests.compare import duck, normalized

PERIODS = {"day": "CAST(event_ts AS DATE)", "week": "CAST(date_trunc('week', event_ts) AS DATE)", "month": "CAST(date_trunc('month', event_ts) AS DATE)"}
EXACT = """
SELECT {level}_id AS object_id, {period} AS period_start, {age} AS age, {gender} AS gender, count(*) FILTER (kind = 'impression') AS impressions,
       count(*) FILTER (kind = 'link_click') AS link_clicks, round(coalesce(sum(cost_micros) FILTER (kind = 'impression'), 0) / 1000000::DECIMAL(38, 6), 2),
       count(DISTINCT viewer_id) FILTER (kind = 'impression') AS reach
FROM (SELECT DISTINCT ON (event_id) *, lower(trim(event_type)) AS kind FROM ad_events) GROUP BY ALL
"""


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_every_level_comes_from_the_stored_summary(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    found = marketing.insights_by_level(spark, data_dir, out=str(tmp_path))
    assert all(str(tmp_path) in file for file in found.inputFiles())
    rows, con = found.toPandas(), duck(data_dir)
    assert len(rows.groupby(["level", "time_increment", "breakdowns"])) == 48
    for level, increment, breakdowns in [("ad", "day", "age,gender"), ("adset", "week", "gender"), ("campaign", "month", "age"), ("account", "month", "none")]:
        split = {name: name if name in breakdowns else "NULL" for name in ("age", "gender")}
        exact = con.sql(EXACT.format(level=level, period=PERIODS[increment], **split)).fetchall()
        own = found.where((found.level == level) & (found.time_increment == increment) & (found.breakdowns == breakdowns)).select(
            "object_id", "period_start", "age", "gender", "impressions", "link_clicks", "spend", "reach").collect()
        assert [r[:6] for r in normalized(own)] == [r[:6] for r in normalized(exact)]
        assert sorted(float(r[6]) for r in own) == sorted(float(r[6]) for r in exact)
        assert all(abs(a[7] - b[7]) <= 0.05 * b[7] for a, b in zip(normalized(own), normalized(exact)))


def test_constraints_are_rows(spark):
    day = dt.date(2024, 1, 1)
    tables = {"load": spark.createDataFrame([(1, "a/1", day), (1, "a/1\n", None), (2, "b", day), (None, None, dt.date(2020, 1, 1))], "id int, `file name` string, day date"),
              "run": spark.createDataFrame([(1,), (1,), (None,)], "id int")}
    rules = [("load", "id", "unique", None, 2), ("load", "id", "reference", "run.id", 1), ("load", "id", "not_null", None, 1), ("load", "file name", "pattern", "a/.|c", 2),
             ("load", "day", "range", "from 2021-01-01 to 2024-01-01", 1), ("load", "id", "range", "to 1", 1), ("run", "id", "range", "from 1", 0)]
    given = spark.createDataFrame([r[:4] for r in rules], CONSTRAINT_SCHEMA)
    found = audit_tables(tables.__getitem__, given).collect()
    assert sorted(map(tuple, found)) == sorted((t, c, k, n, "F" if n else "P") for t, c, k, _, n in rules)
    assert audit_tables(tables.__getitem__, given.limit(0)).count() == 0
    for odd in (("load", "id", "even", None), ("load", "id", "range", "1")):
        with pytest.raises(ValueError):
            audit_tables(tables.__getitem__, spark.createDataFrame([odd], CONSTRAINT_SCHEMA))
