"""Table layouts: what filters read and joins move; and values of undeclared shapes. All rows are made up here."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from admetrics.operators.layout import file_ranges, interleave, rewrite_table, store_keyed_table, store_table
from admetrics.operators.reshape import flatten_values
from admetrics.plans import jobs
from admetrics.sources import sinks
from admetrics.sources.sinks import write_table
from tests.compare import normalized


def row_groups_read(path: str, column: str, values: list[str]) -> int:
    """How many row groups a reader can't skip when it looks for each of `values`."""
    read = 0
    for file in glob.glob(f"{path}/*.parquet"):
        data = pq.ParquetFile(file)
        at = data.schema_arrow.names.index(column)
        for group in range(data.metadata.num_row_groups):
            found = data.metadata.row_group(group).column(at).statistics
            read += sum(found.min <= value <= found.max for value in values)
    return read


@pytest.fixture(scope="module")
def visits(spark):
    """40,000 rows in which a third belongs to one campaign, with some nulls."""
    number = F.xxhash64("id")
    campaign = F.when(F.pmod(number, F.lit(3)) == 0, "c050").otherwise(F.format_string("c%03d", F.pmod(F.hash("id"), F.lit(100))))
    return spark.range(40_000).select(
        "id", F.when(F.col("id") % 1000 != 0, campaign).alias("campaign"), F.format_string("v%05d", F.pmod(number, F.lit(5000))).alias("viewer"))


def test_interleaved_rows_serve_filters_on_both_columns(spark, visits, tmp_path):
    sorted_path, interleaved = str(tmp_path / "sorted"), str(tmp_path / "interleaved")
    by_campaign = visits.repartitionByRange(16, "campaign", "viewer").sortWithinPartitions("campaign", "viewer")
    write_table(by_campaign, sorted_path)
    write_table(interleave(visits, ["campaign", "viewer"], files=16), interleaved)
    stored = spark.read.parquet(interleaved)
    assert normalized(stored.collect()) == normalized(visits.collect())
    campaigns, viewers = [f"c{i:03d}" for i in range(0, 100, 7)], [f"v{i:05d}" for i in range(0, 5000, 311)]
    assert row_groups_read(interleaved, "viewer", viewers) < 0.6 * row_groups_read(sorted_path, "viewer", viewers)
    assert row_groups_read(interleaved, "campaign", campaigns) < 0.6 * 16 * len(campaigns)
    ranges = file_ranges(stored, ["campaign", "viewer"]).where("column_name = 'campaign'").agg(F.sum("row_count"), F.sum("nulls")).first()
    assert tuple(ranges) == (40_000, 40)


def test_tables_that_give_no_limits_can_be_interleaved(spark, visits, tmp_path):
    for i, rows in enumerate([visits.limit(0), visits.limit(1), visits.withColumn("campaign", F.lit(None).cast("string")).limit(50)]):
        write_table(interleave(rows, ["campaign", "viewer"]), str(tmp_path / str(i)))
        assert spark.read.schema(rows.schema).parquet(str(tmp_path / str(i))).count() == rows.count()


def test_a_table_is_rewritten_interleaved(spark, visits, tmp_path):
    name = "default.visits_" + tmp_path.name.replace("-", "_").lower()
    store_table(spark, visits, name, str(tmp_path / "first"))
    rewrite_table(spark, name, str(tmp_path / "second"), interleave_by=["campaign", "viewer"])
    assert "second" in spark.table(name).select("_metadata.file_path").first()[0]
    assert normalized(spark.table(name).collect()) == normalized(visits.collect())
    with pytest.raises(ValueError):
        rewrite_table(spark, name, str(tmp_path / "third"), sort_by=["viewer"], interleave_by=["campaign"])


def test_tables_with_the_same_key_join_where_they_lie(spark, visits, tmp_path):
    stem = "default.keyed_" + tmp_path.name.replace("-", "_").lower()
    for side in ("a", "b"):
        store_keyed_table(spark, visits, f"{stem}_{side}", str(tmp_path / side), ["campaign", "viewer"], 8)
    a, b = [spark.table(f"{stem}_{side}").groupBy("campaign", "viewer").count() for side in ("a", "b")]
    joined = a.join(b.withColumnRenamed("count", "other"), ["campaign", "viewer"], "full_outer")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    both = joined.where("campaign is not null")
    assert both.where("count = other").count() == both.count() == visits.where("campaign is not null").select("campaign", "viewer").distinct().count()


def test_stored_days_are_compared_without_a_shuffle(spark, smallest, tmp_path):
    plan = jobs.reconcile_stored_days(spark, smallest, str(tmp_path / "days"), buckets=4)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "SortMergeJoin" in plan


def test_values_of_any_shape_are_found(spark):
    texts = [
        r'{"a": [1, {"b": "x\"]"}, [[true]]], "c": {}, "d": null, "e.f": {"g h": -2.5, "": "["}}',
        '[]', '"text"', '[[], {"k": []}]', None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, json string").withColumn("json", F.parse_json("json"))
    found = {(r.id, r.path): (r.json_type, r.value) for r in flatten_values(rows, "json", ["id"]).collect()}
    assert found == {
        (0, "$.a[0]"): ("number", "1"), (0, "$.a[1].b"): ("string", 'x"]'), (0, "$.a[2][0][0]"): ("boolean", "true"),
        (0, "$.c"): ("object", "{}"), (0, "$.d"): ("null", None), (0, '$."e.f"."g h"'): ("number", "-2.5"), (0, '$."e.f".""'): ("string", "["),
        (1, "$"): ("array", "[]"), (2, "$"): ("string", "text"), (3, "$[0]"): ("array", "[]"), (3, "$[1].k"): ("array", "[]")}
    assert flatten_values(rows.limit(0), "json", ["id"]).count() == 0


def test_large_csv_is_read_in_stretches(spark, tmp_path):
    odd = ["a", None, 'say "hi"', "x\ny", "\n\n", '"\n"', "a,b\r\nc", ' "', "é\n" * 30, "line\n" * 200]  # made-up values
    rows = [(str(i), odd[i % len(odd)], odd[i * 7 % 9]) for i in range(300)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    sinks.write_csv_parts(df.repartition(3), str(tmp_path / "parts"), header=False)
    sinks.concat_csv(spark, str(tmp_path / "parts"), str(tmp_path / "all.csv"), df.columns)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (150, 1000, 1 << 27):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        try:
            found = sinks.read_large_csv(spark, str(tmp_path / "all.csv"), df.columns)
            assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)
            assert size > 1000 or found.rdd.getNumPartitions() > 8
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
            spark.conf.unset("spark.sql.files.openCostInBytes")
