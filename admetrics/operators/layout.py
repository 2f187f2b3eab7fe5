"""Catalog tables, layouts for fast filters and joins, and rewrites with a count check before the swap."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admetrics.sources.sinks import write_table

RANGES = 64  # value ranges per column that the curve tells apart; a power of two
SAMPLED_ROWS = 20_000  # expected number of rows that the limits of those ranges are taken from


class LayoutCheckError(RuntimeError):
    """The rewritten copy does not hold the same number of rows; the original stays current."""


def store_table(spark: SparkSession, df: DataFrame, name: str, path: str,
                partition_by: list[str] | None = None) -> None:
    """Write `df` to `path` and register it in the catalog as `name` (an external Parquet table)."""
    write_table(df, path, partition_by=partition_by)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")


def store_keyed_table(spark: SparkSession, df: DataFrame, name: str, path: str, key: list[str], buckets: int) -> None:
    """Store `df` at `path` as table `name`, distributed by `key` into `buckets` buckets.

    Tables with the same key and number of buckets are grouped by that key and joined on it without a shuffle.
    A large bucket is written by several tasks, but read by one: add a column, such as the day, to a key that a
    single value dominates.
    """
    by_bucket = df.withColumn("_bucket", F.pmod(F.hash(*key), F.lit(buckets))).hint("rebalance", "_bucket").drop("_bucket")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    (by_bucket.write.mode("overwrite").format("parquet").option("path", path).option("compression", "zstd")
     .bucketBy(buckets, *key).sortBy(*key).saveAsTable(name))


def _spread(number: int, gap: int) -> int:
    """The bits of `number`, each `gap` places after the one before."""
    return sum((number >> bit & 1) << (bit * gap) for bit in range(number.bit_length()))


def curve_position(df: DataFrame, columns: list[str]) -> Column:
    """A row's position on the Z-order curve through the ranges of `columns`.

    Every column is cut into ranges with about equally many rows, and the bits of a row's range numbers take turns,
    so rows that are close in all columns get close positions. The limits come from a sample of about `SAMPLED_ROWS`
    rows; it affects the layout only. Nulls belong to the first range.
    """
    share = min(1.0, SAMPLED_ROWS / max(df.count(), 1))
    texts = [F.col(f"`{c}`").cast("string").alias(f"_text{i}") for i, c in enumerate(columns)]
    sample = df.select(*[F.col(f"`{c}`").alias(f"_value{i}") for i, c in enumerate(columns)], *texts).sample(share, seed=1).collect()
    position = F.lit(0).cast("bigint")
    for i, name in enumerate(columns):
        values = sorted((row[i], row[len(columns) + i]) for row in sample if row[i] is not None)
        limits = list(dict.fromkeys(values[len(values) * k // RANGES][1] for k in range(1, RANGES) if values))
        column, kind = F.col(f"`{name}`"), df.schema[name].dataType

        def bits(first: int, last: int) -> Column:
            # halves the ranges that are left with each comparison
            if first == last:
                number = first * RANGES // (len(limits) + 1)
                return F.lit(_spread(number, len(columns)) << (len(columns) - 1 - i)).cast("bigint")
            middle = (first + last + 1) // 2
            return F.when(column >= F.lit(limits[middle - 1]).cast(kind), bits(middle, last)).otherwise(bits(first, middle - 1))

        position = position + bits(0, len(limits))
    return position


def interleave(df: DataFrame, columns: list[str], files: int | None = None) -> DataFrame:
    """The rows of `df` in an order in which a filter on any one of `columns` meets few files and row groups.

    A plain sort serves filters on its first column only. `files` fixes the number of partitions; by default
    adaptive execution chooses it.
    """
    order = ["_position", *[f"`{c}`" for c in columns]]
    placed = df.withColumn("_position", curve_position(df, columns))
    placed = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    return placed.sortWithinPartitions(*order).drop("_position")


def file_ranges(table: DataFrame, columns: list[str]) -> DataFrame:
    """Per file of a stored table and column: rows, nulls, and the lowest and highest value as text.

    A filter has to read the files whose range holds its value, so this shows what a layout is worth.
    """
    def found(name: str) -> Column:
        value = F.col(f"`{name}`")
        return F.struct(F.lit(name).alias("column_name"), F.count("*").alias("row_count"), F.count_if(value.isNull()).alias("nulls"),
                        F.min(value).cast("string").alias("lowest"), F.max(value).cast("string").alias("highest"))

    per_file = table.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.array(*map(found, columns)).alias("found"))
    return per_file.select("file_name", F.inline("found"))


def rewrite_table(spark: SparkSession, name: str, new_path: str, derive: dict[str, Column] | None = None,
                  partition_by: list[str] | None = None, sort_by: list[str] | None = None,
                  interleave_by: list[str] | None = None) -> None:
    """Copy table `name` to `new_path` in a new layout and swap the catalog entry when counts agree.

    The copy is partitioned and sorted within files, or interleaved by several columns.

    Derived columns in `derive` are recomputed from the original columns (so a
    second rewrite gives the same rows). The copy is a new location; the old
    files are never touched, and the original keeps a catalog entry until the
    copy has its name, so a failure at any step leaves the table as it was.
    """
    original = spark.table(name)
    derive = derive or {}
    base_cols = [c for c in original.columns if c not in derive]
    copy = original.select(*base_cols, *[expr.alias(col) for col, expr in derive.items()])
    if interleave_by:
        if partition_by or sort_by:
            raise ValueError("a table is either interleaved or partitioned and sorted")
        copy = interleave(copy, interleave_by)
    write_table(copy, new_path, partition_by=partition_by, sort_by=sort_by)
    before = original.count()
    after = spark.read.parquet(new_path).count()
    if before != after:
        raise LayoutCheckError(f"{name}: {before} rows before, {after} in the copy; table left unchanged")
    stamp = uuid.uuid4().hex[:8]
    staged, previous = f"{name}_new_{stamp}", f"{name}_old_{stamp}"
    spark.catalog.createTable(staged, path=new_path, source="parquet")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {staged}")
    spark.sql(f"ALTER TABLE {name} RENAME TO {previous}")
    try:
        spark.sql(f"ALTER TABLE {staged} RENAME TO {name}")
    except Exception:
        spark.sql(f"ALTER TABLE {previous} RENAME TO {name}")
        raise
    spark.sql(f"DROP TABLE {previous}")
