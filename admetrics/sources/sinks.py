"""Sinks: Parquet tables with a layout, partition-level upserts, CSV extracts and manifests.

Plain Parquet has no MERGE or DELETE, so an upsert computes the new state of
the touched partitions, materialises it in a staging folder, then replaces
exactly those partitions (dynamic partition overwrite). A merge that was
staged in full but not published when its run stopped is published by the
next upsert, before it reads the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admetrics.operators.fact import latest_per_key


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this run created itself."""
    fs, hpath = _jvm_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None, mode: str = "overwrite", codec: str = "zstd") -> None:
    """Write a compressed Parquet table, optionally partitioned and sorted within files.

    Rows are rebalanced by the partition columns: adaptive execution lets several tasks write a
    large partition value and one task write many small ones.
    """
    out = df
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    if sort_by or partition_by:
        out = out.sortWithinPartitions(*(partition_by or []), *(sort_by or []))
    writer = out.write.mode(mode).option("compression", codec)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def upsert_partitions(spark: SparkSession, target: str, updates: DataFrame, key: list[str], order: list[str],
                      partition_col: str, staging_root: str) -> None:
    """Merge `updates` into the partitioned table at `target`: per key the greatest `order` wins.

    Only partitions that `updates` touches are read (a semi-join on the
    partition column, which dynamic partition pruning turns into a file
    filter) and rewritten; every other partition is left as it is. The
    partition column must not be NULL.
    """
    schema = updates.schema
    finish_merges(spark, target, schema, partition_col, staging_root)
    if path_exists(spark, target):
        existing = spark.read.schema(schema).parquet(target)
        touched = updates.select(partition_col).distinct()
        current = existing.join(touched, partition_col, "left_semi").select(updates.columns)
        merged = latest_per_key(current.unionByName(updates), key, order)
    else:
        merged = latest_per_key(updates, key, order)
    replace_partitions(spark, target, merged, partition_col, staging_root)


def finish_merges(spark: SparkSession, target: str, schema: T.StructType, partition_col: str, staging_root: str) -> None:
    """Publish what a stopped run staged in full."""
    for name in unpublished_merges(spark, staging_root):
        _publish(spark, f"{staging_root}/{name}", target, schema, partition_col)


def replace_partitions(spark: SparkSession, target: str, rows: DataFrame, partition_col: str, staging_root: str) -> None:
    """Replace the partitions of `target` that `rows` holds; `rows` may be computed from `target` itself."""
    staging = f"{staging_root}/{uuid.uuid4().hex}"
    write_table(rows, staging, partition_by=[partition_col])
    _publish(spark, staging, target, rows.schema, partition_col)
    remove_own_folder(spark, staging)


def _publish(spark: SparkSession, staging: str, target: str, schema: T.StructType, partition_col: str) -> None:
    """Replace the partitions of `target` that the merge in `staging` holds, then mark it as published."""
    staged = spark.read.schema(schema).parquet(staging).hint("rebalance", partition_col)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(partition_col).parquet(target))
    fs, marker = _jvm_path(spark, f"{staging}.published")
    fs.create(marker, True).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in `folder`, sorted; none if it does not exist."""
    fs, hpath = _jvm_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def unpublished_merges(spark: SparkSession, staging_root: str) -> list[str]:
    """Merges staged in full whose partitions may not all have reached their table."""
    names = set(list_names(spark, staging_root))
    return [n for n in sorted(names) if not n.endswith(".published") and f"{n}.published" not in names
            and path_exists(spark, f"{staging_root}/{n}/_SUCCESS")]


# CSV options that keep values exactly: no trimming, quotes doubled, empty fields for NULL.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv_parts(df: DataFrame, folder: str, header: bool = True) -> None:
    """Write headed CSV part files (one per partition) into `folder`."""
    opts = dict(CSV_OPTIONS, header="true" if header else "false")
    df.write.mode("overwrite").options(**opts).csv(folder)


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read extract CSV back with every field as text (empty fields read as NULL)."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def read_large_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read one headed CSV file like `read_csv`, but by many tasks, although quoted fields may hold line breaks.

    Every task reads the lines of one stretch of the file. Whether a stretch begins inside a quoted field follows
    from the lines with an odd number of quotes before it.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_block_start").alias("stretch"))
    odd = F.length(F.regexp_replace("value", '[^"]', "")) % 2
    begun, record = {}, None  # by stretch: where the record began that its first line goes on with
    for stretch, n in sorted(lines.groupBy("stretch").agg(F.sum(odd)).collect()):  # one row per task
        begun[stretch] = record
        if n:
            record = stretch if (record is not None) != (n % 2 == 1) else None
    joined = lines.mapInArrow(lambda batches: _join_lines(batches, begun), "record string, stretch long, began long")
    records = joined.where("began is null").select("record")
    if any(record is not None for record in begun.values()):
        pieces = joined.where("began is not null").groupBy("began").agg(F.array_sort(F.collect_list(F.struct("stretch", "record"))).alias("pieces"))
        records = records.unionByName(pieces.select(F.array_join("pieces.record", "\n").alias("record")))
    schema = ", ".join(f"`{c}` string" for c in columns)
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "multiLine")}
    return records.select(F.from_csv("record", schema, options).alias("row")).select("row.*")


def _join_lines(batches: Iterator[pa.RecordBatch], begun: dict[int, int | None]) -> Iterator[pa.RecordBatch]:
    """The records that a file's lines make up, without the header; those cut by the end of a stretch name where they `began`."""
    rest, stretch, began, inside = [], None, None, False

    def found(records: pa.Array, began: int | None) -> pa.RecordBatch:
        origin = pa.array([began, *[None] * (len(records) - 1)][:len(records)], pa.int64())
        return pa.record_batch([records, pa.array(np.full(len(records), stretch), pa.int64()), origin], names=["record", "stretch", "began"])

    for batch in batches:
        own = np.asarray(batch["stretch"])
        edges = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)]
        for a, b in zip(edges[:-1], edges[1:]):
            if a == b:
                continue
            lines, header = batch["value"].slice(a, b - a), False
            if own[a] != stretch:
                if rest:
                    yield found(pa.array(["\n".join(rest)]), stretch if began is None else began)
                rest, stretch = [], int(own[a])
                began, header = begun[stretch], stretch == 0
                inside = began is not None
            after = (inside + np.cumsum(np.asarray(pc.count_substring(lines, '"')) % 2)) % 2
            ends, inside = np.flatnonzero(after == 0) + 1, bool(after[-1])
            if len(ends):
                whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), lines.slice(0, ends[-1])), "\n")
                if rest:
                    whole = pa.concat_arrays([pa.array(["\n".join([*rest, whole[0].as_py()])]), whole.slice(1)])
                yield found(whole.slice(int(header)), began)
                rest, began, lines = [], None, lines.slice(ends[-1])
            rest += lines.to_pylist()
    if rest:
        yield found(pa.array(["\n".join(rest)]), stretch if began is None else began)


def csv_header(columns: list[str]) -> str:
    def quote(c: str) -> str:
        return '"' + c.replace('"', '""') + '"' if any(ch in c for ch in ',"\n\r') else c
    return ",".join(quote(c) for c in columns) + "\n"


def concat_csv(spark: SparkSession, parts_folder: str, target_file: str, columns: list[str]) -> None:
    """Assemble headerless CSV parts into one headed file.

    The parts are written in parallel; this step only appends their bytes in
    part order inside the JVM (Hadoop streams), never through Python.
    """
    jvm = spark.sparkContext._jvm
    fs, folder = _jvm_path(spark, parts_folder)
    statuses = fs.listStatus(folder)
    parts = sorted(str(s.getPath().toString()) for s in statuses
                   if s.getPath().getName().startswith("part-"))
    _, target = _jvm_path(spark, target_file)
    out = fs.create(target, True)
    try:
        out.write(bytearray(csv_header(columns).encode("utf-8")))
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for part in parts:
            stream = fs.open(jvm.org.apache.hadoop.fs.Path(part))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
            finally:
                stream.close()
    finally:
        out.close()


def file_manifest(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """One row per CSV file under `folder`, files without data lines included: base name, data lines, stored bytes."""
    files = list_files(spark, folder, "*.csv").select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("length").alias("size_bytes"))
    lines = read_csv(spark, folder, columns).groupBy(F.col("_metadata.file_name").alias("file_name")).count()
    return files.join(lines, "file_name", "left").select(
        "file_name", F.coalesce("count", F.lit(0).cast("bigint")).alias("row_count"), "size_bytes")


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """(path, length) of every data file under `path`; no file is opened."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true") \
        .load(path).select("path", "length")
