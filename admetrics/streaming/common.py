"""Shared pieces of the streaming jobs: sources over landed tables and idempotent batch outputs.

Outputs of a micro-batch are written to `<folder>/batch_id=<n>` in overwrite
mode. A batch replayed after a failure rewrites the same folder, so the sink
is exactly-once together with the checkpointed source offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admetrics.sources.sinks import path_exists
from admetrics.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """A landed table as a file stream: a folder of Parquet files, or a single Parquet file."""
    path = table_path(data_dir, name)
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(path.rsplit("/", 1)[0])


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Idempotent per-batch output: replaying batch `batch_id` rewrites the same folder."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All batch outputs under `folder` (with their `batch_id`), or an empty frame."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, folder):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(folder)


def first_arrivals(batch: DataFrame, batch_id: int, log: str, key: str, arrived: str) -> DataFrame:
    """One row per `key` that no earlier batch brought, whatever the order in which files are read.

    Repeated rows are copies, so they share their `arrived` time: keys are logged by arrival day, and a
    batch is checked only against the days it holds. The log lies beside the output, not in the state
    store, and a replayed batch rewrites its own part of it.
    """
    spark = batch.sparkSession
    arrivals = batch.withColumn("_day", F.to_date(arrived)).dropDuplicates([key])
    schema = T.StructType([batch.schema[key], T.StructField("_day", T.DateType())])
    seen = read_batches(spark, log, schema).where(F.col("batch_id") < batch_id)
    first, last = arrivals.agg(F.min("_day"), F.max("_day")).first()
    seen = seen.where(F.col("_day").between(F.lit(first), F.lit(last))).select(key)
    fresh = arrivals.join(seen, key, "left_anti")
    write_batch(fresh.select(key, "_day"), log, batch_id)
    return fresh.drop("_day")


def run_available(query_builder, checkpoint: str):
    """Run a stream over everything available now, then stop (a restartable batch of micro-batches)."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
