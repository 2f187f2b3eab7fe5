"""Dense, gap-free numbering over a whole DataFrame without a single-partition window.

`row_number()` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the ordering, numbered inside each
partition, and shifted by the row counts of the earlier partitions (a table
with one row per partition). The range-partitioned data is checkpointed to
the shared checkpoint folder first, so partition ids are stable between the
count and the numbering and a lost executor cannot reshuffle them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admetrics.session import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "rn",
                      partitions: int | None = None) -> DataFrame:
    """Add `name`: 1..n following `order` (which must be a total order for a unique result)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    with_pid = ranged.withColumn("_pid", F.spark_partition_id())
    local = with_pid.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # one row per partition: a bounded table, so its running sum is cheap and broadcastable
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_pid", "_local", "_offset")
