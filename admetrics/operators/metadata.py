"""Process registry maintenance: promoting definitions and parameters between
environments, numbering, manifests and process-name parsing.

Merges compute the new state of a table as a DataFrame (anti, semi and outer
joins on the process name); writing it is the caller's step. New ids are
assigned with a distributed global numbering, never a one-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admetrics.operators.ranking import global_row_number
from admetrics.schemas import PARAM_COLUMNS, PROCESS_ATTRIBUTES, PROCESS_COLUMNS


class DuplicateSourceKeyError(ValueError):
    """The incoming definitions name a process more than once; nothing was changed."""


def assert_unique_names(source: DataFrame, key: str = "processname") -> None:
    """Fail before any change when a key occurs twice in `source` (one small aggregate)."""
    dupes = source.groupBy(key).count().filter(F.col("count") > 1).limit(5).collect()
    if dupes:
        names = ", ".join(repr(r[key]) for r in dupes)
        raise DuplicateSourceKeyError(f"{key} occurs more than once in the source: {names}")


def _max_id(df: DataFrame, id_col: str) -> DataFrame:
    return df.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_base"))


def _attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one") \
        .drop("_one")


def insert_missing(target: DataFrame, source: DataFrame) -> DataFrame:
    """Registry plus every source definition whose name it lacks, numbered after the largest id."""
    added = source.join(target.select("processname"), "processname", "left_anti")
    names = global_row_number(added.select("processname").distinct(), [F.col("processname")], "_rank")
    numbered = _attach(added.join(names, "processname"), _max_id(target, "cidw_etlprocess_id"))
    new_rows = numbered.select(
        (F.col("_base") + F.col("_rank")).cast("int").alias("cidw_etlprocess_id"),
        "processname",
        *[c for c in PROCESS_ATTRIBUTES[:3]],
        F.lit(None).cast("timestamp_ntz").alias("lastcompletiondttm"),
        *[c for c in PROCESS_ATTRIBUTES[3:]],
    ).select(*PROCESS_COLUMNS)
    return target.select(*PROCESS_COLUMNS).unionByName(new_rows)


def upsert(target: DataFrame, source: DataFrame, check: bool = True) -> DataFrame:
    """Insert missing definitions and overwrite the attributes of matching ones.

    Matching rows keep their id and last completion time; a NULL in the source
    overwrites. A name registered twice in the target updates both rows.
    """
    if check:
        assert_unique_names(source)
    merged = insert_missing(target, source)
    incoming = source.select("processname", *[F.col(c).alias(f"_src_{c}") for c in PROCESS_ATTRIBUTES]) \
        .withColumn("_matched", F.lit(True))
    joined = merged.join(incoming, "processname", "left")
    cols = []
    for c in PROCESS_COLUMNS:
        if c in PROCESS_ATTRIBUTES:
            cols.append(F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def replace_params(params: DataFrame, updates: DataFrame, scope: DataFrame) -> DataFrame:
    """Replace the parameter set of every process named in `scope` by its incoming set.

    Rows outside the scope stay; incoming rows of scoped processes get ids after
    the largest existing id, in (processname, context, param_name, param_value, id) order.
    """
    names = scope.select("processname").distinct()
    kept = params.join(names, "processname", "left_anti").select(*PARAM_COLUMNS)
    incoming = updates.join(names, "processname", "left_semi")
    order = [F.col(c).asc_nulls_first() for c in ("processname", "context", "param_name", "param_value",
                                                   "cidw_etlparam_id")]
    numbered = _attach(global_row_number(incoming, order, "_rank"), _max_id(params, "cidw_etlparam_id"))
    new_rows = numbered.select(
        (F.col("_base") + F.col("_rank")).cast("int").alias("cidw_etlparam_id"),
        *PARAM_COLUMNS[1:],
    )
    return kept.unionByName(new_rows)


def same_params(params: DataFrame, updates: DataFrame, scope: DataFrame) -> bool:
    """Whether the processes named in `scope` already have exactly the incoming parameters, ids aside."""
    names = scope.select("processname").distinct()
    stored, incoming = (df.join(names, "processname", "left_semi").select(*PARAM_COLUMNS[1:]) for df in (params, updates))
    return stored.exceptAll(incoming).isEmpty() and incoming.exceptAll(stored).isEmpty()


def number_process_rows(params: DataFrame, processes: DataFrame) -> DataFrame:
    """Parameters numbered from 1 within each process category, in a fully determined order."""
    pairs = processes.select("processcategory", "processname").distinct()
    rows = params.join(pairs, "processname")
    w = Window.partitionBy("processcategory").orderBy(
        *[F.col(c).asc_nulls_first() for c in ("processname", "context", "param_name", "cidw_etlparam_id")])
    return rows.select(
        "processcategory",
        F.row_number().over(w).cast("int").alias("seq"),
        "cidw_etlparam_id", "processname", "param_name", "context",
    )


def process_manifest(processes: DataFrame, params: DataFrame, process_base: int = 1000,
                     param_base: int = 7000) -> DataFrame:
    """Per target table: its processes, then their parameters, with sequence numbers."""
    procs = processes.filter(F.col("table_name").isNotNull())
    pw = Window.partitionBy("table_name").orderBy(
        *[F.col(c).asc_nulls_first() for c in ("processcategory", "processname", "cidw_etlprocess_id")])
    process_rows = procs.select(
        "table_name",
        (F.lit(process_base) + F.row_number().over(pw)).cast("int").alias("seq"),
        F.lit("process").alias("kind"),
        "processname", "processcategory",
        F.lit(None).cast("string").alias("param_name"),
        F.lit(None).cast("string").alias("context"),
        F.lit(None).cast("string").alias("param_value"),
    )
    names = procs.groupBy("table_name", "processname").agg(F.min("processcategory").alias("processcategory"))
    joined = params.join(names, "processname")
    qw = Window.partitionBy("table_name").orderBy(
        *[F.col(c).asc_nulls_first() for c in ("processname", "context", "param_name", "cidw_etlparam_id")])
    param_rows = joined.select(
        "table_name",
        (F.lit(param_base) + F.row_number().over(qw)).cast("int").alias("seq"),
        F.lit("param").alias("kind"),
        "processname", "processcategory", "param_name", "context", "param_value",
    )
    return process_rows.unionByName(param_rows)


def process_name_parts(processes: DataFrame) -> DataFrame:
    """Offsets and length of the table segment between the category and the last underscore."""
    name, cat = F.col("processname"), F.col("processcategory")
    length = F.char_length(name)
    last_us = F.instr(F.reverse(name), "_")
    found = F.expr("instr(processname, processcategory)")
    prefix_col = F.char_length(cat) + found + F.lit(1)
    postfix = F.when(last_us > 0, length - last_us + 1).otherwise(length + 1)
    staged = processes.select(
        "cidw_etlprocess_id", "processname",
        prefix_col.cast("int").alias("prefix"),
        postfix.cast("int").alias("postfix"),
        length.cast("int").alias("total_len"),
    ).withColumn("tablelen", (F.col("postfix") - F.col("prefix")).cast("int"))
    segment = F.when(F.col("tablelen") > 0, F.expr("substring(processname, prefix, tablelen)")).otherwise(F.lit(""))
    return staged.select("cidw_etlprocess_id", "processname", "prefix", "postfix", "total_len", "tablelen",
                         segment.alias("segment"))
