"""From landed insight records to the typed, audited fact table.

The load is: validate each record (narrow), keep the latest landing per
natural key (one shuffle on the key, with a map-side top-1 so repeated
landings collapse before the exchange), cast to the fact's types and add the
audit columns (narrow).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admetrics.functions.scalars import date_text_to_ts, ts
from admetrics.operators.reshape import extract_columns
from admetrics.operators.validate import is_valid_record
from admetrics.schemas import (
    BUSINESS_COLUMNS,
    EXTRACT_TO_FACT,
    FACT_COLUMNS,
    LANDING_ORDER,
    RECORD_KEY,
)

DEFAULT_SOURCE_SYSTEM = "ads_insights_api"
DEFAULT_BREAKDOWN = "age,gender"
DEFAULT_LOAD_TIME = "2024-07-01 00:00:00"


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest `order` per `key`, NULL keys forming their own groups.

    Planned as a row_number filter, which Spark turns into a partial
    per-partition top-1 before the shuffle (WindowGroupLimit), so a key's
    repeated landings are reduced where they sit.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def typed_fact_columns(extract: DataFrame) -> list[Column]:
    """Extract text to the 39 typed business columns (values are already validated)."""
    cols = []
    for src, dst, dtype in EXTRACT_TO_FACT:
        value = F.col(f"`{src}`")
        if dtype == "timestamp_ntz":
            cols.append(date_text_to_ts(value).alias(dst))
        elif dtype == "string":
            cols.append(value.alias(dst))
        else:
            cols.append(value.try_cast(dtype).alias(dst))
    return cols


def row_hash(columns: list[str]) -> Column:
    """32-character md5 of length-prefixed, NULL-marked values: equal exactly when values are equal."""
    parts = []
    for c in columns:
        text = F.col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.lit("V"), F.char_length(text).cast("string"), F.lit(":"), text),
                                F.lit("N")))
    return F.md5(F.concat(*parts))


def audit_columns(load_id: int | Column, file_col: str | Column,
                  load_time: str | Column = DEFAULT_LOAD_TIME, is_test: bool = False) -> list[Column]:
    """Load time, source file, load id, row hash and test flag, over the business columns."""
    load_time_col = ts(load_time) if isinstance(load_time, str) else load_time
    load_id_col = load_id if isinstance(load_id, Column) else F.lit(load_id)
    file_name = F.col(file_col) if isinstance(file_col, str) else file_col
    return [
        load_time_col.alias("cidw_load_dttm"),
        file_name.alias("cidw_extractfilename"),
        load_id_col.cast("bigint").alias("cidw_etlload_id"),
        row_hash(BUSINESS_COLUMNS).alias("cidw_rowhash"),
        F.lit(is_test).alias("cidw_is_testdata"),
    ]


def add_audit_columns(df: DataFrame, load_id: int | Column, file_col: str | Column,
                      load_time: str | Column = DEFAULT_LOAD_TIME, is_test: bool = False,
                      keep: list[str] | None = None) -> DataFrame:
    """Business columns followed by the five audit columns (`keep` columns go in front)."""
    return df.select(*(keep or []), *BUSINESS_COLUMNS, *audit_columns(load_id, file_col, load_time, is_test))


def to_fact(records: DataFrame, load_id: int | Column = 1, load_time: str | Column = DEFAULT_LOAD_TIME,
            source_system: str = DEFAULT_SOURCE_SYSTEM, data_breakdown: str = DEFAULT_BREAKDOWN,
            is_test: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Type already-validated records into the 46 fact columns (`keep` input columns go in front)."""
    extract = records.select("file_name", *(keep or []), *extract_columns(records))
    return type_extract(extract, load_id, load_time, source_system, data_breakdown, is_test, keep)


def type_extract(extract: DataFrame, load_id: int | Column = 1, load_time: str | Column = DEFAULT_LOAD_TIME,
                 source_system: str = DEFAULT_SOURCE_SYSTEM, data_breakdown: str = DEFAULT_BREAKDOWN,
                 is_test: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Type extract rows with their `file_name` into the 46 fact columns; a value that breaks its rule may become NULL."""
    keep = keep or []
    typed = extract.select(
        "file_name", *keep,
        *typed_fact_columns(extract),
        F.lit(data_breakdown).alias("data_breakdown"),
        F.lit(source_system).alias("source_system"),
    )
    return add_audit_columns(typed, load_id, "file_name", load_time, is_test, keep=keep)


def current_valid_records(records: DataFrame) -> DataFrame:
    """Records without any field error, reduced to the latest landing per natural key."""
    return latest_per_key(records.filter(is_valid_record(records)), RECORD_KEY, LANDING_ORDER)


def build_fact(records: DataFrame, load_id: int | Column = 1, load_time: str | Column = DEFAULT_LOAD_TIME,
               source_system: str = DEFAULT_SOURCE_SYSTEM, data_breakdown: str = DEFAULT_BREAKDOWN,
               is_test: bool = False) -> DataFrame:
    """The fact rows of a set of landed records: valid, latest per natural key, typed, audited."""
    return to_fact(current_valid_records(records), load_id, load_time, source_system, data_breakdown, is_test)


__all__ = [
    "FACT_COLUMNS",
    "add_audit_columns",
    "build_fact",
    "current_valid_records",
    "latest_per_key",
    "row_hash",
    "to_fact",
]
