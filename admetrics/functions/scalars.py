"""Scalar column helpers shared by the operators. All are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag of the run that has not ended yet, and the first execution the run reports cover.
OPEN_RUN_TAG = "2099-01-01 00:00:01"
REPORTING_START = "2015-02-02 22:06:59"


def ts(value: str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.lit(value).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Second boundaries crossed from `start` to `end` (both truncated to the second)."""
    return F.timestamp_diff("SECOND", F.date_trunc("second", start), F.date_trunc("second", end))


def minutes_between(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from `start` to `end` (both truncated to the minute)."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", start), F.date_trunc("minute", end))


def utc_to_local(col: Column, tz: str) -> Column:
    """Wall-clock time in `tz` of a zone-free UTC timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), col)


def first_value(list_col: Column) -> Column:
    """`value` of element 0 of an action list; NULL for a NULL or empty list."""
    return F.get(list_col, 0)["value"]


def last_action_value(list_col: Column, action_type: str) -> Column:
    """`value` of the last element whose action_type equals `action_type` exactly."""
    matches = F.filter(list_col, lambda x: x["action_type"] == F.lit(action_type))
    return F.try_element_at(matches, F.lit(-1))["value"]


def last_per_type(list_col: Column, keep_null_type: bool = True) -> Column:
    """The elements of an action list that are the last of their action_type.

    Types compare exactly; NULL types are one group (kept only when `keep_null_type`).
    """

    def is_last(x: Column, i: Column) -> Column:
        later = F.slice(list_col, i + 2, F.greatest(F.size(list_col), F.lit(1)))
        superseded = F.exists(later, lambda y: y["action_type"].eqNullSafe(x["action_type"]))
        keep = ~superseded
        if not keep_null_type:
            keep = keep & x["action_type"].isNotNull()
        return keep

    return F.filter(list_col, is_last)


def actions_map(list_col: Column) -> Column:
    """Map from action_type to the value of its last element; NULL types are left out."""
    kept = last_per_type(list_col, keep_null_type=False)
    return F.map_from_entries(
        F.transform(kept, lambda x: F.struct(x["action_type"].alias("key"), x["value"].alias("value")))
    )


def is_integer_text(col: Column) -> Column:
    """Optional minus and digits only, fitting a 64-bit integer."""
    return col.rlike(r"^-?[0-9]+\z") & col.try_cast("bigint").isNotNull()


def is_decimal_text(col: Column, int_digits: int, frac_digits: int) -> Column:
    """Optional minus, 1..int_digits digits, optionally a point and 1..frac_digits digits."""
    return col.rlike(rf"^-?[0-9]{{1,{int_digits}}}(\.[0-9]{{1,{frac_digits}}})?\z")


def is_date_text(col: Column) -> Column:
    """A real calendar date written yyyy-MM-dd."""
    return col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(col, "yyyy-MM-dd").isNotNull()


def date_text_to_ts(col: Column) -> Column:
    """yyyy-MM-dd text to midnight as TIMESTAMP_NTZ."""
    return F.try_to_date(col, "yyyy-MM-dd").cast("timestamp_ntz")


def micros_to_money(micros: str) -> Column:
    """Millionths of a currency to DECIMAL(18,2), rounded half up; NULL is nothing."""
    total = F.coalesce(F.col(micros), F.lit(0)).cast("decimal(38,0)")
    return F.round(total / F.lit(1_000_000).cast("decimal(38,0)"), 2).cast("decimal(18,2)")


def normalized_event_type(col: Column) -> Column:
    return F.lower(F.trim(col))


# First word of a variant's type, and the JSON type it was sent as; other types are numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array", "OBJECT": "object"}


def json_type(value: Column) -> Column:
    """The JSON type of a variant: string, number, boolean, null, array or object."""
    kind = F.regexp_extract(F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "^[A-Z]+", 0)
    names = F.create_map(*[F.lit(text) for pair in JSON_TYPES.items() for text in pair])
    return F.coalesce(F.try_element_at(names, kind), F.lit("number"))
