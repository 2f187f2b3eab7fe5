"""Field checks against the fact table's types and lengths.

Each record's extract values are tested with one array of conditional error
structs; `inline` turns the non-empty ones into error rows. No shuffle, no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admetrics.functions.scalars import is_date_text, is_decimal_text, is_integer_text
from admetrics.operators.reshape import extract_exprs
from admetrics.schemas import EXTRACT_TO_FACT

MAX_TEXT_LENGTH = 50

# (integer digits, fraction digits) of each decimal fact column.
DECIMAL_DIGITS = {"decimal(18,2)": (16, 2), "decimal(18,7)": (11, 7), "decimal(6,2)": (4, 2)}

ERROR_FIELDS = ["column_name", "raw_value", "errorcode", "errorreason"]


def _rule(value: Column, fact_type: str) -> tuple[Column, str, str]:
    """(passes, error code, reason) for one value feeding a fact column of `fact_type`."""
    if fact_type == "timestamp_ntz":
        return is_date_text(value), "DATE", "not a valid yyyy-MM-dd date"
    if fact_type == "string":
        return (F.char_length(value) <= MAX_TEXT_LENGTH, "LENGTH",
                f"longer than {MAX_TEXT_LENGTH} characters")
    if fact_type == "bigint":
        return is_integer_text(value), "INTEGER", "not a whole number that fits 64 bits"
    digits = DECIMAL_DIGITS[fact_type]
    return (is_decimal_text(value, *digits), "DECIMAL",
            f"not a decimal with at most {digits[0]} integer and {digits[1]} fraction digits")


def error_array(df: DataFrame) -> Column:
    """Array of error structs (column_name, raw_value, errorcode, errorreason); empty when valid."""
    return value_errors([value for _, value in extract_exprs(df)])


def value_errors(values: list[Column]) -> Column:
    """The error array of a record from its extract values, given in extract order."""
    checks = []
    for value, (_, fact_name, fact_type) in zip(values, EXTRACT_TO_FACT):
        passes, code, reason = _rule(value, fact_type)
        checks.append(
            F.when(
                value.isNotNull() & ~passes,
                F.struct(
                    F.lit(fact_name).alias("column_name"),
                    value.alias("raw_value"),
                    F.lit(code).alias("errorcode"),
                    F.lit(reason).alias("errorreason"),
                ),
            )
        )
    return F.array_compact(F.array(*checks))


def is_valid_record(df: DataFrame) -> Column:
    """True when no extract value breaks its fact column's rule."""
    conds = []
    for (_, expr), (_, _, fact_type) in zip(extract_exprs(df), EXTRACT_TO_FACT):
        passes, _, _ = _rule(expr, fact_type)
        conds.append(expr.isNull() | passes)
    result = conds[0]
    for c in conds[1:]:
        result = result & c
    return result


def split_load_errors(records: DataFrame, location: list[str] | None = None) -> DataFrame:
    """One row per failing field: location columns, fact column, raw value, code and reason."""
    location = location or ["file_name", "record_pos"]
    return records.select(*location, F.inline(error_array(records)))
