"""Checks of stored tables against constraints that are rows of a table themselves.

A constraint names a table, a column, a kind and an argument:

| Kind | Argument | Broken by |
| --- | --- | --- |
| not_null | | a null |
| range | `from A`, `to B` or `from A to B` | a value outside, in the column's type; bounds are allowed |
| pattern | a regular expression | text that it doesn't match whole |
| unique | | every row whose value occurs more than once |
| reference | `table.column` | a value that the named column lacks |

Nulls break only `not_null`.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

CONSTRAINT_SCHEMA = "table_name string, column_name string, constraint_name string, argument string"


def _bounds(argument: str) -> dict[str, str]:
    found = re.fullmatch(r"(?:from (?P<low>.+?))?(?:(?:^| )to (?P<high>.+))?", argument or "")
    bounds = {k: v for k, v in found.groupdict().items() if v} if found else {}
    if not bounds:
        raise ValueError(f"a range needs 'from A', 'to B' or both, not {argument!r}")
    return bounds


def _broken(table: DataFrame, rule: Row) -> Column:
    """Whether a row breaks a rule that looks at one row at a time."""
    value = F.col(f"`{rule.column_name}`")
    if rule.constraint_name == "not_null":
        return value.isNull()
    if rule.constraint_name == "pattern":
        return ~value.rlike(rf"^(?:{rule.argument})\z")
    kind, bounds = table.schema[rule.column_name].dataType, _bounds(rule.argument)
    below = value < F.lit(bounds["low"]).cast(kind) if "low" in bounds else F.lit(False)
    return below | (value > F.lit(bounds["high"]).cast(kind)) if "high" in bounds else below


def _broken_values(table: DataFrame, rule: Row, read: Callable[[str], DataFrame]) -> DataFrame:
    """(n): for each value that breaks a rule about the whole column, its number of rows."""
    values = table.select(F.col(f"`{rule.column_name}`").alias("value")).where("value is not null").groupBy("value").agg(
        F.count("*").alias("n"))
    if rule.constraint_name == "unique":
        return values.where("n > 1")
    other, column = rule.argument.rsplit(".", 1)
    return values.join(read(other).select(F.col(f"`{column}`").alias("value")).distinct(), "value", "left_anti")


def audit_tables(read: Callable[[str], DataFrame], constraints: DataFrame) -> DataFrame:
    """Per row of `constraints`: how many rows break it, and status P if none does, else F.

    `read(name)` gives a table. All constraints of a table that look at single rows are counted in one pass;
    the others first reduce the column to its distinct values. The constraints themselves are few enough to plan with.
    """
    rules = sorted(constraints.select("table_name", "column_name", "constraint_name", "argument").distinct().collect(), key=str)
    counts = []

    def result(rule: Row, count: Column) -> Column:
        return F.struct(*[F.lit(rule[k]).alias(name) for k, name in enumerate(("table_name", "column_name", "constraint_name"))],
                        F.coalesce(count, F.lit(0)).cast("long").alias("cnt_rowsaffected"))

    for name, own in groupby(rules, key=lambda rule: rule.table_name):
        table, single = read(name), []
        for rule in own:
            if rule.constraint_name in ("not_null", "range", "pattern"):
                single.append(result(rule, F.count_if(_broken(table, rule))))
            elif rule.constraint_name in ("unique", "reference"):
                counts.append(_broken_values(table, rule, read).agg(F.array(result(rule, F.sum("n"))).alias("found")))
            else:
                raise ValueError(f"unknown constraint {rule.constraint_name!r}")
        if single:
            counts.append(table.agg(F.array(*single).alias("found")))
    if not counts:
        return constraints.sparkSession.createDataFrame(
            [], "table_name string, column_name string, constraint_name string, cnt_rowsaffected long, status string")
    found = counts[0]
    for more in counts[1:]:
        found = found.unionByName(more)
    return found.select(F.inline("found")).withColumn("status", F.when(F.col("cnt_rowsaffected") == 0, "P").otherwise("F"))
