"""Reshaping nested insight records: flattening, action pivots, maps and conforming.

Every function here is a single narrow `select` (no shuffle): the work runs where
the records already are, inside whole-stage code generation except for the
array higher-order functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admetrics.functions.scalars import actions_map, first_value, json_type, last_action_value
from admetrics.schemas import ACTION_ELEMENT, ACTION_LISTS, EXTRACT_COLUMNS, PIVOTED_ACTIONS


def _field(df: DataFrame, name: str, as_text: bool = True) -> Column:
    """Column `name` if the input has it, else a typed NULL (schema drift tolerance)."""
    if name in df.columns:
        col = F.col(f"`{name}`")
        if as_text and not isinstance(df.schema[name].dataType, T.StringType):
            return F.to_json(col) if isinstance(
                df.schema[name].dataType, (T.ArrayType, T.StructType, T.MapType)
            ) else col.cast("string")
        return col
    return F.lit(None).cast("string")


def _list_field(df: DataFrame, name: str) -> Column:
    """Action list `name` if the input has it, else a typed NULL."""
    return F.col(name) if name in df.columns else F.lit(None).cast(T.ArrayType(ACTION_ELEMENT))


def extract_exprs(df: DataFrame, legacy: bool = False) -> list[tuple[str, Column]]:
    """(name, expression) of the 39 extract columns over a record-shaped DataFrame.

    `legacy=True` reproduces the first shipped layout: column 25 copies `clicks`
    and column 33 reads a list that never exists, so it is always NULL.
    """
    exprs: list[tuple[str, Column]] = []
    for name in EXTRACT_COLUMNS:
        if name.endswith("_0_value"):
            source = name[: -len("_0_value")]
            if legacy and source == "video_10_sec_watched_actions":
                exprs.append(("video_p10_watched_actions_0_value", F.lit(None).cast("string")))
                continue
            exprs.append((name, first_value(_list_field(df, source))))
        elif name in PIVOTED_ACTIONS:
            exprs.append((name, last_action_value(_list_field(df, "actions"), name)))
        elif name == "unique_clicks" and legacy:
            exprs.append(("clicks", _field(df, "clicks")))
        else:
            exprs.append((name, _field(df, name)))
    return exprs


def extract_columns(df: DataFrame, legacy: bool = False) -> list[Column]:
    """The 39 extract columns, aliased, in extract order."""
    return [expr.alias(name) for name, expr in extract_exprs(df, legacy=legacy)]


def flatten_records(df: DataFrame, legacy: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Nested insight records to the 39-column text extract, one row per record.

    Values stay the record's strings. `keep` names input columns carried in front
    (for instance the landing file and position).
    """
    front = [F.col(c) for c in (keep or [])]
    return df.select(*front, *extract_columns(df, legacy=legacy))


FieldRule = Callable[[DataFrame], Column]


def text_field(name: str) -> FieldRule:
    """The record's own field, NULL where the input lacks it."""
    return lambda df: _field(df, name)


def first_list_value(name: str) -> FieldRule:
    """The value of the first element of the action list `name`."""
    return lambda df: first_value(_list_field(df, name))


def last_typed_value(action_type: str, name: str = "actions") -> FieldRule:
    """The value of the last element of the list `name` that has this action type."""
    return lambda df: last_action_value(_list_field(df, name), action_type)


def extract_fields(df: DataFrame, registry: dict[str, FieldRule]) -> DataFrame:
    """One row per record with exactly the registered columns, in the registry's order."""
    return df.select(*[rule(df).alias(name) for name, rule in registry.items()])


def pivot_actions(df: DataFrame, types: list[str], keep: list[str] | None = None,
                  lists: dict[str, str] | None = None) -> DataFrame:
    """One column per (list, action type): the value of the last element of that type.

    `lists` maps an output prefix to an action list column, by default
    `a_` for `actions` and `u_` for `unique_actions`. Dots in a type become underscores.
    """
    lists = lists or {"a_": "actions", "u_": "unique_actions"}
    cols = [F.col(c) for c in (keep or [])]
    for prefix, list_name in lists.items():
        for t in types:
            cols.append(last_action_value(F.col(list_name), t).alias(prefix + t.replace(".", "_")))
    return df.select(*cols)


def actions_to_map(df: DataFrame, lists: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Replace each action list `L` by a map column `L_record` (last duplicate wins)."""
    lists = lists or ACTION_LISTS
    cols = [F.col(c) for c in (keep or [])]
    cols += [actions_map(F.col(name)).alias(f"{name}_record") for name in lists]
    return df.select(*cols)


def drop_columns(df: DataFrame, prefixes: tuple[str, ...] = ("actions_",),
                 contains: tuple[str, ...] = ("_action_type",)) -> DataFrame:
    """Drop columns whose name starts with a prefix or contains a fragment."""
    names = [c for c in df.columns if c.startswith(prefixes) or any(s in c for s in contains)]
    return df.drop(*names)


def conform_columns(df: DataFrame, columns: list[str], dtype: str = "string") -> DataFrame:
    """Fixed column order: missing columns become typed NULLs and extra columns are dropped."""
    present = set(df.columns)
    return df.select(
        *[F.col(f"`{c}`") if c in present else F.lit(None).cast(dtype).alias(c) for c in columns]
    )


def _child(name: str) -> Callable[[Column], Column]:
    return lambda value: value[name]


def nested_list_lengths(df: DataFrame) -> dict[str, int]:
    """The longest length of every list, inner lists included, by its path (`a.b` a field, `a[]` an element)."""
    longest: dict[str, Column] = {}

    def measure(values: Column, dtype: T.DataType, path: str) -> None:
        # `values` holds everything that one row has at this path
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                measure(F.transform(values, _child(f.name)), f.dataType, f"{path}.{f.name}")
        elif isinstance(dtype, T.ArrayType):
            lists = F.filter(values, lambda v: v.isNotNull())
            longest[path] = F.max(F.array_max(F.transform(lists, F.size)))
            measure(F.flatten(lists), dtype.elementType, f"{path}[]")

    for f in df.schema.fields:
        measure(F.array(F.col(f"`{f.name}`")), f.dataType, f.name)
    if not longest:
        return {}
    row = df.agg(*[length.alias(f"_{i}") for i, length in enumerate(longest.values())]).first()
    return {path: length or 0 for path, length in zip(longest, row)}


def flatten_nested(df: DataFrame, max_items: int | None = None, sep: str = "_") -> DataFrame:
    """Flatten structs and lists into columns named `parent{sep}index{sep}child`.

    A list, at any depth, contributes one column group per element index up to
    `max_items`. By default the longest list at each place is measured over the
    whole input with one aggregate, so no element is ever cut off.
    """
    lengths = nested_list_lengths(df) if max_items is None else {}
    out: list[Column] = []

    def walk(col: Column, dtype: T.DataType, name: str, path: str) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(col[f.name], f.dataType, f"{name}{sep}{f.name}", f"{path}.{f.name}")
        elif isinstance(dtype, T.ArrayType):
            for i in range(lengths[path] if max_items is None else max_items):
                walk(F.get(col, i), dtype.elementType, f"{name}{sep}{i}", f"{path}[]")
        else:
            out.append(col.alias(name))

    for f in df.schema.fields:
        walk(F.col(f"`{f.name}`"), f.dataType, f.name, f.name)
    return df.select(*out)


def nesting_depth(json: Column) -> Column:
    """How many arrays and objects of a JSON text lie within one another at most."""
    outside_texts = F.regexp_replace(F.regexp_replace(json, r"\\.", ""), '"[^"]*"', "")
    brackets = F.split(F.regexp_replace(outside_texts, r"[^\[\]{}]", ""), "")

    def count(found: Column, bracket: Column) -> Column:
        level = found["level"] + F.when(bracket.isin("[", "{"), 1).when(bracket.isin("]", "}"), -1).otherwise(0)
        return F.struct(level.alias("level"), F.greatest(found["deepest"], level).alias("deepest"))

    return F.aggregate(brackets, F.struct(F.lit(0).alias("level"), F.lit(0).alias("deepest")), count)["deepest"]


def _members(place: Column) -> Column:
    """What the array or object at `place` holds, each with its path; `place` itself if it holds nothing."""
    path, value = place["path"], place["value"]

    def field(entry: Column) -> Column:
        key = F.when(entry["key"].rlike("^[A-Za-z0-9_]+$"), entry["key"]).otherwise(
            F.concat(F.lit('"'), F.regexp_replace(entry["key"], r'(["\\])', r"\\$1"), F.lit('"')))
        return F.struct(F.concat(path, F.lit("."), key).alias("path"), entry["value"].alias("value"))

    def element(item: Column, at: Column) -> Column:
        return F.struct(F.concat(path, F.lit("["), at.cast("string"), F.lit("]")).alias("path"), item.alias("value"))

    fields = F.transform(F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")), field)
    held = F.coalesce(fields, F.transform(F.try_variant_get(value, "$", "array<variant>"), element))
    return F.when(F.size(held) > 0, held).otherwise(F.array(place))


def flatten_values(df: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """Every single value of a variant column, of whatever shape: (`keep`, path, json_type, value as text).

    Paths read `$.actions[0].value`; a name with other characters than letters, digits and underscores is quoted.
    Empty arrays and objects are values too (`[]`, `{}`), a JSON null has no text, and a SQL NULL gives no row.
    One aggregate measures how deeply the column is nested, then a single projection opens that many levels.
    """
    rows = df.where(F.col(column).isNotNull())
    levels = rows.agg(F.max(nesting_depth(F.to_json(column)))).first()[0] or 0
    places = rows.select(*keep, F.array(F.struct(F.lit("$").alias("path"), F.col(column).alias("value"))).alias("_places"))
    for _ in range(levels):
        places = places.withColumn("_places", F.flatten(F.transform("_places", _members)))
    kind = json_type(F.col("_value"))
    text = F.when(kind.isin("array", "object"), F.to_json("_value")).otherwise(F.try_variant_get("_value", "$", "string"))
    return places.select(*keep, F.inline("_places").alias("path", "_value")).select(*keep, "path", kind.alias("json_type"), text.alias("value"))


def append_extracts(*dfs: DataFrame) -> DataFrame:
    """Append extracts by column name, keeping duplicates; missing columns become NULL."""
    result = dfs[0]
    for other in dfs[1:]:
        result = result.unionByName(other, allowMissingColumns=True)
    return result
