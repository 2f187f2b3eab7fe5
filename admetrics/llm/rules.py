"""Quality rules: a table of thresholds compiled into projections of built-in functions."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, Spanish and French, as they stand inside a sentence.
STOP_WORDS = """
the be to of and that have with in is it for on as was are by this a an from or at
der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch
de la que el en y a los se del las un por con no una su para es al lo
le et les des un une du que est pour qui dans sur pas plus par au ne ce il
""".split()


class Rule(NamedTuple):
    """A text passes if `at_least <= measure / per <= at_most`."""

    name: str
    measure: str
    per: str
    at_least: float = 0.0
    at_most: float = float("inf")


RULES = (
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("word_length", "word_chars", "n_words", at_least=2.0, at_most=15.0),
    Rule("stop_words", "n_stop_words", "n_words", at_least=0.04),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
)

WINDOW = 8
_SPACE = r"[\x20\x09-\x0D]"


def _windows(hashes: str) -> Column:
    column = F.col(hashes)
    last = F.size(column) - WINDOW
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[column[i + k] for k in range(WINDOW)])
    )).otherwise(F.array().cast("array<bigint>"))


def _neighbours_equal(x: Column, i: Column) -> Column:
    found = F.col("_found")
    before, after = F.get(found, i - 1), F.get(found, i + 1)
    return F.coalesce(before["hash"] == x["hash"], F.lit(False)) | F.coalesce(after["hash"] == x["hash"], F.lit(False))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of each whole text of `docs` (doc_id, text); a null text counts as empty.

    Words are parted by ASCII white space. `n_repeat_words` counts the words inside any window of
    eight words that occurs twice or more in the text, its first occurrence included. Windows are
    compared by 64-bit hashes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    found = F.col("_found")
    at = F.col("_at")
    gap = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
    return (
        docs.select("doc_id", text.alias("_text"), F.array_remove(F.split(text, f"{_SPACE}+"), "").alias("_words"),
                    lines.alias("_lines"))
        .select(
            "doc_id",
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
        )
        .withColumn("_windows", _windows("_hashes"))
        .withColumn("_found", F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
        .withColumn("_at", F.sort_array(F.transform(F.filter(found, _neighbours_equal), lambda x: x["at"])))
        .withColumn("n_repeat_words", F.coalesce(
            F.aggregate(gap, F.lit(0), lambda total, x: total + x), F.lit(0)).cast("long"))
        .drop("_hashes", "_windows", "_found", "_at")
    )


def _broken(rule: Rule) -> Column:
    measure, per = F.col(rule.measure).cast("double"), F.col(rule.per)
    broken = measure < rule.at_least * per
    return broken if rule.at_most == float("inf") else broken | (measure > rule.at_most * per)


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 20,
                        max_repeat_percent: int = 30) -> DataFrame:
    """One row per row of `docs` (doc_id, text): its measures, `base_failed`, `broken_rules`, `kept`.

    A text fails the base check with fewer than `min_words` words or with more than
    `max_repeat_percent` percent of its words in repeated passages; it is kept if it passes that
    check and every rule. Null and empty texts have no words and fail. Other columns are ignored.
    """
    broken = F.filter(F.array(*[F.when(_broken(r), F.lit(r.name)) for r in rules]), lambda x: x.isNotNull())
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    kept = reduce(lambda a, r: a & ~_broken(r), rules, ~base)
    return text_measures(docs).withColumns({"base_failed": base, "broken_rules": broken, "kept": kept})
