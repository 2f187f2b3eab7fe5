"""Language identification that weighs the text against what is declared and known about its origin.

The evidence is fused by Bayes' rule: the likelihood of the text's letter trigrams, the declared
markup language, the country suffix of its address, and a prior for its host. Host priors are sums
of the other evidence over a host's texts, smoothed towards the host's parent domain, and that
towards all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admetrics.llm import words
from admetrics.llm.tables import stored

UNKNOWN = "und"
TRIGRAMS = 1 << 16

# Languages that most sites under a country's suffix use.
SUFFIX_LANGUAGES = {
    "de": "de", "at": "de", "es": "es", "mx": "es", "ar": "es", "co": "es", "cl": "es", "fr": "fr",
    "uk": "en", "us": "en", "au": "en", "nz": "en", "ie": "en", "it": "it", "nl": "nl", "pl": "pl", "pt": "pt", "br": "pt",
}


def _letters() -> np.ndarray:
    table = np.full(256, 0x20, np.uint32)
    table[0x80:] = np.arange(0x80, 0x100)
    lower = np.arange(ord("a"), ord("z") + 1)
    table[lower] = table[lower - 32] = lower
    return table


_LETTERS = _letters()


def _trigrams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, end row, a bucket for each byte (0: none) and where each row begins."""
    for first, last, data, begins in words.row_blocks(texts):
        d = np.concatenate([_LETTERS[data], np.full(2, 0x20, np.uint32)])
        a, b, c = d[:-2], d[1:-1], d[2:]
        buckets = ((a << 16 | b << 8 | c) * np.uint32(2654435761)) >> np.uint32(16)
        buckets[b == 0x20] = 0  # spans two words
        buckets[begins[1:] - 1] = 0  # spans two rows
        yield first, last, buckets, begins


class Languages(NamedTuple):
    """Known languages, the last of which is UNKNOWN, and each one's log-likelihood of every trigram."""

    names: list[str]
    tables: np.ndarray


def _declared(column: Column) -> Column:
    """The primary tag of a declared language: `de` for ` de-AT`."""
    tag = F.lower(F.regexp_extract(column.cast("string"), r"^\s*([A-Za-z]{2,3})\b", 1))
    return F.when(tag != "", tag)


def learn_languages(rows: DataFrame, max_texts: int = 20_000, least_trigrams: int = 1_000) -> Languages:
    """Trigram statistics for the languages declared in `rows` (text, declared).

    About `max_texts` different texts of each declared language are used, chosen by a hash, so neither
    rare languages nor those with many copies of a text are lost. Languages with fewer than
    `least_trigrams` aren't modelled: that is too little to learn from.
    """
    tagged = rows.select("text", _declared(F.col("declared")).alias("language")).where("language is not null and text is not null")
    tagged = tagged.withColumn("_hash", F.xxhash64("text"))
    shares = tagged.groupBy("language").agg((max_texts / F.approx_count_distinct("_hash")).alias("_share"))
    chosen = tagged.join(F.broadcast(shares), "language").where(
        F.pmod("_hash", F.lit(1 << 30)) < F.col("_share") * (1 << 30)).select("text", "language")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist())
            for name in set(languages.tolist()):
                own = totals.setdefault(name, np.zeros(TRIGRAMS, np.int64))
                for _, _, buckets, _ in _trigrams(batch.column(0).filter(pa.array(languages == name))):
                    own += np.bincount(buckets, minlength=TRIGRAMS)
        for name, own in totals.items():
            at = np.flatnonzero(own)
            yield pa.record_batch([pa.array([name] * len(at)), pa.array(at), pa.array(own[at])],
                                  names=["language", "bucket", "n"])

    counts = stored(rows.sparkSession, chosen.mapInArrow(count, "language string, bucket long, n long").where("bucket > 0")
                    .groupBy("language", "bucket").agg(F.sum("n").alias("n")), "trigram_counts")
    enough = counts.groupBy("language").agg(F.sum("n").alias("total")).toPandas()
    names = sorted(enough[enough["total"] >= least_trigrams]["language"])
    tables = np.full((len(names) + 1, TRIGRAMS), np.log(1 / 20_000))  # unknown: any of so many trigrams alike
    found = counts.where(F.col("language").isin(names)).toPandas()
    for k, name in enumerate(names):
        own = np.full(TRIGRAMS, 0.1)
        mine = found[found["language"] == name]
        own[mine["bucket"].to_numpy(np.int64)] += mine["n"].to_numpy()
        tables[k] = np.log(own / own.sum())
    tables[:, 0] = 0
    return Languages([*names, UNKNOWN], tables.astype(np.float32))


def _evidence(languages: Languages, texts: pa.Array, declared: list, suffixes: list, trust: float,
              most_trigrams: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihoods (rows x languages) without host priors, and each row's number of trigrams."""
    logs, sizes = np.zeros((len(texts), len(languages.names))), np.zeros(len(texts))
    for first, last, buckets, begins in _trigrams(texts):
        at = begins[:-1]
        sizes[first:last] = np.add.reduceat((buckets > 0).astype(np.int64), at)
        for k, table in enumerate(languages.tables):
            logs[first:last, k] = np.add.reduceat(table[buckets], at)
    # neighbouring trigrams say much the same: a long text counts as so many at most
    logs *= (np.minimum(sizes, most_trigrams) / np.maximum(sizes, 1))[:, None]
    place = {name: k for k, name in enumerate(languages.names)}
    for column, sure in ((declared, trust), ([SUFFIX_LANGUAGES.get(s) for s in suffixes], trust / 2 + 0.25)):
        for row, name in enumerate(column):
            if name in place:
                logs[row] += np.log((1 - sure) / len(place))
                logs[row, place[name]] += np.log(sure + (1 - sure) / len(place)) - np.log((1 - sure) / len(place))
    return logs, sizes


def _posterior(logs: np.ndarray) -> np.ndarray:
    odds = np.exp(logs - logs.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _host_priors(rows: DataFrame, languages: Languages, trust: float, most_trigrams: int, weight: float) -> DataFrame:
    """(_host, _prior): the smoothed share of each language among a host's texts."""
    count = len(languages.names)
    names = [f"p{k}" for k in range(count)]

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, declared, suffix, host = batch.columns
            logs, _ = _evidence(languages, text, declared.to_pylist(), suffix.to_pylist(), trust, most_trigrams)
            yield pa.record_batch([host, *map(pa.array, _posterior(logs).T)], names=["_host", *names])

    sums = [F.sum(n).alias(n) for n in names]
    found = rows.select("text", "_declared", "_suffix", "_host").mapInArrow(
        shares, "_host string, " + ", ".join(f"{n} double" for n in names))
    hosts = stored(rows.sparkSession, found.groupBy("_host").agg(*sums), "host_languages")
    hosts = hosts.withColumn("_parent", F.substring_index("_host", ".", -2))
    parents = hosts.groupBy("_parent").agg(*[F.sum(n).alias(f"parent_{n}") for n in names])
    overall = hosts.agg(*[F.sum(n).alias(f"all_{n}") for n in names])  # one row

    def smoothed(prefix: str, prior: list[Column]) -> list[Column]:
        total = sum((F.col(f"{prefix}{n}") for n in names), F.lit(0.0))
        return [(F.col(f"{prefix}{n}") + weight * p) / (total + weight) for n, p in zip(names, prior)]

    uniform = [F.lit(1.0 / count)] * count
    joined = hosts.where("_host is not null").join(parents, "_parent").crossJoin(F.broadcast(overall))
    prior = smoothed("", smoothed("parent_", smoothed("all_", uniform)))
    return stored(rows.sparkSession, joined.select("_host", F.array(*prior).alias("_prior")), "host_priors")


def identify_languages(rows: DataFrame, languages: Languages, declared: str | None = None, address: str | None = None,
                       trust: float = 0.8, least_confidence: float = 0.5, most_trigrams: int = 60,
                       weight: float = 10.0) -> DataFrame:
    """`rows` with the columns `language`, `confidence` and `accepted`; columns of these names are replaced.

    `declared` names the column with the declared language and `address` that with a URL, a host or
    another name of the origin. Each may be None, and null in any row: such evidence counts nothing.
    `und` stands for text that resembles no known language. A row is accepted if its text has
    letters, its language is known and the posterior is at least `least_confidence`; null and
    empty texts get the likeliest language by their other evidence and aren't accepted.
    """
    rows = rows.drop("language", "confidence", "accepted")
    host = F.lower(F.regexp_extract(F.col(address).cast("string"), r"^(?:[^/?#]*://)?([^/?#:]*)", 1)) if address else F.lit(None)
    known = _declared(F.col(declared)) if declared else F.lit(None)
    full = rows.withColumns({"_declared": known.cast("string"), "_host": host.cast("string")}).withColumn(
        "_suffix", F.when(F.col("_host").contains("."), F.substring_index("_host", ".", -1)))
    full = full.join(_host_priors(full, languages, trust, most_trigrams, weight), "_host", "left")
    order = [*rows.columns, "_declared", "_suffix", "_prior"]
    at = rows.columns.index("text")
    schema = rows.withColumns({"language": F.lit(""), "confidence": F.lit(0.0), "accepted": F.lit(True)}).schema

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, (said, suffix, prior) = batch.columns[:-3], batch.columns[-3:]
            logs, sizes = _evidence(languages, batch.column(at), said.to_pylist(), suffix.to_pylist(), trust, most_trigrams)
            none = [1.0 / len(languages.names)] * len(languages.names)
            chances = _posterior(logs + np.log([p or none for p in prior.to_pylist()]).reshape(logs.shape))
            best = chances.argmax(axis=1)
            sure = chances[np.arange(len(best)), best]
            accepted = (sizes > 0) & (sure >= least_confidence) & (best < len(languages.names) - 1)
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array([languages.names[k] for k in best], pa.string()), pa.array(sure), pa.array(accepted)],
                names=schema.names)

    return full.select(*order).mapInArrow(identify, schema)
