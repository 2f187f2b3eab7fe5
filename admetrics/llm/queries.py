"""The corpus jobs over landed tables: each takes (spark, folder of <table>.parquet) and returns a DataFrame."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admetrics.llm import chat, decontaminate, language, packing, quality, repeats, rules, simhash, similar, token_counts, url_filter, warc
from admetrics.session import configure
from admetrics.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
URL_ALLOW = ["org/", "com/fr/"]
URL_BLOCK = ["example.org/es/", "example.org/en/1", "com/de/"]


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(configure(spark), data_dir, name)


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, weighing its text against the declared language and its source."""
    docs = _read(spark, data_dir, "documents")
    models = language.learn_languages(docs.withColumnRenamed("lang", "declared"))
    rows = docs.select("doc_id", "text", "lang", "source")
    found = language.identify_languages(rows, models, declared="lang", address="source")
    return found.select("doc_id", "language", "confidence", F.col("lang").alias("declared"), "accepted")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page's language, from its text, its markup's declaration, its address and its host's other pages."""
    pages = _read(spark, data_dir, "pages").select(
        "page_id", "url", F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([\w-]+)", 1).alias("declared"),
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ").alias("text"))
    found = language.identify_languages(pages, language.learn_languages(pages), declared="declared", address="url")
    return found.select("page_id", "url", "declared", "language", "confidence", "accepted")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of up to 4096 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(_read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation rendered as one training text."""
    return chat.format_conversations(_read(spark, data_dir, "conversations"))


def quality_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> np.ndarray:
    """The classifier's weights, learned from the labelled ones of `docs` outside the held-out fifth."""
    labels = _read(spark, data_dir, "labels").where(~_held_out()).withColumnRenamed("quality", "label")
    return quality.train_quality_model(docs, labels)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, and whether it belongs to the fifth that training never sees."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, data_dir, docs))
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every line of every document."""
    return token_counts.count_section_tokens(_read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of its words found in order."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    reference = decontaminate.learn_reference(docs, _read(spark, data_dir, "benchmark"))
    found = decontaminate.find_leaks(docs, reference).select("doc_id", F.explode("leaks").alias("leak"))
    return found.select("doc_id", "leak.item_id", "leak.share")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and the verdict of the quality rules."""
    return rules.apply_quality_rules(_read(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near-duplicates: 85 percent of their runs of four words in common."""
    return similar.similar_documents(_read(spark, data_dir, "documents"), size=4, percent=85)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked, by rule or by the model trained on those that rules decide."""
    return url_filter.filter_urls(_read(spark, data_dir, "pages"), URL_ALLOW, URL_BLOCK)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back, with its payload's digest and what it revisits."""
    return warc.archive_round_trip(_read(spark, data_dir, "pages"))


def similar_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over runs of four words, and its class of documents with near ones."""
    return simhash.similar_fingerprints(_read(spark, data_dir, "documents"), size=4)


def run_digests(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs in short: their number, the one with most periods, and checksums.

    The checksums cover the list of runs and the text that keeps each run's first period only.
    """
    found = repeats.collapse_runs(docs)
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    rank = lambda r: F.struct((r["length"] / r["period"]).alias("periods"), -r["start"], -r["period"], r.alias("run"))
    best = F.array_max(F.transform("runs", rank))["run"]
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), "runs", "collapsed").select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
