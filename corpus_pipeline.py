"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack a corpus."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admetrics.llm import decontaminate, language, packing, quality, queries, similar
from admetrics.llm.tables import settled, stored
from admetrics.session import configure
from admetrics.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; texts without letters or in unknown languages go."""
    models = language.learn_languages(docs.withColumnRenamed("lang", "declared"))
    found = language.identify_languages(docs, models, declared="lang", address="source")
    return found.where("accepted").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones among them, accepts."""
    scored = quality.score_quality(docs, queries.quality_model(spark, sf_dir, docs))
    return scored.where(F.col("score") >= queries.QUALITY_THRESHOLD).select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates: that with the smallest doc_id, once if it is repeated.

    Different texts may share a doc_id, so rows are told apart by a hash of both. Rows without a doc_id stay.
    """
    rows = docs.withColumn("_row", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    found = similar.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    classes = stored(spark, found.where("doc_id is not null").groupBy(F.col("doc_id").alias("_row"), "component_id").agg(
        F.count("*").alias("copies")), "duplicate_classes")
    several = classes.where("component_id <> _row").select("component_id").distinct()
    members = stored(spark, rows.select("_row", "doc_id").join(classes.join(several, "component_id"), "_row"), "duplicate_members")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first"))
    others = members.join(first, "component_id").where("_row <> first._row").select("_row").distinct()
    kept = rows.join(stored(spark, others, "duplicates"), "_row", "left_anti")
    repeated = stored(spark, classes.where("copies > 1").select("_row"), "repeated_rows")
    again = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return kept.join(repeated, "_row", "left_anti").select(docs.columns).unionByName(again.select(docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    reference = decontaminate.learn_reference(docs, read_table(spark, sf_dir, "benchmark"))
    return decontaminate.find_leaks(docs, reference).where(F.size("leaks") == 0).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", known_languages),
    ("quality classifier", good_quality),
    ("near-duplicate removal", distinct_texts),
    ("benchmark decontamination", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; each one's result is stored and read again, what it stored on the way is removed."""
    docs = read_table(configure(spark), sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(spark, partial(stage, spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
