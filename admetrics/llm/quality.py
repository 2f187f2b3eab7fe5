"""Quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admetrics.llm import words

BUCKETS = 1 << 18


def _ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For a block of texts: buckets of single words, of word pairs and of echoes, and the row of each.

    Words are runs of letters, of digits or of symbols; case counts. An echo is a word that equals
    one of the eight before it; all echoes from the same distance share a bucket.
    """
    for block in words.word_blocks(texts, words.RUNS, words.EXACT_CASE):
        row = np.repeat(np.arange(block.first, block.last), np.diff(block.rows))
        h = block.hashes
        pair = words.mix(h[:-1] * np.uint64(3) ^ h[1:])
        same = row[1:] == row[:-1]
        buckets, rows = [h, pair[same]], [row, row[:-1][same]]
        for k in range(1, 9):
            echo = row[k:][(h[k:] == h[:-k]) & (row[k:] == row[:-k])]
            buckets.append(words.mix(np.full(len(echo), k, np.uint64)))
            rows.append(echo)
        yield (np.concatenate(buckets) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate(rows)


class Trainer:
    """Follow-the-regularised-leader with a learning rate for each weight; the last weight is the constant."""

    def __init__(self, rate: float = 0.3, smoothing: float = 1.0, l1: float = 0.02, l2: float = 0.5):
        self.rate, self.smoothing, self.l1, self.l2 = rate, smoothing, l1, l2
        self.z, self.n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) > self.l1,
                        (np.sign(z) * self.l1 - z) / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2), 0.0)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        own = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(own @ values, -30, 30))) - label) * values
        grown = self.n[at] + slope * slope
        self.z[at] += slope - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.rate * own
        self.n[at] = grown


def _train_part(rows: pa.Table, passes: int) -> pa.Table:
    texts, labels = rows["text"].combine_chunks(), rows["label"].to_pylist()
    examples = [(np.array([BUCKETS]), np.ones(1))] * len(labels)
    for buckets, row in _ngrams(texts):
        order = np.argsort(row, kind="stable")
        found, starts = np.unique(row[order], return_index=True)
        for r, own in zip(found.tolist(), np.split(buckets[order], starts[1:])):
            at, counts = np.unique(own, return_counts=True)
            examples[r] = (np.append(at, BUCKETS), np.append(counts / np.sqrt(len(own)), 1.0))
    trainer, order = Trainer(), np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(labels)):
            trainer.learn(*examples[i], labels[i])
    found = trainer.weights()
    at = np.flatnonzero(found)
    return pa.table({"bucket": at.astype(np.int32), "weight": found[at]})


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, parts: int = 8,
                        passes: int = 5) -> np.ndarray:
    """Weights of the hashed n-grams, learned from `docs` (doc_id, text) and `labels` (doc_id, label 0 or 1).

    About `max_rows` labelled documents, chosen by a hash of their ids, are used. They are trained
    in `parts` independent groups whose weights are averaged. Ids with conflicting labels and null
    ids or labels are left out. Without labels all weights are 0.
    """
    clean = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("_most")).where("label = _most").drop("_most")
    share = min(1.0, max_rows / max(1, clean.count()))
    chosen = clean.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(  # bounded by max_rows
        F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(parts)).alias("part"), "text", F.col("label").cast("int"))
    found = (rows.groupBy("part").applyInArrow(lambda t: _train_part(t, passes), "bucket int, weight double")
             .groupBy("bucket").agg((F.sum("weight") / parts).alias("weight")).toPandas())
    weights = np.zeros(BUCKETS + 1)
    weights[found["bucket"].to_numpy(np.int64)] = found["weight"]
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """`docs` with the column `score`: 0 to 1, higher where the text looks more like those labelled 1.

    A null or empty text gets the score of the constant alone. Every row keeps all its other
    columns; a column named `score` is replaced.
    """
    docs = docs.drop("score")
    at = docs.columns.index("text")
    single = weights.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, sizes = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for buckets, row in _ngrams(batch.column(at)):
                sums += np.bincount(row, single[buckets], batch.num_rows)
                sizes += np.bincount(row, minlength=batch.num_rows)
            odds = sums / np.sqrt(np.maximum(sizes, 1)) + weights[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))],
                                             names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)
