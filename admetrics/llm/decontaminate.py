"""Benchmark decontamination: find documents that hold benchmark passages, word for word or reworded.

Benchmark passages are weighted by how rare their words are in the whole corpus, and a randomised
singular value decomposition gives them a latent space. Every window of every document is placed
in that space. Windows close to a passage are compared with it word by word: by their longest common
subsequence and, where that leaves doubt, by whether the passage's answer, its end, is there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admetrics.llm import words

PASSAGE = 64  # words; windows are twice as long, so each passage lies whole in one of them
RANK = 256  # passages are decomposed in blocks of as many, so no passage gets lost in a space too small
FEW_WORDS = 8
ANSWER_WORDS = 8
LEAST_WEIGHT = 0.1


class Reference(NamedTuple):
    """Benchmark passages in latent spaces, one for each block of passages."""

    terms: np.ndarray  # ascending word hashes
    weights: np.ndarray
    spaces: list[tuple[np.ndarray, np.ndarray]]  # terms x rank, passages x rank
    items: list[int]
    passages: list[np.ndarray]  # the word hashes of each passage


def _word_counts(docs: DataFrame, terms: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of texts, and in how many of them each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for block in words.word_blocks(pc.utf8_lower(batch.column(0))):
                at, known = _lookup(terms, block.hashes)
                row = np.repeat(np.arange(len(block.rows) - 1), np.diff(block.rows))[known]
                found[:-1] += np.bincount(np.unique(row * len(terms) + at[known]) % len(terms), minlength=len(terms))
            found[-1] += batch.num_rows
        yield pa.record_batch([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], names=["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(terms) + 1, np.int64)
    out[rows["term"].to_numpy(np.int64)] = rows["n"]
    return int(out[-1]), out[:-1]


def _lookup(terms: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return at, terms[at] == hashes


def _multiply(passages: DataFrame, basis: np.ndarray) -> np.ndarray:
    """A'A times `basis` (terms x rank), for the matrix A whose sparse rows are `passages` (at, weight)."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(basis)
        for batch in batches:
            for at, weight in zip(*[c.to_pylist() for c in batch.columns]):
                total[at] += np.outer(weight, np.array(weight) @ basis[at])
        used = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch([pa.array(used), pa.array(list(total[used]), pa.list_(pa.float64()))], names=["term", "row"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for term, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[term] = sums.get(term, 0) + row.values.to_numpy()
        yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array(list(sums.values()), pa.list_(pa.float64()))],
                              names=["term", "row"])

    schema = "term long, row array<double>"
    rows = passages.mapInArrow(partial, schema).repartition("term").mapInArrow(add, schema).toArrow()
    out = np.zeros_like(basis)
    if rows.num_rows:
        out[rows["term"].to_numpy()] = np.stack([r.values.to_numpy() for r in rows["row"]])
    return out


def latent_space(passages: DataFrame, terms: int, rank: int, seed: int = 7) -> np.ndarray:
    """The leading right singular vectors (terms x rank) of the sparse rows `passages` (at, weight).

    Randomised: the rows' products with random directions span the space; one more product sharpens it.
    """
    basis = np.random.default_rng(seed).standard_normal((terms, min(rank, terms)))
    for _ in range(2):
        basis, _ = np.linalg.qr(_multiply(passages, basis))
    return basis


def learn_reference(docs: DataFrame, benchmark: DataFrame) -> Reference | None:
    """Passages of `benchmark` (item_id, text) with word weights from all of `docs` (text); None without any words.

    Words of more than a tenth of all texts carry little weight, but never none: a passage that so many
    texts hold consists of such words alone. The benchmark has to fit in memory: it and its latent
    spaces are sent to every task.
    """
    spark = docs.sparkSession
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null and item_id is not null").toArrow()
    items, passages = [], []
    for block in words.word_blocks(pc.utf8_lower(rows["text"])) if rows.num_rows else ():
        for k, (a, b) in enumerate(zip(block.rows[:-1], block.rows[1:])):
            for start in range(a, b, PASSAGE):  # the last passage reaches back to be full
                items.append(rows["item_id"][block.first + k].as_py())
                passages.append(block.hashes[max(a, min(start, b - PASSAGE)):min(start + PASSAGE, b)])
    if not passages:
        return None
    terms = np.unique(np.concatenate(passages))
    total, found = _word_counts(docs, terms)
    weights = np.log((total + 1) / (found + 0.5)).clip(LEAST_WEIGHT)
    weights[found > 0.1 * total + 1] = LEAST_WEIGHT  # words of every other sentence tell little
    spaces = []
    for first in range(0, len(passages), RANK):
        sparse = [np.unique(np.searchsorted(terms, p)) for p in passages[first:first + RANK]]
        matrix = spark.createDataFrame([(at.tolist(), weights[at].tolist()) for at in sparse], "at array<long>, weight array<double>")
        space = latent_space(matrix, len(terms), RANK)
        spaces.append((space.astype(np.float32), np.stack([weights[at] @ space[at] for at in sparse]).astype(np.float32)))
    return Reference(terms, weights.astype(np.float32), spaces, items, passages)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest common subsequence, by one bit for each element of `a`."""
    places: dict[int, int] = {}
    for k, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << k
    full = state = (1 << len(a)) - 1
    for y in b.tolist():
        same = state & places.get(y, 0)
        state = ((state + same) | (state - same)) & full
    return len(a) - state.bit_count()


def _compare(passage: np.ndarray, window: np.ndarray, sure: float, likely: float) -> float:
    """The share of the passage that the window has in order, or 0 if that is no leak.

    The words have to lie within twice the passage's length. A passage of a few words counts only word for word.
    """
    size, best = len(passage), 0.0
    if size <= FEW_WORDS:
        runs = np.lib.stride_tricks.sliding_window_view(window, size) if len(window) >= size else window[:0, None]
        return float((runs == passage).all(axis=1).any())
    if common_subsequence(passage, window) < likely * size:
        return 0.0
    answer, step = passage[-ANSWER_WORDS:], size // 2
    for start in range(0, max(1, len(window) - 2 * size + step), step):
        part = window[start:start + 2 * size]
        share = common_subsequence(passage, part) / size
        if share >= sure or share >= likely and common_subsequence(answer, part) >= sure * len(answer):
            best = max(best, share)
    return best


def _leaks(block: words.Block, reference: Reference, close: float, sure: float, likely: float) -> Iterator[tuple[int, int, float]]:
    """(row, item, share) of every leak in a block of texts."""
    at, known = _lookup(reference.terms, block.hashes)
    weight = np.where(known, reference.weights[at], 0)
    halves = [np.arange(a, b, PASSAGE) for a, b in zip(block.rows[:-1], block.rows[1:])]
    row = np.repeat(np.arange(len(halves)), list(map(len, halves)))
    starts = np.concatenate([np.empty(0, np.int64), *halves]).astype(np.int64)
    if not len(starts):
        return
    ends = np.minimum(starts + 2 * PASSAGE, block.rows[row + 1])
    sums = np.concatenate([[0], np.cumsum(weight.astype(np.float64) ** 2)])
    energy = sums[ends] - sums[starts]
    first = 0
    for space, placed in reference.spaces:
        lengths = (placed ** 2).sum(axis=1)
        able = np.flatnonzero(energy >= close * lengths[lengths > 0].min(initial=np.inf))
        for some in np.array_split(able, len(able) // 256 + 1):
            if not len(some):
                continue
            vectors = np.stack([weight[a:b][w] @ space[at[a:b][w]] for a, b in zip(starts[some], ends[some])
                                for w in [weight[a:b] > 0]])
            # cosine, but a window with less than a passage's weight counts as if it had it
            norms = np.sqrt(np.maximum(lengths, 1e-9))
            sizes = np.maximum(norms, np.minimum(np.linalg.norm(vectors, axis=1)[:, None], 2 * norms))
            for w, p in zip(*np.nonzero((vectors @ placed.T) / norms / sizes >= close)):
                a, b = starts[some[w]], ends[some[w]]
                share = _compare(reference.passages[first + p], block.hashes[a:b], sure, likely)
                if share:
                    yield int(row[some[w]]), reference.items[first + p], share
        first += len(placed)


def find_leaks(docs: DataFrame, reference: Reference | None, close: float = 0.35, sure: float = 0.8,
               likely: float = 0.6) -> DataFrame:
    """`docs` with the column `leaks`: (item_id, share) of every benchmark item that a row's text holds.

    A window is compared with passages whose latent cosine is at least `close`. It holds one if it
    has `sure` of its words in order, or `likely` of them and its answer; items of up to 8 words must stand there word
    for word. Null and empty texts have
    no leaks. Every row keeps its other columns; a column named `leaks` is replaced.
    """
    docs = docs.drop("leaks")
    at = docs.columns.index("text")
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())]))
    schema = docs.withColumn("leaks", F.lit(None).cast("array<struct<item_id:long,share:double>>")).schema
    shared = docs.sparkSession.sparkContext.broadcast(reference)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks: list[dict[int, float]] = [{} for _ in range(batch.num_rows)]
            for block in words.word_blocks(pc.utf8_lower(batch.column(at))) if shared.value else ():
                for row, item, share in _leaks(block, shared.value, close, sure, likely):
                    own = leaks[block.first + row]
                    own[item] = max(share, own.get(item, 0.0))
            rows = [[{"item_id": i, "share": s} for i, s in sorted(own.items())] for own in leaks]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], names=schema.names)

    return docs.mapInArrow(find, schema)
