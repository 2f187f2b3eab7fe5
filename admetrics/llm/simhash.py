"""Near-duplicate documents by SimHash: fingerprints of 64 bits that differ in a few of them.

Two fingerprints that differ in at most `radius` bits agree wholly in some of the parts that 64 bits are
cut into. Equal parts name a bucket, and only fingerprints of one bucket are compared: each bucket's
fingerprints grow a BK-tree, in which a node's children are keyed by their Hamming distance to it, and a
search follows only keys within the radius of the distance just measured. Trees travel to tasks in shards
of bounded size; a bucket too large for one tree is split into several, each searched by all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admetrics.llm import words
from admetrics.llm.graph import components
from admetrics.llm.tables import stored

TREE_SIZE = 1 << 14
SHARD_SIZE = 1 << 16
BUCKET_SIZE = 512  # expected fingerprints in a bucket; more parts are used beyond it
SEARCH_STEP = 1 << 21
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, fingerprint) for every row: a bit is set if more than half of the text's word n-grams set it.

    N-grams are joined by spaces, A-Z lower-cased, and hashed by XXH64 with seed 42; repeats count again.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            found = np.zeros(batch.num_rows, np.uint64)
            for block in words.word_blocks(batch.column(1)):
                text, begins, offsets = words.single_spaced(block, np.ones(len(block.starts), bool))
                text, ends = _LOWER[text].tobytes(), begins + block.ends - block.starts
                counts = np.diff(block.rows)
                own = np.minimum(counts, size)
                grams = counts - own + (own > 0)
                total = np.concatenate([[0], np.cumsum(grams)])
                first = np.arange(total[-1]) + np.repeat(block.rows[:-1] - total[:-1], grams)
                last = first + np.repeat(own, grams) - 1
                hashes = np.fromiter((digest(text[a:b], 42) for a, b in zip(begins[first].tolist(), ends[last].tolist())), np.uint64, len(first))
                rows = np.flatnonzero(grams)
                if len(rows):
                    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    ones = np.add.reduceat(bits, total[rows], axis=0, dtype=np.int64)
                    found[block.first + rows] = np.packbits(2 * ones > grams[rows, None], axis=1, bitorder="little").view("<u8")[:, 0]
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, fingerprint long")


def bucket_masks(count: int, radius: int) -> list[int]:
    """Bits of a fingerprint that name its buckets: two within `radius` bits agree on at least one mask.

    The bits are cut into a few parts more than `radius`, so many that `count` fingerprints fill small
    buckets, and each choice of parts that may agree gives a mask.
    """
    parts = radius + 1
    while count >> (64 * (parts - radius) // parts) > BUCKET_SIZE and parts < 2 * radius:
        parts += 1
    edges = [64 * k // parts for k in range(parts + 1)]
    return [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen) for chosen in combinations(range(parts), parts - radius)]


class Forest:
    """BK-trees over the fingerprints of many buckets, grown and searched for all of them at once."""

    def __init__(self, buckets: np.ndarray, prints: np.ndarray):
        """`buckets` ascend; the first fingerprint of each is its tree's root."""
        self.prints = prints
        self.roots = np.searchsorted(buckets, buckets)
        node, waiting = self.roots.copy(), np.flatnonzero(self.roots != np.arange(len(prints)))
        codes, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(waiting):
            code = node[waiting] * 65 + np.bitwise_count(prints[waiting] ^ prints[node[waiting]])
            edge, first, which = np.unique(code, return_index=True, return_inverse=True)
            codes.append(edge)
            children.append(waiting[first])
            node[waiting] = waiting[first][which]
            waiting = np.delete(waiting, first)
        code, child = np.concatenate(codes), np.concatenate(children)
        self.children = child[np.argsort(code)]
        self.begins = np.concatenate([[0], np.cumsum(np.bincount(code, minlength=len(prints) * 65 + 1))])

    def near(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query (an index) and each fingerprint of its tree within `radius` bits, itself included."""
        found, node = [(queries[:0], queries[:0])], self.roots[queries]
        while len(queries):
            distance = np.bitwise_count(self.prints[queries] ^ self.prints[node]).astype(np.int64)
            hit = distance <= radius
            found.append((queries[hit], node[hit]))
            low = self.begins[node * 65 + np.maximum(distance - radius, 0)]
            count = self.begins[node * 65 + np.minimum(distance + radius, 64) + 1] - low
            ends = np.cumsum(count)
            node = self.children[np.arange(ends[-1]) + np.repeat(low - ends + count, count)]
            queries = np.repeat(queries, count)
        return tuple(np.concatenate(side) for side in zip(*found))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of the classes of each pair; `root` names the least member of every class."""
    while True:
        one, other = root[a], root[b]
        apart = one != other
        if not apart.any():
            return root
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root != root[root]).any():
            root = root[root]


def _links(shard: pa.Table, radius: int) -> pa.Table:
    """(a, b): each fingerprint of a shard that has near ones in its bucket, linked with one it reaches there."""
    bucket, prints = shard["bucket"].to_numpy(), shard["fingerprint"].to_numpy()
    order = np.lexsort((prints, bucket))
    bucket, prints = bucket[order], prints[order].view(np.uint64)
    forest, root = Forest(bucket, prints), np.arange(len(prints))
    sizes = np.searchsorted(bucket, bucket, side="right") - forest.roots
    step = np.cumsum(sizes) // SEARCH_STEP
    for part in np.split(np.arange(len(prints)), np.flatnonzero(np.diff(step)) + 1):
        root = _merge(root, *forest.near(part[sizes[part] > 1], radius))
    moved = np.flatnonzero(root != np.arange(len(prints)))
    return pa.table({"a": prints[root[moved]].view(np.int64), "b": prints[moved].view(np.int64)})


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b): links that connect every two of the distinct `prints` (fingerprint) within `radius` bits."""
    count = prints.count()
    masks = bucket_masks(count, radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])
    keyed = prints.select("fingerprint", F.explode(keys).alias("key"))
    large = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > TREE_SIZE).select(
        "key", F.ceil(2 * F.col("n") / TREE_SIZE).alias("trees"))
    placed = keyed.join(large, "key", "left").withColumn("trees", F.coalesce("trees", F.lit(1)))
    tiles = placed.withColumn("own", F.pmod(F.xxhash64("fingerprint", "key"), "trees")).select(
        "fingerprint", "key", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)).alias("other"))
    shards = -(-count * len(masks) // SHARD_SIZE) or 1
    return tiles.select("fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")).withColumn(
        "shard", F.pmod("bucket", F.lit(shards))).groupBy("shard").applyInArrow(lambda t: _links(t, radius), "a long, b long")


def similar_fingerprints(docs: DataFrame, size: int = 5, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs` (doc_id, text).

    `fingerprint` is the text's SimHash over runs of `size` words, parted by ASCII white space, as 16
    hexadecimal digits; a shorter text is one run. Texts are linked if their fingerprints differ in at most
    `radius` bits, and `component_id` is the smallest doc_id that links reach. A null, empty or blank text
    has the fingerprint zero and links like any other. A row without a doc_id can't be linked and has a null
    component. Repeated rows give a row each; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(spark, fingerprints(rows, size), "fingerprints")
    prints = stored(spark, found.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    links = stored(spark, near_links(prints.select("fingerprint"), radius), "fingerprint_links")
    member = prints.join(components(links, "fingerprint_classes").withColumnRenamed("node", "fingerprint"), "fingerprint")
    least = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = stored(spark, member.join(least, "component").select("fingerprint", "component_id").unionByName(
        prints.join(member, "fingerprint", "left_anti").select("fingerprint", F.col("first_id").alias("component_id"))), "fingerprint_components")
    return found.join(known, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
