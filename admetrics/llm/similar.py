"""Near-duplicate documents by the Jaccard similarity of their word n-grams, without missing a pair.

Two sets that are similar enough share a token among the first few of each, under any order of all
tokens. Documents are therefore joined on those few tokens of an order that puts rare ones first. Of
each pair, the beginnings of both sets under a second order show how many tokens only one of them has
at least, which rules out nearly all unrelated pairs. The others are gathered into groups, each document
travels to its group once, and the whole sets are compared there. Tokens with many documents, as in large families of copies, never give pairs: their
documents form one group, which is compared in tiles of bounded size, at first only with a leading part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from admetrics.llm import words
from admetrics.llm.graph import components
from admetrics.llm.tables import settled, stored

COUNTERS = 1 << 22  # only the order of tokens depends on it, not the result
COUNTED_TOGETHER = 1 << 12
RANK_BITS = 41  # of a token's rank tell equally common tokens apart
HOT_TOKEN = 512  # documents; these tokens are never gathered in one task
PAIRED_DOCUMENTS = 64
TILE = 1024
BROADCAST_ROWS = 1 << 20  # of a few numbers each


def _narrow(table: DataFrame) -> DataFrame:
    """A stored table of a few numbers a row, sent to every task if it is small; otherwise joins shuffle both sides."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _set_blocks(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ascending distinct n-gram hashes of some texts after one another, and where each text's begin and end."""
    for block in words.word_blocks(texts):
        tokens, sets = words.shingles(block.hashes, size), []
        rows = block.rows.tolist()
        for a, b in zip(rows[:-1], rows[1:]):
            own = np.sort(tokens[a:b - size + 1] if b - a >= size else words.shingles(block.hashes[a:b], size))
            sets += own[:1], own[1:][own[1:] != own[:-1]]
        yield np.concatenate(sets), np.cumsum([0, *map(len, sets)])[::2]


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The ascending distinct n-gram hashes of each text."""
    for tokens, ends in _set_blocks(texts, size):
        yield from np.split(tokens, ends[1:-1])


def _set_ids(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 63-bit hash of each set, -1 for empty ones."""
    sizes = np.diff(ends)
    ids, full = np.full(len(sizes), -1, np.int64), sizes > 0
    if full.any():
        totals = np.add.reduceat(words.mix(tokens, 11), ends[:-1][full]) ^ sizes[full].astype(np.uint64)
        ids[full] = (words.mix(totals) >> np.uint64(1)).astype(np.int64)
    return ids


def token_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How common tokens are, counted over all texts: a token's first bits name its counter.

    Rare tokens share counters, which all hold about as much from them; that much is taken off. Tokens of many
    documents stand out. This only decides in which order tokens are looked at: any order finds the same pairs,
    and a better one finds them faster.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            counters = [_counter(tokens) for tokens, _ in _set_blocks(batch.column(0).unique(), size)]
            total += np.bincount(np.concatenate([np.empty(0, np.int64), *counters]), minlength=COUNTERS)
        parts = total.reshape(-1, COUNTED_TOGETHER)
        packed = [part.astype(np.min_scalar_type(part.max())).tobytes() for part in parts]
        yield pa.record_batch([pa.array(range(len(parts)), pa.int32()), pa.array(packed, pa.binary())], names=["part", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, f"u{len(c) // COUNTED_TOGETHER}").astype(np.int64) for c in rows["counts"].to_pylist())
        return pa.table({"part": rows["part"][:1], "counts": pa.array([total.astype(np.uint32).tobytes()], pa.binary())})

    kind = "part int, counts binary"
    sums = docs.select("text").mapInArrow(count, kind).groupBy("part").applyInArrow(add, kind)
    counts = np.zeros((COUNTERS // COUNTED_TOGETHER, COUNTED_TOGETHER), np.int64)
    for part, own in sums.collect():  # COUNTERS numbers, however many texts there are
        counts[part] = np.frombuffer(own, np.uint32)
    return np.maximum(counts.ravel() - int(np.median(counts)), 0).astype(np.uint32)


def _counter(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(65 - COUNTERS.bit_length())).astype(np.int64)


def _ranks(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A number for each token that is lower for rarer ones and stands for the token from then on.

    Tokens that share a number only add candidates.
    """
    level = np.minimum(counts[_counter(tokens)], (1 << 63 - RANK_BITS) - 1).astype(np.uint64)
    return level << np.uint64(RANK_BITS) | words.mix(tokens, 1) >> np.uint64(64 - RANK_BITS)


def _least(values: np.ndarray, length: int) -> np.ndarray:
    """The `length` least values, the greatest of them last."""
    return np.partition(values, length - 1)[:length]


def _lowest(hashes: np.ndarray, length: int) -> np.ndarray:
    """The `length` lowest of a set's short hashes, the highest last; if these are all, the highest possible number follows."""
    return _least(hashes, length) if len(hashes) > length else np.append(hashes, np.uint64(2**31 - 1))


def _lists(arrays: list[np.ndarray], kind: type) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, kind), *arrays]).astype(kind)))


def set_profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, node, size, first, lowest): each document's set id, its rarest tokens and its lowest short hashes.

    Documents with equal sets have the same node; within a batch only one of them carries tokens, and
    never a row without a doc_id, as that has no links.
    """
    counts = docs.sparkSession.sparkContext.broadcast(token_counts(docs, size))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.uint64)
        for batch in batches:
            nodes, sizes, first, lowest, seen = [], [], [], [], set()
            linked = iter(batch.column(0).is_valid().to_pylist())
            for tokens, ends in _set_blocks(batch.column(1), size):
                ranks, hashes, own = _ranks(tokens, counts.value), words.mix(tokens, 2) >> np.uint64(33), _set_ids(tokens, ends).tolist()
                for node, a, b in zip(own, ends[:-1].tolist(), ends[1:].tolist()):
                    new = next(linked) and node >= 0 and node not in seen
                    length = b - a - (percent * (b - a) + 99) // 100 + 1  # similar sets share one of so many
                    first.append(_least(ranks[a:b], length) if new else none)
                    lowest.append(_lowest(hashes[a:b], 2 * length) if new else none)
                    if new:
                        seen.add(node)
                nodes += own
                sizes += np.diff(ends).tolist()
            yield pa.record_batch([batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                                   _lists(first, np.int64), _lists(lowest, np.int32)],
                                  names=["doc_id", "node", "size", "first", "lowest"])

    return docs.select("doc_id", "text").mapInArrow(profile, "doc_id long, node long, size long, first array<long>, lowest array<int>")


def _may_be_similar(percent: int) -> Column:
    """Whether sets of `size_a` and `size_b` tokens can be similar, by their lowest short hashes `low_a` and `low_b`.

    Below the end of both lists, a hash in one list only belongs to a token that the other set lacks.
    """
    end = F.least(F.element_at("low_a", -1), F.element_at("low_b", -1))
    apart = [F.size(F.filter(F.array_except(own, other), lambda x: x < end)) for own, other in (("low_a", "low_b"), ("low_b", "low_a"))]
    return (100 + percent) * (apart[0] + apart[1]) <= (100 - percent) * (F.col("size_a") + F.col("size_b"))


def candidate_edges(profiles: DataFrame, percent: int) -> DataFrame:
    """(a, b): edges that connect all documents which may be similar, directly or through others."""
    spark = profiles.sparkSession
    known = profiles.where("doc_id is not null and size(first) > 0")
    same, hot = Window.partitionBy("token"), F.lit(HOT_TOKEN << RANK_BITS)
    common = known.where(F.element_at("first", -1) >= hot).select(F.explode("first").alias("token"), "node").where(F.col("token") >= hot)
    hubs = common.groupBy("token").agg(F.min("node").alias("hub"))
    gathered = common.join(hubs, "token").where("hub < node").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    entries = known.select(F.explode("first").alias("token"), "node", "size").where(F.col("token") < hot)
    shared = settled(spark, lambda: entries.withColumns({
        "hub": F.min("node").over(same), "_last": F.max("node").over(same), "n": F.count("*").over(same)
    }).where("hub < _last").drop("_last"), "shared_tokens")
    few = shared.where(F.col("n") <= PAIRED_DOCUMENTS).select("token", "node", "size")
    other = few.select("token", F.col("node").alias("b"), F.col("size").alias("size_b"))
    near = (F.col("node") < F.col("b")) & (100 * F.least("size", "size_b") >= percent * F.greatest("size", "size_b"))
    pairs = stored(spark, few.join(other, "token").where(near).select(F.col("node").alias("a"), "b").distinct(), "token_pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    carriers = stored(spark, known.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(paired, "node"), "paired_sets")
    hashes = stored(spark, known.select("doc_id", "node", "size", "lowest").join(_narrow(carriers), ["doc_id", "node"], "left_semi"), "lowest_hashes")
    left, right = [hashes.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col("lowest").alias(f"low_{side}")) for side in "ab"]
    passed = pairs.join(left, "a").join(right, "b").where(_may_be_similar(percent))
    many = shared.where((F.col("n") > PAIRED_DOCUMENTS) & (F.col("node") != F.col("hub")))
    wide = gathered.unionByName(many.select(F.col("hub").alias("a"), F.col("node").alias("b"))).distinct()
    return passed.select("a", "b").unionByName(wide)


def _link(rows: pa.Table, size: int, percent: int) -> pa.Table:
    """(a, b): a link from each set of a tile to the least one that it is connected with in the tile.

    `rows` (node, known, text) hold a text of each set; sets with the same `known` class are connected already.
    """
    found = {}
    for node, known, tokens in zip(rows["node"].to_pylist(), rows["known"].to_pylist(), _sets(rows["text"], size)):
        if _set_ids(tokens, np.array([0, len(tokens)]))[0] == node:  # another text may share the document's id
            found[node] = known, tokens
    if not found:
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    nodes = np.array(sorted(found))
    sets = [found[node][1] for node in nodes.tolist()]
    _, first, which = np.unique([found[node][0] for node in nodes.tolist()], return_index=True, return_inverse=True)
    root, sizes = first[which], np.array([len(s) for s in sets])
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    before, mark = root.copy(), np.zeros(len(names), np.int32)
    for i in range(len(nodes)):
        open_ = (root != root[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        if not open_[i + 1:].any():
            continue
        own = flat[begins[i]:begins[i] + sizes[i]]
        mark[own] = 1
        common = np.add.reduceat(mark[flat], begins)
        mark[own] = 0
        linked = np.flatnonzero(open_ & (100 * common >= percent * (sizes + sizes[i] - common)))
        if len(linked):
            joined = np.append(root[linked], root[i])
            root[np.isin(root, joined)] = joined.min()
    moved = root != before
    return pa.table({"a": nodes[root[moved]], "b": nodes[before[moved]]})


def verified_links(docs: DataFrame, nodes: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b): links between similar sets that connect each class of them.

    `nodes` (node, first_id) names a document with each set, `groups` (node, component) the candidates. A
    group of more than a tile is dealt into blocks. Each is first compared within itself and with the group's
    leading block, which connects families of copies; then only blocks with sets that are still apart are compared.
    """
    spark = docs.sparkSession
    members = groups.join(nodes, "node").select("node", "component", F.col("first_id").alias("doc_id"))
    large = stored(spark, members.groupBy("component").agg(F.ceil(F.count("*") / TILE).alias("blocks")).where("blocks > 1"), "large_groups")
    dealt = stored(spark, members.join(large, "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))), "dealt_sets")
    texts = stored(spark, docs.select("doc_id", "text").join(_narrow(dealt), "doc_id").select(
        "node", "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block"), "text"), "candidate_texts")
    tiles = F.when(F.col("block") == 0, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))

    def link(rows: DataFrame, *tile: str) -> DataFrame:
        return rows.select(*tile, "node", "known", "text").groupBy(*tile).applyInArrow(lambda t: _link(t, size, percent), "a long, b long")

    near = stored(spark, link(texts.withColumn("known", F.col("node")).withColumn("tile", F.explode(tiles)), "component", "tile"), "first_links")
    if large.isEmpty():
        return near
    classes = components(near, "first_classes").withColumnRenamed("component", "known")
    apart = texts.where("blocks > 1").select("component", "node").distinct().join(classes, "node", "left").withColumn("known", F.coalesce("known", "node"))
    counts = stored(spark, apart.groupBy("component", "known").agg(F.count("*").alias("n")), "class_sizes")
    several = counts.groupBy("component").agg(F.count("*").alias("classes"), F.sum(F.when(F.col("n") < TILE, F.col("n"))).alias("rest")).where("classes > 1")
    own = F.col("n") >= TILE  # a class of its own blocks; smaller ones share blocks
    parts = F.greatest(F.lit(1), F.ceil(F.when(own, F.col("n")).otherwise(F.col("rest")) / TILE))
    placed = apart.join(counts, ["component", "known"]).join(several, "component").select(
        "component", "node", "known", F.when(own, F.col("known")).alias("whole"),
        F.pmod(F.when(own, F.xxhash64("node")).otherwise(F.xxhash64("known")), parts).alias("part"))
    placed = stored(spark, placed.withColumn("block", F.xxhash64("whole", "part")), "later_blocks")
    blocks = placed.select("component", "block", "whole").distinct()
    other = blocks.select("component", F.col("block").alias("right"), F.col("whole").alias("other"))
    pairs = blocks.join(other, "component").where("block <= right and (whole is null or other is null or whole <> other)").select(
        "component", F.col("block").alias("left"), "right")
    both = pairs.withColumn("block", F.explode(F.array_distinct(F.array("left", "right"))))
    later = placed.join(both, ["component", "block"]).select("node", "component", "known", "left", "right")
    return near.unionByName(link(later.join(texts.where("blocks > 1").select("node", "text"), "node"), "component", "left", "right"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text).

    A document's set holds its distinct runs of `size` words, A-Z lower-cased, parted by ASCII white
    space; with fewer words it holds the whole text as one run. Documents are linked if their sets
    have at least `percent` percent of their union in common, and `component_id` is the smallest
    doc_id that links reach. A null or empty text has no set and no links. A row without a doc_id
    can't be linked and has a null component. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(spark, set_profiles(docs, size, percent), "set_profiles")
    nodes = stored(spark, profiles.where("doc_id is not null and size > 0").groupBy("node", "size").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "distinct_sets")
    groups = settled(spark, lambda: components(candidate_edges(profiles, percent), "candidates"), "candidate_groups")
    links = settled(spark, lambda: verified_links(docs, nodes.select("node", "first_id"), groups, size, percent), "links")
    classes = components(links, "classes")
    member = nodes.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = member.groupBy("component").agg(F.min("first_id").alias("component_id"), F.sum("copies").alias("copies"))
    several = stored(spark, member.drop("copies").join(least.where("copies > 1"), "component").select("node", "component_id"), "similar_sets")
    return profiles.select("doc_id", "node", F.col("size").alias("n_shingles")).join(several, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
