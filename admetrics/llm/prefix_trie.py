"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

Conversations are sorted as sequences of turn hashes, so those that begin alike are neighbours. Each task
folds blocks of neighbours: it takes the edges between them by descending length of the common beginning and
joins the two sides in a union-find, so every merge creates or extends the node at which they branch. Nodes
that can't have members outside a block are finished there. What remains of a block is its contracted forest:
the nodes along its first and its last conversation, each with the totals of what was finished below it.
Those few chains are folded in the same way across all blocks.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from admetrics.llm.tables import stored

HASH_BYTES = 16
BLOCK_TURNS = 1 << 18
_BLOCKS = 1 << 30  # more than a partition has blocks
NO_ENDS = hashlib.sha256().hexdigest()
_NODE = [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
         ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())]
_TOTALS = pa.struct([("depth", pa.int64()), ("members", pa.int64()), ("least", pa.int64()), ("children", pa.int64()),
                     ("leaves", pa.int64()), ("saved", pa.int64())])
#: Folded blocks hold three kinds of rows: nodes, chains (with a key) and conversations that end at an open node (with ids).
BLOCKS = pa.schema([*_NODE, ("chain", pa.int64()), ("key", pa.binary()), ("sizes", pa.list_(pa.int64())), ("totals", pa.list_(_TOTALS)),
                    ("ids", pa.string())])
NODES = pa.schema([*_NODE, ("chains", pa.list_(pa.int64()))])


@dataclass(slots=True)
class Totals:
    """What is known of a node: its members, the least of them, its finished children's subtrees, and a digest of
    the conversations that end there."""

    members: int = 0
    least: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None

    def add(self, other: Totals) -> None:
        self.members += other.members
        if self.least is None or other.least is not None and other.least < self.least:
            self.least = other.least
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends


@dataclass(slots=True)
class Chain:
    """A sequence of turns: their hashes, the length of each one's text, and totals at some of its depths."""

    key: bytes
    sizes: list[int]
    totals: dict[int, Totals]
    names: list[int] = field(default_factory=list)


@dataclass(slots=True)
class Tree:
    """A component of neighbours: its top node's depth and totals, and totals that wait further up."""

    chain: Chain
    depth: int
    top: Totals
    above: dict[int, Totals]
    names: list[int]
    orphans: list[dict] = field(default_factory=list)
    open: bool = False


def common_depth(a: bytes, b: bytes) -> int:
    """How many turns two sequences begin with in common."""
    return len(os.path.commonprefix([a, b])) // HASH_BYTES if a[:HASH_BYTES] == b[:HASH_BYTES] else 0


def fold(chains: list[Chain], whole: bool) -> tuple[list[dict], list[dict[int, Totals]]]:
    """Build the trie of sorted distinct `chains`; returns its finished nodes and the totals of its open ones.

    Unless the chains are the `whole` input, nodes along the first and the last one stay open; those on both
    count to the first. A finished node below an open one has no parent_conv_id yet; its `chain` is then 0 below
    the first chain, 1 below the last. Each finished node lists the names of the `chains` through it.
    """
    finished, opened = [], [{}, {}]
    trees = []
    for i, c in enumerate(chains):
        depth, above = len(c.sizes), dict(c.totals)
        trees.append(Tree(c, depth, above.pop(depth, Totals()), above, list(c.names), open=not whole and i in (0, len(chains) - 1)))
    root = list(range(len(chains)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def close(tree: Tree, last: bool) -> Totals:
        """Finish or record the top node, and give what it adds to the node above."""
        top, depth = tree.top, tree.depth
        if tree.open:
            opened[last][depth] = top
            for node in tree.orphans:
                node["chain"] = int(last)
            tree.orphans = []
            return Totals()
        size = tree.chain.sizes[depth - 1] if depth else 0
        node = {"conv_id": top.least, "depth": depth, "parent_conv_id": None, "n_convs": top.members, "n_children": top.children,
                "n_leaves": top.leaves if top.children else 1, "saved_tokens": top.saved + (top.members - 1) * size,
                "ends_sha256": top.ends or NO_ENDS, "chains": list(tree.names), "chain": None}
        for child in tree.orphans:
            child["parent_conv_id"] = top.least
        finished.append(node)
        tree.orphans = [node]
        return Totals(top.members, top.least, 1, node["n_leaves"], node["saved_tokens"])

    def raise_to(i: int, depth: int) -> None:
        tree = trees[i]
        while tree.depth > depth:
            carried = close(tree, last=i == len(chains) - 1 and i > 0)
            tree.depth -= 1
            tree.top = tree.above.pop(tree.depth, None) or Totals()
            tree.top.add(carried)

    edges = sorted(((common_depth(a.key, b.key), i) for i, (a, b) in enumerate(zip(chains, chains[1:]))), key=lambda e: -e[0])
    for depth, i in edges:
        a, b = find(i), find(i + 1)
        raise_to(a, depth)
        raise_to(b, depth)
        keep, gone = (a, b) if trees[a].open or not trees[b].open else (b, a)
        one, other = trees[keep], trees[gone]
        one.top.add(other.top)
        if len(one.above) < len(other.above):
            one.above, other.above = other.above, one.above
        for d, totals in other.above.items():
            one.above.setdefault(d, Totals()).add(totals)
        for part in ("names", "orphans"):
            short, long = sorted((getattr(one, part), getattr(other, part)), key=len)
            long += short
            setattr(one, part, long)
        root[gone] = keep
        trees[gone] = None
    if chains:
        end = find(0)
        raise_to(end, 0)
        close(trees[end], last=end == len(chains) - 1 and end > 0)
    return finished, opened


def _fold_block(rows: list[tuple[int, bytes, list[int]]], name: int) -> list[dict]:
    """Fold neighbouring conversations (conv_id, key, sizes); `name` and the number after it name the open chains."""
    chains, out = [], []
    first, last = rows[0][1], rows[-1][1]
    for key, own in groupby(rows, key=lambda r: r[1]):
        own = list(own)
        depth, ids = len(own[0][2]), ",".join(str(r[0]) for r in own)
        along = 0 if first.startswith(key) else 1 if last.startswith(key) else None
        if along is not None:
            out.append({"chain": name + along, "depth": depth, "ids": ids})
        digest = hashlib.sha256(ids.encode()).hexdigest() if along is None else None
        chains.append(Chain(key, own[0][2], {depth: Totals(len(own), own[0][0], ends=digest)}))
    finished, opened = fold(chains, whole=False)
    for node in finished:
        if node["chain"] is not None:
            node["chain"] += name
    for k, chain in enumerate((chains[0], chains[-1])[:len(chains)]):
        totals = [{"depth": d, "members": t.members, "least": t.least, "children": t.children, "leaves": t.leaves, "saved": t.saved}
                  for d, t in opened[k].items()]
        out.append({"chain": name + k, "key": chain.key, "sizes": chain.sizes, "totals": totals})
    return out + finished


def fold_blocks(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """Fold a partition of sorted conversations (conv_id, key, sizes), some turns at a time."""
    name, rows, turns = TaskContext.get().partitionId() * _BLOCKS, [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            rows.append(row)
            turns += 1 + len(row[2])
            if turns >= block_turns:
                yield pa.RecordBatch.from_pylist(_fold_block(rows, name), BLOCKS)
                name, rows, turns = name + 2, [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(_fold_block(rows, name), BLOCKS)


def fold_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the chains of all blocks: two for each, however many conversations it holds."""
    chains: dict[bytes, Chain] = {}
    for batch in batches:
        for row in batch.to_pylist():
            chain = chains.setdefault(row["key"], Chain(row["key"], row["sizes"], {}))
            chain.names.append(row["chain"])
            for t in row["totals"]:
                chain.totals.setdefault(t.pop("depth"), Totals()).add(Totals(**t))
    nodes, _ = fold([chains[key] for key in sorted(chains)], whole=True)
    yield pa.RecordBatch.from_pylist(nodes, NODES)


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over its sorted pieces of ids, which are never held together."""
    node, digest = None, None
    for batch in batches:
        done = []
        for conv_id, depth, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if (conv_id, depth) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256()
            digest.update(ids.encode())
        yield _digests(done)
    yield _digests([(*node, digest.hexdigest())] if node else [])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"conv_id": c, "depth": d, "ends": e} for c, d, e in rows],
                                      pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends", pa.string())]))


def turn_sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, key, sizes): each conversation's turn hashes, one after the other, and the lengths of its texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", role.alias("role"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("hash"),
                 F.length(text).cast("long").alias("size")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), True)
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return whole.select("conv_id", F.unhex(F.array_join("said.hash", "")).alias("key"), F.col("said.size").alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    A node of depth d stands for the first d turns, of equal role and text, of its `n_convs` members; `conv_id`
    is the smallest of them, and the node of depth 0 has all conversations. `parent_conv_id` names the node one
    turn shorter, `n_leaves` counts the nodes without children in the subtree, itself included, and
    `saved_tokens` adds up what is saved there by storing each node's last text once, in characters.
    `ends_sha256` digests the ids of the members that end at the node, ascending and joined by commas.

    Turns are ordered by number, null first, then by role; a null role or text is empty, and a repeated row is a
    turn of its own. `conversations` (conv_id) may list conversations without any turn. Rows without a conv_id
    belong to none. No conversations give no rows. Other columns are ignored. A task holds about `block_turns`
    turns at a time, and at least one conversation.
    """
    spark = turns.sparkSession
    sequences = stored(spark, turn_sequences(turns, conversations), "turn_sequences")
    ordered = sequences.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    blocks = stored(spark, ordered.mapInArrow(partial(fold_blocks, block_turns=block_turns), from_arrow_schema(BLOCKS)), "conversation_blocks")
    chains = blocks.where("key is not null").select("chain", "key", "sizes", "totals")
    shared = stored(spark, chains.repartition(1).mapInArrow(fold_chains, from_arrow_schema(NODES)), "shared_beginnings")
    through = shared.select(F.explode("chains").alias("chain"), "depth", "conv_id")
    pieces = blocks.where("ids is not null").select("chain", "depth", "ids").join(through, ["chain", "depth"])
    ends = pieces.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "chain").select("conv_id", "depth", "ids").mapInArrow(
        _digest_ids, "conv_id long, depth long, ends string")
    columns = [name for name, _ in _NODE]
    top = shared.join(ends, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends", "ends_sha256"))
    nodes = blocks.where("n_convs is not null")
    below = nodes.where("chain is not null").drop("parent_conv_id").join(
        through.select("chain", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id")), ["chain", "depth"])
    return nodes.where("chain is null").select(columns).unionByName(below.select(columns)).unionByName(top.select(columns))
