"""The prefix trie, near fingerprints and periodic runs against brute-force versions, on rows made up here."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from admetrics.llm import prefix_trie, queries, repeats, simhash
from admetrics.session import configure

DOCS = "doc_id long, text string"
TURNS = "conv_id long, turn int, role string, text string"


def frame(spark, rows, schema=DOCS):
    return configure(spark).createDataFrame(rows, schema)


def trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, leaves, saved, out = {}, {}, {}, {}, []
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for node in sorted(members, key=len, reverse=True):
        own = children.get(node, [])
        children.setdefault(node[:-1], []).extend([node] if node else [])
        leaves[node] = sum(leaves[c] for c in own) or 1
        saved[node] = sum(saved[c] for c in own) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(own),
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_turns", [1, 12, 1 << 18])
def test_trie_of_conversations(spark, block_turns):
    pick, said = random.Random(4), {}
    for conv_id in range(120):  # made-up turns; a third of all conversations are copies of one
        length = pick.randint(0, 6)
        said[conv_id] = [("user" if k % 2 else "bot", pick.choice("ab")) for k in range(length)] if conv_id % 3 else [("user", "né")] * 3
    said[500] = [("", "")] + [("user", "long")] * 40
    rows = [(c, k, role or None, text or None) for c, turns in said.items() for k, (role, text) in enumerate(turns)]
    rows = [(c, None if k == 0 else k, role, text) for c, k, role, text in rows] + [(None, 1, "user", "lost")]
    pick.shuffle(rows)
    turns = frame(spark, rows, TURNS).withColumn("key", F.lit("clash"))
    ids = frame(spark, [(c,) for c in said] + [(None,), (1,)], "conv_id long")
    found = prefix_trie.prefix_trie(turns, ids, block_turns).collect()
    assert sorted(map(tuple, found), key=str) == trie(said)


def test_trie_of_repeated_turns_and_of_nothing(spark):
    twice = frame(spark, [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")], TURNS)
    found = {(r["conv_id"], r["depth"]): (r["n_convs"], r["saved_tokens"]) for r in prefix_trie.prefix_trie(twice).collect()}
    assert found == {(1, 0): (2, 1), (1, 1): (2, 1), (1, 2): (1, 0)}
    assert prefix_trie.prefix_trie(twice.where("false")).count() == 0


def test_fingerprints_and_their_classes(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 16)  # small trees: large buckets are split
    pick = random.Random(8)
    base = [f"w{pick.random()}" for _ in range(400)]
    rows = [(None, "A b"), (90, None), (91, ""), (92, " \n\t "), (93, "a  B"), (94, "x" * 200_000), (95, "a b\x0bc d é"), (96, " ".join(base * 40))]
    for i in range(150):  # a large family of near copies, and as many others
        own = list(base)
        for _ in range(pick.randint(0, 12)):
            own[pick.randrange(400)] = "other"
        rows += [(100 + i, " ".join(own)), (300 + i, " ".join(pick.choices(base, k=30)))]
    found = simhash.similar_fingerprints(frame(spark, rows).withColumn("fingerprint", F.lit("clash")), size=4).collect()
    prints = []
    for _, text in rows:
        words = "".join(c.lower() if c < "\x80" else c for c in text or "").replace("\x0b", " ").split()
        grams = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        ones = sum((np.array([xxhash.xxh64_intdigest(g, 42) >> b & 1 for b in range(64)]) for g in grams), np.zeros(64, int))
        prints.append(sum(1 << b for b in range(64) if 2 * ones[b] > len(grams)))
    assert sorted((str(r[0]), r[1]) for r in found) == sorted((str(i), f"{p:016x}") for (i, _), p in zip(rows, prints))
    label = {i: i for i, _ in rows if i is not None}
    near = [(i, j) for (i, _), a in zip(rows, prints) for (j, _), b in zip(rows, prints) if i and j and (a ^ b).bit_count() <= 4]
    while any(label[i] != label[j] for i, j in near):
        for i, j in near:
            label[i] = label[j] = min(label[i], label[j])
    assert {r[0]: r[2] for r in found} == label | {None: None}
    assert len(set(label.values())) > 100 and label[249] < 249
    assert simhash.similar_fingerprints(frame(spark, [])).count() == 0


@pytest.mark.parametrize("count", [10, 10**7, 10**11, 10**15])
def test_near_fingerprints_share_a_bucket(count):
    pick, masks = random.Random(count), simhash.bucket_masks(count, 4)
    for _ in range(500):
        difference = sum(1 << b for b in pick.sample(range(64), 4))
        assert any(difference & m == 0 for m in masks)


def runs(words: list, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            own = words[start:end + period]
            smaller = any(own[q:] == own[:-q] for q in range(1, period))
            if end > start and len(own) >= max(min_length, min_periods * period) and not smaller:
                found.append((start, len(own), period))
            start = max(end, start + 1)
    return sorted(found)


def test_periodic_runs_of_short_sequences():
    pick = random.Random(6)
    for _ in range(1500):
        words = [pick.randrange(pick.choice([1, 2, 3])) for _ in range(pick.randint(0, 30))]
        words[3:3] = words[:pick.randint(1, 5)] * pick.randint(0, 6)
        hashes = np.array(words, np.uint64)
        for least, periods in ((2, 2), (6, 4), (5, 3)):
            assert repeats.periodic_runs(words, least, periods) == runs(words, least, periods)
            parts = repeats.repeated_stretches(hashes, np.zeros(len(words), int), least, periods)
            found = [(a + s, n, p) for a, b in parts for s, n, p in repeats.periodic_runs(words[a:b], least, periods)]
            assert sorted(found) == runs(words, least, periods)


def test_runs_are_collapsed_in_texts(spark):
    pick = random.Random(7)
    rows = [(None, "a a a a a a"), (1, None), (2, ""), (3, " \n "), (4, "x" * 200_000), (5, "one  two\tthree\n"), (5, "Ab ab " * 4 + "Ab"),
            (6, "start " + "la le lu " * 30_000 + "end"), (7, "x y z x y z x y z q " * 5)]
    for i in range(40):
        unit = [f"w{pick.randrange(9)}" for _ in range(pick.randint(1, 7))]
        rows.append((10 + i, " ".join([f"a{i}", *unit * pick.randint(1, 9), "b", *unit * pick.randint(1, 9)])))
    table = frame(spark, rows)
    found = repeats.collapse_runs(table.withColumn("runs", F.lit("clash"))).collect()
    expected = []
    for doc_id, text in rows:
        words = (text or "").split()
        own = [(1, 90_000, 3)] if doc_id == 6 else runs(words, 6, 4)
        gone = {k for start, length, period in own for k in range(start + period, start + length)}
        expected.append(str((doc_id, own, " ".join(w for k, w in enumerate(words) if k not in gone))))
    assert sorted(str((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"])) for r in found) == sorted(expected)
    assert repeats.collapse_runs(table.where("false")).count() == 0
    digest = queries.run_digests(table.where("doc_id = 6")).first()
    assert digest["runs_sha256"] == hashlib.sha256(b"1,90000,3\n").hexdigest() and digest["exponent_milli"] == 30_000_000
    assert digest["collapsed_sha256"] == hashlib.sha256(b"start la le lu end").hexdigest() and digest["n_runs"] == 1
