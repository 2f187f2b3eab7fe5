"""Periodic runs: stretches of words that repeat themselves back to back, found and collapsed.

A run is a stretch of words with a smallest period, long enough to hold it several times, that no
neighbouring word extends. Runs are found with a suffix automaton. Its suffix links form a tree in
which every prefix of the text is a node, and the way from that node to the root holds all suffixes
of the prefix. Going through the words in order, each prefix recolours its whole way to the root with
its own position, so a stretch of one colour tells where its suffixes ended last. If the distance to
that place is the length of one of those suffixes, the text has just repeated itself: a square, and
squares of one period that follow each other form a run. A link-cut tree keeps stretches of one colour
together, so that each word passes only a few of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from admetrics.llm import words

RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_tree(symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's states: the longest length and the suffix link of each, and the state of each prefix."""
    length, link, follow, prefixes, last = [0], [-1], [{}], [], 0
    for symbol in symbols:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        follow.append({})
        state = last
        while state >= 0 and symbol not in follow[state]:
            follow[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = follow[state][symbol]
            if length[target] != length[state] + 1:
                copy = len(length)
                length.append(length[state] + 1)
                link.append(link[target])
                follow.append(dict(follow[target]))
                while state >= 0 and follow[state].get(symbol) == target:
                    follow[state][symbol] = copy
                    state = link[state]
                link[target] = target = copy
            link[new] = target
        prefixes.append(new)
        last = new
    return length, link, prefixes


class ColouredPaths:
    """A link-cut tree over suffix links in which every preferred path has one colour: a position in the text.

    State 0, the empty suffix, is the root and belongs to no path. Each path is a splay tree ordered by
    depth; its top node's parent is the node above the path, and its top node holds the colour.
    """

    def __init__(self, length: list[int], link: list[int]):
        self.length, self.parent = length, list(link)
        self.shallow, self.deep = [0] * len(link), [0] * len(link)
        self.colour = [-1] * len(link)

    def _splay(self, x: int) -> None:
        parent, shallow, deep = self.parent, self.shallow, self.deep
        while True:
            y = parent[x]
            if not y or shallow[y] != x and deep[y] != x:
                return
            z = parent[y]
            inner = z and (shallow[z] == y or deep[z] == y)
            if inner and (shallow[z] == y) == (shallow[y] == x):
                self._rotate(y)
            elif inner:
                self._rotate(x)
            self._rotate(x)

    def _rotate(self, x: int) -> None:
        parent, shallow, deep = self.parent, self.shallow, self.deep
        y = parent[x]
        z = parent[y]
        if shallow[y] == x:
            middle = shallow[y] = deep[x]
            deep[x] = y
        else:
            middle = deep[y] = shallow[x]
            shallow[x] = y
        if middle:
            parent[middle] = y
        if z and shallow[z] == y:
            shallow[z] = x
        elif z and deep[z] == y:
            deep[z] = x
        else:
            self.colour[x] = self.colour[y]
        parent[y], parent[x] = x, z

    def recolour(self, state: int, position: int) -> Iterator[tuple[int, int, int]]:
        """Give the way from `state` to the root the colour `position`.

        Yields each former stretch of one colour: that colour, and the lengths of suffixes in it: above
        the first number, up to the second.
        """
        below = 0
        while state:
            self._splay(state)
            above = self.parent[state]
            yield self.colour[state], self.length[above], self.length[state]
            cut = self.deep[state]
            if cut:
                self.colour[cut] = self.colour[state]
            self.deep[state] = below
            below, state = state, above
        self.colour[below] = position


def periodic_runs(symbols: list[int], min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least `min_length` symbols and `min_periods` periods, ascending."""
    length, link, prefixes = suffix_tree(symbols)
    paths, ends = ColouredPaths(length, link), {}
    for position, state in enumerate(prefixes):
        for before, shorter, longest in paths.recolour(state, position):
            period = position - before
            if before >= 0 and shorter < period <= longest:
                ends[position - period - longest + 1, period] = position
    found = ((start, end - start + 1, period) for (start, period), end in ends.items())
    return sorted((r[0], r[1], r[2]) for r in found if r[1] >= max(min_length, min_periods * r[2]))


def repeated_stretches(hashes: np.ndarray, texts: np.ndarray, min_length: int, min_periods: int) -> list[tuple[int, int]]:
    """Stretches of words outside which no run can lie; each run lies in one of them with both neighbours' grams.

    In a run, every gram of a few words stands at least twice, one period apart. Words whose grams stand
    only once in their text, and then in their stretch, are therefore left out.
    """
    size = min(max(min_length, min_periods * q) - 2 * q + 1 for q in range(1, min_length + 2))
    grams = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        grams = words.mix(grams ^ hashes[k:k + len(grams)])
    starts = np.flatnonzero(texts[:len(grams)] == texts[size - 1:])
    part, before = texts[starts].astype(np.uint64), -1
    while len(starts) and len(starts) != before:
        before = len(starts)
        _, kind, count = np.unique(words.mix(grams[starts] ^ words.mix(part)), return_inverse=True, return_counts=True)
        again = count[kind] > 1
        starts, part = starts[again], part[again]
        part = np.cumsum(np.diff(starts, prepend=-2) != 1 | (np.diff(part.astype(np.int64), prepend=-1) != 0)).astype(np.uint64)
        long = np.bincount(part.astype(np.int64))[part.astype(np.int64)] >= min_length - size + 1 if len(part) else []
        starts, part = starts[long], part[long]
    edges = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1, append=-1)) if len(part) else []
    return [(int(starts[a]), int(starts[b - 1]) + size) for a, b in zip(edges[:-1], edges[1:])]


def collapse_runs(docs: DataFrame, min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of `docs` (doc_id, text).

    Words are parted by ASCII white space and compared exactly. `runs` (start, length, period) counts words
    from 0 and ascends by start, then period. `collapsed` joins the words by single spaces and keeps only the
    first period of each run; a word goes if any run repeats it. A null or empty text has no runs and an
    empty `collapsed`. Repeated rows and rows without a doc_id give a row each; other columns are ignored.
    """
    if min_periods < 2:
        raise ValueError("a run holds its period at least twice")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.word_blocks(batch.column(1), codes=words.EXACT_CASE):
                counts = np.diff(block.rows)
                texts = np.repeat(np.arange(len(counts)), counts)
                repeats, runs = np.zeros(len(texts) + 1, np.int64), [[] for _ in counts]
                for a, b in repeated_stretches(block.hashes, texts, min_length, min_periods):
                    symbols = np.unique(block.hashes[a:b], return_inverse=True)[1].tolist()
                    row = texts[a]
                    for start, length, period in periodic_runs(symbols, min_length, min_periods):
                        repeats[a + start + period] += 1
                        repeats[a + start + length] -= 1
                        runs[row].append({"start": int(a + start - block.rows[row]), "length": length, "period": period})
                for own in runs:
                    own.sort(key=lambda r: (r["start"], r["period"]))
                text, _, offsets = words.single_spaced(block, np.cumsum(repeats[:-1]) == 0)
                collapsed = pa.StringArray.from_buffers(len(counts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text))
                yield pa.record_batch([batch.column(0).slice(block.first, len(counts)), pa.array(runs, _RUN_TYPE), collapsed],
                                      names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")
