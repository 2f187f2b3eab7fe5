"""Vectorised word scanning of Arrow text columns.

Texts are scanned as UTF-8 bytes in blocks of about 128 KB. Every word gets a 64-bit hash of
its bytes: equal words have equal hashes in every process, and different words share one with a
chance of about 2**-64 per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 17
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; each seed gives another permutation."""
    x = values + np.uint64((seed * 0xD1B54A32D192ED03 + 0x9E3779B97F4A7C15) & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _classes() -> tuple[np.ndarray, np.ndarray]:
    """Byte classes: 0 parts words. First: space or not. Second: letters, digits and symbols apart."""
    words = np.ones(256, np.uint8)
    words[[0x20, *range(0x09, 0x0E)]] = 0
    runs = np.where(words == 1, 3, 0).astype(np.uint8)
    runs[0x80:] = runs[ord("A"):ord("Z") + 1] = runs[ord("a"):ord("z") + 1] = 1
    runs[ord("0"):ord("9") + 1] = 2
    return words, runs


WORDS, RUNS = _classes()
EXACT_CASE = mix(np.arange(256, dtype=np.uint64), 1)
LOWER_CASE = EXACT_CASE.copy()
LOWER_CASE[ord("A"):ord("Z") + 1] = EXACT_CASE[ord("a"):ord("z") + 1]

_powers: tuple[np.ndarray, np.ndarray] | None = None


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if _powers is None:
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        _powers = tuple(
            np.cumprod(np.where(np.arange(BLOCK_BYTES + 1) == 0, np.uint64(1), np.uint64(m)))
            for m in (_MULTIPLIER, inverse)
        )
    return _powers


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The hash of each byte span; spans ascend and don't overlap."""
    up, down = _power_tables()
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(ends, base + BLOCK_BYTES, side="right"))
        if j <= i:  # a word longer than a block
            digest = hashlib.blake2b(codes[data[base:ends[i]]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        part = data[base:ends[j - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * up[:len(part)], out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


class Block(NamedTuple):
    """Some rows of a column: row r holds the words rows[r - first] up to rows[r - first + 1]."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def row_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, end row, the rows' bytes with a line feed after each, and where each row begins."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    sizes = np.asarray(pc.binary_length(texts)).astype(np.int64) + 1
    total, first = np.cumsum(sizes), 0
    while first < len(texts):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + BLOCK_BYTES, side="right")))
        part = pa.concat_arrays([texts.slice(first, last - first), pa.array([""], texts.type)])
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part), "\n")
        yield (first, last, np.frombuffer(joined[0].as_buffer() or b"", np.uint8),
               np.concatenate([[0], np.cumsum(sizes[first:last])]))
        first = last


def word_blocks(texts: pa.Array, classes: np.ndarray = WORDS, codes: np.ndarray = LOWER_CASE) -> Iterator[Block]:
    """Words of a text column; null and empty texts have none."""
    for first, last, data, begins in row_blocks(texts):
        kinds = classes[data]
        edges = np.concatenate([[0], np.flatnonzero(kinds[1:] != kinds[:-1]) + 1, [len(data)]])
        starts, ends = edges[:-1], edges[1:]
        real = kinds[starts] != 0
        starts, ends = starts[real], ends[real]
        yield Block(first, last, data, starts, ends, hash_spans(data, starts, ends, codes),
                    np.searchsorted(starts, begins))


def single_spaced(block: Block, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's kept words (a mask) joined by one space in each row.

    Gives the bytes, where each kept word begins in them, and the rows' offsets.
    """
    row = np.repeat(np.arange(len(block.rows) - 1), np.diff(block.rows))[kept]
    starts, stops = block.starts[kept], block.ends[kept].copy()
    stops[:-1] += row[1:] == row[:-1]  # with the space after the word, unless it is the row's last
    data = block.data.copy()
    data[block.ends] = ord(" ")
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[stops] -= 1
    sizes = stops - starts
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return data[np.cumsum(edges[:-1], dtype=np.int8) > 0], ends[:-1], ends[np.searchsorted(row, np.arange(len(block.rows)))]


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of `size` words; fewer words than that form one run."""
    if len(hashes) == 0:
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out
