"""Packing tokenised documents into fixed-length training sequences.

Each task packs its own documents, so nothing is shuffled. Documents longer than a window are cut
into full windows first. What is left is placed by best-fit decreasing: pieces in order of
falling length, each into the open window with the least room that still holds it, which a
segment tree over remaining capacities finds. Poorly filled windows are opened again for the
documents that follow; those that stay so at a task's end are cut into sequences whose lengths
are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from admetrics.llm import words

PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")
_WIDTH = 8


def _word_kinds() -> np.ndarray:
    """Byte kinds: 0 space, 1 letters of plain words, 2 digits, 3 plain symbols, 4 anything else."""
    kinds = np.full(256, 4, np.uint8)
    kinds[0x21:0x7F] = words.RUNS[0x21:0x7F]
    kinds[list(b"'<")] = 4  # contractions and special tokens span kinds
    kinds[0xC3] = 1
    kinds[0x80:0xC0] = 1  # after 0xC3: letters with accents
    kinds[[0x20, *range(0x09, 0x0E)]] = 0
    return kinds


_KINDS = _word_kinds()


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()


def _plain(word: bytes) -> bool:
    """Whether a run is made of letters of kind 1 alone."""
    kinds = _KINDS[np.frombuffer(word, np.uint8)]
    return bool((kinds == 1).all()) and b"\xc3\x97" not in word and b"\xc3\xb7" not in word


class WordEncoder:
    """Token ids of whole texts, for byte-level tokenizers that drop white space and case.

    Such a tokenizer encodes each run of letters alone, so the ids of recent runs are kept in a
    table of fixed size. Words with other alphabets, apostrophes or control characters are encoded
    as a whole by the full tokenizer.
    """

    def __init__(self, path: str, slots: int = 1 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mask = np.uint64(slots - 1)
        self.keys = np.zeros(slots, np.uint64)
        self.counts = np.zeros(slots, np.uint8)
        self.ids = np.zeros((slots, _WIDTH), np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; null and empty texts have none."""
        for first, last, data, begins in words.row_blocks(texts):
            ids, bounds = self._encode_block(self._split(first, last, data, begins))
            for a, b in zip(bounds[:-1], bounds[1:]):
                yield ids[a:b]

    @staticmethod
    def _split(first: int, last: int, data: np.ndarray, begins: np.ndarray) -> words.Block:
        """Runs of one kind; a word with any byte of kind 4 is one run."""
        kinds = _KINDS[data]
        after = np.flatnonzero((data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7)))
        kinds[after] = 4  # the signs for times and division are no letters
        odd = np.flatnonzero(kinds == 4)
        if len(odd):
            spaces = np.flatnonzero(kinds == 0)
            right = np.searchsorted(spaces, odd)
            left = np.where(right > 0, spaces[right - 1] + 1, 0)
            marks = np.zeros(len(data) + 1, np.int32)
            _, one = np.unique(left, return_index=True)
            marks[left[one]] += 1
            marks[spaces[right[one]]] -= 1
            kinds[np.cumsum(marks[:-1]) > 0] = 4
        edges = np.concatenate([[0], np.flatnonzero(kinds[1:] != kinds[:-1]) + 1, [len(data)]])
        real = kinds[edges[:-1]] != 0
        starts, ends = edges[:-1][real], edges[1:][real]
        lowered = np.where((kinds == 1) & (data < 0x5B), data | 0x20, data)
        return words.Block(first, last, lowered, starts, ends,
                           words.hash_spans(lowered, starts, ends, words.EXACT_CASE), np.searchsorted(starts, begins))

    def _encode_words(self, raw: list[bytes]) -> list[list[int]]:
        letters = [_KINDS[w[0]] == 1 and _KINDS[w[-1]] == 1 and (w.isalpha() or _plain(w)) for w in raw]
        rest = [w.decode() for w, own in zip(raw, letters) if not own]
        others = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        pieces = self.tokenizer.model.tokenize
        return [[t.id for t in pieces(w.decode("latin-1") if w.isascii() else
                                      w.decode().lower().encode().decode("latin-1").translate(_BYTE_LETTERS))]
                if own else next(others).ids for w, own in zip(raw, letters)]

    def _encode_block(self, block: words.Block) -> tuple[np.ndarray, np.ndarray]:
        slots = (block.hashes & self.mask).astype(np.int64)
        known = self.keys[slots] == block.hashes
        counts, table = self.counts[slots].astype(np.int64), self.ids[slots]
        missing, long_words = np.flatnonzero(~known), []
        if len(missing):
            _, first, back = np.unique(block.hashes[missing], return_index=True, return_inverse=True)
            at = missing[first]
            raw = block.data.tobytes()
            encoded = self._encode_words(
                [raw[a:b] for a, b in zip(block.starts[at].tolist(), block.ends[at].tolist())])
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
            rows = np.zeros((len(encoded), _WIDTH), self.ids.dtype)
            short = sizes <= _WIDTH
            flat = [i for e in encoded if len(e) <= _WIDTH for i in e]
            rows[(np.arange(_WIDTH) < sizes[:, None]) & short[:, None]] = flat
            counts[missing], table[missing] = sizes[back], rows[back]
            keep = at[short]
            self.keys[slots[keep]] = block.hashes[keep]
            self.counts[slots[keep]], self.ids[slots[keep]] = sizes[short], rows[short]
            if not short.all():
                long_words = [(w, encoded[k]) for w, k in zip(missing.tolist(), back.tolist()) if not short[k]]
        ends = np.concatenate([[0], np.cumsum(counts)])
        wide = counts > _WIDTH
        filled = table[(np.arange(_WIDTH) < counts[:, None]) & ~wide[:, None]].astype(np.uint32)
        if long_words:
            out = np.empty(ends[-1], np.uint32)
            out[np.repeat(~wide, counts)] = filled
            for w, own in long_words:
                out[ends[w]:ends[w + 1]] = own
            filled = out
        return filled, ends[block.rows]


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree that finds the tightest fit."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, index: int) -> None:
        self.by_room[room].append(index)
        node = room + self.leaves
        while node:
            self.tree[node] += 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """(room, window) of the open window with the least room of at least `length`, now removed."""
        node = length + self.leaves
        while not self.tree[node]:
            while node & 1:  # no right sibling inside the parent: go up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        index = self.by_room[room].pop()
        while node:
            self.tree[node] -= 1
            node >>= 1
        return room, index


def best_fit_decreasing(lengths: list[int], window: int) -> list[list[int]]:
    """Windows as lists of positions in `lengths`, none of which exceeds `window`."""
    windows: list[list[int]] = []
    rooms = OpenWindows(window)
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = rooms.take(lengths[item])
        if found:
            room, index = found
            windows[index].append(item)
        else:
            room, index = window, len(windows)
            windows.append([item])
        if room > lengths[item]:
            rooms.add(room - lengths[item], index)
    return windows


class _Packer:
    """Packs the pieces of one task; a piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, window: int, block_tokens: int, first_sequence: int):
        self.window, self.block_tokens, self.next = window, block_tokens, first_sequence
        self.pool: list[tuple] = []
        self.tokens = 0
        self.out: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        total = len(ids)
        full = total - total % self.window
        for start in range(0, full, self.window):
            self._emit([(doc_id, start, ids[start:start + self.window], total)])
        if full < total:
            self.pool.append((doc_id, full, ids[full:], total))
            self.tokens += total - full
        if self.tokens >= self.block_tokens:
            self._pack(last=False)

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.out.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, self.next, offset))
            offset += len(ids)
        self.next += 1

    def _pack(self, last: bool) -> None:
        pool, self.pool, self.tokens = self.pool, [], 0
        for items in best_fit_decreasing([len(p[2]) for p in pool], self.window):
            pieces = [pool[i] for i in items]
            length = sum(len(p[2]) for p in pieces)
            if self.window - length <= self.window // 256:
                self._emit(pieces)
            elif last:
                self._emit_powers(pieces, length)
            else:
                self.pool += pieces
                self.tokens += length
        if self.tokens >= self.block_tokens // 2:  # these pieces fit each other badly: don't try them for ever
            self._pack(last=True)

    def _emit_powers(self, pieces: list[tuple], length: int) -> None:
        pieces = pieces[::-1]
        while length:
            room = 1 << (length.bit_length() - 1)
            length -= room
            own = []
            while room:
                doc_id, start, ids, total = pieces.pop()
                own.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    pieces.append((doc_id, start + room, ids[room:], total))
                room -= min(room, len(ids))
            self._emit(own)

    def rows(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for k in range(0, len(self.out), 4096):
            columns = list(zip(*self.out[k:k + 4096]))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        self.out = []


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 4096, end_id: int = 2,
                   block_tokens: int = 1 << 21) -> DataFrame:
    """Pieces of training sequences, one row each, from the columns `doc_id` and `text`.

    `ids` holds a piece's token ids as little-endian unsigned 32-bit numbers, `start` its place in
    the document, `offset` its place in sequence `sequence_id`. Every document ends with `end_id`;
    a null or empty text is that id alone, and repeated rows are packed each for itself. Other
    columns are ignored. The tokenizer must drop white space and never join text across it; its
    file must lie at the same path on every executor. A task holds `block_tokens` ids at a time.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path)
        packer = _Packer(window, block_tokens, TaskContext.get().partitionId() << 36)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for doc_id, ids in zip(doc_ids, encoder.encode(batch.column(1))):
                packer.add(doc_id, np.concatenate([ids, end]))
                if len(packer.out) >= 4096:
                    yield from packer.rows(schema)
        packer._pack(last=True)
        yield from packer.rows(schema)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
