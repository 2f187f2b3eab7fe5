"""Token counts of document sections, from one encoding of each whole document."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# How the tokenizer's vocabulary expects text to be split before its pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer runs of white space are too much for the pattern's look-ahead.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class SpanEncoder:
    """Byte-level tokens with the place in the text's bytes where each one ends."""

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("sections", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def ends(self, text: str) -> np.ndarray:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            ids += self.encoding.encode_ordinary(text[at:run.start()])
            at = run.end() - (run.end() < len(text))  # the last space belongs to the word that follows
            ids += self.whole.encode_ordinary(text[run.start():at])
        return np.cumsum(self.sizes[ids + self.encoding.encode_ordinary(text[at:])])


def attribute_tokens(token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The section of each token, -1 for none; sections ascend and don't overlap.

    A token that crosses a boundary goes to the section that holds most of its bytes, of equals to the first.
    """
    token_starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(ends, token_starts, side="right")
    last = np.searchsorted(starts, token_ends, side="left") - 1
    out = np.where(last >= first, first, -1)
    for t in np.flatnonzero(last > first):
        near = np.arange(first[t], last[t] + 1)
        shared = np.minimum(ends[near], token_ends[t]) - np.maximum(starts[near], token_starts[t])
        out[t] = near[shared.argmax()]
    return out


def _lines(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of lines, each with its line feed."""
    edges = np.unique(np.concatenate([[0], np.flatnonzero(data == 0x0A) + 1, [len(data)]]))
    return edges[:-1], edges[1:]


def count_section_tokens(docs: DataFrame, ranks_path: str, sections: str | None = None) -> DataFrame:
    """(doc_id, section, start, end, n_tokens) for every section of `docs` (doc_id, text).

    `sections` names a column of arrays of (start, end) character spans, ascending and without
    overlap; without it every line is a section, its line feed included. Whole texts are encoded
    once, and each token counts in exactly one section, so the counts add up to the document's
    tokens: those outside all sections have a row of their own with a null section. A null or
    empty text and one without sections has that row alone. Repeated rows give repeated results.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("section", pa.int32()), ("start", pa.int64()), ("end", pa.int64()),
                        ("n_tokens", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpanEncoder(ranks_path)
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1)
            given = batch.column(2) if sections else None
            for at in range(0, len(doc_ids), 512):
                rows = []
                for k in range(at, min(at + 512, len(doc_ids))):
                    text = texts[k].as_py() or ""
                    data = np.frombuffer(text.encode(), np.uint8)
                    place = np.concatenate([np.flatnonzero((data & 0xC0) != 0x80), [len(data)]])  # of each character
                    if given is None:
                        starts, ends = _lines(data) if len(data) else (place[:0], place[:0])
                    else:
                        spans = np.array([(s["start"], s["end"]) for s in given[k].as_py() or []], np.int64).reshape(-1, 2)
                        starts, ends = place[np.clip(spans, 0, len(place) - 1)].T
                    owner = attribute_tokens(encoder.ends(text), starts, ends) if text else place[:0]
                    counts = np.bincount(owner + 1, minlength=len(starts) + 1)
                    if counts[0] or not len(starts):
                        rows.append(([doc_ids[k]], [None], [None], [None], counts[:1]))
                    rows.append(([doc_ids[k]] * len(starts), range(len(starts)), np.searchsorted(place, starts),
                                 np.searchsorted(place, ends), counts[1:]))
                yield pa.record_batch([pa.array([x for r in rows for x in r[c]], f.type) for c, f in enumerate(schema)],
                                      schema=schema)

    columns = ["cast(doc_id as long) doc_id", "text", *([sections] if sections else [])]
    return docs.selectExpr(*columns).mapInArrow(count, "doc_id long, section int, start long, end long, n_tokens long")
