"""Words of a text as 64-bit fingerprints, computed for whole Arrow batches at once.

A word is a maximal run of characters other than the six ASCII blanks (space,
tab, line feed, vertical tab, form feed, carriage return).  In UTF-8 these
blanks are single bytes, so the byte buffer of an Arrow string column can be cut
into words without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base ("up") or of its inverse modulo 2^64 ("down")."""
    if len(_powers[which]) < n:
        step = _BASE if which == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, CHUNK_BYTES), step, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of an Arrow string column, and where each text starts (one more entry for the end).

    Null texts are empty.
    """
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more entry for the end)."""
    word = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    start, end = word.copy(), word.copy()
    start[1:] &= ~word[:-1] | edge[1:-1]
    end[:-1] &= ~word[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, at)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of runs of bytes."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", len(data)), out=total[1:])
    value = (total[ends] - total[starts]) * _power("down", len(data) + 1)[starts]
    return mix(value + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of every word, and the index of each text's first word (one more entry for the end)."""
    starts, ends, first = word_spans(data, at)
    return span_hashes(data, starts, ends), first


def chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``CHUNK_BYTES`` of text (one text at least), which bounds working memory."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + CHUNK_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def shingle_hashes(words: np.ndarray, first: np.ndarray, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``length`` words inside each text, and the index of each text's first one.

    A text with fewer words, but one at least, has a single run: all its words.
    """
    n = np.diff(first)
    count = np.where(n >= length, n - length + 1, np.minimum(n, 1))
    start = np.concatenate([[0], np.cumsum(count)])
    begin = np.repeat(first[:-1] - start[:-1], count) + np.arange(start[-1])
    run = np.zeros(start[-1], np.uint64)
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    for k in range(length):
        value = padded[begin + k] * np.uint64((_BASE * (2 * k + 3) | 1) & _MASK)
        run += value
    for i in np.flatnonzero((n > 0) & (n < length)):  # drop what follows a short text
        own = words[first[i]:first[i + 1]]
        run[start[i]] = np.sum(own * np.array([(_BASE * (2 * k + 3) | 1) & _MASK for k in range(len(own))], np.uint64))
    return mix(run), start
