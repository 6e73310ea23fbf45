"""Work on the UTF-8 bytes of a whole Arrow text column with NumPy.

Operators that run inside ``mapInArrow`` use these helpers to split, hash and
window words without a Python loop over documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)
BASE = 0x100000001B3


def pieces_of(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text each, so
    that the arrays derived from the text stay small.  A longer text is a run
    of its own."""
    if batch.num_rows == 0:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    part = np.cumsum(sizes) // max_bytes
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows], strict=True):
        yield batch.slice(int(start), int(end - start))


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row starts (one more entry
    than rows).  Null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.empty(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of word bytes; ``is_word`` tells
    for each of the 256 byte values whether it belongs to a word."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    edge = offsets[:-1][np.diff(offsets) > 0]
    starts_row = np.zeros(len(data) + 1, bool)
    starts_row[edge] = True
    starts = np.flatnonzero(inside & (~before | starts_row))
    ends = np.flatnonzero(before & (~inside | starts_row))
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * MIX_1
    values = values ^ (values >> np.uint64(27))
    values = values * MIX_2
    return values ^ (values >> np.uint64(31))


def powers(count: int, base: int = BASE) -> np.ndarray:
    """``base`` to the powers 0, 1, 2, ... modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes.  Spans are in order and don't overlap."""
    if len(starts) == 0:
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = (data[within + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[within]
    return mixed(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def window_hashes(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every ``width`` consecutive words of a row, and its row."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, rows.dtype)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + hashes[k : k + count]
    whole = rows[:count] == rows[width - 1 :]
    return mixed(total[whole]), rows[:count][whole]
