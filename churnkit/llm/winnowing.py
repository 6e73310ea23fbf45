"""Fingerprint texts by winnowing.

A text is reduced to its letters and digits, with A-Z in lower case, and every run of
``size`` of them (a gram) is hashed.  Of each ``window`` consecutive grams the one with
the smallest hash is kept, the rightmost one if several are equal.  Neighbouring windows
mostly keep the same gram, so a fingerprint has about two entries for every ``window``
characters, yet a passage of ``window`` + ``size`` - 1 letters and digits that two texts
share always leaves an entry in both.  Each entry has its position in the text.

A text of fewer grams is one window, one shorter than a gram is one gram.  Null and
empty texts, and texts without letters and digits, have an empty fingerprint.  Equal
texts have equal fingerprints.  Whole texts are hashed, inside Arrow batches with NumPy;
nothing is shuffled.  Columns that bear the name of a new one are replaced, so a text
column mapped to its own name gives way to its fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.text_arrays import BASE, mixed, pieces_of

ENTRIES = "array<struct<hash:bigint,position:int>>"
#: What each ASCII character counts as: itself, its lower case, or nothing.
PLAIN = np.array([c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() else 0 for c in range(128)], np.uint32)


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 32-bit hash of the ``size`` codes from each place on."""
    hashes, width = codes.astype(np.uint64) + np.uint64(1), 1
    while width * 2 <= size:
        hashes = hashes[:-width] * np.uint64(pow(BASE, width, 1 << 64)) + hashes[width:]
        width *= 2
    if width < size:
        hashes = hashes[: width - size] * np.uint64(pow(BASE, size, 1 << 64)) + hashes[size - width :]
    return mixed(hashes) >> np.uint64(32)


def window_minima(ranked: np.ndarray, window: int) -> np.ndarray:
    """The smallest of the ``window`` values from each place on."""
    width = 1
    while width * 2 <= window:
        ranked = np.minimum(ranked[:-width], ranked[width:])
        width *= 2
    return np.minimum(ranked[: width - window], ranked[window - width :]) if width < window else ranked


def winnow(texts: list[str | None], size: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and position of every entry, in order of row and position."""
    lengths = np.array([len(text or "") for text in texts], np.int64)
    codes = np.frombuffer("".join(text or "" for text in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    plain = np.where(codes < 128, PLAIN[np.minimum(codes, 127)], codes)
    at = np.flatnonzero(plain)
    first = np.cumsum(lengths) - lengths
    rows = np.repeat(np.arange(len(texts)), lengths)[at]
    held = np.bincount(rows, minlength=len(texts))
    room = np.where(held > 0, np.maximum(held, size), 0)
    start = np.cumsum(room) - room
    place = np.arange(len(at)) + np.repeat(start - (np.cumsum(held) - held), held)
    padded = np.zeros(int(room.sum()), np.uint32)
    padded[place] = plain[at]
    grams = np.where(held > 0, room - size + 1, 0)
    if not grams.sum():
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = gram_hashes(padded, size)
    last = np.uint64(0xFFFFFFFF)
    ranked = (hashes << np.uint64(32)) | (last - np.arange(len(hashes), dtype=np.uint64))
    kept = []
    long = np.flatnonzero(grams >= window)
    if len(long):
        count = grams[long] - window + 1
        windows = np.arange(int(count.sum())) + np.repeat(start[long] - (np.cumsum(count) - count), count)
        lowest = window_minima(ranked, window)[windows]
        kept.append(lowest[np.r_[True, lowest[1:] != lowest[:-1]]])
    short = np.flatnonzero((grams > 0) & (grams < window))
    if len(short):
        edges = np.c_[start[short], start[short] + grams[short]].ravel()
        kept.append(np.minimum.reduceat(np.r_[ranked, last], edges)[::2])
    chosen = np.sort((last - (np.concatenate(kept) & last)).astype(np.int64))
    row = np.searchsorted(np.cumsum(room), chosen, side="right")
    origin = np.zeros(len(padded), np.int64)
    origin[place] = at
    return row, hashes[chosen].astype(np.int64), origin[chosen] - first[row]


def add_fingerprints(docs: DataFrame, columns: dict[str, str], size: int = 12, window: int = 40) -> DataFrame:
    """``docs`` with the fingerprint of each text column that ``columns`` names, in the
    column it is mapped to, as an array of hashes and positions (in characters)."""
    docs = docs.drop(*[name for name in columns.values() if name not in columns])
    others = [name for name in docs.columns if name not in columns.values()]
    names = [*others, *columns.values()]
    plan = docs.select(*[F.col(f"`{n}`") for n in others], *[F.lit(None).cast(ENTRIES).alias(n) for n in columns.values()])

    def scan(batches):
        for batch in batches:
            for part in pieces_of(batch, next(iter(columns)), 1 << 18):
                found = []
                for text in columns:
                    row, hashes, positions = winnow(part.column(text).to_pylist(), size, window)
                    ends = np.r_[0, np.cumsum(np.bincount(row, minlength=part.num_rows))].astype(np.int32)
                    entries = pa.StructArray.from_arrays([pa.array(hashes), pa.array(positions.astype(np.int32))], ["hash", "position"])
                    found.append(pa.ListArray.from_arrays(ends, entries))
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in others), *found], names=names)

    return docs.mapInArrow(scan, plan.schema)


def likeness(a: str, b: str) -> Column:
    """How much two fingerprint columns have in common (twice the shared hashes over the
    hashes of both): 0 for nothing, 1 for equal ones, two empty ones included."""
    one, other = F.array_distinct(F.col(a)["hash"]), F.array_distinct(F.col(b)["hash"])
    both = F.size(one) + F.size(other)
    return F.when(both == 0, 1.0).otherwise(2 * F.size(F.array_intersect(one, other)) / both)
