"""Remove long passages that an earlier text already has, byte by byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier: in
a document with a smaller doc_id, or further ahead in the same one.

Sorting every suffix would multiply the text a hundredfold.  Instead, each stretch
of ``LENGTH`` bytes is represented by the suffix at its anchor, the place in it whose
next ``PREFIX`` bytes have the smallest hash.  Equal stretches have equal anchors, so
it is enough to sort one suffix in about 43, with the bytes before it that its
stretches cover.

1. Each task sorts the suffixes of its documents.  Suffixes equal in full are settled
   on the spot, so that thousands of copies leave one.  The others become a run, stored
   front-coded: the length of the prefix shared with the suffix before, and the rest.
2. Runs are exchanged in parts, by a hash of the suffixes' first ``PREFIX`` bytes.
   Equal suffixes so meet in one part, and parts are even without sampled bounds.  A
   prefix that would fill a part by itself, such as a phrase that many documents have in
   different surroundings, is dealt by more bytes (see ``parts_for``).
3. Equal stretches share ``HALF`` bytes that start or end with the anchor's.  Suffixes
   whose hashes of those bytes are unique in the part repeat nothing and are left out.
   A loser tree merges the others.  It carries for each run how many bytes its next
   suffix shares with the last one taken, and compares only what follows.
4. Of suffixes equal in full, the earliest stays.  Those that then share ``PREFIX`` bytes
   with a neighbour are candidates.  Their stretches are compared, and all but the
   earliest of equal ones are removed.

Null texts are empty.  Texts shorter than ``LENGTH`` lose nothing.  A null doc_id
counts as the smallest.  Rows that agree in doc_id and text are one document and lose the
same bytes.  What is left need not be valid UTF-8, so it is returned as bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.text_arrays import BASE, mixed, pieces_of, utf8_bytes

LENGTH, PREFIX = 100, 16
PLACES = LENGTH - PREFIX + 1
SPACING = (PLACES + 1) / 2  # bytes from one anchor to the next, on average
HALF = (LENGTH + PREFIX) // 2
PLACE_BITS = np.uint64((1 << 31) - 1)
PART_BYTES = 1 << 24
#: One document in so many is read to find common prefixes; one counts from so many suffixes in them.
SAMPLED, LEAST_SEEN = 64, 8
PART = pa.schema([("part", pa.int32()), ("run", pa.binary()), *((n, pa.int64()) for n in ("doc_id", "version", "start", "end"))])
SPAN = pa.schema([(n, pa.int64()) for n in ("doc_id", "version", "start", "end")])
ENTRY = np.dtype([("doc", "<i4"), ("anchor", "<i4"), ("before", "u1"), ("after", "u1"), ("shared", "u1"), ("left", "<u4"), ("right", "<u4")])


def joined_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every position on (fewer at the end)."""
    total, done = np.zeros(len(data), np.uint64), 0
    block, width = data.astype(np.uint64) + np.uint64(1), 1
    while done < size:
        if size & width:
            shifted = np.zeros(len(data), np.uint64)
            shifted[: len(data) - done] = block[done:]
            total = total * np.uint64(pow(BASE, width, 1 << 64)) + shifted
            done += width
        following = np.zeros(len(data), np.uint64)
        following[: max(0, len(data) - width)] = block[width:]
        block = block * np.uint64(pow(BASE, width, 1 << 64)) + following
        width *= 2
    return mixed(total)


def half_hashes(hashes: np.ndarray, first: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Short hashes of ``HALF`` bytes from the given positions on, put together from the
    hashes of ``PREFIX`` bytes; 0 where they aren't used."""
    total = np.zeros(len(first), np.uint64)
    for step in (*range(0, HALF - PREFIX, PREFIX), HALF - PREFIX):
        total = total * np.uint64(BASE) + hashes[np.clip(first + step, 0, len(hashes) - 1)]
    return np.where(used, mixed(total) >> np.uint64(32) | np.uint64(1), np.uint64(0)).astype(np.uint32)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, first and last start of the stretches it stands for, and hashes of its
    first bytes and of the ``HALF`` bytes that end and start with them, for every
    anchor of the texts."""
    hashes = joined_hashes(data, PREFIX)
    ranked = (hashes & ~PLACE_BITS) | np.arange(len(data), dtype=np.uint64)
    lowest, width = ranked, 1
    while width * 2 <= PLACES:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    rest = PLACES - width
    lowest = np.minimum(lowest[: len(lowest) - rest], lowest[rest:])
    sizes = np.diff(offsets)
    long = sizes >= LENGTH
    whole = np.zeros(len(data) + 1, np.int32)
    np.add.at(whole, offsets[:-1][long], 1)
    np.add.at(whole, offsets[1:][long] - LENGTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(whole[:-1]))
    at = (lowest[starts] & PLACE_BITS).astype(np.int64)
    new = np.flatnonzero(np.r_[True, np.diff(at) != 0][: len(at)])
    last = np.r_[new[1:], len(at)] - 1
    at, low, high = at[new], starts[new], starts[last]
    left = half_hashes(hashes, at + PREFIX - HALF, low <= at + PREFIX - HALF)
    right = half_hashes(hashes, at, high + LENGTH >= at + HALF)
    return at, low, high, hashes[at], left, right


def all_anchors(data: np.ndarray, offsets: np.ndarray, step: int = 1 << 20) -> tuple[np.ndarray, ...]:
    """``anchors`` of many texts, worked out for about ``step`` bytes at a time."""
    found, row = [], 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + step, side="right")) - 1)
        first = offsets[row]
        if (np.diff(offsets[row : end + 1]) >= LENGTH).any():
            at, low, high, *hashes = anchors(data[first : offsets[end]], offsets[row : end + 1] - first)
            found.append((at + first, low + first, high + first, *hashes))
        row = end
    kinds = (np.int64, np.int64, np.int64, np.uint64, np.uint32, np.uint32)
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else tuple(np.empty(0, k) for k in kinds)


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans as maximal runs, in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]][: len(starts)])
    return starts[new], reach[np.r_[new[1:], len(starts)] - 1] if len(starts) else reach


def shared_prefixes(keys: list[bytes]) -> np.ndarray:
    """How many bytes each key shares with the one before."""
    sizes = np.fromiter(map(len, keys), np.int64, len(keys))
    table = np.zeros((len(keys), int(sizes.max(initial=0)) + 1), np.uint8)
    table[np.arange(table.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(keys), np.uint8)
    same = np.minimum(np.r_[0, sizes[:-1]], sizes)
    differs = table[1:] != table[:-1]
    first = np.where(differs.any(axis=1), differs.argmax(axis=1), table.shape[1])
    return np.minimum(np.r_[0, first], same)


def packed_run(entries: np.ndarray, keys: list[bytes], ids: np.ndarray) -> bytes:
    """Front-coded keys with their places, compressed."""
    entries = entries.copy()
    entries["shared"] = shared_prefixes(keys)
    used, entries["doc"] = np.unique(entries["doc"], return_inverse=True)
    tails = b"".join([k[n:] for k, n in zip(keys, entries["shared"].tolist(), strict=True)])
    columns = b"".join(np.ascontiguousarray(entries[n]).tobytes() for n in ENTRY.names)
    return zstandard.compress(struct.pack("<II", len(entries), len(used)) + ids[used].tobytes() + columns + tails, 3)


def read_run(run: bytes) -> tuple[dict[str, np.ndarray], np.ndarray, bytes]:
    """The columns of a run's entries, their (doc_id, version), and the keys' tails."""
    raw = zstandard.decompress(run)
    count, docs = struct.unpack_from("<II", raw)
    ids, at = np.frombuffer(raw, np.int64, 2 * docs, 8).reshape(docs, 2), 8 + 16 * docs
    columns = {}
    for name in ENTRY.names:
        columns[name] = np.frombuffer(raw, ENTRY[name], count, at)
        at += ENTRY[name].itemsize * count
    return columns, ids, raw[at:]


def repeated(hashes: list[np.ndarray]) -> list[np.ndarray]:
    """Which of the hashes, other than 0, occur more than once in all the arrays."""
    if not hashes:
        return []
    every = np.sort(np.concatenate(hashes))
    several = np.unique(every[1:][(every[1:] == every[:-1]) & (every[1:] != 0)])
    return [np.isin(own, several) for own in hashes]


def suffixes(columns: dict[str, np.ndarray], ids: np.ndarray, tails: bytes, wanted: np.ndarray) -> Iterator[tuple[int, bytes, tuple]]:
    """Bytes shared with the one before, key, and (doc_id, version, anchor, bytes before
    the anchor) of every wanted entry in order."""
    sizes = columns["before"].astype(np.int64) + columns["after"] - columns["shared"]
    key, at, least = b"", 0, 0
    for i, (shared, size, wants) in enumerate(zip(columns["shared"].tolist(), sizes.tolist(), wanted.tolist(), strict=True)):
        key = key[:shared] + tails[at : at + size]
        at += size
        if shared < least:
            least = shared
        if wants:
            yield least, key, (*ids[columns["doc"][i]].tolist(), int(columns["anchor"][i]), int(columns["before"][i]))
            least = len(key)


def shared_from(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    most, step = min(len(a), len(b)), 8
    while known < most:
        end = min(most, known + step)
        if a[known:end] == b[known:end]:
            known, step = end, step * 4
        elif step == 1:
            break
        else:
            step = max(1, (end - known) // 2)
    return known


def merge_runs(runs: list[Iterator]) -> Iterator[tuple[int, bytes, tuple]]:
    """All entries in the order of their keys, each with the number of bytes it
    shares with the entry before.

    ``shared[r]`` says how many bytes the next key of run r shares with the last key
    taken.  Of two keys, the one that shares more comes first; only if both share
    the same number are they compared, from there on.
    """
    count = len(runs)
    keys: list[bytes | None] = [None] * count
    shared, places, losers = [0] * count, [None] * count, [-1] * count

    def advance(r: int) -> None:
        shared[r], keys[r], places[r] = next(runs[r], (-1, None, None))

    def play(r: int, node: int) -> int:
        while node:
            other = losers[node]
            if other < 0:
                losers[node] = r
                return -1
            if shared[other] > shared[r]:
                losers[node], r = r, other
            elif shared[other] == shared[r] and keys[r] is not None:
                a, b = keys[r], keys[other]
                known = shared_from(a, b, shared[r])
                if b[known : known + 1] < a[known : known + 1]:
                    losers[node], r = r, other
                shared[losers[node]] = known
            node >>= 1
        return r

    winner = -1
    for r in range(count):
        advance(r)
        winner = max(winner, play(r, (r + count) >> 1))
    while keys[winner] is not None:
        yield shared[winner], keys[winner], places[winner]
        advance(winner)
        winner = play(winner, (winner + count) >> 1)


def later_stretches(found: list[tuple[bytes, tuple]]) -> pa.RecordBatch:
    """Spans of the stretches that also occur earlier among the given suffixes."""
    keys, places = [k for k, _ in found], np.array([p for _, p in found], np.int64).reshape(-1, 4)
    doc, version, anchor, before = places.T
    sizes = np.fromiter(map(len, keys), np.int64, len(keys))
    data = np.frombuffer(b"".join([k[len(k) - b :] + k[: len(k) - b] for k, b in zip(keys, before.tolist(), strict=True)]), np.uint8)
    first = np.cumsum(sizes) - sizes
    count = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(keys)), count)
    within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    hashes = joined_hashes(data, LENGTH)[first[row] + within]
    start = (anchor - before)[row] + within
    order = np.lexsort((start, version[row], doc[row], hashes))
    row, start, hashes = row[order], start[order], hashes[order]
    group = np.maximum.accumulate(np.where(np.r_[True, hashes[1:] != hashes[:-1]], np.arange(len(row)), 0))
    later = (start != start[group]) | (doc[row] != doc[row][group]) | (version[row] != version[row][group])
    row, start = row[later], start[later]
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    new = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(start) != 1)][: len(row)])
    last = np.r_[new[1:], len(row)] - 1
    row_of, end = row[new], (start[last] + LENGTH) if len(row) else start
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[row_of], version[row_of], start[new], end)], schema=SPAN)


def parts_for(prefix: np.ndarray, left: np.ndarray, right: np.ndarray, common: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Index and part of every suffix, some twice.

    Equal stretches with a ``common`` prefix also share the ``HALF`` bytes that start with
    it or the ``HALF`` bytes that end with it.  Such a suffix goes to the part of each, so
    that it meets all its equals in one of the two.  That some also meet in the other is no
    harm: what is removed there has an earlier equal too.
    """

    def part_of(values: np.ndarray) -> np.ndarray:
        return ((mixed(values) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)  # anchors have small hashes

    split = np.isin(prefix, common)
    starting, ending = part_of(prefix + mixed(right.astype(np.uint64))), part_of(prefix + mixed(left.astype(np.uint64)))
    part = np.where(split, np.where(right != 0, starting, ending), part_of(prefix))
    again = np.flatnonzero(split & (right != 0) & (left != 0) & (starting != ending))
    return np.r_[np.arange(len(prefix)), again], np.r_[part, ending[again]]


def common_prefixes(docs: DataFrame, part_bytes: float) -> np.ndarray:
    """Hashes of the prefixes that more suffixes of ``docs`` (doc_id, version, text) start with
    than ``part_bytes`` of text have, so that there are about as many as parts at most.  They are
    found in a sample, as they decide only where suffixes meet, not what is removed."""
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "version"), F.lit(SAMPLED)) == 0).select("text")

    def count(batches):
        for batch in batches:
            for piece in pieces_of(batch, "text", 1 << 24):
                prefix, suffixes = np.unique(all_anchors(*utf8_bytes(piece.column("text")))[3], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(prefix.view(np.int64)), pa.array(suffixes)], names=["prefix", "suffixes"])

    counts = sample.mapInArrow(count, "prefix long, suffixes long").groupBy("prefix").agg(F.sum("suffixes").alias("suffixes"))
    several = F.col("suffixes") > max(LEAST_SEEN, part_bytes / SPACING / SAMPLED)
    return np.array([r.prefix for r in counts.where(several).select("prefix").collect()], np.int64).view(np.uint64)


def sorted_runs(batch: pa.RecordBatch, parts: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The runs of some documents, one row for each part, and the spans of bytes that
    are repeated among these documents."""
    batch = batch.sort_by([("doc_id", "ascending"), ("version", "ascending")])
    ids = np.c_[np.asarray(batch.column("doc_id")), np.asarray(batch.column("version"))]
    new = np.r_[True, (ids[1:] != ids[:-1]).any(axis=1)][: len(ids)]
    batch, ids = batch.filter(pa.array(new)), ids[new]
    data, offsets = utf8_bytes(batch.column("text"))
    if len(data) < LENGTH:
        return
    at, low, high, hashes, left, right = all_anchors(data, offsets)
    doc = np.searchsorted(offsets, at, side="right") - 1
    raw = data.tobytes()
    keys = [raw[m : h + LENGTH] + raw[l:m] for m, l, h in zip(at.tolist(), low.tolist(), high.tolist(), strict=True)]
    entries = np.zeros(len(at), ENTRY)
    entries["doc"], entries["anchor"] = doc, at - offsets[doc]
    entries["before"], entries["after"] = at - low, high + LENGTH - at
    entries["left"], entries["right"] = left, right
    order = np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)
    same = np.zeros(len(order), bool)
    before = entries["before"].tolist()
    listed = order.tolist()
    same[1:] = [keys[a] == keys[b] and before[a] == before[b] for a, b in zip(listed, listed[1:], strict=False)]
    again = order[same]
    start, end = merged_spans(low[again], high[again] + LENGTH)
    own = np.searchsorted(offsets, start, side="right") - 1
    inside = np.searchsorted(offsets, end, side="left") - 1 == own
    if not inside.all():  # spans of neighbouring documents that touch
        order_again = np.lexsort((low[again], doc[again]))
        own, start, end = doc[again][order_again], low[again][order_again], high[again][order_again] + LENGTH
    spans = [pa.array(x) for x in (ids[own, 0], ids[own, 1], start - offsets[own], end - offsets[own])]
    yield pa.RecordBatch.from_arrays([pa.array(own % parts, pa.int32()), pa.nulls(len(own), pa.binary()), *spans], schema=PART)
    order = order[~same]
    index, part = parts_for(hashes[order], left[order], right[order], common, parts)
    in_parts = np.lexsort((index, part))
    by_part, cuts = order[index[in_parts]], np.searchsorted(part[in_parts], np.arange(parts + 1))
    for k in np.flatnonzero(np.diff(cuts)):
        chosen = by_part[cuts[k] : cuts[k + 1]]
        run = packed_run(entries[chosen], [keys[i] for i in chosen.tolist()], ids)
        none = pa.nulls(1, pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([run], pa.binary()), none, none, none, none], schema=PART)


def repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of a part and find the stretches that occur earlier."""
    runs = []
    for batch in batches:
        yield batch.filter(pc.is_null(batch.column("run"))).select(SPAN.names)
        runs += [read_run(r) for r in batch.column("run").drop_null().to_pylist()]
    if not runs:
        return
    wanted = [a | b for a, b in zip(*(repeated([columns[n] for columns, _, _ in runs]) for n in ("left", "right")), strict=True)]
    found, held, alike, settled = [], 0, [], []
    for shared, key, place in merge_runs([suffixes(*run, own) for run, own in zip(runs, wanted, strict=True)]):
        if alike and shared == len(key) == len(alike[-1][0]) and place[3] == alike[-1][1][3]:
            if place == alike[-1][1]:  # a repeated row
                continue
            first, later = sorted((alike[-1][1], place))
            alike[-1] = key, first
            settled.append((*later[:2], later[2] - later[3], later[2] - later[3] + len(key)))
            continue
        if shared < PREFIX:
            if len(alike) > 1:
                found += alike
                held += sum(len(k) for k, _ in alike)
            alike = []
            if held > 1 << 20:
                yield later_stretches(found)
                found, held = [], 0
        alike.append((key, place))
    if len(alike) > 1:
        found += alike
    if found:
        yield later_stretches(found)
    if settled:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*settled, strict=True)], schema=SPAN)


def remove_repeated_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (of the text), ``n_removed``, ``n_spans`` (runs of
    bytes removed) and, in place of the text, ``kept`` (the remaining bytes)."""
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    key = [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.xxhash64(text).alias("version")]
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))

    texts = docs.select(*key, F.col(text).alias("text"))
    common = common_prefixes(texts, size / parts)

    def sort(batches):
        for batch in batches:
            for piece in pieces_of(batch, "text", 1 << 24):
                yield from sorted_runs(piece, parts, common)

    columns = "doc_id long, version long, start long, end long"
    runs = texts.mapInArrow(sort, f"part int, run binary, {columns}")
    spans = runs.repartitionById(parts, F.col("part")).mapInArrow(repeated_spans, columns)
    spans = spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(*others).alias("row"), *key, F.encode(text, "UTF-8").alias("packed"))
    names = ["row", "n_bytes", "n_removed", "n_spans", "kept"]

    def pack(batches):
        for batch in batches:
            for piece in pieces_of(batch, "packed"):
                packed = [zstandard.compress(value or b"", 3) for value in piece.column("packed").to_pylist()]
                yield piece.set_column(3, "packed", pa.array(packed, pa.binary()))

    joined = rows.mapInArrow(pack, rows.schema).join(spans, ["doc_id", "version"], "left").select("row", "packed", "spans")

    def remove(batches):
        for batch in batches:
            for piece in pieces_of(batch, "packed", 1 << 20):
                out = []
                for packed, own in zip(piece.column("packed").to_pylist(), piece.column("spans"), strict=True):
                    value, removed, count = zstandard.decompress(packed), 0, 0
                    size = len(value)
                    if own.is_valid:
                        start, end = merged_spans(*(np.asarray(own.values.field(n)) for n in ("start", "end")))
                        removed, count = int((end - start).sum()), len(start)
                        value = b"".join([value[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), size], strict=True)])
                    out.append((size, removed, count, value))
                columns = zip(*out, strict=True)
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([piece.column("row"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=names)

    row = rows.schema["row"].dataType.simpleString()
    return joined.mapInArrow(remove, f"row {row}, n_bytes long, n_removed long, n_spans long, kept binary").select("row.*", *names[1:])
