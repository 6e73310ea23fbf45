"""Group near-duplicate documents by ProbMinHash signatures, banding and verification.

A document is a weighted set of five-word shingles (weight 1 + ln of the count).
Every shingle is a Poisson process: its arrivals come at times and in slots drawn
from its hash, the faster the larger its weight.  A slot of the signature keeps the
shingle that arrives first, so two signatures agree in a slot with the probability
Jaccard similarity of the documents.  Arrivals later than the latest slot can't
change anything, and a shingle is dropped at that point.

Signatures are cut into bands.  Documents that agree in a band are candidates: each
is compared with the first and the last of its band.  Where a band then still holds
documents of several groups, they are compared with up to ``CENTRES`` more of it,
those with the most links so far, such as the original of many edited copies.  That
settles every pair in a band of up to ``CENTRES`` + 3 documents.

Larger bands that hold several groups even then are mostly documents on one template,
a little too different to be near duplicates.  Their shingles are ordered from rare to
common.  Two near duplicates share so much that the first shingle they have in common
comes early in both, so documents are compared where an early shingle is the same.  No
pair is lost by that, and what all have from the template comes too late to count.

Candidates count as near duplicates if their sets of shingles have a Jaccard similarity
of ``similarity`` or more, measured on the whole texts.  Connected documents form a group.

Equal texts are one node from the start, so thousands of copies cost one signature
comparison.  Texts of one to four words are one shingle.  Null texts and texts without
words are in a group of their own each.  The group's id is its smallest doc_id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.components import connected_components, stored
from churnkit.llm.text_arrays import BASE, mixed, pieces_of, span_hashes, utf8_bytes, window_hashes, word_spans

BANDS, BAND_ROWS = 25, 5
CENTRES = 8
WORDS = np.array([48 <= c <= 57 or 97 <= c <= 122 or c >= 128 for c in range(256)])
STEP = np.uint64(0x9E3779B97F4A7C15)
#: A character of ``WORDS``, in texts that aren't lower-cased yet.
HAS_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of every distinct shingle, in order of row and hash."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    starts, ends, rows = word_spans(data, offsets, WORDS)
    words = span_hashes(data, starts, ends)
    found, at = window_hashes(words, rows, size)
    counts = np.bincount(rows, minlength=len(texts))
    for width in range(1, size):
        short = counts[rows] == width
        more, where = window_hashes(words[short], rows[short], width)
        found, at = np.r_[found, more], np.r_[at, where]
    order = np.lexsort((found, at))
    found, at = found[order], at[order]
    first = np.flatnonzero(np.r_[True, (np.diff(at) != 0) | (found[1:] != found[:-1])][: len(at)])
    return at[first], found[first], np.diff(np.r_[first, len(at)])


def signatures(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, count: int, slots: int) -> np.ndarray:
    """The shingle that arrives first in each slot, for each of ``count`` rows; 0
    throughout for a row without shingles."""
    first = np.full(count * slots, np.inf)
    kept = np.zeros(count * slots, np.uint64)
    time, drawn, block = np.zeros(len(hashes)), 0, 1
    while len(hashes):
        steps = np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64) * STEP
        random = mixed(hashes[:, None] + steps)
        chance = ((random >> np.uint64(24)).astype(np.float64) + 0.5) / 2.0**40
        times = time[:, None] + np.cumsum(-np.log(chance), axis=1) / weights[:, None]
        at = rows[:, None] * slots + ((random & np.uint64(0xFFFFFF)) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, at.ravel(), times.ravel())
        won = first[at] == times
        kept[at[won]] = np.broadcast_to(hashes[:, None], at.shape)[won]
        drawn += block
        time = times[:, -1]
        active = time < first.reshape(count, slots).max(axis=1)[rows]
        rows, hashes, weights, time = rows[active], hashes[active], weights[active], time[active]
        block = int(min(64, max(1, 200_000 // max(1, len(hashes))), 2 * block))
    return kept.reshape(count, slots)


def band_hashes(texts: pa.Array, size: int) -> pa.Array:
    rows, hashes, counts = shingles(texts, size)
    kept = signatures(rows, hashes, 1 + np.log(counts), len(texts), BANDS * BAND_ROWS).reshape(len(texts), BANDS, BAND_ROWS)
    total = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(texts), BANDS)).copy()
    for k in range(BAND_ROWS):
        total = mixed(total * np.uint64(BASE) + kept[:, :, k])
    with_words = np.bincount(rows, minlength=len(texts)) > 0
    ends = np.r_[0, np.cumsum(with_words * BANDS)].astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(total[with_words].ravel().view(np.int64)))


def jaccard(a: pa.Array, b: pa.Array, size: int) -> np.ndarray:
    """Similarity of the shingle sets of the texts in two columns, row by row."""
    (rows_a, hashes_a, _), (rows_b, hashes_b, _) = shingles(a, size), shingles(b, size)
    rows, hashes = np.r_[rows_a, rows_b], np.r_[hashes_a, hashes_b]
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    shared = np.bincount(rows[1:][(rows[1:] == rows[:-1]) & (hashes[1:] == hashes[:-1])], minlength=len(a))
    return shared / np.maximum(np.bincount(rows, minlength=len(a)) - shared, 1)


def shared_bands(texts: DataFrame) -> DataFrame:
    """Each of ``texts`` (node, first_id, bands) in each band it shares with another
    (own, band), with the smallest and the largest there (low, high)."""
    banded = texts.select(F.struct("node", "first_id").alias("own"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low < high")
    return banded.join(shared, "band")


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).distinct()


def outer_pairs(shared: DataFrame) -> DataFrame:
    """Everyone in a band with the smallest and with the largest there."""
    return ordered_pairs(shared.select("own", F.explode(F.array("low", "high")).alias("other")).where("own != other"))


def mixed_bands(shared: DataFrame, roots: DataFrame, members: int) -> DataFrame:
    """The texts (band, own, node, root) of bands that hold several groups and at least
    ``members`` texts besides the smallest and the largest, which ``outer_pairs`` settles."""
    inner = shared.where("own != low and own != high").select("band", "own", F.col("own.node").alias("node"))
    placed = inner.join(roots, "node", "left").select("band", "own", "node", F.coalesce("root", "node").alias("root"))
    sizes = placed.groupBy("band").agg(F.min("root").alias("r1"), F.max("root").alias("r2"), F.count("*").alias("members"))
    return placed.join(sizes.where((F.col("members") >= members) & (F.col("r1") < F.col("r2"))).select("band"), "band")


def central_pairs(shared: DataFrame, links: DataFrame, roots: DataFrame) -> DataFrame:
    """In bands that hold several groups, everyone with the members of other groups
    that have the most links.  Pairs of ``outer_pairs`` are left out."""
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    placed = mixed_bands(shared, roots, 2).join(degrees, "node", "left").drop("node")
    rank = F.row_number().over(Window.partitionBy("band").orderBy(F.desc("degree"), "own"))
    centres = placed.withColumn("rank", rank).where(F.col("rank") <= CENTRES)
    others = centres.select("band", F.col("own").alias("other"), F.col("root").alias("other_root"))
    return ordered_pairs(placed.join(others, "band").where("root != other_root"))


def early_shingle_pairs(texts: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Every pair of ``texts`` (id, own, root) from different groups that can reach
    ``similarity``, and few others.

    ``left`` counts a text's shingles from one to the end of the order, without those that
    only one group has; they come first.  Two texts can't share more than what is left
    at the first shingle they have in common.
    """
    ids = texts.select("id", F.xxhash64("root").alias("root"), F.col("own.node").alias("node"), F.col("own.first_id").alias("doc_id"))
    whole = ids.join(docs, ["node", "doc_id"]).dropDuplicates(["node", "doc_id"]).select("id", "root", "text")

    def cut(batches):
        for batch in batches:
            for part in pieces_of(batch, "text"):
                rows, hashes, _ = shingles(part.column("text"), size)
                total = np.bincount(rows, minlength=part.num_rows)[rows]
                columns = [part.column("id").take(pa.array(rows)), part.column("root").take(pa.array(rows))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(total), pa.array(hashes.view(np.int64))], names=["id", "root", "total", "shingle"])

    each = stored(whole.mapInArrow(cut, "id long, root long, total long, shingle long"), "shingles")
    common = each.groupBy("shingle").agg(F.min("root").alias("r1"), F.max("root").alias("r2"), F.count("*").alias("texts"))
    ordered = Window.partitionBy("id").orderBy(F.desc("texts"), F.desc("shingle"))
    placed = each.join(common.where("r1 < r2").select("shingle", "texts"), "shingle").withColumn("left", F.row_number().over(ordered))
    needed = similarity / (1 + similarity) - 1e-9
    longer = placed.where(F.col("left") >= (similarity - 1e-9) * F.col("total")).drop("texts")
    shorter = longer.where(F.col("left") >= 2 * needed * F.col("total")).toDF("shingle", "a", "a_root", "a_total", "a_left")
    close = F.least("left", "a_left") >= needed * (F.col("total") + F.col("a_total"))
    pairs = shorter.join(longer, "shingle").where((F.col("root") != F.col("a_root")) & (F.col("a_total") <= F.col("total")) & close)
    pairs = pairs.select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()
    first, second = texts.select(F.col("id").alias("a"), "own"), texts.select(F.col("id").alias("b"), F.col("own").alias("other"))
    return ordered_pairs(pairs.join(first, "a").join(second, "b"))


def verified(pairs: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs whose whole texts are similar enough."""
    ids = pairs.select(F.col("a.node").alias("a"), F.col("a.first_id").alias("a_id"), F.col("b.node").alias("b"), F.col("b.first_id").alias("b_id"))
    left = docs.select(F.col("doc_id").alias("a_id"), F.col("node").alias("a"), F.col("text").alias("a_text"))
    right = docs.select(F.col("doc_id").alias("b_id"), F.col("node").alias("b"), F.col("text").alias("b_text"))
    both = ids.join(left, ["a_id", "a"]).join(right, ["b_id", "b"]).select("a", "b", "a_text", "b_text")

    def compare(batches):
        for batch in batches:
            for part in pieces_of(batch, "a_text"):
                close = jaccard(part.column("a_text"), part.column("b_text"), size) >= similarity
                yield part.select(["a", "b"]).filter(pa.array(close))

    return both.mapInArrow(compare, "a binary, b binary")


def group_near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``group_id``: the smallest doc_id of the
    document's near duplicates, or its own."""
    docs = docs.drop("group_id")
    node = F.when(F.col("text").rlike(HAS_WORD), F.unhex(F.md5("text")))
    own = docs.select("doc_id", "text", node.alias("node")).where("node is not null and doc_id is not null")

    def sign(batches):
        for batch in batches:
            for part in pieces_of(batch, "text", 1 << 20):
                bands = band_hashes(part.column("text"), size)
                yield pa.RecordBatch.from_arrays([part.column("node"), part.column("doc_id"), bands], names=["node", "first_id", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = own.mapInArrow(sign, f"node binary, first_id {kind}, bands array<long>")
    texts = stored(signed.groupBy("node").agg(F.min("first_id").alias("first_id"), F.first("bands").alias("bands")), "signatures")
    shared = stored(shared_bands(texts), "bands")
    links = stored(verified(outer_pairs(shared), own, size, similarity), "links")
    roots = connected_components(links)
    more = stored(verified(central_pairs(shared, links, roots), own, size, similarity), "links")
    if not more.isEmpty():
        roots = connected_components(roots.toDF("a", "b").union(more))
    unsettled = mixed_bands(shared, roots, CENTRES + 2).select("own", "root").distinct()
    unsettled = stored(unsettled.withColumn("id", F.monotonically_increasing_id()), "unsettled")
    if not unsettled.isEmpty():
        more = stored(verified(early_shingle_pairs(unsettled, own, size, similarity), own, size, similarity), "links")
        roots = connected_components(roots.toDF("a", "b").union(more))
    placed = texts.select("node", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("group_id"))
    groups = placed.join(smallest, "root").select("node", "group_id")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), node.alias("node"))
    return rows.join(groups, "node", "left").select("row.*", F.coalesce("group_id", "row.doc_id").alias("group_id"))
