"""Find passages of benchmark items in documents.

Documents and items are reduced to lower-case words.  Every run of 13 words of an
item (the whole item if it is shorter) becomes a key of one Aho-Corasick
automaton, and each document is scanned with it once.  Matches are mapped back to
the words, and so to the character offsets, of the original text.

The automaton is built in each Python worker from the items' texts, which are sent
out in blocks of at most ``block_chars`` characters; a larger benchmark takes
several scans.  Nothing is shuffled.

Null and empty texts have no words and no matches; items without words match
nothing.  Repeated rows are scanned like any other.  Columns of the input that
bear the name of a result column are replaced.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.llm.text_arrays import pieces_of

#: Lower-cases A-Z and turns every ASCII character that is neither letter nor digit into a space.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.StringType()),
            T.StructField("first_word", T.IntegerType()),
            T.StructField("last_word", T.IntegerType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
        ]
    )
)
ARROW_SPANS = pa.list_(pa.struct([("item_id", pa.string()), *((n, pa.int32()) for n in ("first_word", "last_word", "start", "end"))]))


def words(text: str | None) -> list[str]:
    """Normalised words; characters outside ASCII stand as their UTF-8 bytes."""
    return (text or "").encode().translate(TO_WORDS).decode("latin-1").split(" ")


def spaced(text: str | None) -> str:
    """The words with one space around each, so that a key matches whole words only."""
    return f" {' '.join(filter(None, words(text)))} "


@lru_cache(maxsize=2)
def automaton(items: tuple[tuple[str, str], ...], window: int) -> ahocorasick.Automaton | None:
    keys: dict[str, list[str]] = {}
    for item_id, text in items:
        own = [word for word in words(text) if word]
        for i in range(max(1, len(own) - window + 1) if own else 0):
            keys.setdefault(f" {' '.join(own[i : i + window])} ", []).append(item_id)
    if not keys:
        return None
    found = ahocorasick.Automaton()
    for key, ids in keys.items():
        found.add_word(key, (key.count(" ") - 1, tuple(dict.fromkeys(ids))))
    found.make_automaton()
    return found


def matches(text: str, plain: str, found: ahocorasick.Automaton) -> list[dict]:
    """Spans of ``text`` that hold passages of an item; passages of one item
    that overlap or touch are one span."""
    runs: dict[str, list[list[int]]] = {}
    seen = last = 0
    for end, (size, ids) in found.iter(plain):
        seen, last = seen + plain.count(" ", last, end), end
        first = seen - size
        for item_id in ids:
            own = runs.setdefault(item_id, [])
            if own and first <= own[-1][1] + 1:
                own[-1][0] = min(own[-1][0], first)
                own[-1][1] = max(own[-1][1], seen - 1)
            else:
                own.append([first, seen - 1])
    if not runs:
        return []
    at = [m.span() for m in WORD.finditer(text)]
    return [
        {"item_id": item_id, "first_word": a, "last_word": b, "start": at[a][0], "end": at[b][1]}
        for item_id in sorted(runs)
        for a, b in runs[item_id]
    ]


def find_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", window: int = 13, block_chars: int = 4_000_000
) -> DataFrame:
    """``docs`` with ``n_words`` and ``passages``: for each passage the item, its
    first and last word and its character offsets in the text.

    ``items`` has the columns item_id and text.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    docs = docs.drop("n_words", "passages").withColumns({"n_words": F.lit(0).cast("long"), "passages": F.lit(None).cast(SPANS)})
    schema, names = docs.schema, docs.columns
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        held = tuple(sorted((r.item_id, r.text) for r in own.collect()))

        def scan(batches, held=held):
            found = automaton(held, window)
            for batch in batches:
                for part in pieces_of(batch, text):
                    counts, spans = [], []
                    for value, earlier in zip(part.column(text).to_pylist(), part.column("passages").to_pylist(), strict=True):
                        plain = spaced(value)
                        counts.append(plain.count(" ") - 1 if len(plain) > 2 else 0)
                        spans.append((earlier or []) + (matches(value, plain, found) if found and value else []))
                    columns = [*part.columns[:-2], pa.array(counts, pa.int64()), pa.array(spans, ARROW_SPANS)]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

        docs = docs.mapInArrow(scan, schema)
    return docs


def contamination(found: DataFrame) -> DataFrame:
    """Adds to the result of ``find_passages``: ``n_hit`` (words inside a passage),
    ``items`` (sorted ids of the items found) and ``contaminated`` (at least a
    twentieth of the words are inside)."""
    inside = F.flatten(F.transform("passages", lambda p: F.sequence(p["first_word"], p["last_word"])))
    found = found.withColumns(
        {
            "n_hit": F.size(F.array_distinct(inside)).cast("long"),
            "items": F.array_sort(F.array_distinct(F.col("passages.item_id"))),
        }
    )
    return found.withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))
