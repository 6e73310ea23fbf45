"""Fingerprints against brute force, and the guarantee for shared passages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.llm.winnowing import add_fingerprints, gram_hashes, likeness, winnow


def brute_force(text, size, window):
    kept = [(i, c) for i, c in enumerate(text or "") if ord(c) >= 128 or c.isalnum()]
    codes = [ord(c) + 32 if "A" <= c <= "Z" else ord(c) for _, c in kept]
    if not codes:
        return []
    hashes = gram_hashes(np.array(codes + [0] * (size - len(codes)), np.uint32), size).tolist()
    window = min(window, len(hashes))
    chosen = {min(range(a, a + window), key=lambda i: (hashes[i], -i)) for a in range(len(hashes) - window + 1)}
    return [(hashes[i], kept[i][0]) for i in sorted(chosen)]


@pytest.mark.parametrize(("size", "window"), [(12, 40), (5, 7), (8, 8), (1, 1), (3, 1)])
def test_winnowing_equals_brute_force(size, window):
    rng = random.Random(size)
    for letters in ("abAB1 .é中\U0001f600", "aa "):
        texts = [None, "", "!!", "a", *("".join(rng.choices(letters, k=k)) for k in (3, 11, 12, 13, 50, 51, 52, 90, 400) * 3)]
        rng.shuffle(texts)
        rows, hashes, positions = winnow(texts, size, window)
        for i, text in enumerate(texts):
            found = list(zip(hashes[rows == i].tolist(), positions[rows == i].tolist(), strict=True))
            assert found == brute_force(text, size, window)


def test_shared_passages_always_leave_a_common_entry(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = []
    for i in range(200):
        passage = "".join(rng.choices(letters, k=51))
        one, other = ("".join(rng.choices(letters, k=rng.randint(0, 300))) for _ in range(2))
        rows.append((i, f"{one} {passage.upper()}", f"{passage}, {other}", 5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, mark int")
    found = add_fingerprints(docs, {"text": "mark", "other": "print"})
    assert found.columns == ["doc_id", "text", "other", "mark", "print"]
    assert found.where(likeness("mark", "print") == 0).count() == 0


def test_odd_texts_and_likeness(spark):
    texts = [None, "", "!?", "one", "ONE!", "x" * 50_000, "other words"]
    docs = spark.createDataFrame([(i, t, texts[3]) for i, t in enumerate(texts)], "doc_id long, text string, b string")
    found = add_fingerprints(docs, {"text": "text", "b": "b"}).withColumn("near", likeness("text", "b")).orderBy("doc_id").collect()
    assert [r.near for r in found] == [0, 0, 0, 1, 1, 0, 0]
    assert [len(r.text) for r in found[:4]] == [0, 0, 0, 1]
    empty = add_fingerprints(docs, {"text": "a"}).where("doc_id < 2").withColumn("b", F.col("a"))
    assert [r[0] for r in empty.select(likeness("a", "b")).collect()] == [1, 1]
    assert add_fingerprints(docs.limit(0), {"text": "a"}).count() == 0
