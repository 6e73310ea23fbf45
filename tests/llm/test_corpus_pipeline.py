"""The stages of the corpus pipeline over made-up tables, and line counts against brute force."""

import random
from collections import defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from churnkit.llm import line_quality, line_windows
from churnkit.llm.queries import piece_model, table

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def sentence(rng, size):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(size))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of made-up tables: 240 clean texts, 60 with made-up insults, and one case for every stage."""
    rng = random.Random(31)
    texts = {i: sentence(rng, 50) for i in range(300)}
    for i in range(0, 300, 5):
        texts[i] = f"vile {sentence(rng, 20)} rotten grub {sentence(rng, 20)} awful"
    notice = "\n".join(sentence(rng, 15) for _ in range(3))
    item = sentence(rng, 30)
    texts |= {
        400: f"{sentence(rng, 40)}\n{notice}",
        401: f"{notice}\n{sentence(rng, 40)}",
        402: notice,
        403: texts[7],
        404: f"{texts[8]} {sentence(rng, 1)}",
        405: f"{sentence(rng, 20)} {item} {sentence(rng, 20)}",
        406: None,
        407: "",
    }
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, notice


def kept(spark, stage, folder):
    found = stage(spark, table(spark, folder, "documents"), folder)
    assert found.columns == corpus_pipeline.COLUMNS
    return {r.doc_id: r for r in found.collect()}


def test_toxic_documents_go(spark, corpus):
    folder, texts, _ = corpus
    assert set(kept(spark, corpus_pipeline.drop_toxic, folder)) == {i for i in texts if i >= 300 or i % 5}


def test_repeated_passages_are_cut(spark, corpus):
    folder, texts, notice = corpus
    found = kept(spark, corpus_pipeline.drop_repeated_lines, folder)
    cut = texts[401].removeprefix(f"{notice}\n")
    assert {i: r.text for i, r in found.items()} == {i: t for i, t in texts.items() if i != 402} | {401: cut}
    assert found[401].n_chars == len(cut)


def test_one_of_each_group_stays(spark, corpus):
    folder, texts, _ = corpus
    assert set(kept(spark, corpus_pipeline.drop_near_duplicates, folder)) == set(texts) - {403, 404}


def test_documents_with_benchmark_passages_go(spark, corpus):
    folder, texts, _ = corpus
    assert set(kept(spark, corpus_pipeline.drop_contaminated, folder)) == set(texts) - {405}


def test_all_stages_in_turn(spark, corpus):
    folder, texts, notice = corpus
    model = sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    left = {i: t for i, t in texts.items() if (i >= 300 or i % 5) and i not in (402, 403, 404, 405)}
    left[401] = left[401].removeprefix(f"{notice}\n")
    found = {r.doc_id: list(r.ids) for r in corpus_pipeline.run(spark, folder).collect()}
    assert found == {i: model.encode(t or "", add_eos=True) for i, t in left.items()}


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(32)
    texts = ["\n".join(rng.choice(["a", "b", " a", "c ", "", "\t"]) for _ in range(rng.randint(0, 12))) for _ in range(60)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        full = [k for k, line in enumerate(lines) if line.strip()]
        covered = set()
        for window in zip(full, full[1:], full[2:], strict=False):
            words = tuple(lines[k].strip() for k in window)
            if words in seen:
                covered.update(window)
            seen.add(words)
        expected[i] = ("\n".join(line for k, line in enumerate(lines) if k not in covered), len(covered))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = line_windows.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == expected


def test_line_counts_for_each_host_equal_brute_force(spark):
    rng = random.Random(33)
    pool = [sentence(rng, 6) for _ in range(12)]
    rows = []
    for i in range(120):
        own = [sentence(rng, 25)] if i % 4 else []
        lines = rng.sample(pool, rng.randint(1, 6)) + own
        rows.append((i, "\n".join(lines), f"host{i % 3}"))
    rows += [(200 + k, rows[1][1], "host1") for k in range(30)]
    versions = defaultdict(set)
    for _, text, host in rows:
        versions[host].add(frozenset(text.split("\n")))
    expected = {}
    for i, text, host in rows:
        number = {line: sum(line in v for v in versions[host]) for line in text.split("\n")}
        lost = sum(len(line) for line, n in number.items() if n > 8 and n > 0.3 * len(versions[host]))
        expected[i] = (lost, len(text.split()) >= 20 and 10 * lost <= 7 * len(text))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    found = line_quality.apply_quality_rules(docs, min_documents=8, min_share=0.3).where(F.col("n_repeat_words") == 0).collect()
    assert {r.doc_id: (r.boilerplate_chars, r.kept) for r in found} == expected
