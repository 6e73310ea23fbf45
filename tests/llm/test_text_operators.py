"""The text operators against brute force, round trips and made-up odd rows."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from churnkit.llm import contamination, license_texts, licenses, line_quality, line_windows, near_duplicates
from churnkit.llm import repeated_text, sharding, subwords, toxicity, warc
from churnkit.llm.components import connected_components
from churnkit.llm.queries import piece_model
from churnkit.plans.storage import new_run_dir

SCHEMA = "doc_id long, text string, row string, spans int"


def frame(spark, texts, parts=3):
    """Made-up documents with extra columns whose names the operators use inside."""
    rows = [(i, t, f"r{i}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def sentence(rng, size):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(size))


def odd_texts():
    rng = random.Random(5)
    long = sentence(rng, 4000)
    return [None, "", " \n ", "one", "é ß 中文 \U0001f600", long, long, "a" * 3000, sentence(rng, 60), "x\r\ny\tz", "\x00"]


OPERATORS = {
    "encode": lambda d: subwords.encode_column(d, piece_model()),
    "passages": lambda d: contamination.find_passages(d, d.select(F.col("doc_id").alias("item_id"), "text").limit(0)),
    "licenses": licenses.find_licenses,
    "lines": line_windows.remove_repeated_passages,
    "groups": near_duplicates.group_near_duplicates,
    "bytes": repeated_text.remove_repeated_text,
    "shards": sharding.assign_shards,
    "quality": lambda d: line_quality.apply_quality_rules(d, host="row"),
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d, d.select("doc_id", F.lit(0).alias("toxic")))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables_give_one_row_per_document(spark, name):
    docs = frame(spark, odd_texts())
    assert OPERATORS[name](docs).count() == len(odd_texts())
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_tokens_equal_the_library_and_decode_back(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=piece_model())
    rng = random.Random(1)
    parts = ["ab", "the", " ", "  ", "é", "中", "1", "\n", "▁", "\U0001f600", "==", ".", "ing"]
    texts = odd_texts() + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300)]
    encoded = subwords.encode_column(frame(spark, texts), piece_model())
    for r in subwords.decode_column(encoded, piece_model()).collect():
        expected = library.encode(texts[r.doc_id] or "") + [2]
        assert r.ids == expected and r.decoded == library.decode(expected)


@pytest.mark.parametrize("sampled", [64, 1])
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, sampled):
    """With every document in the sample, prefixes are common and dealt by more bytes."""
    monkeypatch.setattr(repeated_text, "SAMPLED", sampled)
    rng = random.Random(2)
    base = [sentence(rng, 60) for _ in range(4)]
    texts = odd_texts()
    for _ in range(60):
        cut = [b[rng.randrange(200) :][: rng.randint(20, 300)] for b in rng.choices(base, k=3)]
        texts.append(sentence(rng, 8).join(cut))
    seen = set()
    found = {r.doc_id: r for r in repeated_text.remove_repeated_text(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                covered[k : k + 100] = b"\1" * 100
            seen.add(raw[k : k + 100])
        assert found[i].kept == bytes(c for c, gone in zip(raw, covered, strict=True) if not gone)
        assert (found[i].n_removed, found[i].n_spans) == (sum(covered), len(re.findall(b"\1+", bytes(covered))))


def test_suffixes_with_a_common_prefix_meet_their_equals():
    """One phrase in many surroundings is spread over the parts, and each passage of 100
    bytes around it still meets all its equals in one part."""
    rng = random.Random(13)
    sides = [sentence(rng, 40) for _ in range(60)]
    texts = [f"{a[-90:]} all rights reserved {b[:90]}" for a, b in zip(rng.choices(sides, k=600), rng.choices(sides, k=600), strict=True)]
    raw = [t.encode() for t in texts]
    offsets = np.r_[0, np.cumsum([len(r) for r in raw])]
    at, low, high, prefix, left, right = repeated_text.all_anchors(np.frombuffer(b"".join(raw), np.uint8), offsets)
    common = np.unique(prefix)
    index, part = repeated_text.parts_for(prefix, left, right, common, 32)
    assert np.bincount(part, minlength=32).max() < 3 * len(part) / 32
    data, where, holders = b"".join(raw), {}, {}
    for i, p in zip(index.tolist(), part.tolist(), strict=True):
        where.setdefault(i, set()).add(p)
    for i, (a, b) in enumerate(zip(low.tolist(), high.tolist(), strict=True)):
        for start in range(a, b + 1):
            holders.setdefault(data[start : start + 100], []).append(where[i])
    assert any(len(own) > 1 for own in holders.values())
    assert all(set.intersection(*own) for own in holders.values())


def test_repeated_rows_keep_their_text(spark):
    text = sentence(random.Random(14), 60)
    rows = [(1, text), (1, text), (2, text[:150] + "!"), (None, "short"), (None, "short")]
    for partitions in (1, 4):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
        found = sorted((r.doc_id or 0, r.n_removed) for r in repeated_text.remove_repeated_text(docs).collect())
        assert found == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 150)]


def test_tables_of_short_texts_keep_all_bytes(spark):
    texts = ["x" * 60, "x" * 60, "y" * 99, "z" * 50]
    assert [r.n_removed for r in repeated_text.remove_repeated_text(frame(spark, texts)).collect()] == [0] * 4
    found = repeated_text.remove_repeated_text(frame(spark, ["w" * 150, *texts], 1)).collect()
    assert {r.doc_id: r.n_removed for r in found} == {0: 149, 1: 0, 2: 0, 3: 0, 4: 0}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(15):
        words = sentence(rng, 120).split()
        for _ in range(4):
            own = list(words)
            for k in rng.sample(range(120), rng.choice([0, 1, 2, 12])):
                own[k] = "changed"
            texts.append(" ".join(own))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(116)} for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.group_near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in found} == dict(enumerate(group))


def test_edited_copies_join_through_their_original(spark):
    """Each copy changes another part of 38 words: copies are close to the original
    (0.81), not to each other (0.64)."""
    rng = random.Random(11)
    texts, group = [], []
    for _ in range(12):
        words = sentence(rng, 400).split()
        copies = [" ".join(words[: 44 * k] + sentence(rng, 38).split() + words[44 * k + 38 :]) for k in range(9)]
        own = [*copies[:5], " ".join(words), *copies[5:]]
        group += [len(texts)] * len(own)
        texts += own
    found = near_duplicates.group_near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in found} == dict(enumerate(group))


def test_near_duplicates_on_one_template_are_found(spark):
    """Forms share 0.77 of their text; every third one has a copy that shares 0.81."""
    rng = random.Random(12)
    template, texts, group = sentence(rng, 700), [], []
    for i in range(90):
        fields = sentence(rng, 100).split()
        group.append(len(texts))
        texts.append(f"{template} {' '.join(fields)}")
        if i % 3 == 0:
            group.append(group[-1])
            texts.append(f"{template} {' '.join(fields[:20])} {sentence(rng, 80)}")
    sets = [{tuple(t.split()[k : k + 5]) for k in range(796)} for t in texts]
    close = [(i, j) for j in range(len(texts)) for i in range(j) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert close == [(g, i) for i, g in enumerate(group) if g != i]
    found = near_duplicates.group_near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in found} == dict(enumerate(group))


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (None, "d e f"), (None, "d e f"), (None, "a b c"), (None, None), (None, None), (3, "")]
    docs = spark.createDataFrame([(*r, "en", "s", 5) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in kept) == [("1", "a b c"), ("3", ""), ("None", "None"), ("None", "None"), ("None", "d e f")]


def test_texts_without_words_are_no_duplicates(spark):
    texts = ["\n\n", "\n\n", "!!!", "!!!", "\t", "中", "中", "Ａ!", "k", "K"]
    found = near_duplicates.group_near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in found} == {**{i: i for i in range(10)}, 6: 5, 9: 8}
    docs = spark.createDataFrame([(i, t, "en", "s", 5) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {0, 1, 2, 3, 4, 5, 7, 8}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.root for r in connected_components(edges).collect()} == {**dict.fromkeys(range(1, 41), 0), 101: 100}


def test_passages_equal_brute_force(spark):
    rng = random.Random(4)
    items = [sentence(rng, n) for n in (5, 13, 30, 40)]
    texts = [f"{sentence(rng, 20)}, {items[k % 4].upper()}! {items[2][10:120]} {sentence(rng, 5)}" for k in range(20)]
    benchmark = spark.createDataFrame([(f"q{k}", t) for k, t in enumerate(items)] + [("none", None)], "item_id string, text string")
    found = contamination.contamination(contamination.find_passages(frame(spark, texts), benchmark, block_chars=200))
    for r in found.collect():
        own, hit, names = r.text.lower().replace(",", "").replace("!", "").split(), set(), set()
        for k, item in enumerate(items):
            words = item.split()
            for window in {tuple(words[i : i + 13]) for i in range(max(1, len(words) - 12))}:
                for i in range(len(own)):
                    if tuple(own[i : i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        names.add(f"q{k}")
        assert (r.n_words, r.n_hit, r["items"]) == (len(own), len(hit), sorted(names))
        for p in r.passages:
            assert re.findall("[a-j]+", r.text[p.start : p.end].lower()) == own[p.first_word : p.last_word + 1]


def test_passages_are_found_in_every_language(spark):
    """UTF-8 of these letters holds bytes that count as white space elsewhere (85, A0)."""
    items = ["voilà la maison", "хорошо быть Рядом", "smørrebrød på Åen", "中国人 喜欢 酅酠", "x\u00a0y \u0085z"]
    benchmark = spark.createDataFrame([(f"q{k}", t) for k, t in enumerate(items)], "item_id string, text string")
    texts = [f"one {t.replace(' ', ', ')} two" for t in items]
    found = contamination.contamination(contamination.find_passages(frame(spark, texts), benchmark)).collect()
    assert {r.doc_id: r["items"] for r in found} == {k: [f"q{k}"] for k in range(5)}
    assert all(r.n_hit == len(items[r.doc_id].split(" ")) for r in found)


def test_repeated_lines_stay_once(spark):
    texts = ["a\nb\nc\nd", "x\n a \nb\n\nc\nd\ny", "a\nb\nother", "a\nb\nc"]
    found = {r.doc_id: r.text for r in line_windows.remove_repeated_passages(frame(spark, texts)).collect()}
    assert found == {0: texts[0], 1: "x\n\ny", 2: texts[2], 3: ""}


def test_shards_fit_even_with_equal_ids(spark):
    rows = [(1 if i % 3 else i, "x" * (i % 50)) for i in range(2000)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), max_bytes=3000)
    shards = found.groupBy("shard").agg(F.sum(F.length("text")).alias("own"), F.first("shard_bytes").alias("told")).collect()
    assert sum(s.own for s in shards) == sum(i % 50 for i in range(2000))
    assert all(s.own == s.told <= 3000 for s in shards)
    names = [s.shard for s in shards]
    assert not any(a != b and b.startswith(a) for a in names for b in names)


def test_shuffled_rows_all_get_a_shard_and_only_large_ones_split(spark):
    rng = random.Random(13)
    rows = [(7, "x" * 30, "same")] * 1500 + [(i, "y" * rng.randint(0, 40), str(i)) for i in range(2500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra string").repartition(7)
    found = sharding.assign_shards(docs, max_bytes=3000).collect()
    assert sorted((r.doc_id, r.text, r.extra) for r in found) == sorted(rows)
    held = {}
    for r in found:
        for depth in range(len(r.shard) + 1):
            held[r.shard[:depth]] = held.get(r.shard[:depth], 0) + len(r.text)
    for r in found:
        assert r.shard_depth == len(r.shard) and r.shard_bytes == held[r.shard] <= 3000
        assert r.shard == "" or held[r.shard[:-1]] > 3000


def test_quality_statistics_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [t for t in odd_texts() if t] + ["#a b$ \n" * 30, "\n".join(rng.choices([sentence(rng, 9) for _ in range(5)], k=9))]
    for r in line_quality.apply_quality_rules(frame(spark, texts), host="row").collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        again = {i + k for i, w in enumerate(runs) if runs.count(w) > 1 for k in range(8)} if len(runs) < 1000 else set()
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(again))


def test_common_notice_depletes_only_documents_without_text_of_their_own(spark):
    rng = random.Random(7)
    notice = "this site uses cookies to make things better for all of its many visitors every single day of the year"
    texts = [f"{notice}\n{sentence(rng, 2 if i < 5 else 60)}" for i in range(60)] + [sentence(rng, 80)] * 50
    docs = frame(spark, texts).withColumn("host", F.lit(None).cast("string"))
    assert {r.doc_id for r in line_quality.apply_quality_rules(docs, host="host").where("not kept").collect()} == set(range(5))


def test_pages_of_several_long_notices_are_boilerplate(spark):
    rng = random.Random(8)
    shared = "\n".join(sentence(rng, size) for size in (60, 50, 10))
    texts = [f"{shared}\n{sentence(rng, 22)}" for _ in range(40)] + ["\n".join(sentence(rng, 40) for _ in range(3))] * 50
    docs = frame(spark, texts).withColumn("host", F.lit("a"))
    assert {r.doc_id for r in line_quality.apply_quality_rules(docs, host="host").where("not kept").collect()} == set(range(40))


def test_clean_text_lacks_only_boilerplate_lines(spark):
    rng = random.Random(10)
    own = [f"{sentence(rng, 20)}\n\n  {sentence(rng, 5)}" for _ in range(30)]
    docs = frame(spark, [f"Menu and more\n{text}\n menu AND more" for text in own] + [None, ""]).withColumn("host", F.lit("a"))
    found = {r.doc_id: r.clean_text for r in line_quality.apply_quality_rules(docs, host="host").collect()}
    assert found == dict(enumerate([*own, None, ""]))


def test_archives_round_trip_and_report_damage(spark):
    payloads = [None, b"", b"short", b"short", b"long" * 50, b"long" * 50, "é\r\n\r\n".encode() * 40]
    records = spark.createDataFrame([(i, f"http://x/{i}\n", p) for i, p in enumerate(payloads)], "record_id long, target_uri string, payload binary")
    path = new_run_dir(spark, "archives")
    warc.write_archives(warc.mark_revisits(records), path, warc.train_dictionary([p or b"" for p in payloads]))
    found = {int(r.record_id): r for r in warc.read_archives(spark, path).collect()}
    assert all(r.error is None for r in found.values()) and len(found) == len(payloads)
    for i, p in enumerate(payloads):
        assert found[i].payload_bytes == len(p or b"") and found[i].payload_digest == hashlib.sha256(p or b"").hexdigest()
        assert (found[i].record_type, found[i].refers_to) == (("revisit", "4") if i == 5 else ("response", None))
    assert list(warc.archive_records("x", b"broken archive"))[0]["error"]


def foreign_record(kind, block, **fields):
    """A made-up record as other programs write it."""
    own = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{kind}>", "WARC-Date": "2020-01-01T00:00:00Z", **fields}
    own["Content-Length"] = str(len(block))
    head = "".join(f"{name.replace('_', '-')}: {value}\r\n" for name, value in own.items())
    return f"WARC/1.0\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def test_archives_of_other_programs_are_read():
    body = b"a page\r\n\r\nwith a blank line"
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    sha1 = base64.b32encode(hashlib.sha1(body).digest()).decode()
    message = {"Content_Type": "application/http; msgtype=response"}
    records = {
        "response": (foreign_record("response", http + body, WARC_Payload_Digest=f"sha1:{sha1}", **message), body),
        "resource": (foreign_record("resource", body, Content_Type="text/plain", WARC_Payload_Digest=f"sha1:{sha1}"), body),
        "warcinfo": (foreign_record("warcinfo", b"software: x\r\n", Content_Type="application/warc-fields"), b"software: x\r\n"),
        "request": (foreign_record("request", b"GET / HTTP/1.1\r\nHost: x\r\n\r\n", Content_Type="application/http; msgtype=request"), b""),
        "conversion": (foreign_record("conversion", body, WARC_Payload_Digest=f"md5:{hashlib.md5(body).hexdigest()}"), body),
        "metadata": (foreign_record("metadata", b"", WARC_Block_Digest="blake3:unknown"), b""),
    }
    archive = b"".join(zstandard.compress(raw) for raw, _ in records.values())
    found = {r["record_type"]: r["payload"] for r in warc.archive_records("x", archive)}
    assert found == {kind: payload for kind, (_, payload) in records.items()}
    damaged = foreign_record("response", http + body + b"!", WARC_Payload_Digest=f"sha1:{sha1}", **message)
    assert "digest" in next(warc.archive_records("x", zstandard.compress(damaged)))["error"]


def test_archives_are_limited_in_size_and_may_be_empty(spark):
    rng = random.Random(14)
    records = spark.createDataFrame([(i, None, rng.randbytes(700)) for i in range(500)], "record_id long, target_uri string, payload binary")
    path, none = new_run_dir(spark, "archives"), new_run_dir(spark, "archives")
    warc.write_archives(warc.mark_revisits(records.coalesce(1)), path, warc.train_dictionary([]), archive_bytes=64_000)
    sizes = [r.length for r in spark.read.format("binaryFile").load(path).select("length").collect()]
    assert len(sizes) > 5 and max(sizes) < 70_000
    found = warc.read_archives(spark, path).where("error is null")
    assert {(int(r.record_id), r.payload) for r in found.collect()} == {(r.record_id, r.payload) for r in records.collect()}
    warc.write_archives(warc.mark_revisits(records.limit(0)), none, warc.train_dictionary([]))
    assert warc.read_archives(spark, none).count() == 0


def test_rare_language_keeps_its_voters(spark):
    """Made-up insults: 600 frequent ones in one language, three rare ones in another."""
    rng = random.Random(15)
    common, rare = [f"zz{k:03d}".translate({48 + d: 97 + d for d in range(10)}) for k in range(600)], ["квакши", "мымра", "жаба"]
    rows = [(f"{' '.join(rng.sample(common, 60))} {sentence(rng, 20)}", 1) for _ in range(300)]
    rows += [(f"{rare[k % 3]} {rare[(k + 1) % 3]} {sentence(rng, 20)}", 1) for k in range(40)]
    rows += [(sentence(rng, 60), 0) for _ in range(300)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs)
    asked = spark.createDataFrame([(0, "жаба и квакши"), (1, "a quiet morning")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(asked, model).collect()}
    assert scores[0] >= 0.7 > scores[1]


def test_held_out_toxic_texts_are_found(spark):
    rng = random.Random(8)
    insults = ["vile", "rotten", "awful"]  # made-up lexicon
    rows = []
    for i in range(600):
        words = sentence(rng, 40).split()
        if i % 5 == 0:
            words[3:3] = [rng.choice(insults), f"grub{sentence(rng, 1)}"]
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id % 3 != 1").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs, model).where("doc_id % 3 = 1")
    assert scored.where("(score >= 0.7) != (toxic = 1)").count() <= 4


def test_licenses_are_found_in_place(spark):
    text = "Some words first.\nreleased under the MIT license\n\nAnd more, all of it rights free."
    found = licenses.find_licenses(frame(spark, [text])).first().licenses
    assert [(x.license, text[x.start : x.end]) for x in found] == [("MIT", "released under the MIT license")]


def test_related_and_complete_licenses_are_told_apart(spark):
    texts = dict(license_texts.TEMPLATES)
    header = license_texts.GNU_HEADER
    cases = [(name, texts[name]) for name in [*license_texts.COMPLETE, "AGPL-3.0", "BSD-2-Clause"]]
    cases += [(name, header.format(title, version)) for name, title, version in license_texts.GNU]
    cases += [("MIT", f"MIT License\n\nCopyright 2020 A B\n\n{license_texts.MIT_GRANT}\n\n{license_texts.MIT_WARRANTY}")]
    rng = random.Random(9)
    cases += [("GPL-2.0", f"{sentence(rng, 300)} {header.format('General', '2')} {sentence(rng, 300)}")]
    found = licenses.find_licenses(frame(spark, [text for _, text in cases])).orderBy("doc_id").collect()
    named = [{x.license for x in r.licenses} - {"LicenseRef-all-rights-reserved"} for r in found]
    assert named == [{name} for name, _ in cases]


def test_licenses_that_follow_each_other_keep_their_names(spark):
    texts = dict(license_texts.TEMPLATES)
    names = [*license_texts.COMPLETE, "AGPL-3.0", "BSD-2-Clause"]
    found = licenses.find_licenses(frame(spark, [f"{texts[n]}\n\n{texts[n]}" for n in names])).orderBy("doc_id").collect()
    named = [[x.license for x in r.licenses if x.license != "LicenseRef-all-rights-reserved"] for r in found]
    assert named == [[name, name] for name in names]


def test_model_path_comes_from_the_environment():
    assert os.environ["TOKENIZER_DIR"] and piece_model()
