"""The text operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns one row per document (or
page) with the operator's result; ``data_dir`` holds ``documents.parquet``
(doc_id, text, lang, source, n_chars), ``labels.parquet``, ``benchmark.parquet``
and ``pages.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import contamination, licenses, line_quality, line_windows, near_duplicates, repeated_text, sharding, subwords, toxicity, warc
from churnkit.plans.storage import new_run_dir
from churnkit.sources.tables import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def piece_model(model_path: str | None = None) -> bytes:
    """The SentencePiece model at ``model_path``, by default that of the folder
    named by the environment variable TOKENIZER_DIR."""
    return subwords.read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def subword_round_trip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document, and the text they decode to, as digests."""
    model = piece_model(model_path)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = subwords.encode_column(docs, model).select("doc_id", "ids")
    return subwords.decode_column(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark's items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, table(spark, data_dir, "benchmark")).drop("text")
    return contamination.contamination(found).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "passages",
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of lines that earlier ones have."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_windows.remove_repeated_passages(docs).select("doc_id", "n_lines", "n_removed", "text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document; no shard holds more than 64 MiB of text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs).select("doc_id", "shard", "shard_depth", "shard_bytes")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every page in web archives and list the records read back.

    The compression dictionary is trained on up to 200 pages; it affects the
    archives' size only.
    """
    pages = table(spark, data_dir, "pages")
    payload = F.encode("html", "UTF-8")
    samples = [bytes(r[0]) for r in pages.where("html is not null").select(F.substring(payload, 1, 1 << 14)).limit(200).collect()]
    path = new_run_dir(spark, "archives")
    records = pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), payload.alias("payload"))
    warc.write_archives(warc.mark_revisits(records), path, warc.train_dictionary(samples))
    return warc.read_archives(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "error",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document.

    A third of the documents (by a checksum of doc_id) is held out: their labels
    are never read, so that they can be used to measure the scores.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return line_quality.apply_quality_rules(docs).drop("clean_text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.find_licenses(docs).select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to; ``kept`` marks
    the document that stands for its group."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    groups = near_duplicates.group_near_duplicates(docs)
    return groups.select("doc_id", "group_id", (F.col("doc_id") == F.col("group_id")).alias("kept"))


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier text repeats, and a digest of the rest."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_text.remove_repeated_text(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
