"""Prepare documents for training a language model: five stages, each stored.

Every stage takes ``(spark, docs, data_dir)`` and returns what it keeps of ``docs``
(doc_id, text, lang, source, n_chars); the last one returns the documents' tokens.
``run`` applies them to ``documents`` and writes the result of each stage to the
shared checkpoint folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import contamination, line_windows, near_duplicates, subwords, toxicity
from churnkit.llm.components import stored
from churnkit.llm.queries import piece_model, table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on all labels, doesn't reject."""
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels"), threshold=TOXIC)
    return toxicity.score_toxicity(docs.select(COLUMNS), model).where(F.col("score") < TOXIC).select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of lines that earlier ones have.  One that is left
    without text goes; one that had none stays."""
    cut = line_windows.remove_repeated_passages(docs.select(COLUMNS))
    left = cut.where((F.col("n_removed") == 0) | (F.trim(F.regexp_replace("text", r"\s+", " ")) != ""))
    size = F.when(F.col("n_removed") > 0, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", size).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.  Of
    rows that repeat its id and text, and of equal texts that all lack an id, one stays.
    Texts without words are no duplicates of each other."""
    groups = near_duplicates.group_near_duplicates(docs.select(COLUMNS))
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("group_id")))
    version = F.when(F.col("text").rlike(near_duplicates.HAS_WORD), F.md5("text"))
    alone = F.when(version.isNull(), F.monotonically_increasing_id())
    return first.withColumns({"version": version, "alone": alone}).dropDuplicates(["group_id", "version", "alone"]).select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    found = contamination.find_passages(docs.select(COLUMNS), table(spark, data_dir, "benchmark"))
    return contamination.contamination(found).where(~F.col("contaminated")).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, each list with the end id."""
    encoded = subwords.encode_column(docs.select("doc_id", "lang", "source", "text"), piece_model())
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
