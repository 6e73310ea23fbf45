"""Delivered ``;``-delimited files read from any path Spark can read.

Files are read with Spark's text source (splittable, so a large file is read
by many tasks) and turned into the same line table as the feed:
``(batch_id, received_at, source_file, line_no, line)``; the feed parser
then types and validates them, rejecting a file with any bad line.

Line numbers are computed without gathering a file into one task: lines of
one file block are consecutive within their partition, so a line's index
in its block is its row id minus the block's first row id, and the number
of lines in earlier blocks of the same file comes from a small per-block
count table (one row per block) with a running sum per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.schemas import SOURCE_FILES
from churnkit.sources import feed as feedmod


def read_delivered_files(spark: SparkSession, path: str | list[str], source_file: str | None = None) -> DataFrame:
    """Lines of every file under ``path`` in the feed's line-table shape.

    Each file is its own delivery: ``batch_id`` is a stable hash of the file's
    path and ``received_at`` its modification time.  ``source_file`` is the
    file's name, or ``source_file`` when given (to load files of any name as
    one kind of table).  Lines split on ``\\n`` only; a trailing carriage return
    stays on the line for the parser to drop.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.monotonically_increasing_id().alias("_row"),
    )
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first")
    )
    earlier = F.coalesce(
        F.sum("_lines").over(
            Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    offsets = blocks.select("file_path", "block_start", "_first", earlier.alias("_before"))
    # One row per file block.  Spark broadcasts it while it is small; with very many
    # files it shuffles instead, at most one block's lines to a key.
    numbered = raw.join(offsets, ["file_path", "block_start"])
    name = F.lit(source_file) if source_file else F.col("file_name")
    return numbered.select(
        F.xxhash64("file_path").alias("batch_id"),
        "received_at",
        name.alias("source_file"),
        (F.lit(1) + F.col("_before") + F.col("_row") - F.col("_first")).alias("line_no"),
        "line",
        "file_path",
    )


def load_table_files(
    spark: SparkSession, path: str | list[str], table: str, text_zip: bool = False, with_provenance: bool = False
) -> DataFrame:
    """Typed rows of every accepted file of ``table`` under ``path``; a file with a
    bad line contributes nothing.  With ``with_provenance`` the rows keep
    ``batch_id`` (per file) and ``line_no``."""
    lines = read_delivered_files(spark, path, SOURCE_FILES[table])
    loaded = feedmod.load_file(lines.drop("file_path"), table, text_zip)
    if with_provenance:
        return loaded
    return loaded.drop("batch_id", "line_no")


def rejected_table_files(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """Files of ``table`` under ``path`` that fail validation: file path, first bad
    line and number of bad lines."""
    lines = read_delivered_files(spark, path, SOURCE_FILES[table])
    verdicts = feedmod.file_verdicts(feedmod.parse_lines(lines.drop("file_path"), table))
    names = lines.select("batch_id", "file_path").distinct()
    return verdicts.where(F.col("bad_lines") > 0).join(names, "batch_id").select(
        "file_path", "first_bad_line", "bad_lines"
    )


def load_customers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return load_table_files(spark, path, "customers")


def load_formula(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return load_table_files(spark, path, "formula")


def load_subscriptions(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return load_table_files(spark, path, "subscriptions")


def load_delivery(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return load_table_files(spark, path, "delivery")


def load_complaints(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return load_table_files(spark, path, "complaints")


def load_credit(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return load_table_files(spark, path, "credit")


def load_customers_text_zip(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Customer files with zip and gender kept as text (leading zeros survive)."""
    return load_table_files(spark, path, "customers", text_zip=True)
