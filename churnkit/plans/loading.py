"""Load delivered files into typed tables, quarantining rejected files.

The list of rejected files is stored before it is joined with the lines: Spark then knows
its size, and broadcasts it only while it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from churnkit.plans.storage import write_table
from churnkit.schemas import TABLE_SCHEMAS
from churnkit.sources import feed as feedmod


def load_delivered_files(
    spark: SparkSession,
    feed: DataFrame,
    table: str,
    out_dir: str,
    text_zip: bool = False,
    keep_arrival: bool = False,
) -> DataFrame:
    """Validate every delivered file of ``table``; write the accepted rows as the
    typed table ``<out_dir>/<table>`` (replacing an earlier one), the rejected
    files' report ``<out_dir>/<table>_rejected_files`` and their raw lines
    ``<out_dir>/<table>_rejected_lines``.  Returns the typed table as stored
    (with ``received_at`` too when ``keep_arrival``, for upserts).
    """
    name = f"{table}_text_zip" if text_zip else table
    # Parsed once, used for the verdicts and for the accepted rows.
    parsed = feedmod.parse_lines(feed, table, text_zip).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        verdicts = feedmod.file_verdicts(parsed)
        rejected = verdicts.where(F.col("bad_lines") > 0)
        write_table(
            rejected.select("batch_id", "source_file", "first_bad_line", "bad_lines"),
            f"{out_dir}/{name}_rejected_files",
        )
        rejected_keys = spark.read.parquet(f"{out_dir}/{name}_rejected_files").select(*feedmod.FILE_KEY)
        quarantined = feed.join(rejected_keys, feedmod.FILE_KEY, "left_semi")
        write_table(quarantined, f"{out_dir}/{name}_rejected_lines")
        cols = [n for n, _, _ in feedmod.column_specs(table, text_zip)]
        extra = ["received_at"] if keep_arrival else []
        accepted = parsed.join(rejected_keys, feedmod.FILE_KEY, "left_anti")
        write_table(accepted.select(*cols, "batch_id", "line_no", *extra), f"{out_dir}/{name}")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out_dir}/{name}")


def lines_by_kind(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """The feed stored by kind of file (``<out_dir>/_lines``), so that each kind reads its own
    lines only and the feed itself is read once."""
    write_table(feed, f"{out_dir}/_lines", partition_by=["source_file"])
    return spark.read.schema(feed.schema).parquet(f"{out_dir}/_lines").select(*feed.columns)


def quarantine_feed(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """Judge every delivered file of every kind; write the report of rejected files
    (``<out_dir>/rejected_files``) and their raw lines, kept apart for inspection
    (``<out_dir>/rejected_lines``, partitioned by source file).  Returns the report
    as stored: batch_id, source_file, first_bad_line, bad_lines."""
    feed = lines_by_kind(spark, feed, out_dir)
    report = feedmod.rejected_files(feed)
    write_table(report, f"{out_dir}/rejected_files")
    stored = spark.read.parquet(f"{out_dir}/rejected_files")
    lines = feed.join(stored.select(*feedmod.FILE_KEY), feedmod.FILE_KEY, "left_semi")
    write_table(lines, f"{out_dir}/rejected_lines", partition_by=["source_file"])
    return stored


def load_all_delivered(
    spark: SparkSession, feed: DataFrame, out_dir: str, keep_arrival: bool = False
) -> dict[str, DataFrame]:
    """Judge and load every kind of delivered file, parsing each kind once.

    Per kind: the parsed lines are cached, judged (one verdict row per file),
    and the accepted rows written as the typed table ``<out_dir>/<table>``.
    The verdicts of all kinds form the quarantine report
    ``<out_dir>/rejected_files``; the raw lines of rejected files go to
    ``<out_dir>/rejected_lines``.  Returns the stored tables by name."""
    feed = lines_by_kind(spark, feed, out_dir)
    loaded, verdict_paths = {}, []
    for table in TABLE_SCHEMAS:
        cols = [n for n, _, _ in feedmod.column_specs(table)]
        extra = ["received_at"] if keep_arrival else []
        parsed = feedmod.parse_lines(feed, table).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            verdict_path = f"{out_dir}/_verdicts/{table}"
            rejected = feedmod.file_verdicts(parsed).where(F.col("bad_lines") > 0)
            write_table(rejected.select("batch_id", "source_file", "first_bad_line", "bad_lines"), verdict_path)
            verdict_paths.append(verdict_path)
            keys = spark.read.parquet(verdict_path).select(*feedmod.FILE_KEY)
            accepted = parsed.join(keys, feedmod.FILE_KEY, "left_anti")
            write_table(accepted.select(*cols, "batch_id", "line_no", *extra), f"{out_dir}/{table}")
        finally:
            parsed.unpersist()
        loaded[table] = spark.read.parquet(f"{out_dir}/{table}")
    report = spark.read.parquet(*verdict_paths)
    write_table(report, f"{out_dir}/rejected_files")
    report = spark.read.parquet(f"{out_dir}/rejected_files")
    lines = feed.join(report.select(*feedmod.FILE_KEY), feedmod.FILE_KEY, "left_semi")
    write_table(lines, f"{out_dir}/rejected_lines", partition_by=["source_file"])
    return loaded
