"""Merge the feed's customer and subscription lines into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

from churnkit.operators.history import version_history
from churnkit.operators.upsert import upsert
from churnkit.plans.storage import path_exists, write_table
from churnkit.sources import feed as feedmod

KEYS = {"subscriptions": "subscriptionid", "customers": "customerid"}


def merged_table(stored: DataFrame, feed: DataFrame, table: str) -> DataFrame:
    """``stored`` with the accepted feed rows of ``table`` upserted by id; the
    newest version (greatest received_at, batch_id, line_no) wins."""
    new_rows = feedmod.load_file(feed, table, keep_arrival=True)
    return upsert(stored, new_rows, KEYS[table])


def merge_updates_job(
    spark: SparkSession, stored: DataFrame, feed: DataFrame, table: str, out_dir: str
) -> DataFrame:
    """Write the merged table to ``<out_dir>/<table>`` (replacing an earlier one)
    and return it as stored.  Merging the same feed again gives the same rows."""
    path = f"{out_dir}/{table}"
    # Parsed once: judging the files and taking their rows both read the cache.
    parsed = feedmod.parse_lines(feed, table).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cols = [n for n, _, _ in feedmod.column_specs(table)]
        new_rows = feedmod.accepted_lines(parsed).select(*cols, "batch_id", "line_no", "received_at")
        write_table(upsert(stored, new_rows, KEYS[table]), path)
    finally:
        parsed.unpersist()
    return spark.read.parquet(path)


def build_customer_history_job(spark: SparkSession, stored: DataFrame, feed: DataFrame, out_dir: str) -> DataFrame:
    """Store every version of the customers with its validity (``<out_dir>/customer_history``).

    ``stored`` is the customers table as it was before the first feed.  Customer lines of
    earlier calls are kept in ``<out_dir>/customer_lines``, so later feeds may hold new
    batches only, in any order, and applying one again changes nothing."""
    lines = feedmod.load_file(feed, "customers", keep_arrival=True)
    path = f"{out_dir}/customer_lines"
    if path_exists(spark, path):
        lines = spark.read.parquet(path).unionByName(lines).dropDuplicates(["batch_id", "line_no"])
    write_table(lines, path)
    write_table(version_history(stored, spark.read.parquet(path), "customerid"), f"{out_dir}/customer_history")
    return spark.read.parquet(f"{out_dir}/customer_history")
