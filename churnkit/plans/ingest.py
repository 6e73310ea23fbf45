"""Batch-by-batch ingest of the feed into the typed tables, exactly once.

Each batch is validated with the loaders' rules and its accepted rows are
put into the partition ``batch_id=<b>`` of each typed table (rejected
files' raw lines go to ``_quarantine/batch_id=<b>``); only then is the
batch's ledger partition written.  A batch counts as committed when
its ledger partition exists.  On restart, committed batches are skipped
and an interrupted batch is processed again; because it replaces
exactly its own ``batch_id`` partition, a retried batch never duplicates
rows.  Rows that a table held before the first batch are copied into a partition
without a ``batch_id`` once, so the typed table is complete (``typed_table``).

The pending lines are first stored by batch, dealt to tasks in the order of the batches: a
task writes the files of few batches, and a large batch is spread over several tasks.  All
are then validated and typed together, and only moving their partitions into the tables is
done batch by batch, so the number of Spark jobs hardly grows with the number of batches.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.plans.storage import move, path_exists, write_table
from churnkit.schemas import TABLE_SCHEMAS
from churnkit.sources import feed as feedmod

LEDGER = "_ledger"
PENDING = "_pending"
READY = "_ready"
QUARANTINE = "_quarantine"
#: The partition of rows without a batch, by its name in storage.
EARLIER_ROWS = "batch_id=__HIVE_DEFAULT_PARTITION__"

log = logging.getLogger(__name__)


def committed_batches(spark: SparkSession, work_dir: str) -> set[int]:
    path = f"{work_dir}/{LEDGER}"
    if not path_exists(spark, path):
        return set()
    return {r.batch_id for r in spark.read.parquet(path).select("batch_id").distinct().collect()}


def _type_batches(spark: SparkSession, lines: DataFrame, ready: str) -> dict[int, list[tuple]]:
    """Validate all files of ``lines`` and write their rows under ``ready``, laid out as in the
    typed tables.  Returns the ledger's rows by batch."""
    parsed = {table: feedmod.parse_lines(lines, table) for table in TABLE_SCHEMAS}
    # One job judges every file; the verdicts are one row per file
    # (at most one per kind of file and batch), so they are small metadata.
    verdicts = reduce(DataFrame.unionByName, [feedmod.file_verdicts(p) for p in parsed.values()])
    files = lines.select(*feedmod.FILE_KEY).distinct()
    judged = files.join(verdicts, feedmod.FILE_KEY, "left").collect()
    rejected = sorted((r.batch_id, r.source_file) for r in judged if (r.bad_lines or 0) > 0)
    rejected_df = spark.createDataFrame(rejected, "batch_id bigint, source_file string")
    for table, rows in parsed.items():
        cols = [n for n, _, _ in feedmod.column_specs(table)]
        # The rejected-file list has at most one row per file.
        accepted = rows.join(F.broadcast(rejected_df), feedmod.FILE_KEY, "left_anti")
        accepted.select(*cols, "line_no", "received_at", "batch_id").write.partitionBy("batch_id").parquet(f"{ready}/{table}")
    if rejected:
        # Rejected files are kept apart, raw, for inspection.
        quarantined = lines.join(F.broadcast(rejected_df), feedmod.FILE_KEY, "left_semi")
        quarantined.write.partitionBy("batch_id").parquet(f"{ready}/{QUARANTINE}")
    ledger_rows: dict[int, list[tuple]] = {}
    for r in judged:
        bad = (r.bad_lines or 0) > 0
        row = (r.batch_id, r.source_file, "rejected" if bad else "loaded", 0 if bad else int(r.data_lines or 0))
        ledger_rows.setdefault(r.batch_id, []).append(row)
    return ledger_rows


def _commit(spark: SparkSession, ready: str, batch_ids: list[int], ledger_rows: dict[int, list[tuple]], work_dir: str) -> None:
    """Move the partitions of the given batches into the typed tables, then record the
    batches as committed.

    Partitions that an interrupted run left there are set aside first, so these batches
    are simply committed again on restart."""
    for b in batch_ids:
        for table in (*TABLE_SCHEMAS, QUARANTINE):
            new, target = f"{ready}/{table}/batch_id={b}", f"{work_dir}/{table}/batch_id={b}"
            if path_exists(spark, target):
                move(spark, target, f"{work_dir}/_replaced/{table}-{b}-{uuid.uuid4().hex[:12]}")
            if path_exists(spark, new):
                move(spark, new, target)
    recorded = spark.createDataFrame(
        [row for b in batch_ids for row in ledger_rows[b]],
        "batch_id bigint, source_file string, status string, rows_loaded bigint",
    )
    # Written last: its partitions mark the batches as committed.
    writer = recorded.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch_id").parquet(f"{work_dir}/{LEDGER}")
    log.info("batches %s committed", batch_ids)


def ingest_feed_batches(
    spark: SparkSession,
    feed: DataFrame,
    work_dir: str,
    stop_after: int | None = None,
    batches_per_commit: int = 20,
    stored: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Ingest pending batches in increasing batch_id; returns the ledger, one row per
    file: batch_id, source_file, status ('loaded' or 'rejected'), rows_loaded.

    Batches are committed ``batches_per_commit`` at a time; what an interrupted run hasn't
    committed is validated again.  ``stop_after`` ends the
    run after that many newly committed batches (a planned stop; a later call
    resumes).  ``stored`` gives the rows that typed tables held before, by table."""
    for table, rows in (stored or {}).items():
        if not path_exists(spark, f"{work_dir}/{table}/{EARLIER_ROWS}"):
            write_table(rows.select(*TABLE_SCHEMAS[table].names), f"{work_dir}/{table}/{EARLIER_ROWS}")
    done = committed_batches(spark, work_dir)
    # Batch ids are metadata (one value per delivery), not table rows.
    pending = sorted(r.batch_id for r in feed.select("batch_id").distinct().collect() if r.batch_id not in done)
    if stop_after is not None:
        pending = pending[:stop_after]
    if not pending:
        return ledger(spark, work_dir)
    by_batch = f"{work_dir}/{PENDING}/{uuid.uuid4().hex[:12]}"
    order = ["batch_id", "source_file", "line_no"]
    todo = feed.where(F.col("batch_id").isin(pending)).repartitionByRange(*order).sortWithinPartitions(*order)
    todo.write.partitionBy("batch_id").parquet(by_batch)
    feed = spark.read.schema(feed.schema).parquet(by_batch)
    ready = f"{work_dir}/{READY}/{uuid.uuid4().hex[:12]}"
    ledger_rows = _type_batches(spark, feed, ready)
    step = max(1, batches_per_commit)
    for i in range(0, len(pending), step):
        _commit(spark, ready, pending[i : i + step], ledger_rows, work_dir)
    return ledger(spark, work_dir)


def ledger(spark: SparkSession, work_dir: str) -> DataFrame:
    path = f"{work_dir}/{LEDGER}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "batch_id bigint, source_file string, status string, rows_loaded bigint")
    return spark.read.parquet(path).select(
        F.col("batch_id").cast("bigint"), "source_file", "status", "rows_loaded"
    )


def typed_table(spark: SparkSession, work_dir: str, table: str) -> DataFrame:
    """The typed table as it stands: earlier rows and every row ingested since, the latter
    with batch_id, line_no and received_at."""
    # Read with the declared schema: a kind whose files were all rejected has a
    # folder without data files.
    fields = [f"{n} {k}" for n, k, _ in feedmod.column_specs(table)]
    schema = ", ".join([*fields, "line_no bigint", "received_at timestamp", "batch_id bigint"])
    path = f"{work_dir}/{table}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def ingested_rows(spark: SparkSession, work_dir: str, table: str) -> DataFrame:
    """Rows that the ingest added to ``table``, with batch_id and line_no."""
    rows = typed_table(spark, work_dir, table).where("batch_id is not null")
    return rows.select(*TABLE_SCHEMAS[table].names, "batch_id", "line_no")
