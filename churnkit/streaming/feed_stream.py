"""Load delivered files from a stream of feed lines (one or several kinds per
stream).

Lines arrive in ``received_at`` order and a file's lines may be spread
over several triggers, so a file is judged only when its batch is
complete.  All lines of a batch arrive on one day, and batches of the same
day may interleave (a re-sent file arrives in a batch of its own while the
day's main batch is still arriving).  Completion therefore follows event
time at day granularity: a batch is complete once a line received on a
later day has arrived, and every staged batch is complete when the stream
has ended (``finish``).

Each trigger (``foreachBatch``):

1. stages its lines under ``staging/batch_id=<b>/epoch=<id>`` and notes under
   ``seen/epoch=<id>`` the arrival day of every batch seen so far, of every file
   kind (a replayed epoch rewrites the same folders, so a restart never stages a
   line twice);
2. judges all complete batches that have lines they weren't judged with, by the same
   rules as the batch loaders, and writes their accepted rows to
   ``<out>/<table>/batch_id=<b>`` (a rewrite of a batch replaces it).  They are judged
   together, so the number of Spark jobs doesn't depend on the number of batches;
3. adds to ``judged`` the last epoch each of them was judged with.

Lines that arrive after their batch was judged (over midnight, or between two
bounded runs) therefore cause it to be judged again, as a whole.

The query's checkpoint records which input was consumed, so a restarted
stream continues where it stopped and neither loses nor repeats rows.

A trigger's notes take over those of the trigger before it, and a batch's lines lie in
one folder.  A trigger therefore reads the latest notes and the lines of the batches it
judges, however long the stream has been running.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.plans.storage import is_directory, path_exists
from churnkit.schemas import FEED_LINES_SCHEMA, SOURCE_FILES, TABLE_SCHEMAS
from churnkit.sources import feed as feedmod


log = logging.getLogger(__name__)

# Bookkeeping tables are read with their schemas: a trigger that saw no rows
# leaves a folder without data files, from which no schema can be inferred.
STAGED_SCHEMA = "received_at timestamp, source_file string, line_no bigint, line string, batch_id bigint, epoch bigint"
SEEN_SCHEMA = "batch_id bigint, day date, last_epoch bigint"
JUDGED_SCHEMA = "batch_id bigint, epoch bigint"


class FeedFileStream:
    """Stream delivered files of one or several kinds (``tables``) into their
    typed tables ``<work_dir>/<table>``, partitioned by batch."""

    def __init__(self, spark: SparkSession, tables: str | list[str], work_dir: str):
        self.spark = spark
        self.tables = [tables] if isinstance(tables, str) else list(tables)
        self.table = self.tables[0]
        self.work_dir = work_dir.rstrip("/")
        self.staging = f"{self.work_dir}/staging"
        self.seen = f"{self.work_dir}/seen"
        self.judged = f"{self.work_dir}/judged"
        self.output = self.output_path(self.table)
        self.checkpoint = f"{self.work_dir}/_checkpoint"

    def output_path(self, table: str) -> str:
        return f"{self.work_dir}/{table}"

    # -- state kept in storage -------------------------------------------------
    def _seen(self, epoch: int) -> DataFrame:
        """Every batch seen up to ``epoch``: its first arrival day and the last epoch with lines of it."""
        return self.spark.read.schema(SEEN_SCHEMA).parquet(f"{self.seen}/epoch={epoch}")

    def _last_epoch(self) -> int | None:
        if not path_exists(self.spark, self.seen):
            return None
        return self.spark.read.schema(f"{SEEN_SCHEMA}, epoch bigint").parquet(self.seen).agg(F.max("epoch")).first()[0]

    def _judged_epochs(self) -> dict[int, int]:
        """The last epoch that each judged batch was judged with."""
        if not path_exists(self.spark, self.judged):
            return {}
        notes = self.spark.read.schema(JUDGED_SCHEMA).parquet(self.judged)
        return {r.batch_id: r.epoch for r in notes.groupBy("batch_id").agg(F.max("epoch").alias("epoch")).collect()}

    def _emit(self, batches: dict[int, int]) -> None:
        """Judge the given batches, all of them together, and write their accepted rows."""
        if not batches:
            return
        # A batch may hold other kinds of file only.
        staged = [path for b in sorted(batches) if path_exists(self.spark, path := f"{self.staging}/batch_id={b}")]
        if staged:
            lines = self.spark.read.schema(STAGED_SCHEMA).option("basePath", self.staging).parquet(*staged)
            for table in self.tables:
                self._load(lines, table)
        # Written last: a batch counts as judged once every table has it.
        notes = self.spark.createDataFrame(sorted(batches.items()), JUDGED_SCHEMA)
        notes.coalesce(1).write.mode("append").parquet(self.judged)
        log.info("%s: batches %s judged and emitted", ", ".join(self.tables), sorted(batches))

    def _load(self, lines: DataFrame, table: str) -> None:
        """Write the accepted rows of one kind of file, in place of what its batches had before."""
        # The lines of one kind in one batch are one file: a bad line rejects them all.
        verdicts = feedmod.file_verdicts(feedmod.parse_lines(lines, table))
        rejected = sorted(r.batch_id for r in verdicts.where("bad_lines > 0").collect())
        accepted = lines.where((F.col("source_file") == SOURCE_FILES[table]) & ~F.col("batch_id").isin(rejected))
        # Dealt by batch, so that a task writes the files of few batches.
        key = ["batch_id", "line_no"]
        rows = feedmod.parse_lines(accepted.repartitionByRange(*key).dropDuplicates(key), table)
        rows = rows.select(*[n for n, _, _ in feedmod.column_specs(table)], "line_no", "batch_id")
        path = self.output_path(table)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id").parquet(path)
        for b in rejected:
            # Accepted earlier, before its bad line arrived.
            if path_exists(self.spark, f"{path}/batch_id={b}"):
                rows.drop("batch_id").limit(0).write.mode("overwrite").parquet(f"{path}/batch_id={b}")

    def _pending_complete(self, epoch: int, final: bool) -> dict[int, int]:
        """Complete batches with lines they weren't judged with, and their last epoch."""
        # Per-delivery metadata: one small row per batch.
        seen = self._seen(epoch).collect()
        latest = max((r.day for r in seen), default=None)
        judged = self._judged_epochs()
        return {r.batch_id: r.last_epoch for r in seen if judged.get(r.batch_id, -1) < r.last_epoch and (final or r.day < latest)}

    # -- streaming -------------------------------------------------------------
    def _on_batch(self, df: DataFrame, epoch_id: int) -> None:
        # Arrival day in UTC, whatever the session's time zone.
        utc_day = F.to_date(F.to_utc_timestamp(F.col("received_at"), F.current_timezone()))
        seen = df.groupBy("batch_id").agg(F.min(utc_day).alias("day")).withColumn("last_epoch", F.lit(epoch_id).cast("bigint"))
        if epoch_id > 0:
            seen = self._seen(epoch_id - 1).union(seen)
        seen = seen.groupBy("batch_id").agg(F.min("day").alias("day"), F.max("last_epoch").alias("last_epoch"))
        seen.coalesce(1).write.mode("overwrite").parquet(f"{self.seen}/epoch={epoch_id}")
        wanted = [SOURCE_FILES[t] for t in self.tables]
        mine = df.where(F.col("source_file").isin(wanted)).withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        writer = mine.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id", "epoch").parquet(self.staging)
        self._emit(self._pending_complete(epoch_id, final=False))

    def start(self, source: str, available_now: bool = True, max_files_per_trigger: int | None = None):
        reader = self.spark.readStream.schema(FEED_LINES_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if is_directory(self.spark, source):
            lines = reader.parquet(source)
        else:
            # A single file: watch its folder for files of that name.
            folder, name = source.rstrip("/").rsplit("/", 1)
            lines = reader.option("pathGlobFilter", name).parquet(folder)
        writer = lines.writeStream.foreachBatch(self._on_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def finish(self) -> None:
        """The stream has ended: every staged batch is complete."""
        epoch = self._last_epoch()
        if epoch is not None:
            self._emit(self._pending_complete(epoch, final=True))

    def result(self, table: str | None = None) -> DataFrame:
        """Typed rows emitted so far for ``table`` (the first kind by default)."""
        table = table or self.table
        cols = [n for n, _, _ in feedmod.column_specs(table)]
        path = self.output_path(table)
        if not path_exists(self.spark, path):
            return feedmod.load_file(self.spark.createDataFrame([], FEED_LINES_SCHEMA), table)
        # With its schema: a kind whose files were all rejected has no data files.
        fields = ", ".join(f"{name} {kind}" for name, kind, _ in feedmod.column_specs(table))
        stored = self.spark.read.schema(f"{fields}, line_no bigint, batch_id bigint").parquet(path)
        return stored.select(*cols, "batch_id", "line_no")

    def run(self, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Process everything available, then finish; returns the typed rows of
        the first kind."""
        query = self.start(source, available_now=True, max_files_per_trigger=max_files_per_trigger)
        query.awaitTermination()
        self.finish()
        return self.result()


def stream_complaint_counts(spark: SparkSession, accepted_dir: str) -> DataFrame:
    """Complaint counts per customer over the complaint rows streamed so far.

    ``accepted_dir`` is the stream's table of complaints.  A batch is replaced there
    when more of its lines arrive, and a file can still be rejected then, so the counts
    are taken from the table as it stands: ``numcomplaints`` = distinct non-NULL
    complaint ids, ``latest_complaint`` = greatest complaint date.  Copies of a
    complaint are combined before the shuffle; the NULL customer is a group too.
    """
    if not path_exists(spark, accepted_dir):
        return spark.createDataFrame([], "customerid string, numcomplaints bigint, latest_complaint date")
    pairs = (
        spark.read.schema(TABLE_SCHEMAS["complaints"]).parquet(accepted_dir)
        .groupBy("customerid", "complaintid")
        .agg(F.max("complaintdate").alias("latest"))
    )
    return pairs.groupBy("customerid").agg(
        F.count("complaintid").alias("numcomplaints"), F.max("latest").alias("latest_complaint")
    )
