"""Incremental loading: batch ingest resumes exactly once, streams survive a
restart from their checkpoint, upserts are idempotent."""

import os
import uuid

import duckdb
import pytest

from churnkit.plans import ingest
from churnkit.plans.merge import merged_table
from churnkit.plans.storage import shared_dir
from churnkit.schemas import TABLE_SCHEMAS
from churnkit.sources import feed, tables
from churnkit.streaming.feed_stream import FeedFileStream, stream_complaint_counts
from tests.oracle import rows_of


def run_dir(spark, name):
    return f"{shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def rows(df):
    return rows_of(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def feed_lines(spark, sf_dir):
    return tables.read_feed_lines(spark, sf_dir)


def test_ingest_resumes_without_loss_or_repeat(spark, feed_lines):
    whole = run_dir(spark, "ingest-whole")
    expected = rows(ingest.ingest_feed_batches(spark, feed_lines, whole))
    stopped = run_dir(spark, "ingest-stopped")
    first = ingest.ingest_feed_batches(spark, feed_lines, stopped, stop_after=2)
    assert len({r.batch_id for r in first.collect()}) == 2
    again = ingest.ingest_feed_batches(spark, feed_lines, stopped)
    assert rows(again) == expected
    for table in TABLE_SCHEMAS:
        loaded = feed.load_file(feed_lines, table)
        assert rows(ingest.ingested_rows(spark, stopped, table).select(*loaded.columns)) == rows(loaded)


def _write_arrivals(sf_dir, folder):
    """Write the feed as arrival files: each batch split into two halves, so a
    file's lines arrive over two triggers."""
    os.makedirs(folder)
    src = os.path.join(sf_dir, "feed_lines.parquet")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    batches = [r[0] for r in con.sql(f"select distinct batch_id from '{src}' order by 1").fetchall()]
    paths = []
    for b in batches:
        for half, cond in (("a", "line_no % 2 = 1"), ("b", "line_no % 2 = 0")):
            path = os.path.join(folder, f"arrival-{b:08d}-{half}.parquet")
            con.execute(
                f"COPY (SELECT batch_id, received_at::TIMESTAMP AS received_at, source_file, line_no, line "
                f"FROM '{src}' WHERE batch_id = {b} AND {cond}) TO '{path}' (FORMAT parquet)"
            )
            paths.append(path)
    return paths


def test_stream_restart_matches_batch_loader(spark, sf_dir, feed_lines, tmp_path):
    staged_dir = str(tmp_path / "all")
    paths = _write_arrivals(sf_dir, staged_dir)
    live = str(tmp_path / "live")
    os.makedirs(live)
    work = run_dir(spark, "stream")
    # First run sees only the first three arrival files, then stops.
    for p in paths[:3]:
        os.link(p, os.path.join(live, os.path.basename(p)))
    first = FeedFileStream(spark, "subscriptions", work)
    first.start(live, available_now=True, max_files_per_trigger=1).awaitTermination()
    # Restart from the checkpoint after the rest has arrived.
    for p in paths[3:]:
        os.link(p, os.path.join(live, os.path.basename(p)))
    result = FeedFileStream(spark, "subscriptions", work).run(live, max_files_per_trigger=2)
    assert rows(result) == rows(feed.load_file(feed_lines, "subscriptions"))


def test_stream_waits_for_the_day_to_close(spark, tmp_path):
    """A batch is judged only after a line from a later day arrives: lines of a
    same-day batch arriving in between do not complete it."""
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    header = "FormulaID;FormulaCode;FormulaType;Duration"
    day1, day2 = dt.datetime(2010, 3, 1, 8), dt.datetime(2010, 3, 2, 8)
    # Made-up arrivals: batch 1 starts, a same-day resend (batch 9) arrives, batch 1
    # ends with a bad line, then the next day's batch 2 arrives.
    arrivals = [
        [(1, day1, "formula.txt", 1, header), (1, day1, "formula.txt", 2, "1;1;REG;12")],
        [(9, day1, "formula.txt", 1, header), (9, day1, "formula.txt", 2, "2;1;REG;12")],
        [(1, day1, "formula.txt", 3, "3;40000;REG;12")],
        [(2, day2, "formula.txt", 1, header), (2, day2, "formula.txt", 2, "4;1;REG;12")],
    ]
    live = tmp_path / "live"
    live.mkdir()

    def arrive(i):
        cols = list(zip(*arrivals[i]))
        table = pa.table(
            {"batch_id": pa.array(cols[0], pa.int64()), "received_at": pa.array(cols[1], pa.timestamp("us")),
             "source_file": cols[2], "line_no": pa.array(cols[3], pa.int64()), "line": cols[4]}
        )
        pq.write_table(table, str(live / f"arrival-{i}.parquet"))

    stream = FeedFileStream(spark, "formula", run_dir(spark, "stream-day"))
    for i in range(3):
        arrive(i)
    stream.start(str(live), available_now=True, max_files_per_trigger=1).awaitTermination()
    assert stream.result().count() == 0  # day 1 still open: nothing judged yet
    arrive(3)
    stream.start(str(live), available_now=True, max_files_per_trigger=1).awaitTermination()
    assert sorted(r.formulaid for r in stream.result().collect()) == ["2"]  # batch 1 rejected whole
    stream.finish()
    assert sorted(r.formulaid for r in stream.result().collect()) == ["2", "4"]


def test_stream_complaint_counts(spark, feed_lines):
    work = run_dir(spark, "complaints")
    loaded = feed.load_file(feed_lines, "complaints")
    loaded.write.parquet(f"{work}/accepted")
    got = stream_complaint_counts(spark, f"{work}/accepted")
    expected = {}
    for r in loaded.collect():
        ids, latest = expected.get(r.customerid, (set(), None))
        if r.complaintid is not None:
            ids = ids | {r.complaintid}
        if r.complaintdate is not None and (latest is None or r.complaintdate > latest):
            latest = r.complaintdate
        expected[r.customerid] = (ids, latest)
    assert {r.customerid: (r.numcomplaints, r.latest_complaint) for r in got.collect()} == {
        k: (len(v[0]), v[1]) for k, v in expected.items()
    }


@pytest.mark.parametrize("table", ["subscriptions", "customers"])
def test_upsert_is_idempotent(spark, sf_dir, feed_lines, table):
    stored = tables.read_table(spark, sf_dir, table)
    once = merged_table(stored, feed_lines, table)
    twice = merged_table(once, feed_lines, table)
    assert rows(once) == rows(twice)
    key = "subscriptionid" if table == "subscriptions" else "customerid"
    new_ids = {r[0] for r in feed.load_file(feed_lines, table).select(key).distinct().collect()} - {None}
    counts = {r[0]: r[1] for r in once.groupBy(key).count().collect()}
    assert all(counts[i] == 1 for i in new_ids)


def test_complaint_counts_continue_after_restart(spark, feed_lines):
    loaded = feed.load_file(feed_lines, "complaints")
    work = run_dir(spark, "complaints-restart")
    batches = sorted(r.batch_id for r in loaded.select("batch_id").distinct().collect())
    first, rest = batches[:2], batches[2:]
    loaded.where(loaded.batch_id.isin(first)).write.mode("append").parquet(f"{work}/accepted")
    partial = stream_complaint_counts(spark, f"{work}/accepted").collect()
    # More files arrive; the next run continues from the checkpoint.
    loaded.where(loaded.batch_id.isin(rest)).write.mode("append").parquet(f"{work}/accepted")
    resumed = stream_complaint_counts(spark, f"{work}/accepted")
    loaded.write.parquet(f"{work}/all")
    fresh = stream_complaint_counts(spark, f"{work}/all")
    assert 0 < len(partial) <= fresh.count()
    assert rows(resumed) == rows(fresh)


def test_ingest_quarantines_rejected_files(spark, feed_lines):
    work = run_dir(spark, "ingest-quarantine")
    ledger = ingest.ingest_feed_batches(spark, feed_lines, work)
    rejected = {(r.batch_id, r.source_file) for r in ledger.where("status = 'rejected'").collect()}
    assert rejected == {(r.batch_id, r.source_file) for r in feed.rejected_files(feed_lines).collect()}
    kept = spark.read.parquet(f"{work}/{ingest.QUARANTINE}")
    assert {(r.batch_id, r.source_file) for r in kept.select("batch_id", "source_file").distinct().collect()} == rejected


def test_ingest_in_chunks_matches_batch_by_batch(spark, feed_lines):
    one = run_dir(spark, "ingest-one")
    expected = rows(ingest.ingest_feed_batches(spark, feed_lines, one))
    chunked = run_dir(spark, "ingest-chunked")
    ingest.ingest_feed_batches(spark, feed_lines, chunked, stop_after=3, batches_per_commit=2)
    assert rows(ingest.ingest_feed_batches(spark, feed_lines, chunked, batches_per_commit=2)) == expected
    for table in TABLE_SCHEMAS:
        assert rows(ingest.ingested_rows(spark, chunked, table)) == rows(ingest.ingested_rows(spark, one, table))


def test_one_stream_for_every_kind(spark, sf_dir, feed_lines):
    from churnkit.schemas import TABLE_SCHEMAS as ALL

    stream = FeedFileStream(spark, list(ALL), run_dir(spark, "stream-all"))
    stream.run(tables.table_path(sf_dir, "feed_lines"))
    for table in ALL:
        assert rows(stream.result(table)) == rows(feed.load_file(feed_lines, table)), table


def test_streams_accept_an_empty_feed(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    live = tmp_path / "live"
    live.mkdir()
    empty = pa.table(
        {"batch_id": pa.array([], pa.int64()), "received_at": pa.array([], pa.timestamp("us")),
         "source_file": pa.array([], pa.string()), "line_no": pa.array([], pa.int64()),
         "line": pa.array([], pa.string())}
    )
    pq.write_table(empty, str(live / "arrival-0.parquet"))
    stream = FeedFileStream(spark, ["subscriptions", "complaints"], run_dir(spark, "stream-empty"))
    assert stream.run(str(live)).count() == 0
    work = run_dir(spark, "counts-empty")
    assert stream_complaint_counts(spark, f"{work}/missing").count() == 0


HEADER = "FormulaID;FormulaCode;FormulaType;Duration"


def arrive(folder, name, lines):
    """Write made-up feed lines (batch, day, line number, line) as one arrival file."""
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    folder.mkdir(exist_ok=True)
    batch, day, number, line = zip(*lines, strict=True)
    columns = {
        "batch_id": pa.array(batch, pa.int64()),
        "received_at": pa.array([dt.datetime(2010, 3, d, 8) for d in day], pa.timestamp("us")),
        "source_file": ["formula.txt"] * len(lines),
        "line_no": pa.array(number, pa.int64()),
        "line": line,
    }
    pq.write_table(pa.table(columns), str(folder / f"{name}.parquet"))


def test_batch_over_midnight_keeps_its_last_lines(spark, tmp_path):
    live = tmp_path / "live"
    arrive(live, "a", [(1, 1, 1, HEADER), (1, 1, 2, "1;1;REG;12")])
    arrive(live, "b", [(2, 2, 1, HEADER), (2, 2, 2, "2;1;REG;12")])
    arrive(live, "c", [(1, 2, 3, "3;1;REG;12")])
    stream = FeedFileStream(spark, "formula", run_dir(spark, "stream-midnight"))
    assert sorted(r.formulaid for r in stream.run(str(live), max_files_per_trigger=1).collect()) == ["1", "2", "3"]


def test_bounded_runs_during_a_batch_lose_nothing(spark, tmp_path):
    live = tmp_path / "live"
    stream = FeedFileStream(spark, "formula", run_dir(spark, "stream-twice"))
    arrive(live, "a", [(1, 1, 1, HEADER), (1, 1, 2, "1;1;REG;12")])
    assert [r.formulaid for r in stream.run(str(live)).collect()] == ["1"]
    arrive(live, "b", [(1, 1, 3, "3;1;REG;12")])
    assert sorted(r.formulaid for r in stream.run(str(live)).collect()) == ["1", "3"]
    # A bad line that arrives last rejects the file after all.
    arrive(live, "c", [(1, 1, 4, "4;40000;REG;12")])
    assert stream.run(str(live)).count() == 0


def test_number_of_jobs_does_not_grow_with_the_batches(spark, tmp_path):
    """Batches that are complete at the same time are judged together."""

    def jobs(name, batches):
        live, group = tmp_path / name, f"stream-{name}"
        days = range(1, batches + 1)
        arrive(live, "a", [x for b in days for x in ((b, b, 1, HEADER), (b, b, 2, f"{b};1;REG;12"))])
        stream = FeedFileStream(spark, "formula", run_dir(spark, group))
        stream.start(str(live)).awaitTermination()
        spark.sparkContext.setJobGroup(group, group)
        try:
            stream._emit({b: 1 for b in days})
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert sorted(int(r.formulaid) for r in stream.result().collect()) == list(days)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs("many", 12) == jobs("few", 3)


def test_complaint_counts_from_many_batches_take_few_tasks(spark, tmp_path):
    """Every task reports to the driver, so their number must not follow the batches."""
    import datetime as dt

    # Made-up complaints: one batch a day, all of one customer.
    header = "ComplaintID;CustomerID;ProductID;ComplaintDate;ComplaintType;SolutionType;FeedbackType"
    lines = [(b, n, text) for b in range(1, 13) for n, text in ((1, header), (2, f"{b};7;1;2009-12-{b:02d};2;3;5"))]
    source = str(tmp_path / "feed")
    spark.createDataFrame(
        [(b, dt.datetime(2010, 3, b, 8), "complaints.txt", n, text) for b, n, text in lines],
        "batch_id bigint, received_at timestamp, source_file string, line_no bigint, line string",
    ).coalesce(1).write.parquet(source)
    stream = FeedFileStream(spark, "complaints", run_dir(spark, "stream-tasks"))
    stream.start(source).awaitTermination()
    spark.sparkContext.setJobGroup("complaint-tasks", "judge again")
    try:
        stream._emit({b: 1 for b in range(1, 13)})
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {i for job in tracker.getJobIdsForGroup("complaint-tasks") for i in tracker.getJobInfo(job).stageIds}
    assert sum(info.numTasks for i in stages if (info := tracker.getStageInfo(i))) < 60
    counts = stream_complaint_counts(spark, stream.output).collect()
    assert [tuple(r) for r in counts] == [("7", 12, dt.date(2009, 12, 12))]


def test_ingest_types_all_batches_together(spark):
    """A batch that is committed on its own costs few jobs more."""
    import datetime as dt

    def jobs(batches):
        # Made-up plan catalogues, one a day; each is committed on its own.
        lines = [(b, dt.datetime(2010, 3, b), "formula.txt", n, text) for b in range(1, batches + 1) for n, text in ((1, HEADER), (2, f"{b};1;REG;12"))]
        group, work = f"ingest-{batches}", run_dir(spark, f"ingest-{batches}")
        given = spark.createDataFrame(lines, "batch_id bigint, received_at timestamp, source_file string, line_no bigint, line string")
        spark.sparkContext.setJobGroup(group, group)
        try:
            ingest.ingest_feed_batches(spark, given, work, batches_per_commit=1)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert ingest.ingested_rows(spark, work, "formula").count() == batches
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(8) - jobs(2) <= 2 * 6
