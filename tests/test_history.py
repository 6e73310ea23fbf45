"""Versions of customers, and tables that are replaced safely."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from churnkit.operators.history import version_history
from churnkit.plans import ingest
from churnkit.plans.merge import build_customer_history_job, merged_table
from churnkit.plans.monthly_subscribers import build_month_summaries_job
from churnkit.plans.storage import new_run_dir, write_table
from churnkit.schemas import TABLE_SCHEMAS
from churnkit.sources import feed, tables
from tests.oracle import duck, rows_of


def rows(df):
    return rows_of(tuple(r) for r in df.collect())


def plain_history(stored, loaded):
    """The same rules over lists of (id, city) and (id, city, received, batch, line)."""
    out = []
    for key in sorted({r[0] for r in stored + loaded if r[0] is not None}):
        known = {r for r in stored if r[0] == key}
        arrived = {}
        for r in sorted((r for r in loaded if r[0] == key), key=lambda r: r[2:]):
            arrived[r[2]] = r[:2]
        versions, before = [], next(iter(known)) if len(known) == 1 else None
        for at, row in sorted(arrived.items()):
            if row != before:
                versions.append((row, at))
            before = row
        ends = [at for _, at in versions] + [None]
        out += [(*row, None, ends[0]) for row in known]
        out += [(*row, at, end) for (row, at), end in zip(versions, ends[1:], strict=True)]
    return out


def test_versions_equal_brute_force(spark):
    """Made-up ids and cities with repeats, missing values and equal arrival times."""
    rng = random.Random(1)
    ids, cities = [*"abcdefghijkl", None], ["x", "y", None]
    stored = [(rng.choice(ids), rng.choice(cities)) for _ in range(20)]
    times = [dt.datetime(2010, 1, d) for d in range(1, 6)]
    loaded = [(rng.choice(ids), rng.choice(cities), rng.choice(times), rng.randint(1, 3), n) for n in range(120)]
    known = spark.createDataFrame(stored, "id string, city string")
    found = version_history(known, spark.createDataFrame(loaded, "id string, city string, received_at timestamp, batch_id long, line_no long"), "id")
    assert rows(found) == rows_of(plain_history(stored, loaded))


def test_history_is_the_same_however_feeds_arrive(spark, sf_dir):
    stored, lines = tables.customers(spark, sf_dir), tables.read_feed_lines(spark, sf_dir)
    whole = rows(build_customer_history_job(spark, stored, lines, new_run_dir(spark, "history")))
    out = new_run_dir(spark, "history")
    for part in ("batch_id % 2 = 1", "batch_id % 2 = 0", "batch_id % 3 = 0"):
        found = build_customer_history_job(spark, stored, lines.where(part), out)
    assert rows(found) == whole
    newest = found.where("valid_to is null").select(*stored.columns)
    merged = merged_table(stored, lines, "customers").where("customerid is not null").distinct()
    assert rows(newest) == rows(merged)


def test_failed_job_leaves_the_earlier_table(spark):
    path = f"{new_run_dir(spark, 'replace')}/numbers"
    write_table(spark.range(5), path)
    broken = spark.range(9).select(F.when(F.col("id") == 7, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        write_table(broken, path)
    assert spark.read.parquet(path).count() == 5
    write_table(spark.read.parquet(path).where("id > 2"), path)
    assert {r.id for r in spark.read.parquet(path).collect()} == {3, 4}


def test_typed_tables_hold_earlier_and_new_rows_after_a_stop(spark, sf_dir):
    lines = tables.read_feed_lines(spark, sf_dir)
    stored = {name: tables.read_table(spark, sf_dir, name) for name in TABLE_SCHEMAS}
    out = new_run_dir(spark, "ingest")
    ingest.ingest_feed_batches(spark, lines, out, stop_after=3, batches_per_commit=2, stored=stored)
    ingest.ingest_feed_batches(spark, lines, out, batches_per_commit=50, stored=stored)
    for name, earlier in stored.items():
        loaded = feed.load_file(lines, name).select(*earlier.columns)
        assert rows(ingest.typed_table(spark, out, name).select(*earlier.columns)) == rows(earlier.unionByName(loaded))


def test_month_ranges_stay_within_five_percent(spark, sf_dir):
    subs = tables.subscriptions(spark, sf_dir)
    found = {(r.from_month, r.to_month): r.subscribers for r in build_month_summaries_job(spark, subs, new_run_dir(spark, "months")).collect()}
    assert len(found) == 84 * 85 // 2
    months = sorted({m for m, _ in found})
    held = {m: set() for m in months}
    sql = "select customerid, startdate, enddate from subscriptions where customerid is not null and startdate <= enddate"
    for customer, start, end in duck(sf_dir).sql(sql).fetchall():
        for month, following in itertools.pairwise([*months, dt.date(2013, 1, 1)]):
            if start < following and end >= month:
                held[month].add(customer)
    for i, first in enumerate(months):
        seen = set()
        for last in months[i:]:
            seen |= held[last]
            assert abs(found[first, last] - len(seen)) <= 0.05 * len(seen)


def test_terms_of_one_reseller_are_spread_over_tasks(spark, monkeypatch):
    from churnkit.operators import matching

    # Made-up: one customer holds 800 terms of one product.
    day = dt.date(2010, 1, 5)
    subs = spark.createDataFrame(
        [(f"s{i}", "reseller", "1", day, dt.date(2010, 12, 31)) for i in range(800)],
        "subscriptionid string, customerid string, productid string, startdate date, enddate date",
    )
    points = spark.createDataFrame([("reseller", "1", day)], "customerid string, productid string, day date")
    given, pieces = [], matching.year_pieces
    monkeypatch.setattr(matching, "year_pieces", lambda terms, *rest: given.append(terms) or pieces(terms, *rest))
    earlier = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    # Small tables would otherwise be broadcast, or read by one task.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = matching.running_on(points, subs, ["customerid", "productid"]).collect()
        sizes = [r["count"] for r in given[0].groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        for key, value in earlier.items():
            spark.conf.set(key, value)
    assert [r.running for r in found] == [800]
    assert sum(sizes) == 800 and max(sizes) < 200
