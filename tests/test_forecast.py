"""The yearly churn panel is rebuilt by snapshot; the backtest measures what it can."""

import datetime as dt
import os
import threading

from churnkit import queries
from churnkit.plans import forecast
from churnkit.plans.storage import new_run_dir
from churnkit.schemas import FEATURES, TABLE_SCHEMAS
from churnkit.sources import tables
from tests.oracle import spark_rows


def test_one_snapshot_is_rebuilt_alone(spark, data_root):
    out = new_run_dir(spark, "test-panel")
    names = {n: f"{n}_for_panel_test" for n in ("subscriptions", "credit", "complaints")}
    for name, view in names.items():
        tables.read_table(spark, os.path.join(data_root, "sf0.001"), name).createOrReplaceTempView(view)
    days = ("2009-01-05", "2010-01-05")
    table = "panel_" + out.rsplit("-", 1)[-1]
    before = spark_rows(forecast.build_next_year_churn_panel(spark, out, table, days, **names))
    assert {r[0] for r in before} == {dt.date(2009, 1, 5), dt.date(2010, 1, 5)}
    spark.table(names["subscriptions"]).limit(0).createOrReplaceTempView(names["subscriptions"])
    after = spark_rows(forecast.build_next_year_churn_panel(spark, out, table, days[1:], **names))
    assert after == {r: n for r, n in before.items() if r[0] == dt.date(2009, 1, 5)}


def test_repeated_panel_is_one_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = spark_rows(queries.build_next_year_churn_panel(spark, folder))
    tables_before = {t.name for t in spark.catalog.listTables()}
    assert spark_rows(queries.build_next_year_churn_panel(spark, folder)) == first
    assert {t.name for t in spark.catalog.listTables()} == tables_before


def test_backtest_of_made_up_customers(spark):
    """Customers with a complaint leave, others stay; nobody leaves in the first year."""
    rows = [
        (dt.date(year, 1, 5), f"c{i}", year > 2006 and i % 2 == 0, 1, 100 + i, 1, 50.0, 0.0, 0, (i + 1) % 2 * 5, False)
        for year in (2006, 2007, 2008)
        for i in range(20)
    ]
    types = "long, int, long, double, double, long, long, boolean".split(", ")
    schema = "snapshot date, customerid string, churn boolean, " + ", ".join(f"{f} {t}" for f, t in zip(FEATURES, types, strict=True))
    panel = spark.createDataFrame(rows, schema)
    days = ("2006-01-05", "2007-01-05", "2008-01-05", "2009-01-05")
    report = forecast.backtest_next_year_churn(panel, new_run_dir(spark, "test-backtest"), days)
    found = {r.snapshot.year: tuple(r)[1:] for r in report.collect()}
    assert found == {
        2007: (20, 20, 10, None, 0.5, None),
        2008: (20, 20, 10, 1.0, 0.5, 1.0),
        2009: (20, 0, 0, None, None, None),
    }


def test_more_snapshots_take_no_more_jobs(spark):
    """All snapshots come from one pass over the tables."""
    names = {n: f"{n}_for_jobs_test" for n in ("subscriptions", "credit", "complaints")}
    for name, view in names.items():
        spark.createDataFrame([], TABLE_SCHEMAS[name]).createOrReplaceTempView(view)
    # A made-up customer with one term from 2005 to the end of 2009.
    term = {"subscriptionid": "1", "customerid": "c", "productid": "4", "startdate": dt.date(2005, 3, 1), "enddate": dt.date(2009, 12, 31)}
    spark.createDataFrame([term], TABLE_SCHEMAS["subscriptions"]).createOrReplaceTempView(names["subscriptions"])

    def jobs(days):
        out = new_run_dir(spark, "test-panel-jobs")
        group = "panel_" + out.rsplit("-", 1)[-1]
        spark.sparkContext.setJobGroup(group, group)
        try:
            panel = forecast.build_next_year_churn_panel(spark, out, group, days, **names)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert {(r.snapshot.isoformat(), r.churn) for r in panel.collect()} == {(d, d == "2009-01-05") for d in days}
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(("2006-01-05", "2007-01-05", "2008-01-05", "2009-01-05")) == jobs(("2009-01-05",))


def test_joins_of_the_panel_are_as_narrow_for_many_days(spark):
    subs, credit, complaints = (spark.createDataFrame([], TABLE_SCHEMAS[t]) for t in ("subscriptions", "credit", "complaints"))

    def widths(plan):
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        own = [plan.output().size()] if plan.nodeName() == "Join" else []
        return own + [w for child in children for w in widths(child)]

    def joins(days):
        rows = forecast.panel_snapshots(subs, credit, complaints, days)
        return widths(rows._jdf.queryExecution().analyzed())[:3]

    assert joins(forecast.SNAPSHOTS) == joins(forecast.SNAPSHOTS[:1])


def test_years_of_the_backtest_run_side_by_side(spark, monkeypatch):
    both = threading.Barrier(2, timeout=30)

    def report(panel, earlier, day, model_path):
        both.wait()
        return panel.select("id").limit(1)

    monkeypatch.setattr(forecast, "backtest_snapshot", report)
    days = ("2006-01-05", "2007-01-05", "2008-01-05")
    assert forecast.backtest_next_year_churn(spark.range(3), new_run_dir(spark, "test-years"), days).count() == 2
