"""Yearly snapshots of current subscribers, and a backtest of the churn forecast.

The panel holds, for each snapshot date, what was known about every customer with a
running subscription and whether it had left a year later.  It is stored by snapshot,
so one year can be rebuilt without touching the others, and a repeated run replaces
its own snapshots only.  The backtest fits the churn model on each snapshot and
compares its forecast for the next one with what happened.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.dates import date_lit, days_between, to_date
from churnkit.modeling import model
from churnkit.operators.aggregates import complaints_by_day, credits_by_day, value_before
from churnkit.operators.filters import is_active
from churnkit.plans.storage import path_exists, put_in_place, write_table
from churnkit.schemas import FEATURES

SNAPSHOTS = ("2006-01-05", "2007-01-05", "2008-01-05", "2009-01-05", "2010-01-05", "2011-01-05")


def next_year(day: str) -> str:
    day = to_date(day)
    return day.replace(year=day.year + 1).isoformat()


def panel_snapshots(subs: DataFrame, credit: DataFrame, complaints: DataFrame, days: tuple[str, ...]) -> DataFrame:
    """For each of ``days``, customers who subscribed before it and still do on it: ``churn``
    (no subscription runs a year later) and the eight features known on that day.

    Each table is read and shuffled once, however many days there are: every aggregate has
    one column for each day, and a customer's days become rows at the end only.  The joins
    carry a feature's days as one array: rows of dozens of columns make them slower."""
    days = tuple(dict.fromkeys(to_date(d).isoformat() for d in days))
    joined = _subscriptions_by_day(subs, days)
    for by_day, names in (
        (_subscription_counts_by_day(subs, days), ("numsubscriptions",)),
        (credits_by_day(credit, subs, days), ("totalcredit", "numcredits")),
        (complaints_by_day(complaints, days), ("numcomplaints",)),
    ):
        joined = joined.join(_in_arrays(by_day, days, *names), "customerid", "left")
    i = F.col("i")
    rows = joined.select("*", F.posexplode("active").alias("i", "current"))
    rows = rows.withColumn("snapshot", F.array(*map(date_lit, days))[i])
    rows = rows.where(F.col("current") & (F.col("first_start") < F.col("snapshot"))).select(
        "snapshot",
        "customerid",
        (~F.col("active_next_year")[i]).alias("churn"),
        days_between(F.col("last_end")[i], F.col("first_start")).alias("customerlifetime"),
        *[F.col(f)[i].alias(f) for f in FEATURES if f != "customerlifetime"],
    )
    rows = rows.fillna({"totalcredit": 0.0, "numcredits": 0, "numcomplaints": 0, "badproduct": False})
    return rows.select("snapshot", "customerid", "churn", *FEATURES)


def _in_arrays(by_day: DataFrame, days: tuple[str, ...], *names: str) -> DataFrame:
    """For each customer, the columns ``<name>_<day>`` as one array ``<name>`` in the order of ``days``."""
    return by_day.select("customerid", *[F.array(*[f"{name}_{d}" for d in days]).alias(name) for name in names])


def _subscriptions_by_day(subs: DataFrame, days: tuple[str, ...], product: str = "4") -> DataFrame:
    """Per customer with a subscription on one of ``days``: first start, whether one runs on each
    day and a year later, and what the terms begun before each day say."""
    dates = sorted({*days, *map(next_year, days)})
    terms = subs.where(F.col("customerid").isNotNull() & (F.col("startdate") <= date_lit(dates[-1])))
    # First by product: distinct products are then counted without a copy of the rows for each day.
    by_product = terms.groupBy("customerid", "productid").agg(
        F.min("startdate").alias("first_start"),
        *[F.coalesce(F.max(is_active(d)), F.lit(False)).alias(f"active_{d}") for d in dates],
        *[F.max(value_before("startdate", d, "enddate")).alias(f"last_end_{d}") for d in days],
        *[F.sum(value_before("startdate", d, "totalprice")).alias(f"totalpaid_{d}") for d in days],
    )
    by_customer = by_product.groupBy("customerid").agg(
        F.min("first_start").alias("first_start"),
        *[F.max(f"active_{d}").alias(f"active_{d}") for d in dates],
        *[F.max(f"last_end_{d}").alias(f"last_end_{d}") for d in days],
        *[F.sum(f"totalpaid_{d}").alias(f"totalpaid_{d}") for d in days],
        *[F.count(value_before("first_start", d, "productid")).alias(f"numproducts_{d}") for d in days],
        *[F.max(value_before("first_start", d, "productid") == product).alias(f"badproduct_{d}") for d in days],
    )
    subscribed = by_customer.where(reduce(Column.__or__, [F.col(f"active_{d}") for d in days]))
    names = ("active", "last_end", "totalpaid", "numproducts", "badproduct")
    return subscribed.select(
        "customerid",
        "first_start",
        F.array(*[f"active_{next_year(d)}" for d in days]).alias("active_next_year"),
        *[F.array(*[f"{name}_{d}" for d in days]).alias(name) for name in names],
    )


def _subscription_counts_by_day(subs: DataFrame, days: tuple[str, ...]) -> DataFrame:
    """Distinct subscriptions of each customer begun before each of ``days``."""
    begun = subs.where(F.col("customerid").isNotNull() & (F.col("startdate") < date_lit(max(days))))
    first = begun.groupBy("customerid", "subscriptionid").agg(F.min("startdate").alias("first_start"))
    return first.groupBy("customerid").agg(
        *[F.count(value_before("first_start", d, "subscriptionid")).alias(f"numsubscriptions_{d}") for d in days]
    )


def build_next_year_churn_panel(
    spark: SparkSession,
    out_dir: str,
    table: str,
    snapshots: tuple[str, ...] = SNAPSHOTS,
    subscriptions: str = "subscriptions",
    credit: str = "credit",
    complaints: str = "complaints",
) -> DataFrame:
    """Build the given snapshots from catalog tables, replacing those only, and
    register the panel under ``out_dir`` as the catalog table ``table``."""
    path = f"{out_dir}/panel"
    rows = panel_snapshots(spark.table(subscriptions), spark.table(credit), spark.table(complaints), snapshots)
    new = f"{path}/_writing/{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy("snapshot").parquet(new)
    for day in snapshots:
        part = f"snapshot={to_date(day).isoformat()}"
        if path_exists(spark, f"{new}/{part}"):
            put_in_place(spark, f"{new}/{part}", f"{path}/{part}")
        else:
            # Nobody subscribed on that day.
            write_table(rows.drop("snapshot").limit(0), f"{path}/{part}")
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path, source="parquet")
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return spark.table(table).select("snapshot", "customerid", "churn", *FEATURES)


def backtest_snapshot(panel: DataFrame, earlier: str, day: str, model_path: str) -> DataFrame:
    """One row: the model fitted on snapshot ``earlier``, stored at ``model_path``,
    against the outcome of snapshot ``day``.  Measures that can't be formed are NULL."""
    complete = model.complete_rows(panel)
    train, test = (complete.where(F.col("snapshot") == date_lit(d)) for d in (earlier, day))
    seen, asked = (df.agg(F.count("*").alias("n"), F.count_if("churn").alias("churned")).first() for df in (train, test))
    accuracy = auc = None
    if asked.n and 0 < seen.churned < seen.n:
        fitted = model.fit_churn_model(train)
        fitted.write().overwrite().save(model_path)
        scored = model.predict_churn(fitted, test, keep=("churn",)).persist()
        accuracy = scored.agg(F.avg((F.col("predicted") == F.col("churn")).cast("double"))).first()[0]
        if 0 < asked.churned < asked.n:
            label = scored.select("probability", F.col("churn").cast("double").alias("label"))
            auc = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=10_000).evaluate(label)
        scored.unpersist()
    baseline = 1 - asked.churned / asked.n if asked.n else None
    return panel.sparkSession.createDataFrame(
        [(to_date(day), seen.n, asked.n, asked.churned, accuracy, baseline, auc)],
        "snapshot date, train_rows long, test_rows long, churned long, accuracy double, baseline_accuracy double, auc double",
    )


def backtest_next_year_churn(
    panel: DataFrame, out_dir: str, snapshots: tuple[str, ...] = SNAPSHOTS, years_at_once: int = 3
) -> DataFrame:
    """Backtest every snapshot but the first; stores each year's model and the report.

    The years don't depend on each other.  A fit is many short passes, so a few years run at
    a time and fill the cores that one year leaves idle."""
    spark = panel.sparkSession

    def backtest(earlier: str, day: str) -> None:
        report = backtest_snapshot(panel, earlier, day, f"{out_dir}/models/{day}")
        write_table(report, f"{out_dir}/report/{day}")

    with ThreadPoolExecutor(years_at_once) as pool:
        years = zip(snapshots, snapshots[1:], strict=False)
        for year in [pool.submit(inheritable_thread_target(spark)(backtest), *pair) for pair in years]:
            year.result()
    return spark.read.parquet(*[f"{out_dir}/report/{day}" for day in snapshots[1:]])
