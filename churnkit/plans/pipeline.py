"""The churn jobs that store their results: labelling, feature building and the
whole run from delivered files to the evaluation report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from churnkit.functions.dates import DEFAULT_CUTOFF, DateLike
from churnkit.operators import cohorts, filters
from churnkit.operators.upsert import upsert
from churnkit.plans import loading, training
from churnkit.plans.storage import same_folder, write_table
from churnkit.schemas import TABLE_SCHEMAS
from churnkit.sources import tables


log = logging.getLogger(__name__)


def build_churn_labels_job(
    spark: SparkSession, subs: DataFrame, out_dir: str, cutoff: DateLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Store the pre-cutoff subscription history (``<out_dir>/history``) and the
    churn labels (``<out_dir>/labels``), replacing earlier ones; return the labels."""
    write_table(filters.subscription_history(subs, cutoff), f"{out_dir}/history")
    write_table(cohorts.churn_labels(subs, cutoff), f"{out_dir}/labels")
    return spark.read.parquet(f"{out_dir}/labels")


def build_model_table_job(
    spark: SparkSession,
    subs: DataFrame,
    credit: DataFrame,
    complaints: DataFrame,
    out_dir: str,
    cutoff: DateLike = DEFAULT_CUTOFF,
) -> DataFrame:
    """Store the modelling table without the customer key (``<out_dir>/model_table``),
    replacing an earlier one; return it as stored."""
    table = cohorts.model_table(subs, credit, complaints, cutoff, keep_key=False)
    write_table(table, f"{out_dir}/model_table")
    return spark.read.parquet(f"{out_dir}/model_table")


def churn_end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    feed: DataFrame,
    out_dir: str,
    cutoff: DateLike = DEFAULT_CUTOFF,
    test_fraction: float = 0.25,
    seed: int = 4,
) -> DataFrame:
    """Whole run over the stored tables and the delivered feed.

    1. validate and load every delivered file kind, quarantining rejected files;
    2. upsert subscription and customer lines into the stored tables (newest
       version of an id wins) and write both; complaints and credits are the
       stored rows plus the loaded ones, read as unions (no copy);
    3. build and write the modelling table at ``cutoff`` and, as its
       projection, the labels table;
    4. fit on the train split, score the test split, store the model and the
       evaluation report.

    Every table is written with overwrite into ``out_dir``, so a restarted run
    produces the same stored tables.  Returns the evaluation report.
    """
    if same_folder(spark, data_dir, out_dir):
        raise ValueError("the results need another folder than the stored tables, which are read while they are written")
    loaded = loading.load_all_delivered(spark, feed, f"{out_dir}/loaded", keep_arrival=True)
    log.info("delivered files judged and loaded into %s/loaded", out_dir)
    stored = {table: tables.read_table(spark, data_dir, table) for table in TABLE_SCHEMAS}

    # Upserts rewrite the two versioned tables; complaints and credits are the
    # stored rows plus the loaded ones, read as a union rather than copied.
    write_table(
        upsert(stored["subscriptions"], loaded["subscriptions"], "subscriptionid"),
        tables.table_path(out_dir, "subscriptions"),
    )
    write_table(upsert(stored["customers"], loaded["customers"], "customerid"), tables.table_path(out_dir, "customers"))
    subs = tables.read_table(spark, out_dir, "subscriptions")
    complaints = stored["complaints"].unionByName(loaded["complaints"].select(*stored["complaints"].columns))
    credit = stored["credit"].unionByName(loaded["credit"].select(*stored["credit"].columns))
    log.info("stored tables merged with the feed")

    write_table(cohorts.model_table(subs, credit, complaints, cutoff, keep_key=True), f"{out_dir}/model_table")
    model_rows = spark.read.parquet(f"{out_dir}/model_table")
    # Every labelled customer has one modelling row, so the labels are a projection.
    write_table(model_rows.select("customerid", "churn"), f"{out_dir}/labels")
    log.info("labels and modelling table stored; fitting")
    run = training.holdout_evaluation(model_rows, test_fraction, seed, store_split=False)
    run.fitted.write().overwrite().save(f"{out_dir}/model")
    write_table(run.report, f"{out_dir}/evaluation_report")
    return spark.read.parquet(f"{out_dir}/evaluation_report")
