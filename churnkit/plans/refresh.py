"""Keep the modelling table up to date as feed batches arrive.

New batches are first ingested into the typed tables, each exactly once.  They affect the
customers of the complaints in them, and all who hold or held a subscription that they
change or credit.  Only the rows of these customers are worked out anew, from the typed tables as they
stand; all others are taken over.  A run that stops halfway is therefore simply repeated.

What is kept per customer are the facts behind its label.  The label itself also depends on
whether a subscription without a customer is active, which one row may change for everybody,
and is decided when the table is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.dates import DEFAULT_CUTOFF, DateLike
from churnkit.operators.cohorts import customer_states, model_table_of
from churnkit.operators.upsert import upsert
from churnkit.plans import ingest
from churnkit.plans.storage import cut_lineage, path_exists, write_table
from churnkit.schemas import SOURCE_FILES

SOURCES = ("subscriptions", "complaints", "credit")
STATES = "_customer_states"
REFRESHED = "_refreshed_batches"
ARRIVAL = ("received_at", "batch_id", "line_no")
#: Columns of a subscription that a customer's state depends on.
USED = ("subscriptionid", "customerid", "productid", "startdate", "enddate", "totalprice")


def of_customers(rows: DataFrame, customers: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of the given customers, of whom NULL may be one (or, with ``left_anti``, of the others)."""
    wanted = customers.select(F.col("customerid").alias("wanted"))
    return rows.join(wanted, F.col("customerid").eqNullSafe(F.col("wanted")), how)


def current_subscriptions(typed: DataFrame) -> DataFrame:
    """The newest version of every subscription in the typed table."""
    return upsert(typed.where("batch_id is null").drop(*ARRIVAL), typed.where("batch_id is not null"), "subscriptionid")


def affected_customers(subs: DataFrame, complaints: DataFrame, credit: DataFrame, batches: list[int]) -> DataFrame:
    """Customers whose row may change through the given batches, and always the NULL one."""
    new_subs, new_complaints, new_credit = (df.where(F.col("batch_id").isin(batches)) for df in (subs, complaints, credit))
    changed = new_subs.select("subscriptionid").union(new_credit.select("subscriptionid")).distinct()
    holders = subs.join(changed, "subscriptionid", "left_semi").select("customerid")
    named = holders.union(new_subs.select("customerid")).union(new_complaints.select("customerid"))
    nobody = subs.sparkSession.createDataFrame([(None,)], "customerid string")
    return named.union(nobody).distinct()


def renewed_states(subs: DataFrame, complaints: DataFrame, credit: DataFrame, customers: DataFrame, cutoff: DateLike) -> DataFrame:
    """The states of the given customers, from their own rows.  All versions of their
    subscriptions are read, as a newer one may name another customer.  The newest ones are
    stored, without the columns that no state needs: each part of a state reads them."""
    subs = subs.select(*USED, *ARRIVAL)
    held = of_customers(subs, customers).select("subscriptionid").distinct()
    versions = subs.join(held, "subscriptionid", "left_semi").unionByName(of_customers(subs.where("subscriptionid is null"), customers))
    own = cut_lineage(of_customers(current_subscriptions(versions), customers))
    paid = credit.join(own.select("subscriptionid").distinct(), "subscriptionid", "left_semi")
    return customer_states(own, paid, of_customers(complaints, customers), cutoff)


def refresh_model_table_job(
    spark: SparkSession,
    stored: dict[str, DataFrame],
    feed: DataFrame,
    work_dir: str,
    cutoff: DateLike = DEFAULT_CUTOFF,
    batches_per_commit: int = 100,
) -> DataFrame:
    """Apply the feed's new batches and return the modelling table (``<work_dir>/model_table``).

    ``stored`` holds the subscriptions, complaints and credits from before the first batch.
    ``work_dir`` keeps the typed tables, rejected files (``_quarantine``) and the newest
    versions of the subscriptions (``current_subscriptions``)."""
    lines = feed.where(F.col("source_file").isin([SOURCE_FILES[t] for t in SOURCES]))
    ingest.ingest_feed_batches(spark, lines, work_dir, batches_per_commit=batches_per_commit, stored={t: stored[t] for t in SOURCES})
    subs, complaints, credit = (ingest.typed_table(spark, work_dir, t) for t in SOURCES)
    states, refreshed = f"{work_dir}/{STATES}", f"{work_dir}/{REFRESHED}"
    if not path_exists(spark, states):
        write_table(customer_states(*(stored[t] for t in ("subscriptions", "credit", "complaints")), cutoff), states)
    # Batch ids are metadata, one per delivery.
    done = {r.batch_id for r in spark.read.parquet(refreshed).collect()} if path_exists(spark, refreshed) else set()
    new = sorted(ingest.committed_batches(spark, work_dir) - done)
    if new:
        customers = cut_lineage(affected_customers(subs, complaints, credit, new))
        kept = of_customers(spark.read.parquet(states), customers, "left_anti")
        write_table(kept.unionByName(renewed_states(subs, complaints, credit, customers, cutoff)), states)
        write_table(current_subscriptions(subs), f"{work_dir}/current_subscriptions")
    if new or not path_exists(spark, f"{work_dir}/model_table"):
        write_table(model_table_of(spark.read.parquet(states)), f"{work_dir}/model_table")
        # Written last: until then a repeated run works the same customers out again.
        write_table(spark.createDataFrame([(b,) for b in sorted(done | set(new))], "batch_id bigint"), refreshed)
    return spark.read.parquet(f"{work_dir}/model_table")
