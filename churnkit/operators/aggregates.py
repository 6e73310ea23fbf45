"""Per-customer and per-product aggregates over the typed tables.

Counting follows SQL: ``count(column)`` skips NULL, so a NULL group shows
0 where the counted column is the group key.  Every aggregate here is
decomposable (count, sum, min, max, bool_or) or an exact distinct count,
so Spark combines map-side before the shuffle; a hot key such as a
reseller holding a tenth of all subscriptions is reduced to one partial
row per task before it is exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions.dates import DEFAULT_CUTOFF, DateLike, date_lit, days_between
from churnkit.operators.filters import complaints_before, credits_before
from churnkit.operators.joins import left_join_null_safe


def complaints_per_customer(complaints: DataFrame) -> DataFrame:
    """``(numcomplaints, customerid)`` over all dates; the NULL group counts 0."""
    return complaints.groupBy("customerid").agg(
        F.count("customerid").alias("numcomplaints")
    ).select("numcomplaints", "customerid")


def complaints_per_product(complaints: DataFrame) -> DataFrame:
    """``(productcount, productid)`` over all dates; the NULL group counts 0."""
    return complaints.groupBy("productid").agg(
        F.count("productid").alias("productcount")
    ).select("productcount", "productid")


def subscriptions_per_product(subs: DataFrame) -> DataFrame:
    """``(productid, productcount)``: subscription rows per exact product text."""
    return subs.groupBy("productid").agg(F.count("productid").alias("productcount"))


def unrenewed_count(subs: DataFrame) -> DataFrame:
    """One row ``n``: subscription rows with no renewal date."""
    return subs.where(F.col("renewaldate").isNull()).agg(F.count(F.lit(1)).alias("n"))


def subscription_count(subs: DataFrame) -> DataFrame:
    """One row ``n``: all subscription rows."""
    return subs.agg(F.count(F.lit(1)).alias("n"))


def first_start(subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Each customer's earliest start and whether it lies after the cutoff."""
    return (
        subs.groupBy("customerid")
        .agg(F.min("startdate").alias("first_start"))
        .withColumn("afterreference", F.col("first_start") > date_lit(cutoff))
    )


def distinct_customers(df: DataFrame) -> DataFrame:
    return df.select("customerid").distinct()


def products_per_customer(subs: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL products each customer ever held."""
    return subs.groupBy("customerid").agg(F.count_distinct("productid").alias("numproducts"))


def customer_lifetime(subs: DataFrame) -> DataFrame:
    """Days from the earliest start to the latest end; gaps count, no +1."""
    return subs.groupBy("customerid").agg(
        days_between(F.max("enddate"), F.min("startdate")).alias("customerlifetime")
    )


def subscriptions_per_customer(subs: DataFrame) -> DataFrame:
    """Exact number of distinct subscription ids per customer."""
    return subs.groupBy("customerid").agg(
        F.count_distinct("subscriptionid").alias("numsubscriptions")
    )


def total_paid(subs: DataFrame) -> DataFrame:
    """Sum of prices per customer over every row, whatever the payment status."""
    return subs.groupBy("customerid").agg(F.sum(F.col("totalprice")).alias("totalpaid"))


def complaint_credit_detail(
    credit: DataFrame, subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF, code: str = "COM"
) -> DataFrame:
    """Complaint credits before the cutoff beside every subscription row with the
    same id; unmatched credits are kept once with NULL subscription columns.

    The subscription side's ``subscriptionid`` and ``nbrnewspapers`` are renamed
    ``sub_subscriptionid`` and ``sub_nbrnewspapers``.
    """
    right = subs.withColumnRenamed("subscriptionid", "sub_subscriptionid").withColumnRenamed(
        "nbrnewspapers", "sub_nbrnewspapers"
    )
    return left_join_null_safe(
        credits_before(credit, cutoff, code), right, "subscriptionid", "sub_subscriptionid"
    )


def credits_per_customer(
    credit: DataFrame, subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF, code: str = "COM"
) -> DataFrame:
    """``totalcredit`` and ``numcredits`` per subscription holder; orphan credits
    and NULL-holder subscriptions form the NULL group.  A credit counts once per
    stored row of its subscription id.

    Credits are summed per subscription id before the join, so an id repeated on
    both sides gives one row per subscription row, not one per pair."""
    per_subscription = credits_before(credit, cutoff, code).groupBy("subscriptionid").agg(
        F.sum("amount").alias("amount"), F.count("creditid").alias("credits")
    )
    paired = per_subscription.join(subs.select("subscriptionid", "customerid"), "subscriptionid", "left")
    return paired.groupBy("customerid").agg(
        F.sum("amount").alias("totalcredit"), F.sum("credits").alias("numcredits")
    )


def prior_complaints_per_customer(
    complaints: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Complaints filed before the cutoff per customer, counting ``complaintid``,
    so the NULL customer group counts its complaints."""
    return complaints_before(complaints, cutoff).groupBy("customerid").agg(
        F.count("complaintid").alias("numcomplaints")
    )


def product_flag_per_customer(subs: DataFrame, product: str = "4") -> DataFrame:
    """``badproduct`` per non-NULL subscriber: ever held the product (exact text)."""
    return (
        subs.where(F.col("customerid").isNotNull())
        .groupBy("customerid")
        .agg(F.coalesce(F.max(F.col("productid") == F.lit(product)), F.lit(False)).alias("badproduct"))
    )


def credits_by_day(credit: DataFrame, subs: DataFrame, days: tuple[str, ...]) -> DataFrame:
    """Complaint credits of each customer before each of ``days``, once per stored row of their subscription."""
    per_subscription = credits_before(credit, max(days)).groupBy("subscriptionid").agg(
        *[F.sum(value_before("processingdate", d, "amount")).alias(f"totalcredit_{d}") for d in days],
        *[F.count(value_before("processingdate", d, "creditid")).alias(f"numcredits_{d}") for d in days],
    )
    holders = subs.where(F.col("customerid").isNotNull()).select("subscriptionid", "customerid")
    sums = [f"{name}_{d}" for name in ("totalcredit", "numcredits") for d in days]
    return per_subscription.join(holders, "subscriptionid").groupBy("customerid").agg(*[F.sum(c).alias(c) for c in sums])


def complaints_by_day(complaints: DataFrame, days: tuple[str, ...]) -> DataFrame:
    """Complaints of each customer before each of ``days``."""
    known = complaints_before(complaints, max(days)).where(F.col("customerid").isNotNull())
    return known.groupBy("customerid").agg(
        *[F.count(value_before("complaintdate", d, "complaintid")).alias(f"numcomplaints_{d}") for d in days]
    )


def value_before(date: str, day: str, value: str) -> Column:
    """``value`` of the rows dated before ``day``, otherwise NULL."""
    return F.when(F.col(date) < date_lit(day), F.col(value))
