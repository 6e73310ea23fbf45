"""Row filters and column updates over the typed tables.

Each filter compares bare columns with typed literals so Catalyst pushes
it into the Parquet scan (``PushedFilters``).  Date boundaries differ on
purpose and are kept exactly:

* a subscription is *active* at T when ``startdate <= T <= enddate``;
* *history*, complaints, credits and deliveries count when strictly
  before T.

A NULL date or code never satisfies a comparison, so such rows drop out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions.dates import DEFAULT_CUTOFF, DateLike, date_lit


def is_active(cutoff: DateLike, start: str = "startdate", end: str = "enddate") -> Column:
    """``start <= cutoff <= end``; NULL when a date is NULL."""
    t = date_lit(cutoff)
    return (F.col(start) <= t) & (F.col(end) >= t)


def active_subscriptions(subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Subscription rows running on the cutoff, both ends included."""
    return subs.where(is_active(cutoff))


def subscription_history(subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Subscription rows begun strictly before the cutoff (the labelled population)."""
    return subs.where(F.col("startdate") < date_lit(cutoff))


def deliveries_by_context(
    delivery: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF, context: str = "NPA"
) -> DataFrame:
    """Delivery periods with exactly this context code that started before the cutoff."""
    return delivery.where(
        (F.col("deliverycontext") == F.lit(context)) & (F.col("startdate") < date_lit(cutoff))
    )


def complaints_before(complaints: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Complaints filed strictly before the cutoff."""
    return complaints.where(F.col("complaintdate") < date_lit(cutoff))


def credits_before(
    credit: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF, code: str = "COM"
) -> DataFrame:
    """Credits with exactly this score code processed strictly before the cutoff."""
    return credit.where(
        (F.col("creditscore") == F.lit(code)) & (F.col("processingdate") < date_lit(cutoff))
    )


def product_subscribers(subs: DataFrame, product: str = "4") -> DataFrame:
    """Holder of every subscription to the product (exact text), any date, repeats kept."""
    return subs.where(F.col("productid") == F.lit(product)).select("customerid")


def fill_missing(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULL in the named columns only."""
    return df.fillna(defaults)


def add_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Append a typed, all-NULL column."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def drop_identifier(df: DataFrame, key: str = "customerid") -> DataFrame:
    """Remove the key before modelling."""
    return df.drop(key)


def invalid_subscription_terms(subs: DataFrame) -> DataFrame:
    """Rows whose term cannot be used, with the reason: no_start, no_end or
    ends_before_start (checked in that order)."""
    reason = (
        F.when(F.col("startdate").isNull(), F.lit("no_start"))
        .when(F.col("enddate").isNull(), F.lit("no_end"))
        .when(F.col("enddate") < F.col("startdate"), F.lit("ends_before_start"))
    )
    return subs.withColumn("reason", reason).where(F.col("reason").isNotNull())


def flag_product(df: DataFrame, subs: DataFrame, product: str = "4", name: str = "badproduct") -> DataFrame:
    """Add ``name``: true when the row's customer ever held the product (exact
    text, any date), otherwise false (never NULL)."""
    from churnkit.operators.joins import flag_keys

    return flag_keys(df, product_subscribers(subs, product), "customerid", name)
