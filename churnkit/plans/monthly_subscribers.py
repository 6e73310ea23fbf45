"""How many different customers subscribed in any range of months, from one small summary
per month.

A month's summary is a HyperLogLog sketch of its subscribers.  Sketches can be merged, so
the subscribers of several months are estimated without the subscriptions themselves.  The
standard error is about 0.6 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.functions.dates import DateLike, date_lit
from churnkit.operators.intervals import calendar
from churnkit.plans.storage import write_table

SKETCH_BITS = 15


def store_month_summaries(subs: DataFrame, path: str, lo: DateLike, hi: DateLike) -> DataFrame:
    """Write one sketch for each month from ``lo`` to ``hi`` with a subscriber."""
    last = F.last_day(date_lit(hi))
    terms = subs.where("customerid is not null and startdate <= enddate").where((F.col("enddate") >= date_lit(lo)) & (F.col("startdate") <= last))
    first, end = F.greatest("startdate", date_lit(lo)), F.least("enddate", last)
    months = F.sequence(F.trunc(first, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
    each = terms.select("customerid", F.explode(months).alias("month"))
    write_table(each.groupBy("month").agg(F.hll_sketch_agg("customerid", SKETCH_BITS).alias("subscribers")), path)
    return subs.sparkSession.read.parquet(path)


def subscribers_in_any_months(summaries: DataFrame, lo: DateLike, hi: DateLike) -> DataFrame:
    """Estimated subscribers of every range of whole months from ``lo`` to ``hi``: the months
    of a range are merged one after the other, and each merge answers one range."""
    months = calendar(summaries, lo, hi, "1 month", name="to_month")
    starts = months.select(F.col("to_month").alias("from_month"))
    # One row per pair of months; a few thousand for the span, whatever the data.
    ranges = months.join(summaries, F.col("month") == F.col("to_month"), "left").join(starts, F.col("from_month") <= F.col("to_month"))
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_sketch_estimate(F.hll_union_agg("subscribers").over(so_far))
    return ranges.select("from_month", "to_month", F.coalesce(merged, F.lit(0)).cast("double").alias("subscribers"))


def build_month_summaries_job(spark: SparkSession, subs: DataFrame, out_dir: str, lo: DateLike = "2006-01-01", hi: DateLike = "2012-12-01") -> DataFrame:
    """Store the summaries and answer every range from them."""
    return subscribers_in_any_months(store_month_summaries(subs, f"{out_dir}/subscribers_by_month", lo, hi), lo, hi)
