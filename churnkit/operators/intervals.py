"""Distinct-key coverage of date intervals, for day- and month-level trends.

"How many distinct subscriptions (or customers) are active on day d" for
every day of a span would, done naively, expand each term into one row
per day.  Instead each key's terms are merged into disjoint covered
stretches using +1/-1 change events:

1. every usable term ``[start, end]`` (both ends inclusive, clipped to the
   span) emits +1 on ``start`` and -1 on ``end + 1``;
2. events are summed per ``(key, day)`` — a map-side-combined aggregate, so
   a key holding a large share of all rows is reduced before the shuffle;
3. a running sum per key over its (at most span-length) event days marks
   the days on which the key turns active (+1) or inactive (-1).

Summing those transitions per day and taking a running total over the
calendar gives the distinct active count on every day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.dates import DateLike, date_lit


def coverage_changes(
    df: DataFrame, key: str, lo: DateLike, hi: DateLike, start: str = "startdate", end: str = "enddate"
) -> DataFrame:
    """``(key, day, change)`` rows: +1 where the key becomes covered, -1 on the
    first day after a covered stretch.  Terms with a NULL key or date, or ending
    before they start, are ignored; coverage is clipped to ``[lo, hi]``."""
    lo_d, hi_d = date_lit(lo), date_lit(hi)
    terms = df.where(
        F.col(key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()
    ).select(
        F.col(key).alias("key"),
        F.greatest(F.col(start), lo_d).alias("s"),
        F.least(F.col(end), hi_d).alias("e"),
    ).where(F.col("s") <= F.col("e"))
    events = terms.select(
        "key",
        F.explode(
            F.array(
                F.struct(F.col("s").alias("day"), F.lit(1).alias("delta")),
                F.struct(F.date_add(F.col("e"), 1).alias("day"), F.lit(-1).alias("delta")),
            )
        ).alias("ev"),
    ).select("key", "ev.day", "ev.delta")
    net = events.groupBy("key", "day").agg(F.sum("delta").alias("delta")).where(F.col("delta") != 0)
    running = F.sum("delta").over(
        Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    )
    with_run = net.withColumn("after", running).withColumn("before", F.col("after") - F.col("delta"))
    change = (
        F.when((F.col("before") == 0) & (F.col("after") > 0), F.lit(1))
        .when((F.col("before") > 0) & (F.col("after") == 0), F.lit(-1))
    )
    return with_run.select(F.col("key").alias(key), "day", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def calendar(spark_df: DataFrame, lo: DateLike, hi: DateLike, step: str = "1 day", name: str = "day") -> DataFrame:
    """One row per date from ``lo`` to ``hi`` stepping by ``step`` (a fixed-size
    dimension derived from the parameters)."""
    session = spark_df.sparkSession
    return session.range(1).select(
        F.explode(F.sequence(date_lit(lo), date_lit(hi), F.expr(f"interval {step}"))).alias(name)
    )


def running_total(changes: DataFrame, days: DataFrame, day: str, value: str, out: str) -> DataFrame:
    """Running total of ``value`` changes over the calendar ``days``; days with
    no change carry the previous total (0 before the first)."""
    # Changes before the first calendar day count from that day on.
    first_day = days.agg(F.min(day)).scalar()
    per_day = changes.groupBy(F.greatest(F.col(day), first_day).alias(day)).agg(
        F.sum(value).alias("_chg")
    )
    # The calendar is bounded by the span, so one ordered window over it is small.
    w = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    return days.join(per_day, day, "left").select(
        day, F.coalesce(F.sum("_chg").over(w), F.lit(0)).cast("long").alias(out)
    )


def month_start_on_or_after(c: Column) -> Column:
    """First day of a month that is on or after date ``c``."""
    return F.when(F.dayofmonth(c) == 1, c).otherwise(F.add_months(F.trunc(c, "month"), 1))
