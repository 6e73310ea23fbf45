"""Trends across the whole history: active counts, churn, movements, retention and spells."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.dates import DEFAULT_CUTOFF, DateLike, date_lit, to_date
from churnkit.operators.intervals import (
    calendar,
    coverage_changes,
    month_start_on_or_after,
    running_total,
)


def active_subscribers_per_day(
    subs: DataFrame, lo: DateLike = "2005-01-01", hi: DateLike = "2014-12-31"
) -> DataFrame:
    """Per calendar day: distinct subscription ids and distinct non-NULL customers
    with a term covering the day (NULL dates never count)."""
    days = calendar(subs, lo, hi, name="on_day")
    by_sub = coverage_changes(subs, "subscriptionid", lo, hi).withColumnRenamed("day", "on_day")
    by_cust = coverage_changes(subs, "customerid", lo, hi).withColumnRenamed("day", "on_day")
    subs_daily = running_total(by_sub, days, "on_day", "change", "active_subscriptions")
    cust_daily = running_total(by_cust, days, "on_day", "change", "active_customers")
    return subs_daily.join(cust_daily, "on_day").orderBy("on_day")


def churn_rate_by_month(
    subs: DataFrame, lo: DateLike = "2006-01-01", hi: DateLike = "2012-12-01"
) -> DataFrame:
    """At each month start D from ``lo`` to ``hi``: customers labelled at D (a
    term starting before D), those churned at D (no term covering D) and the rate.
    NULL-customer rows are ignored."""
    months = calendar(subs, lo, hi, "1 month", name="cutoff")
    known = subs.where(F.col("customerid").isNotNull())
    first = known.groupBy("customerid").agg(F.min("startdate").alias("first_start")).where(
        F.col("first_start").isNotNull()
    )
    labelled_changes = first.select(
        month_start_on_or_after(F.date_add("first_start", 1)).alias("cutoff"), F.lit(1).alias("change")
    )
    # A covered stretch counts from the first month start inside it that lies
    # after the customer's first start (only a stretch opening on the first
    # start itself is affected), to the month start after it closes.
    cover = coverage_changes(known, "customerid", lo, hi).join(first, "customerid")
    opening = F.when(
        (F.col("change") == 1) & (F.col("day") == F.col("first_start")), F.date_add("day", 1)
    ).otherwise(F.col("day"))
    active_changes = cover.select(
        month_start_on_or_after(opening).alias("cutoff"), "change"
    )
    labelled = running_total(labelled_changes, months, "cutoff", "change", "labelled")
    active = running_total(active_changes, months, "cutoff", "change", "active_labelled")
    return (
        labelled.join(active, "cutoff")
        .select(
            "cutoff",
            "labelled",
            (F.col("labelled") - F.col("active_labelled")).alias("churned"),
        )
        .withColumn(
            "churn_rate",
            F.when(F.col("labelled") > 0, F.col("churned") / F.col("labelled")),
        )
        .orderBy("cutoff")
    )


def _month_changes(subs: DataFrame, lo: DateLike, hi: DateLike) -> DataFrame:
    """``(customerid, at, change)``: +1 at the first month start on which a customer
    is active after one without, -1 at the first without.  A pause between two month
    starts doesn't show."""
    cover = coverage_changes(subs, "customerid", lo, hi)
    net = cover.groupBy("customerid", month_start_on_or_after(F.col("day")).alias("at")).agg(
        F.sum("change").alias("change")
    )
    return net.where(F.col("change") != 0)


def _first_starts(subs: DataFrame) -> DataFrame:
    known = subs.where(F.col("customerid").isNotNull() & F.col("startdate").isNotNull())
    return known.groupBy("customerid").agg(F.min("startdate").alias("first_start"))


def subscriber_movements_by_month(
    subs: DataFrame, lo: DateLike = "2006-01-01", hi: DateLike = "2012-12-01"
) -> DataFrame:
    """Per month: customers active at its start (opening), those who joined, returned
    or were lost by the start of the next month, and those active then (closing)."""
    months = calendar(subs, lo, hi, "1 month", name="month")
    # 31 days reach the start of the month after the last one, and no further one.
    changes = _month_changes(subs, lo, to_date(hi) + timedelta(days=31))
    opening = running_total(changes.withColumnRenamed("at", "month"), months, "month", "change", "opening")
    came = F.col("change") > 0
    new = F.col("first_start") > F.add_months("at", -1)
    flows = (
        changes.join(_first_starts(subs), "customerid")
        .groupBy(F.add_months("at", -1).alias("month"))
        .agg(
            F.count_if(came & new).alias("joined"),
            F.count_if(came & ~new).alias("returned"),
            F.count_if(~came).alias("lost"),
        )
    )
    return (
        opening.join(flows, "month", "left")
        .fillna(0, ["joined", "returned", "lost"])
        .withColumn("closing", F.expr("opening + joined + returned - lost"))
        .orderBy("month")
    )


def retention_by_joining_month(subs: DataFrame, hi: DateLike = "2012-12-01") -> DataFrame:
    """Of the customers whose first term starts in a month (the cohort), how many are
    active one, two, ... months after its first day, up to ``hi``."""
    cohort = F.trunc("first_start", "month")
    first = _first_starts(subs).select("customerid", cohort.alias("cohort"))
    last = F.months_between(date_lit(hi), F.col("cohort")).cast("int")
    sizes = first.groupBy("cohort").agg(F.count("*").alias("customers")).where(last >= 1)
    grid = sizes.select("cohort", "customers", F.explode(F.sequence(F.lit(1), last)).alias("months"))
    # The first point in time is one month on; what changed before counts from there.
    months = F.greatest(F.months_between("at", "cohort").cast("int"), F.lit(1))
    changes = (
        _month_changes(subs, "0001-01-01", hi)
        .join(first, "customerid")
        .groupBy("cohort", months.alias("months"))
        .agg(F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("cohort").orderBy("months").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(changes, ["cohort", "months"], "left")
        .withColumn("active", F.coalesce(F.sum("change").over(so_far), F.lit(0)))
        .select("cohort", "months", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"))
    )


def subscription_survival_curve(subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """The share of customers still in their first spell after each number of days (the
    Kaplan-Meier estimate).  Those still subscribed at the cutoff count up to then.

    Customers are counted per number of days first, so only one row per day of the longest
    spell is put in order."""
    t = date_lit(cutoff)
    terms = subs.where("customerid is not null and startdate <= enddate")
    by_start = terms.groupBy("customerid", "startdate").agg(F.max("enddate").alias("enddate"))
    ordered = Window.partitionBy("customerid").orderBy("startdate")
    covered = F.max("enddate").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.coalesce(F.datediff("startdate", covered) > 1, F.lit(False)).cast("int")
    gaps = F.sum("gap").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    first = by_start.withColumn("gap", gap).withColumn("gaps", gaps).where("gaps = 0").groupBy("customerid")
    first = first.agg(F.min("startdate").alias("began"), F.max("enddate").alias("ended")).where(F.col("began") <= t)
    left = F.col("ended") < t
    counts = first.groupBy((F.datediff(F.when(left, F.col("ended")).otherwise(t), "began") + 1).alias("days"))
    counts = counts.agg(F.count("*").alias("customers"), F.count_if(left).alias("leavers"))
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("customers").over(longer)).where("leavers > 0")
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select("days", "at_risk", "leavers", F.product(1 - F.col("leavers") / F.col("at_risk")).over(shorter).alias("survival"))


def earned_revenue_by_month(subs: DataFrame) -> DataFrame:
    """Per month and product, the price of the subscription days in it: each term's price is
    spread evenly over its days.  Versions of a term that change neither its days nor its
    price count once."""
    usable = subs.where("startdate <= enddate and totalprice is not null")
    priced = usable.select("subscriptionid", "customerid", "productid", "startdate", "enddate", "totalprice").distinct()
    alike = priced.groupBy("productid", "startdate", "enddate").agg(F.sum("totalprice").alias("price"), F.count("*").alias("terms"))
    months = F.sequence(F.trunc("startdate", "month"), F.trunc("enddate", "month"), F.expr("interval 1 month"))
    spread = alike.select("*", F.explode(months).alias("month"))
    days = F.datediff(F.least("enddate", F.last_day("month")), F.greatest("startdate", "month")) + 1
    share = F.col("price") * days / (F.datediff("enddate", "startdate") + 1)
    return spread.groupBy("month", "productid").agg(F.sum(share).alias("revenue"), F.sum("terms").alias("terms"))


def subscription_spells(subs: DataFrame) -> DataFrame:
    """Each customer's uninterrupted spells of subscription and the gaps before them.

    Terms are first reduced to one per customer and start day, so a customer with very
    many terms reaches the ordered steps with at most one row per day."""
    terms = subs.where("startdate <= enddate").select("customerid", "subscriptionid", "startdate", "enddate")
    by_start = terms.groupBy("customerid", "startdate").agg(F.max("enddate").alias("enddate"))
    ordered = Window.partitionBy("customerid").orderBy("startdate")
    covered = F.max("enddate").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.datediff("startdate", covered) > 1, F.lit(True)).cast("long")
    placed = by_start.withColumn("opens", opens).withColumn("spell_no", F.sum("opens").over(ordered))
    spells = placed.groupBy("customerid", "spell_no").agg(
        F.min("startdate").alias("spell_start"), F.max("enddate").alias("spell_end")
    )
    ids = terms.select("customerid", "startdate", "subscriptionid").distinct().alias("t")
    starts = placed.select("customerid", "startdate", "spell_no").alias("p")
    same_start = F.col("t.customerid").eqNullSafe(F.col("p.customerid")) & (F.col("t.startdate") == F.col("p.startdate"))
    counts = ids.join(starts, same_start).groupBy("p.customerid", "spell_no").agg(
        F.count_distinct("subscriptionid").alias("subscriptions")
    ).alias("c")
    same_spell = F.col("s.customerid").eqNullSafe(F.col("c.customerid")) & (F.col("s.spell_no") == F.col("c.spell_no"))
    before = F.lag("spell_end").over(Window.partitionBy("s.customerid").orderBy("s.spell_no"))
    return spells.alias("s").join(counts, same_spell).select(
        "s.customerid",
        "s.spell_no",
        "spell_start",
        "spell_end",
        F.datediff("spell_end", "spell_start").alias("spell_days"),
        "subscriptions",
        (F.datediff("spell_start", before) - 1).alias("gap_days"),
    )
