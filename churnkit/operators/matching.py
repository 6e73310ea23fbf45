"""Match complaints with subscriptions and credits by customer and date.

One customer, such as a reseller, may hold a large share of all rows, and rows of one
customer can't simply be paired.  Both matches therefore first reduce each side to what
differs by date: a customer then has at most one row per day, or per first and last day of
a term, however many subscriptions, complaints or credits stand behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.operators.joins import left_join_null_safe


def year_pieces(terms: DataFrame, keys: list[str], first: Column, last: Column) -> DataFrame:
    """Terms cut into years between two days, and all that cover the same days of a year
    taken together: how many subscription ids run on these days (``running``), and first day
    and id of the term begun last (``latest``).

    A key has at most one row per first and last day of a year, however many terms it has.
    Versions of one id that overlap are joined before they are counted, so that the sum of
    ``running`` over the pieces of a day counts every id once."""
    versions = terms.select(*keys, "subscriptionid", "startdate", "enddate").distinct()
    ordered = Window.partitionBy(*keys, "subscriptionid").orderBy("startdate")
    before = F.max("enddate").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("startdate") > before, F.lit(True)).cast("int")
    stretch = F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    joined = versions.withColumn("opens", opens).withColumn("stretch", stretch).groupBy(*keys, "subscriptionid", "stretch")
    joined = joined.agg(F.min("startdate").alias("startdate"), F.max("enddate").alias("enddate"))
    latest = F.struct("startdate", "subscriptionid")
    counted = joined.select(*keys, "startdate", "enddate", F.lit(1).alias("running"), F.when(F.lit(False), latest).alias("latest"))
    spans = versions.select(*keys, "startdate", "enddate", F.lit(0).alias("running"), latest.alias("latest")).unionByName(counted)
    start, end = F.greatest("startdate", first), F.least("enddate", last)
    spans = spans.withColumn("year", F.explode(F.sequence(F.year(start), F.year(end))))
    begins, ends = F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31))
    pieces = spans.groupBy(*keys, "year", F.greatest("startdate", begins).alias("from"), F.least("enddate", ends).alias("to"))
    return pieces.agg(F.sum("running").alias("running"), F.max("latest").alias("latest"))


def running_on(points: DataFrame, terms: DataFrame, keys: list[str]) -> DataFrame:
    """For each of ``points`` (the keys and ``day``, without repeats) that has a running
    term: the number of ids running, and id and first day of the term begun last.

    Only terms of keys with points are cut up.  They meet the points by key and year, so a
    customer with very many terms is spread over its years."""
    first, last = points.agg(F.min("day")).scalar(), points.agg(F.max("day")).scalar()
    usable = terms.where("subscriptionid is not null and startdate <= enddate").where((F.col("startdate") <= last) & (F.col("enddate") >= first))
    asked = usable.join(points.select(*keys).distinct(), keys, "left_semi").select(*keys, "subscriptionid", "startdate", "enddate")
    # By subscription too: the join leaves all terms of one key in one task.
    asked = asked.repartition(*keys, "subscriptionid")
    pieces = year_pieces(asked, keys, first, last)
    paired = points.withColumn("year", F.year("day")).join(pieces, [*keys, "year"]).where("day between from and to")
    return paired.groupBy(*keys, "day").agg(F.sum("running").alias("running"), F.max("latest").alias("latest"))


def complaints_with_subscription(complaints: DataFrame, subs: DataFrame) -> DataFrame:
    """Every complaint with the customer's subscription that ran on its date: of the
    complaint's product, or of any if it names none.  Of several the one begun last is
    taken (then the greatest id); ``running`` counts them."""
    found = []
    for named, keys in ((True, ["customerid", "productid"]), (False, ["customerid"])):
        own = complaints.where(F.col("productid").isNotNull() if named else F.col("productid").isNull())
        points = own.where("customerid is not null and complaintdate is not null").select(*keys, F.col("complaintdate").alias("day")).distinct()
        found.append(running_on(points, subs, keys).withColumn("product", F.col("productid") if named else F.lit("")).withColumn("named", F.lit(named)))
    answers = found[0].drop("productid").unionByName(found[1]).withColumnRenamed("customerid", "holder")
    same = (
        (F.col("customerid") == F.col("holder"))
        & (F.col("complaintdate") == F.col("day"))
        & (F.coalesce("productid", F.lit("")) == F.col("product"))
        & (F.col("productid").isNotNull() == F.col("named"))
    )
    return complaints.join(answers, same, "left").select(
        "complaintid",
        "customerid",
        "productid",
        "complaintdate",
        F.col("latest.subscriptionid").alias("subscriptionid"),
        F.datediff("complaintdate", "latest.startdate").alias("day_of_term"),
        F.coalesce("running", F.lit(0)).alias("running"),
    )


def credits_with_last_complaint(credit: DataFrame, subs: DataFrame, complaints: DataFrame, code: str = "COM") -> DataFrame:
    """Every credit with the given code and each customer who held its subscription, beside
    that customer's latest complaint on or before the day of the credit.

    Complaints and credits of a customer are put in one order of days, and each credit takes
    the last complaint seen so far."""
    credits = credit.where(F.col("creditscore") == code).select("creditid", "subscriptionid", "processingdate", "amount")
    holders = subs.where("customerid is not null").select(F.col("subscriptionid").alias("held"), "customerid").distinct()
    paid = left_join_null_safe(credits, holders, "subscriptionid", "held")
    latest = F.max(F.struct("complaintid")).alias("latest")
    filed = complaints.where("customerid is not null and complaintdate is not null").groupBy("customerid", F.col("complaintdate").alias("day")).agg(latest)
    asked = paid.where("customerid is not null and processingdate is not null").select("customerid", F.col("processingdate").alias("day")).distinct()
    days = filed.select("customerid", "day", F.struct("latest.complaintid", F.col("day").alias("complaintdate")).alias("complaint"), F.lit(False).alias("asked"))
    days = days.unionByName(asked.withColumns({"complaint": F.lit(None).cast(days.schema["complaint"].dataType), "asked": F.lit(True)}))
    so_far = Window.partitionBy("customerid").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)
    answers = days.withColumn("complaint", F.last("complaint", ignorenulls=True).over(so_far)).where("asked")
    answers = answers.select(F.col("customerid").alias("claimant"), "day", "complaint")
    same = (F.col("customerid") == F.col("claimant")) & (F.col("processingdate") == F.col("day"))
    return paid.join(answers, same, "left").select(
        "creditid",
        "customerid",
        "processingdate",
        "amount",
        "complaint.complaintid",
        "complaint.complaintdate",
        F.datediff("processingdate", "complaint.complaintdate").alias("days_waited"),
    )


def complaints_without_credit(complaints: DataFrame, answers: DataFrame, days: int = 30) -> DataFrame:
    """Distinct complaints whose customer has no row in ``answers`` (customerid and day of a
    credit) from the day of the complaint to ``days`` later.  Complaints without a
    customer are never answered, those without a date are left out."""
    complaints = complaints.where("complaintdate is not null").distinct()
    asked = complaints.where("customerid is not null").select("customerid", F.col("complaintdate").alias("day"), F.lit(False).alias("credited"))
    both = asked.union(answers.select("customerid", "day", F.lit(True))).groupBy("customerid", "day").agg(F.max("credited").alias("credited"))
    waiting = Window.partitionBy("customerid").orderBy(F.unix_date("day")).rangeBetween(0, days)
    answered = both.withColumn("answered", F.max("credited").over(waiting)).where("answered")
    answered = answered.select(F.col("customerid").alias("claimant"), "day")
    same = (F.col("customerid") == F.col("claimant")) & (F.col("complaintdate") == F.col("day"))
    return complaints.join(answered, same, "left_anti")
