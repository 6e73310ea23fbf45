"""Orders in which customers take products."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.dates import DEFAULT_CUTOFF, DateLike, date_lit
from churnkit.operators.cohorts import churn_labels
from churnkit.plans.storage import cut_lineage


def churner_product_sequences(
    subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF, min_share: float = 0.005, min_customers: int = 10
) -> DataFrame:
    """Every sequence of products that enough labelled customers took before the cutoff, each
    on a later day than the one before, and how common it is among churned and retained ones.

    Sequences grow by one product at a time.  Of a customer and a sequence only the first
    day is kept by which the customer has it; a further product has to start after that day.
    A sequence that too few customers have is not continued, since no longer one can be more
    common."""
    labels = churn_labels(subs, cutoff).where("customerid is not null")
    began = subs.where(F.col("startdate") < date_lit(cutoff)).where("customerid is not null and productid is not null")
    days = began.groupBy("customerid", "productid").agg(F.array_sort(F.collect_set("startdate")).alias("days"))
    held = cut_lineage(labels.join(days, "customerid"))
    totals = labels.agg(F.count("*").alias("customers"), F.count_if("churn").alias("churned")).first()
    least = max(min_customers, math.ceil(min_share * totals.customers - 1e-9))
    taken = held.select("customerid", "churn", F.array("productid").alias("products"), F.get("days", F.lit(0)).alias("day"))
    found = []
    while True:
        counts = taken.groupBy("products").agg(F.count("*").alias("customers"), F.count_if("churn").alias("churned"))
        found.append(cut_lineage(counts.where(F.col("customers") >= least)))
        if found[-1].isEmpty():
            break
        if len(found) == 1:
            held = held.join(found[0].select(F.get("products", F.lit(0)).alias("productid")), "productid", "left_semi")
        common = taken.join(found[-1].select("products"), "products", "left_semi")
        longer = common.join(held.drop("churn"), "customerid").withColumn("day", F.get(F.filter("days", lambda d: d > F.col("day")), F.lit(0)))
        products = F.concat("products", F.array("productid")).alias("products")
        taken = cut_lineage(longer.where("day is not null").select("customerid", "churn", products, "day"))
    share = lambda part, whole: F.when(F.lit(whole) > 0, part / F.lit(whole))
    return reduce(DataFrame.unionByName, found).select(
        "products",
        "customers",
        "churned",
        share(F.col("churned"), totals.churned).alias("churned_share"),
        share(F.col("customers") - F.col("churned"), totals.customers - totals.churned).alias("retained_share"),
    )
