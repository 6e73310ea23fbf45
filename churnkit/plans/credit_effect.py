"""Do complaint credits keep customers?

Customers who got a credit are paired with others who, by what else was known of them, were
as likely to get one.  If credits help, fewer of the credited ones left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.dates import DEFAULT_CUTOFF
from churnkit.modeling import model
from churnkit.operators.pairing import pair_by_score
from churnkit.plans.forecast import panel_snapshots
from churnkit.plans.storage import cut_lineage, write_table
from churnkit.schemas import FEATURES

#: What the chance of a credit is estimated from: everything but the credits.
KNOWN = tuple(f for f in FEATURES if f not in ("totalcredit", "numcredits"))


def credit_effect_on_churn_job(
    subs: DataFrame, credit: DataFrame, complaints: DataFrame, out_dir: str, day: str = DEFAULT_CUTOFF, distance: float = 0.01
) -> DataFrame:
    """Pair the subscribers of ``day`` and return one row for each: whether it was credited,
    whether it had left a year later (churn), its chance of a credit (score) and its partner.

    Also stores ``<out_dir>/churn_rates``, how many of the paired customers left in either
    group, and ``<out_dir>/balance``, the mean of every feature in both groups before and
    after pairing, which shows whether the pairs are alike."""
    people = model.complete_rows(panel_snapshots(subs, credit, complaints, (day,))).drop("snapshot")
    people = cut_lineage(people.withColumn("credited", F.col("numcredits") > 0))
    kinds = people.agg(F.min("credited"), F.max("credited")).first()
    if kinds[0] == kinds[1]:
        rows = people.withColumns({"score": F.lit(None).cast("double"), "partner": F.lit(None).cast("string")})
    else:
        fitted = model.fit_churn_model(people, features=KNOWN, label="credited")
        chances = fitted.transform(model.with_numeric_features(people, KNOWN, "credited"))
        scores = cut_lineage(chances.select("customerid", model.vector_to_array("probability").getItem(1).alias("score")))
        asked = people.select("customerid", "credited").join(scores, "customerid")
        pairs = pair_by_score(asked.select(F.col("customerid").alias("id"), F.col("credited").alias("member"), "score"), distance)
        rows = people.join(scores, "customerid").join(pairs.withColumnRenamed("id", "customerid"), "customerid", "left")
    write_table(rows, f"{out_dir}/customers")
    rows = people.sparkSession.read.parquet(f"{out_dir}/customers")
    paired = rows.where("partner is not null")
    rates = paired.groupBy("credited").agg(F.count("*").alias("customers"), F.avg(F.col("churn").cast("double")).alias("churn_rate"))
    write_table(rates, f"{out_dir}/churn_rates")
    means = [F.avg(F.col(f).cast("double")).alias(f) for f in FEATURES]
    before, after = (df.groupBy("credited").agg(*means).withColumn("paired", F.lit(p)) for df, p in ((rows, False), (paired, True)))
    write_table(before.unionByName(after), f"{out_dir}/balance")
    return rows.select("customerid", "credited", "churn", "score", "partner")
