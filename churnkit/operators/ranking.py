"""Competition ranks (1 + number of rows with a strictly better value)
computed without a global, single-partition window.

``rank() OVER (ORDER BY v)`` with no partition moves every row into one
task.  Both functions here first collapse rows to distinct values with
their multiplicity (a map-side-combined aggregate, safe under hot values),
rank the distinct values, and join the rank back by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_small_domain(df: DataFrame, value: str, rank_col: str) -> DataFrame:
    """Rank by a count-like ``value`` whose distinct values are few.

    For a per-group count the number of distinct counts is at most
    sqrt(2 * rows), so the ranked value table stays small and is ranked with
    one window over it.
    """
    freq = df.groupBy(value).agg(F.count(F.lit(1)).alias("_groups"))
    higher = F.sum("_groups").over(
        Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = freq.select(
        value, (F.lit(1) + F.coalesce(higher, F.lit(0))).cast("int").alias(rank_col)
    )
    return df.join(ranks, df[value].eqNullSafe(ranks[value]), "left").drop(ranks[value])


def competition_rank(
    df: DataFrame, value: str, rank_col: str, buckets: int = 256, relative_error: float = 0.001
) -> DataFrame:
    """Rank rows by ``value`` descending (1 = largest); ties share a rank.

    Distinct values are range-bucketed on approximate quantiles; each bucket
    is ranked by its own window, and the rows in higher buckets are added
    from a table of ``buckets`` totals.  Only ``buckets`` split points reach
    the driver.
    """
    values = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    splits = sorted(set(values.approxQuantile(value, probs, relative_error)))
    edges = F.array(*[F.lit(float(s)) for s in splits]) if splits else F.array().cast("array<double>")
    bucket = F.size(F.filter(edges, lambda s: s < F.col(value).cast("double")))
    values = values.withColumn("_bucket", bucket)
    totals = values.groupBy("_bucket").agg(F.sum("_n").alias("_bucket_n"))
    above = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_bucket_n").over(
                Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_above"),
    )
    within = F.coalesce(
        F.sum("_n").over(
            Window.partitionBy("_bucket")
            .orderBy(F.col(value).desc())
            .rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    ranked = values.withColumn("_within", within).join(above, "_bucket").select(
        value, (F.lit(1) + F.col("_above") + F.col("_within")).cast("long").alias(rank_col)
    )
    return df.join(ranked, value, "left")
