"""Membership tests and joins with SQL semantics, written to scale.

``NOT IN (subquery)`` is NULL-aware: one NULL in the excluded set empties
the result, and an empty excluded set keeps every row.  Spark plans a
literal ``NOT IN`` as a broadcast NULL-aware anti join, which ships the
whole key set to every executor.  Here the two facts the semantics need
(is the set empty, does it hold a NULL) are computed as one-row scalar
subqueries and the membership itself is an ordinary shuffled (or, when
AQE measures it small, broadcast) ``left_anti`` join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_set_facts(other: DataFrame, key: str) -> tuple[Column, Column]:
    """Scalar-subquery columns ``(is_empty, has_null)`` for ``other[key]``, from one
    aggregate over ``other``."""
    facts = other.agg(
        F.struct(
            (F.count(F.lit(1)) == 0).alias("is_empty"),
            F.coalesce(F.max(F.col(key).isNull()), F.lit(False)).alias("has_null"),
        ).alias("facts")
    ).scalar()
    return facts.getField("is_empty"), facts.getField("has_null")


def exclude_keys(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is ``NOT IN`` ``other[key]`` (SQL rules)."""
    is_empty, has_null = key_set_facts(other, key)
    kept = df.join(other.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    return kept.where(is_empty | (~has_null & F.col(key).isNotNull()))


def keep_keys(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is ``IN`` ``other[key]``; never multiplies rows."""
    return df.join(other.select(key), key, "left_semi")


def flag_keys(df: DataFrame, other: DataFrame, key: str, name: str) -> DataFrame:
    """Add boolean ``name``: true when ``key`` is in ``other[key]``, else false."""
    hits = other.select(key).where(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(True))
    return df.join(hits, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def left_join_null_safe(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` with left's columns first.

    A left row with a NULL key matches nothing, but a plain shuffle would send
    every such row to the one partition that NULL hashes to.  The join key is
    therefore the pair (key is NULL, key or a per-row salt): right keys always
    carry ``false``, so salted rows still match nothing, and they spread
    evenly over the partitions.  One scan of each side.
    """
    salt = F.monotonically_increasing_id().cast("string")
    keyed = left.select(
        "*",
        F.col(left_key).isNull().alias("_lnull"),
        F.coalesce(F.col(left_key), salt).alias("_lkey"),
    )
    right_keyed = right.select(
        "*", F.lit(False).alias("_rnull"), F.col(right_key).alias("_rkey")
    ).where(F.col("_rkey").isNotNull())
    joined = keyed.join(
        right_keyed,
        (F.col("_lnull") == F.col("_rnull")) & (F.col("_lkey") == F.col("_rkey")),
        "left",
    )
    return joined.select(*[keyed[c] for c in left.columns], *[right_keyed[c] for c in right.columns])


def anti_join_keep_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` whose ``left_key`` equals no ``right_key`` (``NOT EXISTS``);
    rows with a NULL key always qualify.  As in ``left_join_null_safe`` the NULL
    keys are salted so they spread over the partitions instead of all hashing to
    one."""
    salt = F.monotonically_increasing_id().cast("string")
    keyed = left.select(
        "*",
        F.col(left_key).isNull().alias("_lnull"),
        F.coalesce(F.col(left_key), salt).alias("_lkey"),
    )
    keys = right.select(F.lit(False).alias("_rnull"), F.col(right_key).alias("_rkey")).where(
        F.col("_rkey").isNotNull()
    )
    kept = keyed.join(
        keys, (F.col("_lnull") == F.col("_rnull")) & (F.col("_lkey") == F.col("_rkey")), "left_anti"
    )
    return kept.select(*left.columns)


def attach_features(base: DataFrame, features: list[DataFrame], key: str = "customerid") -> DataFrame:
    """Left-join each per-key feature table onto ``base`` by exact key equality.

    A NULL key in ``base`` matches nothing and keeps NULL features."""
    out = base
    for feature in features:
        out = out.join(feature, out[key] == feature[key], "left").drop(feature[key])
    return out
