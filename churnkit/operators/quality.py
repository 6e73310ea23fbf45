"""Data-quality reports over the stored tables: repeated ids, orphans,
missing profiles, over-wide codes and NULL counts.

Each report is a single pass per table (one aggregate, then an unpivot of
its one result row) or an anti join on the id, so it scales with the
tables and never gathers rows on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators.joins import anti_join_keep_nulls
from churnkit.schemas import CODE_WIDTHS


def subscription_id_conflicts(subs: DataFrame) -> DataFrame:
    """Non-NULL subscription ids stored more than once: ``n_rows`` and ``versions``
    (distinct whole rows, NULLs equal to each other)."""
    repeated = (
        subs.where(F.col("subscriptionid").isNotNull())
        .groupBy("subscriptionid")
        .count()
        .where(F.col("count") > 1)
        .select("subscriptionid")
    )
    # Only the repeated ids reach the wide, whole-row shuffle.
    candidates = subs.join(repeated, "subscriptionid", "left_semi")
    per_version = candidates.groupBy(*subs.columns).count()
    return per_version.groupBy("subscriptionid").agg(
        F.sum("count").alias("n_rows"), F.count(F.lit(1)).alias("versions")
    )


def orphans(child: DataFrame, parent: DataFrame, key: str = "subscriptionid") -> DataFrame:
    """Rows of ``child`` whose ``key`` is NULL or matches no ``parent`` key (exact text)."""
    return anti_join_keep_nulls(child, parent, key, key)


def subscribers_without_profile(subs: DataFrame, customers: DataFrame) -> DataFrame:
    """Non-NULL subscribers with no customer row, with their subscription row count."""
    per_customer = (
        subs.where(F.col("customerid").isNotNull())
        .groupBy("customerid")
        .agg(F.count(F.lit(1)).alias("subscriptions"))
    )
    return per_customer.join(
        customers.select("customerid").where(F.col("customerid").isNotNull()),
        "customerid",
        "left_anti",
    )


def _unpivot_one_row(row: DataFrame, table: str, value_name: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """Turn one wide aggregate row into ``(table_name, column_name, value)`` rows."""
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(column).alias("column_name"), F.col(alias).alias(value_name))
                for column, alias in pairs
            ]
        )
    ).alias("kv")
    return row.select(stack).select(
        F.lit(table).alias("table_name"), "kv.column_name", F.col(f"kv.{value_name}")
    )


def code_width_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per fixed-width code column whose value, trailing blanks removed, is
    longer than the declared width (NULL never violates).  One row per column."""
    parts = []
    for table, widths in CODE_WIDTHS.items():
        if not widths:
            continue
        df = tables[table]
        aggs = [
            F.count_if(F.length(F.rtrim(F.col(c))) > F.lit(w)).alias(f"v_{c}")
            for c, w in widths.items()
        ]
        row = df.agg(*aggs)
        parts.append(_unpivot_one_row(row, table, "violations", [(c, f"v_{c}") for c in widths]))
    return reduce(DataFrame.unionByName, parts)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and NULL count of every column of the given tables
    (empty strings are not NULL)."""
    parts = []
    for table, df in tables.items():
        row = df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(df.columns)],
        )
        cells = F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("nulls"))
                    for i, c in enumerate(df.columns)
                ]
            )
        ).alias("kv")
        parts.append(
            row.select("n_rows", cells).select(
                F.lit(table).alias("table_name"), "kv.column_name", "n_rows", "kv.nulls"
            )
        )
    return reduce(DataFrame.unionByName, parts)
