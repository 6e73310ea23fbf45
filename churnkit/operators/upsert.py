"""Upsert of versioned rows: the newest version of each id replaces every
stored row with that id.

The newest version is a ``max`` over a struct whose leading fields are the
ordering keys, which Spark aggregates map-side: an id with many versions
is reduced per task before the shuffle, and no window has to hold all
versions of an id at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators.joins import anti_join_keep_nulls


def newest_versions(rows: DataFrame, key: str, order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order_cols``."""
    packed = F.struct(*[F.col(c) for c in order_cols], F.struct(*value_cols).alias("_v"))
    best = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(f"_best._v.{c}").alias(c) for c in value_cols])


def upsert(
    stored: DataFrame,
    new_rows: DataFrame,
    key: str,
    order_cols: list[str] = ("received_at", "batch_id", "line_no"),
) -> DataFrame:
    """Stored rows whose key has no new row (repeats and NULL keys kept), plus the
    newest new row per key, plus new rows with a NULL key as they are."""
    value_cols = stored.columns
    winners = newest_versions(new_rows, key, list(order_cols), value_cols)
    kept = anti_join_keep_nulls(stored, winners.select(key), key, key)
    null_keyed = new_rows.where(F.col(key).isNull()).select(*value_cols)
    return kept.select(*value_cols).unionByName(winners).unionByName(null_keyed)
