"""Versions of a record and when each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_history(stored: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """Every version of each ``key``: the columns of ``stored``, ``valid_from`` and
    ``valid_to``.

    ``stored`` holds what was known first, valid from NULL on.  ``loaded`` has the same
    columns, ``received_at``, ``batch_id`` and ``line_no``; each of its rows is valid from its arrival.  Of
    rows that arrive at one time the last line counts, and a row equal to the version
    before it is no change.  The newest version has no ``valid_to``.  Rows without a key
    have no history.
    """
    columns = stored.columns
    row = F.struct(*columns)
    known = stored.where(F.col(key).isNotNull()).distinct()
    single = known.groupBy(key).agg(F.count("*").alias("versions"), F.first(row).alias("single")).where("versions = 1")
    last = F.max(F.struct("batch_id", "line_no", row.alias("row")))["row"].alias("row")
    arrived = loaded.where(F.col(key).isNotNull()).groupBy(key, "received_at").agg(last)
    order = Window.partitionBy(key).orderBy("received_at")
    before = F.when(F.row_number().over(order) == 1, F.col("single")).otherwise(F.lag("row").over(order))
    placed = arrived.join(single, key, "left").withColumn("before", before)
    changes = placed.where(~F.col("row").eqNullSafe(F.col("before"))).withColumn("valid_to", F.lead("received_at").over(order))
    first_change = changes.groupBy(key).agg(F.min("received_at").alias("valid_to"))
    earlier = known.join(first_change, key, "left").withColumn("valid_from", F.lit(None).cast("timestamp"))
    later = changes.select("row.*", F.col("received_at").alias("valid_from"), "valid_to")
    return earlier.select(*columns, "valid_from", "valid_to").unionByName(later)
