"""Pair members of two groups one to one by a score.

Pairs may differ by at most a given distance, and no two members of different groups that
are this close both stay alone.  The range of scores is cut into cells as wide as the
distance.  Inside a cell everyone fits everyone, so the first of one group goes with the
first of the other, and so on; a cell then has members of one group left at most.  What is
left can only fit into a neighbouring cell.  Cells meet their left neighbours, then their
right ones.

Members are never gathered by cell.  They are sorted over all partitions and counted, each
partition adding the counts of those before it, and partners find each other by their
number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.plans.storage import cut_lineage

UNITS = 10**15


def with_counts(rows: DataFrame, zone: str, order: list[str], flag: str) -> DataFrame:
    """``rows`` with ``flagged`` and ``others``: how many rows of each kind its zone has up to
    this one, in the given order."""
    ordered = rows.repartitionByRange(zone, *order, "id").sortWithinPartitions(zone, *order, "id")
    placed = cut_lineage(ordered.withColumn("place", F.monotonically_increasing_id()))
    # The upper bits of the number name the partition.
    placed = placed.withColumn("part", F.shiftright("place", 33))
    so_far = Window.partitionBy("part", zone).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    own = {n: F.sum(F.when(c, 1).otherwise(0)).over(so_far) for n, c in (("flagged", F.col(flag)), ("others", ~F.col(flag)))}
    sizes = placed.groupBy("part", zone).agg(F.count_if(flag).alias("f"), F.count_if(~F.col(flag)).alias("o"))
    earlier = Window.partitionBy(zone).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", zone, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in "fo"])
    found = placed.withColumns(own).join(before, ["part", zone])
    found = found.withColumns({"flagged": F.col("flagged") + F.col("before_f"), "others": F.col("others") + F.col("before_o")})
    return found.drop("part", "place", "before_f", "before_o")


def matched(first: DataFrame, second: DataFrame, zone: str) -> DataFrame:
    """Pairs (id, partner) of rows with equal zone and number."""
    return first.select(zone, "number", "id").join(second.select(zone, "number", F.col("id").alias("partner")), [zone, "number"]).select("id", "partner")


def pairs_in_cells(rows: DataFrame) -> DataFrame:
    counted = with_counts(rows, "cell", ["at"], "member")
    numbered = counted.withColumn("number", F.when(F.col("member"), F.col("flagged")).otherwise(F.col("others")))
    return matched(numbered.where("member"), numbered.where("not member"), "cell")


def pairs_between_cells(rows: DataFrame, shift: int) -> DataFrame:
    """Pairs between neighbouring cells, of which each has members of one group only.

    A member of the upper cell fits those of the lower cell that lie as far into their cell
    as it does, or farther.  So the first of the upper cell go with the last of the lower one,
    as many as possible: at any place, a pair needs its upper member before it or its lower
    one behind it."""
    zone = F.floor((F.col("cell") + shift) / 2)
    rows = rows.withColumns({"zone": zone, "upper": (F.col("cell") + shift) % 2 == 1}).withColumn("lower", ~F.col("upper"))
    mixed = rows.groupBy("zone").agg(F.min("member").alias("a"), F.max("member").alias("b")).where("a != b")
    counted = with_counts(rows.join(mixed.select("zone"), "zone", "left_semi"), "zone", ["at", "lower"], "upper")
    gap = F.min(F.col("flagged") - F.col("others"))
    size = counted.groupBy("zone").agg((-F.least(gap, F.lit(0))).alias("skipped"))
    numbered = counted.join(size, "zone").withColumn("number", F.when(F.col("upper"), F.col("flagged")).otherwise(F.col("others") - F.col("skipped")))
    return matched(numbered.where("upper"), numbered.where("lower"), "zone")


def pair_by_score(people: DataFrame, distance: float = 0.01) -> DataFrame:
    """Pairs (id, partner), each in both directions, of ``people`` (id, member, score), where
    ``member`` tells the groups apart and scores lie between 0 and 1."""
    width, place = round(distance * UNITS), F.round(F.col("score") * UNITS).cast("long")
    left = people.select("id", "member", ((place - place % width) / width).cast("long").alias("cell"), (place % width).alias("at"))
    found = None
    for step in (pairs_in_cells, lambda rows: pairs_between_cells(rows, 0), lambda rows: pairs_between_cells(rows, 1)):
        pairs = step(left)
        pairs = cut_lineage(pairs.union(pairs.select("partner", "id")))
        left = cut_lineage(left.join(pairs.select("id"), "id", "left_anti"))
        found = pairs if found is None else found.union(pairs)
    return found
