"""Deal documents into shards of limited size by extendible hashing.

A document's shard is named by the first bits of a hash of its id.  All documents
start in one bucket; a bucket above the byte limit is split on the next bit, and
only that one, until every shard fits.  Adding documents later therefore leaves
small shards where they are.

The directory is worked out from byte totals: documents are summed by the next
``STEP`` bits, each total is added to all its shorter prefixes, and every prefix
takes the shortest depth that fits.  Only buckets that are still too large go
into another pass.  Everything is a DataFrame operation.

The rows are stored with their hashes before anything is summed, because the number
of a row can change each time Spark works it out.

The hash has 32 bits of the id, 16 of the text and 16 of the row's number, so that
repeated ids, null ids and repeated rows can be split as well.  A single document
above the limit gets a shard of its own as far as 64 bits can separate it.  Null
texts have no bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.components import stored

STEP = 16
BITS = 64


def hash_bits(key: str, text: str) -> Column:
    low = F.lit(0xFFFF)
    return (
        F.shiftleft(F.xxhash64(key), 32)
        .bitwiseOR(F.shiftleft(F.xxhash64(text).bitwiseAND(low), 16))
        .bitwiseOR(F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(low))
    )


def first_bits(bits: Column, depth: int) -> Column:
    return F.shiftrightunsigned(bits, BITS - depth)


def split_directory(rows: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """The shard of every prefix of ``depth + STEP`` bits: its depth, its own bits
    and its bytes.  ``fits`` is false where it has to be split further."""
    leaf = depth + STEP
    totals = rows.groupBy(first_bits(F.col("bits"), leaf).alias("leaf")).agg(F.sum("bytes").alias("bytes"))
    depths = F.sequence(F.lit(depth), F.lit(leaf))
    prefixes = totals.select("leaf", "bytes", F.explode(depths).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(leaf, {leaf} - depth)")
    )
    sizes = prefixes.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"))
    fitting = F.struct((F.col("shard_bytes") > max_bytes).alias("large"), F.when(F.col("shard_bytes") > max_bytes, -F.col("depth")).otherwise(F.col("depth")), "depth", "prefix", "shard_bytes")
    return (
        prefixes.drop("bytes")
        .join(sizes, ["depth", "prefix"])
        .groupBy("leaf")
        .agg(F.min(fitting).alias("shard"))
        .select("leaf", (~F.col("shard.large")).alias("fits"), "shard.depth", "shard.prefix", "shard.shard_bytes")
    )


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", max_bytes: int = 1 << 26) -> DataFrame:
    """``docs`` with ``shard`` (its hash prefix as a string of 0 and 1; empty for a
    table that fits into one shard), ``shard_depth`` and ``shard_bytes``."""
    docs = docs.drop("shard", "shard_depth", "shard_bytes")
    names = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*names).alias("row"), hash_bits(key, text).alias("bits"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"))
    rows = stored(rows, "hashed-rows")
    placed = None
    for depth in range(0, BITS, STEP):
        leaf = first_bits(F.col("bits"), depth + STEP)
        directory = split_directory(rows.select("bits", "bytes"), depth, max_bytes)
        found = rows.withColumn("leaf", leaf).join(directory, "leaf")
        last = depth + STEP == BITS or directory.where("not fits").isEmpty()
        done = found if last else found.where("fits")
        placed = done if placed is None else placed.unionByName(done)
        if last:
            break
        rows = found.where("not fits").select("row", "bits", "bytes")
    binary = F.lpad(F.bin("prefix"), F.col("depth"), "0")
    return placed.select(
        "row.*",
        F.when(F.col("depth") == 0, "").otherwise(binary).alias("shard"),
        F.col("depth").alias("shard_depth"),
        "shard_bytes",
    )
