"""Catalog-level table handling: recreate a typed empty table, store a result
under a name, scan a table, read a table over JDBC."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def recreate_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> DataFrame:
    """Drop ``name`` if it exists and create it empty with ``schema``.

    The new table's files live in a fresh folder under ``location``, so no file
    of an earlier table with the same name can reappear in it."""
    spark.catalog.dropTempView(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    path = f"{location.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return spark.table(name)


def materialize(df: DataFrame, name: str, location: str) -> DataFrame:
    """Store a query result as table ``name`` (replacing an earlier one) and return
    the stored table, which cuts the lineage of ``df``."""
    spark = df.sparkSession
    path = f"{location.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(path)
    spark.catalog.dropTempView(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a catalog table."""
    return spark.table(name)


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    """Read a relational database table over JDBC.  With a numeric
    ``partition_column`` and bounds the read is split into ``num_partitions``
    parallel range queries instead of one connection pulling every row.
    Credentials and driver settings go in ``options`` (user, password, driver)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
