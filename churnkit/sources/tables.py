"""Read the stored subscription tables with their declared types.

A stored table is ``<data_dir>/<name>.parquet`` (a file or a directory of
part files).  The reader projects the declared columns in declared order
and casts them to the declared types, so every downstream operator sees
one schema whatever wrote the files.  The projection is lazy: Catalyst
prunes unused columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.schemas import FEED_LINES_SCHEMA, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to their declared types."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the six typed tables: customers, formula, subscriptions, delivery,
    complaints, credit."""
    schema = TABLE_SCHEMAS[name]
    return conform(spark.read.parquet(table_path(data_dir, name)), schema)


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered lines: batch_id, received_at, source_file, line_no, line."""
    return conform(spark.read.parquet(table_path(data_dir, "feed_lines")), FEED_LINES_SCHEMA)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customers")


def formula(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "formula")


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriptions")


def delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivery")


def complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "complaints")


def credit(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit")
