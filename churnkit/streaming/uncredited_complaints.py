"""Follow complaints and credits as they arrive, and list the complaints without a credit.

Two streams, of complaints and of credits with the holders of their subscriptions, each
append to a table of their own under a work folder.  Their checkpoints and the tables'
logs make sure that every row arrives there once, also after a restart.  Records may be
years late and come in any order, so no watermark may drop any: a complaint is judged by
all that has arrived when the list is asked for.  Both tables hold what the question needs
and no more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.dates import date_lit
from churnkit.operators.matching import complaints_without_credit
from churnkit.plans.storage import is_directory, path_exists
from churnkit.schemas import TABLE_SCHEMAS

ANSWERS = "customerid string, day date"


def arriving(spark: SparkSession, source: str, table: str, files_per_trigger: int | None) -> DataFrame:
    """Rows of a typed table as a stream of the files in a folder, or of one file."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    if is_directory(spark, source):
        return reader.parquet(source)
    folder, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def follow(spark: SparkSession, complaints: str, credit: str, subs: DataFrame, work_dir: str, code: str = "COM", files_per_trigger: int | None = None) -> None:
    """Take in all complaints and credits that have arrived since the last call."""
    holders = subs.where("customerid is not null").select("subscriptionid", "customerid").distinct()
    credits = arriving(spark, credit, "credit", files_per_trigger).where((F.col("creditscore") == code) & F.col("processingdate").isNotNull())
    answers = credits.join(holders, "subscriptionid").select("customerid", F.col("processingdate").alias("day"))
    streams = {"complaints": arriving(spark, complaints, "complaints", files_per_trigger), "answers": answers}
    for name, rows in streams.items():
        writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{work_dir}/_checkpoint_{name}")
        writer.trigger(availableNow=True).start(f"{work_dir}/{name}").awaitTermination()


def uncredited_complaints(spark: SparkSession, work_dir: str, days: int = 30, today: dt.date | None = None) -> DataFrame:
    """Complaints that have brought no credit within ``days``; with ``today``, only those whose
    time is over by then."""

    def arrived(name, schema):
        path = f"{work_dir}/{name}"
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    found = complaints_without_credit(arrived("complaints", TABLE_SCHEMAS["complaints"]), arrived("answers", ANSWERS), days)
    return found if today is None else found.where(F.date_add("complaintdate", days) < date_lit(today))
