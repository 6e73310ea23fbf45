"""Scores and confusion matrices of churn predictions.

Inputs are scored rows with boolean ``churn`` (actual) and ``predicted``.
Every metric is one distributed aggregate; the 2x2 grid of cells is a
fixed four-row dimension left-joined so empty cells show 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(scored: DataFrame) -> DataFrame:
    """One row: n_rows and the share predicted correctly."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("churn") == F.col("predicted")).cast("double")).alias("accuracy"),
    )


def _grid(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame(
        [(False, False), (False, True), (True, False), (True, True)],
        "actual boolean, predicted boolean",
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Exactly four rows ``(actual, predicted, n)``."""
    counts = scored.groupBy(F.col("churn").alias("actual"), F.col("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        _grid(scored)
        .join(counts, ["actual", "predicted"], "left")
        .select("actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    )


def class_balance(model_rows: DataFrame) -> DataFrame:
    """One row: rows with churn false, and all rows."""
    return model_rows.agg(
        F.count_if(F.col("churn") == F.lit(False)).alias("negatives"),
        F.count(F.lit(1)).alias("total"),
    )


def constant_baseline(model_rows: DataFrame, value: bool = False) -> DataFrame:
    """Predict ``value`` (no churn) for every row."""
    return model_rows.select("customerid", "churn", F.lit(value).alias("predicted"))


def baseline_confusion_matrix(model_rows: DataFrame) -> DataFrame:
    return confusion_matrix(constant_baseline(model_rows))


def baseline_scores(scored: DataFrame) -> DataFrame:
    """``baseline_accuracy``: share of rows not churned (the true accuracy of the
    no-churn baseline); ``model_agreement``: share of rows the model predicts as
    no churn (what a baseline scored against the model's predictions gives)."""
    return scored.agg(
        F.avg((~F.col("churn")).cast("double")).alias("baseline_accuracy"),
        F.avg((~F.col("predicted")).cast("double")).alias("model_agreement"),
    )


def evaluation_report(scored: DataFrame, model_name: str = "logistic") -> DataFrame:
    """Eight rows ``(model, actual, predicted, n, accuracy)``: the model's and the
    no-churn baseline's confusion cells, each with that model's accuracy."""
    both = scored.select(
        F.col("churn").alias("actual"),
        F.explode(
            F.array(
                F.struct(F.lit(model_name).alias("model"), F.col("predicted").alias("predicted")),
                F.struct(F.lit("baseline").alias("model"), F.lit(False).alias("predicted")),
            )
        ).alias("m"),
    ).select("m.model", "actual", "m.predicted")
    cells = both.groupBy("model", "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    spark = scored.sparkSession
    grid = spark.createDataFrame(
        [(m, a, p) for m in (model_name, "baseline") for a in (False, True) for p in (False, True)],
        "model string, actual boolean, predicted boolean",
    )
    full = grid.join(cells, ["model", "actual", "predicted"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )
    acc = full.groupBy("model").agg(
        (
            F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0))
            / F.sum("n")
        ).alias("accuracy")
    )
    return full.join(acc, "model").select("model", "actual", "predicted", "n", "accuracy")
