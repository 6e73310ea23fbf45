"""Train-and-evaluate runs of the churn model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.dates import DateLike
from churnkit.modeling import evaluation, model
from churnkit.operators import cohorts
from churnkit.operators.ranking import competition_rank
from churnkit.plans.storage import cut_lineage, write_table


@dataclass
class Holdout:
    fitted: PipelineModel
    split: DataFrame
    scored: DataFrame
    report: DataFrame


def holdout_evaluation(
    model_rows: DataFrame,
    test_fraction: float = 0.25,
    seed: int = 4,
    max_iter: int = 10000,
    store_split: bool = True,
) -> Holdout:
    """Split complete modelling rows by key hash, fit on the train side and score
    the test side; ``report`` is the eight-row evaluation against the baseline.
    The split rows are stored once (unless ``model_rows`` already reads a stored
    table: ``store_split=False``), so fitting, scoring and counting read them
    instead of recomputing the modelling table."""
    split = model.split_train_test(model.complete_rows(model_rows), "customerid", test_fraction, seed)
    if store_split:
        split = cut_lineage(split)
    fitted = model.fit_churn_model(split.where(~F.col("is_test")), max_iter=max_iter)
    scored = model.predict_churn(fitted, split.where(F.col("is_test")))
    return Holdout(fitted, split, scored, evaluation.evaluation_report(scored))


def train_and_evaluate_job(
    spark: SparkSession, model_rows: DataFrame, out_dir: str, test_fraction: float = 0.25, seed: int = 4
) -> DataFrame:
    """Split, fit, predict and score in one run.  Stores the fitted model at
    ``<out_dir>/model`` and the evaluation report at ``<out_dir>/evaluation_report``;
    returns one row: train_rows, test_rows, accuracy, baseline_accuracy,
    model_agreement."""
    run = holdout_evaluation(model_rows, test_fraction, seed)
    run.fitted.write().overwrite().save(f"{out_dir}/model")
    write_table(run.report, f"{out_dir}/evaluation_report")
    sizes = run.split.agg(
        F.count_if(~F.col("is_test")).alias("train_rows"), F.count_if(F.col("is_test")).alias("test_rows")
    )
    scores = run.scored.agg(
        F.avg((F.col("churn") == F.col("predicted")).cast("double")).alias("accuracy"),
        F.avg((~F.col("churn")).cast("double")).alias("baseline_accuracy"),
        F.avg((~F.col("predicted")).cast("double")).alias("model_agreement"),
    )
    write_table(_summary(sizes, scores), f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


def _summary(sizes: DataFrame, scores: DataFrame) -> DataFrame:
    """Combine two one-row aggregates into one row."""
    return sizes.select(
        "train_rows",
        "test_rows",
        scores.select("accuracy").scalar().alias("accuracy"),
        scores.select("baseline_accuracy").scalar().alias("baseline_accuracy"),
        scores.select("model_agreement").scalar().alias("model_agreement"),
    )


def score_at_later_cutoff(
    subs: DataFrame,
    credit: DataFrame,
    complaints: DataFrame,
    cutoff: DateLike,
    score_date: DateLike,
) -> DataFrame:
    """Fit at ``cutoff`` on every complete modelling row, then score every customer
    retained at ``score_date`` whose features at that date are complete; rank them
    by churn probability (1 = most at risk)."""
    # Fitting and scoring both read these rows: they are worked out once.
    customers = cut_lineage(cohorts.labelled_and_retained(subs, credit, complaints, cutoff, score_date))
    fitted = model.fit_churn_model(cohorts.features_on(customers.where("labelled"), cutoff))
    candidates = cohorts.features_on(customers.where("retained"), score_date)
    scored = model.predict_churn(fitted, candidates, keep=("customerid",)).select("customerid", "probability")
    # Ranking reads the scores three times (quantiles, value counts, join back).
    scored = cut_lineage(scored)
    return competition_rank(scored, "probability", "risk_rank").select(
        "customerid", "probability", "risk_rank"
    )
