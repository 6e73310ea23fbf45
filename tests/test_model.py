"""Churn model: fitted coefficients against a NumPy Newton solve of the same
objective, split properties, and metrics on fixed predictions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit import queries
from churnkit.modeling import evaluation, model, newton
from churnkit.operators import cohorts
from churnkit.schemas import FEATURES


@pytest.fixture(scope="module")
def model_rows(spark, sf_dir):
    return queries.model_table(spark, sf_dir).cache()


def newton_logistic(X, y, c=1.0):
    """argmin 0.5*|w|^2 + c*sum(logloss), intercept (column 0) unpenalised."""
    w = np.zeros(X.shape[1])
    P = np.eye(X.shape[1])
    P[0, 0] = 0.0
    for _ in range(200):
        z = np.clip(X @ w, -500, 500)
        p = 1.0 / (1.0 + np.exp(-z))
        g = P @ w + c * X.T @ (p - y)
        H = P + c * (X * (p * (1 - p))[:, None]).T @ X
        step = np.linalg.solve(H, g)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_coefficients_match_numpy(spark, model_rows):
    fitted = model.fit_churn_model(model_rows)
    got = {r.term: r.coefficient for r in model.coefficients(spark, fitted).collect()}
    pdf = model.with_numeric_features(model.complete_rows(model_rows)).select(*FEATURES, "label").toPandas()
    X = np.c_[np.ones(len(pdf)), pdf[list(FEATURES)].to_numpy()]
    w = newton_logistic(X, pdf["label"].to_numpy())
    for term, expected in zip(("intercept", *FEATURES), w):
        assert got[term] == pytest.approx(expected, rel=1e-2, abs=1e-6), term


def test_split_is_stable_and_sized(model_rows):
    a = model.split_train_test(model_rows).select("customerid", "is_test")
    b = model.split_train_test(model_rows.repartition(7)).select("customerid", "is_test")
    assert dict(map(tuple, a.collect())) == dict(map(tuple, b.collect()))
    n = model_rows.count()
    tests = a.where("is_test").count()
    assert abs(tests - 0.25 * n) <= 4 * (n * 0.1875) ** 0.5


@pytest.fixture(scope="module")
def fixed_predictions(spark):
    rows = [(f"r{i}", a, p) for i, (a, p) in enumerate(
        [(False, False)] * 4 + [(False, True)] + [(True, False)] * 2 + [(True, True)] * 3)]
    return spark.createDataFrame(rows, "customerid string, churn boolean, predicted boolean")


def test_metrics_on_fixed_predictions(fixed_predictions):
    assert evaluation.accuracy(fixed_predictions).first().accuracy == pytest.approx(0.7)
    cm = {(r.actual, r.predicted): r.n for r in evaluation.confusion_matrix(fixed_predictions).collect()}
    assert cm == {(False, False): 4, (False, True): 1, (True, False): 2, (True, True): 3}
    bal = evaluation.class_balance(fixed_predictions).first()
    assert (bal.negatives, bal.total) == (5, 10)
    base = {(r.actual, r.predicted): r.n for r in evaluation.baseline_confusion_matrix(fixed_predictions).collect()}
    assert base == {(False, False): 5, (False, True): 0, (True, False): 5, (True, True): 0}
    scores = evaluation.baseline_scores(fixed_predictions).first()
    assert scores.baseline_accuracy == pytest.approx(0.5) and scores.model_agreement == pytest.approx(0.6)


def test_evaluation_report_laws(fixed_predictions):
    rows = evaluation.evaluation_report(fixed_predictions).collect()
    assert len(rows) == 8
    for name, acc in (("logistic", 0.7), ("baseline", 0.5)):
        mine = [r for r in rows if r.model == name]
        assert sum(r.n for r in mine) == 10
        assert all(r.accuracy == pytest.approx(acc) for r in mine)
    assert all(r.n == 0 for r in rows if r.model == "baseline" and r.predicted)


def test_prediction_threshold(spark, model_rows):
    fitted = model.fit_churn_model(model_rows)
    scored = model.predict_churn(fitted, model_rows)
    assert scored.where(F.col("predicted") != (F.col("probability") > 0.5)).count() == 0
    assert scored.count() == model.complete_rows(model_rows).count()


def test_fit_takes_few_passes_beside_a_reseller(spark, monkeypatch):
    """One customer with values far above all others must not slow the fit down."""
    # Made-up customers; the last one is a reseller.
    people = [(i % 3 == 0, 1 + i % 4, 30 * (i % 50), 1 + i % 7, 10.0 * (i % 90), float(i % 5), i % 3, i % 6, i % 2 == 0) for i in range(3000)]
    people.append((False, 5, 3000, 900_000, 9e7, 3e6, 400_000, 300_000, True))
    names = ["churn", *FEATURES]
    passes, sums = [], newton._sums
    monkeypatch.setattr(newton, "_sums", lambda *args: passes.append(1) or sums(*args))
    fitted = model.fit_churn_model(spark.createDataFrame(people, names)).stages[-1]
    assert 0 < len(passes) <= 30 and fitted.summary.totalIterations <= 1
    x = np.array([row[1:] for row in people], dtype=float)
    y = np.array([row[0] for row in people], dtype=float)
    w = fitted.coefficients.toArray()
    p = 1 / (1 + np.exp(-np.clip(x @ w + fitted.intercept, -700, 700)))
    # At the optimum the gradient is zero, measured against the size of its terms.
    assert np.all(np.abs(w + x.T @ (p - y)) <= 1e-6 * (np.abs(x).T @ np.abs(p - y) + 1))
    assert abs((p - y).sum()) < 1e-4


def test_passes_read_packed_rows_in_partitions_of_bounded_size(spark, monkeypatch):
    # Made-up customers, all in one partition.
    people = [(i % 3 == 0, 1 + i % 4, 30 * (i % 50), 1 + i % 7, 10.0 * (i % 90), float(i % 5), i % 3, i % 6, i % 2 == 0) for i in range(3000)]
    read, sums = [], newton._sums
    monkeypatch.setattr(newton, "_sums", lambda rows, *args: read.append(rows) or sums(rows, *args))
    model.fit_churn_model(spark.createDataFrame(people, ["churn", *FEATURES]).coalesce(1), rows_per_partition=500)
    assert {(*rows.columns, rows.rdd.getNumPartitions()) for rows in read} == {("block", 6)}


def test_later_scores_summarise_the_customers_once(spark, data_root, monkeypatch):
    """One summary serves the fit at the cutoff and the scores at the later date."""
    calls, summary = [], cohorts.customer_summary
    monkeypatch.setattr(cohorts, "customer_summary", lambda *args, **kw: calls.append(1) or summary(*args, **kw))
    assert queries.score_customers_at_later_cutoff(spark, f"{data_root}/sf0.001").count() > 0
    assert len(calls) == 1
