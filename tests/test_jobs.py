"""Jobs without reference SQL, checked against brute force or their laws."""

import bisect
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnkit import queries
from churnkit.modeling import model
from churnkit.plans import pipeline, training
from churnkit.plans.merge import merge_updates_job
from churnkit.plans.storage import shared_dir
from churnkit.schemas import FEATURES
from churnkit.sources import feed, tables
from tests.oracle import rows_of


def run_dir(spark, name):
    return f"{shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def test_merge_matches_brute_force(spark, sf_dir):
    stored = tables.subscriptions(spark, sf_dir)
    fl = tables.read_feed_lines(spark, sf_dir)
    new = feed.load_file(fl, "subscriptions", keep_arrival=True).toPandas()
    new = new.sort_values(["received_at", "batch_id", "line_no"])
    winners = new[new.subscriptionid.notna()].groupby("subscriptionid").tail(1)
    null_ids = new[new.subscriptionid.isna()]
    cols = stored.columns
    old = stored.toPandas()
    kept = old[~old.subscriptionid.isin(set(winners.subscriptionid))]
    expected = [tuple(r) for r in kept[cols].itertuples(index=False)]
    expected += [tuple(r) for r in winners[cols].itertuples(index=False)]
    expected += [tuple(r) for r in null_ids[cols].itertuples(index=False)]
    got = merge_updates_job(spark, stored, fl, "subscriptions", run_dir(spark, "merge"))
    assert _plain(tuple(r) for r in got.collect()) == _plain(expected)


def _plain(rows):
    """Rows with pandas' missing markers (NaN, NaT, None) all as None."""
    return rows_of(tuple(None if pd.isna(v) else v for v in r) for r in rows)


@pytest.fixture(scope="module")
def rows(spark, sf_dir):
    return queries.model_table(spark, sf_dir).cache()


def test_probabilities_match_numpy(spark, rows):
    fitted = model.fit_churn_model(rows)
    lr = fitted.stages[-1]
    w = np.r_[lr.intercept, lr.coefficients.toArray()]
    scored = model.predict_churn(fitted, rows).toPandas().set_index("customerid")
    feats = model.with_numeric_features(model.complete_rows(rows)).toPandas().set_index("customerid")
    X = np.c_[np.ones(len(feats)), feats[list(FEATURES)].to_numpy()]
    expected = 1 / (1 + np.exp(-np.clip(X @ w, -500, 500)))
    assert np.allclose(scored.loc[feats.index, "probability"].to_numpy(), expected, rtol=1e-9)


def test_train_and_evaluate_laws(spark, rows):
    out = training.train_and_evaluate_job(spark, rows, run_dir(spark, "train")).first()
    eligible = model.complete_rows(rows)
    assert out.train_rows + out.test_rows == eligible.count()
    test = model.split_train_test(eligible).where("is_test")
    share = test.agg(F.avg((~F.col("churn")).cast("double"))).first()[0]
    assert out.baseline_accuracy == pytest.approx(share)
    assert 0.0 <= out.accuracy <= 1.0 and 0.0 <= out.model_agreement <= 1.0


def test_end_to_end_laws_and_rerun(spark, sf_dir):
    fl = tables.read_feed_lines(spark, sf_dir)
    out = run_dir(spark, "e2e")
    first = pipeline.churn_end_to_end_run(spark, sf_dir, fl, out).collect()
    again = pipeline.churn_end_to_end_run(spark, sf_dir, fl, out).collect()
    assert rows_of(tuple(r) for r in first) == rows_of(tuple(r) for r in again)
    by_model = {}
    for r in first:
        by_model.setdefault(r.model, []).append(r)
    assert set(by_model) == {"logistic", "baseline"}
    totals = {m: sum(r.n for r in v) for m, v in by_model.items()}
    assert totals["logistic"] == totals["baseline"] > 0
    assert all(r.n == 0 for r in by_model["baseline"] if r.predicted)
    negatives = sum(r.n for r in by_model["baseline"] if not r.actual)
    assert by_model["baseline"][0].accuracy == pytest.approx(negatives / totals["baseline"])
    # The merged subscriptions hold the newest version of every fed id exactly once.
    merged = spark.read.parquet(f"{out}/subscriptions.parquet")
    fed = feed.load_file(fl, "subscriptions").select("subscriptionid").where("subscriptionid is not null").distinct()
    dup = merged.join(fed, "subscriptionid", "left_semi").groupBy("subscriptionid").count().where("count > 1")
    assert dup.count() == 0
    # The quarantine report covers every rejected file of every kind.
    report = spark.read.parquet(f"{out}/loaded/rejected_files")
    assert rows_of(tuple(r) for r in report.collect()) == rows_of(
        tuple(r) for r in feed.rejected_files(fl).collect()
    )
    # The stored labels are those of the merged subscriptions.
    from churnkit.operators import cohorts

    labels = spark.read.parquet(f"{out}/labels")
    expected = cohorts.churn_labels(tables.read_table(spark, out, "subscriptions"))
    assert rows_of(tuple(r) for r in labels.collect()) == rows_of(tuple(r) for r in expected.collect())


def test_jobs_replace_their_tables(spark, sf_dir):
    out = run_dir(spark, "labels")
    subs = tables.subscriptions(spark, sf_dir)
    n1 = pipeline.build_churn_labels_job(spark, subs, out).count()
    n2 = pipeline.build_churn_labels_job(spark, subs, out).count()
    assert n1 == n2 == spark.read.parquet(f"{out}/labels").count()
    history = spark.read.parquet(f"{out}/history")
    assert history.where("startdate >= date'2010-01-05'").count() == 0


def test_risk_ranks(spark, sf_dir):
    got = queries.score_customers_at_later_cutoff(spark, sf_dir).collect()
    neg = sorted(-r.probability for r in got)
    for r in got:
        assert r.risk_rank == 1 + bisect.bisect_left(neg, -r.probability)


def test_same_folder_however_written(spark, tmp_path):
    from churnkit.plans.storage import same_folder

    for other in (f"{tmp_path}/", f"file:{tmp_path}", f"file://{tmp_path}/", f"{tmp_path}/x/.."):
        assert same_folder(spark, str(tmp_path), other), other
    assert not same_folder(spark, str(tmp_path), f"{tmp_path}/x")


def test_whole_run_refuses_to_write_over_its_input(spark, tmp_path):
    """Only an empty temporary folder is at stake here, never real tables."""
    from churnkit.plans.pipeline import churn_end_to_end_run
    from churnkit.schemas import FEED_LINES_SCHEMA

    feed = spark.createDataFrame([], FEED_LINES_SCHEMA)
    with pytest.raises(ValueError, match="another folder"):
        churn_end_to_end_run(spark, str(tmp_path), feed, f"file:{tmp_path}/")
    assert not list(tmp_path.iterdir())


def test_sums_keep_special_values(spark):
    from churnkit.operators.aggregates import total_paid

    rows = [("a", 1e30), ("a", 1.0), ("b", float("inf")), ("c", float("nan")), ("d", 1e-11), ("e", None)]
    paid = {r.customerid: r.totalpaid for r in total_paid(spark.createDataFrame(rows, "customerid string, totalprice double")).collect()}
    assert paid["a"] == 1e30 and paid["b"] == float("inf") and paid["c"] != paid["c"]
    assert paid["d"] == 1e-11 and paid["e"] is None
