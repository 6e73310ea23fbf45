"""Cohorts, labels and features on a small hand-built fixture with the cases that
are easy to get wrong: cutoff boundaries, gaps, NULL dates and keys, orphan
credits and duplicate ids."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnkit.operators import aggregates as agg
from churnkit.operators import cohorts, filters, quality, reports
from churnkit.schemas import TABLE_SCHEMAS

D = dt.date.fromisoformat
T = "2010-01-05"

# Made-up rows for the test: one subscription, credit, complaint or delivery
# per boundary case (cutoff edges, gaps, NULL dates and keys, orphans).

SUBS = [
    ("s01", "c01", "1", "2009-06-01", "2010-05-31", None, 200.0),
    ("s02", "c02", "4", "2008-01-01", "2008-12-31", None, 150.0),
    ("s03", "c03", "1", "2009-01-06", "2010-01-05", None, 100.0),
    ("s04", "c04", "2", "2009-01-05", "2010-01-04", None, 100.0),
    ("s05", "c05", "1", "2010-01-05", "2010-07-04", None, 80.0),
    ("s06", "c06", "1", "2010-01-06", "2010-07-05", None, 80.0),
    ("s07", "c07", "1", "2009-01-01", "2009-06-30", None, 60.0),
    ("s08", "c07", "4", "2010-03-01", "2010-08-31", None, 70.0),
    ("s09", "c08", "2", "2009-03-01", None, None, None),
    ("s10", "c09", "3", None, "2009-12-31", None, 40.0),
    ("s11", "c10", "1", "2009-01-01", "2009-12-31", "2009-11-15", 120.0),
    ("s12", "c10", "1", "2009-12-01", "2010-11-30", None, 130.0),
]
CREDIT = [
    ("k1", "s02", "2008-06-01", "COM", 5.0),
    ("k2", "s02", "2008-07-01", "COM", 2.5),
    ("k3", "s01", "2010-01-05", "COM", 9.0),
    ("k4", "s01", "2009-08-01", "OTH", 4.0),
    ("k5", "s99", "2009-08-01", "COM", 3.0),
    ("k6", "s11", "2009-05-01", "COM", None),
]
COMPLAINTS = [
    ("m1", "c02", "4", "2008-05-20"),
    ("m2", "c02", "4", "2008-06-20"),
    ("m3", "c01", "1", "2009-09-01"),
    ("m4", "c04", "2", "2010-01-05"),
    ("m5", "c07", None, "2009-02-01"),
    ("m6", None, "1", "2009-02-01"),
]
DELIVERY = [("d1", "s02", "NPA", "2008-11-01"), ("d2", "s01", "NPA", "2010-01-05"), ("d3", "s01", None, "2009-07-01")]


def _d(v):
    return D(v) if v else None


def frame(spark, table, rows):
    schema = TABLE_SCHEMAS[table]
    filled = [dict(zip(schema.names, [None] * len(schema.names)), **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in schema.names) for r in filled], schema)


@pytest.fixture(scope="module")
def subs(spark):
    return frame(spark, "subscriptions", [
        dict(subscriptionid=s, customerid=c, productid=p, startdate=_d(a), enddate=_d(b),
             renewaldate=_d(r), totalprice=price)
        for s, c, p, a, b, r, price in SUBS
    ])


@pytest.fixture(scope="module")
def subs_null_key(spark, subs):
    extra = frame(spark, "subscriptions", [
        dict(subscriptionid="s13", customerid=None, productid="1", startdate=D("2009-01-01"),
             enddate=D("2010-12-31"))
    ])
    return subs.unionByName(extra)


@pytest.fixture(scope="module")
def credit(spark):
    return frame(spark, "credit", [
        dict(creditid=k, subscriptionid=s, processingdate=D(p), creditscore=c, amount=a)
        for k, s, p, c, a in CREDIT
    ])


@pytest.fixture(scope="module")
def complaints(spark):
    return frame(spark, "complaints", [
        dict(complaintid=m, customerid=c, productid=p, complaintdate=D(d)) for m, c, p, d in COMPLAINTS
    ])


@pytest.fixture(scope="module")
def delivery(spark):
    return frame(spark, "delivery", [
        dict(deliveryid=i, subscriptionid=s, deliverycontext=c, startdate=D(d)) for i, s, c, d in DELIVERY
    ])


def ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def pairs(df):
    return sorted(((r[0] is None, r[0]), r[1]) for r in df.collect())


def test_filters(subs, complaints, credit, delivery):
    assert ids(filters.active_subscriptions(subs, T), "subscriptionid") == ["s01", "s03", "s05", "s12"]
    assert ids(filters.subscription_history(subs, T), "subscriptionid") == [
        "s01", "s02", "s03", "s04", "s07", "s09", "s11", "s12"]
    assert ids(filters.deliveries_by_context(delivery, T), "deliveryid") == ["d1"]
    assert ids(filters.complaints_before(complaints, T), "complaintid") == ["m1", "m2", "m3", "m5", "m6"]
    assert ids(agg.complaint_credit_detail(credit, subs, T), "creditid") == ["k1", "k2", "k5", "k6"]


def test_counts(subs, complaints, credit):
    assert pairs(agg.complaints_per_customer(complaints).select("customerid", "numcomplaints")) == [
        ((False, "c01"), 1), ((False, "c02"), 2), ((False, "c04"), 1), ((False, "c07"), 1), ((True, None), 0)]
    assert pairs(agg.complaints_per_product(complaints).select("productid", "productcount")) == [
        ((False, "1"), 2), ((False, "2"), 1), ((False, "4"), 2), ((True, None), 0)]
    assert pairs(agg.subscriptions_per_product(subs)) == [
        ((False, "1"), 7), ((False, "2"), 2), ((False, "3"), 1), ((False, "4"), 2)]
    assert agg.unrenewed_count(subs).first().n == 11
    assert agg.subscription_count(subs).first().n == 12
    credits = {r.customerid: (r.totalcredit, r.numcredits) for r in agg.credits_per_customer(credit, subs, T).collect()}
    assert credits == {None: (3.0, 1), "c02": (7.5, 2), "c10": (None, 1)}


def test_cohorts(subs, complaints):
    assert ids(cohorts.late_joiners(subs, T), "customerid") == ["c06"]
    assert ids(cohorts.churned_customers(subs, T), "customerid") == ["c02", "c04", "c07", "c08", "c09"]
    assert ids(cohorts.retained_customers(subs, T), "customerid") == ["c01", "c03", "c05", "c10"]
    assert ids(cohorts.churner_complaints(complaints, subs, T), "complaintid") == ["m1", "m2", "m5"]
    assert pairs(cohorts.churner_complaints_per_product(complaints, subs, T)) == [((False, "4"), 2), ((True, None), 0)]


EXPECTED_MODEL = {
    "c01": (False, 1, 364, 1, 200.0, 0.0, 0, 1, False),
    "c02": (True, 1, 365, 1, 150.0, 7.5, 2, 2, True),
    "c03": (False, 1, 364, 1, 100.0, 0.0, 0, 0, False),
    "c04": (True, 1, 364, 1, 100.0, 0.0, 0, 0, False),
    "c07": (True, 2, 607, 2, 130.0, 0.0, 0, 1, True),
    "c08": (True, 1, None, 1, None, 0.0, 0, 0, False),
    "c10": (False, 1, 698, 2, 250.0, 0.0, 1, 0, False),
}


def test_model_table(subs, credit, complaints):
    rows = cohorts.model_table(subs, credit, complaints, T).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == EXPECTED_MODEL
    no_key = cohorts.model_table(subs, credit, complaints, T, keep_key=False)
    assert no_key.columns[0] == "churn" and "customerid" not in no_key.columns


def test_null_key_variant(subs_null_key, complaints):
    s = subs_null_key
    assert cohorts.churned_customers(s, T).count() == 0
    assert ids(cohorts.retained_customers(s, T), "customerid") == ["c01", "c03", "c05", "c10"]
    assert cohorts.churner_complaints(complaints, s, T).count() == 0
    assert cohorts.churner_complaints_per_product(complaints, s, T).count() == 0
    labels = cohorts.churn_labels(s, T).collect()
    assert len(labels) == 8 and not any(r.churn for r in labels)
    assert None in {r.customerid for r in labels}


def test_history_only_features_drop_look_ahead(subs, credit, complaints):
    rows = {r.customerid: r for r in cohorts.model_table(subs, credit, complaints, T, features_before_cutoff=True).collect()}
    # c07's second term starts after the cutoff: it no longer counts.
    assert rows["c07"].numsubscriptions == 1 and rows["c07"].badproduct is False
    assert rows["c07"].customerlifetime == 180 and rows["c07"].totalpaid == 60.0


def test_quality_reports(subs, credit, spark):
    dup = subs.unionByName(subs.where(F.col("subscriptionid") == "s01")).unionByName(
        subs.where(F.col("subscriptionid") == "s02").withColumn("totalprice", F.lit(1.0)))
    got = {r.subscriptionid: (r.n_rows, r.versions) for r in quality.subscription_id_conflicts(dup).collect()}
    assert got == {"s01": (2, 1), "s02": (2, 2)}
    assert ids(quality.orphans(credit, subs), "creditid") == ["k5"]
    invalid = {r.subscriptionid: r.reason for r in filters.invalid_subscription_terms(subs).collect()}
    assert invalid == {"s09": "no_end", "s10": "no_start"}


def test_rank_complainers_ties(complaints):
    rows = reports.rank_complainers(complaints).collect()
    assert [r.numcomplaints for r in rows] == sorted([r.numcomplaints for r in rows], reverse=True)
    ranks = {r.customerid: r.complaint_rank for r in rows}
    assert ranks == {"c02": 1, "c01": 2, "c04": 2, "c07": 2, None: 5}
