"""Pairs are mutual, close enough, and leave nobody alone who could have a partner."""

import random

import pytest

from churnkit import queries
from churnkit.operators.pairing import pair_by_score
from churnkit.plans.credit_effect import credit_effect_on_churn_job
from churnkit.plans.storage import new_run_dir
from churnkit.sources import tables


def check_pairs(people, partner, distance=0.01):
    """``people`` maps an id to (member, score), ``partner`` an id to its partner."""
    for one, other in partner.items():
        assert partner[other] == one and people[one][0] != people[other][0]
        assert abs(people[one][1] - people[other][1]) <= distance + 1e-14
    alone = sorted((score, member) for person, (member, score) in people.items() if person not in partner)
    for (a, one), (b, other) in zip(alone, alone[1:], strict=False):
        assert one == other or b - a > distance


@pytest.mark.parametrize("share", [0.5, 0.1, 0.9])
def test_pairs_of_made_up_people(spark, share):
    """Scores in clusters, many equal ones, and sparse stretches."""
    rng = random.Random(share)
    people = {}
    for i in range(1500):
        score = rng.choice([rng.random(), round(rng.random(), 2), rng.gauss(0.5, 0.01) % 1, 0.123, 1.0, 0.0])
        people[f"p{i}"] = (rng.random() < (share if score < 0.6 else 1 - share), score)
    rows = spark.createDataFrame([(i, *own) for i, own in people.items()], "id string, member boolean, score double")
    pairs = pair_by_score(rows).collect()
    partner = {r.id: r.partner for r in pairs}
    assert len(partner) == len(pairs) > 100
    check_pairs(people, partner)


def test_credited_customers_are_paired(spark, sf_dir):
    rows = queries.credit_effect_on_churn_job(spark, sf_dir).collect()
    assert len({r.customerid for r in rows}) == len(rows)
    check_pairs({r.customerid: (r.credited, r.score) for r in rows}, {r.customerid: r.partner for r in rows if r.partner})


def test_reports_and_nobody_credited(spark, sf_dir):
    subs, credit, complaints = (tables.read_table(spark, sf_dir, t) for t in ("subscriptions", "credit", "complaints"))
    out = new_run_dir(spark, "credit-effect")
    rows = credit_effect_on_churn_job(subs, credit, complaints, out)
    rates = {r.credited: r.customers for r in spark.read.parquet(f"{out}/churn_rates").collect()}
    assert rates[True] == rates[False] == rows.where("partner is not null").count() / 2
    assert spark.read.parquet(f"{out}/balance").count() == 4
    alone = credit_effect_on_churn_job(subs, credit.limit(0), complaints, new_run_dir(spark, "credit-effect"))
    assert alone.where("score is not null or partner is not null").count() == 0 < alone.count()
