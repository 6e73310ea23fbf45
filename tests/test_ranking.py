"""Competition ranks computed without a global window, against brute force."""

import random

import pytest

from churnkit.operators.ranking import competition_rank, rank_small_domain


def brute_rank(values):
    return {i: 1 + sum(1 for w in values if w > v) for i, v in enumerate(values)}


@pytest.mark.parametrize("seed", [1, 2])
def test_competition_rank_with_ties_and_a_hot_value(spark, seed):
    rnd = random.Random(seed)
    values = [round(rnd.random(), 3) for _ in range(3000)] + [0.5] * 1500
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double")
    got = {r.id: r.rank for r in competition_rank(df, "v", "rank", buckets=16).collect()}
    assert got == brute_rank(values)


def test_rank_small_domain(spark):
    rnd = random.Random(3)
    values = [rnd.randint(0, 30) for _ in range(2000)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, n long")
    got = {r.id: r.rank for r in rank_small_domain(df, "n", "rank").collect()}
    assert got == brute_rank(values)
