"""Approximate dashboard figures stay within their stated error of the exact values."""

import math
import os

import pytest

from churnkit import queries
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_subscribers_per_product_within_five_percent(spark, tables_dir):
    exact = dict(
        duck(tables_dir)
        .sql("select productid, count(distinct customerid) from subscriptions group by productid")
        .fetchall()
    )
    got = {r.productid: r.subscribers for r in queries.approx_subscribers_per_product(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for product, n in exact.items():
        assert abs(got[product] - n) <= 0.05 * n, product


def test_lifetime_quantiles_rank_error(spark, tables_dir):
    values = sorted(
        v
        for (v,) in duck(tables_dir)
        .sql(
            "select max(enddate) - min(startdate) from subscriptions where customerid is not null "
            "group by customerid having max(enddate) - min(startdate) is not null"
        )
        .fetchall()
    )
    n = len(values)
    got = {r.q: r.lifetime_days for r in queries.approx_lifetime_quantiles(spark, tables_dir).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, q
