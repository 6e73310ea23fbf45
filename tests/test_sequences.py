"""Product sequences against brute force."""

import datetime as dt
import random

from churnkit.operators.sequences import churner_product_sequences
from churnkit.schemas import TABLE_SCHEMAS


def has(taken, sequence):
    """Whether the (day, product) pairs hold the sequence on ever later days."""
    last = 0
    for product in sequence:
        days = [d for d, p in taken if p == product and d > last]
        if not days:
            return False
        last = min(days)
    return True


def test_sequences_equal_brute_force(spark):
    """Made-up customers; those with an odd number still subscribe at the cutoff."""
    rng = random.Random(1)
    names, rows, taken = TABLE_SCHEMAS["subscriptions"].names, [], {}
    for customer in range(40):
        taken[customer] = {(rng.randint(1, 9), rng.choice("1112234")) for _ in range(rng.randint(1, 12))}
        for day, product in [*taken[customer], *list(taken[customer])[:1], (3, None)]:
            end = dt.date(2010 + customer % 2, 1, 1)
            own = dict.fromkeys(names) | {"subscriptionid": "s", "customerid": f"c{customer}", "productid": product}
            rows.append(tuple((own | {"startdate": dt.date(2009, 1, day), "enddate": end})[n] for n in names))
    subs = spark.createDataFrame(rows, TABLE_SCHEMAS["subscriptions"])
    expected, level = {}, [()]
    while level:
        level = [s + (p,) for s in level for p in "1234" if sum(has(t, s + (p,)) for t in taken.values()) >= 6]
        for sequence in level:
            holders = [c for c, t in taken.items() if has(t, sequence)]
            churned = sum(c % 2 == 0 for c in holders)
            expected[sequence] = (len(holders), churned, churned / 20, (len(holders) - churned) / 20)
    assert max(map(len, expected)) >= 3
    for share, least in ((0.15, 1), (0.001, 6)):
        found = churner_product_sequences(subs, min_share=share, min_customers=least).collect()
        assert {tuple(r.products): tuple(r)[1:] for r in found} == expected
    assert churner_product_sequences(subs.limit(0)).count() == 0
