"""Cohorts and labels on random subscription tables, against a plain-Python
statement of the rules (SQL NOT IN semantics included)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from churnkit.operators import cohorts
from churnkit.schemas import TABLE_SCHEMAS

T = dt.date(2010, 1, 5)
DAYS = st.one_of(st.none(), st.integers(-40, 40).map(lambda d: T + dt.timedelta(days=d)))
# Made-up subscription terms: a few customers (sometimes NULL), dates around the cutoff.
TERMS = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e"])), DAYS, DAYS),
    min_size=1,
    max_size=12,
)


def frame(spark, terms):
    schema = TABLE_SCHEMAS["subscriptions"]
    rows = []
    for i, (cust, start, end) in enumerate(terms):
        row = dict.fromkeys(schema.names)
        row.update(subscriptionid=f"s{i}", customerid=cust, productid="1", startdate=start, enddate=end)
        rows.append(tuple(row[c] for c in schema.names))
    return spark.createDataFrame(rows, schema)


def expected(terms):
    def active(s, e):
        return s is not None and e is not None and s <= T <= e

    active_ids = [c for c, s, e in terms if active(s, e)]
    firsts = {}
    for c, s, _ in terms:
        if s is not None:
            firsts[c] = min(firsts.get(c, s), s)
    late = {c for c, f in firsts.items() if f > T}
    customers = {c for c, _, _ in terms}

    def not_in(c, excluded):
        if c is None:
            return False
        return None not in excluded and c not in excluded

    churned = {c for c in customers if not_in(c, set(active_ids)) and not_in(c, late)}
    retained = {c for c in set(active_ids) if c is not None and not_in(c, late)}
    labels = {c: c in churned for c, s, _ in terms if s is not None and s < T}
    return late, churned, retained, labels


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(terms=TERMS)
def test_cohorts_and_labels_follow_the_rules(spark, terms):
    subs = frame(spark, terms)
    late, churned, retained, labels = expected(terms)
    assert {r.customerid for r in cohorts.late_joiners(subs, T).collect()} == late
    assert {r.customerid for r in cohorts.churned_customers(subs, T).collect()} == churned
    assert {r.customerid for r in cohorts.retained_customers(subs, T).collect()} == retained
    assert {r.customerid: r.churn for r in cohorts.churn_labels(subs, T).collect()} == labels
    if None not in {c for c, _, _ in terms}:
        everyone = {c for c, _, _ in terms}
        assert late | churned | retained == everyone
        assert not (late & churned) and not (late & retained) and not (churned & retained)


LO, HI = dt.date(2010, 1, 1), dt.date(2010, 2, 15)
SPAN_DAYS = st.one_of(st.none(), st.integers(-10, 55).map(lambda d: LO + dt.timedelta(days=d)))
# Made-up terms for the test: overlapping, reversed, NULL-dated and out-of-span ones.
SPAN_TERMS = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "c"])), SPAN_DAYS, SPAN_DAYS),
    min_size=1,
    max_size=10,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(terms=SPAN_TERMS)
def test_daily_active_counts_match_brute_force(spark, terms):
    from churnkit.operators.trends import active_subscribers_per_day

    subs = frame(spark, terms)
    got = {r.on_day: (r.active_subscriptions, r.active_customers)
           for r in active_subscribers_per_day(subs, LO, HI).collect()}
    day, want = LO, {}
    while day <= HI:
        live = [(i, c) for i, (c, s, e) in enumerate(terms) if s is not None and e is not None and s <= day <= e]
        want[day] = (len({i for i, _ in live}), len({c for _, c in live if c is not None}))
        day += dt.timedelta(days=1)
    assert got == want


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(terms=SPAN_TERMS)
def test_monthly_churn_matches_brute_force(spark, terms):
    from churnkit.operators.trends import churn_rate_by_month

    subs = frame(spark, terms)
    lo, hi = dt.date(2010, 1, 1), dt.date(2010, 3, 1)
    got = {r.cutoff: (r.labelled, r.churned) for r in churn_rate_by_month(subs, lo, hi).collect()}
    want = {}
    for d in (dt.date(2010, 1, 1), dt.date(2010, 2, 1), dt.date(2010, 3, 1)):
        known = [(c, s, e) for c, s, e in terms if c is not None]
        labelled = {c for c, s, _ in known if s is not None and s < d}
        active = {c for c, s, e in known if s is not None and e is not None and s <= d <= e}
        want[d] = (len(labelled), len(labelled - active))
    assert got == want


# Made-up credit lines for the test: raw text over an alphabet that stresses
# quoting, separators and carriage returns, and lines assembled from good and
# bad field values with six to eight fields.
FIELD = st.sampled_from(
    ["k1", "", '""', '"a;b"', '"q""x"', "CR", "CR ", "CRX", "05/01/2010", "5/1/2010", "31/02/2010",
     "2010-01-05", "20100105", "1.5", "1,5", "-2", "007", "40000", "x", 'a"b']
)
ASSEMBLED = st.tuples(st.lists(FIELD, min_size=6, max_size=8), st.booleans()).map(
    lambda t: ";".join(t[0]) + ("\r" if t[1] else "")
)
LINE = st.one_of(st.text(alphabet='a;"\r1/0-.2CROM ', min_size=0, max_size=40), ASSEMBLED, ASSEMBLED)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(LINE, min_size=1, max_size=25))
def test_parser_agrees_with_plain_rules(spark, lines):
    from churnkit.schemas import FEED_LINES_SCHEMA
    from churnkit.sources import feed
    from tests import feed_oracle

    header = "CreditID;SubscriptionID;ActionType;ProcessingDate;CreditScore;Amount;NbrNewspapers"
    rows = [(1, dt.datetime(2010, 2, 1), "credit.txt", 1, header)]
    rows += [(1, dt.datetime(2010, 2, 1), "credit.txt", i + 2, line) for i, line in enumerate(lines)]
    # Each line also forms a one-line file of its own, so every verdict is checked.
    rows += [(100 + i, dt.datetime(2010, 2, 1), "credit.txt", 1, header) for i in range(len(lines))]
    rows += [(100 + i, dt.datetime(2010, 2, 1), "credit.txt", 2, line) for i, line in enumerate(lines)]
    fl = spark.createDataFrame(rows, FEED_LINES_SCHEMA)
    plain = [(b, s, n, line) for b, _, s, n, line in rows]
    accepted, rejected = feed_oracle.load(plain, "credit")
    from tests.oracle import rows_of

    assert rows_of(tuple(r) for r in feed.load_file(fl, "credit").collect()) == rows_of(accepted)
    assert rows_of(tuple(r) for r in feed.rejected_files(fl).collect()) == rows_of(rejected)


# Made-up versioned customer rows: (customerid, district) stored, and fed rows
# with arrival order (received second, batch, line).
STORED = st.lists(st.tuples(st.one_of(st.none(), st.sampled_from("pqrs")), st.integers(1, 3)), max_size=8)
FED = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from("pqrs")), st.integers(1, 3), st.integers(0, 3), st.integers(1, 3)),
    max_size=8,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=STORED, fed=FED)
def test_upsert_matches_brute_force(spark, stored, fed):
    from collections import Counter

    from churnkit.operators.upsert import upsert

    stored_df = spark.createDataFrame(stored, "customerid string, district int")
    new_rows = [
        (c, d, dt.datetime(2010, 1, 1, 0, 0, s), b, i + 1) for i, (c, d, s, b) in enumerate(fed)
    ]
    new_df = spark.createDataFrame(
        new_rows, "customerid string, district int, received_at timestamp, batch_id bigint, line_no bigint"
    )
    got = Counter(tuple(r) for r in upsert(stored_df, new_df, "customerid").collect())
    winners = {}
    for c, d, at, b, n in new_rows:
        if c is not None and (c not in winners or (at, b, n) > winners[c][0]):
            winners[c] = ((at, b, n), d)
    want = Counter((c, d) for c, d in stored if c is None or c not in winners)
    want.update((c, v[1]) for c, v in winners.items())
    want.update((c, d) for c, d, *_ in new_rows if c is None)
    assert got == want


# Made-up deliveries: files drawn from a few bodies, so copies occur.
BODIES = [["h", "x"], ["h", "x\r"], ["h", "y"], ["h"]]
DELIVERIES = st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["a.txt", "b.txt"]), st.integers(0, 3)), max_size=8)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(deliveries=DELIVERIES)
def test_resent_files_match_brute_force(spark, deliveries):
    from churnkit.schemas import FEED_LINES_SCHEMA
    from churnkit.sources import feed

    files = {}
    for batch, name, body in deliveries:
        files.setdefault((batch, name), BODIES[body])
    rows = [
        (b, dt.datetime(2010, 1, 1), n, i + 1, line)
        for (b, n), body in files.items()
        for i, line in enumerate(body)
    ]
    got = {tuple(r) for r in feed.resent_files(spark.createDataFrame(rows, FEED_LINES_SCHEMA)).collect()}
    want = set()
    for (b, n), body in files.items():
        earlier = [b2 for (b2, n2), body2 in files.items() if n2 == n and b2 < b and body2 == body]
        if earlier:
            want.add((b, n, min(earlier)))
    assert got == want
