"""Customer cohorts at a cutoff, churn labels and the modelling table.

All cohorts come from **one per-customer summary** of subscriptions
(``customer_summary``): first start, whether any term is active at the
cutoff, distinct products and subscriptions, lifetime, total paid and
the product flag.  Late joiners, churned and retained customers, labels
and the subscription features are filters and projections of it, so the
subscriptions table is aggregated once however many of them a plan uses.

Membership follows SQL ``NOT IN``: if any active (or late-joining)
subscription has a NULL customer, no customer is churned (and, for late
joiners, none is retained).  Those two facts are one-row scalar
subqueries over the NULL-customer rows only, which the Parquet reader
skips to cheaply.

Cohort rules at cutoff T:

* active: some term with ``startdate <= T <= enddate`` (NULL dates never);
* late joiner: earliest start strictly after T (the NULL customer is a
  group of its own; all-NULL starts are not late);
* churned: non-NULL customer, not active, not late;
* retained: non-NULL customer, active, not late;
* labelled: earliest start strictly before T (NULL customer included,
  always ``churn = false``).  A customer first starting on T is retained
  but unlabelled; one whose starts are all NULL is churned but unlabelled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions.dates import DEFAULT_CUTOFF, DateLike, date_lit, days_between, to_date
from churnkit.operators.aggregates import (
    complaints_by_day,
    credits_by_day,
    credits_per_customer,
    prior_complaints_per_customer,
)
from churnkit.operators.filters import complaints_before, is_active
from churnkit.schemas import FEATURES

SUBSCRIPTION_FEATURES = ("numproducts", "customerlifetime", "numsubscriptions", "totalpaid")
DATED_FEATURES = ("totalcredit", "numcredits", "numcomplaints")


def customer_summary(
    subs: DataFrame,
    cutoff: DateLike = DEFAULT_CUTOFF,
    product: str = "4",
    features_before_cutoff: bool = False,
    later: DateLike | None = None,
) -> DataFrame:
    """One row per customerid (NULL group included) with label inputs and features.

    Columns: customerid, first_start, active, late, labelled, numproducts,
    customerlifetime, numsubscriptions, totalpaid, badproduct.

    With ``features_before_cutoff`` the five subscription features use only
    terms begun strictly before the cutoff (no look-ahead); label inputs always
    use every row.  With a ``later`` date, ``active_later`` tells whether a term is
    active then.

    The two exact distinct counts are two aggregates, each with a single
    distinct column, so Spark plans neither with an Expand that copies every
    row per distinct column; both come out hash-partitioned by customerid and
    are joined without a further exchange.  The NULL customer's feature values
    are never used (it matches no feature table) and its numsubscriptions is
    NULL.
    """
    t = date_lit(cutoff)

    def scoped(c: Column) -> Column:
        return F.when(F.col("startdate") < t, c) if features_before_cutoff else c

    main = subs.groupBy("customerid").agg(
        F.min("startdate").alias("first_start"),
        F.coalesce(F.max(is_active(cutoff)), F.lit(False)).alias("active"),
        F.count_distinct(scoped(F.col("productid"))).alias("numproducts"),
        days_between(F.max(scoped(F.col("enddate"))), F.min(scoped(F.col("startdate")))).alias(
            "customerlifetime"
        ),
        F.sum(scoped(F.col("totalprice"))).alias("totalpaid"),
        F.coalesce(F.max(scoped(F.col("productid") == F.lit(product))), F.lit(False)).alias(
            "badproduct"
        ),
        *([] if later is None else [F.coalesce(F.max(is_active(later)), F.lit(False)).alias("active_later")]),
    )
    ids = subs.where(F.col("customerid").isNotNull()).groupBy("customerid").agg(
        F.count_distinct(scoped(F.col("subscriptionid"))).alias("numsubscriptions")
    )
    agg = main.join(ids, "customerid", "left")
    return agg.select(
        "customerid",
        "first_start",
        "active",
        F.coalesce(F.col("first_start") > t, F.lit(False)).alias("late"),
        F.coalesce(F.col("first_start") < t, F.lit(False)).alias("labelled"),
        *SUBSCRIPTION_FEATURES,
        "badproduct",
        *([] if later is None else ["active_later"]),
    )


def null_customer_facts(subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF) -> tuple[Column, Column]:
    """Scalar columns ``(null_active, null_late)``: does the active set, or the
    late-joiner set, contain the NULL customer?  Both come from one scalar
    subquery over the NULL-customer rows (one narrow scan)."""
    facts = subs.where(F.col("customerid").isNull()).agg(
        F.struct(
            F.coalesce(F.max(is_active(cutoff)), F.lit(False)).alias("null_active"),
            F.coalesce(F.min("startdate") > date_lit(cutoff), F.lit(False)).alias("null_late"),
        ).alias("facts")
    )
    both = facts.scalar()
    return both.getField("null_active"), both.getField("null_late")


def _churned(null_active: Column, null_late: Column) -> Column:
    """Over ``customer_summary`` rows: in the churned cohort (SQL NOT IN rules)."""
    return (
        F.col("customerid").isNotNull()
        & ~F.col("active")
        & ~F.col("late")
        & ~null_active
        & ~null_late
    )


def late_joiners(subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Customers (the NULL group included) whose earliest start is after the cutoff."""
    return customer_summary(subs, cutoff).where(F.col("late")).select("customerid")


def churned_customers(subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Customers with no term active at the cutoff, late joiners excluded."""
    summary = customer_summary(subs, cutoff)
    null_active, null_late = null_customer_facts(subs, cutoff)
    return summary.where(_churned(null_active, null_late)).select("customerid")


def retained_customers(subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Customers with a term active at the cutoff, late joiners excluded."""
    return retained_summary(subs, cutoff).select("customerid")


def retained_summary(subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF, product: str = "4") -> DataFrame:
    """``customer_summary`` restricted to retained customers."""
    summary = customer_summary(subs, cutoff, product)
    _, null_late = null_customer_facts(subs, cutoff)
    return summary.where(
        F.col("customerid").isNotNull() & F.col("active") & ~F.col("late") & ~null_late
    )


def labelled_summary(
    subs: DataFrame,
    cutoff: DateLike = DEFAULT_CUTOFF,
    product: str = "4",
    features_before_cutoff: bool = False,
) -> DataFrame:
    """``customer_summary`` restricted to labelled customers, with ``churn``."""
    summary = customer_summary(subs, cutoff, product, features_before_cutoff)
    null_active, null_late = null_customer_facts(subs, cutoff)
    return summary.where(F.col("labelled")).withColumn(
        "churn", _churned(null_active, null_late)
    )


def churn_labels(subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """``(customerid, churn)`` for every customer with a term begun before the cutoff."""
    return labelled_summary(subs, cutoff).select("customerid", "churn")


def cohort_sizes(subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """One row: sizes of the late, churned, retained and labelled cohorts."""
    summary = customer_summary(subs, cutoff)
    null_active, null_late = null_customer_facts(subs, cutoff)
    churned = _churned(null_active, null_late)
    retained = F.col("customerid").isNotNull() & F.col("active") & ~F.col("late") & ~null_late
    return summary.agg(
        F.count_if(F.col("late")).alias("late"),
        F.count_if(churned).alias("churned"),
        F.count_if(retained).alias("retained"),
        F.count_if(F.col("labelled")).alias("labelled"),
        F.count_if(F.col("labelled") & churned).alias("labelled_churned"),
    )


def churner_complaints(
    complaints: DataFrame, subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Complaint rows from before the cutoff filed by churned customers."""
    before = complaints_before(complaints, cutoff)
    return before.join(churned_customers(subs, cutoff), "customerid", "left_semi").select(
        *before.columns
    )


def churner_complaints_per_product(
    complaints: DataFrame, subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF
) -> DataFrame:
    """``(productid, productcount)`` over churner complaints; NULL group counts 0.

    Complaints are counted per (customer, product) before the join, so a
    customer with a large share of all complaints reaches the join as a few
    rows."""
    per_customer = (
        complaints_before(complaints, cutoff)
        .where(F.col("customerid").isNotNull())
        .groupBy("customerid", "productid")
        .agg(F.count("productid").alias("n"))
    )
    churned = per_customer.join(churned_customers(subs, cutoff), "customerid", "left_semi")
    return churned.groupBy("productid").agg(F.sum("n").cast("bigint").alias("productcount"))


def _null_features_for_null_key(df: DataFrame, columns) -> DataFrame:
    """The NULL customer matches no feature table, so its features are NULL."""
    return df.select(
        *[
            F.when(F.col("customerid").isNotNull(), F.col(c)).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def subscription_features(subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Labels with numproducts, customerlifetime, numsubscriptions and totalpaid
    computed over every term of the customer (later ones included)."""
    labelled = labelled_summary(subs, cutoff).select("customerid", "churn", *SUBSCRIPTION_FEATURES)
    return _null_features_for_null_key(labelled, SUBSCRIPTION_FEATURES)


def model_table(
    subs: DataFrame,
    credit: DataFrame,
    complaints: DataFrame,
    cutoff: DateLike = DEFAULT_CUTOFF,
    code: str = "COM",
    product: str = "4",
    keep_key: bool = True,
    features_before_cutoff: bool = False,
) -> DataFrame:
    """Per-customer churn label with eight features, the modelling table.

    Columns: [customerid,] churn, numproducts, customerlifetime,
    numsubscriptions, totalpaid, totalcredit, numcredits, numcomplaints,
    badproduct.  Missing credit and complaint counts become 0 and a missing
    product flag false; lifetime and total paid may stay NULL.  The feature
    tables are joined by exact customerid equality, so the NULL customer
    matches nothing.
    """
    labelled = labelled_summary(subs, cutoff, product, features_before_cutoff)
    labelled = _null_features_for_null_key(
        labelled.select("customerid", "churn", *SUBSCRIPTION_FEATURES, "badproduct"),
        (*SUBSCRIPTION_FEATURES, "badproduct"),
    )
    joined = with_credits_and_complaints(labelled, subs, credit, complaints, cutoff, code)
    return joined.select(*(["customerid"] if keep_key else []), "churn", *FEATURES)


def with_credits_and_complaints(
    customers: DataFrame,
    subs: DataFrame,
    credit: DataFrame,
    complaints: DataFrame,
    cutoff: DateLike = DEFAULT_CUTOFF,
    code: str = "COM",
) -> DataFrame:
    """``customers`` (one row per customerid, with ``badproduct``) with totalcredit,
    numcredits and numcomplaints before the cutoff; what is missing becomes 0 or false."""
    credits = credits_per_customer(credit, subs, cutoff, code).where(F.col("customerid").isNotNull())
    prior = prior_complaints_per_customer(complaints, cutoff).where(F.col("customerid").isNotNull())
    return (
        customers.join(credits, "customerid", "left")
        .join(prior, "customerid", "left")
        .fillna({"totalcredit": 0.0, "numcredits": 0, "numcomplaints": 0, "badproduct": False})
    )


def labelled_and_retained(
    subs: DataFrame, credit: DataFrame, complaints: DataFrame, cutoff: DateLike, later: DateLike
) -> DataFrame:
    """One row per customer for a model fitted at ``cutoff`` and applied at ``later``.

    ``labelled`` and ``churn`` are those of the modelling table at ``cutoff``; ``retained``
    tells whether the customer is retained at ``later``, also if its first term starts on
    that day.  The features from subscriptions are the same on both dates; those from
    credits and complaints have a column for each date, such as ``numcredits_2010-01-05``.
    Each table is read and shuffled for both dates at once."""
    days = tuple(dict.fromkeys(to_date(d).isoformat() for d in (cutoff, later)))
    summary = customer_summary(subs, cutoff, later=later).where(F.col("customerid").isNotNull())
    null_active, null_late = null_customer_facts(subs, cutoff)
    _, null_late_then = null_customer_facts(subs, later)
    late_then = F.coalesce(F.col("first_start") > date_lit(later), F.lit(False))
    joined = summary.join(credits_by_day(credit, subs, days), "customerid", "left")
    joined = joined.join(complaints_by_day(complaints, days), "customerid", "left")
    return joined.select(
        "customerid",
        "labelled",
        _churned(null_active, null_late).alias("churn"),
        (F.col("active_later") & ~late_then & ~null_late_then).alias("retained"),
        *SUBSCRIPTION_FEATURES,
        "badproduct",
        *[F.coalesce(F.col(f"{f}_{d}"), F.lit(0)).alias(f"{f}_{d}") for f in DATED_FEATURES for d in days],
    )


def features_on(customers: DataFrame, day: DateLike) -> DataFrame:
    """Rows of ``labelled_and_retained`` with the eight features as of ``day``, one of its dates."""
    dated = {f: F.col(f"{f}_{to_date(day).isoformat()}") for f in DATED_FEATURES}
    return customers.select("customerid", "churn", *[dated.get(f, F.col(f)).alias(f) for f in FEATURES])


def customer_states(
    subs: DataFrame, credit: DataFrame, complaints: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF
) -> DataFrame:
    """What the modelling table needs of each customer (the NULL one included), labelled or
    not: ``labelled``, ``active``, ``late`` and the eight features.  A customer's row depends
    on its own rows only, so it can be renewed without the others."""
    summary = customer_summary(subs, cutoff).select("customerid", "labelled", "active", "late", *SUBSCRIPTION_FEATURES, "badproduct")
    own = _null_features_for_null_key(summary, (*SUBSCRIPTION_FEATURES, "badproduct"))
    states = with_credits_and_complaints(own, subs, credit, complaints, cutoff)
    return states.select("customerid", "labelled", "active", "late", *FEATURES)


def model_table_of(states: DataFrame) -> DataFrame:
    """The modelling table, key kept, from ``customer_states``."""
    nobody = states.where(F.col("customerid").isNull())
    facts = nobody.agg(F.struct(*[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("active", "late")]).alias("facts")).scalar()
    churn = _churned(facts.getField("active"), facts.getField("late"))
    return states.where("labelled").select("customerid", churn.alias("churn"), *FEATURES)
