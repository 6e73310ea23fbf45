"""Business reports built on the cohorts: complaint rankings, churn rates by
product and district, renewal shares, returning churners, feature means and
approximate dashboard figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.dates import DEFAULT_CUTOFF, DateLike, date_lit, days_between
from churnkit.operators import cohorts
from churnkit.operators.aggregates import complaints_per_customer, customer_lifetime
from churnkit.operators.filters import complaints_before
from churnkit.operators.ranking import rank_small_domain
from churnkit.schemas import FEATURES


def rank_complainers(complaints: DataFrame) -> DataFrame:
    """Complaints per customer (NULL group with 0 included), most first, with
    ``complaint_rank`` = 1 + groups with strictly more complaints."""
    ranked = rank_small_domain(complaints_per_customer(complaints), "numcomplaints", "complaint_rank")
    return ranked.select("numcomplaints", "customerid", "complaint_rank").orderBy(
        F.col("numcomplaints").desc(), F.col("customerid").asc_nulls_last()
    )


def rank_complainers_before_cutoff(
    complaints: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF
) -> DataFrame:
    """``rank_complainers`` over complaints filed before the cutoff."""
    return rank_complainers(complaints_before(complaints, cutoff))


def _labelled_customers(subs: DataFrame, cutoff: DateLike) -> DataFrame:
    return cohorts.churn_labels(subs, cutoff).where(F.col("customerid").isNotNull())


def _rates(grouped: DataFrame, key: str) -> DataFrame:
    return grouped.groupBy(key).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn")).alias("churned")
    ).withColumn("churn_rate", F.col("churned") / F.col("customers"))


def churn_rate_by_product(subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Churn rate among labelled customers who held each product before the cutoff."""
    held = (
        subs.where(
            (F.col("startdate") < date_lit(cutoff))
            & F.col("productid").isNotNull()
            & F.col("customerid").isNotNull()
        )
        .select("customerid", "productid")
        .distinct()
    )
    return _rates(held.join(_labelled_customers(subs, cutoff), "customerid"), "productid")


def churn_rate_by_district(
    subs: DataFrame, customers: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Churn rate per customer district.  A customer counts once in each distinct
    non-NULL district of its customer rows, or under NULL when it has none."""
    districts = (
        customers.where(F.col("customerid").isNotNull() & F.col("district").isNotNull())
        .select("customerid", "district")
        .distinct()
    )
    placed = _labelled_customers(subs, cutoff).join(districts, "customerid", "left")
    return _rates(placed, "district").select("district", "customers", "churned", "churn_rate")


def renewal_share_by_formula(subs: DataFrame, formula: DataFrame) -> DataFrame:
    """Share of subscription rows renewed per plan, with the plan's type when the
    catalogue gives exactly one non-NULL type for the id."""
    types = formula.where(F.col("formulaid").isNotNull()).groupBy("formulaid").agg(
        F.when(F.count_distinct("formulatype") == 1, F.max("formulatype")).alias("formulatype")
    )
    shares = subs.groupBy("formulaid").agg(
        F.count(F.lit(1)).alias("subscriptions"), F.count("renewaldate").alias("renewed")
    )
    return shares.join(types, "formulaid", "left").select(
        "formulaid",
        "formulatype",
        "subscriptions",
        "renewed",
        (F.col("renewed") / F.col("subscriptions")).alias("renewal_share"),
    )


def returning_churners(subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Churned customers with a term starting after the cutoff: the first such
    start and the days from the cutoff to it."""
    t = date_lit(cutoff)
    returns = (
        subs.where((F.col("startdate") > t) & F.col("customerid").isNotNull())
        .groupBy("customerid")
        .agg(F.min("startdate").alias("first_return"))
    )
    return cohorts.churned_customers(subs, cutoff).join(returns, "customerid").select(
        "customerid", "first_return", days_between(F.col("first_return"), t).alias("gap_days")
    )


def feature_stats_by_label(model: DataFrame) -> DataFrame:
    """Row count and mean of each feature (badproduct as 1/0) per churn value."""
    means = [
        F.avg(F.col(f).cast("double") if f == "badproduct" else F.col(f)).alias(f"mean_{f}")
        for f in FEATURES
    ]
    return model.groupBy("churn").agg(F.count(F.lit(1)).alias("n_rows"), *means)


def approx_subscribers_per_product(subs: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct subscribers per product."""
    return subs.groupBy("productid").agg(
        F.approx_count_distinct("customerid", rsd=relative_sd).alias("subscribers")
    )


def approx_lifetime_quantiles(
    subs: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of customer lifetime (rank error about n/accuracy)."""
    lifetimes = customer_lifetime(subs).where(
        F.col("customerid").isNotNull() & F.col("customerlifetime").isNotNull()
    )
    qs = [float(q) for q in quantiles]
    row = lifetimes.agg(
        F.percentile_approx("customerlifetime", qs, accuracy).alias("values")
    )
    return row.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("v"))
        ).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.v").cast("int").alias("lifetime_days"))


def churn_rate_by_payment_type(subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Churn rate among labelled customers by the payment type (exact text) of the
    terms they began before the cutoff; a customer counts once per type."""
    held = (
        subs.where(
            (F.col("startdate") < date_lit(cutoff))
            & F.col("paymenttype").isNotNull()
            & F.col("customerid").isNotNull()
        )
        .select("customerid", "paymenttype")
        .distinct()
    )
    return _rates(held.join(_labelled_customers(subs, cutoff), "customerid"), "paymenttype")


def deliveries_by_label(
    subs: DataFrame, delivery: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF, context: str = "NPA"
) -> DataFrame:
    """Per churn label: labelled customers, those with a delivery period of the
    given context code starting before the cutoff on one of their subscriptions,
    and the share."""
    periods = delivery.where(
        (F.col("deliverycontext") == F.lit(context)) & (F.col("startdate") < date_lit(cutoff))
    ).select("subscriptionid")
    holders = subs.where(F.col("customerid").isNotNull()).select("subscriptionid", "customerid")
    touched = (
        periods.join(holders, "subscriptionid").select("customerid").distinct().withColumn("hit", F.lit(True))
    )
    labelled = _labelled_customers(subs, cutoff).join(touched, "customerid", "left")
    return labelled.groupBy("churn").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("hit")).alias("with_context"),
    ).withColumn("share", F.col("with_context") / F.col("customers"))


def complaint_outcomes_by_label(
    complaints: DataFrame, subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Complaints filed before the cutoff by labelled customers, counted by churn
    label, solution type and feedback type (NULL codes form their own groups)."""
    labels = _labelled_customers(subs, cutoff)
    # Counted per customer first: a customer with many complaints reaches the
    # join as one row per (solution, feedback) pair.
    per_customer = (
        complaints_before(complaints, cutoff)
        .where(F.col("customerid").isNotNull())
        .groupBy("customerid", "solutiontype", "feedbacktype")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_customer.join(labels, "customerid").groupBy("churn", "solutiontype", "feedbacktype").agg(
        F.sum("n").cast("bigint").alias("complaints")
    )


def credit_share_by_label(
    credit: DataFrame, subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF, code: str = "COM"
) -> DataFrame:
    """Per churn label: labelled customers, those credited with the given code
    before the cutoff, the share, and the mean credited amount among them."""
    from churnkit.operators.aggregates import credits_per_customer

    credited = credits_per_customer(credit, subs, cutoff, code).where(
        F.col("customerid").isNotNull() & (F.col("numcredits") > 0)
    )
    labelled = _labelled_customers(subs, cutoff).join(credited, "customerid", "left")
    return labelled.groupBy("churn").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("numcredits").alias("credited"),
        F.avg(F.col("totalcredit")).alias("mean_credit"),
    ).withColumn("share", F.col("credited") / F.col("customers")).select(
        "churn", "customers", "credited", "share", "mean_credit"
    )


def churn_rate_by_tenure(subs: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Churn rate among labelled customers per tenure band at the cutoff: whole
    365-day years from the first start to the cutoff (no look-ahead)."""
    t = date_lit(cutoff)
    summary = cohorts.labelled_summary(subs, cutoff).where(F.col("customerid").isNotNull())
    banded = summary.select(
        F.floor(days_between(t, F.col("first_start")) / F.lit(365)).cast("int").alias("tenure_years"),
        "churn",
    )
    return _rates(banded, "tenure_years").select("tenure_years", "customers", "churned", "churn_rate")


def churn_rate_breakdown(subs: DataFrame, customers: DataFrame, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Churn rate among labelled customers by product, payment type and district, in every
    combination of the three, with all subtotals and the total.

    Each customer is reduced to one row per combination before customers are counted, so
    every figure counts a customer once and nothing depends on how many terms it has."""
    columns = ["productid", "paymenttype", "district"]
    labels = _labelled_customers(subs, cutoff)
    held = subs.where(F.col("startdate") < date_lit(cutoff)).select("customerid", "productid", "paymenttype").distinct()
    districts = customers.where("district is not null").select("customerid", "district").distinct()
    rows = labels.join(held, "customerid").join(districts, "customerid", "left")
    subsets = [[c for k, c in enumerate(columns) if n >> k & 1] for n in range(8)]
    sets = [[*(F.col(c) for c in own), F.col("customerid")] for own in subsets]
    flags = {"by_product": "productid", "by_payment": "paymenttype", "by_district": "district"}
    broken_down = [(F.grouping(c) == 0).alias(name) for name, c in flags.items()]
    each = rows.groupingSets(sets, *columns, "customerid").agg(*broken_down, F.max("churn").alias("churn"))
    counts = each.groupBy(*flags, *columns).agg(F.count("*").alias("customers"), F.count_if("churn").alias("churned"))
    return counts.withColumn("churn_rate", F.col("churned") / F.col("customers"))
