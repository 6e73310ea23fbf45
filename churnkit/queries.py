"""Named queries over a folder of stored tables.

Each function takes ``(spark, data_dir)`` where ``data_dir`` holds
``customers.parquet``, ``formula.parquet``, ``subscriptions.parquet``,
``delivery.parquet``, ``complaints.parquet``, ``credit.parquet`` and
``feed_lines.parquet``, reads the tables it needs and returns a lazy
DataFrame.  Keyword arguments carry the parameters (cutoff date, codes,
flagged product) with the pipeline's defaults.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from churnkit.functions.dates import DEFAULT_CUTOFF, DateLike
from churnkit.operators import aggregates as agg
from churnkit.operators import cohorts
from churnkit.operators import filters, matching, quality, reports, sequences, trends
from churnkit.modeling import evaluation, model
from churnkit.plans import credit_effect, forecast, ingest, loading, merge, monthly_subscribers, pipeline, refresh, storage, training
from churnkit.schemas import TABLE_NAMES, TABLE_SCHEMAS
from churnkit.sources import catalog, feed, tables
from churnkit.streaming import feed_stream, uncredited_complaints


# ---------------------------------------------------------------- filters
def active_subscriptions(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Subscription rows running on the cutoff (start <= cutoff <= end)."""
    return filters.active_subscriptions(tables.subscriptions(spark, data_dir), cutoff)


def subscription_history(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Subscription rows begun strictly before the cutoff: the labelled population."""
    return filters.subscription_history(tables.subscriptions(spark, data_dir), cutoff)


def npa_deliveries_before_cutoff(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF, context: str = "NPA"
) -> DataFrame:
    """Delivery periods with the given context code that started before the cutoff."""
    return filters.deliveries_by_context(tables.delivery(spark, data_dir), cutoff, context)


def complaints_before_cutoff(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Complaints filed strictly before the cutoff."""
    return filters.complaints_before(tables.complaints(spark, data_dir), cutoff)


def complaint_credits_before_cutoff(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF, code: str = "COM"
) -> DataFrame:
    """Credits with the given score code processed strictly before the cutoff."""
    return filters.credits_before(tables.credit(spark, data_dir), cutoff, code)


def product_subscribers(spark: SparkSession, data_dir: str, product: str = "4") -> DataFrame:
    """Holder of every subscription to the flagged product, any date, repeats kept."""
    return filters.product_subscribers(tables.subscriptions(spark, data_dir), product)


def invalid_subscription_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription rows whose term is unusable, with the reason."""
    return filters.invalid_subscription_terms(tables.subscriptions(spark, data_dir))


# ------------------------------------------------------------- aggregates
def complaints_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per customer over all dates (the NULL group counts 0)."""
    return agg.complaints_per_customer(tables.complaints(spark, data_dir))


def complaints_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per product over all dates (the NULL group counts 0)."""
    return agg.complaints_per_product(tables.complaints(spark, data_dir))


def subscriptions_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription rows per product text ('4' and '04' differ)."""
    return agg.subscriptions_per_product(tables.subscriptions(spark, data_dir))


def unrenewed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of subscription rows never renewed."""
    return agg.unrenewed_count(tables.subscriptions(spark, data_dir))


def subscription_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of subscription rows."""
    return agg.subscription_count(tables.subscriptions(spark, data_dir))


def first_start(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Each customer's first start and whether it lies after the cutoff."""
    return agg.first_start(tables.subscriptions(spark, data_dir), cutoff)


def products_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct products each customer ever held."""
    return agg.products_per_customer(tables.subscriptions(spark, data_dir))


def customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each customer's first start to last end."""
    return agg.customer_lifetime(tables.subscriptions(spark, data_dir))


def subscriptions_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct subscription ids per customer."""
    return agg.subscriptions_per_customer(tables.subscriptions(spark, data_dir))


def total_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of subscription prices per customer, whatever the payment status."""
    return agg.total_paid(tables.subscriptions(spark, data_dir))


def complaint_credit_detail(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF, code: str = "COM"
) -> DataFrame:
    """Complaint credits before the cutoff beside their subscription rows; orphans kept."""
    return agg.complaint_credit_detail(
        tables.credit(spark, data_dir), tables.subscriptions(spark, data_dir), cutoff, code
    )


def credits_per_customer(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF, code: str = "COM"
) -> DataFrame:
    """Complaint credit total and count per subscription holder before the cutoff."""
    return agg.credits_per_customer(
        tables.credit(spark, data_dir), tables.subscriptions(spark, data_dir), cutoff, code
    )


def prior_complaints_per_customer(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Complaints filed before the cutoff per customer."""
    return agg.prior_complaints_per_customer(tables.complaints(spark, data_dir), cutoff)


def product_flag_per_customer(spark: SparkSession, data_dir: str, product: str = "4") -> DataFrame:
    """Whether each subscriber ever held the flagged product."""
    return agg.product_flag_per_customer(tables.subscriptions(spark, data_dir), product)


# ---------------------------------------------------------------- cohorts
def late_joiners(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Customers whose first start is after the cutoff."""
    return cohorts.late_joiners(tables.subscriptions(spark, data_dir), cutoff)


def churned_customers(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Customers with nothing active on the cutoff, late joiners excluded."""
    return cohorts.churned_customers(tables.subscriptions(spark, data_dir), cutoff)


def retained_customers(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Customers active on the cutoff, late joiners excluded."""
    return cohorts.retained_customers(tables.subscriptions(spark, data_dir), cutoff)


def churn_labels(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Churn label for every customer with a term begun before the cutoff."""
    return cohorts.churn_labels(tables.subscriptions(spark, data_dir), cutoff)


def cohort_sizes(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Sizes of the late, churned, retained and labelled cohorts at the cutoff."""
    return cohorts.cohort_sizes(tables.subscriptions(spark, data_dir), cutoff)


def churner_complaints(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Complaints before the cutoff filed by churned customers."""
    return cohorts.churner_complaints(
        tables.complaints(spark, data_dir), tables.subscriptions(spark, data_dir), cutoff
    )


def churner_complaints_per_product(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Churned customers' complaints before the cutoff, per product."""
    return cohorts.churner_complaints_per_product(
        tables.complaints(spark, data_dir), tables.subscriptions(spark, data_dir), cutoff
    )


def subscription_features(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Churn labels with four subscription features over all terms."""
    return cohorts.subscription_features(tables.subscriptions(spark, data_dir), cutoff)


def model_table(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike = DEFAULT_CUTOFF,
    code: str = "COM",
    product: str = "4",
) -> DataFrame:
    """The modelling table: churn label and eight features per labelled customer, key kept."""
    return cohorts.model_table(
        tables.subscriptions(spark, data_dir),
        tables.credit(spark, data_dir),
        tables.complaints(spark, data_dir),
        cutoff,
        code,
        product,
        keep_key=True,
    )


def model_table_history_only(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike = DEFAULT_CUTOFF,
    code: str = "COM",
    product: str = "4",
) -> DataFrame:
    """Modelling table whose subscription features use only terms begun before the cutoff."""
    return cohorts.model_table(
        tables.subscriptions(spark, data_dir),
        tables.credit(spark, data_dir),
        tables.complaints(spark, data_dir),
        cutoff,
        code,
        product,
        keep_key=True,
        features_before_cutoff=True,
    )


# ------------------------------------------------------- quality reports
def subscription_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription ids stored more than once, exact repeats told from differing versions."""
    return quality.subscription_id_conflicts(tables.subscriptions(spark, data_dir))


def orphan_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits pointing at no stored subscription."""
    return quality.orphans(tables.credit(spark, data_dir), tables.subscriptions(spark, data_dir))


def orphan_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery periods pointing at no stored subscription."""
    return quality.orphans(tables.delivery(spark, data_dir), tables.subscriptions(spark, data_dir))


def subscribers_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers with no customer row, with their subscription rows."""
    return quality.subscribers_without_profile(
        tables.subscriptions(spark, data_dir), tables.customers(spark, data_dir)
    )


def code_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fixed-width code column, values longer than the declared width."""
    return quality.code_width_violations(
        {name: tables.read_table(spark, data_dir, name) for name in TABLE_NAMES}
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and NULL counts for every column of the six stored tables."""
    return quality.null_profile({name: tables.read_table(spark, data_dir, name) for name in TABLE_NAMES})


# --------------------------------------------------------------- reports
def rank_complainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by number of complaints, most first, with a competition rank."""
    return reports.rank_complainers(tables.complaints(spark, data_dir))


def rank_complainers_before_cutoff(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Customers by number of complaints before the cutoff, most first, with a rank."""
    return reports.rank_complainers_before_cutoff(tables.complaints(spark, data_dir), cutoff)


def churn_rate_by_product(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Churn rate among labelled customers who held each product before the cutoff."""
    return reports.churn_rate_by_product(tables.subscriptions(spark, data_dir), cutoff)


def churn_rate_by_district(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Churn rate at the cutoff per customer district."""
    return reports.churn_rate_by_district(
        tables.subscriptions(spark, data_dir), tables.customers(spark, data_dir), cutoff
    )


def renewal_share_by_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of subscription rows renewed per plan, with the plan's type."""
    return reports.renewal_share_by_formula(
        tables.subscriptions(spark, data_dir), tables.formula(spark, data_dir)
    )


def returning_churners(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Churned customers who came back after the cutoff, with the gap in days."""
    return reports.returning_churners(tables.subscriptions(spark, data_dir), cutoff)


def feature_stats_by_label(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Mean of each model feature for churned and for retained customers."""
    return reports.feature_stats_by_label(model_table(spark, data_dir, cutoff))


def approx_subscribers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct subscribers per product (HyperLogLog++), for dashboards."""
    return reports.approx_subscribers_per_product(tables.subscriptions(spark, data_dir))


def approx_lifetime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of customer lifetime in days."""
    return reports.approx_lifetime_quantiles(tables.subscriptions(spark, data_dir))


def active_subscribers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active subscriptions and customers on every day of 2005-2014."""
    return trends.active_subscribers_per_day(tables.subscriptions(spark, data_dir))


def churn_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled and churned customers and the churn rate at every month start 2006-2012."""
    return trends.churn_rate_by_month(tables.subscriptions(spark, data_dir))


def subscriber_movements_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly balance of subscribers: opening, joined, returned, lost, closing."""
    return trends.subscriber_movements_by_month(tables.subscriptions(spark, data_dir))


def retention_by_joining_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers still subscribed after each further month."""
    return trends.retention_by_joining_month(tables.subscriptions(spark, data_dir))


def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uninterrupted subscription spells per customer and the gaps between them."""
    return trends.subscription_spells(tables.subscriptions(spark, data_dir))


def subscription_survival_curve(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Share of customers still in their first spell after each number of days."""
    return trends.subscription_survival_curve(tables.subscriptions(spark, data_dir), cutoff)


def earned_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each product earned per month, subscription prices spread over their days."""
    return trends.earned_revenue_by_month(tables.subscriptions(spark, data_dir))


def churner_product_sequences(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Orders in which customers take products, and how common each is among churned ones."""
    return sequences.churner_product_sequences(tables.subscriptions(spark, data_dir), cutoff)


# --------------------------------------------------------------- matching
def complaints_with_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complaint with the subscription it concerns and how far into its term it came."""
    return matching.complaints_with_subscription(tables.complaints(spark, data_dir), tables.subscriptions(spark, data_dir))


def credits_with_last_complaint(spark: SparkSession, data_dir: str, code: str = "COM") -> DataFrame:
    """Every complaint credit with the customer's latest complaint before it."""
    subs, complaints = tables.subscriptions(spark, data_dir), tables.complaints(spark, data_dir)
    return matching.credits_with_last_complaint(tables.credit(spark, data_dir), subs, complaints, code)


# ------------------------------------------------------ delivered files
def _load(spark: SparkSession, data_dir: str, table: str, text_zip: bool = False) -> DataFrame:
    out_dir = storage.new_run_dir(spark, f"load_{table}")
    return loading.load_delivered_files(spark, tables.read_feed_lines(spark, data_dir), table, out_dir, text_zip)


def load_customers_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered customer files and store the accepted rows as a typed table."""
    return _load(spark, data_dir, "customers")


def load_formula_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered plan catalogue files and store the accepted rows."""
    return _load(spark, data_dir, "formula")


def load_subscriptions_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered subscription files and store the accepted rows."""
    return _load(spark, data_dir, "subscriptions")


def load_delivery_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered delivery files and store the accepted rows."""
    return _load(spark, data_dir, "delivery")


def load_complaints_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered complaint files and store the accepted rows."""
    return _load(spark, data_dir, "complaints")


def load_credit_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered credit files and store the accepted rows."""
    return _load(spark, data_dir, "credit")


def load_customers_text_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customer files keeping zip and gender as text, so leading zeros survive."""
    return _load(spark, data_dir, "customers", text_zip=True)


def rejected_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report of every delivered file that fails validation; rejected lines kept apart."""
    return loading.quarantine_feed(
        spark, tables.read_feed_lines(spark, data_dir), storage.new_run_dir(spark, "quarantine")
    )


def resent_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files that repeat an earlier delivery unchanged, so they can be skipped."""
    return feed.resent_files(tables.read_feed_lines(spark, data_dir))


def merge_subscription_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fed subscription lines into the stored table; newest version wins."""
    return merge.merge_updates_job(
        spark,
        tables.subscriptions(spark, data_dir),
        tables.read_feed_lines(spark, data_dir),
        "subscriptions",
        storage.new_run_dir(spark, "merge_subscriptions"),
    )


def merge_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fed customer lines into the stored table; newest version wins."""
    return merge.merge_updates_job(
        spark,
        tables.customers(spark, data_dir),
        tables.read_feed_lines(spark, data_dir),
        "customers",
        storage.new_run_dir(spark, "merge_customers"),
    )


def ingest_feed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed batch by batch into the typed tables, exactly once and resumable."""
    return ingest.ingest_feed_batches(
        spark,
        tables.read_feed_lines(spark, data_dir),
        storage.new_run_dir(spark, "ingest"),
        stored={name: tables.read_table(spark, data_dir, name) for name in TABLE_SCHEMAS},
    )


def build_customer_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of the customers, stored and fed, with its validity."""
    customers, lines = tables.customers(spark, data_dir), tables.read_feed_lines(spark, data_dir)
    return merge.build_customer_history_job(spark, customers, lines, storage.new_run_dir(spark, "customer_history"))


def recreate_subscriptions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the subscriptions table and recreate it empty with its declared types."""
    # The name first refers to the stored rows, as after an earlier load.
    tables.subscriptions(spark, data_dir).createOrReplaceTempView("subscriptions")
    run_dir = storage.new_run_dir(spark, "catalog")
    return catalog.recreate_table(spark, "subscriptions", TABLE_SCHEMAS["subscriptions"], run_dir)


# -------------------------------------------------------------- modelling
def _model_rows(spark: SparkSession, data_dir: str, cutoff: DateLike) -> DataFrame:
    return model_table(spark, data_dir, cutoff)


def split_train_test(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF, test_fraction: float = 0.25, seed: int = 4
) -> DataFrame:
    """Seeded hash split of the modelling rows into train (75%) and test (25%)."""
    rows = _model_rows(spark, data_dir, cutoff)
    return model.split_train_test(rows, "customerid", test_fraction, seed).select("customerid", "is_test")


def fit_churn_model(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Fit the L2 logistic regression on all complete modelling rows; store it; coefficients."""
    fitted = model.fit_churn_model(_model_rows(spark, data_dir, cutoff))
    fitted.write().overwrite().save(storage.new_run_dir(spark, "churn_model"))
    return model.coefficients(spark, fitted)


def predict_churn(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Churn probability and prediction for every complete modelling row."""
    # Fitting and scoring both read the modelling rows: store them once.
    rows = storage.cut_lineage(_model_rows(spark, data_dir, cutoff))
    return model.predict_churn(model.fit_churn_model(rows), rows)


def model_accuracy(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Share of modelling rows the fitted model predicts correctly."""
    return evaluation.accuracy(predict_churn(spark, data_dir, cutoff))


def confusion_matrix(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Scored rows by actual and predicted churn (four cells)."""
    return evaluation.confusion_matrix(predict_churn(spark, data_dir, cutoff))


def class_balance(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Non-churned rows and all rows of the modelling table."""
    return evaluation.class_balance(_model_rows(spark, data_dir, cutoff))


def constant_baseline(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Always-no-churn prediction for every modelling row."""
    return evaluation.constant_baseline(_model_rows(spark, data_dir, cutoff))


def baseline_confusion_matrix(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Confusion matrix of the always-no-churn baseline."""
    return evaluation.baseline_confusion_matrix(_model_rows(spark, data_dir, cutoff))


def baseline_scores(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """True baseline accuracy beside the share of rows the model predicts as no churn."""
    return evaluation.baseline_scores(predict_churn(spark, data_dir, cutoff))


def evaluation_report(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Hold-out evaluation of the model against the baseline, as heat-map cells."""
    return training.holdout_evaluation(_model_rows(spark, data_dir, cutoff)).report


def train_and_evaluate_churn_model(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Split, fit, predict and score in one run; stores the model and the report."""
    return training.train_and_evaluate_job(
        spark, _model_rows(spark, data_dir, cutoff), storage.new_run_dir(spark, "train_and_evaluate")
    )


def score_customers_at_later_cutoff(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike = DEFAULT_CUTOFF,
    score_date: DateLike = "2011-01-05",
) -> DataFrame:
    """Rank customers retained at a later date by the churn risk the model gives them."""
    subs = tables.subscriptions(spark, data_dir)
    credit = tables.credit(spark, data_dir)
    complaints = tables.complaints(spark, data_dir)
    return training.score_at_later_cutoff(subs, credit, complaints, cutoff, score_date)


def build_next_year_churn_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly snapshots of current subscribers and whether they left within a year, stored
    as one catalog table for each data folder; a repeated run replaces its snapshots."""
    source = hashlib.sha256(data_dir.encode()).hexdigest()[:12]
    names = {name: f"{name}_{source}" for name in ("subscriptions", "credit", "complaints")}
    for name, view in names.items():
        tables.read_table(spark, data_dir, name).createOrReplaceTempView(view)
    try:
        out_dir = f"{storage.shared_dir(spark)}/churnkit/next_year_churn_panel/{source}"
        return forecast.build_next_year_churn_panel(spark, out_dir, f"next_year_churn_panel_{source}", **names)
    finally:
        for view in names.values():
            spark.catalog.dropTempView(view)


def backtest_next_year_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year by year, the churn forecast against what happened next."""
    panel = build_next_year_churn_panel(spark, data_dir)
    return forecast.backtest_next_year_churn(panel, storage.new_run_dir(spark, "backtest"))


# -------------------------------------------------------------- streaming
def stream_subscription_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load arriving subscription lines with Structured Streaming; restartable."""
    stream = feed_stream.FeedFileStream(spark, "subscriptions", storage.new_run_dir(spark, "stream_subscriptions"))
    return stream.run(tables.table_path(data_dir, "feed_lines"))


def stream_complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running complaint counts per customer from streamed complaint lines."""
    loader = feed_stream.FeedFileStream(spark, "complaints", storage.new_run_dir(spark, "stream_complaints"))
    loader.run(tables.table_path(data_dir, "feed_lines"))
    return feed_stream.stream_complaint_counts(spark, loader.output)


def stream_uncredited_complaints(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Stream complaints and credits, and list the complaints without a credit within 30 days."""
    complaints, credit = (tables.table_path(data_dir, t) for t in ("complaints", "credit"))
    work_dir = storage.new_run_dir(spark, "stream_uncredited")
    uncredited_complaints.follow(spark, complaints, credit, tables.subscriptions(spark, data_dir), work_dir)
    return uncredited_complaints.uncredited_complaints(spark, work_dir, days)


# ------------------------------------------------------------------- jobs
def build_churn_labels_job(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Store the pre-cutoff history and the churn labels; returns the labels."""
    return pipeline.build_churn_labels_job(
        spark, tables.subscriptions(spark, data_dir), storage.new_run_dir(spark, "labels"), cutoff
    )


def build_model_table_job(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Store the modelling table without the customer key; returns it."""
    return pipeline.build_model_table_job(
        spark,
        tables.subscriptions(spark, data_dir),
        tables.credit(spark, data_dir),
        tables.complaints(spark, data_dir),
        storage.new_run_dir(spark, "model_table"),
        cutoff,
    )


def refresh_model_table_job(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Apply the feed's batches to the stored modelling table, for the customers they affect."""
    stored = {name: tables.read_table(spark, data_dir, name) for name in refresh.SOURCES}
    lines = tables.read_feed_lines(spark, data_dir)
    return refresh.refresh_model_table_job(spark, stored, lines, storage.new_run_dir(spark, "refresh"), cutoff)


def credit_effect_on_churn_job(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Pair credited customers with similar others, to compare how many left."""
    subs, credit, complaints = (tables.read_table(spark, data_dir, t) for t in ("subscriptions", "credit", "complaints"))
    return credit_effect.credit_effect_on_churn_job(subs, credit, complaints, storage.new_run_dir(spark, "credit_effect"), cutoff)


def churn_end_to_end_run(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """The whole job from delivered files to the evaluation report."""
    return pipeline.churn_end_to_end_run(
        spark, data_dir, tables.read_feed_lines(spark, data_dir), storage.new_run_dir(spark, "churn_run"), cutoff
    )


def subscribers_in_any_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of different subscribers in every range of months, from stored summaries."""
    return monthly_subscribers.build_month_summaries_job(
        spark, tables.subscriptions(spark, data_dir), storage.new_run_dir(spark, "subscribers_by_month")
    )


# ------------------------------------------------------- further reports
def churn_rate_by_payment_type(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Churn rate among labelled customers per payment type held before the cutoff."""
    return reports.churn_rate_by_payment_type(tables.subscriptions(spark, data_dir), cutoff)


def npa_deliveries_by_label(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF, context: str = "NPA"
) -> DataFrame:
    """Per churn label, customers with an NPA delivery period before the cutoff."""
    return reports.deliveries_by_label(
        tables.subscriptions(spark, data_dir), tables.delivery(spark, data_dir), cutoff, context
    )


def complaint_outcomes_by_label(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Complaints before the cutoff per churn label, solution type and feedback type."""
    return reports.complaint_outcomes_by_label(
        tables.complaints(spark, data_dir), tables.subscriptions(spark, data_dir), cutoff
    )


def credit_share_by_label(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF, code: str = "COM"
) -> DataFrame:
    """Per churn label, the share of labelled customers credited before the cutoff."""
    return reports.credit_share_by_label(
        tables.credit(spark, data_dir), tables.subscriptions(spark, data_dir), cutoff, code
    )


def churn_rate_by_tenure(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Churn rate among labelled customers per whole year of tenure at the cutoff."""
    return reports.churn_rate_by_tenure(tables.subscriptions(spark, data_dir), cutoff)


def churn_rate_breakdown(spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_CUTOFF) -> DataFrame:
    """Churn rate by product, payment type and district with all subtotals."""
    return reports.churn_rate_breakdown(tables.subscriptions(spark, data_dir), tables.customers(spark, data_dir), cutoff)
