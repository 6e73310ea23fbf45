"""The refreshed modelling table equals a full rebuild; only affected customers change."""

from pyspark.sql import functions as F

from churnkit.operators import cohorts
from churnkit.plans.merge import merged_table
from churnkit.plans.refresh import STATES, refresh_model_table_job, renewed_states
from churnkit.plans.storage import new_run_dir, write_table
from churnkit.schemas import TABLE_SCHEMAS
from churnkit.sources import feed, tables
from tests.oracle import spark_rows


def sources(spark, folder):
    return {name: tables.read_table(spark, folder, name) for name in ("subscriptions", "complaints", "credit")}


def rebuilt(stored, lines):
    loaded = {n: stored[n].unionByName(feed.load_file(lines, n).select(*stored[n].columns)) for n in ("complaints", "credit")}
    return spark_rows(cohorts.model_table(merged_table(stored["subscriptions"], lines, "subscriptions"), loaded["credit"], loaded["complaints"]))


def test_refresh_equals_a_full_rebuild_in_any_order(spark, sf_dir):
    stored, lines = sources(spark, sf_dir), tables.read_feed_lines(spark, sf_dir)
    whole, out = rebuilt(stored, lines), new_run_dir(spark, "refresh")
    for part in ("batch_id % 2 = 1", "batch_id % 2 = 1", "true"):
        found = refresh_model_table_job(spark, stored, lines.where(part), out)
    assert spark_rows(found) == whole


def test_a_batch_touches_its_own_customers_only(spark, sf_dir):
    stored, lines = sources(spark, sf_dir), tables.read_feed_lines(spark, sf_dir)
    out = new_run_dir(spark, "refresh")
    refresh_model_table_job(spark, stored, lines.limit(0), out)
    marked = spark.read.parquet(f"{out}/{STATES}").withColumn("numproducts", F.lit(-1).cast("long"))
    write_table(marked, f"{out}/{STATES}")
    header, line = "ComplaintID;CustomerID;ProductID;ComplaintDate;Type;Solution;Feedback", "made-up;{};1;2009-01-05;1;1;1"
    customer = stored["subscriptions"].where("startdate < '2010-01-01' and customerid is not null").first().customerid
    rows = [(9_999_999, "complaints.txt", 1, header), (9_999_999, "complaints.txt", 2, line.format(customer))]
    batch = spark.createDataFrame(rows, "batch_id long, source_file string, line_no long, line string").withColumn("received_at", F.lit("2011-01-01").cast("timestamp"))
    found = refresh_model_table_job(spark, stored, batch.select(*lines.columns), out)
    assert {r.customerid for r in found.where("numproducts >= 0").collect()} - {None} == {customer}


def test_states_read_the_subscriptions_once(spark, tmp_path):
    """The newest versions are stored, so the parts of a state don't each work them out."""
    # A made-up subscription that moves from one customer to another.
    moved = [("1", "a", None), ("1", "b", 7)]
    fields = "subscriptionid string, customerid string, batch_id long"
    typed = spark.createDataFrame(moved, fields).selectExpr(
        "*", "'4' as productid", "date'2009-01-01' as startdate", "date'2010-12-31' as enddate", "5D as totalprice",
        "batch_id as line_no", "timestamp'2010-02-01 00:00:00' as received_at",
    )
    typed.write.parquet(str(tmp_path / "subscriptions"))
    none = {name: spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in ("complaints", "credit")}
    customers = spark.createDataFrame([("a",), ("b",)], "customerid string")
    states = renewed_states(spark.read.parquet(str(tmp_path / "subscriptions")), **none, customers=customers, cutoff="2010-01-05")
    assert not [f for f in states.inputFiles() if str(tmp_path) in f]
    assert [(r.customerid, r.active, r.totalpaid) for r in states.collect()] == [("b", True, 5.0)]
