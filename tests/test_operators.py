"""Generic operators: SQL NOT IN / IN membership, flags, NULL-safe left join,
column updates and catalog round trips."""

import uuid

import pytest

from churnkit.modeling.model import assemble_features
from churnkit.operators import filters, joins
from churnkit.plans.storage import shared_dir
from churnkit.schemas import TABLE_SCHEMAS
from churnkit.sources import catalog


@pytest.fixture(scope="module")
def left(spark):
    return spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("a", 4)], "k string, v int")


def keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "k string")


def vs(df):
    return sorted(r.v for r in df.collect())


def test_not_in_follows_sql(spark, left):
    assert vs(joins.exclude_keys(left, keys(spark, ["a"]), "k")) == [2]
    assert vs(joins.exclude_keys(left, keys(spark, ["a", None]), "k")) == []
    assert vs(joins.exclude_keys(left, keys(spark, []), "k")) == [1, 2, 3, 4]


def test_in_and_flags(spark, left):
    assert vs(joins.keep_keys(left, keys(spark, ["a", "a", None]), "k")) == [1, 4]
    flagged = {r.v: r.hit for r in joins.flag_keys(left, keys(spark, ["b", "b"]), "k", "hit").collect()}
    assert flagged == {1: False, 2: True, 3: False, 4: False}


def test_left_join_null_safe(spark, left):
    right = spark.createDataFrame([("a", "x"), ("a", "y"), (None, "z")], "rk string, w string")
    got = sorted((r.v, r.w) for r in joins.left_join_null_safe(left, right, "k", "rk").collect())
    assert got == [(1, "x"), (1, "y"), (2, None), (3, None), (4, "x"), (4, "y")]


def test_column_updates(spark, left):
    filled = filters.fill_missing(left, {"k": "?"})
    assert sorted(r.k for r in filled.collect()) == ["?", "a", "a", "b"]
    added = filters.add_column(left, "flag", "boolean")
    assert added.schema["flag"].dataType.typeName() == "boolean" and added.where("flag is not null").count() == 0
    assert filters.drop_identifier(left, "k").columns == ["v"]


def test_flag_product(spark):
    subs = spark.createDataFrame(
        [("c1", "4"), ("c1", "1"), ("c2", "04"), (None, "4")], "customerid string, productid string"
    )
    people = spark.createDataFrame([("c1",), ("c2",), ("c3",)], "customerid string")
    got = {r.customerid: r.badproduct for r in filters.flag_product(people, subs).collect()}
    assert got == {"c1": True, "c2": False, "c3": False}


def test_catalog_round_trip(spark):
    location = f"{shared_dir(spark)}/tests/catalog-{uuid.uuid4().hex[:8]}"
    name = f"t_{uuid.uuid4().hex[:8]}"
    data = spark.createDataFrame([("s1", "c1")], "subscriptionid string, customerid string")
    stored = catalog.materialize(data, name, location)
    assert [tuple(r) for r in catalog.scan_table(spark, name).collect()] == [("s1", "c1")]
    assert stored.count() == 1
    empty = catalog.recreate_table(spark, name, TABLE_SCHEMAS["subscriptions"], location)
    assert empty.count() == 0 and empty.schema == TABLE_SCHEMAS["subscriptions"]
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_assemble_features(spark):
    row = ("c1", True, 1, 10, 2, 5.0, 0.0, 0, 1, True)
    df = spark.createDataFrame(
        [row, ("c2", False, 1, None, 1, 1.0, 0.0, 0, 0, False)],
        "customerid string, churn boolean, numproducts bigint, customerlifetime int, numsubscriptions bigint, "
        "totalpaid double, totalcredit double, numcredits bigint, numcomplaints bigint, badproduct boolean",
    )
    out = assemble_features(df).collect()
    assert len(out) == 1 and out[0].label == 1.0
    assert list(out[0].features) == [1.0, 10.0, 2.0, 5.0, 0.0, 0.0, 1.0, 1.0]


def test_attach_features_keeps_base_rows(spark):
    base = spark.createDataFrame([("c1", True), ("c2", False), (None, False)], "customerid string, churn boolean")
    f1 = spark.createDataFrame([("c1", 3), (None, 9)], "customerid string, n bigint")
    f2 = spark.createDataFrame([("c2", 1.5)], "customerid string, x double")
    got = {r.customerid: (r.n, r.x) for r in joins.attach_features(base, [f1, f2]).collect()}
    assert got == {"c1": (3, None), "c2": (None, 1.5), None: (None, None)}


def test_session_settings():
    from churnkit.session import scale_settings

    conf = scale_settings(4000)
    assert conf["spark.sql.adaptive.enabled"] == "true" and int(conf["spark.sql.shuffle.partitions"]) == 16000


def test_command_line_writes_a_query(spark, sf_dir):
    from churnkit.__main__ import main

    out = f"{shared_dir(spark)}/tests/cli-{uuid.uuid4().hex[:8]}"
    assert main(["query", "churn_labels", "--data-dir", sf_dir, "--out", out]) == 0
    assert spark.read.parquet(f"{out}/churn_labels").columns == ["customerid", "churn"]
    assert main(["query", "no_such_query", "--data-dir", sf_dir, "--out", out]) == 2


@pytest.mark.parametrize("command", ["run", "labels", "features", "ingest", "stream"])
def test_command_line_jobs(spark, data_root, command):
    from churnkit.__main__ import main

    small = f"{data_root}/sf0.001"
    out = f"{shared_dir(spark)}/tests/cli-{command}-{uuid.uuid4().hex[:8]}"
    if command == "stream":
        args = ["stream", "--feed", f"{small}/feed_lines.parquet", "--out", out]
    else:
        args = [command, "--data-dir", small, "--out", out]
    assert main(args) == 0
    written = {
        "run": "evaluation_report",
        "labels": "labels",
        "features": "model_table",
        "ingest": "_ledger",
        "stream": "subscriptions",
    }[command]
    assert spark.read.parquet(f"{out}/{written}").count() > 0


def test_anti_join_keeps_null_keys(spark, left):
    right = spark.createDataFrame([("a",), (None,)], "rk string")
    assert vs(joins.anti_join_keep_nulls(left, right, "k", "rk")) == [2, 3]
