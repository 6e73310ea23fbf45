"""Delivered-file loading: field rules, whole-file rejection, resend detection,
checked against a plain-Python statement of the rules."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from churnkit.functions import parsing
from churnkit.schemas import FEED_LINES_SCHEMA
from churnkit.sources import feed, tables
from tests import feed_oracle
from tests.oracle import rows_of

TS = dt.datetime(2010, 2, 1, 8, 0, 0)


def feed_frame(spark, files):
    """files: {(batch_id, source_file): [line, ...]} including the header line."""
    rows = []
    for (batch, source), lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((batch, TS + dt.timedelta(seconds=i), source, i, line))
    return spark.createDataFrame(rows, FEED_LINES_SCHEMA)


@pytest.mark.parametrize(
    "text,kind,expected,ok",
    [
        ("05/01/2010", "date", dt.date(2010, 1, 5), True),
        ("5/1/2010", "date", dt.date(2010, 1, 5), True),
        ("2010-01-05", "date", dt.date(2010, 1, 5), True),
        ("20100105", "date", dt.date(2010, 1, 5), True),
        ("31/02/2010", "date", None, False),
        ("n/a", "date", None, False),
        ("007", "int", 7, True),
        ("+12", "smallint", 12, True),
        ("40000", "smallint", None, False),
        ("1,5", "double", None, False),
        ("1.5", "double", 1.5, True),
        ("1e400", "double", None, False),
        (None, "int", None, True),
    ],
)
def test_field_rules(spark, text, kind, expected, ok):
    df = spark.createDataFrame([(text,)], "v string")
    value, good = parsing.parse_field(F.col("v"), kind)
    row = df.select(value.alias("x"), good.alias("ok")).first()
    assert row.x == expected and row.ok == ok


def test_quoting_and_widths(spark):
    # Made-up delivery files for the test, with deliberately bad lines.
    header = "CreditID;SubscriptionID;ActionType;ProcessingDate;CreditScore;Amount;NbrNewspapers"
    files = {
        (1, "credit.txt"): [
            "﻿" + header,
            'k1;"a;b";CR;05/01/2010;COM;1.5;2',
            'k2;"";CR ;2010-01-05;"OT""";;\r',
            "",
            "k3;;RB;20100105;COM;2;3",
        ],
        (2, "credit.txt"): [header, "k4;s;CRX;05/01/2010;COM;1;1", "k5;s;CR;05/01/2010;COM;1;1"],
        (3, "credit.txt"): [header, "k6;s;CR", "k7;s;CR;05/01/2010;COM;1;1;9"],
    }
    fl = feed_frame(spark, files)
    got = {r.creditid: r for r in feed.load_file(fl, "credit").collect()}
    assert set(got) == {"k1", "k2", "k3"}
    assert got["k1"].subscriptionid == "a;b" and got["k1"].amount == 1.5
    assert got["k2"].subscriptionid == "" and got["k2"].creditscore == 'OT"' and got["k2"].amount is None
    assert got["k2"].actiontype == "CR "
    assert got["k3"].subscriptionid is None and got["k3"].line_no == 5
    rejected = feed.rejected_files(fl).collect()
    assert sorted((r.batch_id, r.source_file, r.first_bad_line, r.bad_lines) for r in rejected) == [
        (2, "credit.txt", 2, 1),
        (3, "credit.txt", 2, 2),
    ]
    bad = sorted((r.batch_id, r.line_no) for r in feed.rejected_lines(fl, "credit").collect())
    assert bad == [(2, 2), (3, 2), (3, 3)]


def test_text_zip_keeps_leading_zero(spark):
    # A made-up customer line: over-wide gender, zip with a leading zero.
    files = {(1, "customers.txt"): ["CustomerID;Gender;DOB;District;ZIP;StreetID", "c1;MX;1/2/1970;3;0456;7"]}
    fl = feed_frame(spark, files)
    assert feed.load_file(fl, "customers").count() == 0
    row = feed.load_file(fl, "customers", text_zip=True).first()
    assert row.zip == "0456" and row.gender == "MX" and row.district == 3


@pytest.fixture(scope="module")
def feed_rows(data_root):
    path = os.path.join(data_root, "sf0.01", "feed_lines.parquet")
    return duckdb.sql(f"select batch_id, source_file, line_no, line from '{path}'").fetchall()


@pytest.mark.parametrize("table", list(feed_oracle.SPECS))
def test_loader_matches_plain_python(spark, sf_dir, feed_rows, table):
    accepted, _ = feed_oracle.load(feed_rows, table)
    got = feed.load_file(tables.read_feed_lines(spark, sf_dir), table)
    assert rows_of(tuple(r) for r in got.collect()) == rows_of(accepted)


def test_rejected_files_match_plain_python(spark, sf_dir, feed_rows):
    expected = []
    for table in feed_oracle.SPECS:
        expected += feed_oracle.load(feed_rows, table)[1]
    got = feed.rejected_files(tables.read_feed_lines(spark, sf_dir))
    assert rows_of(tuple(r) for r in got.collect()) == rows_of(expected)


def test_resent_files_need_identical_lines(spark):
    # Made-up deliveries: copies, a copy differing by a carriage return, another kind.
    header = "FormulaID;FormulaCode;FormulaType;Duration"
    files = {
        (1, "formula.txt"): [header, "1;1;REG;12"],
        (2, "formula.txt"): [header, "1;1;REG;12"],
        (3, "formula.txt"): [header, "1;1;REG;12\r"],
        (4, "formula.txt"): [header, "1;1;REG;12"],
        (4, "credit.txt"): [header, "1;1;REG;12"],
    }
    got = feed.resent_files(feed_frame(spark, files)).collect()
    assert sorted(tuple(r) for r in got) == [(2, "formula.txt", 1), (4, "formula.txt", 1)]
