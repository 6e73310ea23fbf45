"""Loading delivered files from paths: line numbering across file splits and
the same typed rows as the line-table loader."""

import os

import duckdb
import pytest

from churnkit.sources import feed, files, tables
from tests.oracle import rows_of


def write_files(sf_dir, folder, source_file):
    """Write each delivered file of one kind from the feed table as a text file."""
    src = os.path.join(sf_dir, "feed_lines.parquet")
    con = duckdb.connect()
    batches = con.sql(
        f"select batch_id, list(line order by line_no) from '{src}' "
        f"where source_file = '{source_file}' group by batch_id"
    ).fetchall()
    paths = {}
    for batch_id, lines in batches:
        path = os.path.join(folder, f"{batch_id}-{source_file}")
        with open(path, "w", newline="", encoding="utf-8") as fh:
            fh.write("\n".join(lines))
        paths[batch_id] = path
    return paths


@pytest.fixture(scope="module")
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


@pytest.mark.parametrize("table", ["subscriptions", "credit", "customers"])
def test_files_load_like_the_feed(spark, sf_dir, tmp_path, small_splits, table):
    paths = write_files(sf_dir, str(tmp_path), f"{table}.txt")
    fl = tables.read_feed_lines(spark, sf_dir)
    expected = feed.load_file(fl, table).drop("batch_id").collect()
    got = files.load_table_files(spark, str(tmp_path), table, with_provenance=True)
    assert rows_of(tuple(r) for r in got.drop("batch_id").collect()) == rows_of(tuple(r) for r in expected)


def test_line_numbers_across_splits(spark, tmp_path, small_splits):
    path = tmp_path / "big.txt"
    lines = ["FormulaID;FormulaCode;FormulaType;Duration"] + [f"{i};1;REG;12" for i in range(3000)]
    path.write_text("\n".join(lines))
    got = files.read_delivered_files(spark, str(path))
    assert got.rdd.getNumPartitions() > 1
    numbered = {r.line_no: r.line for r in got.collect()}
    assert numbered == {i + 1: line for i, line in enumerate(lines)}


def test_rejected_file_is_reported(spark, tmp_path):
    # Made-up plan files for the test; b.txt carries an out-of-range code on line 3.
    good = tmp_path / "a.txt"
    bad = tmp_path / "b.txt"
    good.write_text("FormulaID;FormulaCode;FormulaType;Duration\n1;1;REG;12\n")
    bad.write_text("FormulaID;FormulaCode;FormulaType;Duration\n2;1;REG;12\n3;40000;REG;12\n")
    assert [r.formulaid for r in files.load_formula(spark, str(tmp_path)).collect()] == ["1"]
    rejected = files.rejected_table_files(spark, str(tmp_path), "formula").collect()
    assert [(os.path.basename(r.file_path), r.first_bad_line, r.bad_lines) for r in rejected] == [("b.txt", 3, 1)]


def test_text_zip_files_keep_leading_zeros(spark, tmp_path):
    # A made-up customer file: zip with a leading zero, free-text gender.
    path = tmp_path / "customers.txt"
    path.write_text("CustomerID;Gender;DOB;District;ZIP;StreetID\nc1;MX;1/2/1970;3;0456;7\n")
    row = files.load_customers_text_zip(spark, str(path)).first()
    assert (row.customerid, row.gender, row.zip, row.district) == ("c1", "MX", "0456", 3)
    assert files.load_customers(spark, str(path)).count() == 0
