"""Uncredited complaints are the same however they arrive."""

import os

import duckdb

from churnkit.plans.storage import new_run_dir
from churnkit.reference import reference_sql
from churnkit.sources import tables
from churnkit.streaming.uncredited_complaints import follow, uncredited_complaints
from tests.oracle import duck, duck_rows, spark_rows


def test_late_arrivals_and_restarts_change_nothing(spark, sf_dir, tmp_path):
    expected = duck_rows(duck(sf_dir), reference_sql("stream_uncredited_complaints"))
    subs, work = tables.subscriptions(spark, sf_dir), new_run_dir(spark, "uncredited")
    folders = {name: tmp_path / name for name in ("complaints", "credit")}
    for folder in folders.values():
        folder.mkdir()
    for part in (2, 0, 1):
        for name, folder in folders.items():
            source = os.path.join(sf_dir, f"{name}.parquet")
            key = "complaintid" if name == "complaints" else "creditid"
            duckdb.sql(f"copy (select * from '{source}' where coalesce(hash({key}) % 3, 0) = {part}) to '{folder}/{part}.parquet'")
        follow(spark, str(folders["complaints"]), str(folders["credit"]), subs, work, files_per_trigger=1)
    assert spark_rows(uncredited_complaints(spark, work)) == expected
