"""Command line: run a churn job or write a named query's result.

    spark-submit -m churnkit run      --data-dir D --out O [--cutoff 2010-01-05]
    spark-submit -m churnkit labels   --data-dir D --out O
    spark-submit -m churnkit features --data-dir D --out O
    spark-submit -m churnkit ingest   --data-dir D --out O [--stop-after N] [--batches-per-commit K]
    spark-submit -m churnkit stream   --feed F     --out O [--table subscriptions ...]
    spark-submit -m churnkit query NAME --data-dir D --out O

(or ``python -m churnkit ...``).  ``--out`` is a folder every executor can
reach; jobs write their tables there.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from churnkit import queries
from churnkit.functions.dates import DEFAULT_CUTOFF
from churnkit.plans import ingest, pipeline
from churnkit.sources import tables
from churnkit.streaming.feed_stream import FeedFileStream


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="churnkit", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("run", "labels", "features", "ingest"):
        p = sub.add_parser(name)
        p.add_argument("--data-dir", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--cutoff", default=DEFAULT_CUTOFF)
        if name == "ingest":
            p.add_argument("--stop-after", type=int, default=None)
            p.add_argument("--batches-per-commit", type=int, default=20)
    p = sub.add_parser("stream")
    p.add_argument("--feed", required=True, help="folder (or file) of arriving feed-line Parquet files")
    p.add_argument("--out", required=True)
    p.add_argument("--table", action="append", help="kind of file to load (repeatable); default subscriptions")
    p = sub.add_parser("query")
    p.add_argument("name")
    p.add_argument("--data-dir", required=True)
    p.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"churnkit-{args.command}").getOrCreate()
    if args.command == "run":
        feed = tables.read_feed_lines(spark, args.data_dir)
        pipeline.churn_end_to_end_run(spark, args.data_dir, feed, args.out, args.cutoff).show(truncate=False)
    elif args.command == "labels":
        pipeline.build_churn_labels_job(spark, tables.subscriptions(spark, args.data_dir), args.out, args.cutoff)
    elif args.command == "features":
        pipeline.build_model_table_job(
            spark,
            tables.subscriptions(spark, args.data_dir),
            tables.credit(spark, args.data_dir),
            tables.complaints(spark, args.data_dir),
            args.out,
            args.cutoff,
        )
    elif args.command == "ingest":
        feed = tables.read_feed_lines(spark, args.data_dir)
        ingest.ingest_feed_batches(spark, feed, args.out, args.stop_after, args.batches_per_commit).show(
            truncate=False
        )
    elif args.command == "stream":
        FeedFileStream(spark, args.table or ["subscriptions"], args.out).run(args.feed)
    elif args.command == "query":
        if not hasattr(queries, args.name) or args.name.startswith("_"):
            print(f"unknown query {args.name}", file=sys.stderr)
            return 2
        getattr(queries, args.name)(spark, args.data_dir).write.mode("overwrite").parquet(
            f"{args.out}/{args.name}"
        )
    return 0


if __name__ == "__main__":
    sys.exit(main())
