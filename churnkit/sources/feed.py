"""Typed loading of delivered ``;``-delimited files held as lines.

The feed is a table of lines: ``(batch_id, received_at, source_file,
line_no, line)``.  A *file* is one ``(batch_id, source_file)``; line 1 is
its header.  Each data line is split, unquoted and typed by JVM-side
expressions (``churnkit.functions.parsing``); a line is bad on a wrong
field count, a value failing its type or an over-wide code.  A file with
any bad line is rejected whole.

File verdicts are an aggregate per file (map-side combined, so one huge
file never lands in one task) and are applied back with a join on the
file key.  Lists of files hold one row per rejected or repeated file.  They are
stored before they are joined, so that Spark knows their size: while a list is
small it is broadcast and the lines themselves aren't shuffled; a list too large
for that is joined by shuffling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.parsing import parse_field, split_fields, strip_line, unquote, well_formed
from churnkit.plans.storage import stored_list
from churnkit.schemas import CODE_WIDTHS, SOURCE_FILES, TABLE_SCHEMAS

# Spark type name -> field parser kind.
_KIND = {
    "string": "string",
    "date": "date",
    "short": "smallint",
    "integer": "int",
    "long": "bigint",
    "double": "double",
}

FILE_KEY = ["batch_id", "source_file"]


def column_specs(table: str, text_zip: bool = False) -> list[tuple[str, str, int | None]]:
    """``(name, kind, width)`` per column of the table's file, in file order.

    With ``text_zip`` (customers only) zip and gender are free text, so a zip
    such as '0456' keeps its leading zero and gender has no width limit."""
    widths = CODE_WIDTHS[table]
    specs = []
    for field in TABLE_SCHEMAS[table].fields:
        kind = _KIND[field.dataType.typeName()]
        width = widths.get(field.name)
        if text_zip and field.name in ("zip", "gender"):
            kind, width = "string", None
        specs.append((field.name, kind, width))
    return specs


def data_lines(feed: DataFrame, source_file: str) -> DataFrame:
    """Data lines of one kind of file: header and empty lines dropped, one
    trailing carriage return removed."""
    return (
        feed.where((F.col("source_file") == F.lit(source_file)) & (F.col("line_no") > 1))
        .withColumn("text", strip_line(F.col("line")))
        .where(F.col("text") != "")
    )


def parse_lines(feed: DataFrame, table: str, text_zip: bool = False) -> DataFrame:
    """Every data line of the table's files with its typed columns and ``line_ok``.

    Columns: batch_id, source_file, line_no, received_at, <typed columns>, line_ok.
    """
    specs = column_specs(table, text_zip)
    lines = data_lines(feed, SOURCE_FILES[table]).withColumn("_raw", split_fields(F.col("text")))
    shape_ok = well_formed(F.col("text"), F.col("_raw")) & (F.size("_raw") == F.lit(len(specs)))
    # Stage 1: one unquoted text column per field.  Stage 2 types them.  Keeping
    # the stages apart keeps each generated method small and evaluates every
    # field's unquoting once.
    texts = lines.select(
        "batch_id", "source_file", "line_no", "received_at",
        shape_ok.alias("_shape"),
        *[unquote(F.try_element_at(F.col("_raw"), F.lit(i + 1))).alias(f"_t{i}") for i in range(len(specs))],
    )
    values, oks = [], []
    for i, (name, kind, width) in enumerate(specs):
        value, ok = parse_field(F.col(f"_t{i}"), kind, width)
        values.append(F.when(F.col("_shape"), value).alias(name))
        oks.append(ok)
    line_ok = F.col("_shape") & reduce(lambda a, b: a & b, oks)
    return texts.select(
        "batch_id", "source_file", "line_no", "received_at", *values, line_ok.alias("line_ok")
    )


def file_verdicts(parsed: DataFrame) -> DataFrame:
    """One row per file: data_lines, bad_lines, first_bad_line (NULL if none)."""
    return parsed.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(~F.col("line_ok")).alias("bad_lines"),
        F.min(F.when(~F.col("line_ok"), F.col("line_no"))).alias("first_bad_line"),
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines of files with no bad line."""
    rejected = file_verdicts(parsed).where(F.col("bad_lines") > 0).select(*FILE_KEY)
    return parsed.join(stored_list(rejected, "rejected_files"), FILE_KEY, "left_anti")


def load_file(feed: DataFrame, table: str, text_zip: bool = False, keep_arrival: bool = False) -> DataFrame:
    """Rows of every accepted file of the table: typed columns in file order, then
    batch_id and line_no (and received_at when ``keep_arrival``)."""
    cols = [name for name, _, _ in column_specs(table, text_zip)]
    extra = ["received_at"] if keep_arrival else []
    return accepted_lines(parse_lines(feed, table, text_zip)).select(*cols, "batch_id", "line_no", *extra)


def rejected_files(feed: DataFrame) -> DataFrame:
    """Quarantine report: every rejected file with its first bad line and number of
    bad lines, over all six kinds of file."""
    parts = [
        file_verdicts(parse_lines(feed, table)).where(F.col("bad_lines") > 0)
        for table in TABLE_SCHEMAS
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "batch_id", "source_file", "first_bad_line", "bad_lines"
    )


def rejected_lines(feed: DataFrame, table: str) -> DataFrame:
    """The bad lines themselves (raw text kept) for inspection."""
    parsed = parse_lines(feed, table).where(~F.col("line_ok")).select(*FILE_KEY, "line_no")
    return feed.join(parsed, [*FILE_KEY, "line_no"], "left_semi")


def resent_files(feed: DataFrame) -> DataFrame:
    """Files equal to a file of the same name from a smaller batch (same number of
    lines, identical text at every line number), with the smallest such batch.

    Files are first grouped by an order-independent fingerprint (line count and
    two sums of per-line hashes); each candidate is then checked line by line
    against the smallest batch of its group, so a hash collision cannot produce
    a false match.
    """
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.hash("line_no", "line").cast("decimal(38,0)")
    prints = feed.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")
    )
    group = ["source_file", "n_lines", "h1", "h2"]
    originals = prints.groupBy(*group).agg(F.min("batch_id").alias("original_batch_id"))
    candidates = prints.join(originals, group).where(
        F.col("batch_id") > F.col("original_batch_id")
    ).select("batch_id", "source_file", "original_batch_id", "n_lines")
    candidates = stored_list(candidates, "resent_files")
    cand_lines = feed.join(candidates, FILE_KEY).select(
        "batch_id", "source_file", "original_batch_id", "n_lines", "line_no", "line"
    )
    originals_used = candidates.select(F.col("original_batch_id").alias("batch_id"), "source_file")
    orig_lines = feed.join(originals_used, FILE_KEY, "left_semi").select(
        F.col("batch_id").alias("original_batch_id"), "source_file", "line_no",
        F.col("line").alias("orig_line"),
    )
    matched = cand_lines.join(orig_lines, ["original_batch_id", "source_file", "line_no"]).where(
        F.col("line").eqNullSafe(F.col("orig_line"))
    )
    return (
        matched.groupBy("batch_id", "source_file", "original_batch_id", "n_lines")
        .agg(F.count(F.lit(1)).alias("same"))
        .where(F.col("same") == F.col("n_lines"))
        .select("batch_id", "source_file", "original_batch_id")
    )
