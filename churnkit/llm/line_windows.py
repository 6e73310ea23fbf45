"""Remove passages of three or more lines that an earlier document already has.

Every three consecutive lines with text form a window; windows overlap.  A window
that occurs more than once in the whole table stays at its first occurrence (the
smallest doc_id, then the earliest line) and is removed everywhere else; the
positions covered by removed windows are merged, so a long repeated passage goes as
a whole.  Lines are compared without the white space around them, and lines
without text are skipped.

Windows are counted before they are joined, and the join's large side can be split
by Spark where one passage is very common.  Texts with fewer than three such lines
are left alone, null texts stay null.  Rows that agree in doc_id and text are one
document and are treated alike.  Extra columns are kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def line_windows(text: Column) -> Column:
    """Array of (h1, h2, lines): a 128-bit hash of each window and the indices of
    its lines in the text."""
    lines = F.filter(
        F.transform(F.split(text, "\n"), lambda line, i: F.struct(F.trim(F.regexp_replace(line, r"\s", " ")).alias("line"), i.alias("i"))),
        lambda x: x["line"] != "",
    )
    last = F.size(lines) - WINDOW

    def window(lines: Column, i: Column) -> Column:
        parts = [lines[i + k]["line"] for k in range(WINDOW)]
        return F.struct(
            F.xxhash64(*parts).alias("h1"),
            F.xxhash64(F.lit(WINDOW), *parts).alias("h2"),
            F.array(*[lines[i + k]["i"] for k in range(WINDOW)]).alias("lines"),
        )

    one = F.array(lines)
    return F.when(last >= 0, F.flatten(F.transform(one, lambda own: F.transform(F.sequence(F.lit(0), F.size(own) - WINDOW), lambda i: window(own, i)))))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with repeated passages cut from ``text``, and
    the columns ``n_lines`` (of the input) and ``n_removed`` (lines cut)."""
    docs = docs.drop("n_lines", "n_removed")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", F.xxhash64("text").alias("version"))
    windows = (
        docs.select("doc_id", F.xxhash64("text").alias("version"), F.explode(line_windows(F.col("text"))).alias("w"))
        .select("doc_id", "version", "w.*")
        .withColumn("at", F.struct("doc_id", "version", F.col("lines")[0]))
    )
    repeated = windows.groupBy("h1", "h2").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    covered = (
        windows.join(repeated, ["h1", "h2"])
        .where("at > first")
        .groupBy("doc_id", "version")
        .agg(F.array_distinct(F.flatten(F.collect_set("lines"))).alias("covered"))
    )
    same = [rows["doc_id"].eqNullSafe(covered["doc_id"]), rows["version"] == covered["version"]]
    lines = F.split("row.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("covered"))
    text = F.when(F.col("covered").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.flatten(F.transform(F.array(lines), lambda own: F.transform(kept, lambda i: own[i]))), "\n")
    )
    return rows.join(covered, same, "left").select(
        *[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns],
        F.when(F.col("row.text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(F.size("covered"), F.lit(0)).cast("long").alias("n_removed"),
    )
