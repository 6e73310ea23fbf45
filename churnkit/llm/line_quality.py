"""Quality rules for documents, with boilerplate found by how often lines recur.

``text_statistics`` measures each text by itself: its words, symbols, repeated
lines and repeated runs of words.  ``boilerplate_chars`` looks across documents: it
counts, for every host, in how many documents a normalised line occurs, and takes
lines above the limits for boilerplate (menus, notices, footers).
``apply_quality_rules`` rejects texts that fail the statistics and texts that
consist mostly of boilerplate, and returns every text without its boilerplate lines.

Copies of a document must not turn its own lines into boilerplate.  Documents that
consist of the same lines are therefore counted once.  Those that differ in a line count
separately, however much they share: pages that are mostly notices differ in little else.

Everything is a DataFrame operation.  Lines are counted before they are joined, so
a line that a third of all documents share is a few partial counts.  A word is a run
of characters other than ASCII white space.  Null and empty texts have no words and
fail.  Null hosts are one host.  Rows that agree in doc_id and text are one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
RUN = 8


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{WHITE}]+"), "")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines equal to an earlier line) and n_repeat_words (words inside
    runs of eight that occur twice or more)."""
    full = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(full, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    names = ["_words", "_hashes", "_lines", "_runs", "_sorted", "_again"]
    stats = docs.withColumns({"_words": words_of(full), "_lines": lines}).withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    count = F.size("_hashes")
    runs = F.transform(F.sequence(F.lit(1), count - RUN + 1), lambda i: F.xxhash64(F.slice("_hashes", i, RUN)))
    stats = stats.withColumn("_runs", F.when(count >= RUN, runs))
    numbered = F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    stats = stats.withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.sort_array(numbered)))
    again = F.filter(
        "_sorted",
        lambda x, k: (x["h"] == F.get("_sorted", k - 1)["h"]) | (x["h"] == F.get("_sorted", k + 1)["h"]),
    )
    stats = stats.withColumn("_again", again)
    inside = F.array_distinct(F.flatten(F.transform("_again", lambda x: F.sequence(x["i"], x["i"] + RUN - 1))))
    return stats.withColumns(
        {
            "n_words": count.cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.char_length(full) - F.char_length(F.regexp_replace(full, f"[{SYMBOLS}]+", ""))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(F.size(inside), F.lit(0)).cast("long"),
        }
    ).drop(*names)


def boilerplate_chars(docs: DataFrame, host: str, text: str, min_documents: int, min_share: float) -> DataFrame:
    """For each (doc_id, version) with boilerplate, its number of characters in lines
    (and the positions of these lines, from 0) that occur in more than ``min_documents`` documents of the host and in more than
    ``min_share`` of them.  Lines are compared in lower case, without the white space
    around them."""
    lines = F.transform(F.split(F.lower(text), "\n"), lambda line: F.btrim(line, F.lit(WHITE)))
    hashed = F.transform(lines, lambda line, i: F.struct(F.xxhash64(line).alias("line"), i.alias("i"), F.char_length(line).alias("chars")))
    hashed = F.filter(hashed, lambda x: x["chars"] > 0)
    own = docs.select("doc_id", F.xxhash64(text).alias("version"), F.xxhash64(host).alias("host"), hashed.alias("lines"))
    own = own.withColumn("content", F.xxhash64(F.array_sort(F.array_distinct(F.transform("lines", lambda x: x["line"])))))
    each = own.select("doc_id", "version", "host", "content", F.explode("lines").alias("l")).select("doc_id", "version", "host", "content", "l.*")
    totals = own.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("total"))
    frequent = (
        each.select("host", "line", "content")
        .distinct()
        .groupBy("host", "line")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") > min_documents)
        .join(totals, "host")
        .where(F.col("documents") > min_share * F.col("total"))
        .select("host", "line")
    )
    found = each.join(frequent, ["host", "line"]).select("doc_id", "version", "i", "chars").distinct()
    return found.groupBy("doc_id", "version").agg(
        F.sum("chars").alias("boilerplate_chars"), F.collect_set("i").alias("boilerplate_lines")
    )


def apply_quality_rules(
    docs: DataFrame, host: str = "source", text: str = "text", min_documents: int = 20, min_share: float = 0.002
) -> DataFrame:
    """One row per document: doc_id, the statistics, ``boilerplate_chars``,
    ``base_failed``, ``kept`` and ``clean_text``, the text without boilerplate lines.  A document that loses more than 70 % of its characters
    as boilerplate is rejected."""
    sized = docs.select("doc_id", text, F.xxhash64(text).alias("version"), F.char_length(text).alias("n_chars"))
    stats = text_statistics(sized, text).withColumn("_lines", F.split(text, "\n"))
    lost = boilerplate_chars(docs, host, text, min_documents, min_share)
    same = [stats["doc_id"].eqNullSafe(lost["doc_id"]), stats["version"] == lost["version"]]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    removed = F.coalesce("boilerplate_chars", F.lit(0))
    rest = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "boilerplate_lines")
    clean = F.array_join(F.transform(rest, lambda i: F.get("_lines", i)), "\n")
    return stats.join(lost, same, "left").select(
        stats["doc_id"],
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        failed.alias("base_failed"),
        (~failed & (10 * removed <= 7 * F.col("n_chars"))).alias("kept"),
        removed.alias("boilerplate_chars"),
        F.when(F.col("boilerplate_lines").isNull(), F.col(text)).otherwise(clean).alias("clean_text"),
    )
