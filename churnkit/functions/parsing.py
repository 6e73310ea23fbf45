"""Column expressions that parse ``;``-delimited text fields.

Rules of the delivered files:

* fields are separated by ``;`` outside double quotes; inside quotes ``""``
  is a quote character; an empty unquoted field is NULL and ``""`` is the
  empty string;
* dates come as ``dd/mm/yyyy``, ``d/m/yyyy``, ``yyyy-mm-dd`` or ``yyyymmdd``
  and must name a real day;
* integers are an optional sign and digits, within the column type's range
  (``007`` is 7);
* doubles use a decimal point (a decimal comma is invalid);
* a code column has a maximum width, trailing blanks ignored.

Every parser returns ``(value, ok)``: the typed value and whether the raw
text was acceptable (NULL is always acceptable).  All of it is built from
JVM-side built-ins, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, preceded by its ';' (the line is parsed with a ';' prepended):
# a quoted field with "" escapes, or an unquoted run free of ';' and '"'.
# Possessive quantifiers keep long fields from backtracking.
FIELD_PATTERN = r';("(?:[^"]++|"")*+"|[^;"]*+)'

INT_RANGES = {
    "smallint": (-32768, 32767),
    "int": (-2147483648, 2147483647),
    "bigint": (-9223372036854775808, 9223372036854775807),
}
SPARK_INT_TYPES = {"smallint": "smallint", "int": "int", "bigint": "bigint"}


def strip_line(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Raw (still quoted) fields of a line, as an array of strings.  A line
    without any quote character is split directly; only quoted lines need the
    quote-aware pattern."""
    quoted = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD_PATTERN), 1)
    return F.when(F.instr(line, '"') == 0, F.split(line, ";", -1)).otherwise(quoted)


def well_formed(line: Column, fields: Column) -> Column:
    """True when the fields re-join to the line, i.e. no stray quote broke the split."""
    return F.array_join(fields, ";") == line


def unquote(raw: Column) -> Column:
    """Field text: quoted fields lose their quotes and un-double ``""``; an empty
    unquoted field is NULL."""
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(raw.startswith('"'), inner).when(raw == "", F.lit(None)).otherwise(raw)


def parse_date(text: Column) -> tuple[Column, Column]:
    value = (
        F.when(text.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(text, "d/M/yyyy"))
        .when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(r"^\d{8}$"), F.try_to_date(text, "yyyyMMdd"))
    )
    return value, text.isNull() | value.isNotNull()


def parse_integer(text: Column, kind: str) -> tuple[Column, Column]:
    lo, hi = INT_RANGES[kind]
    as_decimal = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("decimal(38,0)"))
    in_range = as_decimal.isNotNull() & (as_decimal >= F.lit(lo)) & (as_decimal <= F.lit(hi))
    value = F.when(in_range, as_decimal.cast(SPARK_INT_TYPES[kind]))
    return value, text.isNull() | in_range


def parse_double(text: Column) -> tuple[Column, Column]:
    pattern = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    as_double = F.when(text.rlike(pattern), text.try_cast("double"))
    good = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) != F.lit(float("inf")))
    return F.when(good, as_double), text.isNull() | good


def parse_text(text: Column, width: int | None) -> tuple[Column, Column]:
    if width is None:
        return text, F.lit(True)
    return text, text.isNull() | (F.length(F.rtrim(text)) <= F.lit(width))


def parse_field(text: Column, kind: str, width: int | None = None) -> tuple[Column, Column]:
    """Dispatch on the declared column kind: string, date, smallint, int, bigint, double."""
    if kind == "string":
        return parse_text(text, width)
    if kind == "date":
        return parse_date(text)
    if kind == "double":
        return parse_double(text)
    return parse_integer(text, kind)
