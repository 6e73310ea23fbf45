"""Date literals and day arithmetic."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reference cutoff at which customers are labelled.
DEFAULT_CUTOFF = "2010-01-05"

DateLike = str | _dt.date


def to_date(value: DateLike) -> _dt.date:
    """Accept ``YYYY-MM-DD``, ``YYYYMMDD`` or a ``date``."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value).strip()
    if len(text) == 8 and text.isdigit():
        return _dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    return _dt.date.fromisoformat(text)


def date_lit(value: DateLike) -> Column:
    """A typed DATE literal, so comparisons with date columns fold as constants."""
    return F.lit(to_date(value).isoformat()).cast("date")


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days ``later - earlier`` (no +1), NULL when either side is NULL."""
    return F.datediff(later, earlier)
