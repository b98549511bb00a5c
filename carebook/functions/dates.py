"""Date and money column helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from carebook.functions.text import col_of

# Named output styles of format_datetime: Spark datetime patterns.
DATE_STYLES = {"time": "HH:mm:ss", "month_first": "MM/dd/yyyy", "timestamp": "yyyy-MM-dd HH:mm:ss"}


def parse_datetime(c: Column | str, formats: list[str]) -> Column:
    """Text to timestamp by the first format that parses; bad input gives NULL."""
    c = col_of(c)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats])


def format_datetime(c: Column | str, style: str) -> Column:
    """Date part (``date``), first day of the month (``month``) or a text
    style from ``DATE_STYLES``."""
    c = col_of(c)
    if style == "date":
        return F.to_date(c)
    if style == "month":
        return F.trunc(F.to_date(c), "month")
    return F.date_format(c, DATE_STYLES[style])


def days_since(c: Column | str, as_of: dt.date) -> Column:
    """Calendar days from the date of ``c`` to ``as_of``."""
    return F.datediff(F.lit(as_of), F.to_date(col_of(c)))


def row_sum(cols: list[Column | str]) -> Column:
    """Sum across columns with NULL as 0 (all NULL gives 0)."""
    total = None
    for c in cols:
        term = F.coalesce(col_of(c), F.lit(0))
        total = term if total is None else total + term
    return total
