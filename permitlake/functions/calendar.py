"""Calendar parts of the feed's 'YYYY-MM' month strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(c: str | Column) -> Column:
    """'2023-04' -> 202304. A malformed month fails the job rather than becoming a silent NULL."""
    return F.replace(_col(c), F.lit("-"), F.lit("")).cast("int")


def year_of(c: str | Column) -> Column:
    """Characters 1 to 4 of the month string as an integer."""
    return F.substring(_col(c), 1, 4).cast("int")


def month_of(c: str | Column) -> Column:
    """Characters 6 and 7 of the month string as an integer."""
    return F.substring(_col(c), 6, 2).cast("int")


def quarter_of(month_number: str | Column) -> Column:
    """Calendar quarter of a month number 1..12."""
    return (F.floor((_col(month_number) - F.lit(1)) / F.lit(3)) + F.lit(1)).cast("int")


def key_year(date_id: str | Column) -> Column:
    """Year of a YYYYMM key."""
    return F.floor(_col(date_id) / F.lit(100)).cast("int")


def key_month(date_id: str | Column) -> Column:
    """Month number of a YYYYMM key."""
    return F.pmod(_col(date_id), F.lit(100)).cast("int")
