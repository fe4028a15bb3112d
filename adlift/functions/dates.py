"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(col: Column | str) -> Column:
    """Date or timestamp to the integer day key yyyyMMdd."""
    day = F.to_date(col)
    return F.year(day) * 10000 + F.month(day) * 100 + F.day(day)


def date_from_key(col: Column | str) -> Column:
    """Integer yyyyMMdd day key back to a date."""
    return F.to_date(F.lpad(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"), 8, "0"),
                     "yyyyMMdd")


def utc_date(col: Column | str) -> Column:
    """Calendar date of a UTC instant, independent of the session time zone."""
    micros = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def calendar_parts(day: Column | str) -> dict[str, Column]:
    """The date-dimension attributes of a day.

    Week is the ISO week, which may belong to the neighbouring year (so
    2024-12-30 is week 1 of its calendar year 2024); day_of_week counts
    Monday as 0; month and day names are written out in full.
    """
    d = F.col(day) if isinstance(day, str) else day
    dow = F.weekday(d)
    return {
        "date_sk": date_key(d),
        "full_date": d,
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "week": F.weekofyear(d),
        "day_of_week": dow,
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": dow >= 5,
    }
