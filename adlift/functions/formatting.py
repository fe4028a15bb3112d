"""Display labels for printed reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def short_name(col: Column | str, width: int = 34) -> Column:
    """First ``width`` characters of a name; NULL stays NULL."""
    return F.substring(F.col(col) if isinstance(col, str) else col, 1, width)


def money_label(col: Column | str) -> Column:
    """'$1,234,567.89': comma thousands separators, two decimals, half-even."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.concat(F.lit("$"), F.format_number(c.cast("double"), 2)))


def fixed2_label(col: Column | str) -> Column:
    """Exactly two decimals and no separators, half-even; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.format_number(c.cast("double"), 2), ",", "")


def signed_percent(col: Column | str) -> Column:
    """'+12.34%' style label."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.concat(F.when(c >= 0, F.lit("+")).otherwise(F.lit("")),
                                          fixed2_label(c), F.lit("%")))


def exposure_label(col: Column | str) -> Column:
    """'Yes (ad)' for exposed purchases, 'No (organic)' otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c, F.lit("Yes (ad)")).otherwise(F.lit("No (organic)"))
