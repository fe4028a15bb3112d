"""The rounding rules the reports use.

Float measures are rounded half to even after scaling (``rint(x*10^d)/10^d``
in double arithmetic), which is what array libraries do. Decimal measures are
rounded half away from zero, which is what SQL ``ROUND`` on ``NUMERIC`` does;
Spark's ``round`` on a decimal behaves the same.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(col: Column | str, digits: int) -> Column:
    """Scale by 10^digits in double arithmetic, round ties to even, unscale."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)
