"""Distribution tails for the significance tests.

Spark SQL has no incomplete beta or gamma function, but it ships Apache
Commons Math; ``reflect`` calls its static methods. The calls are applied to
the one-row test results only, never per fact row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"
#: Degrees of freedom from which Student's t equals the normal distribution to nine places.
_NORMAL_FROM = 1e9
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("try_reflect", F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail of Student's t: I_x(df/2, 1/2) at x = df / (df + t^2)."""
    x = df / (df + t * t)
    return F.when(t.isNotNull() & (df > _NORMAL_FROM), _call(_ERF, "erfc", F.abs(t) / math.sqrt(2.0))).when(
        t.isNotNull() & df.isNotNull() & (df > 0),
                  _call(_BETA, "regularizedBeta", x, df / 2.0, F.lit(0.5)))


def chi_square_upper_p(statistic: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution: Q(dof/2, statistic/2)."""
    return F.when(dof == 0, F.lit(1.0)).when(
        statistic.isNotNull() & (dof > 0),
        _call(_GAMMA, "regularizedGammaQ", dof / 2.0, statistic / 2.0))


def relative_lift(treated: Column, baseline: Column) -> Column:
    """Percentage change of ``treated`` over ``baseline``; NULL for a zero baseline."""
    return F.when(baseline != 0, (treated - baseline) / baseline * 100.0)
