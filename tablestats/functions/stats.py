"""Statistical column expressions.

The chi-square upper tail with one degree of freedom is ``erfc(sqrt(x / 2))``.  Spark has no
``erfc``; Abramowitz and Stegun's formula 7.1.26 evaluates it as a column expression with an
absolute error below 1.5e-7.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abramowitz & Stegun 7.1.26 constants: p, then a1..a5.
AS_P = 0.3275911
AS_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)

# Upper 5% point of chi-square with one degree of freedom, (z_{0.975})^2.
def chi2_critical_1df(alpha: float) -> float:
    """The value that a chi-square variate with one degree of freedom exceeds with chance ``alpha``."""
    return NormalDist().inv_cdf(1 - alpha / 2) ** 2


def erfc(x: Column) -> Column:
    """Complementary error function for x >= 0 (absolute error < 1.5e-7)."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(AS_P) * x)
    a1, a2, a3, a4, a5 = (F.lit(a) for a in AS_A)
    poly = t * (a1 + t * (a2 + t * (a3 + t * (a4 + t * a5))))
    return poly * F.exp(-(x * x))


def chi2_upper_tail_1df(chi2: Column) -> Column:
    """P(X >= chi2) for X ~ chi-square(1)."""
    return erfc(F.sqrt(chi2 / F.lit(2.0)))


def chi2_upper_tail(chi2: Column, dof: Column) -> Column:
    """P(X >= chi2) for X ~ chi-square(dof), a whole number of degrees of freedom above 0.

    With y = chi2 / 2 it is a sum of exp(-y) * y^s / gamma(s + 1) over s below dof / 2, in steps of 1 from
    0, or from 1/2 when dof is odd; then erfc(sqrt(y)) is added.  The terms are kept as logarithms, so none
    overflows.
    """
    y, odd = chi2 / F.lit(2.0), dof % 2 == 1
    first = F.when(odd, F.lit(0.5)).otherwise(F.lit(0.0))
    start = F.when(odd, F.lit(0.5) * F.ln(y) - F.lit(math.lgamma(1.5))).otherwise(F.lit(0.0)) - y
    steps = F.filter(F.sequence(F.lit(0), F.floor(dof / 2).cast("int")), lambda i: i + first < dof / 2)
    empty = F.struct(start.alias("log"), F.lit(0.0).alias("sum"))
    add = lambda state, i: F.struct((state["log"] + F.ln(y) - F.ln(i + first + 1)).alias("log"), (state["sum"] + F.exp(state["log"])).alias("sum"))
    total = F.aggregate(steps, empty, add)["sum"] + F.when(odd, erfc(F.sqrt(y))).otherwise(F.lit(0.0))
    return F.when(chi2 > 0, F.least(total, F.lit(1.0))).when(chi2 == 0, F.lit(1.0))


def yates_chi2(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Yates-corrected chi-square of the 2x2 table [[a, b], [c, d]]; NULL if a margin is 0."""
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    n = a + b + c + d
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    core = F.greatest(F.abs(a * d - b * c) - n / F.lit(2.0), F.lit(0.0))
    return F.when(margins != 0, n * core * core / margins)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL (never raises in ANSI mode)."""
    return F.try_divide(num.cast("double"), den.cast("double"))
