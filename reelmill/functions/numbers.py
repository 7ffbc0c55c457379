"""Numeric helpers shared by the reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, log, log1p

_PRE_ROUND_DECIMALS = 11


def round_half_up(value: Column, decimals: int = 3) -> Column:
    """Round a computed value half up.

    Floating-point sums depend on summation order, so a mean of exactly 6.0125 may evaluate to
    6.012499999999999. Pre-rounding removes that error, which keeps the result independent of partitioning.
    """
    return F.round(F.round(value, _PRE_ROUND_DECIMALS), decimals)


def decade_of(year: Column) -> Column:
    """Round a year down to its decade. Negative sentinel values are unchanged."""
    return year - greatest(year % 10, lit(0))


def log_gamma(x: Column) -> Column:
    """Approximate the log-gamma of a positive number to within 0.003 using Stirling's series."""
    return (
        (x + 0.5) * log1p(x)
        - x
        + 1 / (12 * x + 12)
        - log(x)
        + (math.log(2 * math.pi) / 2 - 1)
    )
