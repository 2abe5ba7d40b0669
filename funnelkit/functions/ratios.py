"""Division and rounding without infinities or ANSI errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision used when a percentage is computed exactly before rounding.
_EXACT = "decimal(24,6)"


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when either is null or den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent_1dp(num: Column, den: Column) -> Column:
    """100 num / den computed in decimals, rounded to one decimal with ties to even."""
    exact = F.try_divide((num * F.lit(100)).cast(_EXACT), den.cast(_EXACT))
    return F.bround(exact, 1).cast("double")


def trunc_long(c: Column) -> Column:
    """Truncates toward zero to a whole number."""
    return c.cast("long")


def log_width(total: Column) -> Column:
    """Natural log truncated toward zero; null unless the total is above 0."""
    return F.when(total > 0, F.log(total.cast("double")).cast("long"))
