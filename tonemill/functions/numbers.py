"""Numeric helpers shared by the scoring and similarity operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

#: Scores are compared at this precision so that floating-point summation order cannot break a tie.
COMPARISON_DECIMALS = 9


def round_for_comparison(value: Column | str) -> Column:
    """Round ``value`` to ``COMPARISON_DECIMALS`` decimal places."""
    return F.round(value, COMPARISON_DECIMALS)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
