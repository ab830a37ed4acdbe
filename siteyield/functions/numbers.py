"""Column expressions for monetary amounts, counts and ratios."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places for monetary amounts in alerts.
COST_DIGITS = 2
REVENUE_DIGITS = 6


def finite(amount: Column) -> Column:
    """Return the amount, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    return F.when(F.abs(amount) < math.inf, amount)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce_zero(F.sum(F.when(condition, value)))


def net_sum(
    amount: Column, abs_sum: Column | None = None, count: Column | None = None
) -> Column:
    """Sum the amounts, returning exactly 0 if they cancel out.

    Cancellation leaves a floating-point residual whose sign depends on summation order. A
    tolerance scaled to the amounts' magnitude distinguishes it from a real near-zero sum. For
    pre-aggregated rows, ``abs_sum`` is the sum of each row's ``count`` absolute amounts.
    """
    abs_sum = F.sum(F.abs(amount) if abs_sum is None else abs_sum)
    total_count = F.count(amount) if count is None else F.sum(count)
    return net_total(F.sum(amount), abs_sum, total_count)


def net_total(total: Column, abs_sum: Column, count: Column) -> Column:
    """Apply the zero tolerance of :func:`net_sum` to an already aggregated total."""
    is_within_tolerance = F.abs(total) < finite(
        sys.float_info.epsilon * count * abs_sum
    )
    return F.when(is_within_tolerance, 0.0).otherwise(total)


def to_decimal_count(count: Column) -> Column:
    """Cast a count to decimal so that its sums can exceed 64 bits without overflow."""
    return count.cast("decimal(28, 0)")


def to_currency(amount: Column, divisor: float) -> Column:
    """Convert a raw feed amount to currency units.

    Apply this after aggregation, not per row: integer micros sum exactly but fractional currency
    units don't, and the rounding error can change whether a site at the threshold alerts.
    """
    return amount / divisor


def round_money(amount: Column, digits: int = REVENUE_DIGITS) -> Column:
    """Round half to even on the scaled float, matching NumPy. Never returns negative zero."""
    scale = 10.0**digits
    return F.rint(amount * scale) / scale + 0.0


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or null if the denominator is null or 0."""
    return F.try_divide(numerator, denominator)


def positive_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, safe_ratio(numerator, denominator))
