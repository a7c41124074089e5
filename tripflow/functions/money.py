"""Exact cents arithmetic for fares, distances and durations.

A floating-point mean depends on summation order, so two engines (or two
partitionings of the same data) can disagree in the last digit and round a
half-cent differently. Every published mean therefore goes through integers:
each value is rounded half up to cents, the cents are summed exactly as a
``bigint``, and the mean is rounded half up (away from zero) with integer
division. The result is the same under any partitioning or engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents_decimal(c: Column | str) -> Column:
    """``c`` rounded half up to cents, as an exact ``decimal(18,2)``."""
    return F.round(_col(c), 2).cast("decimal(18,2)")


def to_cents(c: Column | str) -> Column:
    """``c`` rounded half up to cents, as a ``bigint`` number of cents."""
    return (to_cents_decimal(c) * F.lit(100)).cast("bigint")


def half_up_div(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to an integer.

    Both inputs are integers and ``denominator`` is positive. The quotient of
    ``2|n| + d`` by ``2d`` is taken with ``pmod`` so it stays exact in 64 bits.
    """
    n = numerator.cast("bigint")
    d = denominator.cast("bigint")
    top = F.abs(n) * 2 + d
    bottom = d * 2
    magnitude = ((top - F.pmod(top, bottom)) / bottom).cast("bigint")
    return F.when(n < 0, -magnitude).otherwise(magnitude)


def rounded_mean(sum_cents: Column, count: Column) -> Column:
    """Mean of ``count`` values summing to ``sum_cents``, half up to 2 decimals, as ``double``."""
    return half_up_div(sum_cents, count) / F.lit(100.0)


def rounded_mean_decimal(sum_cents: Column, count: Column, precision: int = 10) -> Column:
    """Like ``rounded_mean`` but as an exact ``decimal(precision, 2)``."""
    return cents_to_decimal(half_up_div(sum_cents, count), precision)


def cents_to_decimal(cents: Column, precision: int = 38) -> Column:
    """A whole number of cents as an exact ``decimal(precision, 2)`` amount."""
    return (cents.cast("decimal(38,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def weighted_cents(weight: Column | str, value: Column | str) -> Column:
    """``weight * value`` in whole cents, for a decimal ``value`` with two decimals."""
    return (_col(weight).cast("decimal(10,0)") * _col(value).cast("decimal(20,2)") * F.lit(100)).cast("bigint")
