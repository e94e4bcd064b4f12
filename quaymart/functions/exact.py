"""Ratios, means and standard deviations, rounded once from the exact value (half away from zero).

``round(avg(x), 2)`` rounds twice, because Spark's decimal average keeps only four extra decimal
places, and floating-point sums depend on the order of addition. These functions give
deterministic results on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_scaled_integer(measure: str, scale: int) -> str:
    """Return SQL converting a measure with up to ``scale`` decimal places to a fixed-point bigint. Exact to 15 digits."""
    return f"bigint(rint(double({measure}) * {10**scale}))"


def rounded_quotient(numerator: str, denominator: str) -> str:
    """Return SQL that divides two bigints and rounds to the nearest integer. The denominator must be positive."""
    return f"((2 * ({numerator}) + IF({numerator} < 0, -1, 1) * ({denominator})) div (2 * ({denominator})))"


def total(measure: str) -> Column:
    """Aggregate function: return the exact decimal sum of a measure with up to four decimal places.

    Spark sums decimals of this precision as heap objects. Summing the high bits and the low 20 bits
    as primitive integers is faster, halves the shuffled state, and cannot overflow below 8e12 rows.
    """
    scaled = to_scaled_integer(measure, 4)
    high_sum = f"sum(shiftright({scaled}, 20))"
    low_sum = f"sum({scaled} & {2**20 - 1})"
    return F.expr(
        f"CAST(({high_sum} * {2**20}BD + {low_sum}) * 0.0001 AS decimal(25,4))"
    )


def safe_divide(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Return the rounded ratio of two integers or decimals as a double; null if either is null or the denominator is zero."""
    return _scaled_ratio(numerator, denominator, scale) / 10**scale


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded to two decimal places."""
    return _scaled_ratio(part, whole, 4) / 100


def mean(measure: str, scale: int = 2) -> Column:
    """Aggregate function: return the mean of the non-null values, rounded to ``scale`` decimal places."""
    return safe_divide(total(measure), F.expr(f"count({measure})"), scale)


def precise_mean(measure: str) -> Column:
    """Aggregate function: return the mean as a decimal of scale 20, for formulas that round only their final result."""
    return F.try_divide(total(measure).cast("decimal(22,4)"), F.count(measure)).cast(
        "decimal(30,20)"
    )


def exact_sample_stddev(column: str) -> Column:
    """Aggregate function: return the sample standard deviation of a scale-2 decimal, rounded to two decimal places.

    A floating-point estimate gives the two nearest hundredths, and exact sums of squares determine
    the rounding direction. Falls back to the estimate if the exact arithmetic overflows 38 digits.
    """
    scaled = F.expr(to_scaled_integer(column, 2))
    count = F.count(scaled).cast("decimal(19,0)")
    scaled_sum = (total(column) * 100).cast("decimal(23,0)")
    sum_of_squares = F.sum(scaled.cast("decimal(11,0)") * scaled.cast("decimal(11,0)"))
    variance_numerator = F.try_subtract(
        F.try_multiply(count, sum_of_squares), F.try_multiply(scaled_sum, scaled_sum)
    )
    estimate = F.stddev_samp(scaled)
    lower_bound = F.floor(estimate)
    twice_midpoint = (2 * lower_bound + 1).cast("decimal(13,0)")
    rounds_up = F.try_multiply(variance_numerator, F.lit(4)) >= F.try_multiply(
        twice_midpoint * twice_midpoint, count * (count - 1)
    )
    return (
        lower_bound + F.coalesce(rounds_up, estimate - lower_bound >= 0.5).cast("int")
    ) / 100


def _scaled_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the ratio as a fixed-point integer, truncating to one extra decimal place and then rounding."""
    scaled_numerator = numerator * F.expr(f"{10 ** (scale + 1)}BD")
    truncated_quotient = F.call_function(
        "div", scaled_numerator, F.when(denominator != 0, denominator)
    )
    return F.call_function("div", F.round(truncated_quotient, -1), F.lit(10))
