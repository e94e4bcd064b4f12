"""Tests for exact rounding and calendar arithmetic, using Python's fractions and dates as the reference."""

import math
import random
import statistics
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from quaymart.functions.calendar import (
    calendar_attributes,
    micros_between,
    period_start,
)
from quaymart.functions.exact import (
    mean,
    percent,
    safe_divide,
    rounded_quotient,
    exact_sample_stddev,
    total,
)
from quaymart.operators.rows import create_literal_df
from tests.comparing import collect_sorted_rows


def round_half_up(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)), value) / 100


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    # The last ratio is just below a rounding midpoint, so double rounding would round it up.
    pairs = [
        (numerator, denominator)
        for numerator in range(-30, 31)
        for denominator in (-8, 3, 200, 800)
    ] + [(49_999_999, 10**10)]
    numerator = F.col("top")
    denominator = F.col("bottom")
    df = create_literal_df(spark, pairs, "top bigint, bottom bigint")
    assert collect_sorted_rows(
        df.select(
            "*", safe_divide(numerator, denominator), percent(numerator, denominator)
        )
    ) == sorted(
        (a, b, round_half_up(Fraction(a, b)), round_half_up(Fraction(100 * a, b)))
        for a, b in pairs
    )


def test_safe_divide_returns_null_for_zero_divisor_or_null_operand(spark):
    df = create_literal_df(
        spark, [(1, 0), (1, None), (None, 1)], "top bigint, bottom bigint"
    )
    assert (
        collect_sorted_rows(df.select(safe_divide(F.col("top"), F.col("bottom"))))
        == [(None,)] * 3
    )


def test_totals_and_rounded_quotients_are_exact(spark):
    rng = random.Random(4)
    values = [
        Decimal(rng.randrange(1 - 10**10, 10**10)) / 10**scale
        for scale in (2, 4)
        for _ in range(2000)
    ]
    df = create_literal_df(spark, [(value,) for value in values], "x decimal(12,4)")
    assert collect_sorted_rows(df.agg(total("x"))) == [(sum(values),)]
    quotients_df = spark.range(-9, 10).selectExpr("id", rounded_quotient("id", "4"))
    assert collect_sorted_rows(quotients_df) == [
        (n, round(100 * round_half_up(Fraction(n, 400)))) for n in range(-9, 10)
    ]


def test_mean_and_stddev_match_exact_arithmetic(spark):
    rng = random.Random(2)
    groups = [
        [Decimal(rng.randrange(-4, 9)) / 100 for _ in range(rng.choice([2, 4, 9]))]
        for _ in range(300)
    ]
    max_value = Decimal("99999999.99")
    groups += [
        [max_value, -max_value],
        [max_value, max_value, max_value, max_value - Decimal("0.01")],
    ]
    rows = [
        (group_id, value)
        for group_id, values in enumerate(groups)
        for value in (*values, None)
    ]
    result_df = (
        create_literal_df(spark, rows, "at int, x decimal(10,2)")
        .groupBy("at")
        .agg(mean("x"), exact_sample_stddev("x"))
    )
    assert collect_sorted_rows(result_df) == [
        (
            group_id,
            round_half_up(Fraction(sum(values)) / len(values)),
            float(statistics.stdev(values).quantize(Decimal("0.01"), ROUND_HALF_UP)),
        )
        for group_id, values in enumerate(groups)
    ]


def test_calendar_attributes_across_year_boundary(spark):
    days = [
        date(year, 12, 26) + timedelta(days=offset)
        for year in (2020, 2024)
        for offset in range(12)
    ]
    result_df = create_literal_df(
        spark, [(day,) for day in days], "day date"
    ).withColumns(calendar_attributes("day"))
    assert collect_sorted_rows(result_df) == [
        (d, d.year, d.month, d.day, d.isocalendar().week, f"{d:%A}") for d in days
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    timestamps_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-03-10 01:00:00' AS a, TIMESTAMP_NTZ '2024-03-10 02:44:59.5' AS b"
    )
    result_df = timestamps_df.select(
        F.expr(micros_between("a", "b")), period_start("b", 15)
    )
    assert collect_sorted_rows(result_df) == [
        (6_299_500_000, datetime(2024, 3, 10, 2, 30))
    ]
