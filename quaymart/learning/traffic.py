"""Forecast each port's monthly calls as the product of annual volume, growth and seasonal share.

All months before the forecast are used, with weights that decay exponentially by year. Counts for
small ports are noisy, so each port's growth and seasonality are shrunk toward the network-wide
estimates. The more calls a port has, the weaker the shrinkage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaymart.model.star import ARRIVAL_KEY, PORT
from quaymart.plans.common import first_facts, with_arrival, with_port_name
from quaymart.sources.star import Star
from quaymart.storage.scratch import materialize

# Number of calls at which a port's own data has the same weight as the network-wide prior.
GROWTH_PRIOR_CALLS = 2000
SEASON_PRIOR_CALLS = 5000

# Weight of each year relative to the following year.
YEARLY_DISCOUNT = 0.8

# Year-over-year growth above this factor indicates incomplete early history rather than real growth.
MAX_GROWTH = 1.5

# Months with network-wide calls below this fraction of a typical month are treated as unrecorded.
MIN_RECORDED_FRACTION = 0.25


def forecast_port_calls(
    spark: SparkSession,
    location: str,
    first_month: date = date(2023, 7, 1),
    months: int = 6,
) -> DataFrame:
    """Return forecast and actual calls for up to twelve ``months`` from ``first_month``, fitted on all earlier calls."""
    if not 1 <= months <= 12:
        raise ValueError("a forecast covers 1 to 12 months")
    counts_df = materialize(_count_calls_by_month(Star(spark, location), first_month))
    # Safe to collect: there is one total per month, regardless of call volume.
    network = _NetworkTrafficModel(
        dict(
            counts_df.filter("ahead < 0").groupBy("ahead").agg(F.sum("count")).collect()
        )
    )
    calls_by_month = F.map_from_entries(
        F.collect_list(F.struct("ahead", "count"))
    ).alias("calls")
    ports_df = (
        counts_df.groupBy("port_name")
        .agg(F.min("ahead").alias("first"), calls_by_month)
        .filter("first < 0")
    )
    return (
        _forecast_calls(ports_df, network)
        .filter(F.col("season") < months)
        .select(
            "port_name",
            F.add_months(F.lit(first_month.replace(day=1)), "season").alias(
                "month_start"
            ),
            "actual_calls",
            _poisson_median(F.col("expected")).alias("forecast_calls"),
        )
    )


class _NetworkTrafficModel:
    """Network-wide growth and seasonality, fitted on call counts by month offset (-1 is the month before the forecast)."""

    def __init__(self, calls: dict[int, int]):
        typical_count = sum(count**2 for count in calls.values()) / max(
            1, sum(calls.values())
        )
        self.months = sorted({*calls, *range(-12, 0)})
        self.recorded = [
            month
            for month, count in calls.items()
            if count >= MIN_RECORDED_FRACTION * typical_count
        ]
        yoy_months = [month for month in self.recorded if month - 12 in self.recorded]
        current_total, previous_total = (
            sum(_recency_weight(month) * calls[month - lag] for month in yoy_months)
            for lag in (0, 12)
        )
        self.growth = (
            current_total / previous_total
            if 0 < current_total <= previous_total * MAX_GROWTH
            else 1.0
        )
        rates = []
        for season in range(12):
            season_months = [month for month in self.recorded if month % 12 == season]
            exposure = sum(
                _recency_weight(month) * self.growth ** (month // 12)
                for month in season_months
            )
            rates.append(
                sum(_recency_weight(month) * calls[month] for month in season_months)
                / exposure
                if exposure
                else typical_count + 1
            )
        self.shares = [rate / sum(rates) for rate in rates]


def _recency_weight(month_offset: int) -> float:
    return YEARLY_DISCOUNT ** (-1 - month_offset // 12)


def _forecast_calls(ports_df: DataFrame, network: _NetworkTrafficModel) -> DataFrame:
    """Return twelve rows per port: the zero-based ``season`` with its ``expected`` and actual calls in the forecast year."""
    port_window = Window.partitionBy("port_name")
    month_offset = F.col("ahead")
    year_offset = F.floor(month_offset / 12)
    weight = F.pow(F.lit(YEARLY_DISCOUNT), -1 - year_offset)
    season = F.pmod(month_offset, F.lit(12))

    def get_call_count(month: Column) -> Column:
        return F.zeroifnull(F.col("calls")[month])

    has_yoy_pair = month_offset.isin(network.recorded) & (month_offset - 12).isin(
        network.recorded
    )
    current_total, previous_total = (
        F.sum(
            has_yoy_pair.cast("int") * weight * get_call_count(month_offset - lag)
        ).over(port_window)
        for lag in (0, 12)
    )
    is_new = current_total > previous_total * MAX_GROWTH + 3 * F.sqrt(
        current_total + previous_total
    )
    port_growth = (current_total + GROWTH_PRIOR_CALLS * network.growth) / (
        previous_total + GROWTH_PRIOR_CALLS
    )
    history_df = ports_df.withColumn(
        "ahead", F.explode(F.lit(network.months))
    ).withColumns(
        {
            "is_new": is_new,
            "growth": F.when(is_new, network.growth).otherwise(port_growth),
        }
    )
    # A month's exposure is its recency-weighted expected count per call in the forecast year.
    was_recorded = month_offset.isin(network.recorded) & (
        ~F.col("is_new") | (month_offset >= F.col("first"))
    )
    seasons_df = history_df.groupBy("port_name", season.alias("season")).agg(
        F.sum(weight * get_call_count(month_offset)).alias("seen"),
        F.zeroifnull(
            F.sum(F.when(was_recorded, weight * F.pow("growth", year_offset)))
        ).alias("exposure"),
        F.max(get_call_count(season)).alias("actual_calls"),
    )
    network_share = F.lit(network.shares)[F.col("season")]
    annual_volume = F.zeroifnull(
        F.try_divide(
            F.sum("seen").over(port_window),
            F.sum(network_share * F.col("exposure")).over(port_window),
        )
    )
    seasonal_share = (F.col("seen") + SEASON_PRIOR_CALLS * network_share) / (
        annual_volume * F.col("exposure") + SEASON_PRIOR_CALLS
    )
    return seasons_df.withColumn("expected", annual_volume * seasonal_share)


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median, which has lower absolute error than the mean for small ports."""
    return F.greatest(
        F.floor(mean + 1 / 3 - F.try_divide(F.lit(0.02), mean)), F.lit(0)
    ).cast("double")


def _count_calls_by_month(star: Star, first_month: date) -> DataFrame:
    """Count calls by port and month offset (``ahead``) from ``first_month``."""
    calls_df = with_port_name(
        with_arrival(first_facts(star, PORT.key, ARRIVAL_KEY), star, "full_date"), star
    )
    month_offset = (
        (F.year("full_date") - first_month.year) * 12
        + F.month("full_date")
        - first_month.month
    )
    return calls_df.groupBy("port_name", month_offset.alias("ahead")).count()
