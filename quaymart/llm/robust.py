"""Minimum covariance determinant (MCD) estimation for any number of groups, without sampling.

The estimate is the mean and covariance of the ``SUPPORT_FRACTION`` of rows whose covariance has the
smallest determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999) from two
deterministic initial estimates, and then reweighted. Each step needs the rows nearest to the current
estimate. Instead of sorting a group, it aggregates moments into narrow distance bins, which reduces
a group of any size to a few hundred rows before the shuffle. The bin at the support boundary gets a
fractional weight.

Each variance is increased by the square of a given minimum standard deviation, as in the regularized
estimator of Boudt et al. (2020). A feature that is zero in most rows would otherwise make the
covariance singular.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from quaymart.llm.frames import join_numeric_lookup
from quaymart.storage.scratch import Scratch

SUPPORT_FRACTION = 0.6
REWEIGHTING_QUANTILE = 0.975
BINS_PER_LOG_UNIT = 64

# A fit has converged once a step reduces its log-determinant by less than this.
CONVERGENCE_TOLERANCE = 0.02
MAX_ITERATIONS = 30


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the lower incomplete gamma function."""
    x, shape = value / 2, dof / 2
    term_indices = range(int(2 * x) + 100)
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in term_indices
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 2 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class RobustCovariance:
    """An MCD estimator for the feature columns x0, x1, ..., given a minimum standard deviation for each.

    Each estimate is one row: the ``group``, its ``size``, the mean m0, m1, ..., and the Cholesky
    factor of the covariance l0_0, l1_0, l1_1, ...
    """

    least_spreads: Sequence[float]

    def fit(self, points: DataFrame, min_size: int | Column) -> tuple[DataFrame, int]:
        """Return the estimates for groups with at least ``min_size`` points, and the number of estimates.

        ``points`` must come from a materialized table, contain no nulls, and have a numeric ``group``.
        """
        with Scratch(points.sparkSession) as scratch:
            active_fits, num_active = scratch.save_counted(
                self._starts(points, min_size)
            )
            fits = [active_fits.limit(0)]
            num_groups = num_active // 2
            for _ in range(MAX_ITERATIONS):
                if not num_active:
                    break
                observation = Observation()
                updated_fits = self._concentrate(points, active_fits, num_active)
                fits.append(
                    scratch.save(
                        updated_fits.observe(
                            observation, F.count_if("improving").alias("fits")
                        )
                    )
                )
                active_fits, num_active = (
                    fits[-1].filter("improving"),
                    observation.get["fits"],
                )
            best_fit = F.min_by(
                F.struct("size", *self._estimate), F.struct("log_det", "fit")
            ).alias("best")
            raw_estimates = (
                reduce(DataFrame.union, fits)
                .groupBy("group")
                .agg(best_fit)
                .select("group", "best.*")
            )
            return Scratch.lasting(points.sparkSession).save_counted(
                self._reweight(points, raw_estimates, num_groups)
            )

    def with_distance(self, df: DataFrame) -> DataFrame:
        """Add ``distance2``, the squared Mahalanobis distance of each row's point from its estimate."""
        whitened = [
            f"(x{i} - m{i}{''.join(f' - l{i}_{j} * z{j}' for j in range(i))}) / l{i}_{i} AS z{i}"
            for i in self._axes
        ]
        return df.selectExpr(
            "*",
            *whitened,
            " + ".join(f"z{i} * z{i}" for i in self._axes) + " AS distance2",
        )

    def _starts(self, points: DataFrame, min_size: int | Column) -> DataFrame:
        """Build two initial fits per group: one from the median and IQR, and one from the mean and covariance."""
        quartiles = [
            F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}")
            for i in self._axes
        ]
        sums = (
            points.groupBy("group")
            .agg(*self._sums, *quartiles)
            .filter(F.col("n") >= min_size)
        )
        robust = [f"q{i}[1]" for i in self._axes]
        robust += [
            f"pow((q{i}[2] - q{i}[0]) / 1.349D, 2)" if i == j else "0D"
            for i, j in self._pairs
        ]
        classical = self._moments(1.0)
        stack_args = ", ".join(
            ["xxhash64(group, 0)", *robust, "xxhash64(group, 1)", *classical.values()]
        )
        initial_fits = sums.selectExpr(
            "group",
            "n AS size",
            f"stack(2, {stack_args}) AS (fit, {', '.join(classical)})",
        )
        initial_log_det = F.lit(math.inf)
        return self._factored(
            initial_fits.withColumn("log_det", initial_log_det)
        ).withColumn("log_det", initial_log_det)

    def _concentrate(
        self, points: DataFrame, fits: DataFrame, num_fits: int
    ) -> DataFrame:
        exploded = points.selectExpr(
            "*", "explode(array(xxhash64(group, 0), xxhash64(group, 1))) AS fit"
        ).drop("group")
        distances = self.with_distance(
            join_numeric_lookup(exploded, fits, num_fits, "fit", "inner", exploded)
        )
        fit_cols = ("fit", "group", "size", "log_det")
        distance_bin = F.floor(BINS_PER_LOG_UNIT * F.log1p("distance2")).alias("shell")
        preceding_count = F.sum("n").over(
            Window.partitionBy("fit").orderBy("shell")
        ) - F.col("n")
        bins = distances.groupBy(*fit_cols, distance_bin).agg(*self._sums)
        weighted_bins = bins.withColumn(
            "part",
            F.least(
                (F.ceil(SUPPORT_FRACTION * F.col("size")) - preceding_count)
                / F.col("n"),
                F.lit(1),
            ),
        )
        weighted_sums = (
            F.expr(f"sum(part * {name}) AS {name}")
            for name in bins.columns[len(fit_cols) + 1 :]
        )
        return self._factored(
            self._estimated(
                weighted_bins.filter("part > 0").groupBy(*fit_cols).agg(*weighted_sums),
                SUPPORT_FRACTION,
            )
        )

    def _reweight(
        self, points: DataFrame, raw_estimates: DataFrame, num_groups: int
    ) -> DataFrame:
        cutoff = chi_square_quantile(REWEIGHTING_QUANTILE, len(self._axes))
        distances = self.with_distance(
            join_numeric_lookup(
                points, raw_estimates, num_groups, "group", "inner", points
            )
        )
        sums = (
            distances.filter(F.col("distance2") <= cutoff)
            .groupBy("group", "size")
            .agg(*self._sums)
        )
        return self._estimated(sums, REWEIGHTING_QUANTILE).selectExpr(
            "group", "size", *self._cholesky
        )

    def _estimated(self, sums: DataFrame, fraction: float) -> DataFrame:
        return sums.selectExpr(
            "*",
            *(f"{expr} AS {name}" for name, expr in self._moments(fraction).items()),
        )

    def _factored(self, moments: DataFrame) -> DataFrame:
        log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in self._axes)
        return moments.selectExpr(
            "fit", "group", "size", "log_det AS before", *self._cholesky
        ).selectExpr(
            "* EXCEPT (before)",
            f"{log_det} AS log_det",
            f"before - ({log_det}) >= {CONVERGENCE_TOLERANCE}D AS improving",
        )

    def _moments(self, fraction: float) -> dict[str, str]:
        """Build SQL for the mean and covariance of the central ``fraction``, scaled to be consistent for normal data."""
        dof = len(self._axes)
        correction = (
            1.0
            if fraction == 1
            else fraction / chi_square_cdf(chi_square_quantile(fraction, dof), dof + 2)
        )
        means = {f"m{i}": f"s{i} / n" for i in self._axes}
        return means | {
            f"c{i}_{j}": f"{correction}D * (s{i}_{j} - s{i} * s{j} / n) / n"
            for i, j in self._pairs
        }

    @property
    def _sums(self) -> list:
        first_order = [f"sum(x{i}) AS s{i}" for i in self._axes]
        second_order = [f"sum(x{i} * x{j}) AS s{i}_{j}" for i, j in self._pairs]
        return [F.expr(expr) for expr in ("count(*) AS n", *first_order, *second_order)]

    @property
    def _cholesky(self) -> list[str]:
        columns = [f"m{i}" for i in self._axes]
        for i, j in self._pairs:
            residual = f"c{i}_{j}" + "".join(
                f" - l{i}_{k} * l{j}_{k}" for k in range(j)
            )
            entry = (
                f"sqrt({residual} + {self.least_spreads[i] ** 2}D)"
                if i == j
                else f"({residual}) / l{j}_{j}"
            )
            columns.append(f"{entry} AS l{i}_{j}")
        return columns

    @property
    def _estimate(self) -> list[str]:
        return [*(f"m{i}" for i in self._axes), *(f"l{i}_{j}" for i, j in self._pairs)]

    @property
    def _axes(self) -> range:
        return range(len(self.least_spreads))

    @property
    def _pairs(self) -> list[tuple[int, int]]:
        return [(i, j) for i in self._axes for j in range(i + 1)]
