"""Column expressions for exact sampling from hypergeometric distributions, deterministic for a given seed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaymart.llm.frames import bind_once


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among ``draws`` items drawn from ``total`` without replacement.

    Uses weighted reservoir sampling over the outcomes in order, which needs only the ratio of
    consecutive probabilities. Outcomes further from the mean than 10 standard deviations plus 30
    are skipped, as their combined probability is below 2**-60.
    """
    success_prob = F.coalesce(F.try_divide(successes, total), F.lit(0.0))
    tail_cutoff = 10 * F.sqrt(draws * success_prob * (1 - success_prob)) + 30
    lower_bound = F.greatest(
        F.lit(0), draws + successes - total, F.floor(draws * success_prob - tail_cutoff)
    )
    upper_bound = F.least(draws, successes, F.ceil(draws * success_prob + tail_cutoff))

    def update_reservoir(state: Column, outcome: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(seed, outcome), 11) / float(2**53)
        pmf_ratio = F.try_divide(
            (outcome + 1.0) * (total - successes - draws + outcome + 1),
            (successes - outcome).cast("double") * (draws - outcome),
        )
        sample = F.when(uniform * state.seen_to_own < 1, outcome).otherwise(state.pick)
        return F.struct(
            sample.alias("pick"),
            (1 + state.seen_to_own * pmf_ratio).alias("seen_to_own"),
        )

    initial_state = F.struct(lower_bound.alias("pick"), F.lit(1.0).alias("seen_to_own"))
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_reservoir
    ).pick


def sample_multivariate_hypergeometric(
    category_sizes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the count per category among ``draws`` items. ``category_sizes`` is an array of population counts."""

    def sample_category(state: Column, size: Column) -> Column:
        sampled_count = sample_hypergeometric(
            size, state.total, state.draws, F.xxhash64(seed, F.size(state.counts))
        )
        return bind_once(
            sampled_count,
            lambda n: _sampler_state(
                state.total - size, state.draws - n, F.array_append(state.counts, n)
            ),
        )

    return F.aggregate(
        category_sizes,
        _sampler_state(
            array_sum(category_sizes), draws, F.array().cast("array<bigint>")
        ),
        sample_category,
    ).counts


def array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("bigint"), lambda total, value: total + value
    )


def _sampler_state(total: Column, draws: Column, counts: Column) -> Column:
    return F.struct(total.alias("total"), draws.alias("draws"), counts.alias("counts"))
