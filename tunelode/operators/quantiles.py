"""Quantiles and distributions of integer values, given as ``(measure, amount)`` rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tunelode.functions.numbers import magnitude_band, all_not_null
from tunelode.operators.ordering import add_running_total
from tunelode.session import materialize


@dataclass(frozen=True)
class Quantile:
    """A quantile ``value`` over ``population`` amounts; ``above`` counts those that exceed it."""

    population: int = 0
    value: int | None = None
    above: int = 0


def exact_quantiles(
    amounts: DataFrame, probabilities: Sequence[Fraction]
) -> dict[str, list[Quantile]]:
    """Compute nearest-rank quantiles per measure: the ceil(p * n)-th smallest of n non-null values.

    To avoid a sort, one pass counts the values in logarithmic buckets, which is enough to resolve
    small values such as typical play counts. A wider bucket containing a target rank is recursively
    split into finer buckets. Measures with no values are omitted.
    """
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("quantile shares must lie between 0 and 1")
    amounts = amounts.filter(all_not_null("amount"))
    quantiles = {}
    for measure, buckets in _count_log_buckets(amounts, origin=0).items():
        measure_amounts = amounts.filter(F.col("measure") == measure)
        population = sum(bucket.rows for bucket in buckets)
        results = [
            _find_value_at_rank(measure_amounts, buckets, math.ceil(p * population))
            for p in probabilities
        ]
        quantiles[measure] = [
            Quantile(population, value, population - cum_count)
            for value, cum_count in results
        ]
    return quantiles


def approximate_quantiles(
    amounts: DataFrame, parts: int, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the cut points that divide each measure into ``parts`` equal-sized groups.

    Returns ``(measure, part, population, estimate)``. Each estimate is an observed value within
    ``rank_error * population`` ranks of the exact quantile.
    """
    probabilities = [part / parts for part in range(1, parts)]
    estimates = (
        amounts.filter(all_not_null("amount"))
        .groupBy("measure")
        .agg(
            F.count("*").alias("population"),
            F.percentile_approx(
                "amount", probabilities, math.ceil(1 / rank_error)
            ).alias("estimates"),
        )
    )
    return estimates.select(
        "measure", "population", F.posexplode("estimates").alias("cut", "estimate")
    ).select("measure", (F.col("cut") + 1).alias("part"), "population", "estimate")


def cumulative_histogram(amounts: DataFrame) -> DataFrame:
    """Build a cumulative histogram of the non-null amounts for each measure.

    ``population`` is the frequency, ``running`` the cumulative count and ``total`` the full count.
    """
    histogram = (
        amounts.filter(all_not_null("amount"))
        .groupBy("measure", "amount")
        .agg(F.count("*").alias("population"))
        .withColumn("_band", magnitude_band(F.col("amount")))
    )
    return add_running_total(materialize(histogram), "measure", "amount", "population")


def _count_log_buckets(amounts: DataFrame, origin: int) -> dict[str, list[Row]]:
    bucket_stats = amounts.groupBy(
        "measure", magnitude_band(F.col("amount") - origin)
    ).agg(
        F.min("amount").alias("low"),
        F.max("amount").alias("high"),
        F.count("*").alias("rows"),
    )
    buckets = defaultdict(list)
    for bucket in sorted(bucket_stats.collect(), key=lambda bucket: bucket.low):
        buckets[bucket.measure].append(bucket)
    return buckets


def _find_value_at_rank(
    amounts: DataFrame, buckets: list[Row], rank: int
) -> tuple[int, int]:
    """Return the value at ``rank`` and the number of values less than or equal to it."""
    rows_below = 0
    for bucket in buckets:
        if rank <= rows_below + bucket.rows:
            break
        rows_below += bucket.rows
    if bucket.low == bucket.high:
        return bucket.low, rows_below + bucket.rows
    bucket_amounts = amounts.filter(F.col("amount").between(bucket.low, bucket.high))
    sub_buckets = _count_log_buckets(bucket_amounts, origin=bucket.low)[bucket.measure]
    value, cum_count = _find_value_at_rank(
        bucket_amounts, sub_buckets, rank - rows_below
    )
    return value, rows_below + cum_count
