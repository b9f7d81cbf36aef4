"""Numeric and null-handling expressions that give the same result with ANSI mode on or off."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BANDS_PER_DOUBLING = 256
UNIFORM_RESOLUTION = 2**52
MERGE_GROUPS = 256


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*columns: str) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def all_finite(values: Column | str) -> Column:
    """Check that an array contains only finite numbers; never null."""
    # NaN sorts above every other double, and array_contains returns null when there is no match
    # and the array has a null element.
    finite = (F.array_max(values) < math.inf) & ~F.array_contains(values, -math.inf)
    return F.coalesce(finite, F.lit(False))


def as_array(columns: Sequence[str]) -> Column:
    """Combine ``columns`` into one array of doubles."""
    return F.expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"
    )


def dot_product(left: str, right: str, size: int) -> Column:
    """Compute the dot product of two array columns, unrolled so that Spark can use codegen."""
    return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(size)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def magnitude_band(value: Column) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in ``value``.

    All 64-bit integers map to fewer than 33,000 buckets, and each integer up to 360 has its own
    bucket. A table with one row per bucket therefore stays small regardless of input size.
    """
    number = value.cast("double")
    return F.floor(F.signum(number) * F.log2(F.abs(number) + 1) * BANDS_PER_DOUBLING)


def deterministic_uniform(keys: Sequence[str], seed: int) -> Column:
    """Hash the row's keys and the seed to a deterministic pseudorandom number in [0, 1)."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(UNIFORM_RESOLUTION))
        / UNIFORM_RESOLUTION
    )


def merge_group_key() -> Column:
    """Return a key for merging partial aggregates in two stages, so no task receives them all."""
    return F.spark_partition_id() % MERGE_GROUPS
