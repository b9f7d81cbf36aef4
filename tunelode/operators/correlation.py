"""Pairwise feature correlations for a ``features`` array column. All values must be finite."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tunelode.functions.kernels import (
    Moments,
    merge_moments,
    compute_moments,
    pack_moments,
    to_matrix,
    unpack_moments,
)
from tunelode.functions.numbers import merge_group_key, null_to_zero
from tunelode.session import repartition_if_small, materialize, create_small_dataframe

HIGH_CORRELATION = 0.7
METHODS = ("pearson", "spearman")
CELLS_PER_RANGE = 3_000_000

MOMENTS_SCHEMA = "rows bigint, figures array<double>"


def collect_moments(df: DataFrame, num_features: int) -> Moments | None:
    """Compute feature moments in one pass without shuffling input rows; None if ``df`` is empty."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_moments = (
            compute_moments(to_matrix(batch["features"]))
            for batch in batches
            if batch.num_rows
        )
        if first := next(batch_moments, None):
            yield from pack_moments(
                reduce(merge_moments, batch_moments, first)
            ).to_batches()

    def merge_partials(partials: pa.Table) -> pa.Table:
        return pack_moments(
            reduce(merge_moments, unpack_moments(partials, num_features))
        )

    merged = (
        df.select("features")
        .mapInArrow(aggregate_partition, MOMENTS_SCHEMA)
        .withColumn("group", merge_group_key())
        .groupBy("group")
        .applyInArrow(merge_partials, MOMENTS_SCHEMA)
        .toArrow()
    )
    return (
        reduce(merge_moments, unpack_moments(merged, num_features))
        if merged.num_rows
        else None
    )


def correlation_matrix(df: DataFrame, num_features: int) -> np.ndarray:
    """Return the Pearson correlation matrix; NaN for features with under two distinct values."""
    moments = collect_moments(df, num_features)
    if moments is None:
        return np.full((num_features, num_features), np.nan)
    has_variance = moments.low < moments.high
    norms = np.where(has_variance, np.sqrt(np.diag(moments.products)), np.nan)
    matrix = np.clip(moments.products / np.outer(norms, norms), -1, 1)
    np.fill_diagonal(matrix, np.where(has_variance, 1, np.nan))
    return matrix


def rank_features(df: DataFrame, band_cells: int = CELLS_PER_RANGE) -> DataFrame:
    """Replace each value with its rank within its feature; ties get their average rank.

    The values are shuffled twice: into sorted range partitions of about ``band_cells`` values, and
    back to their rows. A frequent value can span several partitions. To resolve such ties, only
    the first and last run of equal values in each partition are collected to the driver.
    """
    indexed_df = materialize(
        df.select(F.monotonically_increasing_id().alias("row"), "features")
    )
    row_count, cell_count = indexed_df.agg(
        F.count("*"), null_to_zero(F.sum(F.size("features")))
    ).first()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(cell_count / band_cells), parallelism)
    cells_df = materialize(
        indexed_df.select("row", F.posexplode("features").alias("feature", "value"))
        .repartitionByRange(num_partitions, "feature", "value", "row")
        .sortWithinPartitions("feature", "value")
        .withColumn("band", F.spark_partition_id())
    )

    def find_run_bounds(partition: pa.Table) -> np.ndarray:
        feature = partition["feature"].to_numpy()
        value = partition["value"].to_numpy()
        is_new_run = (feature[1:] != feature[:-1]) | (value[1:] != value[:-1])
        return np.flatnonzero(np.concatenate([[True], is_new_run, [True]]))

    def get_boundary_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            bounds = find_run_bounds(partition := pa.Table.from_batches(batch_list))
            starts, ends = bounds[[0, -2]], bounds[[1, -1]]
            runs = partition.take(starts).select(["band", "feature", "value"])
            runs = runs.append_column("start", [starts]).append_column("end", [ends])
            yield from runs.to_batches()

    schema = "band int, feature int, value double, start long, end long"
    range_offsets = _compute_range_offsets(
        cells_df.mapInArrow(get_boundary_runs, schema).collect()
    )

    def add_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            bounds = find_run_bounds(partition := pa.Table.from_batches(batch_list))
            offset, *boundary_positions = range_offsets[partition["band"][0].as_py()]
            positions = offset + (bounds[:-1] + bounds[1:] + 1) / 2
            positions[[0, -1]] = boundary_positions
            ranks = np.repeat(positions, np.diff(bounds)) - partition[
                "feature"
            ].to_numpy() * float(row_count)
            yield from partition.select(["row", "feature"]).append_column(
                "rank", [ranks]
            ).to_batches()

    ranks_by_feature = F.sort_array(F.collect_list(F.struct("feature", "rank")))
    return (
        cells_df.mapInArrow(add_ranks, "row long, feature int, rank double")
        .repartition("row")
        .groupBy("row")
        .agg(ranks_by_feature["rank"].alias("features"))
        .select("features")
    )


def correlations(
    df: DataFrame, feature_names: Sequence[str], method: str = "pearson"
) -> DataFrame:
    """Return ``(feature_a, feature_b, correlation)`` for every ordered pair; null if undefined."""
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}, not {method!r}")
    if method == "spearman":
        df = rank_features(repartition_if_small(df))
    matrix = correlation_matrix(df, len(feature_names))
    rows = [
        (feature_names[i], feature_names[j], None if np.isnan(value) else value)
        for (i, j), value in np.ndenumerate(matrix)
    ]
    schema = "feature_a string, feature_b string, correlation double"
    return create_small_dataframe(df.sparkSession, rows, schema)


def high_pairs(
    correlations_df: DataFrame,
    threshold: float = HIGH_CORRELATION,
    absolute: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Return pairs whose correlation, to nine decimals, is strictly between ``threshold`` and 1.

    ``absolute`` also includes strong negative correlations. ``unique`` deduplicates symmetric pairs.
    """
    rounded_corr = F.round(F.abs("correlation") if absolute else "correlation", 9)
    a, b = F.col("feature_a"), F.col("feature_b")
    return correlations_df.filter(
        (a < b if unique else a != b) & (rounded_corr > threshold) & (rounded_corr < 1)
    )


def _compute_range_offsets(boundary_runs: list[Row]) -> dict[int, list[float]]:
    """Map each partition to its global offset and the mean positions of its first and last value."""
    boundary_runs = sorted(boundary_runs, key=lambda run: (run.band, run.start))
    run_pairs = list(zip(boundary_runs[0::2], boundary_runs[1::2], strict=True))
    range_offsets = {}
    starts = {}
    ends = {}
    offset = 0
    for first, last in run_pairs:
        for run in (first, last):
            starts.setdefault((run.feature, run.value), offset + run.start)
            ends[run.feature, run.value] = offset + run.end
        range_offsets[first.band] = [offset]
        offset += last.end
    for run in boundary_runs:
        key = run.feature, run.value
        range_offsets[run.band].append((starts[key] + ends[key] + 1) / 2)
    return range_offsets
