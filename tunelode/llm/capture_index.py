"""Index an archive's captures by URL key and timestamp using an external merge sort.

Tasks sort their captures into bounded-size runs, split them at sampled range boundaries and
materialize them. Each bounded-size range partition then merges its segment of every run with a
loser tree. The boundaries are full sort keys, so even a single hot URL can span several ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from tunelode.llm.batches import (
    CachedBroadcast,
    sizes_to_bounds,
    list_array,
    run_bounds,
)
from tunelode.llm.corpus import skew_aware_join
from tunelode.session import materialize, materialize_as_table

T = TypeVar("T")

RANGE_CAPTURES = 200_000
SAMPLES_PER_RANGE = 16


def url_key(url: Column) -> Column:
    """Canonicalize a URL to a SURT-style sort key such as ``com,example)/a?x=1&y=2``.

    Lowercases the URL, reverses the host, sorts the query parameters, and strips the scheme, user
    info, ``www``, default port, trailing slash and fragment. A null URL is treated as empty.
    """
    url = F.lower(F.coalesce(url, F.lit("")))
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#]*)([^?#]*)\??([^#]*)"
    authority, path, query = (
        F.regexp_extract(url, pattern, group) for group in (1, 2, 3)
    )
    host = F.regexp_replace(authority, r"\.?(:\d+)?$", "")
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.regexp_extract(authority, r":(?!80$|443$)\d+$", 0),
        F.lit(")/"),
        F.regexp_replace(path, "^/|/$", ""),
        F.when(query == "", "").otherwise("?"),
        F.array_join(F.sort_array(F.split(query, "&")), "&"),
    )


def add_capture_history(
    captures: DataFrame, range_captures: int = RANGE_CAPTURES
) -> DataFrame:
    """Add ``url_key``, ``position``, ``capture_number`` and ``n_captures``, and drop ``payload``.

    ``position`` is 0-based across the whole index, and ``capture_number`` is 1-based within a URL
    key. Timestamp ties are broken by ``page_id`` (nulls last), then by record type, file and
    offset.
    """
    keyed = captures.drop("payload").withColumn("url_key", url_key(F.col("url")))
    merged = _external_merge_sort(keyed.withColumn("key", _sort_key()), range_captures)
    # Otherwise Spark underestimates the captures from the number of files and broadcasts them.
    ordered = materialize_as_table(merged)
    url_stats = ordered.groupBy("url_key").agg(
        F.min("position").alias("first_position"), F.count("*").alias("n_captures")
    )
    capture_number = (F.col("position") - F.col("first_position") + 1).alias(
        "capture_number"
    )
    joined = skew_aware_join(ordered, url_stats, "url_key")
    return joined.select(*keyed.columns, "position", capture_number, "n_captures")


def merge_runs(runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge sorted runs with a loser tree, using one comparison per item per level.

    Each internal node stores the loser of its comparison, so advancing the winner only replays its
    leaf-to-root path. The merge is stable: equal items are yielded in run order.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)

    def next_entry(run: int) -> tuple:
        for item in iterators[run]:
            return False, item, run
        return True, None, run

    if not n_runs:
        return
    winners = [None] * n_runs + [next_entry(run) for run in range(n_runs)]
    losers = [None] * n_runs
    for node in reversed(range(1, n_runs)):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, item, run = winners[1]
    while not is_exhausted:
        yield item
        candidate = next_entry(run)
        node = (n_runs + run) // 2
        while node:
            if losers[node] < candidate:
                losers[node], candidate = candidate, losers[node]
            node //= 2
        is_exhausted, item, run = candidate


def _sort_key() -> Column:
    """Build a unique sort key per capture. The separator sorts before every URL character."""
    unsigned_id = F.lpad(F.hex(F.col("page_id").bitwiseXOR(-(2**63))), 16, "0")
    return F.concat_ws(
        "\x01",
        "url_key",
        F.replace(F.coalesce("captured_at", F.lit("")), F.lit("Z")),
        F.coalesce(unsigned_id, F.lit("none")),
        "record_type",
        "file",
        F.lpad(F.hex("offset"), 16, "0"),
    )


def _external_merge_sort(df: DataFrame, range_captures: int) -> DataFrame:
    """Add each row's global ``position`` in ``key`` order, and drop ``key``."""
    spark, df = df.sparkSession, materialize(df)
    boundaries = _sample_range_boundaries(df, range_captures)
    broadcast_boundaries = CachedBroadcast(spark, np.array(boundaries, object))

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (batch.sort_by("key") for batch in batches):
            range_ids = broadcast_boundaries.value.searchsorted(
                run["key"].to_numpy(False)
            )
            bounds = run_bounds(range_ids)
            segments = list_array(run.to_struct_array(), bounds)
            yield pa.record_batch(
                {"range": range_ids[bounds[:-1]], "segment": segments}
            )

    row_schema = df.schema.toNullable()
    run_schema = (
        StructType().add("range", LongType()).add("segment", ArrayType(row_schema))
    )
    runs = materialize(df.mapInArrow(sort_runs, run_schema))
    sizes = dict(runs.groupBy("range").agg(F.sum(F.size("segment"))).collect())
    offsets = sizes_to_bounds(
        [sizes.get(range_id, 0) for range_id in range(len(boundaries) + 1)]
    )

    def merge_range(key: tuple, table: pa.Table) -> pa.Table:
        segments = table["segment"].combine_chunks()
        entries = pa.Table.from_struct_array(segments.flatten())
        keys = entries["key"].to_pylist()
        bounds = sizes_to_bounds(segments.value_lengths()).tolist()
        runs = [
            zip(keys[start:end], range(start, end)) for start, end in pairwise(bounds)
        ]
        merged = entries.take([index for _, index in merge_runs(runs)])
        return merged.append_column(
            "position", [offsets[key[0].as_py()] + np.arange(len(keys))]
        )

    merged_schema = StructType([*row_schema.fields]).add("position", LongType())
    return runs.groupBy("range").applyInArrow(merge_range, merged_schema).drop("key")


def _sample_range_boundaries(df: DataFrame, range_captures: int) -> list[str]:
    """Choose boundary keys for evenly sized ranges by sampling a few keys per range."""
    n_rows = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_ranges = max(math.ceil(n_rows / range_captures), parallelism)
    stride = max(n_rows // (n_ranges * SAMPLES_PER_RANGE), 1)
    sample = (
        df.filter(F.pmod(F.xxhash64("key"), F.lit(stride)) == 0).select("key").toArrow()
    )
    return sample["key"].sort().to_pylist()[SAMPLES_PER_RANGE - 1 :: SAMPLES_PER_RANGE]
