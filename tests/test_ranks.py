"""Tests for ranks and ranked lists when ties or one user's rows span multiple range partitions."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.support import assert_rows_equal, session_settings
from tunelode.operators import ranking
from tunelode.operators.correlation import rank_features
from tunelode.session import create_small_dataframe


def test_ties_get_average_rank_across_range_partitions(spark):
    rng = np.random.default_rng(0)
    mostly_zero = rng.normal(size=400) * (rng.random(400) < 0.3)
    columns = [mostly_zero, np.ones(400), rng.integers(1, 4, 400), rng.random(400)]
    values = pd.DataFrame(np.column_stack(columns))
    vectors = create_small_dataframe(
        spark, zip(values.to_numpy()), "features array<double>"
    )
    assert_rows_equal(
        rank_features(vectors, band_cells=70), zip(values.rank().to_numpy().tolist())
    )


def test_ranked_list_chunks_for_skewed_user_are_merged_in_order(spark, monkeypatch):
    monkeypatch.setattr(ranking, "STRETCH_ENTRIES", 40)
    samples = np.random.default_rng(1).integers(0, 9, (900, 4)).tolist()
    rows = [
        (f"u{max(a, 2)}", f"s{b}", float(c), float(d // 4)) for a, b, c, d in samples
    ]
    schema = "user_id string, song_id string, rating double, prediction double"
    ordered = pd.DataFrame(sorted(rows, key=lambda row: (-row[3], row[1], -row[2])))
    expected = [
        (user, len(group), list(group[1]), list(group[2]))
        for user, group in ordered.groupby(0)
    ]
    multi_partition_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, multi_partition_conf):
        assert_rows_equal(
            ranking.build_ranked_lists(
                create_small_dataframe(spark, rows, schema).repartition(3)
            ),
            expected,
        )
