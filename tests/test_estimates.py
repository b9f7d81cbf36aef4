"""Tests that sketch-based estimates stay within their error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import sorted_rows, run_sql
from tunelode.plans.listening import (
    approx_activity_quantiles,
    approx_distinct_counts,
    approx_song_listeners,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def plays(data_dir) -> list[tuple]:
    return sorted_rows(run_sql("FROM plays", data_dir))


def test_distinct_counts(spark, data_dir, plays):
    values_by_measure = {
        "users": [user for user, _, _ in plays if user is not None],
        "songs": [song for _, song, _ in plays if song is not None],
        "pairs": [play[:2] for play in plays if None not in play[:2]],
    }
    result = approx_distinct_counts(spark, data_dir).collect()
    assert {row.measure for row in result} == set(values_by_measure)
    for measure, row_count, estimate in result:
        assert row_count == len(values_by_measure[measure])
        assert estimate == pytest.approx(
            len(set(values_by_measure[measure])), rel=0.05, abs=2
        )


def test_song_listeners(spark, data_dir, plays):
    pairs = [play[:2] for play in plays if None not in play[:2]]
    listener_counts = Counter(song for _, song in set(pairs))
    result = approx_song_listeners(spark, data_dir).collect()
    assert {row.song_id: row.row_count for row in result} == Counter(
        song for _, song in pairs
    )
    for song, row_count, estimate in result:
        assert 1 <= estimate <= row_count
        assert estimate == pytest.approx(listener_counts[song], rel=0.05, abs=2)


def test_activity_quantiles(spark, data_dir, plays):
    non_null_plays = [play for play in plays if None not in play]
    song_plays = Counter()
    for _, song, count in non_null_plays:
        song_plays[song] += count
    values_by_measure = {
        "user_songs": sorted(
            Counter(user for user, _ in {p[:2] for p in non_null_plays}).values()
        ),
        "song_plays": sorted(song_plays.values()),
        "play_count": sorted(count for _, _, count in non_null_plays),
    }
    result = sorted_rows(approx_activity_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == [
        (m, i) for m in sorted(values_by_measure) for i in range(1, 12)
    ]
    for measure, quantile_index, population, estimate in result:
        values = values_by_measure[measure]
        target_rank = math.ceil(quantile_index * len(values) / 12)
        rank_tolerance = 0.001 * len(values) + 1
        assert population == len(values)
        assert estimate in values
        assert bisect_left(values, estimate) + 1 - rank_tolerance <= target_rank
        assert target_rank <= bisect_right(values, estimate) + rank_tolerance
