"""Compare each job with its reference SQL query on sample, edge-case and empty tables."""

from __future__ import annotations

import sys

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from tunelode.cli import all_jobs

JOBS = all_jobs()
SQL_BY_JOB = {
    name: statement
    for name, function in JOBS.items()
    if (
        statement := getattr(
            sys.modules[function.__module__], f"{name.upper()}_SQL", None
        )
    )
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql_and_avoids_slow_operators_on_sample_tables(
    spark, sample_dir, name
):
    result_df = JOBS[name](spark, sample_dir)
    plan = get_physical_plan(result_df)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan
    assert_matches_sql(result_df, SQL_BY_JOB[name], sample_dir)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql_on_edge_case_tables_without_broadcast_joins(
    spark, odd_dir, name
):
    assert_matches_sql(JOBS[name](spark, odd_dir), SQL_BY_JOB[name], odd_dir)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(JOBS["top_songs_after_cleaning"](spark, sample_dir))
    assert "PushedFilters: [IsNotNull(song_id), IsNotNull(play_count)]" in plan
    assert "ReadSchema: struct<song_id:string,play_count:int>" in plan
