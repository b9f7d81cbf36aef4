"""Restartable pipeline that builds all prepared tables from the raw tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelode.functions.numbers import all_not_null
from tunelode.operators.activity import total_plays
from tunelode.operators.cleaning import remove_songs, remove_tracks
from tunelode.operators.examples import join_genre_labels, get_complete_vectors
from tunelode.plans.base import Output, job, read_mismatches
from tunelode.plans.shared_sql import EXAMPLES_CTE
from tunelode.session import run_concurrently
from tunelode.sources.commits import CommitLog
from tunelode.sources.filesystem import literal_path
from tunelode.sources.tables import validate_table_schemas, read_table

RAW_TABLES = ("plays", "mismatch_lines", "audio_features", "track_genres")


def read_stage(spark: SparkSession, output_dir: str, stage: str) -> DataFrame:
    """Read the committed output of a ``run_data_preparation`` stage."""
    paths = CommitLog(spark, f"{output_dir}/{stage}").paths()
    if not paths:
        raise FileNotFoundError(f"{output_dir} has no finished stage {stage!r}")
    return spark.read.parquet(literal_path(paths[0]))


@job
def run_data_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw schemas, write each prepared table to its own directory and return row counts.

    Rerunning with the same ``output_dir`` skips committed stages and rebuilds the others, leaving
    any partial output from an interrupted run in place.
    """
    validate_table_schemas(spark, data_dir, RAW_TABLES)
    output = Output(spark, output_dir)
    plays = read_table(spark, data_dir, "plays")
    genres = read_table(spark, data_dir, "track_genres")
    mismatches = read_mismatches(spark, data_dir)

    def run_stage(stage: str, build: Callable[[], DataFrame]) -> DataFrame:
        CommitLog(spark, output.path(stage)).commit(
            0, lambda path: build().write.parquet(path)
        )
        return read_stage(spark, output.folder, stage)

    independent_stages = {
        "features": lambda: read_table(spark, data_dir, "audio_features"),
        "clean_plays": lambda: remove_songs(plays, mismatches),
        "clean_genres": lambda: remove_tracks(genres, mismatches),
        "user_totals": lambda: total_plays(plays, "user_id"),
        "song_totals": lambda: total_plays(plays, "song_id"),
    }
    results = run_concurrently(
        spark, [partial(run_stage, *stage) for stage in independent_stages.items()]
    )
    stage_outputs = dict(zip(independent_stages, results, strict=True))
    vectors = get_complete_vectors(stage_outputs["features"])
    labels = stage_outputs["clean_genres"].filter(all_not_null("genre"))
    stage_outputs["labelled"] = run_stage(
        "labelled", lambda: join_genre_labels(vectors, labels)
    )
    row_counts = [
        df.agg(F.lit(stage).alias("stage"), F.count("*").alias("row_count"))
        for stage, df in stage_outputs.items()
    ]
    return reduce(DataFrame.unionByName, row_counts)


RUN_DATA_PREPARATION_SQL = f"""
WITH {EXAMPLES_CTE}
SELECT 'features' AS stage, count(*) AS row_count FROM audio_features
UNION ALL SELECT 'clean_plays', count(*) FROM plays ANTI JOIN mismatches USING (song_id)
UNION ALL SELECT 'clean_genres', count(*) FROM track_genres ANTI JOIN mismatches USING (track_id)
UNION ALL SELECT 'labelled', count(*) FROM examples
UNION ALL SELECT 'user_totals', count(DISTINCT [user_id]) FROM plays
UNION ALL SELECT 'song_totals', count(DISTINCT [song_id]) FROM plays
"""
