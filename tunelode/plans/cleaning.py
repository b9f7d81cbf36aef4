"""Jobs that load raw plays and genre labels and filter out mismatched songs and tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelode.functions.ids import is_valid_id
from tunelode.functions.numbers import deterministic_uniform
from tunelode.operators.cleaning import (
    MISMATCH_LAYOUT,
    parse_fixed_width,
    compute_removal_impact,
    remove_songs,
    remove_tracks,
    rows_left,
    set_difference,
    get_unaccepted_mismatches,
)
from tunelode.operators.play_lines import parse_leniently
from tunelode.plans.base import Output, job, read_accepted, read_mismatches
from tunelode.plans.shared_sql import ACCEPTED_CTE, MISMATCHES_CTE
from tunelode.session import run_concurrently
from tunelode.sources.delimited import (
    TAB,
    export_csv,
    read_delivery,
    read_lines,
    write_delimited,
    write_lines,
)
from tunelode.sources.tables import SCHEMAS, read_table


def read_mismatch_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a mismatch list from a file or directory as ``(song_id, track_id)``."""
    return parse_fixed_width(read_lines(spark, path), MISMATCH_LAYOUT)


def clean_play_files(
    spark: SparkSession,
    plays_path: str,
    mismatch_path: str,
    output_dir: str | None = None,
    exported: bool = False,
) -> DataFrame:
    """Read plays from TSV files, drop mismatched songs and report the remaining row count.

    Set ``exported`` if this library wrote the files; see ``read_delivery``.
    """
    output = Output(spark, output_dir)
    plays = read_delivery(spark, plays_path, SCHEMAS["plays"], TAB, exported)
    cleaned = remove_songs(plays, read_mismatch_files(spark, mismatch_path))
    output.report(rows_left=cleaned.count())
    return cleaned


def clean_genre_files(
    spark: SparkSession,
    genres_path: str,
    mismatch_path: str,
    output_dir: str | None = None,
    exported: bool = False,
) -> DataFrame:
    """Read labels from TSV files, drop mismatched tracks and export the result to ``genres``."""
    output = Output(spark, output_dir)
    genres = read_delivery(spark, genres_path, SCHEMAS["track_genres"], TAB, exported)
    cleaned = remove_tracks(genres, read_mismatch_files(spark, mismatch_path))
    exported = export_csv(cleaned, output.path("genres"))
    output.report(distinct_tracks=exported.agg(F.count_distinct("track_id")).first()[0])
    return exported


@job
def clean_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage plays as files in the delivery format, then drop plays of mismatched songs."""
    output = Output(spark, output_dir)
    paths = _write_delivery_files(spark, data_dir, "plays", output)
    return clean_play_files(spark, *paths, output.folder, exported=True)


CLEAN_PLAYS_SQL = (
    f"WITH {MISMATCHES_CTE} SELECT * FROM plays ANTI JOIN mismatches USING (song_id)"
)


@job
def clean_genres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage labels as files in the delivery format, then export them without mismatched tracks."""
    output = Output(spark, output_dir)
    paths = _write_delivery_files(spark, data_dir, "track_genres", output)
    return clean_genre_files(spark, *paths, output.folder, exported=True)


CLEAN_GENRES_SQL = f"""
WITH {MISMATCHES_CTE} SELECT * FROM track_genres ANTI JOIN mismatches USING (track_id)
"""


@job
def load_play_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the play feed from compressed and plain text files; malformed fields become null."""
    staging_dir = Output(spark, output_dir).path("raw/play_lines")
    feed = read_table(spark, data_dir, "play_feed")
    should_compress = deterministic_uniform(["line_id"], seed=0) < 0.5
    run_concurrently(
        spark,
        [
            lambda: write_lines(
                feed.filter(should_compress), f"{staging_dir}/packed", packed=True
            ),
            lambda: write_lines(feed.filter(~should_compress), f"{staging_dir}/plain"),
        ],
    )
    return parse_leniently(read_lines(spark, staging_dir))


LOAD_PLAY_LINES_SQL = r"""
WITH lines AS (
    SELECT string_split(line_text, chr(9)) AS fields
    FROM play_feed WHERE regexp_matches(line_text, '[^ \t]')
)
SELECT nullif(fields[1], '') AS user_id, nullif(fields[2], '') AS song_id,
    if(regexp_full_match(fields[3], '[+-]?[0-9]+'), try_cast(fields[3] AS INTEGER), NULL)
        AS play_count
FROM lines
"""


@job
def parse_mismatch_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse song and track IDs from the mismatch and accepted lists and flag well-formed pairs."""
    mismatches = read_mismatches(spark, data_dir).select(
        F.lit("mismatch").alias("list_name"), "*"
    )
    accepted = read_accepted(spark, data_dir).withColumn("list_name", F.lit("accepted"))
    well_formed = is_valid_id(F.col("song_id")) & is_valid_id(F.col("track_id"))
    return mismatches.unionByName(accepted).withColumn("well_formed", well_formed)


PARSE_MISMATCH_LISTS_SQL = """
WITH pairs AS (
    SELECT 'mismatch' AS list_name, line_id,
        substr(line_text, 9, 18) AS song_id, substr(line_text, 28, 18) AS track_id
    FROM mismatch_lines
    UNION ALL
    SELECT 'accepted', line_id, substr(line_text, 11, 18), substr(line_text, 30, 18)
    FROM accepted_lines
)
SELECT *, regexp_full_match(song_id || track_id, '[A-Z0-9]{36}') IS TRUE AS well_formed
FROM pairs
"""


@job
def remove_flagged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop plays of songs in either the mismatch or accepted list (the strictest cleaning rule)."""
    flagged = read_mismatches(spark, data_dir).unionByName(
        read_accepted(spark, data_dir)
    )
    return remove_songs(read_table(spark, data_dir, "plays"), flagged)


REMOVE_FLAGGED_SONGS_SQL = f"""
WITH {MISMATCHES_CTE}, {ACCEPTED_CTE}
SELECT * FROM plays ANTI JOIN mismatches USING (song_id) ANTI JOIN accepted USING (song_id)
"""


@job
def remove_unaccepted_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop plays of mismatched songs, unless all of a song's mismatches were accepted."""
    unaccepted = get_unaccepted_mismatches(
        read_mismatches(spark, data_dir), read_accepted(spark, data_dir)
    )
    return remove_songs(read_table(spark, data_dir, "plays"), unaccepted)


REMOVE_UNACCEPTED_MISMATCHES_SQL = f"""
WITH {MISMATCHES_CTE}, {ACCEPTED_CTE},
doubtful AS (SELECT * FROM mismatches ANTI JOIN accepted USING (song_id, track_id))
SELECT * FROM plays ANTI JOIN doubtful USING (song_id)
"""


@job
def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the remaining and removed play and label rows after each cleaning rule."""
    mismatches = read_mismatches(spark, data_dir)
    play_rules = {
        "plays_matched": mismatches,
        "plays_unflagged": read_accepted(spark, data_dir),
    }
    plays = read_table(spark, data_dir, "plays")
    genres = read_table(spark, data_dir, "track_genres")
    return rows_left(plays, "plays", "song_id", play_rules).unionByName(
        rows_left(genres, "genres", "track_id", {"genres_matched": mismatches})
    )


CLEANING_ROW_COUNTS_SQL = f"""
WITH stages(stage, row_count, source_rows) AS (
    SELECT 'plays', count(*), count(*) FROM plays
    UNION ALL SELECT 'genres', count(*), count(*) FROM track_genres
    UNION ALL
    SELECT 'plays_matched', count(*), (SELECT count(*) FROM plays) FROM ({CLEAN_PLAYS_SQL})
    UNION ALL
    SELECT 'plays_unflagged', count(*), (SELECT count(*) FROM plays)
    FROM ({REMOVE_FLAGGED_SONGS_SQL})
    UNION ALL
    SELECT 'genres_matched', count(*), (SELECT count(*) FROM track_genres) FROM ({CLEAN_GENRES_SQL})
)
SELECT stage, row_count, source_rows - row_count AS removed FROM stages
"""


@job
def matched_genre_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct labelled tracks that are not in the mismatch list."""
    labelled = read_table(spark, data_dir, "track_genres").select("track_id")
    return set_difference(labelled, read_mismatches(spark, data_dir).select("track_id"))


MATCHED_GENRE_TRACKS_SQL = f"""
WITH {MISMATCHES_CTE} SELECT track_id FROM track_genres EXCEPT SELECT track_id FROM mismatches
"""


@job
def mismatch_impact_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rows and plays each affected user loses when mismatched songs are dropped."""
    return compute_removal_impact(
        read_table(spark, data_dir, "plays"), read_mismatches(spark, data_dir)
    )


MISMATCH_IMPACT_BY_USER_SQL = f"""
WITH {MISMATCHES_CTE},
marked AS (SELECT *, song_id IN (SELECT song_id FROM mismatches) AS listed FROM plays)
SELECT user_id, count(*) AS row_count, count(*) FILTER (listed) AS removed_rows,
    coalesce(sum(play_count), 0)::BIGINT AS total_plays,
    coalesce(sum(play_count) FILTER (listed), 0)::BIGINT AS removed_plays,
    removed_plays / nullif(total_plays, 0) AS removed_share
FROM marked WHERE user_id IS NOT NULL GROUP BY user_id HAVING removed_rows > 0
"""


def _write_delivery_files(
    spark: SparkSession, data_dir: str, table: str, output: Output
) -> tuple[str, str]:
    """Write a table and the mismatch list in the delivery format and return their directories."""
    table_path = output.path(f"raw/{table}")
    mismatch_path = output.path("raw/mismatches")
    run_concurrently(
        spark,
        [
            lambda: write_delimited(
                read_table(spark, data_dir, table), table_path, sep=TAB
            ),
            lambda: write_lines(
                read_table(spark, data_dir, "mismatch_lines"), mismatch_path
            ),
        ],
    )
    return table_path, mismatch_path
