"""Jobs that ingest third-party file deliveries into tables for downstream jobs.

Lines are split on every delimiter, with no quote handling or whitespace trimming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelode.functions.ids import parse_track_id
from tunelode.functions.text import matches
from tunelode.operators.cleaning import flag_songs
from tunelode.operators.examples import assemble_features, get_valid_labels
from tunelode.operators.feature_lines import OK, add_validation_status, to_typed_rows
from tunelode.operators.joins import skew_aware_join
from tunelode.operators.play_lines import parse_leniently
from tunelode.plans.archive import restore_archive
from tunelode.plans.base import Output, job
from tunelode.plans.cleaning import read_mismatch_files
from tunelode.plans.feature_sets import RHYTHM
from tunelode.session import materialize, run_concurrently
from tunelode.sources.attributes import (
    load_attribute_file,
    load_feature_sets,
    write_attribute_file,
)
from tunelode.sources.delimited import TAB, split_fields, write_lines
from tunelode.sources.file_tree import read_delivered_lines
from tunelode.sources.filesystem import make_folder
from tunelode.sources.tables import SCHEMAS, read_parquet, read_table, table_path

# Dataset directories, relative to the archive root.
PLAY_FOLDER = "listening/counts"
FEATURE_FOLDER = "audio/features/rhythm"
GENRE_FOLDER = "genres"


def import_plays(
    spark: SparkSession,
    plays_folder: str,
    mismatch_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Write delivered plays, excluding mismatched songs, to the ``plays`` table in ``output_dir``.

    Each row keeps its source ``file_path``, relative to ``plays_folder``. Reports the number of
    lines read, removed and kept.
    """
    output = Output(spark, output_dir)
    plays = parse_leniently(
        read_delivered_lines(spark, plays_folder), keep=["file_path"]
    )
    flagged = materialize(flag_songs(plays, read_mismatch_files(spark, mismatch_path)))
    imported = _write_and_reload(
        flagged.filter(~F.col("mismatched")).drop("mismatched"), output, "plays"
    )
    num_read, num_removed = flagged.agg(F.count("*"), F.count_if("mismatched")).first()
    output.report(
        lines_read=num_read,
        lines_removed=num_removed,
        lines_kept=num_read - num_removed,
    )
    return imported


def import_tracks(
    spark: SparkSession,
    features_folder: str,
    attribute_path: str,
    genres_folder: str,
    mismatch_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Write complete feature rows to ``audio_features`` and valid labels to ``track_genres``.

    Returns ``(file_path, track_id, genre, features)`` per feature row and label, with a null genre
    for unlabelled tracks. Reports the number of labelled, unlabelled and rejected lines.
    """
    output = Output(spark, output_dir)
    (audio_features, num_feature_lines), (labels, num_genre_lines) = run_concurrently(
        spark,
        [
            lambda: _import_measurements(features_folder, attribute_path, output),
            lambda: _import_labels(genres_folder, mismatch_path, output),
        ],
    )
    tracks = audio_features.select(parse_track_id().alias("track_id"))
    labelled_tracks = skew_aware_join(tracks, labels, ["track_id"], "left_semi")
    num_complete, num_labelled, num_valid_labels = run_concurrently(
        spark, [tracks.count, labelled_tracks.count, labels.count]
    )
    output.report(
        labelled_lines=num_labelled,
        unlabelled_lines=num_complete - num_labelled,
        unusable_feature_lines=num_feature_lines - num_complete,
        unusable_genre_lines=num_genre_lines - num_valid_labels,
    )
    vectors = assemble_features(audio_features, keep=["file_path"]).withColumn(
        "track_id", parse_track_id()
    )
    examples = skew_aware_join(vectors, labels, ["track_id"], "left", skew_like=tracks)
    return examples.select("file_path", "track_id", "genre", "features")


@job
def clean_delivered_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archive's play files into a typed table, excluding mismatched songs."""
    output = Output(spark, output_dir)
    mismatch_path, plays_folder = _stage_delivery_files(data_dir, output, PLAY_FOLDER)
    return _prefix_file_paths(
        PLAY_FOLDER, import_plays(spark, plays_folder, mismatch_path, output.folder)
    )


@job
def import_delivered_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archive's feature and genre files as labelled examples and unlabelled tracks."""
    output = Output(spark, output_dir)
    mismatch_path, features_dir, genres_dir = _stage_delivery_files(
        data_dir, output, FEATURE_FOLDER, GENRE_FOLDER
    )
    attributes = read_table(spark, data_dir, "feature_attributes")
    rhythm_attributes = load_feature_sets(
        attributes.filter(F.col("feature_set") == RHYTHM)
    )[RHYTHM]
    attribute_path = output.path("raw/attributes.csv")
    write_attribute_file(spark, rhythm_attributes, attribute_path)
    tracks = import_tracks(
        spark, features_dir, attribute_path, genres_dir, mismatch_path, output.folder
    )
    return _prefix_file_paths(FEATURE_FOLDER, tracks)


def _import_measurements(
    folder: str, attribute_path: str, output: Output
) -> tuple[DataFrame, int]:
    """Write complete rows to ``audio_features`` and return them with the input line count."""
    attributes = load_attribute_file(output.spark, attribute_path)
    lines = materialize(read_delivered_lines(output.spark, folder))
    validated = add_validation_status(
        lines.withColumn("feature_set", F.lit(folder)), {folder: attributes}
    )
    typed = to_typed_rows(
        validated.filter(F.col("verdict") == OK), attributes, keep=["file_path"]
    )
    # The last string attribute identifies the track, regardless of its name in the attribute file.
    id_col = [column for column, dtype in typed.dtypes if dtype == "string"][-1]
    renamed = typed.withColumnRenamed(id_col, "instance_name")
    other_cols = [column for column in renamed.columns if column != "instance_name"]
    complete = (
        assemble_features(renamed, keep=other_cols)
        .filter("complete")
        .drop("features", "complete")
    )
    return _write_and_reload(complete, output, "audio_features"), lines.count()


def _import_labels(
    folder: str, mismatch_path: str, output: Output
) -> tuple[DataFrame, int]:
    """Write valid labels to ``track_genres`` and return them with the input line count."""
    lines = materialize(read_delivered_lines(output.spark, folder))
    well_formed_lines = lines.filter(matches(F.col("line_text"), r"[^\t]++\t[^\t]++"))
    genres = split_fields(well_formed_lines, SCHEMAS["track_genres"], TAB)
    labels = get_valid_labels(genres, read_mismatch_files(output.spark, mismatch_path))
    return _write_and_reload(labels, output, "track_genres"), lines.count()


def _write_and_reload(df: DataFrame, output: Output, table: str) -> DataFrame:
    path = table_path(output.folder, table)
    df.write.parquet(path)
    return read_parquet(output.spark, [path], df.schema)


def _stage_delivery_files(data_dir: str, output: Output, *folders: str) -> list[str]:
    """Stage the archive and mismatch list; return the list's path, then the ``folders`` paths."""
    spark = output.spark
    mismatch_path = output.path("raw/mismatches")
    root, _ = run_concurrently(
        spark,
        [
            lambda: restore_archive(spark, data_dir, output),
            lambda: write_lines(
                read_table(spark, data_dir, "mismatch_lines"), mismatch_path
            ),
        ],
    )
    for folder in folders:
        make_folder(spark, f"{root}/{folder}")
    return [mismatch_path, *(f"{root}/{folder}" for folder in folders)]


def _prefix_file_paths(folder: str, df: DataFrame) -> DataFrame:
    return df.withColumn("file_path", F.concat(F.lit(f"{folder}/"), "file_path"))
