"""The input tables: one Parquet file or directory per table, named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunelode.sources.filesystem import literal_path

COMPONENTS = tuple(f"component_{i}" for i in range(1, 61))

SCHEMAS = {
    "plays": "user_id string, song_id string, play_count int",
    "play_feed": (
        "line_id bigint, received_at timestamp_ntz, played_at timestamp_ntz, line_text string"
    ),
    "mismatch_lines": "line_id bigint, line_text string",
    "accepted_lines": "line_id bigint, line_text string",
    "audio_features": ", ".join(
        ["instance_name string", *(f"{c} double" for c in COMPONENTS)]
    ),
    "feature_attributes": "feature_set string, line_no bigint, attr_name string, attr_type string",
    "feature_lines": "line_id bigint, feature_set string, line_text string",
    "track_genres": "track_id string, genre string",
    "genre_audits": "track_id string, tagger string, true_genre string, predicted_genre string",
    "trial_scores": "user_id string, song_id string, rating double, prediction double",
    "trial_lists": "user_id string, recommendations array<struct<song_id: string, score: double>>",
    "archive_files": "file_path string, payload binary",
}


class InvalidInputError(ValueError):
    """Raised when an input is missing or doesn't match its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(
    spark: SparkSession, paths: Iterable[str], schema: StructType | str
) -> DataFrame:
    """Read zero or more Parquet files or directories with the given schema."""
    return spark.read.schema(schema).parquet(*map(literal_path, paths))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet(spark, [table_path(data_dir, name)], SCHEMAS[name])


def validate_table_schemas(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> None:
    """Check tables against their declared schemas, raising one error that lists all mismatches."""
    errors = [
        error for name in names for error in _find_schema_errors(spark, data_dir, name)
    ]
    if errors:
        raise InvalidInputError("; ".join(errors))


def _find_schema_errors(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    try:
        actual = dict(
            spark.read.parquet(literal_path(table_path(data_dir, name))).dtypes
        )
    except AnalysisException as error:
        return [f"{name} can't be read ({error.getCondition()})"]
    expected = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[name])
    }
    return [
        f"{name}.{column} should be {expected_type} but is {actual.get(column, 'missing')}"
        for column, expected_type in expected.items()
        if actual.get(column) != expected_type
    ]
