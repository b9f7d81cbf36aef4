"""Jobs that validate, profile and export feature sets whose schemas come from attribute files."""

from __future__ import annotations

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelode.operators.feature_lines import (
    OK,
    add_validation_status,
    profile_attributes,
    to_typed_rows,
)
from tunelode.plans.base import Output, job
from tunelode.plans.shared_sql import COMPONENT_LIST
from tunelode.session import materialize, run_concurrently
from tunelode.sources.attributes import (
    FeatureSets,
    load_feature_sets,
    read_with_attributes,
    write_attribute_file,
)
from tunelode.sources.delimited import write_delimited
from tunelode.sources.tables import read_table

RHYTHM = "rhythm"

_DECIMAL_PATTERN_LITERAL = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


@job
def validate_feature_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each raw line against its feature set's schema and return its status.

    Writes valid lines to one typed table per feature set (``tables/set-<name>``), invalid lines
    with their raw text to ``quarantine``, and line counts per set and status to ``verdict_counts``.
    """
    output = Output(spark, output_dir)
    feature_sets = _read_feature_sets(spark, data_dir)
    validated = materialize(
        add_validation_status(
            read_table(spark, data_dir, "feature_lines"), feature_sets
        )
    )
    is_valid = F.col("verdict") == OK

    def write_table(name: str) -> None:
        lines = validated.filter(is_valid & (F.col("feature_set") == name))
        path = output.path(f"tables/set-{quote(name, safe='')}")
        to_typed_rows(lines, feature_sets[name]).write.parquet(path)

    counts = validated.groupBy("feature_set", "verdict").agg(
        F.count("*").alias("lines")
    )
    run_concurrently(
        spark,
        [
            *(partial(write_table, name) for name in feature_sets),
            lambda: validated.filter(~is_valid).write.parquet(
                output.path("quarantine")
            ),
            lambda: write_delimited(counts, output.path("verdict_counts"), header=True),
        ],
    )
    return validated.select("line_id", "feature_set", "verdict")


VALIDATE_FEATURE_LINES_SQL = f"""
WITH layouts AS (
    SELECT feature_set, list(upper(attr_type) = 'NUMERIC' ORDER BY line_no) AS is_numeric
    FROM feature_attributes GROUP BY feature_set
), lines AS (
    SELECT *, string_split(line_text, ',') AS fields
    FROM feature_lines LEFT JOIN layouts USING (feature_set)
), inspected AS (
    SELECT *, list_filter(
        fields, lambda field, i: is_numeric[i] AND NOT regexp_full_match(field, {_DECIMAL_PATTERN_LITERAL})
    ) AS unread
    FROM lines
)
SELECT line_id, feature_set, CASE
    WHEN is_numeric IS NULL THEN 'unknown_set'
    WHEN trim(coalesce(line_text, ''), ' ') = '' THEN 'blank'
    WHEN len(fields) <> len(is_numeric) THEN 'field_count'
    WHEN NOT list_has_all(['', '?', 'NaN'], unread) THEN 'bad_number'
    WHEN len(unread) > 0 OR list_contains(fields, '') THEN 'missing_value'
    ELSE 'ok' END AS verdict
FROM inspected
"""


@job
def profile_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, completeness and value range of each column in every feature set."""
    lines = read_table(spark, data_dir, "feature_lines")
    return profile_attributes(lines, read_table(spark, data_dir, "feature_attributes"))


PROFILE_FEATURE_SETS_SQL = f"""
WITH attributes AS (
    SELECT *, if(upper(attr_type) = 'NUMERIC', 'double', 'string') AS column_type,
        row_number() OVER (PARTITION BY feature_set ORDER BY line_no) AS place
    FROM feature_attributes
), lines AS (SELECT * FROM feature_lines WHERE trim(line_text, ' ') <> ''),
fields AS (
    SELECT *, string_split(line_text, ',')[place] AS field,
        CASE WHEN column_type = 'double' AND regexp_full_match(field, {_DECIMAL_PATTERN_LITERAL})
            THEN try_cast(field AS DOUBLE) END AS number
    FROM attributes LEFT JOIN lines USING (feature_set)
)
SELECT feature_set, line_no, attr_name, column_type, count(line_id) AS line_count,
    count(*) FILTER (if(column_type = 'double', isfinite(number), field <> '')) AS filled,
    min(number) FILTER (isfinite(number)) AS minimum,
    max(number) FILTER (isfinite(number)) AS maximum
FROM fields GROUP BY ALL
"""


@job
def export_rhythm_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the audio features as headerless CSV with an attribute file, then read them back.

    The output uses the feature set interchange format: ``features`` and ``attributes.csv``.
    """
    output = Output(spark, output_dir)
    attribute_path = output.path("attributes.csv")
    data_path = output.path("features")
    attributes = _read_feature_sets(spark, data_dir)[RHYTHM]
    audio_features = read_table(spark, data_dir, "audio_features")
    write_delimited(audio_features.select([a.name for a in attributes]), data_path)
    write_attribute_file(spark, attributes, attribute_path)
    return read_with_attributes(spark, attribute_path, data_path, exported=True)


EXPORT_RHYTHM_FEATURES_SQL = (
    f"SELECT {COMPONENT_LIST}, instance_name FROM audio_features"
)


def _read_feature_sets(spark: SparkSession, data_dir: str) -> FeatureSets:
    return load_feature_sets(read_table(spark, data_dir, "feature_attributes"))
