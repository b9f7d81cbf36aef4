"""Validate, parse and profile raw feature lines (unquoted CSV, one field per attribute)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelode.functions.numbers import is_finite, null_to_zero, quoted
from tunelode.functions.text import DECIMAL_PATTERN, matches, parse_decimal
from tunelode.sources.attributes import (
    COLUMN_TYPES,
    Attribute,
    FeatureSets,
    load_feature_sets,
    build_schema,
)

OK = "ok"

# Matches a number or a missing-value marker: a question mark, NaN or an empty string.
NUMBER_OR_MISSING = rf"{DECIMAL_PATTERN}|\?|NaN|"


def add_validation_status(lines: DataFrame, feature_sets: FeatureSets) -> DataFrame:
    """Add a ``verdict`` column with each line's first validation error, or ``'ok'``.

    In order of precedence, the errors are ``unknown_set``, ``blank``, ``field_count``,
    ``bad_number`` and ``missing_value``. A valid line needs one regex match and is never split.
    """
    statuses = [
        F.when(F.col("feature_set") == name, _validation_status(attributes))
        for name, attributes in feature_sets.items()
    ]
    return lines.withColumn("verdict", F.coalesce(*statuses, F.lit("unknown_set")))


def to_typed_rows(
    lines: DataFrame, attributes: Sequence[Attribute], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse one feature set's validated lines into typed columns, retaining those in ``keep``."""
    cast_exprs = [
        f"try_cast(get(_fields, {i}) AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for i, field in enumerate(build_schema(attributes))
    ]
    return lines.select(*keep, _fields().alias("_fields")).selectExpr(
        *keep, *cast_exprs
    )


def profile_attributes(lines: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return each attribute's type, valid value count and range, and its set's line count.

    A valid value is non-empty text or a finite number. Blank lines are excluded, and all feature
    sets are profiled in one pass.
    """
    type_cases = [
        F.when(F.upper("attr_type") == name, column_type.simpleString())
        for name, column_type in COLUMN_TYPES.items()
    ]
    position = (
        F.row_number().over(Window.partitionBy("feature_set").orderBy("line_no")) - 1
    )
    attributes = attributes.withColumn("column_type", F.coalesce(*type_cases))
    # Fail fast on unknown types: loading the first such attribute raises an error naming it.
    load_feature_sets(attributes.filter(F.isnull("column_type")).limit(1))
    attributes = attributes.withColumn("position", position)
    finite_number = F.when(is_finite("number"), F.col("number"))
    field_stats = (
        lines.filter(~_is_blank())
        .select("feature_set", F.posexplode(_fields()).alias("position", "text"))
        .withColumn("number", parse_decimal(F.col("text")))
        .groupBy("feature_set", "position")
        .agg(
            F.count("*").alias("fields"),
            F.count_if(F.col("text") != "").alias("texts"),
            F.count(finite_number).alias("numbers"),
            F.min(finite_number).alias("minimum"),
            F.max(finite_number).alias("maximum"),
        )
    )
    is_numeric = F.col("column_type") == "double"
    return attributes.join(field_stats, ["feature_set", "position"], "left").select(
        "feature_set",
        "line_no",
        "attr_name",
        "column_type",
        # Every line has a first field, so a set's largest per-position count is its line count.
        null_to_zero(F.expr("max(fields) OVER (PARTITION BY feature_set)")).alias(
            "line_count"
        ),
        null_to_zero(
            F.when(is_numeric, F.col("numbers")).otherwise(F.col("texts"))
        ).alias("filled"),
        F.when(is_numeric, F.col("minimum")).alias("minimum"),
        F.when(is_numeric, F.col("maximum")).alias("maximum"),
    )


def _validation_status(attributes: Sequence[Attribute]) -> Column:
    return (
        F.when(_is_blank(), "blank")
        .when(_fields_match(attributes, number=DECIMAL_PATTERN, text="[^,]+"), OK)
        .when(
            _fields_match(attributes, number=NUMBER_OR_MISSING, text="[^,]*"),
            "missing_value",
        )
        .when(F.size(_fields()) == len(attributes), "bad_number")
        .otherwise("field_count")
    )


def _fields_match(attributes: Sequence[Attribute], number: str, text: str) -> Column:
    """Check that a line has exactly one field per attribute, each matching its type's pattern."""
    runs = groupby(number if attribute.is_numeric else text for attribute in attributes)
    # Consecutive fields of one type share a quantified group to keep the regex short for wide sets.
    line_pattern = "".join(
        f"(?>(?:{pattern}),){{{len(list(run))}}}" for pattern, run in runs
    )
    return matches(F.concat("line_text", F.lit(",")), line_pattern)


def _fields() -> Column:
    return F.split("line_text", ",")


def _is_blank() -> Column:
    return F.coalesce(F.trim("line_text") == "", F.lit(True))
