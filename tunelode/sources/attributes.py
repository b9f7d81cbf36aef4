"""Feature set schemas, defined by attribute files with one column name and type per line."""

from __future__ import annotations

import csv
import io
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from tunelode.sources.delimited import CSV_OPTIONS, read_delivery
from tunelode.sources.filesystem import create_file, literal_path
from tunelode.sources.tables import InvalidInputError

# Maps attribute type names (matched case-insensitively) to Spark data types.
COLUMN_TYPES = {"NUMERIC": DoubleType(), "STRING": StringType()}

# Attributes are collected to the driver to build schemas, so reject implausibly large inputs.
MAX_ATTRIBUTES = 100_000


@dataclass(frozen=True)
class Attribute:
    """A column definition in a feature set."""

    line_no: int
    name: str
    column_type: DataType

    @property
    def is_numeric(self) -> bool:
        return self.column_type == DoubleType()


FeatureSets = dict[str, list[Attribute]]


def load_feature_sets(attributes: DataFrame) -> FeatureSets:
    """Collect each feature set's attributes in column order, raising on an unknown type."""
    column_defs = attributes.select("feature_set", "line_no", "attr_name", "attr_type")
    rows = column_defs.take(MAX_ATTRIBUTES + 1)
    if len(rows) > MAX_ATTRIBUTES:
        raise InvalidInputError(f"there are more than {MAX_ATTRIBUTES} attributes")
    feature_sets = defaultdict(list)
    for feature_set, line_no, name, type_name in sorted(rows, key=lambda row: row[:2]):
        column_type = COLUMN_TYPES.get((type_name or "").upper())
        if column_type is None:
            raise InvalidInputError(
                f"{feature_set}: {name!r} has the unknown type {type_name!r}"
            )
        feature_sets[feature_set].append(Attribute(line_no, name, column_type))
    return dict(feature_sets)


def build_schema(attributes: Sequence[Attribute]) -> StructType:
    """Build a feature set's schema, appending line numbers to case-insensitive duplicate names."""
    name_counts = Counter(attribute.name.lower() for attribute in attributes)
    schema = StructType()
    for attribute in attributes:
        suffix = (
            "" if name_counts[attribute.name.lower()] == 1 else f"_{attribute.line_no}"
        )
        schema.add(attribute.name + suffix, attribute.column_type)
    return schema


def write_attribute_file(
    spark: SparkSession, attributes: Sequence[Attribute], path: str
) -> None:
    """Write the attribute file for a feature set."""
    type_names = {column_type: name for name, column_type in COLUMN_TYPES.items()}
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        (a.name, type_names[a.column_type]) for a in attributes
    )
    create_file(spark, path, buffer.getvalue())


def read_attribute_file(spark: SparkSession, path: str, feature_set: str) -> DataFrame:
    """Parse a file into attribute table rows, reading it whole to preserve line order."""
    text = spark.read.text(literal_path(path), wholetext=True)
    lines = text.select(
        F.posexplode(F.split("value", r"\r\n|\r|\n")).alias("position", "line")
    )
    fields = F.from_csv("line", "attr_name string, attr_type string", CSV_OPTIONS)
    return (
        lines.filter(F.trim("line") != "")
        .select(
            (F.col("position") + 1).cast("bigint").alias("line_no"),
            fields.alias("fields"),
        )
        .select(F.lit(feature_set).alias("feature_set"), "line_no", "fields.*")
    )


def load_attribute_file(spark: SparkSession, path: str) -> list[Attribute]:
    """Load the attributes from a file in column order."""
    feature_sets = load_feature_sets(read_attribute_file(spark, path, path))
    if not feature_sets:
        raise InvalidInputError(f"{path} lists no attributes")
    return feature_sets[path]


def read_with_attributes(
    spark: SparkSession, attribute_path: str, data_path: str, exported: bool = False
) -> DataFrame:
    """Read feature files with ``read_delivery``, using the schema from their attribute file.

    ``?`` values are read as null.
    """
    schema = build_schema(load_attribute_file(spark, attribute_path))
    return read_delivery(spark, data_path, schema, ",", exported)
