"""Tests for schemas derived from attribute files and the tables written with them."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.types import DoubleType

from tests.odd_tables import write_tables
from tests.support import assert_rows_equal
from tunelode.operators.feature_lines import add_validation_status
from tunelode.plans.feature_sets import profile_feature_sets, validate_feature_lines
from tunelode.session import create_small_dataframe
from tunelode.sources.attributes import Attribute, read_with_attributes
from tunelode.sources.delimited import read_delimited
from tunelode.sources.tables import InvalidInputError


def test_schema_is_derived_from_attribute_file(spark, tmp_path):
    (tmp_path / "attributes.csv").write_bytes(
        b'z std.dev,numeric\r\n"a, name",STRING\r\n\r\n'
    )
    (tmp_path / "data.csv").write_text("1.5,'x'\n?,?\n")
    df = read_with_attributes(
        spark, str(tmp_path / "attributes.csv"), str(tmp_path / "data.csv")
    )
    assert df.dtypes == [("z std.dev", "double"), ("a, name", "string")]
    assert_rows_equal(df, [(1.5, "'x'"), (None, "?")])


def test_unknown_attribute_type_raises(spark, tmp_path):
    data_dir = write_tables(tmp_path, feature_attributes=[("set", 1, "when", "DATE")])
    with pytest.raises(InvalidInputError, match="unknown type 'DATE'"):
        profile_feature_sets(spark, data_dir)


def test_validation_supports_thousands_of_attributes(spark):
    attributes = [Attribute(n, f"c{n}", DoubleType()) for n in range(5000)]
    rows = [("wide", "1.5," * 4999 + suffix) for suffix in ("2", "?", "x", "2,3")]
    lines = create_small_dataframe(spark, rows, "feature_set string, line_text string")
    statuses = [
        row.verdict
        for row in add_validation_status(lines, {"wide": attributes}).collect()
    ]
    assert statuses == ["ok", "missing_value", "bad_number", "field_count"]


def test_each_line_is_routed_to_typed_table_or_quarantine(spark, odd_dir, tmp_path):
    validated_rows = validate_feature_lines(spark, odd_dir, str(tmp_path)).collect()

    table = spark.read.parquet(str(tmp_path / "tables" / "set-..%2Fb"))
    assert table.dtypes == [
        ("name_4", "string"),
        ("Name_10", "double"),
        ("std.dev 1", "double"),
    ]
    numbers = [1.0, -2.5, 0.5, 3.0, 0.001, 4.0, math.inf]
    assert_rows_equal(
        table, [("?", 1.0, 2.0), *(("x", number, 7.0) for number in numbers)]
    )
    assert len(list((tmp_path / "tables").iterdir())) == 3

    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert "line_text" in quarantine.columns
    assert_rows_equal(
        quarantine.drop("line_text"),
        [row for row in validated_rows if row.verdict != "ok"],
    )

    counts = Counter((row.feature_set, row.verdict) for row in validated_rows)
    reported = read_delimited(spark, str(tmp_path / "verdict_counts"), header=True)
    assert_rows_equal(
        reported, [(*group, str(line_count)) for group, line_count in counts.items()]
    )
