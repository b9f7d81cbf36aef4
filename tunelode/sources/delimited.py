"""Readers and writers for CSV, TSV and plain text. Writers fail if the output path exists."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tunelode.functions.numbers import quoted
from tunelode.sources.filesystem import literal_path, require_paths_absent

TAB = "\t"
# At the very start of a file, readers treat this character as a BOM and strip it.
BYTE_ORDER_MARK = "\ufeff"

# Quotes are doubled as in RFC 4180, and whitespace is preserved. Null is written as an empty field
# and the empty string as a pair of quotes.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty string as null when `nullValue` is the empty string. With a sentinel
# that never occurs in the data, only unquoted empty fields are null.
UNUSED_NULL_MARKER = "\0null\0"

# Each file is read back by a single task, so cap its size to avoid stragglers.
MAX_RECORDS_PER_FILE = 2_000_000


def write_delimited(
    df: DataFrame, path: str, sep: str = ",", header: bool = False
) -> None:
    """Write ``df`` as delimited files. Sort order is preserved across files, in file name order."""
    require_paths_absent(df.sparkSession, path)
    if header or not isinstance(df.schema[0].dataType, StringType):
        writer = df.write.options(**CSV_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE)
        writer.csv(path, sep=sep, header=header, lineSep="\n")
    else:
        # These files start with a string value, and Spark can't be told to quote a leading BOM.
        lines = df.select(
            F.concat_ws(sep, *(_format_field(name, sep) for name in df.columns))
        )
        lines.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).text(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = ",",
    header: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read delimited files without schema inference; malformed numbers become null.

    With a header and no schema, every column is a string. With both, a header that doesn't match
    the schema is an error.

    By default any line ending terminates a row, so an unbalanced quote can't affect other rows and
    large files are splittable. Blank rows are skipped. Set ``multiline`` to round-trip the output
    of ``write_delimited`` exactly, including embedded line breaks; each file is then parsed by a
    single task.
    """
    if schema is None and not header:
        raise ValueError("files without a header need a schema")
    reader = spark.read.options(
        **CSV_OPTIONS, nullValue=UNUSED_NULL_MARKER, enforceSchema=False
    )
    if multiline:
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.csv(literal_path(path), schema=schema, sep=sep, header=header)


def read_delivery(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str,
    exported: bool = False,
) -> DataFrame:
    """Read headerless files with ``split_fields``, or as CSV if ``exported`` by this module."""
    if exported:
        return read_delimited(spark, path, schema, sep, multiline=True)
    return split_fields(read_lines(spark, path), schema, sep)


def split_fields(lines: DataFrame, schema: StructType | str, sep: str) -> DataFrame:
    """Parse each non-blank line into a typed row, splitting on every separator.

    Quotes are treated as literal characters. Missing, empty and malformed fields become null, and
    extra fields are ignored.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = F.split("line_text", re.escape(sep), len(schema) + 1).alias("_fields")
    columns = [
        f"try_cast(nullif(get(_fields, {i}), '') AS {f.dataType.simpleString()}) {quoted(f.name)}"
        for i, f in enumerate(schema)
    ]
    return (
        lines.filter(F.col("line_text").rlike(r"[^ \t]"))
        .select(fields)
        .selectExpr(*columns)
    )


def export_csv(df: DataFrame, path: str, header: bool = False) -> DataFrame:
    """Write ``df`` as CSV and read it back with its original schema."""
    write_delimited(df, path, header=header)
    return read_delimited(
        df.sparkSession, path, df.schema, header=header, multiline=True
    )


def write_lines(lines: DataFrame, path: str, packed: bool = False) -> None:
    """Write the non-null ``line_text`` values as text files, gzip-compressed if ``packed``."""
    require_paths_absent(lines.sparkSession, path)
    text = F.col("line_text")
    # Each partition is one file. If it starts with a BOM, prepend another for readers to strip.
    is_first = F.monotonically_increasing_id() % 2**33 == 0
    extra_bom = F.when(is_first & text.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK)
    output = lines.filter(text.isNotNull()).select(F.concat_ws("", extra_bom, text))
    output.write.option("maxRecordsPerFile", 0).text(
        path, compression="gzip" if packed else "none"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all compressed and plain text files under ``path`` into a ``line_text`` column."""
    lines = spark.read.text(literal_path(path), recursiveFileLookup=True)
    return lines.select(F.col("value").alias("line_text"))


def _format_field(column_name: str, sep: str) -> Column:
    """Format a column as a CSV field, quoted and escaped to match ``CSV_OPTIONS``."""
    text = F.col(quoted(column_name)).cast("string")
    needs_quotes = text.rlike(rf'\A\z|\A{BYTE_ORDER_MARK}|["\r\n]|{re.escape(sep)}')
    quoted_text = F.concat(
        F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.when(needs_quotes, quoted_text).otherwise(F.coalesce(text, F.lit("")))
