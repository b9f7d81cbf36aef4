"""Inventory jobs for archived data deliveries. Each restores the directory tree and scans it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelode.operators.inventory import (
    aggregate_by_dataset,
    aggregate_by_folder,
    aggregate_file_tree,
)
from tunelode.plans.base import Output, job
from tunelode.sources.delimited import export_csv
from tunelode.sources.file_tree import (
    count_lines,
    list_data_files,
    restore_tree,
    build_file_inventory,
    walk_tree,
)
from tunelode.sources.filesystem import qualify_path
from tunelode.sources.tables import read_table


def restore_archive(spark: SparkSession, data_dir: str, output: Output) -> str:
    """Restore the archived files byte for byte under ``tree`` and return that path."""
    root = output.path("tree")
    restore_tree(read_table(spark, data_dir, "archive_files"), root)
    return root


def inventory_folder(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """List all files and folders under ``folder`` with their sizes and line counts.

    Hidden and empty entries are included. The result is written as CSV to ``listing``, which must
    be outside ``folder``.
    """
    output = Output(spark, output_dir)
    if qualify_path(spark, output.path("listing")).startswith(
        f"{qualify_path(spark, folder)}/"
    ):
        raise ValueError(f"the report can't be written inside {folder}")
    totals = aggregate_file_tree(count_lines(walk_tree(spark, folder), folder))
    return export_csv(totals, output.path("listing"), header=True)


@job
def inventory_existing_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every folder and file, including hidden, empty and partially copied ones."""
    output = Output(spark, output_dir)
    return inventory_folder(
        spark, restore_archive(spark, data_dir, output), output.folder
    )


@job
def archive_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every data file with its dataset, depth, size on disk and line count.

    The listing is written as CSV to ``inventory``.
    """
    output = Output(spark, output_dir)
    inventory = build_file_inventory(spark, restore_archive(spark, data_dir, output))
    return export_csv(inventory, output.path("inventory"), header=True)


@job
def dataset_line_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the files and records in each dataset, across compressed and uncompressed files.

    The totals are written as CSV to ``line_counts``.
    """
    output = Output(spark, output_dir)
    totals = aggregate_by_dataset(
        build_file_inventory(spark, restore_archive(spark, data_dir, output))
    )
    return export_csv(totals, output.path("line_counts"), header=True)


@job
def folder_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each folder's recursive data file count and size on disk; the root is ``.``."""
    root = restore_archive(spark, data_dir, Output(spark, output_dir))
    return aggregate_by_folder(list_data_files(spark, root))


FOLDER_SIZES_SQL = """
WITH data_files AS (
    SELECT string_split(file_path, '/') AS segments, octet_length(payload) AS bytes
    FROM archive_files
    WHERE octet_length(payload) > 0 AND NOT regexp_matches(file_path, '(^|/)[_.]')
), ancestors AS (SELECT *, unnest(range(len(segments)))::INTEGER AS depth FROM data_files)
SELECT if(depth = 0, '.', array_to_string(segments[1:depth], '/')) AS folder, depth,
    count(*) AS files, sum(bytes)::BIGINT AS bytes
FROM ancestors GROUP BY ALL
"""
