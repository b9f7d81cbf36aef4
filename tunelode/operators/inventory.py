"""Aggregations over data file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelode.session import create_small_dataframe
from tunelode.sources.file_tree import FILE, FOLDER, HIDDEN_PATH_PATTERN

ROOT_FOLDER = "."


def aggregate_by_folder(files: DataFrame) -> DataFrame:
    """Return recursive ``(folder, depth, files, bytes)`` totals per folder, including the root."""
    depth = F.col("depth")
    ancestors = files.select(
        "file_path", "bytes", F.explode(F.sequence(F.lit(0), depth - 1)).alias("depth")
    )
    path_prefix = F.array_join(F.slice(F.split("file_path", "/"), 1, depth), "/")
    folder = F.when(depth == 0, ROOT_FOLDER).otherwise(path_prefix)
    return ancestors.groupBy(folder.alias("folder"), "depth").agg(
        F.count("*").alias("files"), F.sum("bytes").alias("bytes")
    )


def aggregate_file_tree(entries: DataFrame) -> DataFrame:
    """Return ``(path, kind, depth, hidden, files, bytes, line_count)`` for each entry and the root.

    ``entries`` is a file listing with line counts. Folder totals are recursive.
    """
    segments = F.split("file_path", "/")
    is_file = F.col("kind") == FILE
    depths = F.explode(F.sequence(F.lit(0), F.size(segments)))
    exploded = entries.withColumn("depth", depths).select(
        F.array_join(F.slice(segments, 1, F.col("depth")), "/").alias("path"),
        F.when(F.col("depth") == F.size(segments), F.col("kind"))
        .otherwise(FOLDER)
        .alias("kind"),
        "depth",
        is_file.cast("long").alias("files"),
        "bytes",
        "line_count",
    )
    root = create_small_dataframe(
        entries.sparkSession, [("", FOLDER, 0, 0, 0, 0)], exploded.schema.toDDL()
    )
    return (
        exploded.union(root)
        .groupBy(
            "path",
            "kind",
            "depth",
            F.col("path").rlike(HIDDEN_PATH_PATTERN).alias("hidden"),
        )
        .agg(*(F.sum(name).alias(name) for name in ("files", "bytes", "line_count")))
        .replace("", ROOT_FOLDER, "path")
    )


def aggregate_by_dataset(inventory: DataFrame) -> DataFrame:
    """Return ``(dataset, files, line_count)`` totals per dataset."""
    return inventory.groupBy("dataset").agg(
        F.count("*").alias("files"), F.sum("line_count").alias("line_count")
    )
