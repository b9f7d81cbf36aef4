"""Job registry, output directory handling and shared input readers."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tunelode.operators.cleaning import (
    ACCEPTED_LAYOUT,
    MISMATCH_LAYOUT,
    parse_fixed_width,
)
from tunelode.operators.examples import (
    join_genre_labels,
    get_complete_vectors,
    get_valid_labels,
)
from tunelode.session import scratch_path
from tunelode.sources.filesystem import create_file, require_paths_absent
from tunelode.sources.tables import read_table

logger = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}

REPORT_FILE = "report.json"


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name."""
    JOBS[function.__name__] = function
    return function


class Output:
    """A job's output directory, which defaults to a new path in the shared scratch directory.

    Fails fast if the directory already contains a report from a completed run.
    """

    def __init__(self, spark: SparkSession, folder: str | None) -> None:
        self.spark = spark
        self.folder = folder or scratch_path(spark, "job")
        require_paths_absent(spark, self.path(REPORT_FILE))

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output directory."""
        return f"{self.folder}/{name}"

    def report(self, **metrics: object) -> None:
        """Log the run's metrics and write them to ``report.json``."""
        logger.info("%s: %s", self.folder, json.dumps(metrics, ensure_ascii=False))
        create_file(
            self.spark, self.path(REPORT_FILE), json.dumps(metrics, indent=2) + "\n"
        )


def read_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the suspected mismatches as ``(line_id, song_id, track_id)``."""
    return parse_fixed_width(
        read_table(spark, data_dir, "mismatch_lines"), MISMATCH_LAYOUT
    )


def read_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually accepted pairs as ``(line_id, song_id, track_id)``."""
    return parse_fixed_width(
        read_table(spark, data_dir, "accepted_lines"), ACCEPTED_LAYOUT
    )


def read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete audio feature vectors as ``(track_id, features)``."""
    return get_complete_vectors(read_table(spark, data_dir, "audio_features"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels that are valid for training as ``(track_id, genre)``."""
    genres = read_table(spark, data_dir, "track_genres")
    return get_valid_labels(genres, read_mismatches(spark, data_dir))


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read complete feature vectors joined to valid labels as ``(track_id, genre, features)``."""
    return join_genre_labels(
        read_vectors(spark, data_dir), read_labels(spark, data_dir)
    )
