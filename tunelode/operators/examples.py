"""Build training examples by joining complete audio feature vectors to track genre labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tunelode.functions.ids import parse_track_id
from tunelode.functions.numbers import all_finite, as_array, all_not_null, quoted
from tunelode.operators.cleaning import remove_tracks
from tunelode.operators.joins import skew_aware_join
from tunelode.operators.ordering import add_row_numbers

ELECTRONIC = "Electronic"


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric (feature) columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def binary_label(genre_col: str = "genre", positive: str = ELECTRONIC) -> Column:
    """Return 1 where ``genre_col`` exactly equals ``positive``, else 0 (including for nulls)."""
    return F.col(genre_col).eqNullSafe(positive).cast("int")


def assemble_features(measurements: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Assemble the numeric columns into an array and flag rows whose values are all finite.

    Returns ``(*keep, instance_name, features, complete)``.
    """
    # Exploding a single-element array stops Spark from inlining every column into each downstream
    # filter, which would make the generated method too large for the JVM to compile.
    features = F.explode(F.array(as_array(numeric_columns(measurements))))
    assembled = measurements.select(
        *map(quoted, keep), "instance_name", features.alias("features")
    )
    return assembled.withColumn("complete", all_finite("features"))


def get_complete_vectors(measurements: DataFrame) -> DataFrame:
    """Return ``(track_id, features)`` for each measurement whose features are all finite."""
    complete = assemble_features(measurements).filter("complete")
    return complete.select(parse_track_id().alias("track_id"), "features")


def get_valid_labels(genres: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Return ``(track_id, genre)`` rows with no nulls, excluding mismatched tracks."""
    labels = genres.select("track_id", "genre").filter(
        all_not_null("track_id", "genre")
    )
    return remove_tracks(labels, mismatches)


def join_genre_labels(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """Join vectors to labels by track, giving one ``(track_id, genre, features)`` row per pair."""
    return skew_aware_join(vectors, labels, ["track_id"]).select(
        "track_id", "genre", "features"
    )


def get_unlabelled_vectors(vectors: DataFrame, genres: DataFrame) -> DataFrame:
    """Return the vectors that have a track ID but no genre label."""
    return remove_tracks(
        vectors.filter(all_not_null("track_id")), genres.filter(all_not_null("genre"))
    )


def count_examples(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(track_id, genre, examples)``, multiplying counts to avoid a row-level join."""
    vector_counts = vectors.groupBy("track_id").agg(F.count("*").alias("measurements"))
    label_counts = labels.groupBy("track_id", "genre").agg(F.count("*").alias("labels"))
    return label_counts.join(vector_counts, "track_id").select(
        "track_id", "genre", (F.col("measurements") * F.col("labels")).alias("examples")
    )


def index_genres(genre_counts: DataFrame) -> DataFrame:
    """Add a zero-based ``genre_index``, ordered by ``examples`` descending, then by ``genre``."""
    numbered = add_row_numbers(genre_counts, [F.desc("examples"), "genre"])
    return numbered.withColumn("genre_index", F.col("position").cast("int")).drop(
        "position"
    )


def add_share(counts: DataFrame) -> DataFrame:
    """Add ``share``, each row's fraction of the total ``examples``."""
    total = counts.agg(F.sum("examples")).scalar()
    return counts.withColumn("share", F.try_divide("examples", total))


def class_balance(example_counts: DataFrame, positive: str = ELECTRONIC) -> DataFrame:
    """Return ``(label, examples, tracks)`` for the ``positive`` genre versus all others."""
    return example_counts.groupBy(binary_label(positive=positive).alias("label")).agg(
        F.sum("examples").alias("examples"),
        F.count_distinct("track_id").alias("tracks"),
    )


def track_coverage(
    measurements: DataFrame, genres: DataFrame, mismatches: DataFrame
) -> DataFrame:
    """Count tracks by feature completeness, genre cardinality and mismatch status."""
    measured = assemble_features(measurements).select(
        parse_track_id().alias("track_id"), "complete"
    )
    labelled = genres.select("track_id", "genre", F.lit(True).alias("labelled"))
    mismatched = mismatches.select("track_id", F.lit(True).alias("listed"))
    tracks = (
        measured.unionByName(labelled, allowMissingColumns=True)
        .unionByName(mismatched, allowMissingColumns=True)
        .filter(all_not_null("track_id"))
        .groupBy("track_id")
        .agg(
            F.max("complete").alias("complete"),
            (F.min("genre") == F.max("genre")).alias("one_genre"),
            (F.count("complete") + F.count("labelled") > 0).alias("known"),
            (F.count("listed") > 0).alias("mismatched"),
        )
    )

    def flag_to_category(flag_col: str, if_true: str, if_false: str) -> Column:
        return (
            F.when(F.col(flag_col), if_true)
            .when(~F.col(flag_col), if_false)
            .otherwise("none")
        )

    return (
        tracks.filter("known")
        .groupBy(
            flag_to_category("complete", "complete", "incomplete").alias("features"),
            flag_to_category("one_genre", "one", "several").alias("genres"),
            "mismatched",
        )
        .agg(F.count("*").alias("tracks"))
    )
