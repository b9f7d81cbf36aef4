"""Summary statistics of the values in a ``features`` array column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelode.functions.numbers import as_array, is_finite
from tunelode.session import create_small_dataframe


def describe_vectors(
    vectors: DataFrame, feature_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Summarize the finite values per group and ``feature``, counting all others as missing.

    The array is exploded in the scan stage, so the number of aggregate expressions doesn't grow
    with the number of features, and only partial aggregates are shuffled.
    """
    finite_value = F.when(is_finite("value"), F.col("value"))
    stats = (
        vectors.select(*by, F.posexplode("features").alias("feature", "value"))
        .withColumn("value", finite_value)
        .groupBy(*by, "feature")
        .agg(
            F.count("value").alias("value_count"),
            F.count_if(F.isnull("value")).alias("missing_count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
        )
    )
    return stats.withColumn("feature", F.get(F.lit(list(feature_names)), "feature"))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run ``describe_vectors`` on scalar columns, returning one row each even for empty input."""
    stats = describe_vectors(df.select(as_array(columns).alias("features")), columns)
    features = create_small_dataframe(df.sparkSession, zip(columns), "feature string")
    return features.join(stats, "feature", "left").fillna(
        0, ["value_count", "missing_count"]
    )
