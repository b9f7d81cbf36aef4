"""Jobs for audio feature profiling, correlation analysis, label coverage, scaling and PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelode.functions.numbers import dot_product
from tunelode.models.features import (
    DEFAULT_PCA_COMPONENTS,
    explained_variance,
    fit_pca,
    fit_scaler,
    transform_features,
)
from tunelode.operators.correlation import correlations, high_pairs
from tunelode.operators.examples import (
    add_share,
    binary_label,
    class_balance,
    get_complete_vectors,
    count_examples,
    index_genres,
    numeric_columns,
    track_coverage,
)
from tunelode.operators.profiling import describe_columns, describe_vectors
from tunelode.plans.base import (
    Output,
    job,
    read_examples,
    read_labels,
    read_mismatches,
    read_vectors,
)
from tunelode.plans.shared_sql import (
    COMPONENT_LIST,
    EXAMPLES_CTE,
    IS_COMPLETE_PREDICATE,
    MEASURED_CTE,
    MISMATCHES_CTE,
)
from tunelode.session import materialize, run_concurrently
from tunelode.sources.delimited import write_delimited
from tunelode.sources.tables import COMPONENTS, read_table

_CELLS_CTE = f"""{MEASURED_CTE},
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, {COMPONENT_LIST} FROM measured),
cells AS (UNPIVOT numbered ON {COMPONENT_LIST} INTO NAME feature VALUE value)"""

# Correlation matrix over a CTE named `series(row_id, feature, value)`.
_CORRELATION_MATRIX_QUERY = f"""names AS (SELECT unnest({list(COMPONENTS)}) AS feature),
defined AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.value, b.value) AS correlation
    FROM series a JOIN series b USING (row_id)
    GROUP BY ALL HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT * FROM (SELECT a.feature AS feature_a, b.feature AS feature_b FROM names a, names b)
LEFT JOIN defined USING (feature_a, feature_b)"""


@job
def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete rows and assemble each track's numeric features into an array."""
    return read_vectors(spark, data_dir)


FEATURE_VECTORS_SQL = f"""
WITH {MEASURED_CTE} SELECT track_id, [{COMPONENT_LIST}] AS features FROM measured
"""


@job
def pearson_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations over the complete feature vectors."""
    return correlations(read_vectors(spark, data_dir), COMPONENTS)


PEARSON_CORRELATIONS_SQL = (
    f"WITH {_CELLS_CTE}, series AS (FROM cells), {_CORRELATION_MATRIX_QUERY}"
)


@job
def spearman_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman rank correlations of the features, which are robust to outliers."""
    return correlations(read_vectors(spark, data_dir), COMPONENTS, method="spearman")


SPEARMAN_CORRELATIONS_SQL = f"""
WITH {_CELLS_CTE}, series AS (
    SELECT row_id, feature, rank() OVER (PARTITION BY feature ORDER BY value)
        + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS value
    FROM cells
), {_CORRELATION_MATRIX_QUERY}
"""


@job
def high_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature pairs with a correlation strictly between 0.7 and 1, in both orders."""
    return high_pairs(pearson_correlations(spark, data_dir))


HIGH_CORRELATION_PAIRS_SQL = f"""
SELECT * FROM ({PEARSON_CORRELATIONS_SQL})
WHERE feature_a <> feature_b AND round(correlation, 9) > 0.7 AND round(correlation, 9) < 1
"""


@job
def redundant_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unique feature pairs with a strong positive or negative correlation."""
    return high_pairs(pearson_correlations(spark, data_dir), absolute=True, unique=True)


REDUNDANT_FEATURE_PAIRS_SQL = f"""
SELECT * FROM ({PEARSON_CORRELATIONS_SQL})
WHERE feature_a < feature_b AND round(abs(correlation), 9) > 0.7 AND round(abs(correlation), 9) < 1
"""


@job
def profile_audio_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each numeric feature and count the features highly correlated with it.

    Writes the full matrix to ``correlations`` and the highly correlated pairs to ``high_pairs``,
    both as CSV.
    """
    output = Output(spark, output_dir)
    audio_features = read_table(spark, data_dir, "audio_features")
    feature_cols = numeric_columns(audio_features)
    matrix = correlations(get_complete_vectors(audio_features), feature_cols).coalesce(
        1
    )
    pairs = high_pairs(matrix)
    run_concurrently(
        spark,
        [
            lambda: write_delimited(matrix, output.path("correlations"), header=True),
            lambda: write_delimited(pairs, output.path("high_pairs"), header=True),
        ],
    )
    pair_counts = pairs.groupBy(F.col("feature_a").alias("feature")).agg(
        F.count("*").cast("int").alias("high_partners")
    )
    profile = describe_columns(audio_features, feature_cols)
    return profile.join(pair_counts, "feature", "left").fillna({"high_partners": 0})


PROFILE_AUDIO_FEATURES_SQL = f"""
WITH finite AS (
    SELECT * FROM (UNPIVOT audio_features ON {COMPONENT_LIST} INTO NAME feature VALUE value)
    WHERE isfinite(value)
), high AS MATERIALIZED ({HIGH_CORRELATION_PAIRS_SQL})
SELECT feature, count(value) AS value_count,
    (SELECT count(*) FROM audio_features) - count(value) AS missing_count,
    avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS minimum, max(value) AS maximum,
    (SELECT count(*) FROM high WHERE feature_a = feature)::INTEGER AS high_partners
FROM (SELECT unnest({list(COMPONENTS)}) AS feature) LEFT JOIN finite USING (feature)
GROUP BY feature
"""


@job
def labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join complete feature vectors to their genres and add a binary Electronic label."""
    return read_examples(spark, data_dir).withColumn("label", binary_label())


LABELLED_EXAMPLES_SQL = f"""
WITH {EXAMPLES_CTE}
SELECT track_id, genre, [{COMPONENT_LIST}] AS features, (genre = 'Electronic')::INTEGER AS label
FROM examples
"""


@job
def genre_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count examples per genre and assign zero-based genre indices by descending frequency."""
    per_track = count_examples(
        read_vectors(spark, data_dir), read_labels(spark, data_dir)
    )
    genres = index_genres(
        per_track.groupBy("genre").agg(F.sum("examples").alias("examples"))
    )
    return add_share(genres).select("genre", "examples", "share", "genre_index")


GENRE_INDEX_SQL = f"""
WITH {EXAMPLES_CTE}
SELECT genre, count(*) AS examples, count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY count(*) DESC, genre)::INTEGER - 1 AS genre_index
FROM examples GROUP BY genre
"""


@job
def electronic_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of Electronic and non-Electronic examples."""
    per_track = count_examples(
        read_vectors(spark, data_dir), read_labels(spark, data_dir)
    )
    return add_share(materialize(class_balance(per_track)))


ELECTRONIC_CLASS_BALANCE_SQL = f"""
WITH {EXAMPLES_CTE}
SELECT (genre = 'Electronic')::INTEGER AS label, count(*) AS examples,
    count(DISTINCT track_id) AS tracks, count(*) / sum(count(*)) OVER () AS share
FROM examples GROUP BY label
"""


@job
def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks by feature, label and mismatch status to show where examples are dropped."""
    return track_coverage(
        read_table(spark, data_dir, "audio_features"),
        read_table(spark, data_dir, "track_genres"),
        read_mismatches(spark, data_dir),
    )


LABEL_COVERAGE_SQL = f"""
WITH {MISMATCHES_CTE}, measured AS (
    SELECT substr(instance_name, 2, 18) AS track_id,
        min(if({IS_COMPLETE_PREDICATE}, 'complete', 'incomplete')) AS features
    FROM audio_features GROUP BY track_id
), labelled AS (
    SELECT track_id, ['none', 'one', 'several'][least(count(DISTINCT genre), 2) + 1] AS genres
    FROM track_genres GROUP BY track_id
), tracks AS (
    SELECT coalesce(features, 'none') AS features, coalesce(genres, 'none') AS genres,
        coalesce(track_id IN (SELECT track_id FROM mismatches), false) AS mismatched
    FROM measured FULL JOIN labelled USING (track_id) WHERE track_id IS NOT NULL
)
SELECT features, genres, mismatched, count(*) AS tracks FROM tracks GROUP BY ALL
"""


@job
def genre_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature statistics per genre to show which features distinguish genres."""
    profile = describe_vectors(read_examples(spark, data_dir), COMPONENTS, by=["genre"])
    return profile.withColumnRenamed("value_count", "examples").drop("missing_count")


GENRE_FEATURE_PROFILE_SQL = f"""
WITH {EXAMPLES_CTE}
SELECT genre, feature, count(*) AS examples, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS minimum, max(value) AS maximum
FROM (UNPIVOT examples ON {COMPONENT_LIST} INTO NAME feature VALUE value) GROUP BY genre, feature
"""


@job
def standardized_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the examples' features to zero mean and unit variance.

    Saves the fitted scaler to ``model`` for use on new data.
    """
    examples = materialize(read_examples(spark, data_dir))
    if examples.isEmpty():
        return examples
    model = fit_scaler(examples)
    model.save(Output(spark, output_dir).path("model"))
    return transform_features(examples, model)


_Z_SCORE_EXPRS = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_samp({name}) OVER (), 0), 0)"
    for name in COMPONENTS
)
STANDARDIZED_FEATURES_SQL = f"""
WITH {EXAMPLES_CTE} SELECT track_id, genre, [{_Z_SCORE_EXPRS}] AS features FROM examples
"""


@job
def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explained variance per principal component of the standardized examples."""
    return explained_variance(read_examples(spark, data_dir), len(COMPONENTS))


@job
def pca_projection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project the standardized examples onto 30 principal components.

    Saves the fitted scaler and PCA model to ``model`` for use on new data. With fewer than two
    examples, no model is fitted and the result is empty.
    """
    examples = materialize(read_examples(spark, data_dir))
    if len(examples.take(2)) < 2:
        projected = examples.limit(0)
    else:
        model = fit_pca(examples)
        model.save(Output(spark, output_dir).path("model"))
        projected = transform_features(examples, model)
    l2_norm = F.sqrt(dot_product("features", "features", DEFAULT_PCA_COMPONENTS))
    component_exprs = [
        f"features[{i}] AS pc_{i + 1}" for i in range(DEFAULT_PCA_COMPONENTS)
    ]
    return projected.withColumn("kept_length", l2_norm).selectExpr(
        "track_id", "genre", "kept_length", *component_exprs
    )
