"""Jobs that evaluate an external recommender's scores and served lists from a listening trial."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelode.operators.ordering import top_rows
from tunelode.operators.popularity import song_exposure
from tunelode.operators.ranking import (
    add_liked_labels,
    explode_recommendations,
    join_true_ratings,
    build_ranked_lists,
    build_ranked_pages,
    top_with_ties,
    filter_valid_scores,
)
from tunelode.operators.ranking_metrics import (
    average_precision,
    discounted_gains,
    errors_by_familiarity,
    mean_average_precision,
    normalized_gain,
    pooled_precision,
)
from tunelode.plans.base import Output, job
from tunelode.sources.delimited import export_csv
from tunelode.sources.tables import read_table

TOP_RATED_ROWS = 5
COMPARED_LIST_LENGTHS = (3, 5, 10)
COMPARED_THRESHOLDS = (1.5, 3.5)

_SCORED_CTE = """scored AS (
    SELECT *, rank() OVER (PARTITION BY user_id ORDER BY prediction DESC)::INTEGER AS rank,
        row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, song_id, rating DESC)
            AS place
    FROM trial_scores
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND isfinite(rating) AND isfinite(prediction)
)"""

_RECOMMENDED_CTE = """entries AS (
    SELECT user_id, unnest(recommendations, recursive := true) FROM trial_lists
), recommended AS (
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY score DESC, song_id)::INTEGER AS rank,
        song_id, score
    FROM entries WHERE song_id IS NOT NULL AND isfinite(score) QUALIFY rank <= 10
)"""

_JUDGED_CTE = f"""{_RECOMMENDED_CTE}, truth AS (
    SELECT user_id, song_id, max(rating) AS rating
    FROM trial_scores WHERE isfinite(rating) GROUP BY ALL
), judged AS (
    SELECT user_id, rank, song_id, if(rating IS NULL, 0, score) AS pred_rating,
        coalesce(rating, 0) AS true_rating, rating IS NOT NULL AS rated
    FROM recommended LEFT JOIN truth USING (user_id, song_id)
)"""


@job
def save_and_reload_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scored rows to ``scores`` as CSV with headers and reload them with their schema.

    ``read_delimited(spark, path, header=True)`` uses only the header and reads columns as strings.
    """
    path = Output(spark, output_dir).path("scores")
    return export_csv(read_table(spark, data_dir, "trial_scores"), path, header=True)


SAVE_AND_RELOAD_SCORES_SQL = (
    "SELECT user_id, song_id, rating, prediction FROM trial_scores"
)


@job
def top_rated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five scored rows with the highest true rating, along with their predictions."""
    sort_order = [F.desc("rating"), "user_id", "song_id", F.desc("prediction")]
    return top_rows(_read_valid_scores(spark, data_dir), sort_order, TOP_RATED_ROWS)


TOP_RATED_SCORES_SQL = f"""
WITH {_SCORED_CTE}, ordered AS (
    SELECT *, row_number() OVER (ORDER BY rating DESC, user_id, song_id, prediction DESC) AS overall
    FROM scored
)
SELECT overall::INTEGER AS rank, user_id, song_id, rating, prediction
FROM ordered WHERE overall <= 5
"""


@job
def top_predictions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five predictions, including ties, with true and predicted labels."""
    return add_liked_labels(top_with_ties(_read_valid_scores(spark, data_dir)))


TOP_PREDICTIONS_PER_USER_SQL = f"""
WITH {_SCORED_CTE}
SELECT * EXCLUDE (place), (rating >= 1.5)::INTEGER AS true_label,
    (prediction >= 1.5)::INTEGER AS predicted_label,
    (true_label = predicted_label)::INTEGER AS agrees
FROM scored WHERE rank <= 5
"""


@job
def precision_by_k_and_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled precision@k for each combination of k and relevance threshold."""
    scores = _read_valid_scores(spark, data_dir)
    return pooled_precision(scores, COMPARED_LIST_LENGTHS, COMPARED_THRESHOLDS)


PRECISION_BY_K_AND_THRESHOLD_SQL = f"""
WITH {_SCORED_CTE},
grid AS (SELECT k, unnest([1.5, 3.5])::DOUBLE AS threshold FROM unnest([3, 5, 10]) lengths(k))
SELECT k, threshold, count(rank) AS top_rows,
    count(*) FILTER (prediction >= threshold) AS predicted_positives,
    count(*) FILTER (prediction >= threshold AND rating >= threshold) AS true_positives,
    true_positives / nullif(predicted_positives, 0) AS pooled_precision
FROM grid LEFT JOIN scored ON rank <= k GROUP BY k, threshold
"""


@job
def precision_at_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled precision@5: true positives over predicted positives in users' top five."""
    return pooled_precision(_read_valid_scores(spark, data_dir)).drop("k", "threshold")


PRECISION_AT_5_SQL = f"""
SELECT * EXCLUDE (k, threshold) FROM ({PRECISION_BY_K_AND_THRESHOLD_SQL})
WHERE k = 5 AND threshold = 1.5
"""


@job
def user_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision (AP@5) per user, in both the prefix and standard variants."""
    return average_precision(_read_valid_scores(spark, data_dir))


USER_AVERAGE_PRECISION_SQL = f"""
WITH {_SCORED_CTE}, prefixes AS (
    SELECT user_id, place, rating >= 1.5 AS liked,
        avg((liked = (prediction >= 1.5))::INTEGER) OVER so_far AS agreement,
        avg(liked::INTEGER) OVER so_far AS liked_share,
        count(*) FILTER (liked) OVER (PARTITION BY user_id) AS likes
    FROM scored WINDOW so_far AS (PARTITION BY user_id ORDER BY place)
)
SELECT user_id, count(*)::INTEGER AS entries, avg(agreement) AS prefix_ap,
    coalesce(sum(liked_share) FILTER (liked) / least(max(likes), 5), 0) AS standard_ap
FROM prefixes WHERE place <= 5 GROUP BY user_id
"""


@job
def map_at_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean average precision (MAP@5), in both the prefix and standard variants."""
    return mean_average_precision(_read_valid_scores(spark, data_dir))


MAP_AT_5_SQL = f"""
SELECT count(*) AS users, avg(prefix_ap) AS prefix_map, avg(standard_ap) AS standard_map
FROM ({USER_AVERAGE_PRECISION_SQL})
"""


@job
def ranked_song_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's scored songs and true ratings into arrays, highest prediction first."""
    return build_ranked_lists(_read_valid_scores(spark, data_dir))


RANKED_SONG_LISTS_SQL = f"""
WITH {_SCORED_CTE}
SELECT user_id, count(*)::INTEGER AS entries,
    list(song_id ORDER BY place) AS songs, list(rating ORDER BY place) AS ratings
FROM scored GROUP BY user_id
"""


@job
def ranked_song_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's ranked list into pages of 100 entries to bound the row size."""
    return build_ranked_pages(_read_valid_scores(spark, data_dir))


RANKED_SONG_PAGES_SQL = f"""
WITH {_SCORED_CTE}
SELECT user_id, (place + 99) // 100 AS page, count(*)::INTEGER AS entries,
    list(song_id ORDER BY place) AS songs, list(rating ORDER BY place) AS ratings
FROM scored GROUP BY user_id, page
"""


@job
def rank_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each recommendation list into its top ten entries, ranked by descending score."""
    return explode_recommendations(read_table(spark, data_dir, "trial_lists"))


RANK_RECOMMENDATIONS_SQL = f"WITH {_RECOMMENDED_CTE} SELECT * FROM recommended"


@job
def judge_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join true ratings to each user's top ten recommendations and write CSV to ``judged``."""
    path = Output(spark, output_dir).path("judged")
    return export_csv(
        _read_recommendations_with_ratings(spark, data_dir), path, header=True
    )


JUDGE_RECOMMENDATIONS_SQL = f"WITH {_JUDGED_CTE} SELECT * FROM judged"


@job
def user_dcg_at_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discounted cumulative gain (DCG@10) for each user's recommendations."""
    return discounted_gains(_read_recommendations_with_ratings(spark, data_dir))


USER_DCG_AT_10_SQL = f"""
WITH {_JUDGED_CTE}, reordered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY true_rating DESC) AS ideal_rank
    FROM judged
)
SELECT user_id, count(*)::INTEGER AS entries, sum(true_rating / log2(rank + 1)) AS dcg,
    sum(pred_rating / log2(rank + 1)) AS predicted_dcg,
    sum(true_rating / log2(ideal_rank + 1)) AS ideal_dcg,
    if(ideal_dcg = 0, 0, dcg / ideal_dcg) AS ndcg
FROM reordered GROUP BY user_id
"""


@job
def ndcg_at_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normalized discounted cumulative gain (NDCG@10) aggregated over all users."""
    return normalized_gain(_read_recommendations_with_ratings(spark, data_dir))


NDCG_AT_10_SQL = f"""
SELECT count(*) AS users, coalesce(sum(dcg), 0) AS total_dcg,
    coalesce(sum(ideal_dcg), 0) AS total_ideal_dcg, sum(dcg) / nullif(sum(ideal_dcg), 0) AS ndcg,
    sum(predicted_dcg) / nullif(sum(ideal_dcg), 0) AS predicted_gain_ndcg,
    avg(gains.ndcg) AS mean_user_ndcg
FROM ({USER_DCG_AT_10_SQL}) gains
"""


@job
def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prediction coverage and RMSE for cold-start versus known users and songs."""
    scores = read_table(spark, data_dir, "trial_scores")
    return errors_by_familiarity(scores, read_table(spark, data_dir, "plays"))


COLD_START_REPORT_SQL = """
WITH marked AS (
    SELECT *, coalesce(user_id IN (SELECT user_id FROM plays), false) AS user_known,
        coalesce(song_id IN (SELECT song_id FROM plays), false) AS song_known
    FROM trial_scores WHERE user_id IS NOT NULL AND song_id IS NOT NULL
)
SELECT user_known, song_known, count(*) AS row_count,
    count(*) FILTER (isfinite(prediction) IS NOT TRUE) AS unscored,
    sqrt(avg(pow(prediction - rating, 2)) FILTER (isfinite(prediction) AND isfinite(rating)))
        AS rmse
FROM marked GROUP BY ALL
"""


@job
def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each song is recommended with its popularity and users' play history."""
    plays = read_table(spark, data_dir, "plays")
    return song_exposure(rank_recommendations(spark, data_dir), plays)


RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {_RECOMMENDED_CTE}, heard AS (SELECT DISTINCT user_id, song_id, true AS played FROM plays),
totals AS (SELECT song_id, sum(play_count) AS total FROM plays GROUP BY song_id)
SELECT song_id, count(DISTINCT user_id) AS users, min(rank) AS best_rank,
    count(DISTINCT user_id) FILTER (played) AS already_played,
    coalesce(max(total), 0)::BIGINT AS total_plays
FROM recommended LEFT JOIN heard USING (user_id, song_id) LEFT JOIN totals USING (song_id)
GROUP BY song_id
"""


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "trial_scores"))


def _read_recommendations_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_true_ratings(
        rank_recommendations(spark, data_dir),
        read_table(spark, data_dir, "trial_scores"),
    )
