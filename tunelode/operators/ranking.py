"""Per-user song ranking.

*Scored* rows are ``(user_id, song_id, rating, prediction)``. *Recommendations* are
``(user_id, rank, song_id, score)``; for evaluation they are joined to the user's true rating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelode.functions.numbers import is_finite, null_to_zero, all_not_null
from tunelode.operators.joins import (
    aggregate_pairs,
    skew_aware_join,
    split_by_bloom_filter,
)
from tunelode.operators.ordering import add_row_numbers, top_rows_per_key
from tunelode.session import materialize

# Minimum rating or prediction for a song to count as liked.
LIKED = 1.5

TOP_PREDICTIONS = 5
TOP_RECOMMENDATIONS = 10
PAGE_ENTRIES = 100
STRETCH_ENTRIES = 10_000


def filter_valid_scores(scored: DataFrame) -> DataFrame:
    """Keep scored rows with non-null IDs, a finite rating and a finite prediction."""
    return (
        scored.select(
            "user_id", "song_id", F.col("rating").cast("double"), "prediction"
        )
        .filter(all_not_null("user_id", "song_id"))
        .filter(is_finite("rating") & is_finite("prediction"))
    )


def ranking_order() -> list[Column]:
    """Return the sort order for a user's scored rows, with deterministic tie-breaking."""
    return [F.desc("prediction"), F.asc("song_id"), F.desc("rating")]


def aggregate_top_ranks(scored: DataFrame, k: int, *aggregates: Column) -> DataFrame:
    """Return one row per user and prediction with ``rank <= k``; ``tied`` is the group's row count.

    Ties are aggregated before ranking. ``rank()`` would shuffle all tied rows to one task, and a
    degenerate model gives all of a user's songs the same prediction.
    """
    tie_groups = aggregate_pairs(
        scored, F.count("*").alias("tied"), *aggregates, by="prediction"
    )
    order = F.desc("prediction")
    running_count = F.sum("tied").over(Window.partitionBy("user_id").orderBy(order))
    return (
        top_rows_per_key(tie_groups, "user_id", [order], k)
        .withColumn("rank", running_count - F.col("tied") + 1)
        .filter(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def top_with_ties(scored: DataFrame, k: int = TOP_PREDICTIONS) -> DataFrame:
    """Return each user's top ``k`` rows by prediction, including ties, with their rank."""
    top_ranks = materialize(aggregate_top_ranks(scored, k).drop("tied"))
    return skew_aware_join(scored, top_ranks, ["user_id", "prediction"])


def add_liked_labels(scored: DataFrame, threshold: float = LIKED) -> DataFrame:
    """Add the 0/1 columns ``true_label``, ``predicted_label`` and ``agrees``."""
    liked = F.col("rating") >= threshold
    predicted_liked = F.col("prediction") >= threshold
    return scored.withColumns(
        {
            "true_label": liked.cast("int"),
            "predicted_label": predicted_liked.cast("int"),
            "agrees": (liked == predicted_liked).cast("int"),
        }
    )


def build_ranked_lists(scored: DataFrame) -> DataFrame:
    """Collect each user's scored rows into ``(user_id, entries, songs, ratings)`` in rank order.

    Long lists are sorted and collected in parallel chunks, then concatenated. Each list is still a
    single value, so it must fit in one task's memory. ``build_ranked_pages`` has no such limit.
    """
    order = ["user_id", *ranking_order()]
    ordered = (
        scored.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .withColumn("_serial", F.monotonically_increasing_id())
        .withColumn("_stretch", F.expr(f"_serial DIV {STRETCH_ENTRIES}"))
    )
    entry = F.struct("_serial", "song_id", "rating")
    chunks = _collect_entries(ordered, ["user_id", "_stretch"], entry)
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("_stretch", "songs", "ratings"))
    )
    return chunks.groupBy("user_id").agg(
        F.sum("entries").cast("int").alias("entries"),
        F.flatten(sorted_chunks["songs"]).alias("songs"),
        F.flatten(sorted_chunks["ratings"]).alias("ratings"),
    )


def build_ranked_pages(scored: DataFrame, page_size: int = PAGE_ENTRIES) -> DataFrame:
    """Build ranked lists in pages numbered from 1, sorting each user's rows across many tasks."""
    # The last sort key lets range partitioning split a run of identical rows.
    with_origin = scored.withColumn("_origin", F.spark_partition_id())
    numbered = add_row_numbers(with_origin, ["user_id", *ranking_order(), "_origin"])
    user_offsets = materialize(
        numbered.groupBy("user_id").agg(F.min("position").alias("_start"))
    )
    page = F.floor((F.col("position") - F.col("_start")) / page_size) + 1
    paged = skew_aware_join(numbered, user_offsets, ["user_id"], "left").withColumn(
        "page", page
    )
    return _collect_entries(
        paged, ["user_id", "page"], F.struct("position", "song_id", "rating")
    )


def explode_recommendations(
    user_recs: DataFrame, k: int = TOP_RECOMMENDATIONS
) -> DataFrame:
    """Explode the top ``k`` entries of each ``recommendations`` array into recommendation rows.

    Entries with a null song ID or a non-finite score are dropped before ranking. Arrays are sorted
    within each row, so no shuffle is needed.
    """
    valid = F.filter(
        "recommendations", lambda e: e["song_id"].isNotNull() & is_finite(e["score"])
    )
    sortable = F.transform(
        valid,
        lambda e: F.struct(
            -e["score"], e["song_id"].alias("song_id"), e["score"].alias("score")
        ),
    )
    top_k = F.slice(F.sort_array(sortable), 1, k)
    return user_recs.select(
        "user_id", F.posexplode(top_k).alias("position", "entry")
    ).select(
        "user_id", (F.col("position") + 1).alias("rank"), "entry.song_id", "entry.score"
    )


def join_true_ratings(
    recommendations: DataFrame, ratings: DataFrame, *, few_match: bool = False
) -> DataFrame:
    """Join recommendations to ratings, adding ``pred_rating``, ``true_rating`` and ``rated``.

    The true rating is the user's highest finite rating of the song. If there is none, both ratings
    are 0. Each side has a bounded number of rows per user and song, so the join can't be skewed.

    Set ``few_match`` if most recommended songs have no rating. Both tables are then read more than
    once, but only rows that pass a Bloom filter built from the other table are shuffled.
    """
    keys = ["user_id", "song_id"]
    ratings = ratings.filter(is_finite("rating"))
    max_rating = F.max("rating").cast("double").alias("rating")
    if few_match:
        candidate_ratings, _ = split_by_bloom_filter(ratings, recommendations, keys)
        true_ratings = materialize(candidate_ratings.groupBy(keys).agg(max_rating))
        candidate_recs, unrated = split_by_bloom_filter(
            recommendations, true_ratings, keys
        )
        joined = candidate_recs.join(true_ratings, keys, "left").unionByName(
            unrated, allowMissingColumns=True
        )
    else:
        joined = recommendations.join(
            ratings.groupBy(keys).agg(max_rating), keys, "left"
        )
    is_rated = F.col("rating").isNotNull()
    return joined.select(
        "user_id",
        "rank",
        "song_id",
        F.when(is_rated, F.col("score")).otherwise(0.0).alias("pred_rating"),
        null_to_zero("rating").alias("true_rating"),
        is_rated.alias("rated"),
    )


def top_k_with_true_ratings(
    scored: DataFrame, k: int = TOP_RECOMMENDATIONS
) -> DataFrame:
    """Return each user's top ``k`` scored rows with ``pred_rating`` and ``true_rating`` columns."""
    return top_rows_per_key(scored, "user_id", ranking_order(), k).withColumnsRenamed(
        {"prediction": "pred_rating", "rating": "true_rating"}
    )


def _collect_entries(rows: DataFrame, keys: list[str], entry: Column) -> DataFrame:
    lists = rows.groupBy(keys).agg(F.sort_array(F.collect_list(entry)).alias("list"))
    return lists.select(
        *keys,
        F.size("list").alias("entries"),
        F.col("list.song_id").alias("songs"),
        F.col("list.rating").alias("ratings"),
    )
