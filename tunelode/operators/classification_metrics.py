"""Classification metrics from true and predicted labels, optionally grouped by ``by`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelode.functions.numbers import null_to_zero, all_not_null, safe_divide
from tunelode.operators.ordering import range_partition, add_running_total


def count_tracks_per_prediction(
    df: DataFrame, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``tracks`` per non-null predicted class; rows with a null track id are not counted."""
    return (
        df.filter(all_not_null(prediction_col))
        .groupBy(*by, prediction_col)
        .agg(F.count("track_id").alias("tracks"))
    )


def confusion_matrix(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` and ``share_of_true`` for each observed pair of non-null classes."""
    counts_df = (
        df.filter(all_not_null(label_col, prediction_col))
        .groupBy(*by, label_col, prediction_col)
        .agg(F.count("*").alias("row_count"))
    )
    support = F.sum("row_count").over(Window.partitionBy(*by, label_col))
    return counts_df.withColumn("share_of_true", F.col("row_count") / support)


def class_metrics(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return per-class counts, precision, recall and top misclassification (``mistaken_for``)."""
    # Each cell of the confusion matrix counts once for its true and once for its predicted class.
    cells_df = confusion_matrix(df, label_col, prediction_col, by).select(
        "*", F.posexplode(F.array(label_col, prediction_col)).alias("role", "class")
    )
    count = F.col("row_count")
    is_true_class = F.col("role") == 0
    is_correct = F.col(label_col) == F.col(prediction_col)
    misclassification = F.when(
        is_true_class & ~is_correct, F.struct((-count).alias("rarity"), prediction_col)
    )
    return (
        cells_df.groupBy(*by, "class")
        .agg(
            null_to_zero(F.sum(F.when(is_true_class, count))).alias("true_rows"),
            null_to_zero(F.sum(F.when(~is_true_class, count))).alias("predicted_rows"),
            null_to_zero(F.sum(F.when(is_true_class & is_correct, count))).alias(
                "correct"
            ),
            F.min(misclassification)[prediction_col].alias("mistaken_for"),
        )
        .select(
            *by,
            "class",
            "true_rows",
            "predicted_rows",
            "correct",
            safe_divide("correct", "predicted_rows").alias("precision"),
            safe_divide("correct", "true_rows").alias("recall"),
            "mistaken_for",
        )
    )


def multiclass_metrics(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and support-weighted precision and recall."""
    total = F.sum("true_rows")
    support = F.col("true_rows")
    return (
        class_metrics(df, label_col, prediction_col, by)
        .groupBy(*by)
        .agg(
            null_to_zero(total).alias("row_count"),
            null_to_zero(F.sum("correct")).alias("correct"),
            F.try_divide(F.sum("correct"), total).alias("accuracy"),
            F.try_divide(F.sum(support * F.col("precision")), total).alias(
                "weighted_precision"
            ),
        )
        # Weighted recall equals accuracy: the support weights cancel recall's denominator.
        .withColumn("weighted_recall", F.col("accuracy"))
    )


def binary_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``tp, fp, fn, tn`` and overall metrics from the 0/1 ``label`` and ``prediction``."""
    actual_pos = F.col("label") == 1
    predicted_pos = F.col("prediction") == 1
    counts_df = df.groupBy(*by).agg(
        F.count_if(actual_pos & predicted_pos).alias("tp"),
        F.count_if(~actual_pos & predicted_pos).alias("fp"),
        F.count_if(actual_pos & ~predicted_pos).alias("fn"),
        F.count_if(~actual_pos & ~predicted_pos).alias("tn"),
    )
    tp, fp, fn, tn = map(F.col, ["tp", "fp", "fn", "tn"])
    total = tp + fp + fn + tn
    precision_sum = (tp + fn) * safe_divide(tp, tp + fp) + (tn + fp) * safe_divide(
        tn, tn + fn
    )
    return counts_df.withColumns(
        {
            "accuracy": F.try_divide(tp + tn, total),
            "weighted_precision": F.try_divide(precision_sum, total),
            "weighted_recall": F.try_divide(tp + tn, total),
        }
    )


def threshold_curve(df: DataFrame, num_thresholds: int = 20) -> DataFrame:
    """Return ``(threshold, tp, fp, fn, precision, recall)`` from a 0/1 ``label`` and a probability.

    A row is predicted positive if its ``score`` exceeds the threshold. Thresholds are evenly
    spaced over [0, 1).
    """
    bins_df = df.groupBy(
        "label", F.ceil(F.col("score") * num_thresholds).alias("bin")
    ).count()
    actual_pos = F.col("label") == 1
    predicted_pos = F.col("bin") > F.col("step")
    conditions = {
        "tp": actual_pos & predicted_pos,
        "fp": ~actual_pos & predicted_pos,
        "fn": actual_pos & ~predicted_pos,
    }
    count_exprs = [
        null_to_zero(F.sum(F.when(cond, F.col("count")))).alias(name)
        for name, cond in conditions.items()
    ]
    tp, fp, fn = map(F.col, conditions)
    return (
        bins_df.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(num_thresholds - 1)))
        )
        .groupBy((F.col("step") / num_thresholds).alias("threshold"))
        .agg(*count_exprs)
        .withColumn("precision", safe_divide(tp, tp + fp))
        .withColumn("recall", safe_divide(tp, tp + fn))
    )


def area_under_roc(df: DataFrame, by: str) -> DataFrame:
    """Compute the exact ``auc`` of ``score`` against the 0/1 ``label`` for each value of ``by``.

    AUC is the fraction of positive-negative row pairs in which the positive scores higher, with
    ties counting half. It is null if a class is missing. ``by`` should have low cardinality.
    """
    score_counts_df = df.groupBy(by, "score").agg(
        F.sum("label").cast("double").alias("positives"),
        F.sum(1 - F.col("label")).alias("negatives"),
    )
    cumulative_df = add_running_total(
        range_partition(score_counts_df, [by, "score"]), by, "score", "negatives"
    )
    u_statistic = F.sum(
        F.col("positives") * (F.col("running") - F.col("negatives") / 2)
    )
    num_pairs = F.sum("positives") * F.max("total")
    return cumulative_df.groupBy(by).agg(
        F.try_divide(u_statistic, num_pairs).alias("auc")
    )
