"""Row numbers, running totals and top-N queries that avoid sorting a whole table in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelode.session import materialize

Order = Sequence[Column | str]


def top_rows(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with a one-based ``rank``. Each partition emits at most ``n``."""
    top_n = df.orderBy(*order).limit(n)
    return top_n.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def top_rows_per_key(df: DataFrame, key: str, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows per key with a one-based ``rank``.

    Spark applies limits of up to 1,000 before the shuffle, so each partition shuffles at most ``k``
    rows for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def range_partition(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort ``df``, adding a partition ID ``_band`` and a row ID ``_serial``.

    Row IDs are consecutive within each partition. The result is materialized because Spark samples
    the data to choose range boundaries, so they could change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {
                "_band": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )


def add_row_numbers(
    df: DataFrame, order: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a consecutive zero-based row number following ``order``.

    Numbering restarts for each group of ``within``, whose columns must be low-cardinality and
    non-null. The broadcast offset table has one row per shuffle partition and group.
    """
    partitioned = range_partition(df, [*within, *order])
    window = Window.partitionBy(*within).orderBy("_band")
    offsets = (
        partitioned.groupBy(*within, "_band")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *within,
            "_band",
            (F.sum("_rows").over(window) - F.col("_rows") - F.col("_first")).alias(
                "_offset"
            ),
        )
    )
    return partitioned.join(F.broadcast(offsets), [*within, "_band"]).select(
        *df.columns, (F.col("_serial") + F.col("_offset")).alias("position")
    )


def add_running_total(
    df: DataFrame, within: str, order_col: str, weight_col: str
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``weight_col``, and its overall ``total``.

    Both are grouped by ``within``, which must be low-cardinality and non-null. ``df`` needs a
    ``_band`` bucket column that has bounded cardinality and is non-decreasing in ``order_col``.
    Buckets are summed in parallel, and only one row per bucket is broadcast.
    """
    group_window = Window.partitionBy(within)
    offsets = (
        df.groupBy(within, "_band")
        .agg(F.sum(weight_col).alias("_weight"))
        .select(
            within,
            "_band",
            (
                F.sum("_weight").over(group_window.orderBy("_band")) - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    bucket_window = Window.partitionBy(within, "_band").orderBy(order_col)
    return (
        df.join(F.broadcast(offsets), [within, "_band"])
        .withColumn("running", F.col("_offset") + F.sum(weight_col).over(bucket_window))
        .drop("_band", "_serial", "_offset")
    )
