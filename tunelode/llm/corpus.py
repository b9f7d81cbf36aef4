"""Helpers for reading corpus tables and joining narrow results back to wide rows.

Ids may be null or duplicated, so a document's key is its ``doc_id`` plus ``variant``, the hash of
its text. Rows with the same key are duplicates of one document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelode.session import materialize
from tunelode.sources.filesystem import literal_path
from tunelode.sources.tables import table_path

DOCUMENT_KEY = ("doc_id", "variant")

# The id filter is broadcast as at most 2^21 rows of two longs, regardless of corpus size.
ID_FILTER_BITS = 2**27

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``pages`` table with all its stored columns."""
    return spark.read.parquet(literal_path(table_path(data_dir, name)))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, variant, text)`` for every row, treating null text as empty."""
    text = text_or_empty()
    return docs.select(doc_id(), F.xxhash64(text).alias("variant"), text.alias("text"))


def materialize_and_free_shuffles(
    df: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Materialize ``df`` with ``materialize_fn`` and have Spark delete its shuffle files eagerly.

    Otherwise they remain until a later garbage collection and add to the next phase's disk usage.
    """
    conf = df.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP, None) is not None:
        return materialize_fn(df)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # A DataFrame captures this setting at creation, so derive a new one.
        return materialize_fn(df.select("*"))
    finally:
        conf.unset(SHUFFLE_CLEANUP)


def skew_aware_join(
    rows: DataFrame,
    aggregates: DataFrame,
    join_keys: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to per-key ``aggregates``.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. An aggregation on the join key doesn't, so ``aggregates`` is materialized first.
    """
    return rows.join(materialize_and_free_shuffles(aggregates), join_keys, how)


class IdFilter:
    """A fixed-size, single-hash Bloom filter over the ids in ``target_ids``."""

    def __init__(self, target_ids: DataFrame, key: str = "doc_id") -> None:
        self._key = key
        word, bit = self._place(target_ids)
        words = target_ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
        self._bitmap = materialize(words)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches without a shuffle.

        The first DataFrame contains every matching row, null ids included, plus false positives at
        a rate that grows as the bitmap fills.
        """
        word, bit = self._place(rows)
        is_set = (word == self._bitmap["word"]) & (
            self._bitmap["bits"].bitwiseAND(bit) != 0
        )
        bitmap = F.broadcast(self._bitmap)
        return rows.join(bitmap, is_set, "left_semi"), rows.join(
            bitmap, is_set, "left_anti"
        )

    def _place(self, df: DataFrame) -> tuple[Column, Column]:
        bit_index = F.pmod(
            F.xxhash64(df[self._key].cast("long")), F.lit(ID_FILTER_BITS)
        )
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        return F.shiftright(bit_index, 6), bit


def join_texts(annotations: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text`` to materialized ``annotations``, shuffling only documents that may match."""
    candidates, _ = IdFilter(annotations).split(docs)
    return _join_documents(with_document_key(candidates), annotations, "inner")


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``with_document_key(docs)`` to materialized ``annotations``.

    Only documents that may match are shuffled.
    """
    candidates, unmatched = IdFilter(annotations).split(docs)
    joined = _join_documents(with_document_key(candidates), annotations, "left")
    return joined.unionByName(with_document_key(unmatched), allowMissingColumns=True)


def first_per_key(
    rows: DataFrame, key: Column, order: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in ``order``. Safe for any column names.

    Spark also applies the limit before the shuffle, so a hot key shuffles one row per partition.
    """
    packed = rows.select(
        F.struct("*").alias("row"),
        key.alias("key"),
        F.struct(*order, key).alias("order"),
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("order"))
    return (
        packed.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("row.*")
    )


def _join_documents(texts: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    annotations = annotations.withColumnsRenamed(
        {name: f"noted_{name}" for name in DOCUMENT_KEY}
    )
    condition = [
        F.col(name).eqNullSafe(F.col(f"noted_{name}")) for name in DOCUMENT_KEY
    ]
    return texts.join(annotations, condition, how).drop(
        *(f"noted_{name}" for name in DOCUMENT_KEY)
    )
