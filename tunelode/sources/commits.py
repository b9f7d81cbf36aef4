"""Parquet outputs that let a job resume after an interruption.

Nothing is ever overwritten or deleted. Each write goes to its own directory and becomes visible
only once its commit marker exists, so it is safe on object stores too. Each output must have a
single writer.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelode.operators.joins import skew_aware_join
from tunelode.sources.filesystem import (
    create_file,
    exists,
    get_folder_size,
    list_names,
    read_file,
)
from tunelode.sources.tables import read_parquet

MARKER = "_COMMITTED"
LAYERS_FILE = "layers.json"


class CommitLog:
    """A directory of consecutively numbered, atomic commits."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._latest = -1

    def commit(self, number: int, write_fn: Callable[[str], object]) -> str:
        """Run ``write_fn`` on a new path unless ``number`` is committed; return the commit path."""
        path = self.path(number)
        if path is None:
            path = f"{self.root}/{number:08d}/{uuid.uuid4().hex[:12]}"
            write_fn(path)
            create_file(self.spark, f"{path}/{MARKER}")
        self._latest = max(self._latest, number)
        return path

    def path(self, number: int) -> str | None:
        """Return the path of commit ``number``, or None if it isn't committed."""
        folder = f"{self.root}/{number:08d}"
        attempts = (f"{folder}/{name}" for name in list_names(self.spark, folder))
        return next(
            (path for path in attempts if exists(self.spark, f"{path}/{MARKER}")), None
        )

    def paths(self) -> dict[int, str]:
        """Return the path of each commit, keyed by commit number in ascending order."""
        return {n: path for n in range(self.latest() + 1) if (path := self.path(n))}

    def latest(self) -> int:
        """Return the latest commit number, or -1. Once cached, only later numbers are checked."""
        if self._latest < 0:
            numbers = map(
                int, filter(str.isdigit, reversed(list_names(self.spark, self.root)))
            )
            self._latest = next(filter(self.path, numbers), -1)
        while self.path(self._latest + 1):
            self._latest += 1
        return self._latest

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the Parquet data of all commits."""
        return read_parquet(self.spark, self.paths().values(), schema)


class Layer(NamedTuple):
    """A Parquet directory, relative to the table root, with at most one row per key."""

    folder: str
    bytes: int


class BucketSpec(NamedTuple):
    """A table's bucket count and the key columns hashed to assign rows to buckets."""

    number: int
    columns: list[str]


class KeyedTable:
    """A versioned, partitioned table with one row per key. Keys must not be null.

    Rows are partitioned by the date ``partition_by``, which must never change for a given key.
    Without it, they are hashed into ``buckets`` by the key, or by its subset ``bucket_by``. The
    bucket count and columns are fixed at creation; the default is one bucket per core.

    An upsert adds a delta layer to the affected partitions only. When a partition exceeds
    ``max_layers``, its newest layers are compacted, stopping at the first layer that is much
    larger than they are. The amount rewritten therefore scales with the size of the changes
    rather than the size of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Column | None = None,
        buckets: int | None = None,
        max_layers: int = 8,
        bucket_by: Sequence[str] | None = None,
    ) -> None:
        self.schema = schema
        self.keys = list(keys)
        self._partition_by = partition_by
        num_buckets = buckets or spark.sparkContext.defaultParallelism
        self._buckets = BucketSpec(num_buckets, list(bucket_by or keys))
        self._max_layers = max_layers
        self._log = CommitLog(spark, root)

    def version(self) -> int:
        """Return the latest committed version, or -1 if the table doesn't exist yet."""
        return self._log.latest()

    def create(self, rows: DataFrame) -> None:
        """Write ``rows`` as version 0, unless the table already exists."""
        self.upsert(rows, 0)

    def upsert(self, rows: DataFrame, version: int) -> bool:
        """Upsert ``rows`` as ``version``. Return False if that version is already committed."""
        if version <= self.version():
            return False
        buckets, partitions = self._state()

        def write_version(path: str) -> None:
            versioned = rows.withColumn("_version", F.lit(version).cast("bigint"))
            for name, layer in self._write(
                versioned, f"{path}/changed", buckets
            ).items():
                partitions.setdefault(name, []).append(layer)
            over_limit = [
                layers
                for layers in partitions.values()
                if len(layers) > self._max_layers
            ]
            if to_compact := [
                layer for layers in over_limit for layer in _pop_small_layers(layers)
            ]:
                compacted = self._newest(self._scan(to_compact))
                for name, layer in self._write(
                    compacted, f"{path}/folded", buckets
                ).items():
                    partitions[name].append(layer)
            create_file(
                self._log.spark,
                f"{path}/{LAYERS_FILE}",
                json.dumps([buckets, partitions]),
            )

        self._log.commit(version, write_version)
        return True

    def read(self, only_keys: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. ``only_keys`` filters it by key, with partition pruning."""
        buckets, partitions = self._state()
        if only_keys is None:
            base = self._scan(layers[0] for layers in partitions.values())
            deltas = self._scan(
                layer for layers in partitions.values() for layer in layers[1:]
            )
            unchanged = skew_aware_join(
                base, deltas, self.keys, "left_anti", few_match=True
            )
            rows = unchanged.unionByName(self._newest(deltas))
        else:
            part_ids = only_keys.select(self._partition(buckets)).distinct().collect()
            layers = [
                layer
                for (name,) in part_ids
                for layer in partitions.get(f"_part={name}", [])
            ]
            stored = self._scan(layers)
            matched = skew_aware_join(
                stored, only_keys, self.keys, "left_semi", few_match=True
            )
            rows = self._newest(matched)
        return rows.select(StructType.fromDDL(self.schema).names)

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``."""
        folder = f"{self._log.path(version)}/changed"
        return read_parquet(self._log.spark, [folder], self.schema).drop("_part")

    def superseded_paths(self) -> list[str]:
        """List directories no later read will use, for the owner's retention policy to delete."""
        active = {layer for layers in self._state()[1].values() for layer in layers}
        *older_commits, _ = self._log.paths().values() or [None]
        folders = [
            f"{path}/{kind}" for path in older_commits for kind in ("changed", "folded")
        ]
        stored = [
            layer for folder in folders for layer in self._layers_in(folder).values()
        ]
        return [
            f"{self._log.root}/{layer.folder}"
            for layer in stored
            if layer not in active
        ]

    def _state(self) -> tuple[BucketSpec, dict[str, list[Layer]]]:
        """Load the bucket spec and each partition's layers, ordered oldest to newest."""
        if (version := self.version()) < 0:
            return self._buckets, {}
        manifest = read_file(
            self._log.spark, f"{self._log.path(version)}/{LAYERS_FILE}"
        )
        buckets, partitions = json.loads(manifest)
        # If the manifest lists no bucket columns, the table is bucketed by its full key.
        buckets = (
            BucketSpec(buckets, self.keys)
            if isinstance(buckets, int)
            else BucketSpec(*buckets)
        )
        return buckets, {
            name: [Layer(*x) for x in layers] for name, layers in partitions.items()
        }

    def _partition(self, buckets: BucketSpec) -> Column:
        if self._partition_by is not None:
            return F.unix_date(self._partition_by.cast("date"))
        return F.pmod(F.hash(*buckets.columns), F.lit(buckets.number))

    def _write(
        self, rows: DataFrame, folder: str, buckets: BucketSpec
    ) -> dict[str, Layer]:
        df = rows.withColumn("_part", self._partition(buckets)).hint(
            "rebalance", "_part"
        )
        df.sortWithinPartitions("_part", *self.keys).write.partitionBy("_part").parquet(
            folder
        )
        return self._layers_in(folder)

    def _layers_in(self, folder: str) -> dict[str, Layer]:
        spark = self._log.spark
        relative_path = folder.removeprefix(f"{self._log.root}/")
        return {
            name: Layer(
                f"{relative_path}/{name}", get_folder_size(spark, f"{folder}/{name}")
            )
            for name in list_names(spark, folder)
            if name.startswith("_part=")
        }

    def _scan(self, layers: Iterable[Layer]) -> DataFrame:
        folders = [f"{self._log.root}/{layer.folder}" for layer in layers]
        return read_parquet(self._log.spark, folders, f"{self.schema}, _version bigint")

    def _newest(self, history: DataFrame) -> DataFrame:
        value_columns = [name for name in history.columns if name not in self.keys]
        return history.groupBy(self.keys).agg(
            *(F.max_by(name, "_version").alias(name) for name in value_columns)
        )


def _pop_small_layers(layers: list[Layer]) -> list[Layer]:
    """Pop the two newest layers, then more while each is at most twice the total size popped."""
    popped = [layers.pop(), layers.pop()]
    while layers and layers[-1].bytes <= 2 * sum(layer.bytes for layer in popped):
        popped.append(layers.pop())
    return popped
