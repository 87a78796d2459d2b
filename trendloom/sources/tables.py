"""Versioned Parquet tables with atomic commits, so a failed job never exposes a partial write.

Overwriting a Parquet folder deletes it first. To avoid that, each write goes to a new folder (a
"load") and is committed by a small manifest file listing the table's current folders::

    <table>/_loads/load=<id>/...    immutable data files written by Spark
    <table>/_versions/<n>.json      manifest of the folders in version n

Both folders are hidden, so reading ``<table>`` directly fails instead of mixing versions. Data from
earlier runs is never deleted: ``superseded_folders`` lists what a retention job may expire. A
table supports only one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trendloom.operators.joins import bloom_prefilter
from trendloom.sources import files

# The folder name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
NUM_BUCKETS = 16

Check = Callable[[DataFrame], None]

# Partition column values. Strings must be safe to use in a path without escaping.
Partition = Sequence[str | date | None]


class StoredTable:
    """A versioned table that supports full overwrites, partition overwrites and appends.

    ``version`` is an increasing batch ID: ``replace`` and ``append`` skip a version that the table
    has already reached, which makes replays idempotent. ``check`` validates the written rows
    before they become visible, and aborts the commit by raising.

    With ``rebalance=False``, writes do not shuffle and each task adds a file to its partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.rebalance = rebalance
        self.data_path = f"{path}/_loads"
        self._own_folders: set[str] = set()

    def last_version(self, before: int | None = None) -> int | None:
        """Return the latest version (below ``before``, if given), or ``None`` if there is none."""
        names = files.list_names(self.spark, f"{self.path}/_versions")
        versions = (int(name.removesuffix(".json")) for name in names)
        return max((v for v in versions if before is None or v < before), default=None)

    def has_reached(self, version: int) -> bool:
        """Return whether this version or a later one has been committed."""
        latest_version = self.last_version()
        return latest_version is not None and latest_version >= version

    def folders(self, before: int | None = None) -> list[str]:
        """Return the active data folders, relative to ``data_path``."""
        version = self.last_version(before)
        if version is None:
            return []
        return json.loads(
            files.read_text(self.spark, f"{self.path}/_versions/{version}.json")
        )

    def superseded_folders(self) -> list[str]:
        """Return paths of data that was replaced, failed validation or was never committed."""
        loads = files.list_names(self.spark, self.data_path)
        written = {folder for load in loads for folder in self._data_folders(load)}
        return [
            f"{self.data_path}/{folder}"
            for folder in sorted(written - set(self.folders()))
        ]

    def erase_own_superseded(self) -> None:
        """Delete only the superseded folders written by this instance."""
        for folder in self._own_folders - set(self.folders()):
            file_system, path = files.get_fs_and_path(
                self.spark, f"{self.data_path}/{folder}"
            )
            file_system.delete(path, True)
            self._own_folders.remove(folder)

    def loads_per_partition(self) -> Counter[tuple[str, ...]]:
        """Count the active folders per partition, keyed by the partition values in the path."""
        specs = (folder.split("/")[1:] for folder in self.folders())
        return Counter(
            tuple(segment.partition("=")[2] for segment in spec) for spec in specs
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one before a version. Later writes are not visible."""
        return self._scan(self.folders(before))

    def read_partitions(
        self, partitions: Iterable[Partition], before: int | None = None
    ) -> DataFrame:
        """Read a snapshot of the given partitions, skipping file listing for all others."""
        return self._scan(self._folders_of(partitions, before))

    def written_in(self, version: int) -> DataFrame:
        """Return the rows written by the given version."""
        return self._scan(
            sorted(set(self.folders(version + 1)) - set(self.folders(version)))
        )

    def replace(
        self, df: DataFrame, version: int | None = None, check: Check | None = None
    ) -> None:
        """Overwrite the entire table with ``df``."""
        if version is None or not self.has_reached(version):
            version = self._next_version() if version is None else version
            self._publish(self._write(df, check), version)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df`` to the table."""
        if version is None or not self.has_reached(version):
            version = self._next_version() if version is None else version
            self._publish(self.folders() + self._write(df), version)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[Partition],
        check: Check | None = None,
        version: int | None = None,
    ) -> None:
        """Atomically drop the given partitions and append ``df``."""
        version = self._next_version() if version is None else version
        retained_folders = sorted(
            set(self.folders()) - set(self._folders_of(partitions))
        )
        self._publish(retained_folders + self._write(df, check), version)

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Drop the given partitions from the table."""
        retained_folders = sorted(
            set(self.folders()) - set(self._folders_of(partitions))
        )
        self._publish(retained_folders, self._next_version())

    def _next_version(self) -> int:
        # Assigned before the write starts, so the slower of two concurrent writers fails to commit.
        return (self.last_version() or 0) + 1

    def _folders_of(
        self, partitions: Iterable[Partition], before: int | None = None
    ) -> list[str]:
        def format_partition_path(partition: Partition) -> str:
            values = (NULL_PARTITION if value is None else value for value in partition)
            return "/".join(
                f"{name}={value}" for name, value in zip(self.partition_by, values)
            )

        requested = set(map(format_partition_path, partitions))
        return [
            folder
            for folder in self.folders(before)
            if folder.partition("/")[2] in requested
        ]

    def _data_folders(self, load_dir: str) -> list[str]:
        folders = [load_dir]
        for _ in self.partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in files.list_names(self.spark, f"{self.data_path}/{folder}")
            ]
        return folders

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            nulls = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*nulls).limit(0)
        read_schema = StructType([*self.schema, StructField("load", StringType())])
        reader = self.spark.read.schema(read_schema).option("basePath", self.data_path)
        paths = (f"{self.data_path}/{folder}" for folder in folders)
        return reader.parquet(*paths).select(self.schema.names)

    def _write(self, df: DataFrame, check: Check | None = None) -> list[str]:
        load_dir = f"load={uuid.uuid4().hex}"
        df = df.select(self.schema.names).to(self.schema)
        if self.partition_by and self.rebalance:
            # Coalesce small partitions into one file each and split large ones across tasks.
            df = df.hint("rebalance", *self.partition_by)
        df.write.partitionBy(self.partition_by).parquet(f"{self.data_path}/{load_dir}")
        folders = self._data_folders(load_dir)
        self._own_folders.update(folders)
        if check:
            check(self._scan(folders))
        return folders

    def _publish(self, folders: list[str], version: int) -> None:
        manifest = json.dumps(folders)
        files.create_file_atomically(
            self.spark, f"{self.path}/_versions", f"{version}.json", manifest
        )


def hash_bucket(*columns: Column | str, buckets: int = NUM_BUCKETS) -> Column:
    """Return a hash bucket for partitioning. An existing table's bucket count must not change."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets))


class BatchLog:
    """A log of versioned batches, partitioned so a batch only accesses the partitions it needs.

    ``part`` is the partition expression. Once a partition has accumulated ``max_loads`` loads,
    only that partition is compacted into a single load.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part: Column,
        max_loads: int = 24,
    ) -> None:
        schema = f"{schema}, version bigint, part string"
        self.changes = StoredTable(spark, path, schema, ["part"], rebalance=False)
        self.part = part.cast("string")
        self.max_loads = max_loads

    def last_version(self) -> int | None:
        """Return the version of the last committed batch, or ``None`` if there is none."""
        return self.changes.last_version()

    def has_reached(self, version: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return self.changes.has_reached(version)

    def near(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Read only the partitions that ``keys`` map to."""
        folders = self.changes.folders(before)
        partitions = keys.select(self.part).distinct().collect() if folders else []
        return self.changes.read_partitions(partitions, before)

    def sifted(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Bloom-filter stored rows by ``keys`` without shuffling them. May keep false positives."""
        return bloom_prefilter(self.near(keys, before), keys)

    def written_in(self, version: int) -> DataFrame:
        """Return the rows added by a batch, excluding those it only rewrote during compaction."""
        written_df = self.changes.written_in(version)
        return written_df.where(F.col("version") == version).drop("version", "part")

    def append(self, df: DataFrame, version: int) -> None:
        """Append a batch, unless it has already been committed."""
        if self.has_reached(version):
            return
        batch = df.withColumns({"version": F.lit(version), "part": self.part})
        load_counts = self.changes.loads_per_partition()
        if to_compact := [
            part for part in load_counts if load_counts[part] >= self.max_loads
        ]:
            existing = self.changes.read_partitions(to_compact)
            is_compacted = F.col("part").isin([name for (name,) in to_compact])
            batch = self._folded(
                existing.unionByName(batch.select(existing.columns)), is_compacted
            )
        self.changes.replace_partitions(batch, to_compact, version=version)

    def _folded(self, df: DataFrame, is_compacted: Column) -> DataFrame:
        """Return the rows to write on compaction. ``is_compacted`` marks rewritten partitions."""
        return df


class KeyedTable(BatchLog):
    """A merge-on-read table with one row per key, updated by batches of upserts and deletes.

    A batch stores only changed rows, and reads return the latest row for each key. ``part`` must
    be derivable from the lookup columns; it defaults to a hash bucket of the full key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_loads: int = 24,
        part: Column | None = None,
    ) -> None:
        part = hash_bucket(*key) if part is None else part
        super().__init__(spark, path, f"{schema}, is_deleted boolean", part, max_loads)
        self.key = list(key)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one before a given batch."""
        return self._current(self.changes.read(before), before)

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows that match ``keys``, which holds distinct values of key columns."""
        matches = self.sifted(keys, before).join(keys, keys.columns, "left_semi")
        return self._current(matches, before)

    def covering(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return a cheaper superset of ``lookup`` for joins. ``keys`` may contain duplicates."""
        return self._current(self.sifted(keys, before), before)

    def written_in(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by a batch."""
        return self._live(super().written_in(version))

    def upsert(
        self, df: DataFrame, version: int, delete_if: Column | None = None
    ) -> None:
        """Upsert a batch with at most one row per key, unless it has already been committed."""
        is_deleted = F.lit(False) if delete_if is None else delete_if
        self.append(df.withColumn("is_deleted", is_deleted), version)

    def _folded(self, df: DataFrame, is_compacted: Column) -> DataFrame:
        return self._newest(df).where(~(F.col("is_deleted") & is_compacted))

    def _current(self, changes: DataFrame, before: int | None) -> DataFrame:
        loads = {folder.partition("/")[0] for folder in self.changes.folders(before)}
        return self._live(self._newest(changes) if len(loads) > 1 else changes)

    def _newest(self, changes: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(self.key).orderBy(F.desc("version"))
        ranked_df = changes.withColumn("age", F.row_number().over(newest_first))
        return ranked_df.where(F.col("age") == 1).drop("age")

    @staticmethod
    def _live(changes: DataFrame) -> DataFrame:
        return changes.where(~F.col("is_deleted")).drop("version", "part", "is_deleted")
