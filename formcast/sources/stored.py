"""A versioned Parquet table with atomic updates: readers and restarts never see partial writes."""

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.operators.keyed import anti_join
from formcast.sources.folders import (
    MARK_SUCCESS,
    join_path,
    is_committed,
    list_names,
    size_in_bytes,
)

_WHOLE = "whole"
_GATHERED = "gathered"
_CHANGES = "changes"
_VERSION_FOLDER = re.compile(rf"(\d+)-({_WHOLE}|{_GATHERED}|{_CHANGES})-\w+")
# Do not change: the layout of existing tables depends on the bucket count.
_NUM_BUCKETS = 16
# Compaction rewrites the table once the deltas reach this fraction of the snapshot size.
_COMPACTION_RATIO = 0.25


class _Version(NamedTuple):
    number: int
    path: str


class VersionedTable:
    """A keyed, single-writer table that writes each update to a new version folder.

    Each folder holds either a full snapshot or a delta with the rows of changed keys, and becomes
    visible once Spark commits it. A version written twice is read only once, so a stream that uses
    its batch ID as the version can safely replay a batch. Files are never deleted, so DataFrames
    read from the table remain valid after later writes.

    Snapshots are partitioned by a hash of the first key column and sorted by key, so looking up a
    few keys prunes most partitions and skips most files in the remaining ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self.compact_every = compact_every
        self._no_rows = spark.range(0).selectExpr(
            f"inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>))"
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_versions())

    def newest_path(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        return next((version.path for version in self._live_versions()), None)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        ``near`` prunes the scan to the buckets and value range of its first key column. The result
        includes all rows with those keys and may include others. Only the deltas are sorted by
        version, so while they are small the snapshot needs just a scan.
        """
        versions = self._live_versions(before)
        if not versions:
            return self._no_rows.limit(0)
        predicate = F.lit(True) if near is None else self._is_near(near)
        *deltas, df = (self._scan(version).filter(predicate) for version in versions)
        if deltas:
            changes = reduce(DataFrame.unionByName, deltas)
            latest = self._newest(changes).filter("_cleared IS NULL")
            df = anti_join(df, changes.select(self.key)).unionByName(latest)
        return df.select(self._no_rows.columns)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table contents by writing ``df`` as a new snapshot."""
        self._write(df.select(self._no_rows.columns), _WHOLE, self._number(version))

    def upsert(
        self, df: DataFrame, version: int | None = None, clear: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, also deleting existing rows whose key is in ``clear``.

        Only a delta is written. Accumulated deltas are periodically compacted into one, and the
        full table is rewritten only when they are large relative to the snapshot.
        """
        version_number = self._number(version)
        num_prior_versions = len(self._live_versions(version_number))
        df = df.select(self._no_rows.columns)
        if not num_prior_versions:
            self._write(df, _WHOLE, version_number)
            return
        if clear is not None:
            tombstones = clear.select(*self.key, F.lit(True).alias("_cleared"))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._write(df, _CHANGES, version_number)
        if num_prior_versions >= self.compact_every:
            self._compact(version_number)

    def _compact(self, version_number: int) -> None:
        versions = self._live_versions()
        *delta_sizes, snapshot_size = (
            size_in_bytes(self.spark, path) for _, path in versions
        )
        if sum(delta_sizes) >= _COMPACTION_RATIO * snapshot_size:
            self._write(self.read(), _WHOLE, version_number)
        else:
            changes = reduce(DataFrame.unionByName, map(self._scan, versions[:-1]))
            self._write(
                self._newest(changes).drop("_version"), _GATHERED, version_number
            )

    def _scan(self, version: _Version) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, _cleared BOOLEAN, _bucket INT")
        return reader.parquet(version.path).withColumn(
            "_version", F.lit(version.number)
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        return changes.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def _bucket(self) -> Column:
        first_key = F.col(self.key[0]).cast(self._no_rows.schema[self.key[0]].dataType)
        return F.pmod(F.xxhash64(first_key), F.lit(_NUM_BUCKETS)).cast("int")

    def _is_near(self, keys: DataFrame) -> Column:
        first_key = F.col(self.key[0])
        bucket = F.col("_bucket")
        key_stats = keys.agg(
            F.collect_set(self._bucket()), F.min(first_key), F.max(first_key)
        )
        buckets, min_key, max_key = key_stats.first()
        # Versions written before bucketing was introduced have a null bucket.
        return (bucket.isin(buckets) | bucket.isNull()) & first_key.between(
            min_key, max_key
        )

    def _number(self, version: int | None) -> int:
        latest = max((v.number for v in self._live_versions()), default=-1)
        if version is not None and version < latest:
            raise ValueError(
                f"{self.folder} is at version {latest}, past version {version}."
            )
        return latest + 1 if version is None else version

    def _write(self, df: DataFrame, kind: str, version_number: int) -> None:
        path = join_path(
            self.folder, f"{version_number:012d}-{kind}-{uuid.uuid4().hex}"
        )
        df = df.withColumn("_bucket", self._bucket())
        partition_columns = []
        if kind != _CHANGES:
            df = df.hint("rebalance", "_bucket")
            partition_columns = ["_bucket"]
        writer = df.sortWithinPartitions("_bucket", *self.key).write.partitionBy(
            *partition_columns
        )
        writer.options(**MARK_SUCCESS).parquet(path)

    def _live_versions(self, before: int | None = None) -> list[_Version]:
        """List committed versions, newest first, back to the latest snapshot.

        A compacted delta supersedes all earlier deltas. When two versions share a number, the
        compacted one takes precedence because of how the folder names sort.
        """
        versions = []
        allowed_kinds = (_WHOLE, _GATHERED, _CHANGES)
        for name in reversed(list_names(self.spark, self.folder)):
            match = _VERSION_FOLDER.fullmatch(name)
            if not match or (before is not None and int(match[1]) >= before):
                continue
            if match[2] in allowed_kinds and is_committed(
                self.spark, join_path(self.folder, name)
            ):
                before = int(match[1])
                versions.append(_Version(before, join_path(self.folder, name)))
                if match[2] == _WHOLE:
                    break
                if match[2] == _GATHERED:
                    allowed_kinds = (_WHOLE,)
        return versions
