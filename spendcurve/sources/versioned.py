"""Merge-on-read Parquet tables for clusters without a table format.

A table consists of a snapshot and subsequent versioned change sets, each in its own directory. A
directory is committed once Spark writes its ``_SUCCESS`` marker and is immutable from then on. An
interrupted write therefore leaves the last committed version readable, and writing that version
again is a no-op. Concurrent writers and null keys are not supported.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from spendcurve.functions.money import money_sum
from spendcurve.operators.skew import anti_join_keys
from spendcurve.sources.outputs import create_empty_df
from spendcurve.sources.workspace import glob_paths

log = logging.getLogger(__name__)

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_INITIAL_VERSION = -1


@dataclass(frozen=True)
class _BaseTable(ABC):
    """Base class that manages a table's storage layout; subclasses define how changes are merged.

    The table is compacted into a new snapshot every ``compact_every`` change sets to keep reads
    fast. Directories older than the latest snapshot are only needed to read earlier versions.
    ``partition`` names an integer key column to partition by, which enables partition pruning.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    compact_every: int = 16
    partition: str | None = None

    def version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been committed."""
        return max(self._versions("*"), default=None)

    def create(self, df: DataFrame, version: int = 0) -> None:
        """Write ``df`` as the initial snapshot if the table does not exist."""
        if self.version() is None:
            self._write(self._conform(df), _SNAPSHOT, version)

    def read(
        self, version: int | None = None, parts: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), or only the partitions in ``parts``."""
        partition_filter = (
            lit(True) if parts is None else col(self.partition).isin(list(parts))
        )
        snapshot_versions = self._versions(_SNAPSHOT, up_to=version)[-1:]
        snapshot = (
            self._scan(_SNAPSHOT, snapshot_versions)
            .filter(partition_filter)
            .drop("_version", "_removed")
        )
        base_version = max(snapshot_versions, default=_INITIAL_VERSION)
        change_versions = self._versions(_CHANGES, after=base_version, up_to=version)
        return (
            self._apply(
                snapshot, self._scan(_CHANGES, change_versions).filter(partition_filter)
            )
            if change_versions
            else snapshot
        )

    def parts(self) -> list[int]:
        """Return the sorted partition values written across all versions."""
        partition_dirs = glob_paths(
            self.spark, self.path, f"*/_version=*/{self.partition}=*"
        )
        return sorted({int(path.rpartition("=")[2]) for path in partition_dirs})

    def changed_keys(self, since: int) -> DataFrame:
        """Return the distinct keys changed or deleted after version ``since``."""
        return self._changes(since).select(*self.key).distinct()

    @abstractmethod
    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge ``changes`` into ``snapshot`` and return the result."""

    def _commit(self, changes: DataFrame, version: int) -> bool:
        latest_version = self.version()
        if latest_version == version:
            return False
        if latest_version is not None and latest_version > version:
            # Batch IDs reset when a streaming query loses its checkpoint.
            raise ValueError(
                f"{self.path} is at version {latest_version}; cannot write version {version}"
            )
        self._write(changes, _CHANGES, version)
        base_version = max(self._versions(_SNAPSHOT), default=_INITIAL_VERSION)
        if len(self._versions(_CHANGES, after=base_version)) >= self.compact_every:
            self._write(self.read(), _SNAPSHOT, version)
        return True

    def _versions(
        self, kind: str, after: int = _INITIAL_VERSION, up_to: int | None = None
    ) -> list[int]:
        markers = glob_paths(self.spark, self.path, f"{kind}/_version=*/_SUCCESS")
        versions = (
            int(marker.removesuffix("/_SUCCESS").rpartition("=")[2])
            for marker in markers
        )
        return sorted(
            v for v in versions if v > after and (up_to is None or v <= up_to)
        )

    def _changes(self, since: int) -> DataFrame:
        return self._scan(_CHANGES, self._versions(_CHANGES, after=since))

    def _scan(self, kind: str, versions: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, _removed BOOLEAN, _version BIGINT"
        if not versions:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{kind}"
        )
        df = reader.parquet(*(self._folder(kind, version) for version in versions))
        return df.select(StructType.fromDDL(schema).names)

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        if self.partition:
            df = df.hint("rebalance", self.partition)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(
            self._folder(kind, version), partitionBy=self.partition
        )
        log.info("wrote %s %d of %s", kind, version, self.path)

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/_version={version}"

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))


class VersionedTable(_BaseTable):
    """A table where an upsert replaces all rows for a key, writing only the changed rows."""

    def replace(
        self, df: DataFrame, version: int, keys: DataFrame | None = None
    ) -> bool:
        """Replace all rows for the keys in ``df``, and delete any ``keys`` missing from ``df``.

        Returns False without evaluating either DataFrame if the table is already at ``version``.
        """
        changes = self._conform(df).withColumn("_removed", lit(False))
        if keys is not None:
            tombstones = keys.select(*self.key).withColumn("_removed", lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._commit(changes, version)

    def changed_rows(self, since: int) -> DataFrame:
        """Return the current rows for ``changed_keys`` without scanning the snapshot."""
        return self._latest(self._changes(since))

    def _latest(self, changes: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.key).orderBy(desc("_version"))
        return (
            changes.withColumn("_age", rank().over(newest_first))
            .filter("_age = 1 AND NOT _removed")
            .drop("_age", "_version", "_removed")
        )

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = anti_join_keys(snapshot, changes.select(*self.key))
        return self._latest(changes).unionByName(unchanged)


class AdditiveTable(_BaseTable):
    """A table of counts and monetary totals per key; deltas are appended and summed on read."""

    def add(self, df: DataFrame, version: int) -> bool:
        """Add ``df`` to the per-key totals; return False if the table is already at ``version``."""
        return self._commit(self._conform(df), version)

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        agg_exprs = [
            (money_sum(name) if dtype == "double" else F.sum(name)).alias(name)
            for name, dtype in snapshot.dtypes
            if name not in self.key
        ]
        return (
            snapshot.unionByName(changes.select(snapshot.columns))
            .groupBy(*self.key)
            .agg(*agg_exprs)
        )
