"""Versioned Parquet tables with atomic, idempotent batch commits.

Plain Parquet cannot be updated safely: an interrupted overwrite loses existing rows, and a
retry may apply a batch twice. Each commit therefore writes its partitions to a new directory,
then publishes a small versioned manifest that maps every partition to its directory.
"""

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit

from tallyhouse import storage
from tallyhouse.frames import checkpoint_with_metrics, create_report_df

_PARTITION = "partition"
# Reserved manifest key that cannot collide with a partition name.
_SOURCES = "/sources"


@dataclass(frozen=True)
class Snapshot:
    """A table's state at one version (-1 before the first commit), including the ``sources`` merged so far."""

    table: "VersionedTable"
    version: int
    folders: dict[str, str]
    sources: Sequence[str] = ()

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        selected = (
            self.folders.keys()
            if partitions is None
            else self.folders.keys() & partitions
        )
        paths = [
            f"{self.table.path}/{self.folders[name]}/{_PARTITION}={name}"
            for name in sorted(selected)
        ]
        if not paths:
            return create_report_df(self.table.spark, [], self.table.schema)
        return self.table.spark.read.schema(self.table.schema).parquet(*paths)

    def changed_partitions(self) -> set[str]:
        """Return the partitions written by this version."""
        return {
            name
            for name, folder in self.folders.items()
            if folder.startswith(f"version-{self.version}-")
        }


class VersionedTable:
    """A single-writer table that uses batch IDs as version numbers.

    ``partition_by`` must evaluate to a non-null date, integer or path-safe string. A commit
    rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._is_partitioned = partition_by is not None
        self._partition = (lit("all") if partition_by is None else partition_by).cast(
            "string"
        )
        self._own_folders: dict[int, str] = {}

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self.latest().read()

    def latest(self) -> Snapshot:
        """Return the latest snapshot."""
        return self._snapshot(max(self._versions(), default=-1))

    def before(self, version: int) -> Snapshot:
        """Return the latest snapshot before ``version``. A retried batch gets the same base snapshot."""
        if self.has(version - 1):
            return self._snapshot(version - 1)
        return self._snapshot(
            max((v for v in self._versions() if v < version), default=-1)
        )

    def has(self, version: int) -> bool:
        """Return whether a version has been committed."""
        return version >= 0 and storage.exists(self.spark, self._version_file(version))

    def locate(self, df: DataFrame) -> tuple[DataFrame, set[str]]:
        """Checkpoint the DataFrame and return it with the names of its target partitions."""
        df, metrics = checkpoint_with_metrics(
            df, partitions=collect_set(self._partition)
        )
        return df, set(metrics["partitions"])

    def commit(
        self,
        version: int,
        df: DataFrame,
        replacing: Iterable[str] | None = None,
        sources: Sequence[str] = (),
    ) -> Snapshot:
        """Overwrite the given partitions, or the whole table by default, and record the ``sources``.

        Committing an existing version is a no-op, which makes batch retries idempotent.
        """
        if self.has(version):
            return self._snapshot(version)
        base_snapshot = self.before(version)
        replaced = set(base_snapshot.folders if replacing is None else replacing)
        retained = {
            name: folder
            for name, folder in base_snapshot.folders.items()
            if name not in replaced
        }
        new_folder = f"version-{version}-{uuid.uuid4().hex}"
        sources = [*base_snapshot.sources, *sources]
        written = self._write(df, new_folder)
        if overlap := retained.keys() & written.keys():
            raise ValueError(
                f"rows belong in partitions that are not being replaced: {sorted(overlap)}"
            )
        manifest = json.dumps(retained | written | {_SOURCES: sources})
        storage.publish_control_file(self.spark, self._version_file(version), manifest)
        self._own_folders[version] = new_folder
        return Snapshot(self, version, retained | written, sources)

    def upsert(self, version: int, updates_df: DataFrame, keys: list[str]) -> Snapshot:
        """Replace existing rows that match on non-null keys and insert the remaining updates."""
        updates_df, affected_partitions = self.locate(updates_df)
        unchanged_df = (
            self.before(version)
            .read(affected_partitions)
            .join(updates_df, keys, "left_anti")
        )
        return self.commit(
            version, unchanged_df.unionByName(updates_df), affected_partitions
        )

    def merge(
        self,
        version: int,
        updates_df: DataFrame,
        keys: list[str],
        sources: Sequence[str] = (),
        /,
        **agg_exprs: Column,
    ) -> Snapshot:
        """Insert rows with new keys and aggregate the rest with their matching existing rows.

        Each keyword argument maps a column name to its aggregate expression, such as a sum.
        """
        updates_df, affected_partitions = self.locate(updates_df)
        combined_df = (
            self.before(version).read(affected_partitions).unionByName(updates_df)
        )
        merged_df = combined_df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        return self.commit(version, merged_df, affected_partitions, sources)

    def expire(self) -> None:
        """Delete unreferenced versions written by this instance. Earlier runs are left to a retention job."""
        # Retain the last two versions even if they wrote no rows, because their manifests are still needed.
        candidates = list(self._own_folders.items())[:-2]
        unused_paths = self.unused_folders() if candidates else []
        for version, folder in candidates:
            if f"{self.path}/{folder}" in unused_paths:
                storage.remove_owned_path(self.spark, self._version_file(version))
                storage.remove_owned_path(
                    self.spark, f"{self.path}/{self._own_folders.pop(version)}"
                )

    def unused_folders(self) -> list[str]:
        """Return the data directories that are safe to delete.

        The version before the latest is retained because a retried batch uses it as its base snapshot.
        """
        latest = self.latest()
        referenced = {
            *latest.folders.values(),
            *self.before(latest.version).folders.values(),
        }
        matches = (
            re.fullmatch(r"version-(\d+)-\w+", name)
            for name in storage.list_names(self.spark, self.path)
        )
        candidates = {
            match[0] for match in matches if match and int(match[1]) <= latest.version
        }
        return [f"{self.path}/{name}" for name in sorted(candidates - referenced)]

    def _write(self, df: DataFrame, folder: str) -> dict[str, str]:
        output_df = df.withColumn(_PARTITION, self._partition)
        if self._is_partitioned:
            # Rebalance so small partitions get one file each and large ones are split across tasks.
            output_df = output_df.hint("rebalance", _PARTITION)
        output_df.write.partitionBy(_PARTITION).parquet(f"{self.path}/{folder}")
        names = storage.list_names(self.spark, f"{self.path}/{folder}")
        return {
            name.removeprefix(f"{_PARTITION}="): folder
            for name in names
            if name.startswith(f"{_PARTITION}=")
        }

    def _snapshot(self, version: int) -> Snapshot:
        if version < 0:
            return Snapshot(self, -1, {})
        manifest = json.loads(
            storage.read_control_file(self.spark, self._version_file(version))
        )
        sources = manifest.pop(_SOURCES, [])
        return Snapshot(self, version, manifest, sources)

    def _versions(self) -> list[int]:
        file_names = storage.list_names(self.spark, f"{self.path}/_versions")
        return [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version}.json"
