"""Publishing and reading warehouse relations.

Views are session-scoped names over lazy plans (the bronze layer). Tables are
stored as Parquet under a store root with all-or-nothing replacement:

* every write goes to a fresh version folder that no reader knows about yet;
* once all tables of a build are written, one small manifest entry naming
  their folders is committed (a single-file Spark write);
* readers resolve a table through the newest manifest entry that names it.

A build stopped part-way leaves only unreferenced version folders, so readers
keep seeing the previous complete tables, and a rerun commits a complete new
set. Old versions are kept for readers still using them; retention is left
to the operator of the store, who can list them with
:meth:`TableStore.superseded_versions`. A job that must leave none of its own
behind calls :meth:`TableStore.remove_superseded`.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Mapping
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MANIFEST = "_manifest"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


class TableStore:
    """Versioned Parquet tables under ``root`` with atomic multi-table commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._own: set[str] = set()

    def _manifest_path(self) -> str:
        return os.path.join(self.root, _MANIFEST)

    def write_version(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a new version folder of table ``name``; not yet visible."""
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = os.path.join(self.root, name, f"version-{stamp}")
        self._own.add(urlparse(path).path)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def commit(self, locations: Mapping[str, str]) -> None:
        """Make the given version folders the current tables, all at once."""
        commit_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows = [(name, path, commit_id) for name, path in locations.items()]
        entry = self.spark.createDataFrame(rows, "table_name string, location string, commit_id string")
        entry.coalesce(1).write.mode("errorifexists").parquet(os.path.join(self._manifest_path(), commit_id))

    def publish(self, tables: Mapping[str, DataFrame], partition_by: Mapping[str, list[str]] | None = None) -> None:
        """Write every table, then commit them together."""
        partition_by = partition_by or {}
        locations = {name: self.write_version(df, name, partition_by.get(name)) for name, df in tables.items()}
        self.commit(locations)

    def publish_table(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored rows."""
        location = self.write_version(df, name)
        self.commit({name: location})
        return self.spark.read.parquet(location)

    def current_locations(self) -> dict[str, str]:
        """Folder of the current version of every committed table."""
        try:
            manifest = self.spark.read.option("recursiveFileLookup", "true").parquet(self._manifest_path())
        except Exception as exc:  # no commit yet
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return {}
            raise
        latest = (
            manifest.groupBy("table_name")
            .agg(F.max(F.struct("commit_id", "location")).alias("v"))
            .select("table_name", "v.location")
        )
        return {r["table_name"]: r["location"] for r in latest.collect()}

    def location(self, name: str) -> str:
        """Folder of the current version of table ``name``."""
        locations = self.current_locations()
        if name not in locations:
            raise KeyError(f"table {name!r} has not been published under {self.root}")
        return locations[name]

    def read(self, name: str) -> DataFrame:
        """The current rows of table ``name``."""
        return self.spark.read.parquet(self.location(name))

    def read_many(self, names: list[str]) -> dict[str, DataFrame]:
        """The current rows of several tables, resolved from one read of the manifest.

        Tables committed together are read at the same version.
        """
        locations = self.current_locations()
        missing = [n for n in names if n not in locations]
        if missing:
            raise KeyError(f"tables {missing} have not been published under {self.root}")
        return {n: self.spark.read.parquet(locations[n]) for n in names}

    def superseded_versions(self) -> list[str]:
        """Version folders that no current table uses, for the operator's retention job.

        Nothing is deleted here; readers that started before a commit may
        still be reading an older version. Only folder names under the store
        are listed (from the file index), no data is read.
        """
        current = set(self.current_locations().values())
        found: set[str] = set()
        for name in {os.path.basename(os.path.dirname(loc)) for loc in current}:
            try:
                files = self.spark.read.option("recursiveFileLookup", "true").parquet(
                    os.path.join(self.root, name)
                ).inputFiles()
            except Exception as exc:
                if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                    continue
                raise
            for path in files:
                parts = path.split("/")
                version = next((i for i, p in enumerate(parts) if p.startswith("version-")), None)
                if version is not None:
                    found.add("/".join(parts[: version + 1]))
        in_use = {urlparse(loc).path.rstrip("/") for loc in current}
        return sorted(v for v in found if urlparse(v).path.rstrip("/") not in in_use)

    def remove_superseded(self) -> list[str]:
        """Delete the superseded versions that this object wrote; returns those of earlier runs, which stay.

        Readers that still use a deleted version fail.
        """
        left = []
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for version in self.superseded_versions():
            if urlparse(version).path not in self._own:
                left.append(version)
                continue
            path = jvm.org.apache.hadoop.fs.Path(version)
            path.getFileSystem(conf).delete(path, True)
        return left

    def exists(self, name: str) -> bool:
        return name in self.current_locations()


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a published table by name from the store at ``root``."""
    return TableStore(spark, root).read(name)
