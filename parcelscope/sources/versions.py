"""Versioned Parquet tables with atomic commits.

Each version is a `version=N` directory, committed only once Spark writes its `_SUCCESS` marker.
An interrupted job rewrites the same version, so no rows are lost or duplicated. Cleanup of
superseded versions is left to the storage retention policy.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelscope.operators.joins import build_key_range_predicate, with_join_hint
from parcelscope.operators.relational import deduplicate
from parcelscope.sources.filesystem import list_matching_folders

# Always overwrite the whole version and write a success marker, regardless of session config.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class VersionedTable:
    """A table whose versions are full snapshots (`latest`) or incremental appends (`appended`)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        split_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.split_by = split_by

    def versions(self, before: int | None = None) -> list[int]:
        """List the committed versions, oldest first."""
        folders = list_matching_folders(self.spark, f"{self.path}/version=*/_SUCCESS")
        committed_versions = sorted(
            int(name.removeprefix("version=")) for name in folders
        )
        return [
            version
            for version in committed_versions
            if before is None or version < before
        ]

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write `df` as `version`, overwriting any previous attempt, and read it back."""
        writer = df.write.mode("overwrite").options(**_WRITE_OPTIONS)
        writer.partitionBy(*self.split_by).parquet(f"{self.path}/version={version}")
        return self.read([version])

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, returning an empty DataFrame if none are given."""
        paths = [f"{self.path}/version={version}" for version in versions]
        reader = self.spark.read.schema(self.schema)
        if paths and self.split_by:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).drop("version")

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version."""
        return self.read(self.versions(before)[-1:])

    def appended(self, before: int | None = None) -> DataFrame:
        """Read the union of all committed versions."""
        return self.read(self.versions(before))


class UpsertTable:
    """A merge-on-read table that keeps the row with the highest `revision` for each key.

    An upsert writes only the incoming rows. Every `merge_every` versions, changes are compacted
    into a full snapshot, which bounds the number of directories a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        revision: str,
        merge_every: int = 32,
    ) -> None:
        self._changes = VersionedTable(spark, f"{path}/changes", schema)
        self._merged = VersionedTable(spark, f"{path}/merged", schema)
        self._key = key
        self._revision = revision
        self._merge_every = merge_every

    def upsert(self, updates: DataFrame, version: int) -> DataFrame:
        """Write `updates` as `version` and read them back."""
        written_df = self._changes.write(updates, version)
        if (version + 1) % self._merge_every == 0:
            self._merged.write(
                self._newest(self._history(version).unionByName(written_df)), version
            )
        return written_df

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state or the state `before` a version, optionally filtered to `keys`."""
        history = self._history(before)
        if keys is not None:
            pruned_history = history.filter(build_key_range_predicate(keys, self._key))
            history = pruned_history.join(
                with_join_hint(keys.select(self._key)), self._key, "left_semi"
            )
        return self._newest(history)

    def _history(self, before: int | None) -> DataFrame:
        snapshot_versions = self._merged.versions(before)[-1:]
        change_versions = [
            version
            for version in self._changes.versions(before)
            if [version] > snapshot_versions
        ]
        return self._merged.read(snapshot_versions).unionByName(
            self._changes.read(change_versions)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return deduplicate(df, [self._key], [F.desc(self._revision)])
