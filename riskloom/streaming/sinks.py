"""A Parquet sink that upserts micro-batches into a keyed table with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.session import create_local_dataframe
from riskloom.sources.outputs import VersionedOutput, Version

_FULL = "full"
_CHANGES = "changes"


@dataclass(frozen=True)
class MergingSink:
    """A merge-on-read upsert sink for ``foreachBatch``.

    Each batch writes a delta with one row per key, and readers combine them with ``merge``, which
    can be any associative reduction, such as the latest row or sum per key. Every ``compact_after``
    batches, the table is compacted into a full snapshot to bound read cost. Versions are tagged
    with their batch ID, so a batch replayed after a restart is not applied twice.
    """

    output: VersionedOutput
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    compact_after: int = 16

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch."""
        live_versions = self._live_versions()
        if live_versions and batch_id <= int(live_versions[-1].tag.partition("-")[2]):
            # Stateful operators save their state only when the batch is consumed.
            changes_df.write.format("noop").mode("append").save()
        elif not live_versions:
            self.output.write(changes_df, f"{_FULL}-{batch_id}")
        elif len(live_versions) < self.compact_after:
            self.output.write(changes_df, f"{_CHANGES}-{batch_id}")
        else:
            merged_df = self.merge(changes_df.unionByName(self._read(live_versions)))
            self.output.write(merged_df, f"{_FULL}-{batch_id}")

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        live_versions = self._live_versions()
        if not live_versions:
            return create_local_dataframe(self.output.spark, [], self.schema)
        return (
            self.merge(self._read(live_versions))
            if len(live_versions) > 1
            else self._read(live_versions)
        )

    def _live_versions(self) -> list[Version]:
        versions = self.output.versions()
        snapshot_indices = [
            index
            for index, version in enumerate(versions)
            if version.tag.startswith(_FULL)
        ]
        return versions[snapshot_indices[-1] :] if snapshot_indices else []

    def _read(self, versions: list[Version]) -> DataFrame:
        return self.output.spark.read.schema(self.schema).parquet(
            *[v.path for v in versions]
        )
