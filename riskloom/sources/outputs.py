"""Commit versioned outputs atomically so that readers never see a partial write.

Overwriting a Parquet directory deletes the old table before the new one exists. Instead, each write
goes to a new subdirectory and is committed by creating an empty marker file with the same name.
This requires no rename, so it is also safe on object stores::

    labelled/
        _commits/00000002_9f1c22ab_input-7A31    <- the latest marker is the current version
        00000001_03d5e7c0_input-52F0/
        00000002_9f1c22ab_input-7A31/

Nothing is ever deleted; retention of old versions is left to the directory's owner. Each output
assumes a single writer at a time.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.session import new_scratch_path, run_concurrently
from riskloom.sources.files import create_marker, list_names

log = logging.getLogger(__name__)


class Version(NamedTuple):
    """A committed write. The tag identifies its source input, delivery or batch."""

    number: int
    tag: str
    path: str


class VersionedOutput:
    """A table or model stored as a series of immutable versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        versions = []
        for name in list_names(self.spark, f"{self.path}/_commits"):
            number, _, tag = name.split("_", 2)
            versions.append(Version(int(number), unquote(tag), f"{self.path}/{name}"))
        return sorted(versions)

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        return max(self.versions(), default=None)

    def is_current(self, tag: str) -> bool:
        """Return whether the current version has ``tag``; an empty tag never matches."""
        current = self.current()
        return bool(tag) and current is not None and current.tag == tag

    def has_applied(self, tag: str) -> bool:
        """Return whether any committed version has ``tag``."""
        return any(version.tag == tag for version in self.versions())

    def write(
        self, rows: DataFrame, tag: str = "", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Commit ``rows`` as the new table version and return it, read back from storage."""
        with self.new_version(tag) as path:
            rows.write.parquet(path, partitionBy=list(partition_by) or None)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def write_once(
        self, tag: str, build_fn: Callable[[], DataFrame], **options
    ) -> DataFrame:
        """Build and write the table, or reuse the current version if it already has ``tag``."""
        return (
            self.read()
            if self.is_current(tag)
            else self.write(build_fn(), tag, **options)
        )

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.spark.read.parquet(self.current_path())

    def save_model(self, model: PipelineModel, tag: str = "") -> None:
        """Save the model as a new version."""
        with self.new_version(tag) as path:
            model.save(path)

    def load_model(self) -> PipelineModel:
        """Load the current version of the model."""
        return PipelineModel.load(self.current_path())

    def current_path(self) -> str:
        """Return the current version's directory, for use by external readers."""
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}.")
        return current.path

    @contextmanager
    def new_version(self, tag: str = "") -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block succeeds."""
        current = self.current()
        number = current.number + 1 if current else 1
        name = f"{number:08d}_{uuid.uuid4().hex[:8]}_{quote(tag, safe='')}"
        yield f"{self.path}/{name}"
        create_marker(self.spark, f"{self.path}/_commits/{name}")
        log.info("Committed %s/%s", self.path, name)


class OutputFolder:
    """A job's named outputs. The path defaults to a new scratch directory in shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark)

    def __getitem__(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.path}/{name}")

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return them, read back from storage."""
        write_tasks = [partial(self[name].write, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks), strict=True))
