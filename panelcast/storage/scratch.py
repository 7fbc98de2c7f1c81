"""Scratch directories under the cluster's shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from panelcast.storage.files import get_filesystem_and_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[Scratch]] = ContextVar("scratch folders")


def get_shared_directory(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It is optional in local mode only."""
    context = spark.sparkContext
    directory = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if directory:
        return directory.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="panelcast-"))
    return context.getCheckpointDir()


class Scratch:
    """A new, empty directory on shared storage that is deleted when the application exits.

    If created within a :func:`scratch_scope`, it is deleted when that scope exits.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.path = f"{get_shared_directory(spark)}/panelcast-{purpose}-{uuid4().hex}"
        self._file_system, self._location = get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
        _scoped_scratch_dirs.get([]).append(self)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write the rows to this directory as Parquet and read them back."""
        table_path = f"{self.path}/rows"
        rows.write.parquet(table_path)
        return rows.sparkSession.read.schema(rows.schema).parquet(table_path)

    def discard(self) -> None:
        """Delete the directory now rather than on application exit."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all scratch directories created in the block or decorated function.

    Use it for jobs that commit their results and return nothing that reads from those directories.
    """
    scratch_dirs: list[Scratch] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch in scratch_dirs:
            scratch.discard()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage to compute it once and truncate its lineage.

    Unlike a cache, the written copy survives executor loss. It also gives later queries column
    pruning, filter pushdown and accurate size statistics for join planning.
    """
    return Scratch(rows.sparkSession, purpose).keep(rows)


def materialize_by(
    rows: DataFrame, partition_cols: Sequence[str], purpose: str
) -> DataFrame:
    """Like :func:`materialize`, but partition by ``partition_cols`` to allow partition pruning."""
    table_path = f"{Scratch(rows.sparkSession, purpose).path}/rows"
    rows.write.partitionBy(*partition_cols).parquet(table_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_path)


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so that streams do not leak scratch files."""
    scratch = Scratch(rows.sparkSession, purpose)
    try:
        yield scratch.keep(rows)
    finally:
        scratch.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a large DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        # Populate the cache eagerly, or concurrent readers would hold task slots waiting for it.
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
