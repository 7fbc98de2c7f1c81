"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to new directories. It becomes visible once a small commit file in ``_commits``
references them, so a job that fails midway leaves readers on the previous snapshot. Nothing is
overwritten. A writer vacuums its own files once no retained commit references them, which bounds
the storage used by a long-running stream. It never deletes pre-existing files.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.session import map_concurrently, create_local_df
from panelcast.storage.files import (
    create_file,
    list_names,
    get_filesystem_and_path,
    read_file,
)

# A table that is read on every batch should be compacted once it has more directories than this.
MAX_FOLDERS = 32
# A reader's snapshot stays valid for this many subsequent commits.
RETAINED_COMMITS = 16

_LOG, _BUCKET = "_commits", "key_bucket"


class Step(NamedTuple):
    """An idempotency key for a commit: a named load or a stream's numbered micro-batch."""

    name: str
    number: int = 0


class Buckets(NamedTuple):
    """A spec for hash-partitioning a table into subdirectories, so key lookups can prune them."""

    columns: Sequence[str]
    n_buckets: int

    def number(self) -> Column:
        return F.pmod(F.xxhash64(*self.columns), F.lit(self.n_buckets))


class Store:
    """A snapshot of the tables under ``path`` when opened, plus this instance's own commits.

    A store supports one writer at a time. A commit fails if another writer has committed since.

    Args:
        retained_commits: Number of subsequent commits for which a snapshot stays readable.
    """

    def __init__(
        self, spark: SparkSession, path: str, retained_commits: int = RETAINED_COMMITS
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._state = {"version": 0, "tables": {}, "steps": {}}
        if version := self._last_version():
            self._state = json.loads(
                read_file(spark, f"{self.path}/{_commit_file_path(version)}")
            )
        self._retained = deque([self._state], maxlen=retained_commits + 1)
        self._written: set[str] = set()

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def tables(self) -> list[str]:
        """The names of the committed tables."""
        return list(self._state["tables"])

    def has_applied(self, step: Step | None) -> bool:
        """Return whether this step, or a higher-numbered one with the same name, is committed."""
        return (
            step is not None and self._state["steps"].get(step.name, -1) >= step.number
        )

    def folders(self, table: str) -> list[str]:
        """Return the Parquet directories that make up a table, oldest first."""
        return [f"{self.path}/{table}/{part}" for part in self._entry(table)["parts"]]

    def buckets(self, table: str) -> Buckets | None:
        """Return the table's bucket spec, or ``None`` if it is not bucketed."""
        bucket_spec = self._entry(table).get("buckets")
        return bucket_spec and Buckets(*bucket_spec)

    def read(self, table: str, buckets: Collection[int] | None = None) -> DataFrame:
        """Read a table, or only the given buckets of a bucketed one without listing the others."""
        schema, paths = StructType.fromJson(self._entry(table)["schema"]), self.folders(
            table
        )
        if buckets is not None:
            bucket_dirs = {f"{_BUCKET}={bucket_id}" for bucket_id in buckets}
            paths = [
                f"{directory}/{name}"
                for directory in paths
                for name in bucket_dirs.intersection(list_names(self.spark, directory))
            ]
        if not paths:
            return create_local_df(self.spark, [], schema.toDDL())
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def commit(
        self,
        *,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        step: Step | None = None,
        buckets: Buckets | None = None,
    ) -> None:
        """Atomically replace some tables and append to others, unless ``step`` is already applied.

        New and replaced tables use ``buckets``; appends use the table's existing bucket spec.
        """
        if self.has_applied(step):
            return
        replace, append = replace or {}, append or {}
        version = self.version + 1
        part = f"{version:06d}-{uuid4().hex[:12]}"
        tables = dict(self._state["tables"])
        for name, df in {**replace, **append}.items():
            if name in append and name in tables:
                self._check_columns(name, df)
                tables[name] = {**tables[name], "parts": [*tables[name]["parts"], part]}
            else:
                schema = df.schema.jsonValue()
                tables[name] = {"schema": schema, "buckets": buckets, "parts": [part]}

        def write_table(table: tuple[str, DataFrame]) -> None:
            name, df = table
            writer = df.write
            if bucket_spec := tables[name].get("buckets"):
                bucketed_df = df.withColumn(_BUCKET, Buckets(*bucket_spec).number())
                writer = bucketed_df.hint("rebalance", _BUCKET).write.partitionBy(
                    _BUCKET
                )
            writer.parquet(f"{self.path}/{name}/{part}")
            self._written.add(f"{name}/{part}")

        map_concurrently(self.spark, write_table, {**replace, **append}.items())
        steps = {**self._state["steps"], **({step.name: step.number} if step else {})}
        state = {"version": version, "tables": tables, "steps": steps}
        if self._last_version() != self.version:
            raise FileExistsError(f"another writer has committed to {self.path}")
        create_file(
            self.spark, f"{self.path}/{_commit_file_path(version)}", json.dumps(state)
        )
        self._state = state
        self._written.add(_commit_file_path(version))
        self._retained.append(state)
        self._vacuum()

    def superseded(self) -> list[str]:
        """List table directories the current snapshot does not reference, for manual cleanup."""
        existing_paths = {
            f"{table}/{name}"
            for table in self.tables
            for name in list_names(self.spark, f"{self.path}/{table}")
            if name[:6].isdigit()
        }
        return [
            f"{self.path}/{name}"
            for name in sorted(existing_paths - _get_referenced_paths(self._state))
        ]

    def _vacuum(self) -> None:
        """Delete paths written by this instance that no retained snapshot references."""
        for name in sorted(
            self._written.difference(*map(_get_referenced_paths, self._retained))
        ):
            file_system, hadoop_path = get_filesystem_and_path(
                self.spark, f"{self.path}/{name}"
            )
            file_system.delete(hadoop_path, True)
            self._written.remove(name)

    def _last_version(self) -> int:
        names = list_names(self.spark, f"{self.path}/{_LOG}")
        return max(
            (int(name[:-5]) for name in names if name.endswith(".json")), default=0
        )

    def _entry(self, table: str) -> dict:
        if table not in self._state["tables"]:
            raise LookupError(
                f"{self.path} has no table {table!r}; it has {self.tables}"
            )
        return self._state["tables"][table]

    def _check_columns(self, table: str, df: DataFrame) -> None:
        schema = StructType.fromJson(self._entry(table)["schema"])
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"cannot append {dict(df.dtypes)} to {table!r}, which has {expected_dtypes}"
            )


def _commit_file_path(version: int) -> str:
    return f"{_LOG}/{version:012d}.json"


def _get_referenced_paths(state: dict) -> set[str]:
    """Return a snapshot's commit file and data directories, relative to the store root."""
    parts = {
        f"{name}/{part}"
        for name, table in state["tables"].items()
        for part in table["parts"]
    }
    return parts | {_commit_file_path(state["version"])}
