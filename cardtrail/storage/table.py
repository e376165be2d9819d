"""A Parquet table whose writes can be retried after a failure without losing or duplicating rows."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from cardtrail.functions.columns import all_of
from cardtrail.functions.frames import only
from cardtrail.skew.joins import is_small, join_on_keys
from cardtrail.storage.files import SharedFolder

WITHDRAWN = "withdrawn"

# Number of similarly sized commit directories that triggers compaction.
FOLDERS_PER_GATHERING = 16

_COMMIT = "commit"
_SCHEMA = "_schema.json"


class _Commit(NamedTuple):
    """A committed subdirectory covering the writes from ``since`` through ``number``."""

    folder: str
    number: int
    since: int
    label: str

    @classmethod
    def of(cls, folder: str) -> _Commit:
        number, since, label, _ = folder.removeprefix(f"{_COMMIT}=").split(".")
        return cls(folder, int(number), int(since), label)


class StoredTable:
    """A table stored as one Parquet subdirectory per commit.

    Writes are atomic: a commit becomes visible only once its marker file exists. Labelled writes are idempotent:
    repeating a label is a no-op, so micro-batches can be replayed safely. Upserts are merge-on-read and store only
    the changed rows, so their cost is independent of table size. Small commits are compacted periodically to keep
    reads cheap as writes accumulate. Files are never overwritten or deleted. Concurrent writers are not supported.

    Tables with a ``key`` support ``upsert``, tables without one support ``append``, and both support ``replace``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self._root = SharedFolder(spark, path)
        self.path = self._root.path
        self.key = list(key)
        self.partition_by = list(partition_by)
        self._commits = [_Commit.of(folder) for folder in self._root.committed()]

    def exists(self, before: str | None = None) -> bool:
        """Return whether any commit exists, optionally counting only those preceding the one labelled ``before``."""
        return bool(self._live(before))

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == label for commit in self._commits)

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first."""
        return [commit.label for commit in self._commits if commit.label]

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows to a table without a key."""
        if self.key:
            raise ValueError("a table with a key takes upserts, not appends")
        self._extend(rows, label)

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Insert or replace one row per key. A row whose optional ``withdrawn`` column is true deletes its key."""
        if not self.key:
            raise ValueError("only a table with a key takes upserts")
        self._extend(rows, label)

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Replace the table's contents with ``rows``. Readers see the previous snapshot until the write commits."""
        if self._is_due(label):
            self._write(rows, label, since=0)

    def compact(self) -> list[str]:
        """Compact the table into a single commit directory and return the ``obsolete`` paths."""
        self.replace(self.read())
        return self.obsolete()

    def obsolete(self) -> list[str]:
        """Return the paths of superseded commits. They are safe to delete while no job is using the table."""
        return self._paths(sorted(set(self._commits) - set(self._live())))

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the commit labelled ``before``."""
        commits = self._live(before)
        if not commits:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        if not self.key or len(commits) == 1:
            return self._visible(self._scan(commits))
        base = self._scan(commits[:1])
        changes = self._scan(commits[1:])
        version = F.substring_index(_COMMIT, ".", 1).cast("long")
        changed_keys = changes.select(*self.key, version).toDF(
            *(f"_changed_{key}" for key in self.key), "_changed_in"
        )
        if is_small(changed_keys):
            keys_match = all_of(
                F.col(key).eqNullSafe(F.col(f"_changed_{key}")) for key in self.key
            )
            is_outdated = keys_match & (version < F.col("_changed_in"))
            return self._visible(
                self._scan(commits).join(
                    F.broadcast(changed_keys), is_outdated, "left_anti"
                )
            )
        # The base commit is usually much larger than the rest, so anti-join it instead of sorting it by commit.
        unchanged = join_on_keys(base, changes.select(*self.key), self.key, "left_anti")
        return self._visible(unchanged.unionByName(self._newest(changes)))

    def written(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by the commit with this label."""
        if not self.has(label):
            raise KeyError(f"{self.path} has no write labelled {label!r}")
        return self._visible(
            self._scan([commit for commit in self._commits if commit.label == label])
        )

    def _is_due(self, label: str) -> bool:
        if not re.fullmatch(r"[A-Za-z0-9_-]*", label):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-', unlike {label!r}"
            )
        return not (label and self.has(label))

    def _extend(self, rows: DataFrame, label: str) -> None:
        if not self._is_due(label):
            return
        if self._commits:
            expected = _column_types(self._schema(self._commits[-1]))
            actual = _column_types(self._columns(rows))
            if expected != actual:
                raise ValueError(
                    f"{self.path} has the columns {expected}, not {actual}"
                )
        # Compact before writing so that a replayed write can still read the snapshot that preceded it.
        self._gather()
        self._write(rows, label)

    def _gather(self) -> None:
        """Compact the latest commits if none is larger than the others combined.

        This bounds write amplification: each row is rewritten at most log n times.
        """
        live_commits = self._live()
        if len(live_commits) < FOLDERS_PER_GATHERING:
            return
        sizes = [self._root.size(commit.folder) for commit in live_commits]
        for start in range(len(live_commits) - FOLDERS_PER_GATHERING + 1):
            if 2 * max(sizes[start:]) <= sum(sizes[start:]):
                rows = self._scan(live_commits[start:])
                self._write(
                    (self._newest(rows) if self.key else rows).drop(_COMMIT),
                    since=live_commits[start].since,
                )
                return

    def _write(
        self, rows: DataFrame, label: str = "", since: int | None = None
    ) -> None:
        version = self._commits[-1].number + 1 if self._commits else 0
        folder = f"{_COMMIT}={version:010d}.{version if since is None else since}.{label}.{uuid.uuid4().hex}"
        schema = self._columns(rows)
        rows.write.partitionBy(*self.partition_by).parquet(f"{self.path}/{folder}")
        skip_if_empty = version and since is None and not label
        if (
            skip_if_empty
            and self.spark.read.schema(schema)
            .parquet(f"{self.path}/{folder}")
            .isEmpty()
        ):
            return
        self._root.write_text(f"{folder}/{_SCHEMA}", schema.json())
        self._root.commit(folder)
        self._commits.append(_Commit.of(folder))

    def _live(self, before: str | None = None) -> list[_Commit]:
        live_commits = []
        for commit in self._commits:
            if before and commit.label == before:
                break
            live_commits = [
                *(earlier for earlier in live_commits if earlier.number < commit.since),
                commit,
            ]
        return live_commits

    def _paths(self, commits: Sequence[_Commit]) -> list[str]:
        return [f"{self.path}/{commit.folder}" for commit in commits]

    def _columns(self, rows: DataFrame) -> StructType:
        return (rows.drop(WITHDRAWN) if self.key else rows).schema

    def _schema(self, commit: _Commit) -> StructType:
        return StructType.fromJson(
            json.loads(self._root.read_text(f"{commit.folder}/{_SCHEMA}"))
        )

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = self._schema(commits[-1]).add(_COMMIT, StringType())
        if self.key:
            schema.add(WITHDRAWN, BooleanType())
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return only(reader.parquet(*self._paths(commits)), schema.names)

    def _newest(self, rows: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.key).orderBy(F.desc(_COMMIT))
        return (
            rows.withColumn("_age", F.row_number().over(newest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def _visible(self, rows: DataFrame) -> DataFrame:
        if self.key:
            rows = rows.filter(~F.col(WITHDRAWN).eqNullSafe(True)).drop(WITHDRAWN)
        return rows.drop(_COMMIT)


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
