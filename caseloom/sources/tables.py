"""Versioned Parquet tables with atomic overwrites, appends and upserts.

Overwriting a Parquet directory in place loses data if the job fails, or if the job also reads that
directory, as every merge does. Each write therefore goes to a new numbered directory and is
committed only when a small metadata file is published alongside the data:

    solicitudes/000001-whole-seed/    solicitudes/000002-keyed-night-2025-03-03/

A write is `whole` (overwrite), `added` (append) or `keyed` (upsert). A keyed write holds all rows
for a set of keys and supersedes their earlier rows, so a nightly run writes only its changes.

A table supports one writer at a time. This module never deletes files; see `Table.superseded`.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseloom.model.entities import KEYED_TABLES
from caseloom.operators.lookup import semi_join, anti_join
from caseloom.sources import files
from caseloom.sources.buckets import bucket_count, read_bucketed, write_bucketed
from caseloom.sources.scratch import COMPRESSION_OPTIONS, scratch_folder

_LAYOUT_FILE = "_layout.json"
_LABEL_PATTERN = r"[\w.-]*"
_FOLDER_NAME_PATTERN = re.compile(
    rf"(\d+)-(whole|added|keyed|folded)-?({_LABEL_PATTERN})"
)
_WRITE = "_write"
_GONE = "_gone"
_BEFORE = "_row_before"
# Number of keyed writes that triggers compaction into a new copy of the table.
MAX_KEYED_WRITES = 24


def validate_label(label: str) -> None:
    """Raise ValueError if `label` cannot be used in a directory name."""
    if not re.fullmatch(_LABEL_PATTERN, label):
        raise ValueError(
            f"A label takes only letters, digits, '.', '_' and '-': {label!r}"
        )


@dataclass(frozen=True, order=True)
class _Write:
    number: int
    kind: str
    label: str
    folder: str

    @property
    def replaces(self) -> bool:
        return self.kind in ("whole", "folded")


def _is_keyed(folder: str) -> bool:
    return _FOLDER_NAME_PATTERN.fullmatch(folder.rpartition("/")[2])[2] == "keyed"


def _folders_since_last_overwrite(writes: Iterator[_Write]) -> list[str]:
    folders = []
    for write in writes:
        folders.append(write.folder)
        if write.replaces:
            break
    return folders


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table. Writes with a `label` are idempotent across retries.

    A table with a unique `key` is bucketed by that key once it is large. From then on, a merge
    shuffles only the incoming rows.
    """

    spark: SparkSession
    path: str
    key: str | None = None

    def exists(self) -> bool:
        return any(self._finished())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(label and self._labelled(label))

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the write labelled `before`."""
        return self.read_folders(self.folders(before))

    def read_written(self, label: str) -> DataFrame:
        """Read only the rows stored by the write with this label."""
        return self.read_folders(self._labelled(label))

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Read the table's rows from `folders`, which must be ordered newest first."""
        if not folders:
            raise FileNotFoundError(f"No such finished write in {self.path}")
        layout = self._layout(folders[0])
        schema = StructType.fromJson(layout["schema"])
        key = layout["key"]
        if layout["buckets"] and len(folders) == 1:
            return read_bucketed(self.spark, folders[0], schema, key, layout["buckets"])
        if _GONE not in schema.names:
            return self.spark.read.schema(schema).parquet(*folders)

        changes_df, history_df = self._states(folders)
        keys_df = changes_df.select(
            F.col(key).alias("_written_key"), F.col(_WRITE).alias("_written")
        )
        keys_df = keys_df if key == self.key else keys_df.distinct()
        is_superseded = F.col(_WRITE) < F.col("_written")
        df = history_df.filter(~F.col(_GONE))
        return anti_join(df, key, keys_df, "_written_key", is_superseded).drop(
            _WRITE, _GONE
        )

    def read_keys(
        self, keys_df: DataFrame, join_key: str, folders: list[str] | None = None
    ) -> DataFrame:
        """Read the rows whose unique key is in `keys_df`, without resolving other keys' changes."""
        folders = folders or self.folders()
        if not folders or not _is_keyed(folders[0]):
            return semi_join(self.read_folders(folders), self.key, keys_df, join_key)
        history_df = semi_join(self._states(folders)[1], self.key, keys_df, join_key)
        history_df = history_df.withColumn(
            "_latest", F.max(_WRITE).over(Window.partitionBy(self.key))
        )
        is_current = (F.col(_WRITE) == F.col("_latest")) & ~F.col(_GONE)
        return history_df.filter(is_current).drop(_WRITE, _GONE, "_latest")

    def version(self) -> int:
        """Return the table version, which increases with each commit and is 0 before the first."""
        return next((write.number for write in self._finished()), 0)

    def changed_since(self, version: int, keys_only: bool = False) -> DataFrame | None:
        """Return the history, from `version` onward, of the rows written after that version.

        Returns None if there are no later writes. With `keys_only`, returns only the keys, which
        avoids reading the earlier row versions.
        """
        writes = list(self._finished())
        later_writes = [w for w in writes if w.number > version and w.kind != "folded"]
        if not later_writes:
            return None
        base_folders = _folders_since_last_overwrite(
            write for write in writes if write.number <= version
        )
        schema = StructType.fromJson(self._layout(later_writes[0].folder)["schema"])
        changes_df = self.spark.read.schema(schema).parquet(
            *[write.folder for write in later_writes]
        )
        changes_df = changes_df.drop(_WRITE, _GONE)
        if keys_only:
            return changes_df.select(self.key)
        if not base_folders:
            return changes_df
        previous_df = self.read_keys(changes_df, self.key, base_folders)
        return changes_df.unionByName(previous_df, allowMissingColumns=True)

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with `rows` and read it back."""
        if not self.has(label):
            self._write(rows, "whole", label, self._buckets_for(rows))
        return self.read()

    def update(
        self, transform: Callable[[DataFrame | None], DataFrame], label: str = ""
    ) -> DataFrame:
        """Overwrite the table with `transform` applied to its rows, or to None for a new table."""
        if self.has(label):
            return self.read()
        if not self.exists():
            return self.replace(transform(None), label)
        current_df = self.read()
        self._write(
            transform(current_df), "whole", label, self._buckets_for(current_df)
        )
        return self.read()

    def revise(
        self,
        keys_df: DataFrame | None,
        transform: Callable[[DataFrame], DataFrame],
        label: str = "",
    ) -> None:
        """Apply `transform` to rows matching `keys_df` (all if None) and upsert the changed rows.

        `transform` must pass through unknown columns and may add rows. Adding a column triggers
        a one-time rewrite of the whole table.
        """
        if self.has(label):
            return
        current_df = (
            self.read() if keys_df is None else self.read_keys(keys_df, self.key)
        )
        row = F.struct(*current_df.columns)
        updated_df = transform(current_df.withColumn(_BEFORE, row))
        if set(updated_df.columns) == {*current_df.columns, _BEFORE}:
            changes_df = updated_df.filter(~row.eqNullSafe(F.col(_BEFORE))).select(
                current_df.columns
            )
            self.replace_keys(changes_df, self.key, label=label)
        else:
            self.update(transform, label)

    def replace_keys(
        self,
        rows: DataFrame,
        key: str,
        removed: DataFrame | None = None,
        label: str = "",
    ) -> None:
        """Upsert `rows`, replacing all rows with the same `key`; delete other keys in `removed`.

        Keys must not be null, and all keyed writes to a table must use the same key column.
        """
        if self.has(label):
            return
        changes_df = rows.withColumn(_GONE, F.lit(False))
        if removed is not None:
            tombstones_df = removed.select(key, F.lit(True).alias(_GONE))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(
            changes_df.withColumn(_WRITE, F.lit(self.version())), "keyed", label, 0, key
        )
        if len(self.folders()) > MAX_KEYED_WRITES:
            current_df = self.read()
            self._write(current_df, "folded", "", self._buckets_for(current_df))

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append `rows` without deduplicating or modifying existing files."""
        if any(write.kind == "keyed" for write in islice(self._finished(), 1)):
            raise ValueError(
                f"{self.path} is changed by key, so rows cannot simply be added"
            )
        if not self.has(label):
            self._write(rows, "added", label, buckets=0)

    def folders(self, before: str | None = None) -> list[str]:
        """Return the Parquet directories that contain the table's rows, newest first."""
        writes = self._finished()
        if before and not any(write.label == before for write in writes):
            raise FileNotFoundError(f"No write labelled {before} in {self.path}")
        return _folders_since_last_overwrite(writes)

    def superseded(self) -> list[str]:
        """Return directories older than the last overwrite, which a retention policy may expire."""
        last_overwrite = next(
            (write.number for write in self._finished() if write.replaces), 0
        )
        return [
            write.folder for write in self._writes() if write.number < last_overwrite
        ]

    def _states(self, folders: list[str]) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the keyed writes in `folders`, and their union with the base rows."""
        keyed_folders = list(takewhile(_is_keyed, folders))
        schema = StructType.fromJson(self._layout(keyed_folders[0])["schema"])
        changes_df = self.spark.read.schema(schema).parquet(*keyed_folders)
        if not (base_folders := folders[len(keyed_folders) :]):
            return changes_df, changes_df
        base_df = self.read_folders(base_folders).withColumns(
            {_GONE: F.lit(False), _WRITE: F.lit(-1)}
        )
        return changes_df, base_df.unionByName(changes_df)

    def _buckets_for(self, rows: DataFrame) -> int:
        return (
            bucket_count(self.spark, files.input_bytes(rows, once=True) or 0)
            if self.key
            else 0
        )

    def _layout(self, folder: str) -> dict:
        return json.loads(
            files.read_text(self.spark, files.join_path(folder, _LAYOUT_FILE))
        )

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        label: str,
        buckets: int,
        key: str | None = None,
    ) -> None:
        validate_label(label)
        version = max((write.number for write in self._writes()), default=0) + 1
        folder = files.join_path(
            self.path, "-".join(filter(None, [f"{version:06d}", kind, label]))
        )
        if buckets:
            # Write one file per bucket. Spark skips the shuffle if the rows are already bucketed.
            write_bucketed(
                rows.repartition(buckets, self.key), folder, self.key, buckets
            )
        else:
            rows.write.options(**COMPRESSION_OPTIONS).parquet(folder)
        layout = {
            "schema": rows.schema.jsonValue(),
            "key": key or self.key,
            "buckets": buckets,
        }
        files.publish_text(
            self.spark, files.join_path(folder, _LAYOUT_FILE), json.dumps(layout)
        )

    def _writes(self) -> list[_Write]:
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        writes = [
            _Write(
                int(match[1]), match[2], match[3], files.join_path(self.path, match[0])
            )
            for match in matches
            if match
        ]
        return sorted(writes, reverse=True)

    def _labelled(self, label: str) -> list[str]:
        return [
            w.folder
            for w in self._writes()
            if w.label == label and self._is_finished(w)
        ]

    def _finished(self) -> Iterator[_Write]:
        return filter(self._is_finished, self._writes())

    def _is_finished(self, write: _Write) -> bool:
        return files.exists(self.spark, files.join_path(write.folder, _LAYOUT_FILE))


@dataclass(frozen=True)
class Warehouse:
    """The root directory for tables, staging data, exports and reports."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory for a one-off run."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def folder(self, *names: str) -> str:
        return files.join_path(self.root, *names)

    def table(self, name: str) -> Table:
        key = "_id" if name in KEYED_TABLES else None
        return Table(self.spark, self.folder("tables", name), key)

    def keyed_table(self, name: str) -> Table:
        """Return a user-defined table with `_id` as its merge key."""
        return Table(self.spark, self.folder("tables", name), "_id")

    def report(self, name: str) -> Table:
        """Return a report table for a job's counts, skipped records or metrics."""
        return Table(self.spark, self.folder("reports", name))

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()
