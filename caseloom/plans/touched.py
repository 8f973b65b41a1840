"""Detect warehouse changes since the last completed run and find the rows that depend on them.

A completed run writes a checkpoint with each table's version and a digest of the source lookups.
Comparing against it, rather than using one run's staged data, also captures writes by aborted runs.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.model.dimensions import DIMENSIONS
from caseloom.model.entities import AFFECTED, KEYED_TABLES, PROGRESS, REQUESTS
from caseloom.plans.people import Role, get_link_candidates
from caseloom.sources import files
from caseloom.sources.collections import Source
from caseloom.sources.scratch import materialize
from caseloom.sources.tables import Warehouse

_LOOKUP_TABLES = [dimension.table for dimension in DIMENSIONS]


@dataclass(frozen=True)
class RunCheckpoint:
    lookups: str
    versions: dict[str, int]

    def has_same_lookups(self, warehouse: Warehouse, digest: str) -> bool:
        """Return whether both the source and stored lookups are unchanged since this checkpoint."""
        versions_match = (
            warehouse.table(name).version() == self.versions[name]
            for name in _LOOKUP_TABLES
        )
        return digest == self.lookups and all(versions_match)


def lookups_digest(source: Source) -> str:
    """Return a hex digest of all rows in the source's lookup collections, for change detection."""
    collections = [dimension.collection for dimension in DIMENSIONS]
    names = {
        "catalogos" if source.is_catalogued(name) else name for name in collections
    }
    hashes = [
        source.read(name).select(
            F.xxhash64(F.lit(name), F.to_json(F.struct("*"))).alias("hash")
        )
        for name in [*names, "unidades"]
    ]
    all_hashes = reduce(DataFrame.union, hashes)
    return all_hashes.agg(
        F.hex(F.xxhash64(F.sum(F.col("hash").cast("decimal(28)"))))
    ).first()[0]


def read_last_checkpoint(warehouse: Warehouse) -> RunCheckpoint | None:
    names = [
        name for name in _list_checkpoint_files(warehouse) if name.endswith(".json")
    ]
    if not names:
        return None
    return RunCheckpoint(
        **json.loads(
            files.read_text(warehouse.spark, warehouse.folder("runs", names[-1]))
        )
    )


def write_checkpoint(warehouse: Warehouse, run_id: str, digest: str) -> None:
    versions = {
        name: warehouse.table(name).version()
        for name in [*KEYED_TABLES, *_LOOKUP_TABLES]
    }
    run_number = 1 + max(
        (int(name.split("-")[0]) for name in _list_checkpoint_files(warehouse)),
        default=0,
    )
    path = warehouse.folder("runs", f"{run_number:06d}-{run_id}.json")
    files.publish_text(
        warehouse.spark, path, json.dumps(asdict(RunCheckpoint(digest, versions)))
    )


def has_finished(warehouse: Warehouse, run_id: str) -> bool:
    return any(
        name.partition("-")[2] == f"{run_id}.json"
        for name in _list_checkpoint_files(warehouse)
    )


def _list_checkpoint_files(warehouse: Warehouse) -> list[str]:
    names = files.list_names(warehouse.spark, warehouse.folder("runs"))
    return [name for name in names if name[0].isdigit()]


@dataclass(frozen=True)
class ChangeSet:
    """Finds `_id`s whose derived rows may be stale since checkpoint `mark`, or None if none are.

    Both old and new row versions count: moving a progress entry also impacts its previous request.
    """

    warehouse: Warehouse
    mark: RunCheckpoint

    def requests_to_label(self) -> DataFrame | None:
        return _materialize_ids(
            self._changed(REQUESTS.table), self._requests_of(PROGRESS.table)
        )

    def people_to_link(self, role: Role) -> DataFrame | None:
        requests = self._changes(REQUESTS.table)
        person_ids = (
            None
            if requests is None
            else get_link_candidates(requests, role).select("person")
        )
        return _materialize_ids(self._changed(role.entity.table), person_ids)

    def requests_in_marts(self) -> DataFrame | None:
        parent_ids = self._changed(PROGRESS.attributes.table, "avance_id")
        if parent_ids is not None:
            parent_ids = materialize(parent_ids, "owners")
            progress_table = self.warehouse.table(PROGRESS.table)
            parent_ids = progress_table.read_keys(parent_ids, "avance_id").select(
                "solicitud_id"
            )
        linked_request_ids = map(self._requests_of, [PROGRESS.table, AFFECTED.table])
        return _materialize_ids(
            self._changed(REQUESTS.table), parent_ids, *linked_request_ids
        )

    def _changes(self, table: str, keys_only: bool = False) -> DataFrame | None:
        return self.warehouse.table(table).changed_since(
            self.mark.versions[table], keys_only
        )

    def _changed(self, table: str, column: str = "_id") -> DataFrame | None:
        changes = self._changes(table, keys_only=column == "_id")
        return None if changes is None else changes.select(column)

    def _requests_of(self, table: str) -> DataFrame | None:
        return self._changed(table, "solicitud_id")


def _materialize_ids(*dfs: DataFrame | None) -> DataFrame | None:
    """Return distinct non-null ids, or None if empty, materialized for accurate join size estimates."""
    id_dfs = [df.toDF("_id") for df in dfs if df is not None]
    if not id_dfs:
        return None
    ids = materialize(reduce(DataFrame.union, id_dfs).dropna().distinct(), "touched")
    return None if ids.isEmpty() else ids
