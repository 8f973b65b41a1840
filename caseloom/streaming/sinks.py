"""Streaming sinks with exactly-once output across restarts.

On restart, Spark reruns the unfinished batch with the same batch ID. Each write is labelled with
that ID, so a write that was already committed is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caseloom.operators.skew import broadcast_if_small
from caseloom.sources.files import empty_dataframe
from caseloom.sources.tables import Table, Warehouse

_BATCH = "_batch"
_KEY = "_changed_key"

BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class LiveTable:
    """A keyed merge-on-read table where each batch writes only the rows it changes.

    Write cost scales with the batch size, not the table size. Reads merge each key's latest update
    into the last snapshot. After `max_updates` batches, the table is compacted into a new snapshot.
    """

    table: Table
    keys: Sequence[str]
    max_updates: int = 24

    def start_with(self, df: DataFrame) -> None:
        """Initialize the table with `df` unless it already exists."""
        if not self.table.exists():
            self.table.replace(df)

    def update(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert `updates`, which must have at most one row per key."""
        versioned = updates.withColumn(_BATCH, F.lit(batch_id).cast("long"))
        self.table.append(versioned, batch_label(batch_id))
        if len(self.table.folders()) > self.max_updates:
            self.table.replace(self.read())

    def read(self) -> DataFrame:
        *update_folders, snapshot_folder = self.table.folders()
        snapshot = self.table.read_folders([snapshot_folder]).drop(_BATCH)
        if not update_folders:
            return snapshot
        # Wrap the key columns in a struct to make the comparison null-safe.
        key = F.struct(*self.keys)
        updates = self.table.read_folders(update_folders)
        latest = updates.groupBy(key).agg(
            F.max_by(F.struct(*snapshot.columns), _BATCH).alias("row")
        )
        changed_keys = broadcast_if_small(updates.select(key.alias(_KEY)))
        unchanged = snapshot.join(changed_keys, key == F.col(_KEY), "left_anti")
        return unchanged.unionByName(latest.select("row.*"))


def batch_label(batch_id: int) -> str:
    return f"batch-{batch_id}"


def checkpointed_writer(
    stream: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    """Return a writer that checkpoints to the same warehouse as its target table `name`.

    The two must stay together: a fresh checkpoint would reuse batch IDs already in the table.
    """
    return stream.writeStream.option(
        "checkpointLocation", warehouse.folder("checkpoints", name)
    )


def update_live_table(
    aggregated: DataFrame,
    warehouse: Warehouse,
    name: str,
    keys: Sequence[str],
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Apply `finish` to the groups each batch changes in a streaming aggregate and upsert them."""
    live_table = LiveTable(warehouse.table(name), keys)
    live_table.start_with(empty_dataframe(warehouse.spark, finish(aggregated).schema))
    upsert_batch = _idempotent_writer(
        live_table.table,
        lambda batch, batch_id: live_table.update(finish(batch), batch_id),
    )
    return (
        checkpointed_writer(aggregated, warehouse, name)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )


def append_to_table(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Apply `finish` to each batch and append the result to a table."""
    table = warehouse.table(name)
    if not table.exists():
        table.replace(empty_dataframe(warehouse.spark, finish(stream).schema))
    append_batch = _idempotent_writer(
        table,
        lambda batch, batch_id: table.append(finish(batch), batch_label(batch_id)),
    )
    return (
        checkpointed_writer(stream, warehouse, name)
        .outputMode("append")
        .foreachBatch(append_batch)
    )


def with_state(
    stream: DataFrame,
    state: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: BatchWriter,
) -> DataStreamWriter:
    """Call `write_batch` with each batch of `stream` and the `state` rows for that batch's keys.

    `state` is a streaming aggregate. It is partially aggregated before the shuffle and emits only
    the groups a batch updates, so a batch reads state only for its own keys. Both are unioned into
    one DataFrame, each with the other's columns null, which `write_batch` must compute exactly once.
    """
    combined = stream.unionByName(state, allowMissingColumns=True)
    return (
        checkpointed_writer(combined, warehouse, name)
        .outputMode("update")
        .foreachBatch(write_batch)
    )


def _idempotent_writer(table: Table, write_batch: BatchWriter) -> BatchWriter:
    def write_unless_committed(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_label(batch_id)):
            # Force evaluation, because Spark saves a batch's state only when it is computed.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, batch_id)

    return write_unless_committed
