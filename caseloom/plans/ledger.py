"""Load a table in nightly batches, using a ledger to resume an interrupted load.

Merging a batch and recording it are separate writes, each labelled with the batch date. If the
load is interrupted between them, the restart skips the completed merge and derives the ledger row
from the table's row counts before and after that write.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.model.entities import PROGRESS, Entity
from caseloom.model.schemas import DAY, LONG, record
from caseloom.operators.skew import salted_join
from caseloom.plans.extract import StagedDocuments
from caseloom.plans.load import merge_documents, seed_tables
from caseloom.plans.nightly import stage_readings, staged_readings
from caseloom.session import run_concurrently
from caseloom.sources.collections import Source
from caseloom.sources.files import empty_dataframe
from caseloom.sources.tables import Table, Warehouse

_LEDGER_SCHEMA = record(
    corrida=DAY, submitted=LONG, inserted=LONG, overwritten=LONG, table_rows=LONG
)


@dataclass(frozen=True)
class NightlyBatch:
    """A staged batch. It is `in_order` if all its `seq` values exceed those of earlier batches."""

    day: date
    submitted: int
    in_order: bool

    @property
    def label(self) -> str:
        return f"night-{self.day}"


@dataclass(frozen=True)
class NightlyLoad:
    """Loader for one table's staged nightly batches. Keeps no in-memory state between calls."""

    warehouse: Warehouse
    entity: Entity

    @property
    def table(self) -> Table:
        return self.warehouse.table(self.entity.table)

    @property
    def ledger(self) -> Table:
        return self.warehouse.report(f"{self.entity.table}_ledger")

    def run(self) -> DataFrame:
        """Load all pending batches in date order and return the ledger."""
        for batch in self.pending():
            self.merge(batch)
            self.record(batch)
        if not self.ledger.exists():
            return empty_dataframe(self.warehouse.spark, _LEDGER_SCHEMA)
        return self.ledger.read()

    def pending(self) -> list[NightlyBatch]:
        """Return the staged batches not yet recorded in the ledger, in date order."""
        by_date = staged_readings(self.warehouse, self.entity).rows.groupBy("corrida")
        batch_stats = sorted(
            by_date.agg(F.count("*"), F.min("seq"), F.max("seq")).collect()
        )
        batches, high_watermark = [], -math.inf
        for batch_date, submitted, min_seq, max_seq in batch_stats:
            batches.append(
                NightlyBatch(batch_date, submitted, in_order=min_seq > high_watermark)
            )
            high_watermark = max(high_watermark, max_seq)
        return [batch for batch in batches if not self.ledger.has(batch.label)]

    def merge(self, batch: NightlyBatch) -> None:
        """Merge a batch into the table, unless an interrupted run already merged it."""
        if not self.table.has(batch.label):
            merge_documents(self.warehouse, self._not_outdone(batch), batch.label)

    def record(self, batch: NightlyBatch) -> None:
        """Append the ledger row for the most recently merged batch."""
        previous_folders = self.table.folders(before=batch.label)
        rows_before = (
            self.table.read(before=batch.label).count() if previous_folders else 0
        )
        rows_after = self.table.read().count()
        inserted = rows_after - rows_before
        values = [
            batch.day,
            batch.submitted,
            inserted,
            batch.submitted - inserted,
            rows_after,
        ]
        entry = [
            F.lit(v).cast(f.dataType).alias(f.name)
            for v, f in zip(values, _LEDGER_SCHEMA)
        ]
        one_row = self.warehouse.spark.range(1, numPartitions=1)
        self.ledger.append(one_row.select(entry), batch.label)

    def _not_outdone(self, batch: NightlyBatch) -> StagedDocuments:
        """Return a batch's readings that are not superseded by a higher `seq` in an earlier batch."""
        staged = staged_readings(
            self.warehouse, self.entity, F.col("corrida") == batch.day
        )
        if batch.in_order:
            return staged
        earlier_readings = staged_readings(
            self.warehouse, self.entity, F.col("corrida") < batch.day
        ).rows
        max_seq_by_id = earlier_readings.groupBy("_id").agg(
            F.max("seq").alias("loaded_seq")
        )
        joined = salted_join(
            staged.rows, max_seq_by_id, "_id", "left", spread_by=["seq"]
        )
        is_latest = F.col("seq") == F.greatest("seq", "loaded_seq")
        return replace(staged, rows=joined.filter(is_latest))


def resume_stopped_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interrupt the progress load between merge and ledger write, resume, and return the ledger."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    seed = partial(seed_tables, source, warehouse, [PROGRESS])
    stage = partial(stage_readings, source.read("relecturas"), warehouse, [PROGRESS])
    run_concurrently(spark, [seed, stage])

    interrupted_load = NightlyLoad(warehouse, PROGRESS)
    if batches := interrupted_load.pending():
        interrupted_load.merge(batches[0])
    return NightlyLoad(Warehouse(spark, warehouse.root), PROGRESS).run()
