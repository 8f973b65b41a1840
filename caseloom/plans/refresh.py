"""End-to-end nightly job: merge documents into the warehouse tables and refresh the three marts.

Stages run in order and a failure stops downstream stages. Every write is atomic, so tables stay
readable throughout. Writes are labelled with the run id: retrying an interrupted run with the same
id skips completed writes and produces the same tables as an uninterrupted run.

After the initial load, each run writes only changed rows, and links and labels only the rows that
depend on them. If any lookup has changed, all are reloaded and all derived data is recomputed.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.marts import benefits, demographics, interventions
from caseloom.marts.activity import activity_from_tables
from caseloom.model.entities import AFFECTED, ENTITIES, PROGRESS, REQUESTS
from caseloom.operators.lookup import semi_join
from caseloom.plans.attributes import merge_attributes
from caseloom.plans.dimensions import reload_dimensions
from caseloom.plans.extract import (
    StagedDocuments,
    stage_collections,
    read_staged_full_extract,
)
from caseloom.plans.load import merge_documents
from caseloom.plans.nightly import split_by_night, stage_readings, staged_readings
from caseloom.plans.people import (
    ROLES,
    Role,
    enrich_people,
    store_people,
    with_single_ids,
)
from caseloom.plans.requests import label_requests, store_departments
from caseloom.plans.touched import (
    ChangeSet,
    has_finished,
    read_last_checkpoint,
    write_checkpoint,
    lookups_digest,
)
from caseloom.session import run_concurrently
from caseloom.sources.collections import Source
from caseloom.sources.scratch import COMPRESSION_OPTIONS, materialize
from caseloom.sources.tables import Warehouse, validate_label

MARTS = (demographics.TABLE, interventions.TABLE, benefits.TABLE)

# Maps each table that a run maintains to its request id column, if any.
REQUEST_ID_COLUMNS = {
    "solicitudes": "_id",
    "solicitudmetadatos": "solicitud_id",
    "avances": "solicitud_id",
    "metadatos": None,
    "afectada": "solicitud_id",
    "responsable": "solicitud_id",
    "solicitante": None,
    demographics.TABLE: "id_solicitud",
    interventions.TABLE: "id_solicitud",
    benefits.TABLE: "solicitud_id",
}

# Large columns that no mart exposes, pruned when selecting rows for an incremental refresh.
_MART_EXCLUDED_COLUMNS = (
    *(
        "caratula",
        "descripcion",
        "lugar_detalle",
        "mongo_created_at",
        "mongo_updated_at",
    ),
    *("afectadas", "afectadas_ids", "afectada_id_single", "solicitante_id"),
    *(
        "responsables",
        "responsables_ids",
        "responsable_id_single",
        "usuario_carga",
        "area_carga",
    ),
    *("nombre", "apellido", "identificacion", "localidad", "direccion"),
)


def refresh_warehouse(
    source: Source,
    warehouse: Warehouse,
    run_id: str,
    readings: DataFrame | None = None,
    incremental: bool = False,
) -> None:
    """Refresh the warehouse from a full extract of the source, or from raw `readings` if given.

    An `incremental` run produces the same marts, but rebuilds only the rows of impacted requests.
    """
    validate_label(run_id)
    if has_finished(warehouse, run_id):
        return
    checkpoint = read_last_checkpoint(warehouse)

    def refresh_lookups() -> tuple[str, ChangeSet | None]:
        digest = lookups_digest(source)
        if checkpoint and checkpoint.has_same_lookups(warehouse, digest):
            return digest, ChangeSet(warehouse, checkpoint)
        reload_dimensions(source, warehouse)
        store_departments(warehouse, warehouse.read)
        return digest, None

    stage = partial(stage_documents, source, warehouse, readings)
    (current_digest, changes), staged = run_concurrently(
        source.spark, [refresh_lookups, stage]
    )
    merge_staged(warehouse, staged, f"{run_id}-load")
    # Include the digest so that a retry does not skip writes derived from different lookups.
    label = f"{run_id}-derived-{current_digest}"
    _enrich(warehouse, source.read("unidades"), changes, label, is_first=not checkpoint)
    if not (incremental and changes):
        rebuild_marts(warehouse, label)
    elif (request_ids := changes.requests_in_marts()) is not None:
        rebuild_marts(warehouse, label, request_ids)
    write_checkpoint(warehouse, run_id, current_digest)


def stage_documents(
    source: Source, warehouse: Warehouse, readings: DataFrame | None
) -> list[StagedDocuments]:
    """Stage a full extract or raw `readings` and return the batches that update or create tables."""
    if readings is None:
        stage_collections(source, warehouse, **COMPRESSION_OPTIONS)
        return [read_staged_full_extract(warehouse, entity) for entity in ENTITIES]
    staging_stats = stage_readings(readings, warehouse)
    staged_collection = F.when(F.col("staged") > 0, F.col("coleccion"))
    run_dates, collections = staging_stats.agg(
        F.collect_set("corrida"), F.collect_set(staged_collection)
    ).first()
    return [
        staged_readings(warehouse, entity, F.col("corrida").isin(run_dates))
        for entity in ENTITIES
        if entity.collection in collections
        or not warehouse.table(entity.table).exists()
    ]


def merge_staged(
    warehouse: Warehouse, staged: list[StagedDocuments], label: str = ""
) -> None:
    """Merge staged documents into their entity tables and attribute tables."""
    document_tasks = [
        partial(merge_documents, warehouse, batch, label) for batch in staged
    ]
    attribute_batches = [batch for batch in staged if batch.entity.attributes]
    attribute_tasks = [
        partial(merge_attributes, warehouse, batch, label)
        for batch in attribute_batches
    ]
    run_concurrently(warehouse.spark, [*attribute_tasks, *document_tasks])


def rebuild_marts(
    warehouse: Warehouse, label: str = "", only: DataFrame | None = None
) -> None:
    """Rebuild the three marts from stored tables, optionally limited to request `_id`s in `only`.

    Progress entries are joined to their attributes once and reused by all three marts.
    """

    def read_input(table: str) -> DataFrame:
        df = warehouse.read(table)
        if only is None:
            return df
        filtered = semi_join(
            df.drop(*_MART_EXCLUDED_COLUMNS), REQUEST_ID_COLUMNS[table], only
        )
        return materialize(filtered, "touched-rows", options=COMPRESSION_OPTIONS)

    read_tasks = [
        partial(read_input, entity.table) for entity in (REQUESTS, AFFECTED, PROGRESS)
    ]
    requests, people, progress = run_concurrently(warehouse.spark, read_tasks)
    attributes = warehouse.read(PROGRESS.attributes.table)
    if only is not None:
        attributes = semi_join(attributes, "avance_id", progress)
    activity = materialize(
        activity_from_tables(progress, attributes),
        "activity",
        options=COMPRESSION_OPTIONS,
    )
    builders = {
        demographics.TABLE: partial(
            demographics.build_demographics, requests, people, progress
        ),
        interventions.TABLE: partial(interventions.build_interventions, requests),
        benefits.TABLE: partial(benefits.build_benefits, requests),
    }

    def rebuild_mart(name: str) -> None:
        mart = warehouse.table(name)
        mart_df = builders[name](activity, warehouse.read)
        if only is None:
            mart.replace(mart_df, label)
        else:
            mart.replace_keys(
                mart_df, key := REQUEST_ID_COLUMNS[name], only.toDF(key), label
            )

    run_concurrently(
        warehouse.spark, [partial(rebuild_mart, name) for name in builders]
    )


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the current row count and distinct request count of each table."""

    def compute_counts(name: str, request_id_column: str | None) -> DataFrame:
        request_count = (
            F.count_distinct(request_id_column)
            if request_id_column
            else F.lit(None).cast("long")
        )
        counts = warehouse.read(name).agg(F.lit(name), F.count("*"), request_count)
        # Materialize per table: in a combined plan, every task would report metrics for all of it.
        return materialize(counts.toDF("tabla", "row_count", "request_count"), "size")

    count_tasks = [
        partial(compute_counts, *item) for item in REQUEST_ID_COLUMNS.items()
    ]
    return reduce(DataFrame.union, run_concurrently(warehouse.spark, count_tasks))


def read_all_marts(warehouse: Warehouse) -> DataFrame:
    """Union the three marts, with the mart name in `tabla` and nulls for missing columns."""
    marts = [
        warehouse.read(name)
        .withColumnRenamed("solicitud_id", "id_solicitud")
        .select(F.lit(name).alias("tabla"), "*")
        for name in MARTS
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), marts)


def _enrich(
    warehouse: Warehouse,
    units: DataFrame,
    changes: ChangeSet | None,
    label: str,
    is_first: bool,
) -> None:
    """Enrich the people and requests impacted by `changes`, or all of them if it is None."""
    dimensions = warehouse.read
    request_table = warehouse.table(REQUESTS.table)
    requests = request_table.read()
    progress = warehouse.read(PROGRESS.table)

    def apply_labels(df: DataFrame, only: DataFrame | None = None) -> DataFrame:
        entries = (
            progress if only is None else semi_join(progress, "solicitud_id", only)
        )
        return label_requests(with_single_ids(df), entries, dimensions, units)

    def update_requests() -> None:
        only = changes and changes.requests_to_label()
        if only is not None or not changes:
            request_table.revise(only, partial(apply_labels, only=only), label)

    def update_people(role: Role) -> None:
        only = changes and changes.people_to_link(role)
        if only is not None or not changes:
            warehouse.table(role.entity.table).revise(
                only,
                lambda df: enrich_people(df, requests, role, dimensions, only),
                label,
            )

    if is_first:
        store_people(warehouse, dimensions, label=label)
        request_table.update(apply_labels, label)
    else:
        run_concurrently(
            warehouse.spark, [partial(update_people, role) for role in ROLES]
        )
        update_requests()


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run an initial load, then load the nightly extracts; return table sizes after each run."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    sizes = []
    for run_number, readings in enumerate([None, source.read("relecturas")], start=1):
        refresh_warehouse(source, warehouse, f"run{run_number}", readings)
        sizes.append(
            table_sizes(warehouse).select(F.lit(run_number).alias("run_number"), "*")
        )
    return reduce(DataFrame.unionByName, sizes)


def incremental_mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the three marts after an initial load and one incremental refresh per run date."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    refresh_warehouse(source, warehouse, "first")
    for run_date, readings in split_by_night(source.read("relecturas")):
        refresh_warehouse(source, warehouse, str(run_date), readings, incremental=True)
    return read_all_marts(warehouse)
