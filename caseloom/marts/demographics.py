"""Demographics mart: each affected person joined to every progress entry of their request."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.nulls import not_null
from caseloom.marts.activity import activity_from_documents
from caseloom.model.dimensions import Dimensions
from caseloom.model.entities import AFFECTED, PROGRESS, REQUESTS
from caseloom.operators.lookup import look_up, update_from
from caseloom.operators.skew import splits_per_key, reusable, salted_join
from caseloom.plans.load import load_table
from caseloom.plans.people import AS_AFFECTED, enrich_people
from caseloom.plans.requests import with_classification, with_state
from caseloom.session import run_concurrently
from caseloom.sources.collections import Source
from caseloom.sources.scratch import COMPRESSION_OPTIONS, materialize
from caseloom.sources.tables import Warehouse

TABLE = "da_afectadaedadgenero"

STEP_COLUMNS = ("avance_estado", "fecha_avance", "tipo_metadato", "metadato")
# Maps each person column in the mart to its source column in the people table.
PERSON_COLUMNS = {
    "edad": "edad",
    "afectada_genero": "genero",
    "id_afectada": "_id",
    "afectada_nacionalidad": "nacionalidad",
    "afectada_ocupacion": "ocupacion",
    "afectada_rango_etario": "rango_etario",
    "afectada_rango_etario_infantil": "rango_etario_infantil",
}
REQUEST_COLUMNS = (
    "fecha",
    "hora",
    "fechaingreso",
    "ultimo_estado",
    "fechaultimoavance",
    "lugar",
    "tipolugar",
    "area",
    "canal",
    "parent_area",
    "tipo",
    "subtipo",
    "urgencia",
)


def build_timeline(
    requests: DataFrame,
    people: DataFrame,
    progress: DataFrame,
    activity: DataFrame,
    dimensions: Dimensions,
) -> DataFrame:
    """Return one row per linked person, entry of their request and attribute of that entry.

    `requests` has `id_solicitud` and any columns to repeat on each row. All dimension lookups run
    before the single fan-out join. Requests, people and steps are each shuffled once; only
    requests with too many rows for one task use the more expensive skew-aware path.
    """
    person_cols = [F.col(field).alias(name) for name, field in PERSON_COLUMNS.items()]
    linked_people = people.select(
        F.col("solicitud_id").alias("id_solicitud"), *person_cols
    )
    linked_people = reusable(linked_people.filter(not_null("id_solicitud")), "people")
    entries = progress.select(F.col("solicitud_id").alias("id_solicitud")).dropna()

    steps = activity.withColumnsRenamed(
        {"solicitud_id": "id_solicitud", "detalle": "metadato"}
    )
    states = dimensions("avanceestados")
    types = dimensions("tipometadato")
    steps = look_up(steps, "estado_id", states, {"avance_estado": "nombre"})
    steps = look_up(steps, "tipometadato_id", types, {"tipo_metadato": "nombre"})
    steps = steps.select("id_solicitud", "avance_id", *STEP_COLUMNS)

    num_splits = splits_per_key(
        _rows_per_request(linked_people, entries), ["id_solicitud"], "rows"
    )
    if num_splits is None:
        timeline = _build_unsalted_timeline(requests, linked_people, steps)
    else:
        unskewed = [
            df.filter(num_splits == 1) for df in (requests, linked_people, steps)
        ]
        skewed = [
            df.filter(num_splits > 1)
            for df in (requests, linked_people, steps, entries)
        ]
        timeline = _build_unsalted_timeline(*unskewed).unionByName(
            _build_skew_aware_timeline(*skewed)
        )
    request_cols = [name for name in requests.columns if name != "id_solicitud"]
    return timeline.select(
        "id_solicitud", *STEP_COLUMNS, *PERSON_COLUMNS, *request_cols
    )


def _rows_per_request(linked_people: DataFrame, entries: DataFrame) -> DataFrame:
    people = linked_people.select("id_solicitud", F.lit(True).alias("is_person"))
    grouped = people.union(entries.select("id_solicitud", F.lit(False))).groupBy(
        "id_solicitud"
    )
    is_person, one = F.col("is_person"), F.lit(1)
    row_count = F.greatest(F.count_if(is_person), one) * F.greatest(
        F.count_if(~is_person), one
    )
    return grouped.agg(row_count.alias("rows"))


def _build_unsalted_timeline(
    requests: DataFrame, people: DataFrame, steps: DataFrame
) -> DataFrame:
    """Run two sort-merge joins on the request ID, so the second reuses the first's partitioning."""
    subjects = requests.join(people.hint("merge"), "id_solicitud")
    return subjects.join(steps.hint("merge"), "id_solicitud", "left")


def _build_skew_aware_timeline(
    requests: DataFrame, people: DataFrame, steps: DataFrame, entries: DataFrame
) -> DataFrame:
    """Build the timeline for skewed requests.

    People whose request has no entries bypass the last join so that it can be salted.
    """
    counts = entries.groupBy("id_solicitud").agg(F.count("*").alias("entries"))
    subjects = salted_join(
        people, requests.join(counts, "id_solicitud", "left"), "id_solicitud"
    )
    subjects = materialize(subjects, "subjects", options=COMPRESSION_OPTIONS)
    has_entries = F.col("entries").isNotNull()
    timeline = salted_join(
        steps,
        subjects.filter(has_entries),
        "id_solicitud",
        spread_by=["avance_id"],
        partners="entries",
    )
    return timeline.unionByName(
        subjects.filter(~has_entries), allowMissingColumns=True
    ).drop("entries")


def request_attributes(requests: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the mart's request columns, reusing the stored state and looking up other labels."""
    renames = {"_id": "id_solicitud", "estado": "ultimo_estado"}
    enriched = with_classification(requests, dimensions).withColumnsRenamed(renames)
    return enriched.select("id_solicitud", *REQUEST_COLUMNS)


def build_demographics(
    requests: DataFrame,
    people: DataFrame,
    progress: DataFrame,
    activity: DataFrame,
    dimensions: Dimensions,
) -> DataFrame:
    """Build the mart from enriched people and requests that already have an `estado` label."""
    attributes = request_attributes(requests, dimensions)
    return build_timeline(attributes, people, progress, activity, dimensions)


def refresh_request_columns(
    mart: DataFrame, requests: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return the stored mart's rows with updated request columns.

    If a request has no state label, the mart's existing state is preserved.
    """
    current = request_attributes(requests, dimensions)
    column_mapping = {name: name for name in REQUEST_COLUMNS}
    # Salting needs a unique ID to distribute duplicate rows across tasks, so use the row position.
    before = mart.withColumns(
        {
            "_id": F.monotonically_increasing_id(),
            "_state_before": F.col("ultimo_estado"),
        }
    )
    after = update_from(before, "id_solicitud", current, column_mapping, "id_solicitud")
    state = F.coalesce("ultimo_estado", "_state_before")
    return after.withColumn("ultimo_estado", state).select(mart.columns)


def affected_people_from_source(source: Source) -> DataFrame:
    """Read affected people and enrich them with their request ID, labels and age bands."""
    people = source.rows(AFFECTED)
    requests = source.rows(REQUESTS)
    return enrich_people(people, requests, AS_AFFECTED, source.dimension)


def _write_mart(source: Source, warehouse: Warehouse) -> DataFrame:
    mart = build_demographics(
        with_state(source.rows(REQUESTS), source.dimension),
        affected_people_from_source(source),
        source.rows(PROGRESS),
        activity_from_documents(source.read("avances")),
        source.dimension,
    )
    return warehouse.table(TABLE).replace(mart)


def demographics_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the wide table of affected people, their request, its entries and attributes."""
    return _write_mart(Source(spark, source_dir), Warehouse.scratch(spark))


def refresh_mart_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Update the stored demographics mart from reloaded requests, without rebuilding its rows."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    load_requests = partial(load_table, source, warehouse, REQUESTS)
    requests, _ = run_concurrently(
        spark, [load_requests, partial(_write_mart, source, warehouse)]
    )
    requests = with_state(requests, source.dimension)
    refresh = partial(
        refresh_request_columns, requests=requests, dimensions=source.dimension
    )
    return warehouse.table(TABLE).update(refresh)


def person_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each linked person's entries and attributes, without the mart's request columns."""
    source = Source(spark, source_dir)
    return build_timeline(
        source.read("peticions").select(F.col("_id").alias("id_solicitud")),
        affected_people_from_source(source),
        source.rows(PROGRESS),
        activity_from_documents(source.read("avances")),
        source.dimension,
    )
