"""Load requests enriched with area and user names, using only those three exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from caseloom.model.dimensions import AREAS, USERS
from caseloom.model.entities import REQUESTS
from caseloom.operators.lookup import look_up
from caseloom.plans.dimensions import reload_dimensions
from caseloom.plans.extract import stage_collections, read_staged_full_extract
from caseloom.plans.load import merge_documents
from caseloom.session import run_concurrently
from caseloom.sources.collections import Source
from caseloom.sources.tables import Warehouse


def load_exported_requests(source: Source, warehouse: Warehouse) -> DataFrame:
    """Reload the area and user tables, upsert the requests, and return the enriched requests.

    A corrupt dimension export fails the load before anything is merged, leaving its table
    unchanged. Requests that are malformed or missing a key go to the `peticions_refused` report.
    """
    reload_dims = partial(reload_dimensions, source, warehouse, [AREAS, USERS])
    run_concurrently(
        source.spark,
        [reload_dims, partial(stage_collections, source, warehouse, [REQUESTS])],
    )
    merge_documents(warehouse, read_staged_full_extract(warehouse, REQUESTS))
    requests = warehouse.read(REQUESTS.table).select(*REQUESTS.columns)
    areas = warehouse.read(AREAS.table)
    users = warehouse.read(USERS.table)
    requests = look_up(requests, "area_id", areas, {"area": "nombre"})
    return look_up(requests, "usuario_id", users, {"nombre_usuario": "nombre"})
