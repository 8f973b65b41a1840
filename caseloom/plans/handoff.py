"""Export multi-person requests as JSON Lines for another system, and import them back."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.model.entities import REQUESTS
from caseloom.model.schemas import texts
from caseloom.operators.reshape import unnest
from caseloom.plans.people import ROLES, Role
from caseloom.session import run_concurrently
from caseloom.sources.collections import Source
from caseloom.sources.json_files import read_json_lines, write_json_lines
from caseloom.sources.tables import Warehouse

log = logging.getLogger(__name__)


def export_multi_person_requests(requests: DataFrame, role: Role, folder: str) -> None:
    """Overwrite a role's export with `_id`, the comma-separated person ids and their table name."""
    ids = F.col(f"{role.id_list}_ids")
    multi_person = requests.filter(ids.contains(","))
    write_json_lines(
        multi_person.select("_id", ids, F.lit(role.entity.table).alias("tabla")), folder
    )


def import_pairs(spark: SparkSession, role: Role, folder: str) -> tuple[DataFrame, int]:
    """Read an export and return its request-person pairs and the number of skipped lines."""
    ids_column = f"{role.id_list}_ids"
    lines = read_json_lines(spark, folder, texts("_id", ids_column, "tabla"))
    is_valid = (
        F.col("_id").isNotNull()
        & F.col(ids_column).isNotNull()
        & F.col("tabla").isNotNull()
    )
    skipped_count = lines.filter(~is_valid).count()
    if skipped_count:
        log.warning("Skipped %d undecodable lines in %s", skipped_count, folder)
    parent_columns = ["tabla", F.col("_id").alias("solicitud_id")]
    return (
        unnest(
            lines.filter(is_valid),
            F.split(ids_column, ","),
            parent_columns,
            "persona_id",
        ),
        skipped_count,
    )


def multi_person_handoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export and re-import multi-person requests, returning their request-person pairs."""
    requests = Source(spark, source_dir).rows(REQUESTS)
    warehouse = Warehouse.scratch(spark)

    def round_trip(role: Role) -> DataFrame:
        folder = warehouse.folder("exports", role.entity.table)
        export_multi_person_requests(requests, role, folder)
        return import_pairs(spark, role, folder)[0]

    pairs = run_concurrently(spark, [partial(round_trip, role) for role in ROLES])
    return reduce(DataFrame.unionByName, pairs)
