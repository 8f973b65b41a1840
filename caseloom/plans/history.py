"""SCD Type 2 history of each request's state, area and type, which the nightly merge overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.model.entities import REQUESTS
from caseloom.operators.sequences import SkewAwareWindow, with_previous
from caseloom.operators.skew import reusable
from caseloom.plans.nightly import decode_entity_documents
from caseloom.sources.collections import Source
from caseloom.sources.tables import Warehouse

TABLE = "solicitudes_historial"
TRACKED_COLUMNS = ("estado_id", "area_id", "subtipo_id")


def build_history(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one version per run of consecutive readings with the same `TRACKED_COLUMNS` values.

    Validity ranges use batch dates. The full extract sorts first and has no date. The source's
    version column is ignored.
    """
    values = F.struct(
        *[F.col(REQUESTS.columns[n]).alias(n) for n in TRACKED_COLUMNS]
    ).alias("values")
    nightly = (
        decode_entity_documents(readings, REQUESTS)
        .select("_id", values, "seq", "corrida")
        .distinct()
    )
    all_readings = reusable(nightly, "readings").unionByName(
        requests.select("_id", values), allowMissingColumns=True
    )
    is_new_version = ~F.col("values").eqNullSafe(F.col("before"))
    versions = (
        SkewAwareWindow.of(all_readings, ["_id"], ["seq"])
        .look_back(last={"before": F.col("values")})
        .look_back(total={"earlier": is_new_version.cast("int")})
        .rows()
        .filter(is_new_version)
        .select("_id", "values", "corrida", (-F.col("earlier")).alias("newest_first"))
    )
    versions = with_previous(
        reusable(versions, "versions"), ["_id"], ["newest_first"], ["corrida"]
    )
    return versions.select(
        "_id",
        (1 - F.col("newest_first")).cast("int").alias("version_number"),
        "values.*",
        F.col("corrida").alias("valid_from"),
        F.col("previous.corrida").alias("valid_to"),
        F.col("previous").isNull().alias("is_current"),
    )


def request_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the history table from the full extract and all nightly batches."""
    source = Source(spark, source_dir)
    history = build_history(source.read("peticions"), source.read("relecturas"))
    return Warehouse.scratch(spark).table(TABLE).replace(history)
