"""Progress activity used by the marts, with one row per progress entry and attribute.

The entry columns are `avance_id`, `solicitud_id`, `usuario_id`, `estado_id` and `fecha_avance`.
The attribute columns are `tipometadato_id`, `detalle` and `fecha`. An entry without attributes
has a single row with null attribute columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.model.dimensions import Dimensions
from caseloom.operators.skew import salted_join
from caseloom.plans.attributes import VALUE_COLUMNS, unnest_attributes


def activity_from_documents(entries: DataFrame) -> DataFrame:
    """Build activity rows from progress documents without a join.

    Adds the attribute's `ordinal`. Supports streaming DataFrames.
    """
    return unnest_attributes(
        entries, _entry_columns("peticion", "usuario"), pad_empty=True
    )


def activity_from_tables(progress: DataFrame, attributes: DataFrame) -> DataFrame:
    """Build activity rows by joining the warehouse's progress and attribute tables."""
    entries = progress.select(_entry_columns("solicitud_id", "usuario_id"))
    return entries.join(
        attributes.select("avance_id", *VALUE_COLUMNS), "avance_id", "left"
    )


def filter_by_attribute_type(
    activity: DataFrame, dimensions: Dimensions, condition: Column
) -> DataFrame:
    """Add `type_name` and keep the attribute rows whose type satisfies `condition`."""
    types = (
        dimensions("tipometadato")
        .select("_id", "nombre")
        .toDF("tipometadato_id", "type_name")
    )
    return salted_join(activity, types.filter(condition), "tipometadato_id")


def _entry_columns(request_col: str, user_col: str) -> list[Column]:
    column_mapping = {
        "avance_id": "_id",
        "solicitud_id": request_col,
        "usuario_id": user_col,
        "estado_id": "estado",
        "fecha_avance": "fecha",
    }
    return [F.col(source).alias(target) for target, source in column_mapping.items()]
