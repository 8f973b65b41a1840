"""Mappings from lookup collections to warehouse dimension tables and their columns."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from caseloom.model.schemas import FLAG, TEXT, record, texts

# Returns a dimension by warehouse table name, e.g. `Source.dimension` or `Warehouse.read`.
Dimensions = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Dimension:
    """A dimension table. If `parent` is set, it is a hierarchy and parent rows are stored first."""

    collection: str
    table: str
    columns: StructType
    parent: str | None = None


AREAS = Dimension("areas", "areas", texts("_id", "nombre", "parent"), parent="parent")
USERS = Dimension(
    "usuarios", "usuarios", texts("_id", "cuil", "area", "nombre", "apellido")
)

DIMENSIONS = (
    AREAS,
    Dimension("avanceestados", "avanceestados", texts("_id", "nombre")),
    Dimension("canals", "canal", texts("_id", "nombre")),
    Dimension("entidadjuridicas", "entidadesjuridicas", texts("_id", "nombre")),
    Dimension("generos", "generos", texts("_id", "nombre")),
    Dimension("institucions", "instituciones", texts("_id", "nombre")),
    Dimension("lugars", "lugares", texts("_id", "nombre", "tipo")),
    Dimension("tipoidentificacions", "tipoidentificacion", texts("_id", "nombre")),
    Dimension("tipolugars", "tipolugar", texts("_id", "nombre")),
    Dimension(
        "tipometadatos", "tipometadato", record(_id=TEXT, nombre=TEXT, tieneFecha=FLAG)
    ),
    Dimension("tipopeticions", "tipopeticions", texts("_id", "nombre", "tipo")),
    USERS,
)
