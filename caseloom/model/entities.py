"""Mappings that flatten each of the five main collections into its warehouse table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseloom.functions.text import count_elements, join_ids
from caseloom.model.schemas import SCHEMAS
from caseloom.operators import clean
from caseloom.operators.reshape import derive_columns
from caseloom.sources.files import empty_dataframe

VERSION_COLUMN = "mongo_updated_at"
_AUDIT_TIMESTAMPS = {VERSION_COLUMN: "updatedAt", "mongo_created_at": "createdAt"}


@dataclass(frozen=True)
class AttributeTable:
    """The child table for a collection's embedded `metadatos`, and its foreign key column."""

    table: str
    owner: str


@dataclass(frozen=True, eq=False)
class Entity:
    """A mapping from a source collection to its warehouse table.

    `columns` maps each table column, in order, to its source document field.
    `computed` holds the transformation for each column that is not a direct copy of its field.
    `id_lists` are also stored as arrays, so joins never depend on splitting strings.
    """

    collection: str
    table: str
    columns: Mapping[str, str]
    computed: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    timestamps: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    id_lists: tuple[str, ...] = ()
    attributes: AttributeTable | None = None

    @property
    def schema(self) -> StructType:
        return SCHEMAS[self.collection]

    @property
    def version(self) -> str | None:
        """The version column used to reject stale updates. If None, the latest extract is kept."""
        return VERSION_COLUMN if VERSION_COLUMN in self.columns else None

    @property
    def stored_columns(self) -> list[str]:
        return [*self.columns, *self.id_lists]

    def with_column(
        self, name: str, path: str, compute: Callable[[Column], Column]
    ) -> Entity:
        """Return a copy with an extra table column computed from the document field at `path`."""
        columns = {**self.columns, name: path}
        computed = {**self.computed, name: compute}
        return replace(self, columns=columns, computed=computed)

    def flatten(self, documents: DataFrame) -> DataFrame:
        """Clean the documents and add the table's columns, keeping all other fields."""
        documents = clean.parse_audit_timestamps(clean.normalize_ids(documents))
        documents = clean.parse_timestamps(documents, self.timestamps)
        documents = clean.parse_times(documents, self.times)
        derived = {
            name: self.computed[name](F.col(path)) if name in self.computed else path
            for name, path in self.columns.items()
            if name in self.computed or name != path.lower()
        }
        return clean.lower_case_columns(
            clean.nullify_missing_values(derive_columns(documents, derived))
        )

    @cached_property
    def flat_schema(self) -> StructType:
        """The schema of this collection's staged files."""
        return self.flatten(empty_dataframe(SparkSession.active(), self.schema)).schema


REQUESTS = Entity(
    "peticions",
    "solicitudes",
    {
        "_id": "_id",
        "numero": "numero",
        "caratula": "caratula",
        "fecha": "fecha",
        "hora": "hora",
        "fechaingreso": "fechaIngreso",
        "estado_id": "estado",
        "fechaultimoavance": "fechaUltimoAvance",
        "lugar": "lugar.nombre",
        "area_id": "area",
        "canal_id": "canal",
        "urgencia": "urgencia",
        "subtipo_id": "tipo",
        "lugar_detalle": "lugar.detalle",
        "tipolugar_id": "lugar.tipo",
        "afectadas_ids": "afectadas",
        "responsables_ids": "responsables",
        "solicitante_id": "solicitante",
        "usuario_id": "usuario",
        **_AUDIT_TIMESTAMPS,
    },
    computed={"afectadas_ids": join_ids, "responsables_ids": join_ids},
    timestamps=("fecha", "fechaIngreso", "fechaUltimoAvance"),
    times=("hora",),
    id_lists=("afectadas", "responsables"),
    attributes=AttributeTable("solicitudmetadatos", "solicitud_id"),
)

PROGRESS = Entity(
    "avances",
    "avances",
    {
        "_id": "_id",
        "estado": "estado",
        "fecha": "fecha",
        "usuario_id": "usuario",
        "solicitud_id": "peticion",
        "descripcion": "descripcion",
        "cantidad_metadatos": "metadatos",
    },
    computed={
        "cantidad_metadatos": lambda elements: count_elements(elements).cast("string")
    },
    timestamps=("fecha",),
    attributes=AttributeTable("metadatos", "avance_id"),
)

AFFECTED = Entity(
    "personaafectadas",
    "afectada",
    {
        "_id": "_id",
        "tipoidentificacionid": "tipoIdentificacionId",
        "identificacion": "identificacion",
        "provincia": "domicilio.provincia",
        "localidad": "domicilio.localidad",
        "direccion": "domicilio.direccion",
        "generoid": "infoDemografica.generoId",
        "edad": "infoDemografica.edad",
        "nacionalidad": "infoDemografica.nacionalidad",
        "ocupacion": "infoDemografica.ocupacion",
        "infodemograficaid": "infoDemografica._id",
        "nombre": "nombre",
        "apellido": "apellido",
        **_AUDIT_TIMESTAMPS,
    },
)

RESPONSIBLE = Entity(
    "personaresponsables",
    "responsable",
    {
        "_id": "_id",
        "tipoidentificacion": "tipoIdentificacion",
        "identificacion": "identificacion",
        "enactividad": "enActividad",
        "enservicio": "enServicio",
        "agrupamiento_id": "agrupamiento",
        **_AUDIT_TIMESTAMPS,
        "nombre": "nombre",
        "apellido": "apellido",
    },
)

APPLICANTS = Entity(
    "solicitantes",
    "solicitante",
    {
        "_id": "_id",
        "caracter": "caracter",
        "caracterid": "caracterId",
        "tipoidentificacion": "tipoIdentificacion",
        "tipoidentificacionid": "tipoIdentificacionId",
        "identificacion": "identificacion",
        "entidadjuridicaid": "entidadJuridicaId",
        "tiposolicitante": "__t",
        **_AUDIT_TIMESTAMPS,
    },
)

ENTITIES = (REQUESTS, PROGRESS, AFFECTED, RESPONSIBLE, APPLICANTS)

# Tables that are upserted on `_id`.
KEYED_TABLES = (
    *[entity.table for entity in ENTITIES],
    *[entity.attributes.table for entity in ENTITIES if entity.attributes],
)


def get_entity(collection: str) -> Entity:
    """Return the entity for a main collection. Raise ValueError for an unknown or empty name."""
    for entity in ENTITIES:
        if entity.collection == collection:
            return entity
    choices = ", ".join(entity.collection for entity in ENTITIES)
    raise ValueError(f"The collection must be one of {choices}, not {collection!r}")
