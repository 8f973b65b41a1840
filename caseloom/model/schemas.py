"""The declared schema of every source collection. Any field except `_id` may be null."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
FLAG = BooleanType()
DAY, STAMP = DateType(), TimestampNTZType()


def record(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def texts(*names: str) -> StructType:
    return record(**dict.fromkeys(names, TEXT))


# Typed attributes embedded in requests and progress entries. Their `fecha` is an ISO string.
ELEMENTS = ArrayType(texts("_id", "tipo", "detalle", "fecha"))

# String fields that may appear as integers in raw documents.
INTEGER_TEXT_FIELDS = ("edad",)

SCHEMAS: dict[str, StructType] = {
    # Requests. `fecha` and `hora` are entered manually.
    "peticions": record(
        _id=TEXT,
        numero=LONG,
        caratula=TEXT,
        fecha=TEXT,
        hora=TEXT,
        fechaIngreso=STAMP,
        fechaUltimoAvance=STAMP,
        urgencia=TEXT,
        estado=TEXT,
        area=TEXT,
        canal=TEXT,
        tipo=TEXT,
        solicitante=TEXT,
        usuario=TEXT,
        lugar=texts("tipo", "nombre", "detalle"),
        afectadas=ArrayType(TEXT),
        responsables=ArrayType(TEXT),
        metadatos=ELEMENTS,
        createdAt=STAMP,
        updatedAt=STAMP,
    ),
    # Progress entries: the dated steps taken on a request.
    "avances": record(
        _id=TEXT,
        peticion=TEXT,
        usuario=TEXT,
        estado=TEXT,
        fecha=STAMP,
        descripcion=TEXT,
        metadatos=ELEMENTS,
    ),
    # Affected people: the subjects of a request.
    "personaafectadas": record(
        _id=TEXT,
        tipoIdentificacionId=TEXT,
        identificacion=TEXT,
        nombre=TEXT,
        apellido=TEXT,
        domicilio=texts("provincia", "localidad", "direccion"),
        infoDemografica=texts("_id", "generoId", "nacionalidad", "edad", "ocupacion"),
        createdAt=STAMP,
        updatedAt=STAMP,
    ),
    # People named as responsible in a request.
    "personaresponsables": record(
        _id=TEXT,
        tipoIdentificacion=TEXT,
        identificacion=TEXT,
        enActividad=FLAG,
        enServicio=FLAG,
        agrupamiento=TEXT,
        nombre=TEXT,
        apellido=TEXT,
        createdAt=STAMP,
        updatedAt=STAMP,
    ),
    # Applicants. `__t` is the type discriminator.
    "solicitantes": record(
        _id=TEXT,
        __t=TEXT,
        caracter=TEXT,
        caracterId=TEXT,
        tipoIdentificacion=TEXT,
        tipoIdentificacionId=TEXT,
        identificacion=TEXT,
        entidadJuridicaId=TEXT,
        createdAt=STAMP,
        updatedAt=STAMP,
    ),
    # Raw JSON documents from later nightly extracts of the five collections above.
    "relecturas": record(seq=LONG, corrida=DAY, coleccion=TEXT, doc=TEXT),
    # Raw JSON patches to a person registry.
    "parches": record(seq=LONG, doc=TEXT),
    # Organisational units, staff, the small lookup collections and an external list of facilities.
    "areas": texts("_id", "nombre", "parent"),
    "usuarios": record(
        _id=TEXT, cuil=TEXT, area=TEXT, nombre=TEXT, apellido=TEXT, activo=FLAG
    ),
    "catalogos": record(
        _id=TEXT,
        coleccion=TEXT,
        nombre=TEXT,
        tipo=TEXT,
        tieneFecha=FLAG,
        institucion_id=TEXT,
    ),
    "unidades": texts("nombre", "complejo"),
}

# Lookup collections stored together in `catalogos`, identified by its `coleccion` column.
CATALOG_COLLECTIONS = (
    "agrupamientos",
    "avanceestados",
    "canals",
    "entidadjuridicas",
    "generos",
    "institucions",
    "lugars",
    "tipoidentificacions",
    "tipolugars",
    "tipometadatos",
    "tipopeticions",
)
