"""Replicate any collection of raw documents into a flat keyed table, using a declarative spec."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, StructType

from caseloom.functions.documents import decode_field, get_json_string
from caseloom.functions.text import join_ids
from caseloom.model.schemas import FLAG, LONG, TEXT, record
from caseloom.operators.clean import column, nullify_missing_values
from caseloom.operators.documents import decode_documents, parse_documents
from caseloom.operators.reshape import as_column
from caseloom.plans.load import merge_into, report_submitted
from caseloom.plans.nightly import KEYLESS, UNREADABLE
from caseloom.sources.collections import Source
from caseloom.sources.parquet_files import read_parquet, write_parquet
from caseloom.sources.tables import Warehouse, validate_label

log = logging.getLogger(__name__)

_ORDER = "_seq"


@dataclass(frozen=True)
class CollectionSpec:
    """Replication spec for a collection, with its schema (`fields`) and primary `key`.

    The target table has the key as `_id`, followed by `columns`, each a field path or expression.
    By default, all atomic fields are included. If `version` names one of these columns, updates
    use the same version check as requests; otherwise the last document wins. String fields listed
    in `integer_text` also accept integers, which are cast to strings.
    """

    collection: str
    fields: StructType
    key: str
    columns: Mapping[str, Column | str] = field(default_factory=dict)
    version: str | None = None
    integer_text: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.collection.strip("."):
            raise ValueError("The collection needs a name")
        validate_label(self.collection)
        if self.key not in self.fields.names:
            raise ValueError(f"The key {self.key!r} is not among the declared fields")
        if self.version and self.version not in (self.columns or self._plain_fields()):
            raise ValueError(
                f"The version {self.version!r} is not among the table's columns"
            )

    def flatten(self, documents: DataFrame, *extra_columns: str) -> DataFrame:
        expressions = self.columns or {
            name: column(name) for name in self._plain_fields()
        }
        projection = [as_column(expr).alias(name) for name, expr in expressions.items()]
        return nullify_missing_values(
            documents.select(column(self.key).alias("_id"), *projection, *extra_columns)
        )

    def key_of(self, parsed: Column) -> Column:
        """Extract a document's key. Only the native `_id` may be wrapped as `{"$oid": x}`."""
        if self.key != "_id" and self.fields[self.key].dataType == TEXT:
            return get_json_string(parsed, f'$["{self.key}"]')
        return decode_field(parsed, self.fields[self.key], loose_numbers=False)

    def _plain_fields(self) -> list[str]:
        atomic_fields = [
            f.name for f in self.fields if isinstance(f.dataType, AtomicType)
        ]
        return [name for name in atomic_fields if name not in (self.key, "_id")]


def replicate(
    raw: DataFrame, spec: CollectionSpec, warehouse: Warehouse, label: str = ""
) -> int:
    """Stage raw documents (`seq`, `doc`) and upsert them into the table named after the collection.

    Each document is treated as a full record, and values of the wrong type become null. Malformed
    and keyless documents go to the `<collection>_skipped` report. Returns the submitted row count.
    """
    name, parsed = spec.collection, F.col("parsed")
    documents = parse_documents(raw.select(F.col("seq").alias(_ORDER), "doc"))
    has_key = spec.key_of(parsed).isNotNull()
    decode_options = {"integer_text": spec.integer_text, "loose_numbers": False}
    decoded = decode_documents(
        documents.filter(has_key), spec.fields, [_ORDER], **decode_options
    )
    flattened = spec.flatten(decoded, _ORDER)
    staging_dir = warehouse.folder("staging", "declared", name)
    write_parquet(flattened, staging_dir)

    staged = read_parquet(warehouse.spark, staging_dir, flattened.schema)
    incoming = staged.select(*map(column, flattened.columns))
    merge_into(warehouse.keyed_table(name), incoming, [_ORDER], label, spec.version)

    reason = F.when(parsed.isNull(), UNREADABLE).otherwise(KEYLESS).alias("reason")
    skipped = documents.filter(~has_key).select(
        F.col(_ORDER).alias("seq"), "doc", reason
    )
    if skipped_count := warehouse.report(f"{name}_skipped").replace(skipped).count():
        log.warning("Skipped %d documents of %s", skipped_count, name)
    return report_submitted(warehouse, name, staged)


def replicate_declared_collection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the people registry as a flat table with the latest document for each person."""
    passthrough_columns = ("nombre", "apellido", "unidad", "pabellon", "edad", "activo")
    registry_spec = CollectionSpec(
        "registro_personas",
        record(
            id_unico=TEXT,
            nombre=TEXT,
            apellido=TEXT,
            unidad=TEXT,
            pabellon=LONG,
            edad=TEXT,
            activo=FLAG,
            observación=TEXT,
            contacto=record(interno=LONG, vinculo=TEXT),
            causas=ArrayType(TEXT),
        ),
        key="id_unico",
        columns={
            **{name: name for name in passthrough_columns},
            "observacion": column("observación"),
            "contacto_interno": "contacto.interno",
            "contacto_vinculo": "contacto.vinculo",
            "causas_ids": join_ids(F.col("causas")),
        },
        integer_text=("edad",),
    )
    warehouse = Warehouse.scratch(spark)
    replicate(Source(spark, source_dir).read("parches"), registry_spec, warehouse)
    return warehouse.read(registry_spec.collection)
