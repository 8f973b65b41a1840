"""Read document store collections from a directory of exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from caseloom.functions.documents import decode_field
from caseloom.model.dimensions import DIMENSIONS
from caseloom.model.entities import ENTITIES, Entity
from caseloom.model.schemas import CATALOG_COLLECTIONS, INTEGER_TEXT_FIELDS, SCHEMAS
from caseloom.operators.documents import decode_documents, parse_documents
from caseloom.sources.files import join_path
from caseloom.sources.json_files import read_raw_documents

_MERGED = [entity.collection for entity in ENTITIES]


@dataclass(frozen=True)
class Source:
    """A directory with one file or subdirectory per collection, named `<collection>.<file_format>`.

    Collections are read with their built-in schemas unless a schema is given in `declared`. The
    "json" format is the document store's native export: JSON Lines or one array per file, with
    wrapped IDs and dates. Any other format is passed to the Spark reader with `options`.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    declared: Mapping[str, StructType] = field(default_factory=dict)

    def path(self, collection: str) -> str:
        return join_path(self.folder, f"{collection}.{self.file_format}")

    def schema(self, collection: str) -> StructType:
        if collection not in (schemas := {**SCHEMAS, **self.declared}):
            raise ValueError(f"Unknown collection: {collection!r}")
        return schemas[collection]

    def is_catalogued(self, collection: str) -> bool:
        """Return whether the collection is stored inside `catalogos` rather than separately."""
        return collection in CATALOG_COLLECTIONS and collection not in self.declared

    def read(self, collection: str) -> DataFrame:
        """Read all documents of a collection, whether stored separately or inside `catalogos`.

        Malformed JSON documents and those missing an `_id` are dropped from entity collections,
        which are merged; see `refused`. In any other collection they fail the read, because a
        table must not be overwritten with partial data.
        """
        if self.is_catalogued(collection):
            return (
                self.read("catalogos")
                .filter(F.col("coleccion") == collection)
                .drop("coleccion")
            )
        schema = self.schema(collection)
        if self.file_format != "json":
            reader = self.spark.read.options(**self.options).format(self.file_format)
            return reader.schema(schema).load(self.path(collection))
        is_valid = F.col("reason").isNull()
        if collection not in _MERGED:
            error_message = F.format_string(
                "A document is %s in %s", "reason", "source_file"
            )
            is_valid = F.when(is_valid, True).otherwise(F.raise_error(error_message))
        df = self._judged(collection).withColumn(
            "parsed", F.when(is_valid, F.col("parsed"))
        )
        return decode_documents(
            df, schema, integer_text=INTEGER_TEXT_FIELDS, native_dates=True
        )

    def refused(self, collection: str) -> DataFrame | None:
        """Return the `source_file`, `doc` and `reason` of rejected documents; None if not JSON."""
        if self.file_format != "json":
            return None
        return self._judged(collection).dropna(subset="reason").drop("parsed")

    def _judged(self, collection: str) -> DataFrame:
        parsed = F.col("parsed")
        schema = self.schema(collection)
        reason = F.when(parsed.isNull(), "unreadable")
        if "_id" in schema.names:
            reason = reason.when(
                decode_field(parsed, schema["_id"]).isNull(), "keyless"
            )
        raw_df = read_raw_documents(self.spark, self.path(collection), **self.options)
        return parse_documents(raw_df).withColumn("reason", reason)

    def find(
        self,
        collection: str,
        where: Column | str | None = None,
        fields: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return documents matching `where`, projected to `_id` and the dotted paths in `fields`.

        Each path becomes a lowercase column name with underscores in place of dots. Both the
        filter and the projection are pushed down to the scan.
        """
        df = self.read(collection)
        if where is not None:
            df = apply_filter(df, where)
        if fields is None:
            return df
        if isinstance(fields, str) or not isinstance(fields, Sequence):
            raise ValueError(f"The fields must be a list of paths, not {fields!r}")
        if not fields:
            return df
        for path in fields:
            _validate_field_path(df.schema, path)
        paths = dict.fromkeys(["_id", *fields])
        return df.select([F.col(p).alias(p.replace(".", "_").lower()) for p in paths])

    def rows(self, entity: Entity) -> DataFrame:
        """Read an entity's collection and flatten it to its table schema."""
        return entity.flatten(self.read(entity.collection)).select(
            entity.stored_columns
        )

    def dimension(self, table: str) -> DataFrame:
        """Read a lookup collection with the columns of the named dimension table."""
        for dimension in DIMENSIONS:
            if dimension.table == table:
                names = dimension.columns.names
                return (
                    self.read(dimension.collection)
                    .select(names)
                    .toDF(*map(str.lower, names))
                )
        raise ValueError(f"Unknown lookup table: {table!r}")


def apply_filter(df: DataFrame, where: Column | str) -> DataFrame:
    """Apply a caller-supplied filter, raising ValueError immediately if it is malformed."""
    if not isinstance(where, (Column, str)):
        raise ValueError(f"The filter must be a column or SQL text, not {where!r}")
    try:
        return df.filter(where)
    except AnalysisException as error:
        raise ValueError(f"Malformed filter: {where}") from error


def _validate_field_path(schema: StructType, path: object) -> None:
    data_type = schema
    for name in path.split(".") if isinstance(path, str) else [path]:
        data_type = (
            data_type.elementType if isinstance(data_type, ArrayType) else data_type
        )
        if not isinstance(data_type, StructType) or name not in data_type.names:
            raise ValueError(f"The collection has no field {path!r}")
        data_type = data_type[name].dataType
