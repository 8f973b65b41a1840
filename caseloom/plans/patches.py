"""Apply field-level JSON patches to a collection whose schema is not known in advance.

A stored document consists of its key and `fields`, a map from each field name to the `seq` of the
patch that last set it, its JSON type (`kind`) and its value (`valor`). Tracking `seq` per field
makes merging idempotent and independent of how patches are ordered or split across loads.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.documents import get_json_string
from caseloom.operators.documents import parse_documents, unnest_fields
from caseloom.session import run_concurrently
from caseloom.sources.collections import Source
from caseloom.sources.tables import Warehouse

log = logging.getLogger(__name__)

KEY = "id_unico"


def apply_patches(
    warehouse: Warehouse, collection: str, patches: DataFrame, key: str = KEY
) -> int:
    """Merge patches (`seq`, `doc`) into a stored collection and return the dropped row count.

    Fields present in a patch overwrite stored values, even with null; absent fields are unchanged.
    Patches that are malformed or have no string `key` go to the `<collection>_dropped` report.
    """
    table = warehouse.table(collection)
    parsed = parse_documents(patches).withColumn(
        key, get_json_string(F.col("parsed"), f'$["{key}"]')
    )

    def merge_patches() -> None:
        fields = unnest_fields(parsed.filter(F.col(key).isNotNull()), [key, "seq"])
        table.update(lambda existing: _merge_fields(existing, fields, key))

    def report_dropped() -> int:
        reason = F.when(F.col("parsed").isNull(), "unreadable").otherwise("keyless")
        dropped = parsed.filter(F.col(key).isNull()).select(
            "seq", "doc", reason.alias("reason")
        )
        return warehouse.report(f"{collection}_dropped").replace(dropped).count()

    _, dropped_count = run_concurrently(
        warehouse.spark, [merge_patches, report_dropped]
    )
    if dropped_count:
        log.warning("Dropped %d patches to %s", dropped_count, collection)
    return dropped_count


def _merge_fields(existing: DataFrame | None, fields: DataFrame, key: str) -> DataFrame:
    """Merge fields by highest `seq`, deduplicating first to collect only one entry per field."""
    latest = fields.groupBy(key, "campo").agg(
        F.max(F.struct("seq", "kind", "valor")).alias("set")
    )
    entries = F.sort_array(F.collect_list(F.struct("campo", "set")))
    updates = latest.groupBy(key).agg(F.map_from_entries(entries).alias("fields"))
    if existing is None:
        return updates
    joined = existing.join(updates.withColumnRenamed("fields", "patch"), key, "full")
    merged = F.map_zip_with("fields", "patch", lambda _, old, new: F.greatest(old, new))
    return joined.select(key, F.coalesce(merged, "fields", "patch").alias("fields"))


def list_fields(documents: DataFrame, key: str = KEY) -> DataFrame:
    """Explode stored documents into one row per field."""
    fields = documents.select(key, F.explode("fields").alias("campo", "set"))
    return fields.select(key, "campo", "set.kind", "set.valor", "set.seq")


def patch_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all patches to the people registry and return each field with the `seq` that set it."""
    warehouse = Warehouse.scratch(spark)
    apply_patches(warehouse, "registro", Source(spark, source_dir).read("parches"))
    return list_fields(warehouse.read("registro"))
