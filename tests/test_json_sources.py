"""Tests that JSON parsing and loading never drop data silently. Malformed input is synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from caseloom.functions.documents import parse_object
from caseloom.model.entities import REQUESTS
from caseloom.model.schemas import LONG, SCHEMAS, STAMP, TEXT, record
from caseloom.plans.exports import load_exported_requests
from caseloom.plans.nightly import decode_entity_documents
from caseloom.plans.patches import apply_patches, list_fields
from caseloom.sources.collections import Source
from tests.support import frame, reading, collect_sorted_tuples

USERS = [{"_id": {"$oid": "u"}, "nombre": 'Ana "\n😀'}, {"_id": "w"}]


@pytest.fixture
def exports(spark, tmp_path) -> Source:
    request = {
        "_id": {"$oid": "r"},
        "area": "a",
        "usuario": {"$oid": "u"},
        "fecha": {"$date": "2024-03-01T00:00:00Z"},
        "updatedAt": {"$date": "2024-03-01T10:00:00.000123Z"},
        "createdAt": {"$date": {"$numberLong": "-1"}},
    }
    lines = ["[1, 2]", json.dumps(request), '{"_id":"cut', "", '{"numero":5}', "[3,"]
    (tmp_path / "peticions.json").write_text("\n".join(lines))
    (tmp_path / "usuarios.json").write_text("\n" + json.dumps(USERS, indent=2))
    (tmp_path / "areas.json").write_text(json.dumps([{"_id": "a", "nombre": "Mesa"}]))
    return Source(spark, str(tmp_path), "json")


def test_loads_arrays_json_lines_and_mongo_dates_and_reports_rejects(
    exports, warehouse
):
    columns = [
        "_id",
        "area",
        "nombre_usuario",
        "fecha",
        "mongo_updated_at",
        "mongo_created_at",
    ]
    timestamps = datetime(2024, 3, 1, 10, 0, 0, 123), datetime(
        1969, 12, 31, 23, 59, 59, 999_000
    )
    for _ in range(2):
        loaded = collect_sorted_tuples(
            load_exported_requests(exports, warehouse), *columns
        )
        assert loaded == [
            ("r", "Mesa", USERS[0]["nombre"], datetime(2024, 3, 1), *timestamps)
        ]
    rejected = dict(
        collect_sorted_tuples(
            warehouse.report("peticions_refused").read(), "doc", "reason"
        )
    )
    unreadable = dict.fromkeys(["1", "2", '{"_id":"cut', "[3,"], "unreadable")
    assert rejected == {**unreadable, '{"numero":5}': "keyless"}


@pytest.mark.parametrize(
    "damaged",
    [
        '[\n{"_id":"x"},\n{"_id"',
        '[\n{"_id":"x"}\n] and',
        '{"_id":"x"}\n{"_id"',
        '{"_id":"x"}\n{}',
    ],
)
def test_malformed_lookup_leaves_table_unchanged(
    spark, exports, warehouse, tmp_path, damaged
):
    warehouse.table("usuarios").replace(spark.range(2))
    (tmp_path / "usuarios.json").write_text(damaged)
    with pytest.raises(Exception, match="usuarios.json"):
        load_exported_requests(exports, warehouse)
    assert collect_sorted_tuples(warehouse.read("usuarios")) == [(0,), (1,)]


def test_source_accepts_custom_collection_schema(spark, tmp_path):
    (tmp_path / "visitas.json").write_text('{"_id":"v","n":3,"at":{"$date":0}}')
    custom_schemas = {"visitas": record(_id=TEXT, n=LONG, at=STAMP)}
    source = Source(spark, str(tmp_path), "json", declared=custom_schemas)
    assert collect_sorted_tuples(source.find("visitas", "n > 2")) == [
        ("v", 3, datetime(1970, 1, 1))
    ]


def test_mongo_dates_decode_to_null_in_nightly_readings(spark):
    document = {"_id": "r", "updatedAt": {"$date": "2024-03-01T10:00:00Z"}}
    readings = frame(spark, SCHEMAS["relecturas"], [reading(1, "peticions", document)])
    assert collect_sorted_tuples(
        decode_entity_documents(readings, REQUESTS), "updatedAt"
    ) == [(None,)]


def test_duplicate_json_keys_keep_last_value_at_any_depth(spark):
    documents = [
        '{"_id":"a","x":{"k":1,"k":2}}',
        '{ "a" : {"a":1}, "b":[{"c":1,"d":"\\"c\\":","c":[3]}], "\\u0061" : "}", "a":null}',
        '{"ab":1,"a":"\\"a\\":1,","b":{"a":0},"b":true,"a":"ñ😀"}',
    ]
    raw = frame(spark, "doc string", list(zip(documents)))
    parsed = raw.select(F.to_json(parse_object(F.col("doc"))))
    assert [json.loads(text) for (text,) in parsed.collect()] == [
        *map(json.loads, documents)
    ]


def test_oversized_document_raises_instead_of_parsing_to_null(spark):
    long_text = F.repeat(F.col("id").cast("string"), 21_000_000)
    document = F.concat(F.lit('{"_id":"a","caratula":"'), long_text, F.lit('"}'))
    with pytest.raises(Exception, match="too large"):
        spark.range(1).select(parse_object(document).isNull()).collect()


def test_patch_values_preserve_numeric_literals_and_unicode(spark, warehouse):
    json_values = {
        "big": "12345678901234567890.123456789",
        "list": '["😀 x",1.10,{"e":1e3}]',
        "price": "1.10",
    }
    members = "".join(
        f', "{key}" : {text.replace(",", " , ")}' for key, text in json_values.items()
    )
    patch = '{"id_unico":"k","price":"first"' + members + "}"
    apply_patches(warehouse, "registro", frame(spark, SCHEMAS["parches"], [(1, patch)]))
    fields = list_fields(warehouse.read("registro"))
    assert dict(collect_sorted_tuples(fields, "campo", "valor")) == {
        "id_unico": "k",
        **json_values,
    }
    assert dict(collect_sorted_tuples(fields, "campo", "kind"))["price"] == "number"
