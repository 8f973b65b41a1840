"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from caseloom.functions import ages, dates, documents, text
from caseloom.model.schemas import INTEGER_TEXT_FIELDS, SCHEMAS
from caseloom.operators.documents import decode_documents, parse_documents
from tests.support import frame


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    configure(
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "Asia/Tokyo",
        }
    )

    def assert_cases(expression, cases: dict) -> None:
        df = frame(spark, "x string", [(value,) for value in cases])
        assert dict(df.select("x", expression(F.col("x"))).collect()) == cases

    return assert_cases


def test_iso_timestamp(check):
    invalid = [None, "", "NaT", "2024", "2024-3-1", "10:30", "2024-02-30", "20240230"]
    invalid += ["0000-01-01", "2024-03-01Z"]
    invalid += [
        " 2024-03-01",
        "2024-03-01\n",
        "2024-03-01T24:00",
        "2024-03-01T10",
        "２０２４0301",
    ]
    valid = {
        "2024-03-01": datetime(2024, 3, 1),
        "20240301": datetime(2024, 3, 1),
        "2024-03-01 10:30": datetime(2024, 3, 1, 10, 30),
        "2024-03-01T10:30+05:45": datetime(2024, 3, 1, 4, 45),
        "2024-03-01T10:00:00.123Z": datetime(2024, 3, 1, 10, 0, 0, 123000),
        "2024-03-01T10:00:00.9999999": datetime(2024, 3, 1, 10, 0, 0, 999999),
        "2024-03-01T23:30:00-03:00": datetime(2024, 3, 2, 2, 30),
        "2024-03-01T23:45:00-00:30": datetime(2024, 3, 2, 0, 15),
    }
    check(dates.iso_timestamp, valid | dict.fromkeys(invalid))


def test_clock_time(check):
    valid = {" 9:5 ": "09:05:00", "23:59:59": "23:59:59"}
    valid["\N{NO-BREAK SPACE}0:0:7\t"] = "00:00:07"
    invalid = [None, "", "24:00", "10:00:60", "10:60", "10h", "9.30", "9 :30", "009:30"]
    check(dates.clock_time, valid | dict.fromkeys(invalid))


def test_leading_date_ignores_time_zone(check):
    valid = {
        "2024-01-31T23:00:00-03:00": date(2024, 1, 31),
        "2024-02-29x": date(2024, 2, 29),
    }
    invalid = [None, "", "2023-02-29", "20240131", "2024-1-31", " 2024-01-31"]
    check(dates.leading_date, valid | dict.fromkeys(invalid))


def test_age_bands(check):
    invalid = [
        None,
        "",
        "8 MESES",
        "-1",
        "4.0",
        " 5",
        "12\n",
        "2147483648",
        "１８",
        "41 años",
    ]
    cases = {
        "300 meses": ("Menor de 18", "Menor de 6"),
        "6": ("Menor de 18", "Menor de 6"),
        "007": ("Menor de 18", "De 7 a 12"),
        "12": ("Menor de 18", "De 7 a 12"),
        "13": ("Menor de 18", "De 13 a 18"),
        "17": ("Menor de 18", "De 13 a 18"),
        "18": ("De 18 a 25", "De 13 a 18"),
        "19": ("De 18 a 25", "De 19 a 25"),
        "25": ("De 18 a 25", "De 19 a 25"),
        "26": ("De 26 a 50", "De 26 a 50"),
        "50": ("De 26 a 50", "De 26 a 50"),
        "51": ("Mayores a 51", "Mayores a 51"),
        "0002147483647": ("Mayores a 51", "Mayores a 51"),
    } | dict.fromkeys(invalid, ("Sin completar", "Sin completar"))

    def get_age_bands(column):
        years = ages.age_in_years(column)
        return F.struct(
            ages.age_band(years), ages.age_band(years, ages.CHILD_AGE_BANDS)
        )

    check(get_age_bands, cases)


def test_judicial_department(check):
    cases = {
        "Juzgado 1 - Azul": "Azul",
        "a - b - c": "b",
        "a": "",
        "a – b": "",
        None: None,
    }
    check(text.judicial_department, cases)


def test_normalizes_identity_document_numbers(check):
    cases = {
        "DNI 01.200.300": "1200300",
        "0-0a10": "10",
        "0": None,
        "s/d": None,
        "７": None,
    }
    check(text.paper_number, cases)


def test_fold_normalizes_case_accents_and_whitespace(check):
    decomposed = "Pen\N{COMBINING TILDE}a"
    check(
        text.fold,
        {"  ALCAIDÍA   Ñire ": "alcaidia nire", decomposed: "pena", None: None},
    )


def test_id_array_functions(spark):
    df = frame(spark, "x array<string>", [(None,), ([],), (["a", None, "", "a"],)])
    ids = F.col("x")
    actual = df.select(
        text.join_ids(ids), text.count_elements(ids), text.drop_null_ids(ids)
    ).collect()
    assert actual == [("", 0, []), ("", 0, []), ("a,,a", 4, ["a", "", "a"])]


def test_parse_object_requires_a_single_complete_json_object(check):
    # The malformed JSON strings are synthetic.
    malformed = [None, "", "null", "[]", "[{}]", '"x"', '{"a":', "{'a':1}", '{"a":NaN}']
    trailing = ['{"a":1} x', '{"a":1}{}', '{"a":1},{}', '{"a":1}]', '{"a":1},1]']
    cases = dict.fromkeys(["{}", ' {"a":[1]}\n'], True) | dict.fromkeys(
        malformed + trailing, False
    )
    check(lambda column: documents.parse_object(column).isNotNull(), cases)


def decoded(spark, collection: str, *payloads: str) -> list[dict]:
    parsed_df = parse_documents(
        frame(spark, "doc string", [(payload,) for payload in payloads])
    )
    rows = decode_documents(
        parsed_df, SCHEMAS[collection], integer_text=INTEGER_TEXT_FIELDS
    ).collect()
    return [
        {k: v for k, v in row.asDict(recursive=True).items() if v is not None}
        for row in rows
    ]


def test_object_ids_are_unwrapped_at_any_depth(spark):
    [actual] = decoded(
        spark,
        "peticions",
        '{"_id":{"$oid":"r"},"lugar":{"tipo":{"$oid":"l"}},"afectadas":["a",{"$oid":"b"},null],'
        '"metadatos":[{"_id":{"$oid":"e"}}],"caratula":"{\\"$oid\\":\\"text\\"}"}',
    )
    assert (actual["_id"], actual["lugar"]["tipo"], actual["metadatos"][0]["_id"]) == (
        "r",
        "l",
        "e",
    )
    assert actual["afectadas"] == ["a", "b", None]
    assert actual["caratula"] == '{"$oid":"text"}'


def test_type_mismatch_nullifies_only_the_affected_field(spark):
    document = (
        '{"_id":"r","Urgencia":"Alta","caratula":5,"area":{"$oid":7},"canal":{"$oid":"c","x":1},'
        '"lugar":"Azul","afectadas":"a","createdAt":20240301,"numero":true,"metadatos":[3]}'
    )
    assert decoded(spark, "peticions", document) == [{"_id": "r", "metadatos": [None]}]
    flags = '{"enActividad":"true","enServicio":false}'
    assert decoded(spark, "personaresponsables", flags) == [{"enServicio": False}]


def test_decodes_mixed_number_formats(spark):
    literals = ["17", "17.0", '"17"', "17.5", '"x"', "9" * 20]
    actual = decoded(
        spark, "peticions", *[f'{{"numero":{value}}}' for value in literals]
    )
    assert [row.get("numero") for row in actual] == [17, 17, 17, None, None, None]

    people = [
        f'{{"infoDemografica":{{"edad":{age}}}}}' for age in ("34", '"007"', "3.5")
    ]
    actual = decoded(spark, "personaafectadas", *people)
    assert [row["infoDemografica"]["edad"] for row in actual] == ["34", "007", None]
