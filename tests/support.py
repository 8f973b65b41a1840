"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import os
from collections import Counter
from dataclasses import dataclass
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from caseloom.model.schemas import SCHEMAS
from caseloom.statements import get_statement

RUN_DATE = date(2025, 3, 3)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def get_data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@dataclass(frozen=True)
class ResultSet:
    """A result's schema and multiset of rows, for order-independent comparison."""

    schema: str
    counts: Counter


def collect_rows(result: DataFrame | pa.Table) -> ResultSet:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()
    columns = [map(_to_hashable, column.to_pylist()) for column in table.columns]
    return ResultSet(schema, Counter(zip(*columns)))


def _to_hashable(value: object) -> object:
    if isinstance(value, float):
        return f"{value:.11g}"
    return repr(value) if isinstance(value, (list, dict)) else value


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def compute_expected_rows(folder: str, statement_name: str) -> ResultSet:
    return collect_rows(run_sql(folder, get_statement(statement_name)))


def assert_same_rows(actual: ResultSet, expected: ResultSet) -> None:
    assert actual.schema == expected.schema, f"{actual.schema} is not {expected.schema}"
    extra = actual.counts - expected.counts
    missing = expected.counts - actual.counts
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows, such as {sorted(extra, key=str)[:3]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=str)[:3]}"
    )


def frame(spark: SparkSession, schema: str | StructType, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return in_order(rows)


def in_order(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_source(folder: Path, **collections: list[dict]) -> str:
    """Write the documents to a source folder as Parquet. Omitted collections are empty."""
    assert set(collections) <= set(SCHEMAS)
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(collections.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def reading(
    seq: int, collection: str, doc: dict | str | None, run_date: date = RUN_DATE
) -> dict:
    payload = json.dumps(doc) if isinstance(doc, dict) else doc
    return {"seq": seq, "corrida": run_date, "coleccion": collection, "doc": payload}
