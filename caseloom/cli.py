"""Command-line interface to list queries, run a query or refresh a warehouse."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import functions as F

from caseloom.catalog import all_queries
from caseloom.plans.publish import publish_tables
from caseloom.plans.refresh import MARTS, refresh_warehouse, table_sizes
from caseloom.session import build_session
from caseloom.sources.collections import Source
from caseloom.sources.database import Database
from caseloom.sources.tables import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("caseloom").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caseloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name and describe every query").set_defaults(
        command=_list_queries
    )

    run_parser = subparsers.add_parser("run", help="run one query")
    run_parser.add_argument("query", choices=list(all_queries()), metavar="QUERY")
    run_parser.add_argument(
        "--source", required=True, help="folder with the collections"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result as Parquet; default: preview it"
    )
    run_parser.set_defaults(command=_run_query)

    refresh_parser = subparsers.add_parser("refresh", help="run the nightly job")
    refresh_parser.add_argument(
        "--source", required=True, help="folder with the collections"
    )
    refresh_parser.add_argument("--format", default="parquet", help="their file format")
    refresh_parser.add_argument(
        "--warehouse", required=True, help="folder with the stored tables"
    )
    refresh_parser.add_argument(
        "--run-id", required=True, help="new for each run, the same to restart"
    )
    refresh_parser.add_argument(
        "--nights",
        nargs="*",
        type=date.fromisoformat,
        metavar="DATE",
        help="load the raw documents of these nights, or of all, instead of a full reading",
    )
    refresh_parser.add_argument(
        "--incremental",
        action="store_true",
        help="rebuild only the touched requests' mart rows",
    )
    refresh_parser.add_argument(
        "--jdbc-url", help="database to copy the finished marts to"
    )
    refresh_parser.set_defaults(command=_refresh_warehouse)
    return parser


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")


def _run_query(arguments: argparse.Namespace) -> None:
    result = all_queries()[arguments.query](build_session(), arguments.source)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _refresh_warehouse(arguments: argparse.Namespace) -> None:
    spark = build_session()
    source = Source(spark, arguments.source, arguments.format)
    warehouse = Warehouse(spark, arguments.warehouse)
    raw_documents = None if arguments.nights is None else source.read("relecturas")
    if arguments.nights:
        raw_documents = raw_documents.filter(F.col("corrida").isin(arguments.nights))
    refresh_warehouse(
        source, warehouse, arguments.run_id, raw_documents, arguments.incremental
    )
    if arguments.jdbc_url:
        publish_tables(warehouse, Database(spark, arguments.jdbc_url), MARTS)
    table_sizes(warehouse).show(truncate=False)
