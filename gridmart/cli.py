"""Command line for the warehouse jobs and the queries."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridmart import catalog
from gridmart.operators.constraints import find_duplicate_keys
from gridmart.plans import backfill, consolidation, delivery, load, refresh, transform
from gridmart.quality import integrity
from gridmart.session import build_session
from gridmart.sources import feeds, layouts
from gridmart.sources.database import Database
from gridmart.sources.tables import default_discos, inline_table
from gridmart.warehouse import model, relational
from gridmart.warehouse.store import Warehouse

_ARGUMENTS = {
    "--raw": dict(
        required=True, help="folder with the raw consumption, outages and renewable CSV"
    ),
    "--clean": dict(required=True, help="folder for the clean CSV feeds"),
    "--warehouse": dict(required=True, help="folder of the warehouse"),
    "--data": dict(required=True, help="folder with the input tables as Parquet"),
    "--discos": dict(
        help="register of distributors, as .csv or Parquet; by default Nigeria's"
    ),
    "--feeders": dict(
        help="register of feeders, as .csv or Parquet; by default none are known"
    ),
    "--batch": dict(help="name of this load; by default it is named after its content"),
    "--mode": dict(
        choices=(load.APPEND, load.REPLACE),
        help="for a warehouse with facts: the feeds hold only new reports, or all history again",
    ),
    "--reports": dict(help="the raw consumption reports, as .csv or Parquet"),
    "--schema": dict(required=True, help="schema of the catalog to publish in"),
    "--quarantine": dict(required=True, help="folder for the reports that are refused"),
    "--prune": dict(
        action="store_true", help="delete rows that the warehouse no longer has"
    ),
    "--until": dict(
        required=True, type=date.fromisoformat, help="new last day of the calendar"
    ),
    "statement": dict(help="Spark SQL over the warehouse's tables and views"),
    "report": dict(
        choices=catalog.REPORTS,
        metavar="NAME",
        help="a report that `list --reports` shows",
    ),
    "query": dict(
        choices=catalog.QUERIES, metavar="NAME", help="a query that `list` shows"
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in (
            catalog.REPORTS if args.reports else catalog.QUERIES
        ).items():
            print(f"{name:33} {catalog.summary(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gridmart").setLevel(logging.INFO)
    result = args.job(SparkSession.getActiveSession() or build_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _transform(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """clean the raw CSV feeds"""
    return transform.run_transform(
        spark, args.raw, args.clean, _load_discos(spark, args)
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load the clean CSV feeds into the warehouse"""
    discos = _load_discos(spark, args)
    return load.run_load(
        spark, args.clean, args.warehouse, discos, args.batch, args.mode
    )


def _consolidate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """transform and load in one go, and show yearly control totals"""
    discos = _load_discos(spark, args)
    return consolidation.consolidate(
        spark, args.raw, args.clean, args.warehouse, discos, args.batch, args.mode
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """replace all facts with those of feeds that hold all history, and show what changed"""
    discos = _load_discos(spark, args)
    return refresh.refresh_history(spark, args.raw, args.clean, args.warehouse, discos)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """register the tables and views in a schema of Spark's catalog"""
    Warehouse.open(spark, args.warehouse).publish(args.schema)
    return load.compute_published_totals(spark, args.schema)


def _extend_calendar(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """add days to the calendar and load the reports that were waiting for them"""
    return backfill.extend_calendar(Warehouse.open(spark, args.warehouse), args.until)


def _verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """count the stored rows that break each declared constraint"""
    return integrity.check_warehouse(Warehouse.open(spark, args.warehouse))


def _deliver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """append what is new in the warehouse to the database that the environment names"""
    warehouse = Warehouse.open(spark, args.warehouse)
    return delivery.yearly_controls(
        delivery.deliver(warehouse, _get_database_from_env(), args.prune)
    )


def _create_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """create the tables, constraints and views in the database that the environment names"""
    relational.create_schema(spark, _get_database_from_env())
    return relational.describe_schema(spark, _get_database_from_env())


def _load_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load the clean CSV feeds into the star schema that the environment's database has"""
    clean_feeds = {
        fact: load.read_clean_feed(spark, args.clean, fact.feed) for fact in model.FACTS
    }
    star = delivery.load_database(
        spark, _get_database_from_env(), clean_feeds, args.quarantine
    )
    return delivery.yearly_controls(star)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """query the warehouse"""
    Warehouse.open(spark, args.warehouse).publish()
    return spark.sql(args.statement)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run a named report over the warehouse"""
    report = catalog.REPORTS[args.report]
    warehouse = Warehouse.open(spark, args.warehouse)
    inputs = {}
    if catalog.has_parameter(report, "feeders"):
        inputs["feeders"] = inline_table(spark, [], layouts.FEEDERS)
        if args.feeders:
            inputs["feeders"] = _read_reference_table(
                spark, args.feeders, layouts.FEEDERS
            )
    if catalog.has_parameter(report, "reports"):
        if not args.reports:
            raise SystemExit(
                f"{args.report} needs --reports to tell reported from filled hours."
            )
        inputs["reports"] = _read_input(spark, args.reports, layouts.CONSUMPTION.raw)
    return report(warehouse, **inputs)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run a named query over a folder of input tables"""
    return catalog.QUERIES[args.query](spark, args.data)


_COMMANDS = {
    "transform": (_transform, "--raw", "--clean", "--discos"),
    "load": (_load, "--clean", "--warehouse", "--discos", "--batch", "--mode"),
    "consolidate": (
        _consolidate,
        "--raw",
        "--clean",
        "--warehouse",
        "--discos",
        "--batch",
        "--mode",
    ),
    "refresh": (_refresh, "--raw", "--clean", "--warehouse", "--discos"),
    "publish": (_publish, "--warehouse", "--schema"),
    "extend-calendar": (_extend_calendar, "--warehouse", "--until"),
    "verify": (_verify, "--warehouse"),
    "deliver": (_deliver, "--warehouse", "--prune"),
    "create-database": (_create_database,),
    "load-database": (_load_database, "--clean", "--quarantine"),
    "sql": (_sql, "--warehouse", "statement"),
    "report": (_report, "report", "--warehouse", "--feeders", "--reports"),
    "query": (_query, "query", "--data"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    list_parser = subparsers.add_parser("list", help="show the named queries")
    list_parser.add_argument(
        "--reports", action="store_true", help="show the warehouse reports instead"
    )
    for name, (job, *arguments) in _COMMANDS.items():
        command = subparsers.add_parser(name, help=job.__doc__)
        command.set_defaults(job=job)
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])
        command.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
        command.add_argument(
            "--rows", type=int, default=100, help="rows to show without --output"
        )
    return parser


def _load_discos(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        _read_reference_table(spark, args.discos, layouts.DISCOS)
        if args.discos
        else default_discos(spark)
    )


def _get_database_from_env() -> Database:
    if database := Database.from_environment():
        return database
    raise SystemExit(
        "Set DB_NAME, and DB_HOST, DB_PORT, DB_USER and DB_PASSWORD as needed."
    )


def _read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if path.endswith(".csv"):
        return feeds.read_feed(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def _read_reference_table(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a reference table, rejecting duplicate keys (first column) that would fan out joins."""
    reference_df = _read_input(spark, path, schema)
    key = schema.names[0]
    if duplicate := find_duplicate_keys(reference_df, key, row_id=key).first():
        raise SystemExit(f"{path} lists {key} {duplicate[key]!r} more than once.")
    return reference_df
