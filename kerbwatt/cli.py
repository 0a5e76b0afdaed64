"""The command line: land files, run queries, publish the results, and follow feeds."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import tomllib
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from kerbwatt.plans.analysis import queries as analysis
from kerbwatt.plans.audits import queries as audits
from kerbwatt.plans.audits.changes import NATURAL_KEYS, ReleaseChanges
from kerbwatt.plans.bronze import queries as bronze
from kerbwatt.plans.bronze.feeds import land_feeds
from kerbwatt.plans.bronze.landing import land_files
from kerbwatt.plans.gold import queries as gold
from kerbwatt.plans.gold.access import StoredFacts
from kerbwatt.plans.jobs import increments, publish, refresh
from kerbwatt.plans.models import queries as models
from kerbwatt.plans.silver import queries as silver
from kerbwatt.plans.silver.layer import Silver
from kerbwatt.runtime import build_session
from kerbwatt.settings import Settings
from kerbwatt.sources.database import Database
from kerbwatt.sources.raw import RAW_NAMESPACE
from kerbwatt.sources.warehouse import Warehouse
from kerbwatt.streaming.air import ReadingCorrectionsFeed, ZoneNo2Feed
from kerbwatt.streaming.chargers import ChargerSupplyFeed
from kerbwatt.streaming.fleet import FleetHistoryFeed, RegisterFileFeed

QUERY_MODULES = (
    refresh,
    publish,
    increments,
    bronze,
    silver,
    gold,
    audits,
    analysis,
    models,
)

FEEDS = {
    "fleet_history": FleetHistoryFeed,
    "register_files": RegisterFileFeed,
    "zone_no2": ZoneNo2Feed,
    "reading_corrections": ReadingCorrectionsFeed,
    "charger_supply": ChargerSupplyFeed,
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _load_settings(options: argparse.Namespace) -> Settings:
    config = (
        tomllib.loads(options.settings.read_text(encoding="utf-8"))
        if options.settings
        else {}
    )
    return Settings.from_mapping({"run_date": date.today(), **config})


def _database_from_env() -> Database:
    """Read JDBC connection details from the environment to keep them out of process listings."""
    if "KERBWATT_JDBC_URL" not in os.environ:
        raise SystemExit(
            "set KERBWATT_JDBC_URL, and KERBWATT_JDBC_USER and _PASSWORD if needed"
        )
    env_vars = {"user": "KERBWATT_JDBC_USER", "password": "KERBWATT_JDBC_PASSWORD"}
    credentials = {
        name: os.environ[var] for name, var in env_vars.items() if var in os.environ
    }
    schema = os.environ.get("KERBWATT_JDBC_SCHEMA", Database.schema)
    return Database(os.environ["KERBWATT_JDBC_URL"], schema, credentials)


def _parse_argument(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _list(_: argparse.Namespace) -> None:
    for name, function in discover_queries().items():
        print(f"{name:28} {inspect.getdoc(function).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    query = discover_queries()[options.query]
    parameters = list(inspect.signature(query).parameters)[2:]
    arguments = dict(options.set)
    if options.location:
        arguments["location"] = options.location
    if unknown := sorted(arguments.keys() - parameters):
        raise SystemExit(f"{options.query} takes {parameters}, not {unknown}")
    if "settings" in parameters:
        arguments["settings"] = _load_settings(options)
    if "database" in parameters:
        arguments["database"] = _database_from_env()

    result = query(build_session(options.master), options.data_dir, **arguments)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _land_raw_files(options: argparse.Namespace) -> None:
    config = _load_settings(options)
    spark = build_session(options.master)
    land_files(
        spark,
        options.published,
        options.data_dir,
        config.strict,
        max_loss=config.max_loss,
    )


def _land_feeds(options: argparse.Namespace) -> None:
    raw_warehouse = Warehouse(
        build_session(options.master), options.data_dir, RAW_NAMESPACE
    )
    config = _load_settings(options)
    report = land_feeds(
        options.published, raw_warehouse, config.strict, config.max_loss
    )
    report.select("file_name", "row_count", "quarantined_rows").distinct().show(
        100, truncate=False
    )


def _show_table(options: argparse.Namespace) -> None:
    warehouse = Warehouse(
        build_session(options.master), options.location, release=options.release
    )
    if options.key is None:
        warehouse.by_name(options.name).show(options.show, truncate=False)
    else:
        StoredFacts(warehouse).row(options.name, options.key).show(
            truncate=False, vertical=True
        )


def _show_release(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(options.master), options.location)
    if options.restore:
        warehouse.restore(options.restore)
    if options.unused:
        print(*warehouse.unused_folders(options.unused), sep="\n")
        return
    print(f"release {warehouse.contents.number}")
    for name in sorted(warehouse.contents.tables):
        print(f"{name:50} {warehouse.figures(name)['rows']:>12} {warehouse.path(name)}")


def _show_diff(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    changes = ReleaseChanges(spark, options.location, options.before, options.after)
    if options.name:
        changes.rows(options.name).orderBy("key").show(
            options.show, truncate=False, vertical=True
        )
    else:
        summary = changes.summary().orderBy("table_name", "change", "column_name")
        summary.show(options.show, truncate=False)


def _publish(options: argparse.Namespace) -> None:
    database = _database_from_env()
    warehouse = Warehouse(build_session(options.master), options.location)
    publish.publish_warehouse(warehouse, database, _load_settings(options))


def _follow(options: argparse.Namespace) -> None:
    silver_layer = Silver(
        build_session(options.master), options.data_dir, _load_settings(options)
    )
    feed = FEEDS[options.feed](silver_layer, options.location)
    feed.start(
        options.inbox, options.files_per_batch, options.interval
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbwatt", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--settings", type=Path, help="TOML file with fields of Settings"
        )
        subparser.set_defaults(action=handler)
        return subparser

    commands.add_parser("list", help="list the queries").set_defaults(action=_list)

    run = add_command(
        "run", _run_query, "run a query on raw tables or a loaded warehouse"
    )
    run.add_argument("query", choices=discover_queries(), metavar="query")
    run.add_argument("data_dir")
    run.add_argument("--location", help="where the query stores its tables")
    run.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    run.add_argument("--show", type=int, default=20, help="rows to show")
    run.add_argument(
        "--set",
        type=_parse_argument,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another parameter of the query, such as month=3",
    )

    land = add_command("land", _land_raw_files, "turn published files into raw tables")
    land.add_argument("published")
    land.add_argument("data_dir")

    feeds = add_command(
        "land-feeds", _land_feeds, "land padron_<year>.csv and aire.csv of any size"
    )
    feeds.add_argument("published")
    feeds.add_argument("data_dir")

    show = add_command(
        "show", _show_table, "show a table or view of a loaded warehouse"
    )
    show.add_argument("location")
    show.add_argument("name")
    show.add_argument(
        "--key", type=int, help="only the row of the star with this primary key"
    )
    show.add_argument("--release", type=int, help="as of this earlier release")
    show.add_argument("--show", type=int, default=20, help="rows to show")

    release = add_command(
        "release", _show_release, "list the tables of the release that is in force"
    )
    release.add_argument("location")
    release.add_argument(
        "--restore", type=int, metavar="N", help="first go back to release N"
    )
    release.add_argument(
        "--unused",
        type=int,
        metavar="N",
        help="list the folders that the last N releases lack",
    )

    diff = add_command(
        "diff", _show_diff, "show what changed in the star between two releases"
    )
    diff.add_argument("location")
    diff.add_argument(
        "name", nargs="?", choices=NATURAL_KEYS, help="list the rows of this table"
    )
    diff.add_argument(
        "--after", type=int, metavar="N", help="by default the latest release"
    )
    diff.add_argument(
        "--before", type=int, metavar="N", help="by default the one before that"
    )
    diff.add_argument("--show", type=int, default=100, help="rows to show")

    publish_parser = add_command(
        "publish", _publish, "copy a loaded warehouse to the database KERBWATT_JDBC_URL"
    )
    publish_parser.add_argument("location")

    follow = add_command(
        "follow", _follow, "keep a stored table current from an inbox of raw files"
    )
    follow.add_argument("feed", choices=FEEDS)
    follow.add_argument(
        "data_dir", help="raw tables with the zones and stations to match against"
    )
    follow.add_argument("inbox")
    follow.add_argument("location")
    follow.add_argument("--files-per-batch", type=int)
    follow.add_argument(
        "--interval", help='keep polling this often, such as "5 minutes"'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("kerbwatt").setLevel(logging.INFO)
    options.action(options)
