"""The command line: one command per job that a scheduler or a person would start.

The exit status is 0 on success, 1 if input was refused, and 2 for wrong parameters.
"""

from __future__ import annotations

import argparse
import logging
import os
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripyard.errors import LoadRefused
from tripyard.plans.loads import (
    keyed,
    keyless,
    refresh,
    register,
    relational,
    withdrawal,
)
from tripyard.plans.reports.questions import build_summary_report
from tripyard.schemas import GREEN, LAYOUTS
from tripyard.session import SETTINGS
from tripyard.sinks.compaction import compact_table
from tripyard.sinks.jdbc import DEFAULT_BATCH_ROWS, Database
from tripyard.sinks.ledger import is_ledger, get_versions_table_name
from tripyard.sinks.publish import list_unreferenced_folders
from tripyard.sinks.tables import create_database, read_table
from tripyard.sources.dataset import normalize_trips, normalize_zones
from tripyard.sources.landing import Landing
from tripyard.sources.monthly import (
    DEFAULT_COLOR,
    DEFAULT_MONTH,
    DEFAULT_YEAR,
    PUBLISHED_YEARS,
    MonthlyFile,
)
from tripyard.sources.parquet import read_parquet_in_order
from tripyard.streaming.arrivals import load_new_files

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "TRIPYARD_JDBC_PASSWORD"

_MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in the active session, or in a new one.

    A new session keeps its tables in the metastore, except for the scratch tables of ``run``.
    """
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    builder = SparkSession.builder.appName("tripyard").config(map=SETTINGS)
    if args.command is not _run:
        builder = builder.enableHiveSupport()
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        create_database(spark, args.database)
        args.command(spark, args)
    except LoadRefused as refusal:
        log.error("Load refused: %s", refusal)
        return 1
    except ValueError as error:
        parser.error(str(error))
    return 0


def _refresh_yellow(spark: SparkSession, args: Namespace) -> None:
    """Replace a table with one month's yellow CSV file."""
    refresh.refresh_yellow_month(
        spark,
        args.landing,
        args.year,
        args.month,
        args.chunk_size,
        *_resolve_target(args),
    )


def _refresh_parquet(spark: SparkSession, args: Namespace) -> None:
    """Replace a table with the trips of a Parquet file."""
    rows = read_parquet_in_order(spark, args.path)
    refresh.refresh_parquet_trips(
        rows, LAYOUTS[args.color], *_resolve_target(args), args.chunk_size
    )


def _refresh_zones(spark: SparkSession, args: Namespace) -> None:
    """Replace the zone lookup with a CSV file."""
    refresh.refresh_zone_lookup(
        spark, args.landing, args.filename, *_resolve_target(args)
    )


def _load_month(spark: SparkSession, args: Namespace) -> None:
    """Add one month's unseen trips to the keyed table of their colour."""
    years = range(PUBLISHED_YEARS[0], args.last_year + 1)
    month = MonthlyFile(args.color, args.year, args.month, years)
    if (database := _build_database(args)) is None:
        keyed.load_month(spark, args.landing, month, args.database)
        return
    files = (args.landing, [month.filename], month.layout)
    [outcome] = relational.load_files_into(database, spark, *files, args.database)
    if outcome.reason:
        raise LoadRefused(outcome.reason)


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Undo one file's load. The landed files are taken to have been loaded in name order."""
    layout = LAYOUTS[args.color]
    others = [
        n
        for n in args.landing.filenames(spark, layout.file_prefix)
        if n != args.filename
    ]
    withdrawal.withdraw_file(
        spark, args.landing, args.filename, others, args.database, layout
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load all landed months of both colours and account for their lines."""
    account = keyed.backfill(spark, args.landing, args.database)
    _write_or_show(account, args.output)
    if refused := account.filter(account.status == keyed.REFUSED).count():
        raise LoadRefused(f"{refused} file(s) had malformed lines")


def _load_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Load the files that have landed since the last run with this checkpoint."""
    layout = LAYOUTS[args.color]
    outcomes = load_new_files(
        spark, args.landing, layout, args.database, args.checkpoint
    )
    if reasons := [outcome.reason for outcome in outcomes if outcome.reason]:
        raise LoadRefused("; ".join(reasons))


def _sync_employees(spark: SparkSession, args: Namespace) -> None:
    """Upsert one delivery into the employee register."""
    if database := _build_database(args):
        relational.sync_delivery_into(
            database, spark, args.landing, args.filename, args.table
        )
    else:
        register.sync_delivery(
            spark, args.landing, args.filename, _qualified_table_name(args)
        )


def _export_month(spark: SparkSession, args: Namespace) -> None:
    """Write a table's trips of one month of the year as Parquet."""
    trips = read_table(spark, _qualified_table_name(args))
    print(
        keyless.export_month(trips, LAYOUTS[args.color].pickup, args.month, args.folder)
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of a partitioned table."""
    compact_table(spark, _qualified_table_name(args))


def _unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a table no longer points at, for a retention job to remove."""
    table = (
        get_versions_table_name(_qualified_table_name(args))
        if is_ledger(spark, _qualified_table_name(args))
        else _qualified_table_name(args)
    )
    for folder in list_unreferenced_folders(spark, table, args.keep):
        print(folder)


def _questions(spark: SparkSession, args: Namespace) -> None:
    """Answer the four standard questions from a trip table and the zone lookup."""
    trips = normalize_trips(
        read_table(spark, _qualified_table_name(args)), LAYOUTS[args.color]
    )
    zones = normalize_zones(read_table(spark, f"{args.database}.{refresh.ZONE_TABLE}"))
    _show(build_summary_report(trips, zones))


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a query on the tables. Names may stand in double quotes, as in standard SQL."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "true")
    session.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", "true")
    session.catalog.setCurrentDatabase(args.database)
    _write_or_show(session.sql(args.query), args.output)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run any job's entry point on a dataset."""
    _write_or_show(args.job(spark, args.data_dir), args.output)


def _entry_point(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"{__package__}.{name}")
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"no such job: {name}") from error


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _show(rows)


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _qualified_table_name(args: Namespace) -> str:
    return f"{args.database}.{args.table}"


def _resolve_target(args: Namespace) -> tuple[str, Database | None]:
    """The table to refresh, and the relational database that holds it, if any."""
    database = _build_database(args)
    return args.table if database else _qualified_table_name(args), database


def _build_database(args: Namespace) -> Database | None:
    if args.jdbc_url is None:
        return None
    login = {"user": args.jdbc_user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {key: value for key, value in login.items() if value is not None}
    return Database(
        args.jdbc_url, properties, source_names=getattr(args, "source_names", False)
    )


def _build_parser() -> argparse.ArgumentParser:
    arguments = {
        "landing": {"type": Landing, "help": "folder in which the CSV files land"},
        "filename": {"help": "name of a file in that folder"},
        "checkpoint": {"help": "shared folder in which the stream keeps its progress"},
        "path": {"help": "Parquet file or folder"},
        "folder": {"help": "folder for the output"},
        "table": {},
        "query": {"help": "one SQL statement"},
        "job": {
            "type": _entry_point,
            "help": "such as plans.reports.questions.top_pickup_zone",
        },
        "data_dir": {"help": "folder of the dataset"},
        "--output": {
            "help": "new Parquet folder for the result, in place of showing it"
        },
        "--color": {"choices": list(LAYOUTS), "default": DEFAULT_COLOR},
        "--year": {"type": int, "default": DEFAULT_YEAR},
        "--month": {"type": int, "default": DEFAULT_MONTH},
        "--last-year": {
            "type": int,
            "default": PUBLISHED_YEARS[-1],
            "help": "last valid year",
        },
        "--table": {},
        "--chunk-size": {
            "type": int,
            "default": DEFAULT_BATCH_ROWS,
            "help": "rows per batch",
        },
        "--jdbc-url": {
            "help": "write to this relational database in place of the catalog"
        },
        "--jdbc-user": {
            "help": f"its user; the password is taken from ${PASSWORD_ENV_VAR}"
        },
        "--source-names": {
            "action": "store_true",
            "help": "spell its columns as the files do",
        },
        "--keep": {
            "type": int,
            "default": 0,
            "help": "recent versions to leave off the list",
        },
    }
    parser = argparse.ArgumentParser(prog="tripyard", description=__doc__)
    parser.add_argument(
        "--database", default="default", help="catalog database of the tables"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, names: str, **defaults: str) -> None:
        name = command.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in names.split():
            subparser.add_argument(argument, **arguments[argument])
        subparser.set_defaults(command=command, **defaults)

    relational_target = "--jdbc-url --jdbc-user"
    target = f"--table {relational_target} --source-names"
    green = {"color": GREEN.color, "table": refresh.GREEN_TABLE}
    yellow = {"table": refresh.YELLOW_TABLE}
    add(_refresh_yellow, f"landing --year --month --chunk-size {target}", **yellow)
    add(_refresh_parquet, f"path --color --chunk-size {target}", **green)
    add(_refresh_zones, f"landing filename {target}", table=refresh.ZONE_TABLE)
    add(_load_month, f"landing --color --year --month --last-year {relational_target}")
    add(_withdraw, "landing filename --color")
    add(_backfill, "landing --output")
    add(_load_arrivals, "landing checkpoint --color")
    employees = {"table": register.REGISTER_TABLE}
    add(_sync_employees, f"landing filename --table {relational_target}", **employees)
    add(_export_month, "folder --month --color --table", **yellow)
    add(_compact, "table")
    add(_unused_folders, "table --keep")
    add(_questions, "--color --table", **green)
    add(_sql, "query --output")
    add(_run, "job data_dir --output")
    return parser
