"""Build, maintain and analyse a sales warehouse and a market-data store.

Secrets are read from the environment, so that they don't show in the process list:
SALESMART_JDBC_USER, SALESMART_JDBC_PASSWORD and SALESMART_API_KEY.
"""

import argparse
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from salesmart import catalogue
from salesmart.ingest import copies
from salesmart.ingest.cleaning import LENIENT_DATE_PATTERNS, CleaningRules
from salesmart.ingest.drop_folder import load_drop_folders
from salesmart.ingest.export import read_export
from salesmart.market import fetching
from salesmart.market.answers import SeriesFormat
from salesmart.plans.end_to_end import WarehouseFlow
from salesmart.schemas import SOURCE_DATE_PATTERNS
from salesmart.session import ObjectStore, build_session
from salesmart.sources.databases import CatalogDatabase, Database, JdbcDatabase
from salesmart.sources.files import read_csv
from salesmart.sources.market_service import INTRADAY_ENDPOINT, OVERVIEW, HttpService
from salesmart.sources.topics import FolderTopic, KafkaTopic, Topic
from salesmart.streaming.landing import land_messages
from salesmart.streaming.running import run_available, run_every
from salesmart.warehouse.integrity import VIOLATIONS_TABLE
from salesmart.warehouse.normalised import load_normalised

_DATABASE_HELP = "a jdbc: URL, or NAME=FOLDER for a database in Spark's catalog"


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    arguments.command(arguments)


def _list(arguments: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for area in catalogue.JOB_PACKAGES:
        print(area)
        for name, job in catalogue.get_package_jobs(area).items():
            print(f"  {name:33}{job.__doc__.splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a ready-made job over a data folder."""
    result = catalogue.get_all_jobs()[arguments.job](
        _create_session(arguments), arguments.data
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _warehouse(arguments: argparse.Namespace) -> None:
    """Take new export files through topic, landing, staging and star schema to the sales mart."""
    spark = _create_session(arguments)
    flow = WarehouseFlow(
        spark,
        export_folder=arguments.export,
        topic=_resolve_topic(spark, arguments.topic),
        work_folder=arguments.work,
        warehouse=_resolve_database(spark, arguments.warehouse),
        mart=_resolve_database(spark, arguments.mart),
        rules=_build_cleaning_rules(arguments),
        export_has_line_breaks=not arguments.no_line_breaks,
    )
    mart_rows = flow.run().count()
    print(
        f"{mart_rows} mart rows; {flow.warehouse.read(VIOLATIONS_TABLE).count()} in {VIOLATIONS_TABLE}"
    )


def _land(arguments: argparse.Namespace) -> None:
    """Clean the order topic into the landing zone."""
    writer = land_messages(
        _resolve_topic(_create_session(arguments), arguments.topic).stream(),
        arguments.landing,
        _build_cleaning_rules(arguments),
    )
    if arguments.every:
        run_every(writer, arguments.checkpoint, arguments.every).awaitTermination()
    else:
        run_available(writer, arguments.checkpoint)


def _normalise(arguments: argparse.Namespace) -> None:
    """Append export files to the five normalised tables."""
    spark = _create_session(arguments)
    export = read_export(
        spark, arguments.export, line_breaks=not arguments.no_line_breaks
    )
    violations = load_normalised(export, _resolve_database(spark, arguments.database))
    print(f"{violations.count()} rows in {VIOLATIONS_TABLE}")


def _copy(arguments: argparse.Namespace) -> None:
    """Append files to a database table."""
    spark = _create_session(arguments)
    database = _resolve_database(spark, arguments.database)
    if arguments.text_width is None:
        copies.copy_files(
            spark, arguments.files, arguments.format, database, arguments.table
        )
    else:
        rows = copies.read_files(spark, arguments.files, arguments.format)
        rejected = copies.land_as_text(
            rows, database, arguments.table, arguments.text_width
        ).rejected
        print(f"{rejected.count()} rows in {arguments.table}_rejected")


def _uploads(arguments: argparse.Namespace) -> None:
    """Load the new CSV files in each sub-folder of a folder into a table of that name."""
    spark = _create_session(arguments)
    loaded = load_drop_folders(
        spark,
        arguments.folder,
        _resolve_database(spark, arguments.database),
        arguments.progress,
    )
    for dataset, (stored, rejected) in loaded.items():
        print(f"{dataset}: {stored.count()} rows; {rejected.count()} rejected")


def _fetch(arguments: argparse.Namespace) -> None:
    """Fetch five-minute bars or company records for a list of symbols."""
    service = HttpService(
        arguments.url,
        os.environ["SALESMART_API_KEY"],
        arguments.connections,
        pause_seconds=arguments.pause,
    )
    listing = read_csv(_create_session(arguments), arguments.symbols)
    if arguments.endpoint == INTRADAY_ENDPOINT:
        form = SeriesFormat(bar_keys=arguments.bar_keys)
        rows, missed = fetching.fetch_intraday(listing, service, arguments.output, form)
    else:
        rows, missed = fetching.fetch_overviews(listing, service, arguments.output)
    print(f"{rows.count()} rows; {missed.count()} symbols without a usable answer")


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(
        object_store=(
            ObjectStore(arguments.s3_endpoint) if arguments.s3_endpoint else None
        )
    )


def _build_cleaning_rules(arguments: argparse.Namespace) -> CleaningRules:
    patterns = (
        LENIENT_DATE_PATTERNS if arguments.lenient_dates else SOURCE_DATE_PATTERNS
    )
    return CleaningRules(patterns, arguments.signed_profit)


def _resolve_topic(spark: SparkSession, address: str) -> Topic:
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, servers, name)
    return FolderTopic(spark, address)


def _resolve_database(spark: SparkSession, address: str) -> Database:
    if address.startswith("jdbc:"):
        login = {
            name: os.environ.get(f"SALESMART_JDBC_{name.upper()}")
            for name in ("user", "password")
        }
        return JdbcDatabase(
            spark,
            address,
            {name: value for name, value in login.items() if value is not None},
        )
    name, _, folder = address.partition("=")
    if not folder:
        raise SystemExit(f"Expected {_DATABASE_HELP}, but got {address}.")
    return CatalogDatabase(spark, name, folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__)
    parser.add_argument(
        "--s3-endpoint", help="the S3-compatible store behind s3a:// paths"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *parents: argparse.ArgumentParser) -> Callable:
        subparser = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, parents=parents
        )
        subparser.set_defaults(command=action)
        return subparser.add_argument

    cleaning = argparse.ArgumentParser(add_help=False)
    cleaning.add_argument(
        "--topic",
        required=True,
        help="kafka://SERVERS/TOPIC, or a folder that stands in for one",
    )
    cleaning.add_argument(
        "--signed-profit", action="store_true", help="keep losses negative"
    )
    cleaning.add_argument(
        "--lenient-dates",
        action="store_true",
        help="accept every known way of writing a date",
    )

    export = argparse.ArgumentParser(add_help=False)
    export.add_argument(
        "--export", required=True, help="the folder of the export's CSV files"
    )
    export.add_argument(
        "--no-line-breaks",
        action="store_true",
        help="no field holds one, so files can be split",
    )

    command(_list)

    option = command(_run)
    option("job", choices=catalogue.get_all_jobs(), metavar="JOB")
    option("--data", required=True, help="the folder of Parquet tables")
    option(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )

    option = command(_warehouse, export, cleaning)
    option(
        "--work",
        required=True,
        help="the lasting folder for landing, staging and progress",
    )
    option("--warehouse", required=True, help=_DATABASE_HELP)
    option("--mart", required=True, help=_DATABASE_HELP)

    option = command(_land, cleaning)
    option("--landing", required=True, help="the landing folder")
    option(
        "--checkpoint",
        required=True,
        help="the lasting folder for the stream's progress",
    )
    option(
        "--every",
        metavar="INTERVAL",
        help="keep running, for example '30 seconds'; else stop when caught up",
    )

    option = command(_normalise, export)
    option("--database", required=True, help=_DATABASE_HELP)

    option = command(_copy)
    option("--files", required=True, help="the file or folder to copy")
    option("--format", choices=copies.FILE_FORMATS, default="parquet")
    option("--database", required=True, help=_DATABASE_HELP)
    option("--table", required=True)
    option(
        "--text-width",
        type=int,
        help="store every column as text of this width, rejecting longer rows",
    )

    option = command(_uploads)
    option(
        "--folder",
        required=True,
        help="the folder with one sub-folder of CSV files per data set",
    )
    option("--database", required=True, help=_DATABASE_HELP)
    option(
        "--progress",
        required=True,
        help="the lasting folder that records the loaded files",
    )

    option = command(_fetch)
    option("endpoint", choices=(INTRADAY_ENDPOINT, OVERVIEW))
    option("--symbols", required=True, help="a CSV file with a Symbol column")
    option("--url", required=True, help="the service's query URL")
    option(
        "--output",
        required=True,
        help="the folder for the raw answers, the result and the missed symbols",
    )
    option(
        "--connections",
        type=int,
        default=4,
        help="the number of requests under way at once",
    )
    option(
        "--pause",
        type=float,
        default=0.0,
        help="seconds between the requests of one connection",
    )
    option(
        "--bar-keys",
        nargs=5,
        default=SeriesFormat.bar_keys,
        metavar=("OPEN", "HIGH", "LOW", "CLOSE", "VOLUME"),
        help="what the service calls the fields of a bar",
    )
    return parser
