"""Command-line interface: run an application from its settings file, maintain its table, or run a query."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from driftline.errors import DriftlineError, SettingsError
from driftline.jobs.backfill import backfill_by_day
from driftline.jobs.compaction import FILE_BYTES, compact, find_orphan_files
from driftline.jobs.loader import Loader
from driftline.jobs.redrive import redrive
from driftline.jobs.reflatten import reflatten
from driftline.jobs.repair import remove_duplicates
from driftline.jobs.retype import retype_columns
from driftline.operators.records import RECORD_ID_COLUMNS
from driftline.queries import all_queries
from driftline.session import start_session
from driftline.settings import IngestSettings
from driftline.sinks.catalog import CatalogTable
from driftline.sources.streams import union_all
from driftline.storage import SharedPath
from driftline.streaming.ingest import IngestJob, get_application_table, create_loader

Command = Callable[[argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. User-correctable errors are printed as a single line."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("driftline").setLevel(logging.INFO)
    try:
        options.command(options)
    except DriftlineError as error:
        print(f"driftline: {error}", file=sys.stderr)
        return 1
    return 0


def _validate_settings(options: argparse.Namespace) -> None:
    """Validate a settings file without starting Spark."""
    settings = IngestSettings.from_file(options.settings)
    stream_names = ", ".join(source.name for source in settings.sources)
    print(
        f"{settings.app_name}: loads {stream_names} into {settings.table} every {settings.interval_seconds} s"
    )


def _ingest(options: argparse.Namespace) -> None:
    """Load the application's streams into its table until it is stopped."""
    job = IngestJob(*_init_application(options))
    if options.drain:
        job.drain()
    else:
        job.run()


def _backfill(options: argparse.Namespace) -> None:
    """Load an archive of JSON lines into the application's table, day by day."""
    spark, settings = _init_application(options)
    loaded_days = backfill_by_day(
        SharedPath(spark, options.archive), create_loader(spark, settings), options.run
    )
    print(f"Worked on {len(loaded_days)} days")


def _redrive(options: argparse.Namespace) -> None:
    """Repair the application's quarantined records and load the recovered ones."""
    loader = create_loader(*_init_application(options))
    if loader.quarantine is None:
        raise SettingsError("no_quarantine", "The application has no quarantine_table")
    redrive(loader.quarantine, loader, RECORD_ID_COLUMNS, options.old_key)


def _compact(options: argparse.Namespace) -> None:
    """Rewrite the partitions of the application's table that have too many small files."""
    compact(
        _require_catalog_table(create_loader(*_init_application(options))),
        options.file_mb << 20,
    )


def _merge(options: argparse.Namespace) -> None:
    """Merge the small files in the application's tables now, and drop the rows that upserts have superseded."""
    IngestJob(*_init_application(options)).merge_batches(options.file_mb << 20)


def _list_orphan_files(options: argparse.Namespace) -> None:
    """List the files that the application's tables no longer use, so that they can be expired."""
    tables = IngestJob(*_init_application(options)).catalog_tables()
    if not tables:
        raise SettingsError("no_table", "The application has no catalog table")
    min_age = datetime.timedelta(hours=options.older_than_hours)
    union_all(find_orphan_files(table, min_age) for table in tables).select(
        "path"
    ).write.text(options.output)


def _repair(options: argparse.Namespace) -> None:
    """Move duplicate rows from the application's table to a side table."""
    spark, settings = _init_application(options)
    table = _require_catalog_table(create_loader(spark, settings))
    remove_duplicates(
        table, get_application_table(spark, settings, options.removed), options.stamp
    )


def _reflatten(options: argparse.Namespace) -> None:
    """Split the stored column of an attribute that has been added to the flatten list."""
    loader = create_loader(*_init_application(options))
    columns = reflatten(
        _require_catalog_table(loader), options.attribute, loader.layout.keep_whole
    )
    print(f"Moved {options.attribute} into {len(columns)} columns")


def _retype(options: argparse.Namespace) -> None:
    """Cast variant columns of the application's table to concrete types. Stop the application first."""
    target_types = dict(change.rpartition("=")[::2] for change in options.changes)
    print(
        f"Retyped {len(retype_columns(_require_catalog_table(create_loader(*_init_application(options))), target_types))} columns"
    )


def _list_queries(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:28}{_docstring_summary(query)}")


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query on a data set of recorded traffic."""
    result_df = all_queries()[options.name](
        start_session(f"driftline {options.name}"), options.data_dir
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _init_application(
    options: argparse.Namespace,
) -> tuple[SparkSession, IngestSettings]:
    settings = IngestSettings.from_file(options.settings)
    return start_session(settings.app_name, settings.spark), settings


def _require_catalog_table(loader: Loader) -> CatalogTable:
    if not isinstance(loader.table, CatalogTable):
        raise SettingsError("no_table", "This command works on catalog tables only")
    return loader.table


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="driftline",
        description="Load drifting JSON into tables that grow with it.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *, requires_settings: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(command),
            description=_docstring_summary(command),
        )
        subparser.set_defaults(command=command)
        if requires_settings:
            subparser.add_argument(
                "settings", help="the application's TOML or JSON file"
            )
        return subparser

    add_command("check", _validate_settings)
    add_command("ingest", _ingest).add_argument(
        "--drain", action="store_true", help="stop once the streams are worked off"
    )

    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument(
        "archive", help="a folder with one archive_date=YYYY-MM-DD folder per day"
    )
    backfill_parser.add_argument(
        "--run",
        default="backfill",
        help="days loaded under this name before are skipped",
    )

    add_command("redrive", _redrive).add_argument(
        "--old-key", default="message_id", help="a former name of the key"
    )
    for rewrite_parser in add_command("compact", _compact), add_command(
        "merge", _merge
    ):
        rewrite_parser.add_argument(
            "--file-mb",
            type=int,
            default=FILE_BYTES >> 20,
            help="the size of new files",
        )

    orphan_files_parser = add_command("leftovers", _list_orphan_files)
    orphan_files_parser.add_argument(
        "output", help="a new folder for the list, as text files with one path per line"
    )
    orphan_files_parser.add_argument(
        "--older-than-hours",
        type=float,
        default=24,
        help="more than the longest write takes",
    )

    repair_parser = add_command("repair", _repair)
    repair_parser.add_argument("removed", help="the table that receives the duplicates")
    repair_parser.add_argument(
        "--stamp",
        help="a column in which duplicates may differ; the row with the least value stays",
    )

    add_command("reflatten", _reflatten).add_argument("attribute")
    add_command("retype", _retype).add_argument(
        "changes", nargs="+", metavar="COLUMN=TYPE"
    )
    add_command("queries", _list_queries, requires_settings=False)

    query_parser = add_command("query", _query, requires_settings=False)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "data_dir", help="a folder with one <table>.parquet per table"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    return parser
