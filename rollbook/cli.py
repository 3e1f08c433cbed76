"""Command-line interface: ``python -m rollbook`` or ``spark-submit rollbook/__main__.py``."""

import argparse
import json
import uuid
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rollbook.migration.bulk_copy import bulk_copy_tables
from rollbook.migration.csv_deliveries import import_csv_tables
from rollbook.migration.databases import TABLE_REPORT, migrate_export
from rollbook.migration.exports import export_delimited, export_table
from rollbook.migration.reconciliation import reconcile_tables
from rollbook.plans.build import build
from rollbook.plans.catalog import JOBS_BY_NAME, QUERIES_BY_NAME, STREAMS_BY_NAME
from rollbook.plans.jobs import Stage
from rollbook.plans.run import Run
from rollbook.quality.rules import parse_rules
from rollbook.session import build_session
from rollbook.settings import Settings, parse_toggle_responses
from rollbook.sources.delimited import COMMA, TAB, read_numbered_lines
from rollbook.sources.run_log import ERROR
from rollbook.sources.schemas import STAGING_TABLES
from rollbook.sources.staging import Staging

_MAX_DISPLAY_ROWS = 100
_SEPARATORS = {"tab": TAB, "comma": COMMA}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parsed = _build_parser().parse_args(argv)
    return parsed.command(build_session(), parsed)


def _build(spark: SparkSession, parsed: argparse.Namespace) -> int:
    run_id = parsed.run_id or uuid.uuid4().hex
    print(f"To resume this run, add: --run-id {run_id} --run-date {parsed.run_date}")
    stop_after = Stage[parsed.stop_after.upper()]
    options = {"run_id": run_id, "audit_keys": parsed.audit_keys, **_settings(parsed)}
    _show(
        build(
            spark, parsed.staging, parsed.warehouse, parsed.jobs, stop_after, **options
        )
    )
    return 0


def _query(spark: SparkSession, parsed: argparse.Namespace) -> int:
    query = QUERIES_BY_NAME[parsed.name]
    df = query(
        spark, parsed.staging, warehouse_dir=parsed.warehouse, **_settings(parsed)
    )
    if parsed.output:
        df.write.parquet(parsed.output)
    else:
        _show(df)
    return 0


def _stream(spark: SparkSession, parsed: argparse.Namespace) -> int:
    options = {"warehouse_dir": parsed.warehouse, **_settings(parsed)}
    STREAMS_BY_NAME[parsed.name](spark, parsed.staging, parsed.landing, **options)
    return 0


def _export(spark: SparkSession, parsed: argparse.Namespace) -> int:
    run = Run.start(spark, parsed.staging, parsed.warehouse)
    df = run.staging.raw(parsed.table)
    export_delimited(run.warehouse, parsed.table, df, _SEPARATORS[parsed.separator])
    print(*run.warehouse.locations(export_table(parsed.table)))
    return 0


def _copy(spark: SparkSession, parsed: argparse.Namespace) -> int:
    return _report_table_results(
        bulk_copy_tables(spark, parsed.source, parsed.target, parsed.tables)
    )


def _migrate(spark: SparkSession, parsed: argparse.Namespace) -> int:
    migrate_export(spark, parsed.source, parsed.target)
    return _report_table_results(
        Run.start(spark, parsed.source, parsed.target).warehouse.read(TABLE_REPORT)
    )


def _reconcile(spark: SparkSession, parsed: argparse.Namespace) -> int:
    keys = {parsed.table: parsed.key}
    diff_df = reconcile_tables(
        spark, parsed.source, parsed.target, keys, parsed.report
    )[parsed.table]
    _show(diff_df)
    return 0 if diff_df.isEmpty() else 1


def _import_csv(spark: SparkSession, parsed: argparse.Namespace) -> int:
    schemas = {parsed.table: parsed.schema} if parsed.schema else None
    imported_tables = import_csv_tables(
        spark, {parsed.table: parsed.files}, parsed.staging, schemas
    )
    print(f"{imported_tables[parsed.table].count()} rows are staged as {parsed.table}.")
    return 0


def _report_table_results(report_df: DataFrame) -> int:
    _show(report_df)
    return 0 if report_df.filter(f"status = '{ERROR}'").isEmpty() else 1


def _stage_extract(spark: SparkSession, parsed: argparse.Namespace) -> int:
    paths = {
        name: getattr(parsed, name) for name in ("schools", "students", "enrollments")
    }
    target = Staging(spark, parsed.staging).location("migration_extract")
    read_numbered_lines(spark, paths, parsed.quoted_breaks).write.parquet(target.path)
    return 0


def _settings(parsed: argparse.Namespace) -> dict:
    overrides = {
        setting.name: getattr(parsed, setting.name, None)
        for setting in fields(Settings)
    }
    toggles = (
        parse_toggle_responses(json.loads(parsed.toggles.read_text()))
        if parsed.toggles
        else {}
    )
    return {
        **toggles,
        **{name: value for name, value in overrides.items() if value is not None},
    }


def _load_rules(path: str) -> dict:
    return parse_rules(json.loads(Path(path).read_text()))


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    settings_parser = argparse.ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "--school-year", type=int, help="the one year for yearly loads"
    )
    settings_parser.add_argument(
        "--collection", help="the one delivery for per-delivery loads"
    )
    settings_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="where open periods end (default: today)",
    )
    settings_parser.add_argument(
        "--toggles", type=Path, help="a JSON file of questionnaire responses"
    )
    settings_parser.add_argument(
        "--keep-dimensions",
        action="store_true",
        help="use the stored dimensions as they are",
    )
    settings_parser.add_argument(
        "--federal-codes-file", help="a CSV file of codes for the count reports"
    )
    settings_parser.add_argument(
        "--rules", type=_load_rules, help="a JSON file of rules that loads must keep"
    )

    parser = argparse.ArgumentParser(
        prog="rollbook", description="An education data warehouse."
    )
    subparsers = parser.add_subparsers(required=True)

    subparser = subparsers.add_parser(
        "build", parents=[settings_parser], help="run load jobs in order"
    )
    subparser.set_defaults(command=_build)
    subparser.add_argument("staging", help="the folder with the staging tables")
    subparser.add_argument("warehouse", help="the warehouse folder")
    subparser.add_argument(
        "--jobs",
        nargs="+",
        default=["nightly"],
        choices=JOBS_BY_NAME,
        metavar="JOB",
        help="any of %(choices)s (default: nightly)",
    )
    subparser.add_argument(
        "--run-id", help="names the run; an earlier run of that name is resumed"
    )
    subparser.add_argument(
        "--audit-keys",
        action="store_true",
        help="refuse loads with null or orphan keys",
    )
    stages = [stage.name.lower() for stage in Stage]
    subparser.add_argument(
        "--stop-after", choices=stages, default=stages[-1], help="the last stage"
    )

    subparser = subparsers.add_parser(
        "query", parents=[settings_parser], help="run a check or a report"
    )
    subparser.set_defaults(command=_query)
    subparser.add_argument(
        "name", choices=QUERIES_BY_NAME, metavar="name", help="%(choices)s"
    )
    subparser.add_argument("staging", help="the folder with the staging tables")
    subparser.add_argument(
        "--warehouse", help="the warehouse folder (default: a temporary one)"
    )
    subparser.add_argument(
        "--output", help="a new folder for all rows, instead of a preview"
    )

    subparser = subparsers.add_parser(
        "stream", parents=[settings_parser], help="apply newly arrived files"
    )
    subparser.set_defaults(command=_stream)
    subparser.add_argument(
        "name", choices=STREAMS_BY_NAME, metavar="name", help="%(choices)s"
    )
    subparser.add_argument(
        "staging", help="the folder with the directory and the crosswalk"
    )
    subparser.add_argument("landing", help="the folder in which Parquet files arrive")
    subparser.add_argument("warehouse", help="the warehouse folder")
    subparser.add_argument(
        "--files-per-batch", type=int, help="the most files to apply at once"
    )

    subparser = subparsers.add_parser(
        "export", help="write a table as text and print its folder"
    )
    subparser.set_defaults(command=_export)
    subparser.add_argument("staging", help="the folder with the staging tables")
    subparser.add_argument("warehouse", help="the warehouse folder")
    subparser.add_argument(
        "--table", default="k12_enrollment", help="a staging table without lists"
    )
    subparser.add_argument("--separator", choices=_SEPARATORS, default="tab")

    subparser = subparsers.add_parser("copy", help="copy whole tables into a warehouse")
    subparser.set_defaults(command=_copy)
    subparser.add_argument("source", help="the folder with the tables")
    subparser.add_argument("target", help="the warehouse folder")
    subparser.add_argument(
        "--tables", nargs="+", default=list(STAGING_TABLES), metavar="TABLE"
    )

    subparser = subparsers.add_parser(
        "migrate", help="find, convert and copy an export's tables"
    )
    subparser.set_defaults(command=_migrate)
    subparser.add_argument(
        "source", help="the folder that has a folder for each schema"
    )
    subparser.add_argument(
        "target", help="the folder that gets a warehouse for each schema"
    )

    subparser = subparsers.add_parser(
        "reconcile", help="compare a table and its copy value by value"
    )
    subparser.set_defaults(command=_reconcile)
    subparser.add_argument("source", help="the warehouse that is taken to be right")
    subparser.add_argument("target", help="the warehouse with the copy")
    subparser.add_argument("table", help="the name of the table in both")
    subparser.add_argument(
        "--key", nargs="+", required=True, help="the columns that identify a row"
    )
    subparser.add_argument(
        "--report", help="a warehouse for all differences, instead of a preview"
    )

    subparser = subparsers.add_parser(
        "import-csv", help="replace a staging table by CSV records"
    )
    subparser.set_defaults(command=_import_csv)
    subparser.add_argument("files", help="a file, a folder or a pattern")
    subparser.add_argument("staging", help="the folder with the staging tables")
    subparser.add_argument("table", help="the staging table to replace")
    subparser.add_argument(
        "--schema", help="the columns of a table that is not declared, as SQL"
    )

    subparser = subparsers.add_parser(
        "stage-extract", help="stage an older warehouse's CSV files"
    )
    subparser.set_defaults(command=_stage_extract)
    subparser.add_argument(
        "staging", help="the folder that gets the migration_extract table"
    )
    for name in ("schools", "students", "enrollments"):
        subparser.add_argument(
            f"--{name}", required=True, help="a file, a folder or a pattern"
        )
    subparser.add_argument(
        "--quoted-breaks", action="store_true", help="fields may span lines"
    )
    return parser
