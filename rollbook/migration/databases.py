"""Migrate a full database export with automatic table discovery.

The export has one directory per schema, containing a Parquet file or directory per table. Exports
often store dates and booleans as strings. A sidecar JSON file can declare their original types::

    Staging/K12Enrollment.parquet
    Staging/K12Enrollment.types.json        {"Birthdate": "date", "Hispanic": "bit"}

Each schema becomes a warehouse under the target directory, with all names in snake_case.
"""

import json
import re
from collections import Counter
from collections.abc import Mapping
from functools import partial
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.conversions import from_text
from rollbook.functions.literals import literals, quote_identifier
from rollbook.migration.bulk_copy import (
    NULL_STRINGS,
    COPY_RESULT_SCHEMA,
    SKIPPED,
    CopyResult,
    attempt,
    to_snake_case,
)
from rollbook.operators.frames import create_literal_df, project
from rollbook.plans.run import Run
from rollbook.session import run_concurrently
from rollbook.sources.folders import Folder
from rollbook.sources.run_log import SUCCESS
from rollbook.sources.warehouse import Table, Warehouse

TABLE_REPORT = Table("migration_tables")
COLUMN_REPORT = Table("migration_columns")

_DATA_SUFFIX = ".parquet"
_TYPES_SUFFIX = ".types.json"
# SQL Server and PostgreSQL type names that Spark does not support or interprets differently.
_SPARK_TYPES = {
    "bit": "boolean",
    "tinyint": "smallint",
    "float": "double",
    "money": "decimal(19,4)",
    **dict.fromkeys(
        ("datetime", "datetime2", "smalldatetime", "timestamp"), "timestamp_ntz"
    ),
    **dict.fromkeys(
        ("char", "nchar", "varchar", "nvarchar", "text", "ntext", "time"), "string"
    ),
}
_INFERRED_TYPES = {"date": "date", "timestamp_ntz": "timestamp", "boolean": "boolean"}
_COLUMN_SCHEMA = (
    "schema_name string, table_name string, column_name string, source_column string, "
    "converted_to string, rows_copied bigint, null_values bigint, true_values bigint, "
    "first_day int, last_day int"
)


class SourceTable(NamedTuple):
    """An exported table, identified by its schema directory and its file or subdirectory name."""

    schema: Folder
    entry: str

    @property
    def old_name(self) -> str:
        """The source table name."""
        return self.entry.removesuffix(_DATA_SUFFIX)

    @property
    def new_name(self) -> tuple[str, str]:
        """The target schema and table name."""
        return self.schema.path.rpartition("/")[2].lower(), to_snake_case(self.old_name)

    def declared_types(self) -> dict[str, str]:
        """Return the Spark type of each column declared in the sidecar file, if there is one."""
        name = self.old_name + _TYPES_SUFFIX
        declared = (
            json.loads(self.schema.read_text(name))
            if (self.schema / name).exists()
            else {}
        )
        return {column: to_spark_type(dtype) for column, dtype in declared.items()}


def discover_tables(source: Folder) -> list[SourceTable]:
    """List the tables in all schemas of an export."""
    schemas = [source / name for name in source.names() if (source / name).is_folder()]
    return [
        SourceTable(schema, entry)
        for schema in schemas
        for entry in schema.names()
        if entry.endswith(_DATA_SUFFIX) or (schema / entry).is_folder()
    ]


def to_spark_type(source_type: str) -> str:
    """Map a source type to a Spark type, e.g. ``DATETIME2(7)`` to ``timestamp_ntz``.

    Unmapped type names pass through in lowercase.
    """
    return _SPARK_TYPES.get(
        re.sub(r"\(.*\)", "", source_type).strip().lower(), source_type.lower()
    )


def migrate_export(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Discover and copy all tables in an export, and return statistics for every target column.

    Unparseable strings and null placeholders become null, and their rows are kept. A failed table
    is recorded as ERROR without stopping the others. Each copy overwrites the previous one, so
    reruns are idempotent. Two reports are written to the target: ``migration_tables``, with each
    table's status, row count, duration and error, and ``migration_columns``, which is returned.

    Args:
        spark: The Spark session.
        source_dir: The export directory.
        target_dir: The target directory. Defaults to a new one in the scratch space.
    """
    run = Run.start(spark, source_dir, target_dir)
    tables = discover_tables(Folder(spark, source_dir))
    target_name_counts = Counter(table.new_name for table in tables)
    report_rows = []

    def migrate_table(table: SourceTable) -> CopyResult:
        if target_name_counts[table.new_name] > 1:
            raise ValueError(
                f"Another table would get the same name as {table.old_name}."
            )
        result, column_stats = _copy_table(run.warehouse.root, table)
        report_rows.extend(column_stats)
        return result

    tasks = [
        partial(attempt, run, ".".join(table.new_name), partial(migrate_table, table))
        for table in tables
    ]
    results_df = create_literal_df(
        spark, run_concurrently(spark, tasks), COPY_RESULT_SCHEMA
    )
    run.warehouse.replace(TABLE_REPORT, results_df.drop("nulled_values"))
    date_exprs = [
        f"date_from_unix_date({col}) AS {col}" for col in ("first_day", "last_day")
    ]
    report_df = create_literal_df(spark, report_rows, _COLUMN_SCHEMA)
    run.warehouse.replace(
        COLUMN_REPORT, project(report_df, "* EXCEPT (first_day, last_day)", *date_exprs)
    )
    return run.warehouse.read(COLUMN_REPORT)


def _copy_table(target: Folder, table: SourceTable) -> tuple[CopyResult, list[tuple]]:
    """Copy one table and compute per-column statistics from the written data."""
    source_df = target.spark.read.parquet((table.schema / table.entry).path)
    conversions = _resolve_type_conversions(
        dict(source_df.dtypes), table.declared_types()
    )
    select_exprs = []
    for column, dtype in source_df.dtypes:
        expr = quote_identifier(column)
        if column in conversions:
            expr = from_text(expr, conversions[column])
        elif dtype == "string":
            expr = f"IF({expr} IN ({literals(NULL_STRINGS)}), NULL, {expr})"
        select_exprs.append(f"{expr} AS {quote_identifier(to_snake_case(column))}")

    schema, name = table.new_name
    warehouse = Warehouse(target / schema)
    warehouse.replace(Table(name), project(source_df, *select_exprs))
    target_df = warehouse.read(Table(name))
    n_rows, *column_stats = project(
        target_df, "count(*)", *starmap(_column_stats_sql, target_df.dtypes)
    ).first()
    type_labels = {
        column: _INFERRED_TYPES.get(dtype, dtype)
        for column, dtype in conversions.items()
    }
    report_rows = [
        (
            schema,
            name,
            target_col,
            source_col,
            type_labels.get(source_col, "none"),
            n_rows,
            *stats,
        )
        for target_col, source_col, stats in zip(
            target_df.columns, source_df.columns, column_stats
        )
    ]
    n_nulls = sum(stats[0] for stats in column_stats)
    result = CopyResult(
        f"{schema}.{name}", SUCCESS if n_rows else SKIPPED, n_rows, null_values=n_nulls
    )
    return result, report_rows


def _resolve_type_conversions(
    stored: Mapping[str, str], declared: Mapping[str, str]
) -> dict[str, str]:
    """Return the target type of each string column that is declared as another type."""
    if unknown := sorted(declared.keys() - stored.keys()):
        raise ValueError(f"Types are declared for columns that do not exist: {unknown}")
    return {
        name: dtype
        for name, dtype in declared.items()
        if stored[name] == "string" != dtype
    }


def _column_stats_sql(name: str, kind: str) -> str:
    column = quote_identifier(name)
    day = (
        f"unix_date(date({column}))"
        if kind.startswith(("date", "timestamp"))
        else "int(NULL)"
    )
    true_count = f"count_if({column})" if kind == "boolean" else "NULL"
    return f"struct(count_if({column} IS NULL), {true_count}, min({day}), max({day}))"
