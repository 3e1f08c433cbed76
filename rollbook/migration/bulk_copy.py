"""Bulk copy tables into a warehouse and report the result for each table."""

import re
import time
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.literals import literals
from rollbook.operators.frames import create_literal_df
from rollbook.plans.run import Run
from rollbook.session import run_concurrently
from rollbook.sources.run_log import ERROR, SUCCESS
from rollbook.sources.schemas import STAGING_TABLES
from rollbook.sources.warehouse import Table

COPY_REPORT = Table("copy_report")
SKIPPED = "SKIPPED"

# Null placeholders that DataFrame libraries write to string columns.
NULL_STRINGS = ("nan", "None")


class CopyResult(NamedTuple):
    """The status and metrics of one table copy."""

    table_name: str
    status: str
    rows_copied: int = 0
    nulled_values: int = 0
    null_values: int = 0
    seconds: float = 0.0
    error: str | None = None


COPY_RESULT_SCHEMA = (
    "table_name string, status string, rows_copied bigint, nulled_values bigint, "
    "null_values bigint, seconds double, error string"
)


def to_snake_case(name: str) -> str:
    """Convert a name to snake_case, e.g. ``DimK12Schools`` to ``dim_k12_schools``."""
    words = re.findall(r"[A-Z]+[0-9]*(?![a-z])|[A-Z]?[a-z]+[0-9]*|[0-9]+", name)
    return "_".join(words).lower()


def _copy_table(
    run: Run, source_name: str, read: Callable[[str], DataFrame]
) -> CopyResult:
    """Copy one table, collecting metrics during the write to avoid a second scan."""
    name = to_snake_case(source_name)
    source_df = read(source_name)
    if source_df.isEmpty():
        return CopyResult(name, SKIPPED)
    dtypes = {f"`{column}`": dtype for column, dtype in source_df.dtypes}
    placeholder_checks = {
        column: f"{column} IN ({literals(NULL_STRINGS)})"
        for column, dtype in dtypes.items()
        if dtype == "string"
    }
    placeholder_count_sql = (
        " + ".join(f"count_if({check})" for check in placeholder_checks.values())
        or "0L"
    )
    null_count_sql = " + ".join(f"count_if({column} IS NULL)" for column in dtypes)
    observation = Observation()
    observed_df = source_df.observe(
        observation,
        F.expr(f"{placeholder_count_sql} spelled"),
        F.expr(f"{null_count_sql} absent"),
    )
    cleaned_df = observed_df.selectExpr(
        *(
            (
                f"IF({placeholder_checks[c]}, NULL, {c}) AS {c}"
                if c in placeholder_checks
                else c
            )
            for c in dtypes
        )
    )
    rows_copied = run.warehouse.replace(Table(name), cleaned_df)
    n_nulled = observation.get["spelled"]
    return CopyResult(
        name, SUCCESS, rows_copied, n_nulled, n_nulled + observation.get["absent"]
    )


def attempt(run: Run, name: str, copy: Callable[[], CopyResult]) -> CopyResult:
    """Copy one table and log the result. Failures return ERROR so other tables can continue."""
    start_time = time.monotonic()
    try:
        result = copy()
    except Exception as error:
        result = CopyResult(name, ERROR, error=f"{type(error).__name__}: {error}")
    result = result._replace(seconds=time.monotonic() - start_time)
    run.log.add(
        f"copy {name}", result.status, result.rows_copied, result.error, result.seconds
    )
    return result


def bulk_copy_tables(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    tables: Iterable[str] = tuple(STAGING_TABLES),
    read: Callable[[str], DataFrame] | None = None,
) -> DataFrame:
    """Copy tables under their snake_case names, replacing null placeholders with nulls.

    Each copy overwrites the previous one, so reruns are idempotent. Empty tables are skipped. The
    stored report also includes each table's duration and error.

    Args:
        spark: The Spark session.
        source_dir: The directory containing ``<table>.parquet``.
        target_dir: The target warehouse. Defaults to a new one in the scratch space.
        tables: The source table names.
        read: Reads a table by name from another kind of source, such as ``spark.read.jdbc``.
    """
    run = Run.start(spark, source_dir, target_dir)
    read = read or run.staging.as_delivered
    tasks = [
        partial(
            attempt, run, to_snake_case(name), partial(_copy_table, run, name, read)
        )
        for name in tables
    ]
    report_df = create_literal_df(
        spark, run_concurrently(spark, tasks), COPY_RESULT_SCHEMA
    )
    run.warehouse.replace(COPY_REPORT, report_df)
    return run.warehouse.read(COPY_REPORT).drop("seconds", "error")
