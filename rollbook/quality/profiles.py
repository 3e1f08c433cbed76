"""Data profiling and a data dictionary for the staging tables."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.literals import literal
from rollbook.operators.frames import (
    create_literal_df,
    with_columns,
    union_by_name,
    aggregate_by,
)
from rollbook.plans.run import Run
from rollbook.session import run_concurrently
from rollbook.sources.run_log import WARNING
from rollbook.sources.schemas import STAGING_TABLES
from rollbook.sources.staging import find_missing_columns

EXPECTED_TABLES = (*STAGING_TABLES, "assessment_result")

_UNDECLARED_COLUMN_DESCRIPTION = (
    "The delivery has this column, but the staging schema does not declare it."
)
_PROFILE_SCHEMA = (
    "table_name string, present boolean, row_count bigint, column_count int, "
    "complete_columns int, null_values bigint"
)


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row of size and completeness metrics for a table, computed in a single pass."""
    non_null_counts = ", ".join(f"count(`{column}`)" for column in df.columns)
    return with_columns(
        aggregate_by(df, [], row_count="count(*)", filled=f"array({non_null_counts})"),
        column_count="size(filled)",
        complete_columns="size(filter(filled, count -> count = row_count))",
        null_values="aggregate(filled, 0L, (total, count) -> total + row_count - count)",
    ).drop("filled")


def _profile_expected_table(run: Run, name: str) -> DataFrame:
    if not run.staging.has(name):
        return create_literal_df(
            run.spark, [(name, False, None, None, None, None)], _PROFILE_SCHEMA
        )
    df = run.staging.as_delivered(name)
    missing_columns = find_missing_columns(df, name)
    if missing_columns:
        run.log.add(
            "profile_tables",
            WARNING,
            message=f"{name} lacks {', '.join(missing_columns)}.",
        )
    return profile_table(df).selectExpr(
        f"{literal(name)} AS table_name", "true AS present", "*"
    )


def profile_tables(
    spark: SparkSession,
    staging_dir: str,
    expected: Collection[str] = EXPECTED_TABLES,
    **options,
) -> DataFrame:
    """Profile the expected tables, and report missing declared columns in the run log."""
    run = Run.start(spark, staging_dir, **options)
    return union_by_name(
        run_concurrently(
            spark, [partial(_profile_expected_table, run, name) for name in expected]
        )
    )


def data_dictionary(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """List every column in the staging files with its position, type and declared description."""
    staging = Run.start(spark, staging_dir, **options).staging
    read_tasks = [partial(staging.as_delivered, name) for name in STAGING_TABLES]
    source_dfs = run_concurrently(spark, read_tasks)
    entries = [
        (
            name,
            column,
            position,
            data_type.split("<")[0],
            (
                declared_columns[column].description
                if column in declared_columns
                else _UNDECLARED_COLUMN_DESCRIPTION
            ),
        )
        for (name, declared_columns), df in zip(STAGING_TABLES.items(), source_dfs)
        for position, (column, data_type) in enumerate(df.dtypes, 1)
    ]
    schema = "table_name string, column_name string, position int, data_type string"
    return create_literal_df(spark, entries, f"{schema}, description string")
