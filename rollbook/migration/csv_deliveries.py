"""Ingest CSV files into the staging directory."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.plans.jobs import Job, Stage, run_jobs
from rollbook.plans.run import Run
from rollbook.session import scratch_folder
from rollbook.sources.quoted_csv import read_csv
from rollbook.sources.schemas import get_schema_ddl
from rollbook.sources.warehouse import Table


def import_csv_tables(
    spark: SparkSession,
    csv_paths: Mapping[str, str],
    staging_dir: str | None = None,
    schemas: Mapping[str, StructType | str] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite staging tables from CSV files and return the stored tables.

    Each table is overwritten atomically, and its row count or error is written to the directory's
    run log. A malformed record fails only its own table, which keeps its existing rows; the error
    is raised after all tables have been attempted. See ``read_csv`` for the format.

    Args:
        spark: The Spark session.
        csv_paths: Maps each table name to a CSV file or directory of any size.
        staging_dir: The staging directory. Defaults to a new one in the scratch space. When jobs
            read it, an imported table takes precedence over a sibling ``<table>.parquet``.
        schemas: Schemas for tables that are not declared staging tables.
    """
    target_dir = staging_dir or scratch_folder(spark).path
    jobs = []
    for name, path in csv_paths.items():
        schema = schemas[name] if schemas and name in schemas else get_schema_ddl(name)
        jobs.append(
            Job(
                f"import_{name}",
                Stage.DIMENSIONS,
                partial(_import_table, name, path, schema),
            )
        )
    run = run_jobs(Run.start(spark, target_dir, target_dir), jobs)
    return {name: run.warehouse.read(Table(name)) for name in csv_paths}


def _import_table(name: str, path: str, schema: StructType | str, run: Run) -> int:
    return run.warehouse.replace(Table(name), read_csv(run.spark, path, schema))
