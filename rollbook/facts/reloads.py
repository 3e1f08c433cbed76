"""Reload selected fact table partitions to pick up late-arriving data."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.dimensions.deliveries import split_batches_at_cutoff
from rollbook.facts.storage import BY_COLLECTION, BY_YEAR, collection_partition_id
from rollbook.functions.text import contains
from rollbook.operators.frames import project, aggregate_by
from rollbook.plans.run import Run
from rollbook.sources.staging import ENROLLMENT_KEY
from rollbook.sources.warehouse import Table, Warehouse

ENROLLMENT_REGISTER = Table("enrollment_register", (*BY_YEAR, *BY_COLLECTION))


def reload_years(
    warehouse: Warehouse, table: Table, df: DataFrame, years: Collection[int]
) -> int:
    """Overwrite all partitions for the given school years with the matching rows of ``df``."""
    filtered = df.filter(df["school_year"].isin(*years))
    return warehouse.replace(table, filtered, {"school_year": years})


def delete_collections(warehouse: Warehouse, table: Table, substring: str) -> None:
    """Truncate the partitions of every collection whose name contains ``substring``."""
    stored = warehouse.read(table)
    matching = stored.filter(contains("collection_name", substring))
    # Safe to collect: there is at most one value per directory in the table's manifest.
    partition_ids = (
        aggregate_by(matching, [], slices="collect_set(collection_slice)")
        .first()
        .slices
    )
    warehouse.replace(
        table, stored.filter("false"), {"collection_slice": partition_ids}
    )


def reload_fact_slices(
    spark: SparkSession,
    staging_dir: str,
    first_load_before: date = date(2023, 7, 1),
    years: Collection[int] = (2023, 2024),
    withdrawn: str = "DSCP",
    **options,
) -> DataFrame:
    """Maintain an enrollment register by year and collection, and summarize each partition.

    The initial load contains rows sent before ``first_load_before``. Then ``years`` are reloaded
    with their late-arriving rows, and collections whose name contains ``withdrawn`` are deleted.
    All other partitions are unchanged.
    """
    run = Run.start(spark, staging_dir, **options)
    enrollments = project(
        run.staging.table("k12_enrollment"),
        "enrollment_id",
        *ENROLLMENT_KEY,
        "school_year",
        "collection_name",
        "run_datetime",
        collection_slice=collection_partition_id(),
    )
    initial_load, _ = split_batches_at_cutoff(enrollments, first_load_before)
    run.warehouse.replace(ENROLLMENT_REGISTER, initial_load)
    reload_years(run.warehouse, ENROLLMENT_REGISTER, enrollments, years)
    delete_collections(run.warehouse, ENROLLMENT_REGISTER, withdrawn)
    return aggregate_by(
        run.warehouse.read(ENROLLMENT_REGISTER),
        ["school_year", "collection_name"],
        row_count="count(*)",
        students="count(DISTINCT student_id)",
        last_id="max(enrollment_id)",
    )
