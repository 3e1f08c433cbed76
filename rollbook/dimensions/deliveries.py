"""Report how an incremental batch changes a stored dimension.

Both merge functions load the rows sent before a cutoff, then load the rest and report the changes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.dimensions.directory import (
    ORG_VERSION_KEY,
    read_directory_rows,
    upsert_org_versions,
    read_org_versions,
)
from rollbook.dimensions.organizations import school_versions
from rollbook.dimensions.people import store_students, read_people
from rollbook.functions.literals import literal
from rollbook.operators.frames import project
from rollbook.operators.history import get_max_key
from rollbook.operators.joins import lookup
from rollbook.plans.run import Run


def split_batches_at_cutoff(
    rows: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those sent before ``cutoff`` and the rest, including null timestamps."""
    is_before_cutoff = f"run_datetime < {literal(cutoff)}"
    return rows.filter(is_before_cutoff), rows.filter(
        f"NOT ({is_before_cutoff}) OR run_datetime IS NULL"
    )


def merge_school_batches(
    spark: SparkSession, staging_dir: str, cutoff: date = date(2022, 7, 1), **options
) -> DataFrame:
    """Merge both batches and report school versions the second keeps, updates, inserts or closes."""
    run = Run.start(spark, staging_dir, **options)
    first_batch, second_batch = split_batches_at_cutoff(
        read_directory_rows(run.staging, "school"), cutoff
    )
    upsert_org_versions(run, "school", school_versions(run, first_batch))
    previous_versions = project(
        read_org_versions(run, "school"),
        "org_key",
        source_before="source_id",
        end_before="end_date",
    )
    upsert_org_versions(run, "school", school_versions(run, second_batch))
    action_expr = (
        "CASE WHEN source_before IS NULL THEN 'inserted' "
        "WHEN source_before = source_id THEN 'kept' ELSE 'updated' END AS action"
    )
    joined = lookup(read_org_versions(run, "school"), previous_versions, ["org_key"])
    return project(
        joined, *ORG_VERSION_KEY, "org_name", action_expr, "end_before", "end_date"
    )


def merge_student_batches(
    spark: SparkSession, staging_dir: str, cutoff: date = date(2023, 1, 1), **options
) -> DataFrame:
    """Merge both batches and return each student version with the batch that inserted it."""
    run = Run.start(spark, staging_dir, **options)
    first_batch, second_batch = split_batches_at_cutoff(
        run.staging.table("k12_enrollment"), cutoff
    )
    store_students(run, first_batch)
    first_batch_max_key = get_max_key(read_people(run, "student"), "person_key")
    store_students(run, second_batch)
    return project(
        read_people(run, "student"),
        "source_id",
        "person_id AS student_id",
        "start_date",
        "end_date",
        f"IF(person_key <= {first_batch_max_key}, 1, 2) AS batch",
        "person_key",
    )
