"""Enrollment totals over the star schema migrated from the legacy warehouse."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.migration.extracts import (
    ENROLLMENT_EXTRACT,
    SCHOOL_EXTRACT,
    STUDENT_EXTRACT,
)
from rollbook.migration.loads import migrated_table
from rollbook.operators.frames import project, aggregate_by
from rollbook.operators.joins import lookup
from rollbook.plans.jobs import Job, Stage
from rollbook.plans.run import Run
from rollbook.sources.warehouse import Table

ENROLLMENT_SUMMARY = Table("summary_enrollments")

_SCHOOL_COLUMNS = ("state_code", "lea_name", "school_name")
SUMMARY_GROUP = (*_SCHOOL_COLUMNS, "school_year")
_AGGREGATIONS = {
    "enrollments": "count(*)",
    "unique_students": "count(DISTINCT dim_student_id)",
    "total_count": "sum(student_count)",
}


def get_migrated_facts_with_school(
    run: Run, facts: DataFrame | None = None
) -> DataFrame:
    """Join the migrated enrollment facts, or ``facts`` if given, to the school dimension.

    If the migration has not run yet, the same rows are read directly from the extract.
    """
    migrated_df = run.warehouse.find(migrated_table(ENROLLMENT_EXTRACT))
    if migrated_df is None:
        extract_df = run.staging.raw("migration_extract")
        students_df = project(
            STUDENT_EXTRACT.current_lines(extract_df), STUDENT_EXTRACT.key
        )
        migrated_df = lookup(
            ENROLLMENT_EXTRACT.rows(extract_df),
            students_df,
            [STUDENT_EXTRACT.key],
            "inner",
        )
        schools_df = SCHOOL_EXTRACT.rows(extract_df)
    else:
        schools_df = run.warehouse.read(migrated_table(SCHOOL_EXTRACT))
    join_key = SCHOOL_EXTRACT.key
    facts = migrated_df if facts is None else facts
    return lookup(
        facts, project(schools_df, join_key, *_SCHOOL_COLUMNS), [join_key], "inner"
    )


def summarized_facts(run: Run, facts: DataFrame | None = None) -> DataFrame:
    """Return the summary's input: ``get_migrated_facts_with_school`` rows with a school year."""
    return get_migrated_facts_with_school(run, facts).filter("school_year IS NOT NULL")


def _rebuild_summary(run: Run) -> int:
    summary_df = aggregate_by(
        summarized_facts(run),
        SUMMARY_GROUP,
        total_enrollments="count(*)",
        unique_students="count(DISTINCT dim_student_id)",
        avg_student_count="avg(student_count)",
    )
    return run.warehouse.replace(ENROLLMENT_SUMMARY, summary_df)


SUMMARIZE_ENROLLMENTS = Job("enrollment_summary", Stage.REPORTS, _rebuild_summary)


def enrollment_summary(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Refresh the stored summary of enrollments by state, district, school and year."""
    run = SUMMARIZE_ENROLLMENTS.run(spark, staging_dir, **options)
    return run.warehouse.read(ENROLLMENT_SUMMARY)


def state_year_enrollment_totals(
    spark: SparkSession,
    staging_dir: str,
    first_year: int = 2020,
    last_year: int = 2023,
    **options,
) -> DataFrame:
    """Aggregate enrollments by state and year over an inclusive range of years."""
    facts_df = get_migrated_facts_with_school(Run.start(spark, staging_dir, **options))
    filtered_df = facts_df.filter(
        f"school_year BETWEEN {first_year:d} AND {last_year:d}"
    )
    return aggregate_by(filtered_df, ["state_code", "school_year"], **_AGGREGATIONS)


def state_enrollment_totals(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Aggregate enrollments by state, counting each student once across all years."""
    facts_df = get_migrated_facts_with_school(Run.start(spark, staging_dir, **options))
    return aggregate_by(facts_df, ["state_code"], **_AGGREGATIONS)


def school_year_totals(
    spark: SparkSession, staging_dir: str, school_year: int = 2023, **options
) -> DataFrame:
    """Return the number of enrollment facts and their mean student count for one year."""
    facts_df = get_migrated_facts_with_school(Run.start(spark, staging_dir, **options))
    return aggregate_by(
        facts_df.filter(f"school_year = {school_year:d}"),
        [],
        total_enrollments="count(*)",
        avg_count="avg(student_count)",
    )
