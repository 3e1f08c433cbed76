"""Detect students who are enrolled at two schools at once and would be double-counted."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.dates import NULL_DATE_SENTINEL, count_date, holds
from rollbook.operators.frames import project
from rollbook.operators.joins import lookup
from rollbook.plans.run import Run

_STUDENT_YEAR_KEY = ("student_id", "born", "school_year")


def find_overlapping_enrollments(enrollments_df: DataFrame) -> DataFrame:
    """Return one row per pair of a student's overlapping enrollments at different schools.

    Two enrollments overlap if and only if one contains the other's entry date. Enrollments are
    therefore joined only to the distinct entry dates at other schools, and only the matches are
    joined back to enrollments. Duplicates within a school are never compared with each other.
    """
    later_df = project(
        enrollments_df,
        *_STUDENT_YEAR_KEY,
        later_school="school_id",
        later_entry="entry_date",
        later_exit="exit_date",
        later_id="enrollment_id",
    )
    entry_key = (*_STUDENT_YEAR_KEY, "later_school", "later_entry")
    overlap_condition = (
        "later_school <> school_id AND later_entry <= exit_date AND "
        "(later_entry > entry_date OR (later_entry = entry_date AND later_school > school_id))"
    )
    matched_df = lookup(
        enrollments_df,
        project(later_df, *entry_key).distinct(),
        _STUDENT_YEAR_KEY,
        "inner",
        overlap_condition,
    )
    return lookup(matched_df, later_df, entry_key, "inner")


def audit_overlapping_enrollments(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """List overlapping enrollments, each overlap period, and whether it includes the count date."""
    run = Run.start(spark, staging_dir, **options)
    enrollments_df = project(
        run.in_year(run.staging.table("k12_enrollment")),
        "enrollment_id",
        "student_id",
        "school_id",
        "school_year",
        "entry_date",
        exit_date=run.closed("exit_date"),
        born=f"coalesce(birthdate, {NULL_DATE_SENTINEL})",
    ).filter(
        "student_id IS NOT NULL AND school_id IS NOT NULL AND entry_date <= exit_date"
    )
    overlap_end = "least(exit_date, later_exit)"
    return project(
        find_overlapping_enrollments(enrollments_df),
        first_id="least(enrollment_id, later_id)",
        second_id="greatest(enrollment_id, later_id)",
        student_id="student_id",
        overlap_start="later_entry",
        overlap_end=overlap_end,
        overlap_days=f"datediff({overlap_end}, later_entry) + 1",
        on_count_date=holds(
            "later_entry", overlap_end, count_date(run.settings.membership_day)
        ),
    )
