"""Reports that compare schools."""

from pyspark.sql import DataFrame, SparkSession

from rollbook import domains
from rollbook.dimensions.directory import read_directory_rows, get_latest_versions
from rollbook.functions.dates import count_date, holds
from rollbook.functions.text import is_one_of
from rollbook.operators.crosswalk import Code
from rollbook.operators.frames import with_columns, project, aggregate_by, top_per_key
from rollbook.operators.joins import lookup
from rollbook.plans.run import Run

TEACHER_CLASSIFICATIONS = ("ElementaryTeacher", "SecondaryTeacher")

_SCHOOL_YEAR_COLUMNS = ["school_year", "school_id"]


def rank_schools_by_enrollment(
    spark: SparkSession, staging_dir: str, top: int = 25, **options
) -> DataFrame:
    """Return each year's ``top`` schools by enrollment count, with their latest names."""
    staging = Run.start(spark, staging_dir, **options).staging
    enrollment_counts = aggregate_by(
        staging.table("k12_enrollment").dropna(subset=_SCHOOL_YEAR_COLUMNS),
        _SCHOOL_YEAR_COLUMNS,
        enrollments="count(*)",
        students="count(DISTINCT student_id)",
    )
    schools = get_latest_versions(
        read_directory_rows(staging, "school"), "org_name AS school_name"
    )
    counts_with_names = lookup(
        enrollment_counts, schools, {"org_id": "school_id"}, "inner"
    )
    return project(
        top_per_key(
            counts_with_names, ["school_year"], "enrollments DESC, school_id", top
        ),
        "school_year",
        "position",
        "school_id",
        "school_name",
        "enrollments",
        "students",
    )


def student_staff_ratios(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Compute each school's student-teacher ratio as of ``child_count_day``.

    Assignments resubmitted with the same start date are deduplicated, keeping the latest FTE.
    """
    run = Run.start(spark, staging_dir, **options)

    def read_active_on_count_date(
        table: str, start_column: str, end_column: str
    ) -> DataFrame:
        is_active = holds(
            start_column,
            run.closed(end_column),
            count_date(run.settings.child_count_day),
        )
        return run.in_year(run.staging.table(table)).filter(
            f"school_id IS NOT NULL AND {is_active}"
        )

    enrollments = read_active_on_count_date("k12_enrollment", "entry_date", "exit_date")
    student_counts = aggregate_by(
        enrollments, _SCHOOL_YEAR_COLUMNS, students="count(DISTINCT student_id)"
    )

    assignments = run.codes.translate(
        read_active_on_count_date(
            "staff_assignment", "assignment_start", "assignment_end"
        ),
        work=Code("classification", domains.STAFF_CLASSIFICATION),
    )
    teacher_id = f"IF({is_one_of('work', *TEACHER_CLASSIFICATIONS)}, staff_id, NULL)"
    latest_assignments = aggregate_by(
        with_columns(assignments, teacher_id=teacher_id),
        [*_SCHOOL_YEAR_COLUMNS, "teacher_id", "assignment_start"],
        fte="max_by(IF(teacher_id IS NULL, NULL, fte), assignment_id)",
    )
    teacher_totals = aggregate_by(
        latest_assignments,
        _SCHOOL_YEAR_COLUMNS,
        teachers="count(DISTINCT teacher_id)",
        fte="sum(fte)",
    )
    return project(
        student_counts.join(teacher_totals, _SCHOOL_YEAR_COLUMNS, "full").fillna(0),
        *_SCHOOL_YEAR_COLUMNS,
        "students",
        "teachers",
        teacher_fte="CAST(fte AS decimal(18, 4))",
        ratio="IF(fte > 0, students / double(fte), NULL)",
    )
