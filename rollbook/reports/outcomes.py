"""Student outcomes by district: graduation, dropout and postsecondary attainment."""

from pyspark.sql import DataFrame, SparkSession

from rollbook import domains
from rollbook.functions.conversions import to_year
from rollbook.functions.ranking import earliest
from rollbook.functions.text import is_one_of
from rollbook.operators.crosswalk import Code
from rollbook.operators.frames import (
    with_columns,
    first_per_key,
    project,
    union_by_name,
    aggregate_by,
)
from rollbook.operators.joins import lookup
from rollbook.plans.run import Run

COHORT_REMOVAL_EXIT_TYPES = ("Transfer", "MovedAway")
# College entry counts only if it occurs within sixteen months of graduation.
COLLEGE_ENTRY_DAYS = 487


def _get_enrollment_outcomes(run: Run) -> DataFrame:
    return run.codes.translate(
        run.staging.table("k12_enrollment").filter("student_id IS NOT NULL"),
        diploma_type=Code("diploma_type", domains.DIPLOMA_TYPE),
        exit_type=Code("exit_type", domains.EXIT_TYPE),
    )


def cohort_graduation_rates(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Compute on-time graduation rates and dropout counts by cohort and district.

    Students are assigned to the cohort of their first enrollment and the district of their last.
    Those who transferred or moved away without graduating on time are excluded from the cohort.
    """
    enrollments_df = with_columns(
        _get_enrollment_outcomes(Run.start(spark, staging_dir, **options)),
        cohort=to_year("cohort_graduation_year"),
    ).filter("cohort IS NOT NULL AND entry_date IS NOT NULL")
    sort_key = "struct(entry_date, enrollment_id)"
    students_df = aggregate_by(
        enrollments_df,
        ["student_id"],
        cohort_year=f"min_by(cohort, {sort_key})",
        last_stay=f"max_by(struct(lea_id, exit_type), {sort_key})",
        diploma_year="min(IF(diploma_type IS NULL, NULL, school_year))",
    )
    students_df = project(
        students_df,
        "cohort_year",
        "last_stay.*",
        graduated="(diploma_year <= cohort_year) IS TRUE",
    )
    return aggregate_by(
        students_df.filter(
            f"graduated OR {is_one_of('exit_type', *COHORT_REMOVAL_EXIT_TYPES)} IS NOT TRUE"
        ),
        ["cohort_year", "lea_id"],
        cohort_size="count(*)",
        graduates="count_if(graduated)",
        dropouts=f"count_if(NOT graduated AND {is_one_of('exit_type', domains.DROPOUT)})",
        graduation_rate="count_if(graduated) / count(*)",
    )


def ps_attainment_report(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Report college entry, credits and awards for each district's graduates."""
    run = Run.start(spark, staging_dir, **options)
    diplomas_df = project(
        _get_enrollment_outcomes(run).filter(
            "diploma_type IS NOT NULL AND exit_date IS NOT NULL"
        ),
        "student_id",
        "enrollment_id",
        "school_year",
        "lea_id",
        "exit_date",
    )
    graduates_df = first_per_key(
        diplomas_df, ["student_id"], earliest("exit_date", "enrollment_id")
    )

    records_df = run.staging.table("ps_academic_record")
    terms_df = aggregate_by(
        records_df.filter("record_kind = 'term'"),
        ["student_id", "institution_id", "entry_date"],
        credits="max_by(credits, record_id)",
    )
    ps_enrollments_df = run.staging.table("ps_enrollment")
    awards_df = records_df.filter("record_kind = 'award'")
    event_dfs = [
        project(ps_enrollments_df, "student_id", day="entry_date", entry="true"),
        project(awards_df, "student_id", day="award_date", award="true"),
        project(terms_df, "student_id", "credits", day="entry_date"),
    ]
    daily_events_df = aggregate_by(
        union_by_name(event_dfs),
        ["student_id", "day"],
        entry="any(entry)",
        award="any(award)",
        credits="sum(credits)",
    )
    attainment_df = aggregate_by(
        lookup(graduates_df, daily_events_df, ["student_id"], where="day > exit_date"),
        ["student_id", "school_year", "lea_id"],
        entered=f"any(entry AND datediff(day, exit_date) <= {COLLEGE_ENTRY_DAYS})",
        awarded="any(award)",
        credits="sum(credits)",
    )
    return aggregate_by(
        attainment_df,
        ["school_year", "lea_id"],
        graduates="count(*)",
        entered="count_if(entered)",
        awarded="count_if(awarded)",
        credits="CAST(coalesce(sum(credits), 0) AS decimal(20, 2))",
    )
