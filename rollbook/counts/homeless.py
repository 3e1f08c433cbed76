"""Counts of students who became homeless while enrolled."""

from pyspark.sql import DataFrame, SparkSession

from rollbook import domains
from rollbook.counts.table import StudentCount, join_agency_and_student_on_count_date
from rollbook.facts import statuses
from rollbook.facts.pupils import get_reportable_enrollments
from rollbook.facts.races import with_race
from rollbook.functions.dates import MAX_AGE, age_on, school_year_start
from rollbook.operators.crosswalk import Code
from rollbook.operators.frames import with_columns, project, union_by_name
from rollbook.plans.run import Run

_HOMELESS_ATTRIBUTES = ("homeless_residence", "homeless_unaccompanied")
_OTHER_STATUSES = ("english_learner", "migrant", "idea")


def newly_homeless(run: Run) -> DataFrame:
    """Return enrollments during which a homeless period started.

    Attributes are resolved as of the latest such start date.
    """
    homeless_df = run.staging.table("person_status").filter("homeless")
    run = run.for_pupils_of(homeless_df).looking_from("entry_date")
    homeless_track = statuses.make_status_track(
        run,
        "homeless",
        "homeless",
        residence="homeless_residence",
        alone="homeless_unaccompanied",
    )
    df = with_columns(get_reportable_enrollments(run), age=age_on(school_year_start()))
    df = statuses.with_statuses_started_during_enrollment(
        df.filter(f"age <= {MAX_AGE}"),
        run,
        statuses.build_status_periods(run, homeless=homeless_track),
    )
    df = with_columns(df.filter("homeless IS NOT NULL"), count_date="homeless.start")

    special_ed_track = statuses.make_program_track(
        run, "special_ed", "idea_indicator", **statuses.DISABILITY_COLUMNS
    )
    period_dfs = [
        statuses.build_status_periods(run, "english_learner", "migrant"),
        statuses.build_program_periods(run, idea=special_ed_track),
    ]
    df = statuses.with_statuses_as_of(
        df, "count_date", run.recent(union_by_name(period_dfs), "last_day")
    )
    df = statuses.with_disability_type(with_race(df, run), run, "count_date", run.today)
    df = run.codes.standardize_together(
        statuses.convert_flags_to_labels(df, *_OTHER_STATUSES),
        {"homeless": "homeless.flag", "homeless_unaccompanied": "homeless.alone"},
        homeless_residence=Code("homeless.residence", domains.HOMELESS_RESIDENCE),
    )
    return join_agency_and_student_on_count_date(df, run)


HOMELESS = StudentCount(
    "load_homeless_counts",
    "homeless",
    newly_homeless,
    ("age", "grade_level", "sex", "race", "disability_type", "homeless")
    + _HOMELESS_ATTRIBUTES
    + _OTHER_STATUSES,
)


def load_homeless_counts(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Load students who became homeless while enrolled, with other statuses as of that date."""
    return project(
        HOMELESS.load(spark, staging_dir, **options),
        "enrollment_id",
        "school_year",
        "count_date AS homeless_start",
        "age",
        *_HOMELESS_ATTRIBUTES,
        *_OTHER_STATUSES,
    )
