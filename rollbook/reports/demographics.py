"""Enrollment counts by race, ethnicity and sex, and by age."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.dimensions.calendar import age_band
from rollbook.dimensions.organizations import SCHOOLS
from rollbook.facts.enrollments import LAST_DAY_ENROLLED
from rollbook.facts.members import with_organization
from rollbook.facts.pupils import read_enrollments
from rollbook.facts.races import with_race
from rollbook.functions.dates import age_on, school_year_of
from rollbook.functions.literals import literal
from rollbook.functions.text import clean_id
from rollbook.functions.unknowns import MISSING, as_word
from rollbook.operators.frames import with_columns, aggregate_by
from rollbook.plans.jobs import Job, Stage, run_jobs
from rollbook.plans.run import Run
from rollbook.sources.warehouse import Table

DEMOGRAPHICS_SUMMARY = Table("summary_demographics")
SUMMARY_GROUP_COLUMNS = ("school_year", "state_code", "race", "ethnicity", "sex")


def described_enrollments(run: Run) -> DataFrame:
    """Return the summary's input enrollments for all years, with ``SUMMARY_GROUP_COLUMNS``."""
    run = run.with_settings(school_year=None)
    enrollments_df = with_organization(
        run.in_year(read_enrollments(run)),
        run,
        "school",
        "record_start",
        else_on=LAST_DAY_ENROLLED,
        state_code=clean_id("state_code"),
    )
    enrollments_df = with_race(enrollments_df.filter("school_version IS NOT NULL"), run)
    return with_columns(enrollments_df, ethnicity=as_word("hispanic"))


def _rebuild_summary(run: Run) -> int:
    summary_df = aggregate_by(
        described_enrollments(run),
        SUMMARY_GROUP_COLUMNS,
        enrollments="count(*)",
        students="count(DISTINCT student_id)",
    )
    return run.warehouse.replace(DEMOGRAPHICS_SUMMARY, summary_df)


SUMMARIZE_DEMOGRAPHICS = Job(
    "demographics_summary", Stage.REPORTS, _rebuild_summary, (SCHOOLS,)
)


def demographics_summary(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Refresh the stored summary of enrollments by year, state, race, ethnicity and sex."""
    run = SUMMARIZE_DEMOGRAPHICS.run(spark, staging_dir, **options)
    return run.warehouse.read(DEMOGRAPHICS_SUMMARY)


def race_ethnicity_rollup(
    spark: SparkSession,
    staging_dir: str,
    school_year: int = 2023,
    state: str = "ZZ",
    **options,
) -> DataFrame:
    """Roll up the summary by race and ethnicity for one state and year, building it if missing."""
    run = Run.start(spark, staging_dir, **options)
    if not run.warehouse.has(DEMOGRAPHICS_SUMMARY):
        run_jobs(run, [SUMMARIZE_DEMOGRAPHICS])
    summary_df = run.warehouse.read(DEMOGRAPHICS_SUMMARY).filter(
        f"school_year = {school_year:d} AND state_code = {clean_id(literal(state))}"
    )
    return aggregate_by(
        summary_df, ["race", "ethnicity"], total_students="sum(enrollments)"
    )


def enrollment_age_bands(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Count enrollments by school year of entry, grade, and age band on the entry date."""
    enrollments_df = with_columns(
        read_enrollments(Run.start(spark, staging_dir, **options)).filter(
            "entry_date IS NOT NULL"
        ),
        entry_year=school_year_of("entry_date"),
        age=age_on("entry_date"),
    )
    return aggregate_by(
        with_columns(enrollments_df, age_band=age_band("age")),
        ["entry_year", "grade_level", "age_band"],
        enrollments="count(*)",
        mean_age=f"avg(IF(age_band = '{MISSING}', NULL, age))",
    )
