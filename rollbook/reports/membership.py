"""Reports on the stored fall membership facts."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.counts.membership import MEMBERSHIP
from rollbook.dimensions.directory import read_org_versions
from rollbook.facts.storage import BY_YEAR, store_facts, read_run_facts
from rollbook.operators.frames import project, aggregate_by
from rollbook.operators.joins import lookup
from rollbook.plans.jobs import Job, Stage
from rollbook.plans.run import Run
from rollbook.reports.levels import count_by_category_sets
from rollbook.sources.warehouse import Table

MEMBERSHIP_REPORT = Table("report_membership", BY_YEAR)

CATEGORY_SETS = {
    "grade_race_sex": ("grade_level", "race", "sex"),
    "grade_race": ("grade_level", "race"),
    "grade_sex": ("grade_level", "sex"),
    "race_sex": ("race", "sex"),
    "grade": ("grade_level",),
    "total": (),
}


def _write_report(run: Run) -> int:
    counts_df = count_by_category_sets(MEMBERSHIP.stored(run), CATEGORY_SETS)
    return store_facts(run, MEMBERSHIP_REPORT, counts_df)


REPORT_MEMBERSHIP = Job(
    "membership_category_sets", Stage.REPORTS, _write_report, (MEMBERSHIP.job,)
)


def membership_category_sets(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Write and return state, district and school fall membership counts for each category set."""
    run = REPORT_MEMBERSHIP.run(spark, staging_dir, **options)
    return read_run_facts(run, MEMBERSHIP_REPORT)


def district_membership(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Load fall membership and aggregate it by district, grade and race.

    District names are as of the count date.
    """
    run = MEMBERSHIP.job.run(spark, staging_dir, **options)
    totals_df = aggregate_by(
        MEMBERSHIP.stored(run),
        ["school_year", "lea_id", "lea_key", "grade_level", "race"],
        enrollments="sum(student_count)",
        students="count(DISTINCT student_id)",
    )
    district_names_df = project(
        read_org_versions(run, "lea"), lea_key="org_key", lea_name="org_name"
    )
    return project(
        lookup(totals_df, district_names_df, ["lea_key"]),
        "school_year",
        "lea_id",
        "lea_name",
        "grade_level",
        "race",
        "enrollments",
        "students",
    )
