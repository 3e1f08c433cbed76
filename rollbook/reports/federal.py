"""Annual report tables for special education, discipline and staff.

Each entry point loads its facts, overwrites the run's year partitions in its report table, and
returns those partitions.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook import domains
from rollbook.counts.special_education import CHILD_COUNT
from rollbook.facts.discipline import DISCIPLINE_FACTS, DISCIPLINES
from rollbook.facts.pupils import YEARLY_JOIN_KEY
from rollbook.facts.staff import STAFF_COUNTS, STAFF_FACTS
from rollbook.facts.storage import BY_YEAR, store_facts, read_run_facts
from rollbook.functions.text import is_one_of
from rollbook.functions.unknowns import MISSING
from rollbook.operators.frames import with_columns, last_per_key, project, aggregate_by
from rollbook.plans.jobs import Job, Stage
from rollbook.plans.run import Run
from rollbook.reports.levels import (
    REPORTING_UNIT_KEY,
    explode_report_levels,
    count_by_category_sets,
)
from rollbook.sources.warehouse import Table

CHILD_COUNT_REPORT = Table("report_child_count", BY_YEAR)
REMOVAL_REPORT = Table("report_removals", BY_YEAR)
STAFF_REPORT = Table("report_staff", BY_YEAR)

CHILD_COUNT_CATEGORY_SETS = {
    "disability_environment": ("disability_type", "environment"),
    "disability_race": ("disability_type", "race"),
    "environment_sex": ("environment", "sex"),
    "age_disability": ("age_group", "age", "disability_type"),
    "age_environment": ("age_group", "age", "environment"),
    "disability": ("disability_type",),
    "total": (),
}
# Students with disabilities have additional rights once their removals exceed this many days.
SHORT_REMOVAL_DAYS = 10


def _write_child_count_report(run: Run) -> int:
    """Write the child count report, treating five-year-olds as school age unless in preschool."""
    age_group_expr = (
        f"CASE WHEN age < 1 THEN '{MISSING}' "
        f"WHEN age < 5 OR age = 5 AND {is_one_of('grade_level', 'PK')} THEN 'EARLY_CHILDHOOD' "
        "ELSE 'SCHOOL_AGE' END"
    )
    facts_df = with_columns(
        CHILD_COUNT.stored(run), age_group=age_group_expr, age="string(age)"
    )
    counts_df = count_by_category_sets(facts_df, CHILD_COUNT_CATEGORY_SETS)
    return store_facts(run, CHILD_COUNT_REPORT, counts_df.drop("enrollments"))


def _write_removal_report(run: Run) -> int:
    dedup_key = (
        *YEARLY_JOIN_KEY,
        "incident_id",
        "incident_date",
        "action_taken",
        "action_start",
    )
    removals_df = project(
        read_run_facts(run, DISCIPLINE_FACTS).filter(
            is_one_of("action_taken", *domains.REMOVALS)
        ),
        *dedup_key,
        "discipline_id",
        "idea",
        "duration",
    )
    student_totals_df = aggregate_by(
        explode_report_levels(last_per_key(removals_df, dedup_key, "discipline_id")),
        [*REPORTING_UNIT_KEY, "student_id"],
        idea="IF(any(idea = 'Yes'), 'Yes', 'No')",
        removals="count(*)",
        days="sum(duration)",
        incomplete="any(duration IS NULL)",
    )
    removal_length_expr = (
        f"CASE WHEN days > {SHORT_REMOVAL_DAYS} THEN 'LONG' "
        f"WHEN incomplete THEN '{MISSING}' ELSE 'SHORT' END"
    )
    report_df = aggregate_by(
        with_columns(student_totals_df, removal_length=removal_length_expr),
        [*REPORTING_UNIT_KEY, "idea", "removal_length"],
        students="count(*)",
        removals="sum(removals)",
        days="CAST(sum(days) AS decimal(20, 2))",
    )
    return store_facts(run, REMOVAL_REPORT, report_df)


def _write_staff_report(run: Run) -> int:
    dedup_key = (
        "school_year",
        "staff_id",
        "lea_id",
        "school_id",
        "classification",
        "assignment_start",
    )
    assignments_df = project(
        read_run_facts(run, STAFF_FACTS),
        *dedup_key,
        "assignment_id",
        "staff_count",
        "fte",
    )
    report_df = aggregate_by(
        explode_report_levels(last_per_key(assignments_df, dedup_key, "assignment_id")),
        [*REPORTING_UNIT_KEY, "classification"],
        staff="count(DISTINCT staff_id)",
        posts="sum(staff_count)",
        fte="CAST(coalesce(sum(fte), 0) AS decimal(18, 4))",
    )
    return store_facts(run, STAFF_REPORT, report_df)


REPORT_CHILD_COUNT = Job(
    "child_count_category_sets",
    Stage.REPORTS,
    _write_child_count_report,
    (CHILD_COUNT.job,),
)
REPORT_REMOVALS = Job(
    "removal_length_report", Stage.REPORTS, _write_removal_report, (DISCIPLINES,)
)
REPORT_STAFF = Job(
    "staff_fte_report", Stage.REPORTS, _write_staff_report, (STAFF_COUNTS,)
)


def child_count_category_sets(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Count distinct special education students by disability, environment, race, sex and age."""
    return read_run_facts(
        REPORT_CHILD_COUNT.run(spark, staging_dir, **options), CHILD_COUNT_REPORT
    )


def removal_length_report(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Count suspended and expelled students by whether their removals total more than ten days.

    A student counts under ``idea`` if they were in special education at any of their removals. Rows
    are deduplicated by student, incident, action and start date, keeping the latest record. The
    length is MISSING if a duration is unparseable and the rest total ten days or fewer.
    """
    return read_run_facts(
        REPORT_REMOVALS.run(spark, staging_dir, **options), REMOVAL_REPORT
    )


def staff_fte_report(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Report headcount, positions and full-time equivalents on the count date by classification.

    Rows are deduplicated by staff member, district, school, classification and start date, keeping
    the latest record.
    """
    return read_run_facts(REPORT_STAFF.run(spark, staging_dir, **options), STAFF_REPORT)
