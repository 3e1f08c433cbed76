"""Counts of the stored facts that reference each collection, course code and award title."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.dimensions.staged_values import STAGED_VALUES, VALUE_TABLES
from rollbook.facts.colleges import AWARD_FACTS, AWARDS
from rollbook.facts.courses import COURSE_FACTS, COURSE_SECTIONS
from rollbook.facts.enrollments import ENROLLMENT_FACTS, ENROLLMENTS
from rollbook.facts.storage import read_run_facts
from rollbook.operators.frames import project, union_by_name, aggregate_by
from rollbook.operators.joins import lookup
from rollbook.plans.jobs import run_jobs
from rollbook.plans.run import Run

_FACT_TABLES_BY_DIMENSION = {
    "collection": ENROLLMENT_FACTS,
    "course_code": COURSE_FACTS,
    "award_title": AWARD_FACTS,
}


def load_staged_value_dimensions(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Insert new collections, course codes and award titles, and return the fact count per value."""
    jobs = [STAGED_VALUES, ENROLLMENTS, COURSE_SECTIONS, AWARDS]
    run = run_jobs(Run.start(spark, staging_dir, **options), jobs)
    return union_by_name(
        _count_value_usage(run, dimension) for dimension in _FACT_TABLES_BY_DIMENSION
    )


def _count_value_usage(run: Run, dimension: str) -> DataFrame:
    fact_counts = aggregate_by(
        read_run_facts(run, _FACT_TABLES_BY_DIMENSION[dimension]),
        [f"{dimension}_key"],
        facts="count(*)",
    )
    return project(
        lookup(
            run.warehouse.read(VALUE_TABLES[dimension]),
            fact_counts,
            {f"{dimension}_key": "member_key"},
        ),
        f"'{dimension}' AS dimension",
        "value",
        "member_key AS member_id",
        "subject",
        facts="coalesce(facts, 0)",
    )
