"""Fact and student counts by district role and regional unit, across the student fact tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.dimensions.directory import read_org_versions
from rollbook.facts import courses, discipline, enrollments, programs
from rollbook.functions.unknowns import UNKNOWN_KEY
from rollbook.operators.frames import project, union_by_name, aggregate_by, unpivot
from rollbook.operators.joins import lookup
from rollbook.plans.jobs import Job, Stage
from rollbook.plans.run import Run
from rollbook.reports.levels import with_repeated_id
from rollbook.session import drop_materialized, materialize
from rollbook.sources.warehouse import Table

ROLE_REPORT = Table("report_district_roles")

_FACT_TABLES_BY_JOB = {
    enrollments.ENROLLMENTS: enrollments.ENROLLMENT_FACTS,
    programs.PROGRAMS: programs.PROGRAM_FACTS,
    courses.COURSE_SECTIONS: courses.COURSE_FACTS,
    programs.SPECIAL_EDUCATION: programs.SPECIAL_ED_FACTS,
    discipline.SECLUSIONS: discipline.SECLUSION_FACTS,
}
_KEY_COLUMNS_BY_ROLE = {
    "accountability": "lea_key",
    **{
        role: f"{role}_lea_key"
        for role in ("attendance", "funding", "graduation", "iep")
    },
    "ieu": "ieu_key",
}


def aggregate_by_role(students_df: DataFrame, job_names: Sequence[str]) -> DataFrame:
    """Count ``facts`` and distinct ``students`` by job, year, role and ``org_key``.

    ``students_df`` has one fact count column per job. Most students have one row per year and can
    be summed directly, so only those with multiple rows are grouped by id for deduplication.
    """
    columns_by_role = {
        role: {"org_key": key} for role, key in _KEY_COLUMNS_BY_ROLE.items()
    }
    group_columns = ["school_year", "role", "org_key"]
    fact_aggs = {job: f"sum({job})" for job in job_names}
    partial_counts_df = aggregate_by(
        unpivot(with_repeated_id(students_df), "role", columns_by_role, "*"),
        [*group_columns, "repeated_id"],
        **fact_aggs,
        **{
            f"in_{job}": f"count_if({job} > 0 AND student_id IS NOT NULL)"
            for job in job_names
        },
    )
    student_aggs = {
        f"in_{job}": f"sum(IF(repeated_id IS NULL, in_{job}, least(in_{job}, 1)))"
        for job in job_names
    }
    totals_df = aggregate_by(
        partial_counts_df, group_columns, **fact_aggs, **student_aggs
    )
    columns_by_job = {job: {"facts": job, "students": f"in_{job}"} for job in job_names}
    return unpivot(totals_df, "job", columns_by_job, *group_columns).filter("facts > 0")


def _write_report(run: Run) -> int:
    """Write the report, aggregating by student before unpivoting roles and joining org ids last."""
    facts_df = union_by_name(
        project(
            run.warehouse.read(table),
            "student_id",
            *_KEY_COLUMNS_BY_ROLE.values(),
            job=f"'{job.name}'",
            school_year=f"nullif(school_year_key, {UNKNOWN_KEY})",
        )
        for job, table in _FACT_TABLES_BY_JOB.items()
    )
    count_aggs = {
        job.name: f"count_if(job = '{job.name}')" for job in _FACT_TABLES_BY_JOB
    }
    students_df = materialize(
        aggregate_by(
            facts_df,
            ["student_id", "school_year", *_KEY_COLUMNS_BY_ROLE.values()],
            **count_aggs,
        )
    )
    role_counts_df = aggregate_by_role(students_df, list(count_aggs))
    versions_df = union_by_name(
        project(
            read_org_versions(run, kind),
            "org_key",
            "org_id",
            "start_date",
            kind=f"'{kind}'",
        )
        for kind in ("lea", "ieu")
    )
    report_df = project(
        lookup(
            role_counts_df,
            versions_df,
            {"org_key": "org_key", "kind": "IF(role = 'ieu', role, 'lea')"},
        ),
        "job",
        "school_year",
        "role",
        "org_id",
        "start_date AS org_version",
        "facts",
        "students",
    )
    row_count = run.warehouse.replace(ROLE_REPORT, report_df)
    drop_materialized(students_df)
    return row_count


REPORT_ROLES = Job(
    "district_role_report", Stage.REPORTS, _write_report, tuple(_FACT_TABLES_BY_JOB)
)


def district_role_report(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Count facts and students for each district in each role, and for each regional unit.

    Facts with no organization version for a role are grouped under a null id, so each role's
    counts sum to the total number of facts.
    """
    return REPORT_ROLES.run(spark, staging_dir, **options).warehouse.read(ROLE_REPORT)
