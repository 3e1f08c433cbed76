"""Incremental refresh of the demographics and enrollment summaries from added and withdrawn rows."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.dimensions.organizations import SCHOOLS
from rollbook.functions.literals import literal
from rollbook.functions.text import contains
from rollbook.migration.extracts import ENROLLMENT_EXTRACT
from rollbook.operators.frames import project, union_by_name
from rollbook.operators.history import find_new_rows
from rollbook.plans.run import Run
from rollbook.reports import demographics, migrated
from rollbook.reports.running import IncrementalSummary

INCREMENTAL_DEMOGRAPHICS = IncrementalSummary(
    demographics.DEMOGRAPHICS_SUMMARY.name,
    fact_id="enrollment_id",
    group=demographics.SUMMARY_GROUP_COLUMNS,
    member="student_id",
    facts_as="enrollments",
    members_as="students",
)
INCREMENTAL_ENROLLMENTS = IncrementalSummary(
    migrated.ENROLLMENT_SUMMARY.name,
    fact_id=ENROLLMENT_EXTRACT.key,
    group=migrated.SUMMARY_GROUP,
    member="dim_student_id",
    facts_as="total_enrollments",
    members_as="unique_students",
    sums={
        "student_count_sum": "CAST(coalesce(student_count, 0) AS decimal(20))",
        "student_count_facts": "int(student_count IS NOT NULL)",
    },
    derived={
        "avg_student_count": "try_divide(double(student_count_sum), student_count_facts)"
    },
)


def refresh_demographics(
    run: Run, added: DataFrame | None = None, withdrawn: DataFrame | None = None
) -> list[int]:
    """Apply enrollment changes to the stored demographics summary and return the years written.

    Races are looked up only for the affected students, and the stored school dimension is used as
    is. If the summary was last fully rebuilt, its journal is first initialized from staging.

    Args:
        run: The run whose warehouse stores the summary. The summary need not exist yet.
        added: New or corrected rows, with the schema of the staging table ``k12_enrollment``.
        withdrawn: Rows with the ``enrollment_id`` of each enrollment to remove.
    """
    table_name = "k12_enrollment"
    added = run.staging.raw(table_name).filter("false") if added is None else added
    delta_run = run.with_staging(run.staging.narrowed([table_name], lambda df: added))
    facts = demographics.described_enrollments(
        delta_run.for_pupils_of(delta_run.staging.table(table_name))
    )
    get_all_facts = demographics.described_enrollments
    return _refresh_summary(
        run, INCREMENTAL_DEMOGRAPHICS, facts, [added, withdrawn], get_all_facts
    )


def refresh_enrollment_summary(
    run: Run, added: DataFrame | None = None, withdrawn: DataFrame | None = None
) -> list[int]:
    """Apply fact changes to the migrated enrollment summary, like ``refresh_demographics``.

    Args:
        run: The run whose warehouse stores the summary. The summary need not exist yet.
        added: New or corrected facts. A correction may also move a fact to another year.
        withdrawn: Rows with the ``fact_id`` of each fact to remove.
    """
    facts = migrated.summarized_facts(run, added)
    if added is None:
        added = facts = facts.filter("false")
    return _refresh_summary(
        run,
        INCREMENTAL_ENROLLMENTS,
        facts,
        [added, withdrawn],
        migrated.summarized_facts,
    )


def refresh_summaries(
    spark: SparkSession,
    staging_dir: str,
    cutoff: date = date(2024, 1, 1),
    withdrawn: str = "DSCP",
    withdrawn_year: int = 2024,
    **options,
) -> DataFrame:
    """Refresh the demographics summary three times and return a per-group diff for each refresh.

    The first adds enrollments submitted before ``cutoff`` or with no timestamp, and the second adds
    the rest. The third removes those in ``withdrawn_year`` whose collection name contains
    ``withdrawn``.
    """
    run = SCHOOLS.run(spark, staging_dir, **options)
    staged = run.staging.raw("k12_enrollment")
    is_late = f"(run_datetime >= {literal(cutoff)}) IS TRUE"
    is_withdrawn = (
        f"school_year = {withdrawn_year:d} AND {contains('collection_name', withdrawn)}"
    )
    changes = [
        {"added": staged.filter(f"NOT {is_late}")},
        {"added": staged.filter(is_late)},
        {"withdrawn": staged.filter(is_withdrawn)},
    ]
    diffs = []
    for refresh_no, change in enumerate(changes, 1):
        before = run.warehouse.find(INCREMENTAL_DEMOGRAPHICS.table)
        refresh_demographics(run, **change)
        after = run.warehouse.read(INCREMENTAL_DEMOGRAPHICS.table)
        diffs.append(
            _diff_snapshots(
                refresh_no, after.filter("false") if before is None else before, after
            )
        )
    return union_by_name(diffs)


def _refresh_summary(
    run: Run,
    summary: IncrementalSummary,
    facts: DataFrame,
    changes: list[DataFrame | None],
    get_all_facts: Callable[[Run], DataFrame],
) -> list[int]:
    changed_ids = union_by_name(
        df.select(summary.fact_id) for df in changes if df is not None
    )
    if summary.has_journal(run.warehouse):
        return summary.refresh(run.warehouse, changed_ids, facts)
    if run.warehouse.has(summary.table):
        facts = union_by_name(
            [find_new_rows(changed_ids, get_all_facts(run), [summary.fact_id]), facts]
        )
    return summary.start(run.warehouse, facts)


def _diff_snapshots(refresh_no: int, before: DataFrame, after: DataFrame) -> DataFrame:
    group_key = f"struct({', '.join(demographics.SUMMARY_GROUP_COLUMNS)})"
    counts = "struct(enrollments, students)"
    old = project(before, cell=group_key, old=counts)
    new = project(after, cell=group_key, new=counts)
    return project(
        old.join(new, "cell", "full"),
        f"{refresh_no} AS refresh_no",
        "cell.*",
        action="""CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
            WHEN old = new THEN 'kept' ELSE 'updated' END""",
        enrollments="coalesce(new.enrollments, 0)",
        students="coalesce(new.students, 0)",
    )
