"""Nightly refresh of an existing warehouse, reporting fact changes from late-arriving data."""

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.counts.membership import MEMBERSHIP, stored_membership
from rollbook.counts.table import STUDENT_COUNTS
from rollbook.facts.enrollments import ENROLLMENT_FACTS, ENROLLMENTS, stored_enrollments
from rollbook.operators.frames import project, union_by_name
from rollbook.plans.jobs import run_jobs
from rollbook.plans.run import Run
from rollbook.quality.warehouse_keys import KEY_CHECK
from rollbook.session import scratch_folder

_STORED_FACT_READERS = {
    ENROLLMENTS: stored_enrollments,
    MEMBERSHIP.job: stored_membership,
}


def refresh(run: Run) -> DataFrame:
    """Refresh the enrollment and membership facts, and return the action applied to each row.

    A fact is inserted, deleted, updated or kept. Dimension members keep their keys, and the run
    fails if any stored key is null or orphaned.
    """
    snapshots = {
        job: read_facts(run) for job, read_facts in _STORED_FACT_READERS.items()
    }
    run_jobs(run, [*_STORED_FACT_READERS, KEY_CHECK])
    return union_by_name(
        _diff_snapshots(job.name, snapshots[job], read_facts(run))
        for job, read_facts in _STORED_FACT_READERS.items()
    )


def refresh_warehouse(
    spark: SparkSession, staging_dir: str, cutoff: date = date(2023, 1, 1), **options
) -> DataFrame:
    """Load the enrollments and organizations submitted before ``cutoff``, then run a refresh.

    The initial load is skipped if the warehouse already has the fact tables.
    """
    warehouse_dir = options.pop("warehouse_dir", None) or scratch_folder(spark).path
    run_id = options.pop("run_id", None) or uuid.uuid4().hex
    initial_run = Run.start(
        spark, staging_dir, warehouse_dir, f"{run_id}-first", **options
    )
    if not {ENROLLMENT_FACTS, STUDENT_COUNTS} <= set(initial_run.warehouse.tables()):
        initial_staging = initial_run.staging.sent_before(
            cutoff, ["k12_enrollment", "org_directory"]
        )
        run_jobs(replace(initial_run, staging=initial_staging), _STORED_FACT_READERS)
    return refresh(Run.start(spark, staging_dir, warehouse_dir, run_id, **options))


def _diff_snapshots(
    job_name: str, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    old_df = project(before_df, "enrollment_id", old="struct(*)")
    new_df = project(after_df, "enrollment_id", new="struct(*)")
    return project(
        old_df.join(new_df, "enrollment_id", "full"),
        f"'{job_name}' AS job",
        "enrollment_id",
        action="""CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
            WHEN old = new THEN 'kept' ELSE 'updated' END""",
        school_before="old.school_version",
        school_after="new.school_version",
    )
