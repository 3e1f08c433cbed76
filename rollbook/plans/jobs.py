"""Job definitions and stage-by-stage execution with run logging."""

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import partial

from pyspark.sql import SparkSession

from rollbook.plans.run import Run
from rollbook.session import run_concurrently
from rollbook.sources.run_log import ERROR, SUCCESS

_MIN_JOBS_TO_MATERIALIZE = 3


class Stage(IntEnum):
    """Pipeline stages in execution order. Jobs within a stage do not read each other's tables."""

    CODES = 1
    DIMENSIONS = 2
    FACTS = 3
    BRIDGES = 4
    REPORTS = 5
    CHECKS = 6


@dataclass(frozen=True)
class Job:
    """A repeatable load.

    Attributes:
        name: The job name used on the command line and in the run log.
        stage: The stage in which the job runs.
        load: Runs the load and returns the number of rows written.
        needs: Upstream jobs from earlier stages whose tables this job reads or references.
        includes: Jobs whose work this job also performs, so they need not run separately.
        beside_facts: Whether fact jobs compute foreign keys to this job's tables without reading
            them. If so, it runs concurrently with the fact jobs instead of blocking them.
    """

    name: str
    stage: Stage
    load: Callable[[Run], int]
    needs: tuple["Job", ...] = ()
    includes: tuple["Job", ...] = ()
    beside_facts: bool = False

    def run(self, spark: SparkSession, staging_dir: str, **options) -> Run:
        """Run this job after its dependencies. See ``Run.start`` for the options."""
        return run_jobs(Run.start(spark, staging_dir, **options), [self])


def run_jobs(run: Run, jobs: Iterable[Job], last_stage: Stage = Stage.CHECKS) -> Run:
    """Run ``jobs`` and their dependencies, skipping any that this run has already completed.

    A job that runs only as a dependency loads every collection, because facts in one collection
    reference organizations and people from all of them.
    """
    requested = set(jobs)
    finished = run.log.finished_jobs()
    pending = [
        job for job in _resolve_dependencies(requested) if job.name not in finished
    ]
    if run.settings.keep_dimensions:
        pending = [
            job for job in pending if job in requested or job.stage > Stage.DIMENSIONS
        ]
    included = {included_job for job in pending for included_job in job.includes}
    pending = [
        job for job in pending if job not in included and job.stage <= last_stage
    ]
    # Rules may look up a fact's foreign keys, so all dimensions must load first if any are set.
    can_overlap = (
        any(job.stage == Stage.FACTS for job in pending) and not run.settings.rules
    )
    stage_by_job = {
        job: Stage.FACTS if job.beside_facts and can_overlap else job.stage
        for job in pending
    }
    for stage in sorted(set(stage_by_job.values())):
        stage_jobs = [job for job in pending if stage_by_job[job] == stage]
        reader_count = sum(not job.beside_facts for job in stage_jobs)
        scoped_run = run.with_shared_results(
            keeps_rows=reader_count >= _MIN_JOBS_TO_MATERIALIZE
        )
        unscoped_run = scoped_run.with_settings(collection=None)
        tasks = [
            partial(
                _run_with_logging, job, scoped_run if job in requested else unscoped_run
            )
            for job in stage_jobs
        ]
        run_concurrently(run.spark, tasks)
        if stage == Stage.CODES:
            run = run.with_current_codes()
    return run


def _resolve_dependencies(jobs: Iterable[Job]) -> list[Job]:
    resolved = {
        required_job
        for job in jobs
        for required_job in (job, *_resolve_dependencies(job.needs))
    }
    return sorted(resolved, key=lambda job: job.name)


def _run_with_logging(job: Job, run: Run) -> None:
    start_time = time.monotonic()
    try:
        row_count = job.load(run)
    except Exception as error:
        message = f"{type(error).__name__}: {error}"
        run.log.add(
            job.name, ERROR, message=message, seconds=time.monotonic() - start_time
        )
        raise
    for completed_job in (*job.includes, job):
        run.log.add(
            completed_job.name,
            SUCCESS,
            row_count,
            seconds=time.monotonic() - start_time,
        )
