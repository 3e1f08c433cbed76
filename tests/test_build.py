"""Test job ordering, run logging, resuming, input validation and the CLI."""

import pyarrow.parquet as pq
import pytest

from rollbook import cli
from rollbook.plans.build import build
from rollbook.plans.catalog import JOBS_BY_NAME
from rollbook.plans.jobs import Job, Stage, run_jobs
from rollbook.plans.run import Run
from rollbook.sources.staging import MissingColumnsError
from tests.staged import enrollment, values


def test_jobs_depend_only_on_earlier_stages():
    for jobs in JOBS_BY_NAME.values():
        assert all(
            dependency.stage < job.stage for job in jobs for dependency in job.needs
        )


def test_failed_run_is_logged_and_resumes_unfinished_jobs(spark, stage, warehouse_dir):
    started_jobs = []
    pending_errors = ["the disk is full"]

    def make_job(name, job_stage, *dependencies):
        def load(run):
            started_jobs.append(name)
            if name == "fact" and pending_errors:
                raise OSError(pending_errors.pop())
            return 5

        return Job(name, job_stage, load, dependencies)

    jobs = [
        make_job("bridge", Stage.BRIDGES),
        make_job("fact", Stage.FACTS, make_job("dim", Stage.DIMENSIONS)),
    ]
    staging = stage()
    with pytest.raises(OSError):
        run_jobs(Run.start(spark, staging, warehouse_dir, "night"), jobs)
    run = run_jobs(Run.start(spark, staging, warehouse_dir, "night"), jobs)

    assert started_jobs == ["dim", "fact", "fact", "bridge"]
    assert values(
        run.log.entries().filter("job = 'fact'"), "status", "row_count", "message"
    ) == [
        ("ERROR", None, "OSError: the disk is full"),
        ("SUCCESS", 5, None),
    ]


def test_resume_rejects_changed_settings(spark, stage, warehouse_dir):
    job = Job("dim", Stage.DIMENSIONS, lambda run: 0)
    staging = stage()
    job.run(
        spark, staging, warehouse_dir=warehouse_dir, run_id="night", school_year=2023
    )
    with pytest.raises(ValueError, match="other settings"):
        job.run(
            spark,
            staging,
            warehouse_dir=warehouse_dir,
            run_id="night",
            school_year=2024,
        )


def test_build_rejects_table_with_missing_column(spark, stage, warehouse_dir):
    staging = stage(k12_enrollment=[enrollment()])
    path = f"{staging}/k12_enrollment.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["birthdate"]), path)
    with pytest.raises(MissingColumnsError, match="k12_enrollment lacks birthdate"):
        build(spark, staging, warehouse_dir, ["load_dim_students"])


def test_build_rejects_unknown_jobs(spark, stage, warehouse_dir):
    with pytest.raises(ValueError, match="load_dim_pets"):
        build(spark, stage(), warehouse_dir, ["load_dim_pets"])


def test_cli_writes_query_result(spark, stage, tmp_path):
    staging = stage(k12_enrollment=[enrollment()] * 2)
    output = str(tmp_path / "repeats")
    assert cli.main(["query", "check_duplicate_keys", staging, "--output", output]) == 0
    assert values(spark.read.parquet(output)) == [("k12_enrollment", 1, 2, 2)]
