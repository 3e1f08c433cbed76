"""Tests for the query plan properties needed to handle large and skewed data."""

import pytest

from rollbook.facts import pupils
from rollbook.facts.races import with_best_match_race
from rollbook.facts.statuses import (
    build_status_periods,
    with_statuses_started_during_enrollment,
)
from rollbook.operators.frames import top_per_key
from rollbook.plans.catalog import NIGHTLY_JOBS
from rollbook.plans.jobs import Stage, run_jobs
from rollbook.plans.run import Run
from rollbook.quality.overlaps import audit_overlapping_enrollments
from tests.staged import make_student_row, day, enrollment


@pytest.fixture(scope="module")
def run(spark, data_dir):
    """Return a run with dimensions loaded and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    initial_run = Run.start(session, str(data_dir / "sf0.001"), school_year=2023)
    return run_jobs(initial_run, NIGHTLY_JOBS, last_stage=Stage.DIMENSIONS)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_best_match_race_uses_single_join(run, plan_of):
    assert (
        plan_of(with_best_match_race(pupils.read_enrollments(run), run)).count("Join")
        == 1
    )


def test_skewed_enrollment_key_is_split_across_tasks(spark, stage, plan_of):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    staging_dir = stage(
        person_status=[
            make_student_row("0", homeless=True, homeless_start=day("2022-09-01"))
        ]
    )
    run = Run.start(session, staging_dir)
    enrollments_df = session.range(90_000, numPartitions=8).selectExpr(
        "id",
        "string(IF(id % 3 = 0, 0, id)) AS student_id",
        "'D1' AS lea_id",
        "'S1' AS school_id",
        "DATE'2022-08-15' AS entry_date",
        "date(NULL) AS exit_date",
        "sha(string(id)) AS other_columns",
    )
    result_df = with_statuses_started_during_enrollment(
        enrollments_df, run, build_status_periods(run, "homeless")
    )
    result_df = result_df.selectExpr("count(homeless)", "max(other_columns)")
    assert result_df.collect()[0][0] == 30_000
    assert "skew=true" in plan_of(result_df)


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark, tmp_path):
    with open(tmp_path / "sparse.parquet", "wb") as file:
        file.truncate(2**30)
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    Run.start(session, str(tmp_path))
    assert session.conf.get(conf_key) == "8"
    session.conf.unset(conf_key)
    Run.start(session, str(tmp_path / "nothing"))
    Run.start(session, str(tmp_path))
    assert int(session.conf.get(conf_key)) == max(
        32, spark.sparkContext.defaultParallelism
    )


def test_codegen_huge_method_limit_is_lowered_unless_configured(spark, tmp_path):
    session = spark.newSession()
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    Run.start(session, str(tmp_path))
    assert session.conf.get(conf_key) == "8000"
    session.conf.set(conf_key, "65535")
    Run.start(session, str(tmp_path))
    assert session.conf.get(conf_key) == "65535"


def test_top_per_key_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(1_000).selectExpr("id", "id % 2 AS key")
    assert "Partial" in plan_of(top_per_key(df, ["key"], "id", 25))


def test_overlap_audit_does_not_pair_duplicates_at_same_school(spark, stage):
    duplicate_count = 60_000
    staging_dir = stage(
        k12_enrollment=[enrollment()] * duplicate_count + [enrollment(school_id="S2")]
    )
    assert audit_overlapping_enrollments(spark, staging_dir).count() == duplicate_count
