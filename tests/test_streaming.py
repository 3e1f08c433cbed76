"""Tests that streaming results match batch results regardless of arrival order or interruptions."""

import os
import shutil
import time
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from rollbook.plain_sql import load_statement
from rollbook.plans.catalog import STREAMS_BY_NAME
from rollbook.plans.run import Run
from rollbook.streaming import enrollments
from rollbook.streaming.feeds import process_new_files
from tests.plain import fetch_sql_rows
from tests.staged import to_multiset, enrollment, values, write_table
from tests.tangled import write_fuzzed_staging


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("stream_enrollment_upserts", "k12_enrollment"),
        ("stream_discipline_weekly", "discipline"),
        ("stream_course_totals", "course_section"),
    ],
)
def test_files_staged_between_runs_are_processed_exactly_once(
    spark, data_dir, tmp_path, name, source
):
    stream_dir = tmp_path / "growing"
    batch_dir = write_fuzzed_staging(tmp_path, data_dir / "sf0.001", seed=3)
    source_table = pq.read_table(f"{batch_dir}/{source}.parquet").sort_by(
        [("run_datetime", "descending")]
    )
    (stream_dir / f"{source}.parquet").mkdir(parents=True)
    for static_table in ("code_crosswalk", "org_directory"):
        shutil.copy(f"{batch_dir}/{static_table}.parquet", stream_dir)
    for offsets in ([0], [150, 300], []):
        for offset in offsets:
            file = stream_dir / f"{source}.parquet" / f"from-{offset}.parquet"
            pq.write_table(source_table.slice(offset, 150), file)
            os.utime(file, (0, time.time() - offset * 86_400))
        result_df = STREAMS_BY_NAME[name](
            spark,
            str(stream_dir),
            warehouse_dir=str(tmp_path / "warehouse"),
            files_per_batch=1,
        )
    assert to_multiset(result_df.collect()) == to_multiset(
        fetch_sql_rows(batch_dir, load_statement(name))
    )
    warehouse = Run.start(spark, batch_dir, str(tmp_path / "warehouse")).warehouse
    assert (
        max(warehouse.manifest(table).batch or 0 for table in warehouse.tables()) == 2
    )


def test_batch_replayed_after_crash_is_not_double_counted(spark, stage, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    rows = [enrollment(), enrollment(" ")]
    for i in range(2):
        write_table(landing_dir / f"{i}.parquet", "k12_enrollment", rows)
    staging_dir = stage()
    warehouse_dir = str(tmp_path / "warehouse")

    def apply_and_crash(run, batch_df, batch_id):
        enrollments.apply_enrollments(run, batch_df, batch_id)
        raise OSError("power cut")

    run = Run.start(spark, staging_dir, warehouse_dir)
    target = enrollments.CURRENT_ENROLLMENTS
    with pytest.raises(Exception, match="power cut"):
        process_new_files(
            run, "k12_enrollment", target, apply_and_crash, str(landing_dir)
        )
    current_df = enrollments.stream_enrollment_upserts(
        spark, staging_dir, str(landing_dir), warehouse_dir=warehouse_dir
    )
    assert values(current_df, "deliveries") == [2]
    assert values(
        run.warehouse.read(enrollments.REJECTED_ENROLLMENTS), "student_id"
    ) == [" ", " "]


def test_single_file_backfill_is_idempotent(spark, data_dir, warehouse_dir):
    staging_dir = str(data_dir / "sf0.001")
    first, second = (
        values(
            enrollments.stream_enrollment_upserts(
                spark, staging_dir, warehouse_dir=warehouse_dir
            )
        )
        for _ in range(2)
    )
    assert first == second != []


def test_late_record_adds_one_row_until_year_partition_is_compacted(spark, stage):
    run = Run.start(
        spark, stage(k12_enrollment=[enrollment(str(n)) for n in range(50)])
    )
    staged_df = run.staging.raw("k12_enrollment")
    target = enrollments.CURRENT_ENROLLMENTS
    enrollments.apply_enrollments(run, staged_df, 0)
    (base_location,) = run.warehouse.locations(target.table)
    enrollments.apply_enrollments(run, staged_df.filter("student_id = '7'"), 1)
    assert run.warehouse.locations(target.table)[0] == base_location
    assert run.warehouse.read(target.table).count() == 51

    pre_compaction_df = target.read(run.warehouse)
    replace(target, max_layers=1).add(run.warehouse, pre_compaction_df.limit(0), 2)
    assert run.warehouse.read(target.table).count() == 50
    assert values(target.read(run.warehouse)) == values(pre_compaction_df)
