"""Tests for table profiles, the data dictionary and the validation report."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook.migration.bulk_copy import bulk_copy_tables
from rollbook.operators.frames import create_literal_df
from rollbook.plans.run import Run
from rollbook.quality.profiles import data_dictionary, profile_tables
from rollbook.quality.validation import (
    REPORT_FOLDER,
    summarize_results,
    validation_report,
)
from rollbook.sources.schemas import STAGING_TABLES
from tests.staged import enrollment, values


@pytest.fixture(scope="module")
def sample(data_dir):
    sample_dir = data_dir / "sf0.01"
    return str(sample_dir), {
        name: pq.read_table(sample_dir / f"{name}.parquet") for name in STAGING_TABLES
    }


def test_profiles_match_pyarrow_counts(spark, sample):
    sample_dir, tables = sample
    expected = [("assessment_result", False, None, None, None, None)]
    for name, table in tables.items():
        null_counts = [column.null_count for column in table.columns]
        expected.append(
            (
                name,
                True,
                len(table),
                len(null_counts),
                null_counts.count(0),
                sum(null_counts),
            )
        )
    assert values(profile_tables(spark, sample_dir)) == sorted(expected)


def test_bulk_copy_metrics_match_pyarrow_counts(spark, sample):
    sample_dir, tables = sample
    expected = []
    for name, table in tables.items():
        cells = [value for column in table.columns for value in column.to_pylist()]
        sentinel_count = cells.count("nan") + cells.count("None")
        expected.append(
            (
                name,
                "SUCCESS",
                len(table),
                sentinel_count,
                sentinel_count + cells.count(None),
            )
        )
    assert values(bulk_copy_tables(spark, sample_dir)) == sorted(expected)


def test_data_dictionary_describes_every_staged_column(spark, sample):
    sample_dir, tables = sample
    dictionary_df = data_dictionary(spark, sample_dir)
    assert values(dictionary_df, "table_name", "position", "column_name") == sorted(
        (name, *column)
        for name in tables
        for column in enumerate(tables[name].column_names, 1)
    )
    assert all(text.endswith(".") for text in values(dictionary_df, "description"))
    assert {"array", "decimal(5,2)", "timestamp_ntz"} < set(
        values(dictionary_df, "data_type")
    )


def test_profile_reports_missing_columns(spark, stage, warehouse_dir):
    staging_dir = stage()
    path = f"{staging_dir}/discipline.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["duration"]), path)
    profiles_df = profile_tables(
        spark, staging_dir, ["discipline"], warehouse_dir=warehouse_dir
    )
    assert values(profiles_df) == [("discipline", True, 0, 20, 20, 0)]
    log_df = Run.start(spark, staging_dir, warehouse_dir).log.entries()
    assert values(log_df, "message") == ["discipline lacks duration."]


@pytest.mark.parametrize(
    ("failed", "verdict"), [(0, "PASS"), (1, "PASS_WITH_MINOR_ISSUES"), (2, "FAIL")]
)
def test_one_failure_is_tolerated_per_ten_passed_tests(spark, failed, verdict):
    results = [("keys", "PASS")] * 19 + [("keys", "FAIL")] * failed
    summary_df = summarize_results(
        create_literal_df(spark, results, "category string, status string")
    )
    assert values(summary_df, "category", "verdict") == [
        ("ALL", verdict),
        ("keys", verdict),
    ]


def test_validation_report_is_written_as_single_json_file(spark, stage, warehouse_dir):
    staging_dir = stage(
        k12_enrollment=[enrollment(school_id="S9"), enrollment("", school_id="S9")]
    )
    validation_report(spark, staging_dir, warehouse_dir=warehouse_dir)
    (path,) = Path(warehouse_dir, REPORT_FOLDER).glob("*.json")
    report = json.loads(path.read_text())
    summary = report["validation_summary"]
    assert (
        summary.items()
        >= {"passed": 3, "failed": 1, "warnings": 1, "skipped": 20}.items()
    )
    assert len(report["category_summary"]) == 5
    assert [test for test in report["test_results"] if test["status"] == "FAIL"] == [
        {
            "category": "schools",
            "name": "k12_enrollment has no unknown schools",
            "expected": 0,
            "actual": 2,
            "status": "FAIL",
        }
    ]
