"""Tests that an incrementally refreshed summary matches a full rebuild."""

import random
from collections import defaultdict
from dataclasses import replace
from pathlib import Path
from statistics import mean

import pytest

from rollbook.operators.frames import create_literal_df, with_columns
from rollbook.plans.run import Run
from rollbook.reports import refreshes
from rollbook.reports.demographics import SUMMARIZE_DEMOGRAPHICS, race_ethnicity_rollup
from rollbook.reports.migrated import SUMMARIZE_ENROLLMENTS
from rollbook.sources.warehouse import BUCKET
from tests.staged import to_multiset, enrollment, make_organization, values
from tests.test_migration import SCHOOL_LINE, STUDENT_LINE, make_extract_rows

SUMMARY = replace(
    refreshes.INCREMENTAL_ENROLLMENTS, group=("school_year", "school"), max_layers=2
)
FACT_SCHEMA = "fact_id int, school_year bigint, school string, dim_student_id int, student_count bigint"
METRIC_COLUMNS = ("total_enrollments", "unique_students", "avg_student_count")
INITIAL_FACTS = [(1, 2022, "a", 1, 1), (2, 2023, "a", 1, 1), (3, 2023, "a", 1, 3)]


@pytest.fixture
def warehouse(spark, stage):
    test_warehouse = Run.start(spark, stage()).warehouse
    SUMMARY.start(test_warehouse, create_literal_df(spark, INITIAL_FACTS, FACT_SCHEMA))
    return test_warehouse


def refresh(warehouse, facts, withdrawn=()) -> list[int]:
    spark = warehouse.root.spark
    changed_ids_df = create_literal_df(
        spark, [*(fact[:1] for fact in facts), *zip(withdrawn)], "fact_id int"
    )
    return SUMMARY.refresh(
        warehouse, changed_ids_df, create_literal_df(spark, facts, FACT_SCHEMA)
    )


def cells(warehouse) -> list[tuple]:
    return values(warehouse.read(SUMMARY.table), *SUMMARY.group, *METRIC_COLUMNS)


def recompute_summary(facts) -> list[tuple]:
    groups = defaultdict(list)
    for _, year, school, student, count in facts:
        groups[year, school].append((student, count))
    summary = []
    for group, rows in groups.items():
        students, counts = (
            [value for value in column if value] for column in zip(*rows)
        )
        average = float(mean(counts)) if counts else None
        summary.append((*group, len(rows), len(set(students)), average))
    return summary


def test_random_upserts_and_deletes_match_full_rebuild(warehouse):
    rng, facts = random.Random(6), {fact[0]: fact for fact in INITIAL_FACTS}
    choices = [
        [2022, 2023, 2023, 7, 10**12],
        ["a", "b", None],
        [1, 2, 3, None],
        [1, 4, None],
    ]
    for _ in range(5):
        ids = rng.sample(range(25), 15)
        upserts = [(fact_id, *map(rng.choice, choices)) for fact_id in ids[:10]]
        refresh(warehouse, upserts, withdrawn=ids[10:])
        facts = {
            fact_id: fact for fact_id, fact in facts.items() if fact_id not in ids
        } | dict(zip(ids, upserts))
        assert to_multiset(cells(warehouse)) == to_multiset(
            recompute_summary(facts.values())
        )
    assert (
        len(warehouse.locations(SUMMARY.journal, {BUCKET: [2023]}))
        <= SUMMARY.max_layers
    )

    manifests = [
        warehouse.manifest(table) for table in (SUMMARY.table, SUMMARY.journal)
    ]
    assert refresh(warehouse, upserts, withdrawn=ids[10:]) == []
    assert [
        warehouse.manifest(table) for table in (SUMMARY.table, SUMMARY.journal)
    ] == manifests


def test_unchanged_year_partition_is_not_read_or_written(warehouse):
    tables = (SUMMARY.table, SUMMARY.journal)
    locations = {
        table: warehouse.locations(table, {BUCKET: [2022]}) for table in tables
    }
    for (partition_dir,) in locations.values():
        for file in Path(partition_dir.removeprefix("file:")).glob("*.parquet"):
            file.write_text(
                "Deliberately corrupt, so that reading this year would fail."
            )
    assert refresh(warehouse, [(4, 2023, "a", 2, 5)], withdrawn=[2]) == [2023]
    assert values(warehouse.read(SUMMARY.table, {BUCKET: [2023]}), *METRIC_COLUMNS) == [
        (2, 2, 4.0)
    ]
    assert {
        table: warehouse.locations(table, {BUCKET: [2022]}) for table in locations
    } == locations
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        cells(warehouse)


def test_failed_refresh_is_not_visible_and_retry_applies_exactly_once(warehouse):
    pending_errors = [OSError("the disk is full")]

    def fail_once(table, df):
        if pending_errors:
            raise pending_errors.pop()

    warehouse.guard(SUMMARY.name, fail_once)
    updated_fact = (1, 2023, "a", 2, 2)
    with pytest.raises(OSError):
        refresh(warehouse, [updated_fact])
    assert cells(warehouse) == recompute_summary(INITIAL_FACTS)
    assert refresh(warehouse, [updated_fact]) == [2022, 2023]
    assert cells(warehouse) == [(2023, "a", 3, 2, 2.0)]


def test_demographics_summary_refreshes_incrementally_after_rebuild(
    spark, stage, warehouse_dir
):
    staging_dir = stage(
        org_directory=[make_organization("school", "S1", state_code="ZZ")],
        k12_enrollment=[enrollment("1"), enrollment("1 "), enrollment("2")],
    )
    run = SUMMARIZE_DEMOGRAPHICS.run(spark, staging_dir, warehouse_dir=warehouse_dir)
    staged_df = run.staging.raw("k12_enrollment")

    def refresh_and_read(**changes):
        refreshes.refresh_demographics(run, **changes)
        summary_df = run.warehouse.read(refreshes.INCREMENTAL_DEMOGRAPHICS.table)
        return values(summary_df, "ethnicity", "enrollments", "students")

    assert refresh_and_read(withdrawn=staged_df.filter("enrollment_id = 1")) == [
        ("MISSING", 2, 2)
    ]
    updated_df = with_columns(staged_df.filter("enrollment_id = 2"), hispanic="true")
    assert refresh_and_read(added=updated_df) == [("MISSING", 1, 1), ("Yes", 1, 1)]
    rollup_df = race_ethnicity_rollup(spark, staging_dir, warehouse_dir=warehouse_dir)
    assert values(rollup_df, "ethnicity", "total_students") == [
        ("MISSING", 1),
        ("Yes", 1),
    ]


def test_enrollment_summary_reflects_inserts_updates_and_deletes(spark, stage):
    lines = [f"{fact_id},2023,1,7,{fact_id},1,NULL,NULL" for fact_id in (1, 2, 3)]
    rows = make_extract_rows(
        schools=[SCHOOL_LINE], students=[STUDENT_LINE], enrollments=lines
    )
    staging_dir = stage(migration_extract=rows)
    run = SUMMARIZE_ENROLLMENTS.run(spark, staging_dir)
    columns = (
        "fact_id",
        "school_year",
        "dim_school_id",
        "dim_student_id",
        "student_count",
    )

    def refresh_and_read(**changes):
        schema = ", ".join(f"{column} bigint" for column in columns)
        change_dfs = {
            name: create_literal_df(spark, facts, schema)
            for name, facts in changes.items()
        }
        refreshes.refresh_enrollment_summary(run, **change_dfs)
        summary_df = run.warehouse.read(refreshes.INCREMENTAL_ENROLLMENTS.table)
        return values(summary_df, "school_year", *METRIC_COLUMNS)

    assert refresh_and_read(added=[(4, 2023, 1, 8, None)]) == [(2023, 4, 2, 2.0)]
    updates = [(1, 2024, 1, 7, 9), (2, None, 1, 7, 2)]
    assert refresh_and_read(added=updates) == [(2023, 2, 2, 3.0), (2024, 1, 1, 9.0)]
    key_only_rows = [(fact_id, None, None, None, None) for fact_id in (1, 3)]
    assert refresh_and_read(withdrawn=key_only_rows) == [(2023, 1, 1, None)]
