"""Tests that data quality rules are enforced before a load becomes visible to readers."""

import json
from decimal import Decimal

import pytest
from rollbook.operators.frames import create_literal_df
from rollbook.plans.run import Run
from rollbook.quality import submissions
from rollbook.quality.rules import ReferenceRule, RuleViolationError, ValueRule
from rollbook.sources.warehouse import Table
from tests.staged import (
    DIRECTORY,
    code,
    enrollment,
    parse_timestamp,
    make_organization,
    values,
)

SEATS = Table("seats", ("year",))
ROOMS = Table("rooms")
RULES = [
    ValueRule("positive", "count >= 0"),
    ReferenceRule("has_room", "room", parent="rooms", parent_key="id", where="open"),
]


def test_rule_violation_preserves_existing_partition_and_is_logged(spark, stage):
    def create_seats_df(*rows):
        return create_literal_df(spark, rows, "year int, room string, count int")

    run = Run.start(spark, stage(), rules={"seats": RULES})
    with pytest.raises(RuleViolationError, match="has_room"):
        run.warehouse.replace(SEATS, create_seats_df((2023, "a", 1)))
    assert run.warehouse.find(SEATS) is None

    room_rows = [("a", True), ("a", True), ("b", False)]
    rooms_df = create_literal_df(spark, room_rows, "id string, open boolean")
    run.warehouse.replace(ROOMS, rooms_df)
    initial_rows = [(2022, None, None), (2023, "a", 0)]
    run.warehouse.replace(SEATS, create_seats_df(*initial_rows))
    invalid_df = create_seats_df(
        (2023, "a", 5), (2023, "b", -1), (2023, "c", 1), (2023, "c", 1)
    )
    with pytest.raises(RuleViolationError):
        run.warehouse.replace(SEATS, invalid_df, {"year": [2023]})
    with pytest.raises(RuleViolationError):
        run.warehouse.append(SEATS, create_seats_df((2024, "a", -1)))
    assert values(run.warehouse.read(SEATS)) == initial_rows
    assert values(run.log.entries(), "row_count", "status", "message")[-1] == (
        3,
        "REJECTED",
        "3 of 4 rows for seats break has_room (3), positive (1).",
    )
    run.warehouse.replace(SEATS, create_seats_df(), {"year": [2023]})
    assert values(run.warehouse.read(SEATS)) == initial_rows[:1]


def test_submission_is_loaded_atomically_or_keeps_previous_rows(
    spark, stage, warehouse_dir
):
    earlier_run = {"run_datetime": parse_timestamp("2022-12-31 23:59")}
    staging_dir = stage(
        org_directory=[
            *DIRECTORY,
            make_organization("lea", "D2"),
            make_organization("school", "D3"),
        ],
        k12_enrollment=[
            enrollment(**earlier_run),
            enrollment(lea_id="d1 ", fte=Decimal(-1), school_year=1989),
            enrollment(school_id="S9"),
            enrollment(lea_id="D2", **earlier_run),
            enrollment(lea_id="D2", school_year=2050),
            enrollment(lea_id="D3", **earlier_run),
            enrollment(
                lea_id="", school_id=None, school_year=None, collection_name=" "
            ),
        ],
    )
    results_df = submissions.enforce_load_rules(
        spark, staging_dir, warehouse_dir=warehouse_dir
    )
    assert values(results_df) == [
        (None, None, 1, 0, None, "ACCEPTED", 1),
        ("D1", "SY2023 MAIN", 3, 2, 2, "REJECTED", 1),
        ("D2", "SY2023 MAIN", 2, 0, None, "ACCEPTED", 2),
        ("D3", "SY2023 MAIN", 1, 1, 6, "REJECTED", 0),
    ]
    warehouse = Run.start(spark, staging_dir, warehouse_dir).warehouse
    (rejection,) = (
        warehouse.read(submissions.REJECTED_SUBMISSIONS)
        .filter("submission LIKE '%D1%'")
        .collect()
    )
    assert rejection.violations == 2
    assert rejection.broken_rules == {
        "negative_fte": 1,
        "year_out_of_range": 1,
        "unknown_school": 1,
    }

    table = submissions.SUBMITTED_ENROLLMENTS.table
    manifest_before = warehouse.manifest(table)
    rerun_df = submissions.submit_enrollments(
        spark, staging_dir, warehouse_dir=warehouse_dir
    )
    assert values(rerun_df.drop("broken_rules")) == values(results_df)
    assert warehouse.manifest(table) == manifest_before

    resubmission_dir = stage(k12_enrollment=[enrollment(lea_id="D2", enrollment_id=9)])
    submissions.submit_enrollments(spark, resubmission_dir, warehouse_dir=warehouse_dir)
    assert values(warehouse.read(table), "enrollment_id") == [1, 7, 9]
