"""Tests for value-level reconciliation and export migration with automatic table discovery."""

import json
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from rollbook import cli
from rollbook.migration.databases import TABLE_REPORT, migrate_export
from rollbook.migration.reconciliation import compare_tables, differences_table
from rollbook.operators.frames import create_literal_df, with_columns
from rollbook.plans.run import Run
from rollbook.sources.folders import Folder
from rollbook.sources.warehouse import Table, Warehouse
from tests.staged import day, values


def test_reports_single_changed_value_when_row_counts_match(spark, tmp_path):
    source_df = spark.range(100_000).selectExpr(
        "id", "string(id % 7) AS grade", "id / 8 AS fte"
    )
    copies = {
        "source": source_df,
        "same": source_df.select("fte", "id", "grade").repartition(5),
        "faulty": with_columns(source_df, grade="IF(id = 4711, 'KG', grade)"),
    }
    for name, copy_df in copies.items():
        Warehouse(Folder(spark, tmp_path / name)).replace(Table("pupils"), copy_df)
    assert compare_tables(source_df, copies["faulty"], ["id"])[:3] == (
        100_000,
        100_000,
        1,
    )

    def reconcile(target):
        warehouse_dirs = [str(tmp_path / name) for name in ("source", target)]
        return cli.main(
            [
                "reconcile",
                *warehouse_dirs,
                "pupils",
                "--key",
                "id",
                "--report",
                str(tmp_path),
            ]
        )

    assert (reconcile("same"), reconcile("faulty")) == (0, 1)
    report_run = Run.start(spark, str(tmp_path), str(tmp_path))
    differences_df = report_run.warehouse.read(differences_table("pupils"))
    assert values(differences_df) == [(4711, "grade", "changed", "0", "KG")]
    message = "100000 rows in the source, 100000 in the target."
    assert values(report_run.log.entries(), "status", "message") == [
        ("FAIL", message),
        ("PASS", message),
    ]


def test_comparison_handles_nulls_case_swapped_values_and_duplicate_keys(spark):
    schema = "id int, part string, `first name` string, last string"
    common_rows = [(None, None, "a", None), (1, "a", None, None), (1, "a", None, None)]
    source = [
        (2, None, "x", None),
        (3, "a", "Ada", ""),
        (4, "a", "p", "q"),
        (5, "a", "r", "s"),
    ]
    target = [
        (2, None, None, "x"),
        (3, "a", "ADA", None),
        (4, "a", "r", "q"),
        (5, "a", "p", "s"),
    ]
    source += [
        (6, "a", "t", "t"),
        (7, "a", "u", "u"),
        (7, "a", "u", "u"),
        (7, "a", "u", "u"),
    ]
    target += [(6, "b", "t", "t"), (7, "a", "u", "u")]
    dfs = (
        create_literal_df(spark, [*common_rows, *rows], schema)
        for rows in (source, target)
    )
    assert values(compare_tables(*dfs, ["id", "part"]).differences) == [
        (2, None, "first name", "changed", "x", None),
        (2, None, "last", "changed", None, "x"),
        (3, "a", "first name", "changed", "Ada", "ADA"),
        (3, "a", "last", "changed", "", None),
        (4, "a", "first name", "changed", "p", "r"),
        (5, "a", "first name", "changed", "r", "p"),
        (6, "a", "ALL", "missing", None, None),
        (6, "b", "ALL", "extra", None, None),
        (7, "a", "ALL", "missing", None, None),
    ]


def test_compares_arrays_and_timestamps_exactly_and_numbers_by_value(spark):
    def create_df(grades, fte, micros):
        timestamp_sql = f"TIMESTAMP_NTZ'2024-01-01 00:00:00.{micros:06}'"
        return spark.sql(
            f"SELECT 1 id, array({grades}) grades, {fte} fte, map('at', {timestamp_sql}) sent"
        )

    comparison = compare_tables(
        create_df("NULL, 'KG'", "1.5", 1), create_df("'KG', NULL", "1.500", 2), ["id"]
    )
    assert values(comparison.differences, "column_name") == ["grades", "sent"]
    empty_df = create_df("'KG'", "1", 0).filter("false")
    assert compare_tables(empty_df, empty_df, ["id"]).differences.collect() == []


def test_migrate_export_handles_unknown_empty_and_corrupt_tables(
    spark, tmp_path, warehouse_dir
):
    source = tmp_path / "export"
    (source / "Transport" / "BusRides").mkdir(parents=True)
    (source / "notes.txt").write_text("Not a schema.")
    rides = {
        "RideID": [1, 1, 2],
        "DriverName": ["None", "none", "nan"],
        "RideDate": ["2024-02-29", "2023-02-29", "2024"],
        "LeftAt": ["2024-03-01T07:30:00.1234567", None, "soon"],
        "IsLate": ["1", "0", "?"],
        "Fare": ["1.5", "None", "2"],
    }
    column_types = {
        "RideDate": "date",
        "LeftAt": "DATETIME2(7)",
        "IsLate": "bit",
        "Fare": "money",
    }
    pq.write_table(
        pa.table(rides), source / "Transport" / "BusRides" / "part-0.parquet"
    )
    pq.write_table(pa.table(rides)[:0], source / "Transport" / "K12Trips.parquet")
    for name in ("BusRides", "K12Trips"):
        (source / "Transport" / f"{name}.types.json").write_text(
            json.dumps(column_types)
        )
    # This file is deliberately corrupt.
    (source / "Transport" / "Broken.parquet").write_text("Not Parquet.")

    assert cli.main(["migrate", str(source), warehouse_dir]) == 1
    column_report_df = migrate_export(spark, str(source), warehouse_dir)

    target = Folder(spark, warehouse_dir)
    assert values(
        Warehouse(target).read(TABLE_REPORT), "table_name", "status", "rows_copied"
    ) == [
        ("transport.broken", "ERROR", 0),
        ("transport.bus_rides", "SUCCESS", 3),
        ("transport.k12_trips", "SKIPPED", 0),
    ]
    assert values(Warehouse(target / "transport").read(Table("bus_rides"))) == [
        (
            1,
            None,
            day("2024-02-29"),
            datetime(2024, 3, 1, 7, 30, 0, 123456),
            True,
            Decimal("1.5"),
        ),
        (1, "none", None, None, False, None),
        (2, None, None, None, None, Decimal(2)),
    ]
    assert values(
        column_report_df.filter("table_name = 'bus_rides'").drop(
            "schema_name", "table_name"
        )
    ) == [
        ("driver_name", "DriverName", "none", 3, 2, None, None, None),
        ("fare", "Fare", "decimal(19,4)", 3, 1, None, None, None),
        ("is_late", "IsLate", "boolean", 3, 1, 1, None, None),
        (
            "left_at",
            "LeftAt",
            "timestamp",
            3,
            2,
            None,
            day("2024-03-01"),
            day("2024-03-01"),
        ),
        (
            "ride_date",
            "RideDate",
            "date",
            3,
            2,
            None,
            day("2024-02-29"),
            day("2024-02-29"),
        ),
        ("ride_id", "RideID", "none", 3, 0, None, None, None),
    ]
    assert (
        values(
            column_report_df.filter("table_name = 'k12_trips'"),
            "rows_copied + null_values",
        )
        == [0] * 6
    )
