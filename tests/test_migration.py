"""Tests for extracts, bulk copies and exports, using synthetic malformed and edge-case data."""

import csv
import io
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from rollbook import cli
from rollbook.migration import loads
from rollbook.migration.bulk_copy import COPY_REPORT, bulk_copy_tables, to_snake_case
from rollbook.migration.exports import export_enrollments_delimited, export_table
from rollbook.migration.extracts import STUDENT_EXTRACT
from rollbook.operators.frames import create_literal_df
from rollbook.plans.run import Run
from rollbook.sources import delimited
from rollbook.sources.quoted_csv import read_csv
from rollbook.sources.schemas import get_schema_ddl
from rollbook.sources.warehouse import Table
from tests.staged import enrollment, values

SCHOOL_LINE = "1,Elm,X1,North,ZZ,Regular,2016-07-01,NULL"
STUDENT_LINE = "7,X7,Ada,Quill,2010-01-01,1"
EDGE_CASE_TEXT = st.lists(
    st.sampled_from(
        ["\\", "N", "t", "134", "054", "\t", "\n", "\r", '"', ",", " ", "ヴ", "\0"]
    ),
    max_size=6,
).map("".join)
HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, derandomize=True, phases=[Phase.generate]
)


def make_extract_rows(**lines_by_table):
    return [
        {
            "source_table": table,
            "file_name": f"{table}.csv",
            "line_no": line_no,
            "raw_line": line,
        }
        for table, lines in lines_by_table.items()
        for line_no, line in enumerate(["header", *lines], 1)
    ]


def test_malformed_lines_are_quarantined_with_first_failure_reason(spark, stage):
    reason_by_line = {
        'x,"open,1': "quoting",
        '1,a"b,1,7,1,1,NULL,NULL': "quoting",
        "": "field_count",
        "1,2023,1,7,1,1,NULL,NULL,": "field_count",
        " 1,x,1,7,1,1,NULL,NULL": "bad_key",
        "1" * 19 + ",2023,1,7,1,1,NULL,NULL": "bad_key",
        "1,null,1,7,1,1,NULL,NULL": "bad_integer",
        '"1","NULL",1,7,1,"' + '""' * 5_000 + '",soon,': None,
    }
    staging_dir = stage(
        migration_extract=make_extract_rows(enrollments=reason_by_line, other=["?"])
    )
    actual = dict(
        values(loads.quarantine_extract_lines(spark, staging_dir), "raw_line", "reason")
    )
    assert actual == {line: reason for line, reason in reason_by_line.items() if reason}


@HYPOTHESIS_SETTINGS
@given(names=st.lists(EDGE_CASE_TEXT, min_size=60, max_size=60))
def test_properly_quoted_text_round_trips(spark, names):
    def format_csv_line(student_id, name):
        buffer = io.StringIO()
        csv.writer(buffer).writerow([student_id, "X", name, "", "NULL", 1])
        return buffer.getvalue().removesuffix("\r\n")

    lines = [
        (n, "students", "s.csv", n + 2, format_csv_line(n, name))
        for n, name in enumerate(names)
    ]
    parsed_df = STUDENT_EXTRACT.rows(
        create_literal_df(spark, lines, get_schema_ddl("migration_extract"))
    )
    expected = [(n, name.strip(" ") or None, True) for n, name in enumerate(names)]
    assert values(parsed_df, "dim_student_id", "first_name", "is_active") == expected


def test_migration_isolates_orphans_and_is_idempotent(spark, stage, warehouse_dir):
    staging_dir = stage(
        migration_extract=make_extract_rows(
            schools=[SCHOOL_LINE, "4,NULL,X1,North,ZZ,Regular,NULL,NULL"],
            students=[STUDENT_LINE, "cut"],
            enrollments=["1,2023,1,7,1,1,,", "2,2023,1,7,1,1,,", "2,2023,1,8,1,1,,"],
        )
    )
    for _ in range(2):
        facts_df = loads.migrate_enrollment_extract(
            spark, staging_dir, warehouse_dir=warehouse_dir
        )
        assert values(facts_df, "fact_id") == [1]

    run = Run.start(spark, staging_dir, warehouse_dir)
    orphans_df = run.warehouse.read(loads.ORPHANS)
    assert values(orphans_df, "fact_id", "has_school", "has_student") == [
        (2, True, False)
    ]
    quarantine_df = run.warehouse.read(loads.QUARANTINE)
    assert values(quarantine_df, "file_name", "line_no") == [("students.csv", 3)]
    assert values(
        run.warehouse.read(loads.LEDGER), "source_table", "next_key", "status"
    ) == [
        ("enrollments", 2, "FAIL"),
        ("schools", 5, "PASS"),
        ("students", 8, "PASS"),
    ]
    warnings = set(values(run.log.entries().filter("status = 'WARNING'"), "message"))
    assert {"Schools without a name.", "Repeated school ids."} < warnings


def test_later_extract_is_upserted(spark, stage, warehouse_dir):
    for lines in ([STUDENT_LINE, "8,X8,Bo,Lund,NULL,0"], ["8,X8,NULL,Berg,NULL,0"]):
        staging_dir = stage(migration_extract=make_extract_rows(students=lines))
        students_df = loads.migrate_student_extract(
            spark, staging_dir, warehouse_dir=warehouse_dir
        )
    assert values(students_df, "last_name", "first_name") == [
        ("Berg", None),
        ("Quill", "Ada"),
    ]


def test_lines_are_numbered_in_order_across_file_splits(spark, tmp_path):
    files = {name: [f"{name} {i}" for i in range(300)] for name in ("a.csv", "b.csv")}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    numbered_df = delimited.read_numbered_lines(session, {"schools": str(tmp_path)})
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert values(numbered_df) == [
        (n, "schools", *line) for n, line in enumerate(expected, 1)
    ]


def test_csv_files_are_staged_via_cli_and_migrated(spark, tmp_path):
    args = ["stage-extract", str(tmp_path)]
    for name, line in {
        "schools": SCHOOL_LINE,
        "students": STUDENT_LINE,
        "enrollments": "1,2",
    }.items():
        (tmp_path / f"{name}.csv").write_text(f"header\n{line}\n")
        args += [f"--{name}", str(tmp_path / f"{name}.csv")]
    assert cli.main(args) == 0
    reconciliation_df = loads.reconcile_migration(spark, str(tmp_path))
    assert values(reconciliation_df, "unsound", "target_count") == [
        (0, 1),
        (0, 1),
        (1, 0),
    ]


def test_extract_supports_multiline_quoted_fields(spark, tmp_path):
    args = ["stage-extract", str(tmp_path), "--quoted-breaks"]
    school = SCHOOL_LINE.replace("Elm", '"Elm\nAnnex"')
    for name, line in {
        "schools": school,
        "students": STUDENT_LINE,
        "enrollments": "1,2",
    }.items():
        (tmp_path / f"{name}.csv").write_text(f"header\n{line}\n")
        args += [f"--{name}", str(tmp_path / f"{name}.csv")]
    assert cli.main(args) == 0
    schools_df = loads.migrate_school_extract(spark, str(tmp_path))
    assert values(schools_df, "school_name") == ["Elm\nAnnex"]


def test_read_csv_parses_quotes_and_null_marker(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name\n1,"Elm, ""Old"""\nNULL,NULL\n')
    df = read_csv(spark, str(tmp_path), "id int, name string")
    assert values(df) == [(None, None), (1, 'Elm, "Old"')]


@pytest.mark.parametrize("separator", [delimited.TAB, delimited.COMMA])
@HYPOTHESIS_SETTINGS
@given(texts=st.lists(st.none() | EDGE_CASE_TEXT, min_size=60, max_size=60))
def test_text_round_trips_through_delimited_lines(spark, separator, texts):
    input_rows = [
        (row_id, text, text) for row_id, text in enumerate([*texts, "\\N", ""])
    ]
    df = create_literal_df(spark, input_rows, "id int, one string, other string")
    lines_df = delimited.to_lines(df, separator)
    assert not any("\n" in line or "\r" in line for line in values(lines_df))
    assert values(delimited.from_lines(lines_df, df.schema, separator)) == input_rows


def test_export_overwrites_previous_export(spark, stage, warehouse_dir):
    for last_name in ("Early", "A\tB\\"):
        staging_dir = stage(k12_enrollment=[enrollment(last_name=last_name)])
        exported_df = export_enrollments_delimited(
            spark, staging_dir, warehouse_dir=warehouse_dir
        )
    assert values(exported_df, "last_name") == ["A\tB\\"]
    warehouse = Run.start(spark, staging_dir, warehouse_dir).warehouse
    (export_dir,) = warehouse.locations(export_table("k12_enrollment"))
    text = "".join(path.read_text() for path in Path(export_dir).glob("part-*"))
    assert text.count("\n") == 1 and "\tAda\t\\N\tA\\tB\\\\\t2012-03-04\t" in text


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("DimK12Schools", "dim_k12_schools"),
        ("LEAStatus", "lea_status"),
        ("k12_race", "k12_race"),
    ],
)
def test_table_names_become_snake_case(name, expected):
    assert to_snake_case(name) == expected


def test_bulk_copy_reports_each_table_and_is_idempotent(spark, tmp_path, warehouse_dir):
    source_table = pa.table(
        {"Last Name": ["nan", "None", "none", "nan ", None], "n": [1, 1, 2, 3, None]}
    )
    pq.write_table(source_table, tmp_path / "DimPeople.parquet")
    pq.write_table(source_table.slice(0, 0), tmp_path / "Empty.parquet")
    tables = ["Absent", "DimPeople", "Empty"]
    assert cli.main(["copy", str(tmp_path), warehouse_dir, "--tables", *tables]) == 1
    assert values(bulk_copy_tables(spark, str(tmp_path), warehouse_dir, tables)) == [
        ("absent", "ERROR", 0, 0, 0),
        ("dim_people", "SUCCESS", 5, 2, 4),
        ("empty", "SKIPPED", 0, 0, 0),
    ]
    warehouse = Run.start(spark, str(tmp_path), warehouse_dir).warehouse
    copied_rows = values(warehouse.read(Table("dim_people")))
    assert copied_rows == [(None, None), (None, 1), (None, 1), ("nan ", 3), ("none", 2)]
    assert "Absent" in values(warehouse.read(COPY_REPORT), "error")[-1]
