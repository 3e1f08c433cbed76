"""Test that CSV records stay intact across file splits. The malformed files are synthetic."""

import gzip
import random
from datetime import datetime
from decimal import Decimal

import pytest

from rollbook import cli
from rollbook.dimensions.people import load_dim_staff
from rollbook.migration.csv_deliveries import import_csv_tables
from rollbook.plans.run import Run
from rollbook.sources.quoted_csv import read_csv, read_records
from rollbook.sources.schemas import STAGING_TABLES
from tests.staged import day, values

SCHEMA = "id int, one string, other string"
HEADER = "id,one,other\n"
TEXT_FRAGMENTS = [*'",\n\r\\ \t', "\r\n", "NULL", "é日", '7,"a",b\n', HEADER, "x" * 90]


def format_csv_field(text: str | None) -> str:
    if text is None:
        return "NULL"
    can_omit_quotes = text not in ("", "NULL") and not set(text) & set(',"\r\n')
    return text if can_omit_quotes else '"' + text.replace('"', '""') + '"'


def make_session_with_split_size(spark, split_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    return session


@pytest.mark.parametrize(
    ("split_bytes", "line_end"), [(401, "\n"), (997, "\r\n"), (2**20, "\n")]
)
def test_arbitrary_text_round_trips_across_split_boundaries(
    spark, tmp_path, split_bytes, line_end
):
    rng = random.Random(split_bytes)

    def generate_text():
        fuzzed_text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6)))
        return rng.choice([None, "plain", fuzzed_text])

    rows = [(row_id, generate_text(), generate_text()) for row_id in range(150)]
    rows += [(row_id, "plain", "NULL") for row_id in range(150, 300)]
    rows += [(300, "line\n" * 500, '""\n' * 300), (301, "", "\r")]
    lines = [
        f"{row_id},{format_csv_field(one)},{format_csv_field(other)}"
        for row_id, one, other in rows
    ]
    parts = [
        line_end.join([HEADER[:-1], *chunk]).encode()
        for chunk in (lines[20:], lines[:20])
    ]
    (tmp_path / "large.csv").write_bytes(parts[0])
    (tmp_path / "small.csv.gz").write_bytes(gzip.compress(parts[1] + line_end.encode()))
    (tmp_path / "header only.csv").write_text("﻿" + HEADER.upper())

    session = make_session_with_split_size(spark, split_bytes)
    num_partitions = session.read.text(
        str(tmp_path / "large.csv")
    ).rdd.getNumPartitions()
    assert num_partitions > len(parts[0]) // split_bytes
    assert values(read_csv(session, str(tmp_path), SCHEMA)) == rows


def test_record_spanning_multiple_splits_keeps_line_number(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f'{HEADER}1,"a\nb\n2,c,d\n","\ne"\n3,f,g\n')
    records_df = read_records(make_session_with_split_size(spark, 4), str(tmp_path))
    _, multiline_record, last_record = values(records_df, "line_no", "record")
    assert (multiline_record, last_record) == (
        (2, '1,"a\nb\n2,c,d\n","\ne"'),
        (7, "3,f,g"),
    )


def test_values_are_cast_to_schema_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'a,b,c,d\n"2024-02-29",2024-01-02T03:04:05.000006,1.50,true\n'
    )
    df = read_csv(
        spark, str(tmp_path), "a date, b timestamp_ntz, c decimal(5,2), d boolean"
    )
    timestamp = datetime(2024, 1, 2, 3, 4, 5, 6)
    assert values(df) == [(day("2024-02-29"), timestamp, Decimal("1.5"), True)]


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (b"id,other,one\n1,a,b\n", "line 1: the header"),
        (b'id,one,other\n1,"a\n",b\n2,a\n', "line 4: it is not 3"),
        (b'id,one,other\n1,a"b"c,d\n', "line 2: it is not 3"),
        (b'id,one,other\n1,a,"b\n2,c,d\n', "line 2: it is not 3"),
        (b"id,one,other\n1,\xff,b\n", "line 2: it is not 3"),
        (b'id,one,other\n"NULL",a,b\n', "line 2: id is no int"),
        (b'id,one,other\n1,a,"b\n' + b"2,c,d\n" * 20, "line 2: a quote is still open"),
    ],
    ids=[
        "header",
        "fields",
        "stray quote",
        "open quote",
        "encoding",
        "type",
        "runaway",
    ],
)
def test_malformed_record_error_includes_file_and_line(
    spark, tmp_path, content, message
):
    (tmp_path / "bad.csv").write_bytes(content)
    with pytest.raises(Exception, match=f"bad.csv, {message}"):
        read_csv(spark, str(tmp_path), SCHEMA, max_record_lines=10).collect()


def test_failed_import_preserves_table_and_does_not_block_others(
    spark, tmp_path, warehouse_dir
):
    def write_and_import(**contents):
        for name, content in contents.items():
            (tmp_path / f"{name}.csv").write_text(HEADER + content)
        paths = {name: str(tmp_path / f"{name}.csv") for name in contents}
        import_csv_tables(spark, paths, warehouse_dir, dict.fromkeys(contents, SCHEMA))

    write_and_import(left="1,a,b\n", right="1,a,b\n")
    with pytest.raises(Exception, match="left.csv"):
        write_and_import(left="2,a,b\n3\n", right="2,a,b\n2,a,b\n")
    run = Run.start(spark, warehouse_dir, warehouse_dir)
    assert values(run.staging.as_delivered("left"), "id") == [1]
    assert values(run.staging.as_delivered("right"), "id") == [2, 2]
    has_filename_expr = "contains(message, 'left.csv') AS names_file"
    assert values(
        run.log.entries(), "job", "status", "row_count", has_filename_expr
    ) == [
        ("import_left", "ERROR", None, True),
        ("import_left", "SUCCESS", 1, None),
        ("import_right", "SUCCESS", 1, None),
        ("import_right", "SUCCESS", 2, None),
    ]


def test_jobs_read_csv_imported_via_cli(spark, stage, tmp_path):
    columns = STAGING_TABLES["staff_assignment"]
    assignment = dict(
        assignment_id="1", staff_id="e1", last_name="A\nB", record_start="2022-08-01"
    )
    record = ",".join(format_csv_field(assignment.get(column)) for column in columns)
    (tmp_path / "staff.csv").write_text(f"{','.join(columns)}\n{record}\n")
    staging = stage()
    assert (
        cli.main(
            ["import-csv", str(tmp_path / "staff.csv"), staging, "staff_assignment"]
        )
        == 0
    )
    assert values(load_dim_staff(spark, staging), "staff_id", "last_name") == [
        ("E1", "A\nB")
    ]
