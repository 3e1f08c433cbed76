"""Helpers for building small test staging tables. All people and organizations are fictional."""

from collections import Counter
from datetime import date, datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.sources.schemas import STAGING_TABLES, get_schema_ddl, row_id

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat


def code(domain, input_code, output_code, year=2023, use=None):
    return {
        "school_year": year,
        "table_name": domain,
        "table_filter": use,
        "input_code": input_code,
        "output_code": output_code,
    }


def make_organization(kind, org_id, start="2015-07-01", **values):
    row = {
        "org_kind": kind,
        "org_id": org_id,
        "record_start": parse_timestamp(start),
        "school_year": 2023,
    }
    return {**row, "collection_name": "SY2023 Directory", **values}


def make_student_row(student_id="1", **values):
    """Build a row for any student table with the default school, year and collection."""
    row = {
        "student_id": student_id,
        "lea_id": "D1",
        "school_id": "S1",
        "school_year": 2023,
    }
    return {**row, "collection_name": "SY2023 Main", **values}


def enrollment(student_id="1", entry="2022-08-15", exit=None, **values):
    row = {
        "first_name": "Ada",
        "last_name": "Quill",
        "birthdate": day("2012-03-04"),
        "sex": "F",
        "grade_level": "05",
        "entry_date": entry and day(entry),
        "exit_date": exit and day(exit),
        "record_start": entry and parse_timestamp(entry),
    }
    return make_student_row(student_id, **{**row, **values})


CROSSWALK = [
    *(code("RefSex", "F", "Female", year) for year in (2022, 2023, 2024)),
    *(code("RefGradeLevel", "05", "05", year, "000100") for year in (2022, 2023, 2024)),
    code("RefRace", "WH", "White"),
    code("RefRace", "AS", "Asian"),
    code("RefIDEADisabilityType", "AU", "Autism"),
    code("RefIDEADisabilityType", "SP", "Speech"),
]
DIRECTORY = [
    make_organization("sea", "SEA"),
    make_organization("lea", "D1"),
    make_organization("school", "S1", parent_id="D1"),
]


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(get_schema_ddl(table)))


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet with the table's schema. Row IDs default to the 1-based position."""
    rows_with_ids = [{row_id(table): i, **row} for i, row in enumerate(rows, 1)]
    pq.write_table(pa.Table.from_pylist(rows_with_ids, arrow_schema(table)), path)


def write_staging(staging_dir: Path, **tables: list[dict]) -> str:
    """Write all staging tables. Omitted tables are empty, except the crosswalk and directory."""
    tables = {"code_crosswalk": CROSSWALK, "org_directory": DIRECTORY, **tables}
    for name in STAGING_TABLES:
        write_table(staging_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(staging_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted rows as tuples, or as scalars if only one column is selected."""
    selected_df = df.selectExpr(*columns or ["*"])
    sorted_rows = selected_df.orderBy(*range(1, len(selected_df.columns) + 1)).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in sorted_rows]


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison, rounding floats to 9 places."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )
