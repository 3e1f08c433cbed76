"""Generate fuzzed staging tables: deliberately corrupted test data that still fits the schemas.

Sample rows are remapped to a small set of students, schools and dates. This produces duplicate
keys, overlapping, nested and inverted date ranges, frequent ties and many dates on or next to a
boundary.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from rollbook.sources.schemas import STAGING_TABLES, row_id
from tests.staged import write_staging

_ROWS_PER_TABLE = 400
_NON_NULL_COLUMNS = {"org_kind", "program_kind", "record_kind"}
_BOUNDARY_DATES = [
    date(year, month, 1) for year in (2021, 2022, 2023) for month in (3, 7, 10, 12)
]
_COMMON_DATES = [
    boundary + timedelta(offset)
    for boundary in _BOUNDARY_DATES
    for offset in (-1, 0, 1)
]
_RARE_DATES = [
    date(1900, 1, 1),
    date(2026, 12, 31),
    date(2027, 1, 1),
    date(9999, 12, 31),
]
_DISTRICTS = ["D1", "D1", "d1 ", "D2", ""]
_CHOICES_BY_COLUMN = {
    "student_id": ["1", "1 ", " 1", "a2", "A2", "3", "4", "5", "9999999999", ""],
    "staff_id": ["E1", "e1", "E2", ""],
    "school_id": ["S1", "S1", "s1", "S2", ""],
    "institution_id": ["C1", "c1", "C2", "C9"],
    "incident_id": ["I1", "i1", "I2", ""],
    "first_name": ["Åsa", "åSA ", "Åsa", "Bo", ""],
    "middle_name": ["", " ", None, None, None, "M"],
    "last_name": ["Lund", "LUND"],
    "birthdate": [date(2008, 2, 29)] * 6
    + [date(1891, 6, 1), date(1900, 1, 1), date(2022, 9, 1)],
    "school_year": [2022, 2023] * 8 + [2025, 2204],
    "collection_name": ["SY2023 Main"] * 4
    + ["sy2023 main ", "SY2022 Dscp", "a/b=%*", ""],
    "term": ["FA", "fa ", "SP"],
    "diploma_type": ["STD", "hon", "??", None],
    "number_secluded": [0, 2, -1],
    "parent_id": _DISTRICTS,
    "prior_id": ["S1", "S2", "S3", "S4", "S9", None],
    "lea_id": _DISTRICTS,
    "lea_attendance_id": _DISTRICTS,
    "lea_funding_id": _DISTRICTS,
    "lea_iep_id": _DISTRICTS,
}
_ORG_PREFIXES = {"lea": "D", "school": "S", "ps_institution": "C"}


def write_fuzzed_staging(staging_dir: Path, sample_dir: Path, seed: int = 1) -> str:
    """Write fuzzed staging tables derived from the tables in ``sample_dir``."""
    rng = random.Random(seed)
    tables = {
        name: pq.read_table(sample_dir / f"{name}.parquet").to_pylist()
        for name in STAGING_TABLES
    }
    for name in tables.keys() - {"code_crosswalk", "migration_extract"}:
        rng.seed(f"{seed} {name}")
        ids = rng.sample(range(-_ROWS_PER_TABLE, _ROWS_PER_TABLE), _ROWS_PER_TABLE)
        sampled_rows = rng.choices(tables[name], k=_ROWS_PER_TABLE)
        tables[name] = [
            {**_fuzz_row(rng, name, row), row_id(name): new_id}
            for row, new_id in zip(sampled_rows, ids)
        ]
    rng.seed(seed)
    for record in tables["ps_academic_record"][::2]:
        enrollment = rng.choice(tables["ps_enrollment"])
        record.update(
            {column: enrollment[column] for column in record.keys() & enrollment.keys()}
        )
    return write_staging(staging_dir, **tables)


def _fuzz_row(rng: random.Random, table: str, row: dict) -> dict:
    fuzzed_row = {}
    for column, field in STAGING_TABLES[table].items():
        value = row[column]
        if column in _CHOICES_BY_COLUMN:
            value = rng.choice(_CHOICES_BY_COLUMN[column])
        elif column == "org_id":
            value = _ORG_PREFIXES.get(row["org_kind"], "S") + rng.choice("11234")
        elif field.data_type == "boolean":
            value = rng.random() < 0.6
        elif field.data_type == "date":
            value = _pick_random_date(rng, column)
        elif field.data_type == "timestamp_ntz":
            value = _pick_random_date(rng, column)
            value = value and datetime.combine(value, time(rng.choice([0, 23])))
        elif field.data_type.startswith("array") and value:
            value = [_randomize_dates(rng, element) for element in value * 2]
        fuzzed_row[column] = (
            None if column not in _NON_NULL_COLUMNS and rng.random() < 0.03 else value
        )
    return fuzzed_row


def _pick_random_date(rng: random.Random, column: str) -> date | None:
    if ("end" in column or "exit" in column) and rng.random() < 0.3:
        return None
    return rng.choice(_RARE_DATES if rng.random() < 0.04 else _COMMON_DATES)


def _randomize_dates(rng: random.Random, element):
    if rng.random() < 0.05:
        return None
    if not isinstance(element, dict):
        return element
    return {
        name: _pick_random_date(rng, name) if name.endswith("_date") else value
        for name, value in element.items()
    }
