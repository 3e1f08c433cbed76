"""Schemas, validation and parsing for the legacy warehouse's CSV extracts.

A line is valid (``sound``) if it has the expected fields, correct quoting, and integers where the
schema requires them. The latest valid line for each id is its ``current`` line. Lines are parsed
with regexes because Spark's CSV parser silently repairs broken quoting and drops some characters.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from rollbook.functions import conversions as convert
from rollbook.functions.text import fully_matches
from rollbook.operators.frames import with_columns, project, aggregate_by
from rollbook.operators.joins import lookup
from rollbook.sources.quoted_csv import (
    FIELD_PATTERN,
    QUOTE,
    split_fields,
    unquote_field,
)


def _field_pattern(value_pattern: str) -> str:
    return f'(?:{value_pattern}|"(?:{value_pattern})")'


_KEY_FIELD_PATTERN = _field_pattern(convert.INTEGER_PATTERN)
_NUMBER_FIELD_PATTERN = _field_pattern(
    f"{convert.INTEGER_PATTERN}|{convert.NULL_MARKER}"
)


@dataclass(frozen=True)
class Extract:
    """An exported table's schema, mapping fields to converters. The first field is the key."""

    source_table: str
    fields: Mapping[str, Callable[[str], str]]

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return next(iter(self.fields))

    def unsound_lines(self, lines_df: DataFrame) -> DataFrame:
        """Return the invalid data lines, with the first failed check as the ``reason``."""
        validation_patterns = {
            "quoting": f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+",
            "field_count": ",".join(FIELD_PATTERN for _ in self.fields),
            "bad_key": f"{_KEY_FIELD_PATTERN},(?s:.*)",
        }
        when_clauses = " ".join(
            f"WHEN NOT {fully_matches('raw_line', pattern)} THEN '{reason}'"
            for reason, pattern in validation_patterns.items()
        )
        invalid_df = self._data_lines(lines_df).filter(f"NOT {self._is_sound()}")
        return with_columns(
            invalid_df, reason=f"CASE {when_clauses} ELSE 'bad_integer' END"
        )

    def current_lines(self, lines_df: DataFrame) -> DataFrame:
        """Return the latest valid ``raw_line`` and valid line count (``sound_lines``) per id."""
        valid_df = self._data_lines(lines_df).filter(self._is_sound())
        key_expr = convert.to_whole_number(
            f"btrim(substring_index(raw_line, ',', 1), {QUOTE})"
        )
        return aggregate_by(
            with_columns(valid_df, **{self.key: key_expr}),
            [self.key],
            raw_line="max_by(raw_line, line_id)",
            sound_lines="count(*)",
        )

    def parse(self, valid_df: DataFrame) -> DataFrame:
        """Parse valid lines into typed rows. Unparseable values become null; no row is dropped."""
        raw_exprs = {
            name: unquote_field(f"fields[{i}]") for i, name in enumerate(self.fields)
        }
        typed_exprs = {name: converter(name) for name, converter in self.fields.items()}
        return project(
            project(project(valid_df, fields=split_fields("raw_line")), **raw_exprs),
            **typed_exprs,
        )

    def rows(self, lines_df: DataFrame) -> DataFrame:
        """Return the latest valid line for each id as a typed row."""
        return self.parse(self.current_lines(lines_df))

    def _data_lines(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.filter(f"source_table = '{self.source_table}' AND line_no > 1")

    def _is_sound(self) -> str:
        non_key_patterns = [
            (
                _NUMBER_FIELD_PATTERN
                if converter is convert.to_whole_number
                else FIELD_PATTERN
            )
            for converter in list(self.fields.values())[1:]
        ]
        return fully_matches(
            "raw_line", ",".join([_KEY_FIELD_PATTERN, *non_key_patterns])
        )


_RECORD_PERIOD = {
    "record_start": convert.to_timestamp,
    "record_end": convert.to_timestamp,
}

SCHOOL_EXTRACT = Extract(
    "schools",
    {
        "dim_school_id": convert.to_whole_number,
        "school_name": convert.to_text,
        "school_id": convert.to_text,
        "lea_name": convert.to_text,
        "state_code": convert.to_text,
        "school_type": convert.to_text,
        **_RECORD_PERIOD,
    },
)
STUDENT_EXTRACT = Extract(
    "students",
    {
        "dim_student_id": convert.to_whole_number,
        "student_id": convert.to_text,
        "first_name": convert.to_text,
        "last_name": convert.to_text,
        "birthdate": convert.to_date,
        "is_active": convert.to_bit,
    },
)
ENROLLMENT_EXTRACT = Extract(
    "enrollments",
    {
        "fact_id": convert.to_whole_number,
        "school_year": convert.to_whole_number,
        "dim_school_id": convert.to_whole_number,
        "dim_student_id": convert.to_whole_number,
        "student_count": convert.to_whole_number,
        "fte": partial(convert.to_decimal, precision=5, scale=2),
        **_RECORD_PERIOD,
    },
)
EXTRACTS = (SCHOOL_EXTRACT, STUDENT_EXTRACT, ENROLLMENT_EXTRACT)


def with_parent_flags(
    facts_df: DataFrame, schools_df: DataFrame, students_df: DataFrame
) -> DataFrame:
    """Add ``has_school`` and ``has_student`` to migrated enrollment facts."""
    for flag, dim_df, key in [
        ("has_school", schools_df, SCHOOL_EXTRACT.key),
        ("has_student", students_df, STUDENT_EXTRACT.key),
    ]:
        facts_df = lookup(
            facts_df, project(dim_df, key, **{flag: "true"}), [key]
        ).fillna(False, flag)
    return facts_df
