"""Serialization and parsing of delimited text files.

Exports use the text format of bulk loaders such as PostgreSQL's ``COPY``: no header, ``\\N`` for
null, and backslash escapes. Unlike quoted CSV, it distinguishes null, the empty string and the
literal ``\\N``, and a row is always one line, so large files can be read in parallel.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.functions.literals import literal
from rollbook.operators.frames import with_columns, project, union_by_name, aggregate_by
from rollbook.sources.quoted_csv import MAX_RECORD_LINES, read_records

TAB, COMMA = "\t", ","

_NULL_MARKER = r"\N"
_BACKSLASH, _BACKSLASH_IN_OCTAL = "\\", r"\134"
_CONTROL_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
_ESCAPES = {TAB: _CONTROL_ESCAPES, COMMA: {**_CONTROL_ESCAPES, COMMA: r"\054"}}


def to_lines(df: DataFrame, separator: str = TAB) -> DataFrame:
    """Serialize each row as one delimited line. All columns must have primitive types."""
    escapes = {_BACKSLASH: _BACKSLASH * 2, **_get_escapes(separator)}
    fields = [
        (
            _apply_replacements(f"`{name}`", escapes)
            if dtype == "string"
            else f"string(`{name}`)"
        )
        for name, dtype in df.dtypes
    ]
    line = f"array_join(array({', '.join(fields)}), {literal(separator)}, {literal(_NULL_MARKER)})"
    return project(df, value=line)


def from_lines(lines: DataFrame, schema: StructType, separator: str = TAB) -> DataFrame:
    """Parse lines produced by ``to_lines`` into rows with the given schema."""
    # Replace escaped backslashes with a placeholder first, so they cannot start another escape.
    unescapes = {
        _BACKSLASH * 2: _BACKSLASH_IN_OCTAL,
        **{escape: character for character, escape in _get_escapes(separator).items()},
        _BACKSLASH_IN_OCTAL: _BACKSLASH,
    }
    columns = []
    for index, field in enumerate(schema):
        text = f"nullif(fields[{index}], {literal(_NULL_MARKER)})"
        dtype = field.dataType.simpleString()
        value = (
            _apply_replacements(text, unescapes)
            if dtype == "string"
            else f"CAST({text} AS {dtype})"
        )
        columns.append(f"{value} AS `{field.name}`")
    return project(
        project(lines, fields=f"split(value, {literal(separator)})"), *columns
    )


def read_numbered_lines(
    spark: SparkSession, paths: Mapping[str, str], multiline: bool = False
) -> DataFrame:
    """Read possibly malformed files, keyed by source table, as ``migration_extract`` rows.

    Each line becomes a row, so an unbalanced quote corrupts only that row. With ``multiline``, a
    record with quoted line breaks becomes a single row instead. Line ids follow file name order;
    only the per-file line counts are summed across tasks.
    """
    max_lines = MAX_RECORD_LINES if multiline else 1
    lines = union_by_name(
        with_columns(
            read_records(spark, path, max_lines), source_table=literal(source_table)
        )
        for source_table, path in paths.items()
    )
    file_offsets = with_columns(
        aggregate_by(lines, ["source_table", "file"], size="max(line_no)"),
        before="sum(size) OVER (ORDER BY source_table, file) - size",
    )
    return project(
        lines.join(file_offsets, ["source_table", "file"]),
        line_id="before + line_no",
        source_table="source_table",
        file_name="substring_index(file, '/', -1)",
        line_no="int(line_no)",
        raw_line="record",
    )


def _get_escapes(separator: str) -> dict[str, str]:
    if separator not in _ESCAPES:
        raise ValueError(f"The separator must be a tab or a comma, not {separator!r}.")
    return _ESCAPES[separator]


def _apply_replacements(text: str, replacements: Mapping[str, str]) -> str:
    for old, new in replacements.items():
        text = f"replace({text}, {literal(old)}, {literal(new)})"
    return text
