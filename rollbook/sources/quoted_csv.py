"""A splittable reader for CSV files whose quoted fields may contain line breaks.

Spark's built-in reader either treats every line as a record or reads each file in a single task.
However, a line break is inside a field if and only if an odd number of quotes precedes it in the
file. Tasks can therefore read their input splits as plain lines, and only the quote count of each
split is summed across tasks. That identifies the splits that start mid-record. Their leading lines
are shuffled to the split where the record started, and each split then assembles its own records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, StructType

from rollbook.functions.conversions import NULL_MARKER, from_text
from rollbook.functions.literals import literal, quote_identifier
from rollbook.functions.text import fully_matches
from rollbook.operators.frames import with_columns, project, union_by_name, aggregate_by
from rollbook.session import estimate_input_bytes, materialize, set_shuffle_partitions

QUOTE = literal('"')
# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
MAX_RECORD_LINES = 100_000


def unquote_field(field: str) -> str:
    """Build a SQL expression that strips a field's enclosing quotes and unescapes inner ones."""
    unescaped = (
        f"replace(substr({field}, 2, length({field}) - 2), {QUOTE} || {QUOTE}, {QUOTE})"
    )
    return f"IF(startswith({field}, {QUOTE}), {unescaped}, {field})"


def split_fields(record: str) -> str:
    """Build a SQL expression that splits a well-formed record into fields, preserving quotes."""
    regex_split = (
        f"regexp_extract_all({record} || ',', {literal(f'({FIELD_PATTERN}),')})"
    )
    return f"IF(contains({record}, {QUOTE}), {regex_split}, split({record}, ','))"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_record_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Read the UTF-8 CSV file or directory at ``path`` and cast its columns to ``schema``.

    Each file must start with a header that lists the declared columns in order. Records end with
    LF or CRLF. Only an unquoted ``NULL`` is read as null, which keeps it distinct from an empty
    string and from ``"NULL"``. Spaces and backslashes have no special meaning.

    A header mismatch, malformed quoting, a wrong field count or a value that cannot be cast fails
    the job that reads the result, and the error reports the file and line number. The same applies
    to a record longer than ``max_record_lines`` lines, which occurs when an unmatched quote turns
    the rest of a large file into a single record.
    """
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not all(isinstance(column.dataType, AtomicType) for column in columns):
        raise ValueError("CSV files cannot hold lists, maps or structs.")
    records_df = read_records(spark, path, max_record_lines)

    is_well_formed = fully_matches("record", ",".join(FIELD_PATTERN for _ in columns))
    error_message = f"it is not {len(columns)} properly quoted fields of UTF-8 text"
    fields = f"IF(is_valid_utf8(record) AND {is_well_formed}, {split_fields('record')}, {_raise_error_expr(error_message)})"
    header = ",".join(columns.names)
    matches_header = f"lower(replace(record, {QUOTE})) = {literal(header.lower())}"
    is_data = f"IF(line_no > 1 OR {matches_header}, line_no > 1, {_raise_error_expr(f'the header is not {header}')})"
    fields_df = project(records_df.filter(is_data), "file", "line_no", fields=fields)

    select_exprs = []
    for index, column in enumerate(columns):
        data_type = column.dataType.simpleString()
        value = from_text(unquote_field(f"fields[{index}]"), data_type)
        validated_value = f"coalesce({value}, {_raise_error_expr(f'{column.name} is no {data_type}')})"
        is_null = f"fields[{index}] = '{NULL_MARKER}'"
        select_exprs.append(
            f"IF({is_null}, NULL, {validated_value}) AS {quote_identifier(column.name)}"
        )
    return project(fields_df, *select_exprs)


def read_records(
    spark: SparkSession, path: str, max_record_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """Return each ``record`` without its line ending, with its ``file`` and starting ``line_no``.

    If ``max_record_lines`` is 1, every line is treated as a record regardless of quoting.
    """
    quote_count = f"octet_length(value) - octet_length(replace(value, {QUOTE}))"
    text_df = spark.read.text(path, lineSep="\n")
    set_shuffle_partitions(spark, estimate_input_bytes(text_df))
    # Materialize, because Spark may split the files differently if executors are added or removed.
    lines_df = materialize(
        project(
            text_df,
            "value",
            file="_metadata.file_path",
            split="_metadata.file_block_start",
            place="monotonically_increasing_id()",
            toggles=f"({quote_count}) % 2" if max_record_lines > 1 else "0",
        )
    )
    splits_df = materialize(_compute_split_boundaries(lines_df))
    numbered_df = with_columns(
        lines_df.join(splits_df, ["file", "split"]), line_no="place + shift"
    )
    single_line_df = project(
        numbered_df.filter("is_plain"), "file", "line_no", record="value"
    )
    records_df = union_by_name(
        [
            single_line_df,
            _assemble_records(numbered_df.filter("NOT is_plain"), max_record_lines),
        ]
    )
    trimmed_record = "left(record, length(record) - 1)"
    return with_columns(
        records_df, record=rf"IF(endswith(record, '\r'), {trimmed_record}, record)"
    )


def _compute_split_boundaries(lines_df: DataFrame) -> DataFrame:
    """Compute each split's record boundaries and the ``shift`` from ``place`` to line number.

    If a split starts mid-record, ``begun_in`` is the earlier split where that record started. The
    record ends at position ``first_toggle`` unless it continues past the split. ``is_plain`` is
    true if every line in the split is a complete record.
    """
    split_stats_df = aggregate_by(
        lines_df,
        ["file", "split"],
        size="count(*)",
        toggles="sum(toggles)",
        first_place="min(place)",
        first_toggle="min(place) FILTER (WHERE toggles = 1)",
    )
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    preceding_window = f"OVER (PARTITION BY file ORDER BY split {window_frame})"
    starts_mid_record = f"coalesce(sum(toggles) {preceding_window} % 2 = 1, false)"
    return project(
        split_stats_df,
        "file",
        "split",
        "first_toggle",
        shift=f"coalesce(sum(size) {preceding_window}, 0) + 1 - first_place",
        begun_in=f"IF({starts_mid_record}, max(IF(toggles > 0, split, NULL)) {preceding_window}, NULL)",
        is_plain=f"toggles = 0 AND NOT {starts_mid_record}",
    )


def _assemble_records(lines_df: DataFrame, max_record_lines: int) -> DataFrame:
    """Assemble records, using one shuffle to move each line to its record's starting split."""
    start_split = "IF(place > first_toggle, split, coalesce(begun_in, split))"
    assigned_df = project(
        lines_df, "file", "line_no", "toggles", "value", home=start_split
    )
    running_window = (
        "OVER (PARTITION BY home, file ORDER BY line_no ROWS UNBOUNDED PRECEDING)"
    )
    flagged_df = with_columns(
        assigned_df, opens=f"(sum(toggles) {running_window} - toggles) % 2 = 0"
    )
    numbered_df = with_columns(
        flagged_df,
        own_no="line_no",
        line_no=f"max(IF(opens, line_no, NULL)) {running_window}",
    )
    unclosed_quote_error = _raise_error_expr(
        f"a quote is still open after {max_record_lines} lines"
    )
    line = f"IF(own_no - line_no < {max_record_lines:d}, value, {unclosed_quote_error})"
    sorted_lines = f"sort_array(collect_list(struct(own_no, {line} AS line))).line"
    record = rf"array_join({sorted_lines}, '\n')"
    return aggregate_by(numbered_df, ["home", "file", "line_no"], record=record).drop(
        "home"
    )


def _raise_error_expr(message: str) -> str:
    location = "'Malformed record in ', file, ', line ', line_no"
    return f"raise_error(concat({location}, {literal(f': {message}.')}))"
