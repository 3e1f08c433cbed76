"""Line-level deduplication: remove blocks of lines that also appear in an earlier document.

Documents are compared by their *runs*: minimal sequences of consecutive lines that are too long to
match by chance. A line of prose is a run by itself. In lists and menus a run spans several lines,
and is rare even if each line is common. Every shared run pairs a document with the earliest one
containing it, which gives a star graph per run instead of an all-pairs comparison. Patience diff
aligns the hashes of each pair, and the aligned blocks are removed from the later document. Only
hashes are shuffled until that final step.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate, batched

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import add_columns, map_batches
from rollbook.llm.patience import find_common_blocks
from rollbook.llm.rows import (
    DOCUMENT_KEY,
    TEXT_SQL,
    tune_shuffle_partitions,
    let,
    save,
    unique_column_name,
)
from rollbook.operators.frames import project, aggregate_by
from rollbook.session import drop_materialized

_LINES = r"split(text, '\n')"


def remove_common_blocks(
    docs: DataFrame, count_col: str = "n_removed_lines", **alignment_options
) -> DataFrame:
    """Remove the lines found by ``find_common_lines`` from ``text``; count them in ``count_col``.

    Extra arguments are passed to ``find_common_lines``. No rows are dropped: a text with all its
    lines removed becomes empty. Null or empty texts and empty input are left unchanged. Other
    columns are preserved, but an existing ``count_col`` column is overwritten.
    """
    key_col = unique_column_name(docs, f"{count_col}_of")
    removed_col = unique_column_name(docs, f"{count_col}_at")
    common_lines = find_common_lines(docs, **alignment_options).toDF(
        key_col, removed_col
    )
    # The matches grow with the corpus, so don't broadcast. A hash join avoids sorting texts.
    joined = docs.join(
        common_lines.hint("shuffle_hash"), F.expr(f"{DOCUMENT_KEY} = {key_col}"), "left"
    )
    retained_lines_sql = f"transform(array_except(sequence(0, size(lines) - 1), {removed_col}), i -> lines[i])"
    deduplicated_sql = let("lines", _LINES, rf"array_join({retained_lines_sql}, '\n')")
    updates = {
        "text": F.expr(f"IF({removed_col} IS NULL, text, {deduplicated_sql})"),
        count_col: F.expr(f"bigint(coalesce(array_size({removed_col}), 0))"),
    }
    return joined.withColumns(updates).drop(key_col, removed_col)


def find_common_lines(
    docs: DataFrame, min_block_chars: int = 20, section_lines: int = 1000
) -> DataFrame:
    """Return 0-based ``line_numbers`` to remove from each ``document`` overlapping an earlier one.

    A line is flagged if and only if it is in a block of at least ``min_block_chars`` characters
    that also appears in an earlier document, regardless of frequency. Lines are compared and
    measured after trimming spaces, tabs and carriage returns, and consecutive blank lines count as
    one.

    Long texts are paired and aligned in sections of about ``section_lines`` lines. This bounds the
    work per pair without affecting results, because runs can cross section boundaries.

    Documents are ordered by id, nulls last, with ties broken by text hash. Rows with the same id
    and text are treated as one document. Null, empty and blank texts match nothing, and duplicates
    within a single document are ignored.
    """
    tune_shuffle_partitions(docs)
    sections = save(_split_into_sections(docs, max(min_block_chars, 1), section_lines))
    runs = project(sections, "section", run="explode(runs)")
    run_counts = aggregate_by(runs, ["run"], places="count(*)", source="min(section)")
    # Materialize before the join so that AQE can split partitions skewed by a very frequent run.
    shared_runs = save(run_counts.filter("places > 1").drop("places"))
    duplicate_runs = runs.join(shared_runs, "run").filter(
        "source.document < section.document"
    )
    section_pairs = (
        duplicate_runs.select("section", "source")
        .distinct()
        .join(project(sections, source="section", source_runs="runs"), "source")
        .join(sections, "section")
    )
    aligned = add_columns(
        section_pairs, "struct(runs, source_runs)", _align_sections, "places array<int>"
    )
    duplicate_lines_sql = "flatten(transform(places, place -> sequence(first_lines[place], last_lines[place])))"
    lines = project(aligned, "section.document", line=f"explode({duplicate_lines_sql})")
    common_lines = save(
        aggregate_by(lines, ["document"], line_numbers="sort_array(collect_set(line))")
    )
    drop_materialized(sections, shared_runs)
    return common_lines


def hash_minimal_blocks(text: str, min_chars: int) -> list[tuple[bytes, int, int]]:
    """Return (hash, first line, last line) for the shortest runs starting or ending at each line.

    A run has at least ``min_chars`` characters. Every line in a block of at least ``min_chars`` is
    covered by such a run within that block.
    """
    lines = text.split("\n")
    normalized_lines = []
    line_numbers = []
    for line_number, line in enumerate(lines):
        stripped = line.strip(" \t\r")
        if stripped or not normalized_lines or normalized_lines[-1]:
            normalized_lines.append(stripped)
            line_numbers.append(line_number)
    line_numbers.append(len(lines))
    offsets = list(accumulate(map(len, normalized_lines), initial=0))
    spans = set()
    for boundary, offset in enumerate(offsets):
        spans.add((boundary, bisect_left(offsets, offset + min_chars)))
        spans.add((bisect_right(offsets, offset - min_chars) - 1, boundary))
    return [
        (
            _hash_lines(normalized_lines[start:stop]),
            line_numbers[start],
            line_numbers[stop] - 1,
        )
        for start, stop in sorted(spans)
        if start >= 0 and stop < len(offsets)
    ]


def _hash_lines(lines: list[str]) -> bytes:
    return xxhash.xxh3_128_digest("\n".join(lines).encode())


def _split_into_sections(
    docs: DataFrame, min_chars: int, runs_per_section: int
) -> DataFrame:
    """Return one row per document ``section``, with its ``runs`` and their first and last lines."""

    def split_batch(batch: pa.RecordBatch) -> list[dict]:
        sections = []
        for row in batch.to_pylist():
            chunks = batched(
                hash_minimal_blocks(row["text"], min_chars), runs_per_section
            )
            for section_index, runs in enumerate(chunks):
                sections.append(
                    dict(
                        zip(
                            column_types,
                            [(row["document"], section_index), *zip(*runs)],
                        )
                    )
                )
        return sections

    texts = project(docs.filter("text <> ''"), document=DOCUMENT_KEY, text=TEXT_SQL)
    column_types = {
        "section": f"struct<document: {dict(texts.dtypes)['document']}, number: int>",
        "runs": "array<binary>",
        "first_lines": "array<int>",
        "last_lines": "array<int>",
    }
    return map_batches(
        texts, split_batch, ", ".join(map(" ".join, column_types.items()))
    ).distinct()


def _align_sections(pairs: pa.StructArray) -> list[dict]:
    return [{"places": _find_duplicate_positions(**pair)} for pair in pairs.to_pylist()]


def _find_duplicate_positions(runs: list[bytes], source_runs: list[bytes]) -> list[int]:
    """Return the indices of ``runs`` that are duplicated from ``source_runs``.

    Each alignment preserves order on both sides, so reordered blocks need additional passes.
    """
    matched, unmatched = set(), runs
    while blocks := find_common_blocks(unmatched, source_runs):
        matched.update(unmatched[index] for block in blocks for index in block)
        unmatched = [run for run in unmatched if run not in matched]
    return [index for index, run in enumerate(runs) if run in matched]
