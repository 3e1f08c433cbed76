"""Order-independent checksums for comparing two DataFrames without a join.

A group's checksum is the sum of its row hashes. It is independent of row order and partitioning,
counts duplicate rows, and lets Spark partially aggregate within each task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.conversions import as_text
from rollbook.functions.literals import quote_identifier
from rollbook.operators.frames import with_columns, project, aggregate_by


def signed_union(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union both sides in common types, with ``_sign`` 1 for left rows and -1 for right rows."""
    return with_columns(left_df, _sign="1").unionByName(
        with_columns(right_df, _sign="-1")
    )


def row_hash(df: DataFrame, columns: Sequence[str]) -> str:
    """Return SQL for a 64-bit hash of ``columns`` that is sensitive to null positions."""
    dtypes, hash_inputs = dict(df.dtypes), []
    for name in columns:
        is_nested = "<" in dtypes[name]
        value = (
            as_text(quote_identifier(name), dtypes[name])
            if is_nested
            else quote_identifier(name)
        )
        hash_inputs += [f"isnull({quote_identifier(name)})", value]
    return f"xxhash64({', '.join(hash_inputs)})"


def compare_group_checksums(signed: DataFrame, /, **groups: str) -> DataFrame:
    """Compare the two sides of a ``signed_union`` by group.

    Returns the row counts (``rows``, ``other_rows``) and a ``differs`` flag for each group.
    """
    hash_expr = row_hash(signed, [name for name in signed.columns if name != "_sign"])
    return aggregate_by(
        project(signed, "_sign", _digest=f"CAST({hash_expr} AS decimal(24))", **groups),
        list(groups),
        rows="count_if(_sign > 0)",
        other_rows="count_if(_sign < 0)",
        differs="sum(_sign) <> 0 OR sum(IF(_sign > 0, _digest, -_digest)) <> 0",
    )
