"""Value-level table reconciliation whose shuffle cost scales with mismatches, not table size.

Joining two large tables would shuffle both. Instead, mismatches are narrowed down in three steps,
and only the last shuffles full rows:

1. Compare checksums per key hash bucket. If all match, stop after a single scan.
2. Compare checksums per key within the mismatched buckets.
3. Compare the rows of the mismatched keys column by column.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.conversions import as_text
from rollbook.functions.literals import literal, quote_identifier
from rollbook.migration.extracts import EXTRACTS
from rollbook.migration.loads import migrated_table
from rollbook.operators.checksums import compare_group_checksums, row_hash, signed_union
from rollbook.operators.frames import project, union_by_name, aggregate_by
from rollbook.operators.key_filters import KeyFilter
from rollbook.plans.run import Run
from rollbook.session import run_concurrently, materialize
from rollbook.sources.folders import Folder
from rollbook.sources.warehouse import Table, Warehouse

PASS, FAIL = "PASS", "FAIL"
# Number of hash buckets, small enough for map-side aggregation and broadcasting.
KEY_RANGES = 2**16

MIGRATED_KEYS = {migrated_table(extract).name: (extract.key,) for extract in EXTRACTS}


class Comparison(NamedTuple):
    """Two tables' row counts, their number of mismatched buckets, and their ``differences``."""

    source_rows: int
    target_rows: int
    differing_ranges: int
    differences: DataFrame


def compare_tables(
    source_df: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> Comparison:
    """Compare two tables with the same columns, regardless of row order or file layout.

    Each difference has the ``key``, a ``column_name``, the ``difference`` type, and the
    ``source_value`` and ``target_value`` as strings. A row in both tables is reported as
    ``changed`` for each column that differs. Comparison is case-sensitive and null-safe. A row that
    is ``missing`` from or ``extra`` in the target is reported once, with the column name ALL.

    For duplicate keys, identical source and target rows cancel out. The first remaining rows on
    each side, in sort order, are compared, and any row count mismatch is reported once.
    """
    signed_df = signed_union(source_df, target_df)
    key_hash = row_hash(signed_df, key)
    bucket_expr = f"pmod({key_hash}, {KEY_RANGES})"
    buckets_df = materialize(compare_group_checksums(signed_df, _range=bucket_expr))
    totals = aggregate_by(
        buckets_df,
        [],
        source_rows="coalesce(sum(rows), 0)",
        target_rows="coalesce(sum(other_rows), 0)",
        differing="count_if(differs)",
    ).first()
    if not totals.differing:
        return Comparison(*totals, _find_differences(signed_df.filter("false"), key))
    diff_buckets_df = F.broadcast(buckets_df.filter("differs").select("_range"))
    candidates_df = signed_df.join(
        diff_buckets_df, F.expr(f"_range = {bucket_expr}"), "left_semi"
    )
    diff_keys_df = materialize(
        compare_group_checksums(candidates_df, _key=key_hash)
        .filter("differs")
        .select("_key")
    )
    return Comparison(
        *totals,
        _find_differences(
            KeyFilter(diff_keys_df, "_key").prune(signed_df, key_hash), key
        ),
    )


def differences_table(name: str) -> Table:
    """Return the table that stores the differences found in table ``name``."""
    return Table(f"differences_{name}")


def reconcile_tables(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    keys_by_table: Mapping[str, Sequence[str]],
    report_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Run ``compare_tables`` across two warehouses and return the differences, modifying neither.

    Args:
        spark: The Spark session.
        source_dir: The warehouse used as the source of truth.
        target_dir: The warehouse to validate.
        keys_by_table: Maps each table to compare to its key columns.
        report_dir: The warehouse that stores a ``differences_table`` per table and logs both row
            counts with PASS or FAIL. Defaults to a new one in the scratch space.
    """
    run = Run.start(spark, source_dir, report_dir)
    warehouses = [Warehouse(Folder(spark, path)) for path in (source_dir, target_dir)]

    def reconcile_table(name: str, key: Sequence[str]) -> DataFrame:
        result = compare_tables(
            *(warehouse.read(Table(name)) for warehouse in warehouses), key
        )
        diff_count = run.warehouse.replace(differences_table(name), result.differences)
        message = f"{result.source_rows} rows in the source, {result.target_rows} in the target."
        run.log.add(
            f"reconcile {name}", FAIL if diff_count else PASS, diff_count, message
        )
        return run.warehouse.read(differences_table(name))

    tasks = [partial(reconcile_table, name, key) for name, key in keys_by_table.items()]
    return dict(zip(keys_by_table, run_concurrently(spark, tasks)))


def reconcile_migrated_star(
    spark: SparkSession, source_dir: str, target_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Compare two migrations of schools, students and enrollments by id and column."""
    diffs_by_table = reconcile_tables(
        spark, source_dir, target_dir, MIGRATED_KEYS, report_dir
    )
    return union_by_name(
        diffs_by_table[migrated_table(extract).name].selectExpr(
            f"'{extract.source_table}' AS source_table",
            f"{extract.key} AS row_id",
            f"* EXCEPT ({extract.key})",
        )
        for extract in EXTRACTS
    )


def _find_differences(signed_df: DataFrame, key: Sequence[str]) -> DataFrame:
    key_cols = [quote_identifier(name) for name in key]
    dtypes = {
        name: dtype for name, dtype in signed_df.dtypes if name not in (*key, "_sign")
    }
    values_sql = ", ".join(
        as_text(quote_identifier(name), dtype) for name, dtype in dtypes.items()
    )
    values_df = project(
        signed_df,
        *key_cols,
        "_sign",
        _texts=f"CAST(array({values_sql}) AS array<string>)",
    )
    paired_df = aggregate_by(
        aggregate_by(values_df, [*key_cols, "_texts"], _surplus="sum(_sign)").filter(
            "_surplus <> 0"
        ),
        key_cols,
        _source="min(_texts) FILTER (WHERE _surplus > 0)",
        _target="min(_texts) FILTER (WHERE _surplus < 0)",
        _surplus="sum(_surplus)",
    )
    row_diff_sql = (
        "CASE WHEN _surplus > 0 THEN 'missing' WHEN _surplus < 0 THEN 'extra' END"
    )
    diff_exprs = [f"array('ALL', {row_diff_sql}, NULL, NULL)"]
    for i, name in enumerate(dtypes):
        source_value = f"_source[{i}]"
        target_value = f"_target[{i}]"
        is_changed = f"_source IS NOT NULL AND _target IS NOT NULL AND NOT {source_value} <=> {target_value}"
        diff_exprs.append(
            f"array({literal(name)}, IF({is_changed}, 'changed', NULL), {source_value}, {target_value})"
        )
    exploded_df = project(
        paired_df, *key_cols, _finding=f"explode(array({', '.join(diff_exprs)}))"
    )
    fields = ("column_name", "difference", "source_value", "target_value")
    diffs_df = project(
        exploded_df,
        *key_cols,
        **{name: f"_finding[{i}]" for i, name in enumerate(fields)},
    )
    return diffs_df.filter("difference IS NOT NULL")
