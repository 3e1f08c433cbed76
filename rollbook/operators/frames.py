"""DataFrame helpers for applying SQL expressions and selecting rows per key."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.literals import Value, literal, literals


def with_columns(
    rows: DataFrame, /, *, without: Collection[str] = (), **columns: str
) -> DataFrame:
    """Add or replace ``columns`` and drop those in ``without``, in a single projection.

    New and replaced columns come last. All expressions are evaluated against the input columns.
    """
    excluded = [name for name in rows.columns if name in columns or name in without]
    return project(
        rows, f"* EXCEPT ({', '.join(excluded)})" if excluded else "*", **columns
    )


def project(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` columns, followed by the computed ``columns``."""
    return rows.selectExpr(
        *kept, *(f"{sql} AS {name}" for name, sql in columns.items())
    )


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``. With no keys, return exactly one row."""
    columns = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return rows.groupBy(*keys).agg(*columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Value]], schema: str
) -> DataFrame:
    """Create a small DataFrame from SQL literals, so that no Python worker is needed."""
    structs = ", ".join(f"struct({literals(row)})" for row in rows)
    return spark.sql(
        f"SELECT inline(CAST(array({structs}) AS array<struct<{schema}>>))"
    )


def unpivot(
    rows: DataFrame, label: str, cases: Mapping[str, Mapping[str, str]], *kept: str
) -> DataFrame:
    """Unpivot to one row per case: the ``kept`` columns, the case name as ``label``, its values."""
    structs = []
    for name, values in cases.items():
        fields = ", ".join(f"{sql} AS {column}" for column, sql in values.items())
        structs.append(f"struct({literal(name)} AS {label}, {fields})")
    return rows.selectExpr(*kept, f"inline(array({', '.join(structs)}))")


def distinct_years(rows: DataFrame) -> list[int]:
    """Return the sorted distinct school years in staged rows. Their 16-bit type bounds the list."""
    return (
        aggregate_by(rows, [], years="sort_array(collect_set(school_year))")
        .first()
        .years
    )


def first_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the smallest ``order_by`` value for each key.

    Unlike a ranking window, this aggregate shuffles only one row per key and partition.
    """
    return _select_per_key(rows, keys, "min_by", order_by)


def last_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the largest ``order_by`` value for each key."""
    return _select_per_key(rows, keys, "max_by", order_by)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, with a 1-based ``position``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark reduces each
    partition to its own top rows before the shuffle.
    """
    position = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    return with_columns(rows, position=position).filter(f"position <= {limit:d}")


def _select_per_key(
    rows: DataFrame, keys: Sequence[str], agg_func: str, order_by: str
) -> DataFrame:
    value_columns = ", ".join(column for column in rows.columns if column not in keys)
    selected_df = aggregate_by(
        rows, keys, picked=f"{agg_func}(struct({value_columns}), {order_by})"
    )
    return selected_df.selectExpr(*keys, "picked.*")
