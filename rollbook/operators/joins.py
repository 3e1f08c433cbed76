"""The lookup join shared by all loaders."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JoinKeys = Sequence[str] | Mapping[str, str]

# Tables keyed by one of these columns grow with the number of students.
_PERSON_LEVEL_KEYS = (
    "student_id",
    "person",
    "person_id",
    "enrollment_id",
    "fact_id",
    "address",
)


def normalize_join_keys(keys: JoinKeys) -> Mapping[str, str]:
    """Map each right-side join key column to the left-side expression it must equal."""
    return keys if isinstance(keys, Mapping) else {key: key for key in keys}


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: JoinKeys,
    how: str = "left",
    where: str | None = None,
    without: Sequence[str] = (),
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys``, adding the lookup's non-key columns.

    The first join key identifies the entity, so by default a null there matches nothing. The
    remaining keys use null-safe equality: a student enrolled without a school matches that
    student's status without a school.

    Person-level data always uses a sort-merge join, because Spark would estimate it from its
    compressed size and broadcast far too much. Other data is broadcast only if it is within Spark's
    broadcast threshold.

    Null-safe keys make Spark reshuffle ``lookup_df`` even if it was just grouped by them. Adaptive
    query execution needs that plan shape to split a hot key in ``df`` across tasks.

    Args:
        df: The left side of the join.
        lookup_df: The right side of the join. Its non-key column names must not appear in ``df``.
        keys: Shared column names, or a mapping from ``lookup_df`` columns to ``df`` expressions.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        where: An additional join condition over columns from both sides.
        without: Columns needed only by ``where``, which are dropped from the result.
        nulls_match: Whether nulls also match in the first key.
    """
    join_keys = normalize_join_keys(keys)
    entity_key = next(iter(join_keys))
    aliases = {key: f"_other_{key}" for key in join_keys}
    filtered_df = (
        lookup_df if nulls_match else lookup_df.filter(f"{entity_key} IS NOT NULL")
    )
    right_df = filtered_df.withColumnsRenamed(aliases)
    if entity_key in _PERSON_LEVEL_KEYS:
        right_df = right_df.hint("merge")
    conditions = [
        f"{left_expr} <=> {aliases[key]}" for key, left_expr in join_keys.items()
    ]
    if where:
        conditions.append(f"({where})")
    joined_df = df.join(right_df, F.expr(" AND ".join(conditions)), how)
    return joined_df.drop(*aliases.values(), *without)
