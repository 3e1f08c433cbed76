"""Slowly changing dimension helpers: upserts, version end-dating and surrogate key assignment.

``existing_df`` is the current dimension table, or None before the initial load.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.unknowns import UNKNOWN_KEY
from rollbook.operators.crowds import Crowd
from rollbook.operators.frames import (
    create_literal_df,
    with_columns,
    project,
    union_by_name,
)
from rollbook.operators.joins import lookup

_KEY_BUCKETS = 2**16


def find_new_rows(
    existing_df: DataFrame | None, incoming_df: DataFrame, grain: Sequence[str]
) -> DataFrame:
    """Return incoming rows that have no existing match on ``grain``."""
    if existing_df is None:
        return incoming_df
    return lookup(incoming_df, project(existing_df, *grain), grain, "left_anti")


def find_new_or_changed_rows(
    existing_df: DataFrame, incoming_df: DataFrame, grain: Sequence[str]
) -> DataFrame:
    """Return incoming rows that are new or differ from the existing rows in any column."""
    value_columns = [column for column in incoming_df.columns if column not in grain]
    if not set(value_columns) <= set(existing_df.columns):
        return incoming_df
    return find_new_rows(existing_df, incoming_df, [*grain, *value_columns])


def upsert(
    existing_df: DataFrame | None,
    incoming_df: DataFrame,
    grain: Sequence[str],
    key: str | None = None,
) -> DataFrame:
    """Merge incoming rows into the existing rows, replacing matches and inserting the rest.

    ``incoming_df`` must have one row per ``grain``. Replaced rows keep their surrogate ``key``.
    """
    if existing_df is None:
        return incoming_df
    unchanged_df = find_new_rows(incoming_df, existing_df, grain)
    if key:
        incoming_df = lookup(
            incoming_df, project(existing_df, *grain, _kept=key), grain
        )
        incoming_df = with_columns(
            incoming_df, **{key: f"coalesce(_kept, {key})"}, without=["_kept"]
        )
    return union_by_name([unchanged_df, incoming_df])


def bucket_by_entity(df: DataFrame, entity_key: str) -> list[DataFrame]:
    """Split ``df`` into hash-bucketed rows and, if there are any, hot key rows.

    The parts share no entities. The first is repartitioned by bucket, so later steps that add
    ``get_bucket_columns`` to their keys need no further shuffle. Hot keys would skew a bucket and
    are left unbucketed.
    """
    hot_keys = Crowd.among(df, [entity_key])
    is_hot_key = hot_keys.includes([entity_key])
    bucketed_df = with_columns(
        df.filter(f"NOT {is_hot_key}"), _lane=_hash_bucket_sql(entity_key)
    ).repartition("_lane")
    return [bucketed_df, df.filter(is_hot_key)] if hot_keys.hashes else [bucketed_df]


def get_bucket_columns(df: DataFrame) -> list[str]:
    """Return a list of the bucket column added by ``bucket_by_entity``, empty if it is absent."""
    return [*{"_lane"} & set(df.columns)]


def day_before_next_start(entity_key: str) -> str:
    """Return SQL for the day before the entity's next ``start_date``. Assumes one row per start."""
    return f"lead(start_date) OVER (PARTITION BY {entity_key} ORDER BY start_date) - 1"


def close_open_versions(
    versions_df: DataFrame, entity_key: str, *other_dfs: DataFrame
) -> DataFrame:
    """Set each null ``end_date`` to the day before the entity's next distinct start date.

    An entity such as a placeholder id can have any number of versions, so the window runs over the
    distinct start dates, including those in ``other_dfs``, and is joined back. Rows bucketed by
    ``bucket_by_entity`` have few versions per entity, so without ``other_dfs`` they are end-dated
    within their existing partitions.
    """
    if get_bucket_columns(versions_df) and not other_dfs:
        window = f"PARTITION BY _lane, {entity_key} ORDER BY -unix_date(start_date)"
        next_start = f"min(start_date) OVER ({window} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return with_columns(
            versions_df, end_date=f"coalesce(end_date, {next_start} - 1)"
        )
    starts_df = union_by_name(
        project(df, entity_key, "start_date") for df in (versions_df, *other_dfs)
    ).distinct()
    ends_df = with_columns(starts_df, _next_end=day_before_next_start(entity_key))
    joined_df = lookup(versions_df, ends_df, [entity_key, "start_date"])
    return with_columns(
        joined_df, end_date="coalesce(end_date, _next_end)", without=["_next_end"]
    )


def get_max_key(existing_df: DataFrame | None, key: str) -> int:
    """Return the highest key in use, or 0 if there is no positive key."""
    return (
        0
        if existing_df is None
        else existing_df.selectExpr(f"greatest(max({key}), 0)").first()[0]
    )


def assign_surrogate_keys(
    members_df: DataFrame, grain: Sequence[str], key: str, offset: int, step: int = 1
) -> DataFrame:
    """Assign unique surrogate keys, each equal to ``offset`` plus a multiple of ``step``.

    Members must be unique on ``grain``. They are hashed into buckets and numbered within each
    bucket. This avoids a single-task bottleneck and the collisions that hash keys would have in a
    large dimension, and is deterministic across task retries.
    """
    columns = ", ".join(grain)
    bucketed_df = with_columns(members_df, _lane=_hash_bucket_sql(columns))
    row_id = f"row_number() OVER (PARTITION BY _lane ORDER BY {columns}) * {_KEY_BUCKETS}L - _lane"
    return with_columns(
        bucketed_df, **{key: f"{offset}L + {step} * ({row_id})"}, without=["_lane"]
    )


def with_unknown_member(members_df: DataFrame, key: str, **labels: str) -> DataFrame:
    """Append the unknown member, which facts reference when they match no dimension row."""
    schema = ", ".join([f"{key} bigint", *(f"{column} string" for column in labels)])
    unknown_df = create_literal_df(
        members_df.sparkSession, [(UNKNOWN_KEY, *labels.values())], schema
    )
    return union_by_name([members_df, unknown_df])


def drop_unknown_member(dimension_df: DataFrame, key: str) -> DataFrame:
    """Return the dimension without its unknown member."""
    return dimension_df.filter(f"{key} <> {UNKNOWN_KEY}")


def _hash_bucket_sql(columns: str) -> str:
    return f"pmod(xxhash64({columns}), {_KEY_BUCKETS})"
