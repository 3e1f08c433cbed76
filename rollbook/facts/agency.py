"""Look up the state agency version by date alone, since staged rows have no agency id."""

from functools import partial

from pyspark.sql import DataFrame, Row

from rollbook.dimensions.directory import read_org_versions
from rollbook.functions.dates import holds
from rollbook.functions.ranking import latest
from rollbook.functions.unknowns import or_unknown
from rollbook.operators.frames import with_columns, project
from rollbook.operators.joins import lookup
from rollbook.operators.timelines import (
    RangeFunction,
    Track,
    own_days,
    build_periods,
    timeline,
)
from rollbook.plans.run import Run

INLINE_VERSION_LIMIT = 24


def with_agency(
    df: DataFrame,
    run: Run,
    date_expr: str,
    how: str = "left",
    reach: RangeFunction = own_days,
) -> DataFrame:
    """Add ``sea_key``, the key of the latest agency version in effect on ``date_expr``.

    Unmatched rows get -1, or are dropped if ``how`` is ``inner``. Up to ``INLINE_VERSION_LIMIT``
    versions are inlined in the query plan as literals; beyond that, a join is used.
    """
    versions_df, collected_versions = agency_versions(run, reach)
    if 0 < len(collected_versions) <= INLINE_VERSION_LIMIT:
        return _inline(df, collected_versions, date_expr, how)
    return _join(df, versions_df, date_expr, how)


def agency_versions(
    run: Run, reach: RangeFunction = own_days
) -> tuple[DataFrame, list[Row]]:
    """Return the versions with their lookup date ranges, and the first few collected as a list."""
    date_range = reach("start_date", run.closed("end_date"))
    return run.once(("agency", *date_range), partial(_read_versions, run, *date_range))


def _read_versions(run: Run, first: str, last: str) -> tuple[DataFrame, list[Row]]:
    versions_df = project(
        read_org_versions(run, "sea"),
        version=latest("start_date", "source_id", key="org_key"),
        since=first,
        until=last,
    ).filter("since <= until")
    epoch_days_df = with_columns(
        versions_df, since="unix_date(since)", until="unix_date(until)"
    )
    return versions_df, epoch_days_df.orderBy("version").take(INLINE_VERSION_LIMIT + 1)


def _inline(df: DataFrame, versions: list[Row], date_expr: str, how: str) -> DataFrame:
    df = with_columns(df, _day=f"unix_date({date_expr})")
    if how == "inner":
        # Merge ranges to minimize filter comparisons: Spark copies the date expression into each.
        range_conditions = (
            holds(str(start), str(end), "_day")
            for start, end in _merge_date_ranges(versions)
        )
        df = df.filter(" OR ".join(range_conditions))
    when_clauses = " ".join(
        f"WHEN {holds(str(start), str(end), '_day')} THEN {version.key}L"
        for version, start, end in versions
    )
    return with_columns(
        df, sea_key=or_unknown(f"CASE {when_clauses} END"), without=["_day"]
    )


def _merge_date_ranges(versions: list[Row]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent version date ranges. The result is usually a single range."""
    merged_ranges: list[tuple[int, int]] = []
    for start, end in sorted((version.since, version.until) for version in versions):
        if merged_ranges and start <= merged_ranges[-1][1] + 1:
            start, previous_end = merged_ranges.pop()
            end = max(end, previous_end)
        merged_ranges.append((start, end))
    return merged_ranges


def _join(df: DataFrame, versions_df: DataFrame, date_expr: str, how: str) -> DataFrame:
    """Build a daily lookup of the effective version, one year at a time, and equi-join on date."""
    yearly_df = with_columns(
        versions_df, year="explode(sequence(year(since), year(until)))"
    )
    yearly_track = Track(
        "greatest(since, make_date(year, 1, 1))",
        "least(until, make_date(year, 12, 31))",
        "version",
    )
    segments_df = timeline(
        build_periods(yearly_df, ["year"], sea_key=yearly_track), ["year"]
    )
    daily_keys_df = project(
        segments_df, sea_key="sea_key.key", day="explode(sequence(first_day, last_day))"
    )
    return with_columns(
        lookup(df, daily_keys_df, {"day": date_expr}, how),
        sea_key=or_unknown("sea_key"),
    )
