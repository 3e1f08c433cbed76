"""Point-in-time lookups that match each row at most once.

Joining rows to all periods of their key and ranking the matches is quadratic for a hot key. A
*timeline* avoids this by storing non-overlapping date segments, each with its best candidate.
``as_of_join`` then needs one join and no ranking, and a key has at most one segment per day.

Building a timeline requires sorts that are unnecessary for keys with few periods. A ``PeriodIndex``
stores those periods in one small array per key and builds timelines only for hot keys.

Periods and segments run from ``first_day`` to ``last_day``, inclusive.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook.functions.dates import FAR_FUTURE, LONG_AGO, holds
from rollbook.operators.crowds import Crowd
from rollbook.operators.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
    unpivot,
)
from rollbook.operators.joins import JoinKeys, normalize_join_keys, lookup

# Maps a period's start and end to the first and last lookup dates that match it.
RangeFunction = Callable[[str, str], tuple[str, str]]

_PERIOD_COLUMNS = ("first_day", "last_day")
_IS_NON_EMPTY_PERIOD = "first_day <= last_day"
_STARTS_PER_PAGE = 32


class Track(NamedTuple):
    """A time-varying attribute that a timeline resolves for each day.

    Attributes:
        first_day: The first day on which a row is effective.
        last_day: The last day on which a row is effective.
        candidate: The row's value. The smallest is selected; see ``rollbook.functions.ranking``.
        where: A predicate that selects the eligible rows.
    """

    first_day: str
    last_day: str
    candidate: str
    where: str = "true"


def own_days(start: str, end: str) -> tuple[str, str]:
    """Return the default lookup range, which is the period's own start and end."""
    return start, end


def build_periods(
    rows: DataFrame, keys: Sequence[str], /, **tracks: Track
) -> DataFrame:
    """Build one period per row and track in a single scan, with a candidate column per track."""
    bounds = {
        name: {
            "_first": f"IF({track.where}, {track.first_day}, NULL)",
            "_last": track.last_day,
        }
        for name, track in tracks.items()
    }
    candidates = {
        name: f"IF(_track = '{name}', {track.candidate}, NULL)"
        for name, track in tracks.items()
    }
    is_eligible = " OR ".join(
        f"({track.where} AND {track.first_day} IS NOT NULL)"
        for track in tracks.values()
    )
    unpivoted_df = unpivot(rows.filter(is_eligible), "_track", bounds, "*").dropna(
        subset="_first"
    )
    return project(
        unpivoted_df, *keys, first_day="_first", last_day="_last", **candidates
    )


def timeline(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a timeline from ``build_periods`` output, with any number of periods per key.

    A distributed aggregation first reduces a hot key's periods to a few per day. The remaining work
    for that key is roughly linear in the number of days it covers.
    """
    return _build_segments(
        _select_best_candidates(
            _split_periods(spans), [*keys, "_hinge", *_PERIOD_COLUMNS]
        ),
        keys,
    )


def started_by(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a timeline of the best candidate among periods started by each day, ended or not."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY first_day"
    running_mins = {
        track: f"min({track}) OVER ({window} ROWS UNBOUNDED PRECEDING)"
        for track in get_track_names(spans, keys)
    }
    starts_df = _select_best_candidates(spans.drop("last_day"), [*keys, "first_day"])
    last_day = f"coalesce(lead(first_day) OVER ({window}) - 1, {FAR_FUTURE})"
    return project(starts_df, *keys, "first_day", last_day=last_day, **running_mins)


def next_to_start(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a timeline of the next period to start after each day, for a single track."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY first_day"
    starts_df = _select_best_candidates(spans.drop("last_day"), [*keys, "first_day"])
    first_day = f"coalesce(lag(first_day) OVER ({window}), {LONG_AGO})"
    return with_columns(starts_df, first_day=first_day, last_day="first_day - 1")


def merge_periods(
    rows: DataFrame, keys: Sequence[str], first_day: str, last_day: str
) -> DataFrame:
    """Merge each key's overlapping or adjacent periods into a timeline (gaps and islands)."""
    spans = project(rows, *keys, first_day=first_day, last_day=last_day)
    longest_df = aggregate_by(
        spans.filter(_IS_NON_EMPTY_PERIOD),
        [*keys, "first_day"],
        last_day="max(last_day)",
    )
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY first_day ROWS BETWEEN UNBOUNDED PRECEDING"
    running_max_df = with_columns(
        longest_df, reach=f"max(last_day) OVER ({window_prefix} AND 1 PRECEDING)"
    )
    gap_count = (
        f"count_if(first_day > reach + 1) OVER ({window_prefix} AND CURRENT ROW)"
    )
    islands_df = aggregate_by(
        with_columns(running_max_df, gaps=gap_count),
        [*keys, "gaps"],
        first_day="min(first_day)",
        last_day="max(last_day)",
    )
    return islands_df.drop("gaps")


def as_of_join(
    rows: DataFrame,
    segments_df: DataFrame,
    keys: JoinKeys,
    day: str,
    how: str = "left",
    crowd: Crowd | None = None,
) -> DataFrame:
    """Join each row to the segment that matches its key and contains ``day``.

    Rows with a hot key are compared only with segments in the same date bucket. Detecting hot keys
    recomputes ``segments_df``, so pass ``crowd`` if the segments' source is cheaper to count.
    """
    join_keys = normalize_join_keys(keys)
    crowd = crowd or Crowd.among(segments_df, join_keys)
    bucketed_df = crowd.spread(segments_df, [*join_keys])
    on = crowd.probes(join_keys, day)
    return lookup(
        rows,
        bucketed_df,
        on,
        how,
        where=holds(*_PERIOD_COLUMNS, day),
        without=_PERIOD_COLUMNS,
    )


class PeriodIndex(NamedTuple):
    """Periods collected into small arrays (``lists``): one per key, or per bucket of a hot key."""

    lists: DataFrame
    keys: Sequence[str]
    tracks: Sequence[str]
    crowd: Crowd

    @classmethod
    def of(
        cls, spans: DataFrame, keys: Sequence[str], crowd: Crowd | None = None
    ) -> "PeriodIndex":
        """Build an index from ``build_periods`` output, with any number of periods per key."""
        tracks = get_track_names(spans, keys)
        crowd = crowd or Crowd.among(spans, keys)
        spans = spans.filter(f"{keys[0]} IS NOT NULL AND {_IS_NON_EMPTY_PERIOD}")
        if not crowd.is_complete:
            spans = timeline(spans, keys)
        elif crowd.hashes:
            is_hot_key = crowd.includes(keys)
            spans = union_by_name(
                [
                    spans.filter(f"NOT {is_hot_key}"),
                    timeline(spans.filter(is_hot_key), keys),
                ]
            )
        bucketed_df = crowd.spread(spans, keys)
        group_keys = [
            column
            for column in bucketed_df.columns
            if column not in (*_PERIOD_COLUMNS, *tracks)
        ]
        spans_expr = f"collect_list(struct({', '.join([*_PERIOD_COLUMNS, *tracks])}))"
        return cls(
            aggregate_by(bucketed_df, group_keys, _spans=spans_expr),
            keys,
            tracks,
            crowd,
        )

    def on(
        self, rows: DataFrame, day: str, how: str = "left", keys: JoinKeys | None = None
    ) -> DataFrame:
        """Add each track's best candidate as of ``day``. An ``inner`` join drops rows with none."""
        joined_df = lookup(
            rows,
            self.lists,
            self.crowd.probes(normalize_join_keys(keys or self.keys), day),
            how,
        )
        best_candidates = ", ".join(
            f"{_best_candidate_sql('_spans', track, '_day')} AS {track}"
            for track in self.tracks
        )
        results_expr = f"transform(array({day}), _day -> struct({best_candidates}))"
        if how == "inner":
            has_match = " OR ".join(f"won.{track} IS NOT NULL" for track in self.tracks)
            results_expr = f"filter({results_expr}, won -> {has_match})"
        # A generator runs the search once; Spark would inline a column into every downstream filter.
        return project(joined_df, "* EXCEPT (_spans)", f"inline({results_expr})")


def get_track_names(spans: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the track column names in a DataFrame of periods or segments."""
    return [
        column for column in spans.columns if column not in (*keys, *_PERIOD_COLUMNS)
    ]


def _best_candidate_sql(spans: str, track: str, day: str) -> str:
    contains_day = holds("span.first_day", "span.last_day", day)
    return (
        f"array_min(transform({spans}, span -> IF({contains_day}, span.{track}, NULL)))"
    )


def _select_best_candidates(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate_by(
        spans,
        keys,
        **{track: f"min({track})" for track in get_track_names(spans, keys)},
    )


def _split_periods(spans: DataFrame) -> DataFrame:
    """Split each period in two at the epoch day with the most trailing zero bits.

    Every pair of days can form a distinct period, but a day pairs with at most one split point per
    bit, so merging identical halves leaves each key only a few periods per day. ``_hinge`` is a
    half's endpoint at the split; halves that share it are nested intervals.
    """
    first = "unix_date(first_day)"
    last = "unix_date(last_day)"
    split_bit = f"int(log2(({first} ^ {last}) & {2**32 - 1}))"
    split_epoch_day = f"shiftleft(shiftright({last}, {split_bit}), {split_bit})"
    split_date = f"coalesce(date_from_unix_date({split_epoch_day}), first_day)"
    halves = """array(struct(first_day, _cut - 1 AS last_day, _cut - 1 AS _hinge),
        struct(_cut AS first_day, last_day, _cut AS _hinge))"""
    split_df = with_columns(
        spans.filter(_IS_NON_EMPTY_PERIOD), _cut=split_date
    ).selectExpr("* EXCEPT (first_day, last_day, _cut)", f"inline({halves})")
    return split_df.filter(_IS_NON_EMPTY_PERIOD)


def _build_segments(halves_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the best candidates at each page's period boundaries and start a segment per change."""
    tracks = get_track_names(halves_df, [*keys, "_hinge"])
    best_candidates = ", ".join(
        f"{_best_candidate_sql('spans', track, 'edge')} AS {track}" for track in tracks
    )
    boundaries = "sort_array(array_union(spans.first_day, transform(spans.last_day, last -> last + 1)))"
    steps = f"transform({boundaries}, edge -> struct(edge AS day, struct({best_candidates}) AS won))"
    changes = (
        "filter(steps, (step, place) -> NOT step.won <=> get(steps, place - 1).won)"
    )
    track_fields = ", ".join(f"step.won.{track} AS {track}" for track in tracks)
    segment = f"struct(step.day AS first_day, get(changes, place + 1).day - 1 AS last_day, {track_fields})"

    pages_df = aggregate_by(
        _paginate_periods(_trim_overlaps(halves_df.repartition(*keys), keys), keys),
        [*keys, "_page"],
        spans=f"collect_list(struct({', '.join([*_PERIOD_COLUMNS, *tracks])}))",
    )
    changes_df = project(project(pages_df, *keys, steps=steps), *keys, changes=changes)
    segments_df = changes_df.selectExpr(
        *keys, f"inline(transform(changes, (step, place) -> {segment}))"
    )
    return segments_df.filter(" OR ".join(f"{track} IS NOT NULL" for track in tracks))


def _trim_overlaps(halves_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim each half to the days not covered by a shorter half with the same ``_hinge``.

    Each half takes the best candidate among itself and its enclosing halves. Afterwards, a key has
    about one period per bit covering any given day, regardless of the original overlap.
    """
    group_keys = [*keys, "_hinge"]
    window = f"PARTITION BY {', '.join(group_keys)} ORDER BY _length DESC"
    running_mins = {
        track: f"min({track}) OVER ({window} ROWS UNBOUNDED PRECEDING)"
        for track in get_track_names(halves_df, group_keys)
    }
    with_length_df = with_columns(
        halves_df, _length="datediff(last_day, first_day) + 1"
    )
    return with_columns(
        with_columns(
            with_length_df,
            _inner=f"lead(_length, 1, 0) OVER ({window})",
            **running_mins,
        ),
        first_day="IF(first_day < _hinge, first_day, first_day + _inner)",
        last_day="IF(first_day < _hinge, last_day - _inner, last_day)",
        without=["_hinge", "_length", "_inner"],
    ).filter(_IS_NON_EMPTY_PERIOD)


def _paginate_periods(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each key's periods at a new ``_page`` every ``_STARTS_PER_PAGE`` distinct start dates."""
    partition_by = f"PARTITION BY {', '.join(keys)}"
    ranked_df = with_columns(
        spans, _start=f"dense_rank() OVER ({partition_by} ORDER BY first_day)"
    )
    page_boundary = f"IF(_start % {_STARTS_PER_PAGE} = 0, first_day, NULL)"
    paged_df = with_columns(
        ranked_df,
        _turns=f"collect_set({page_boundary}) OVER ({partition_by})",
        _page=f"int(_start div {_STARTS_PER_PAGE})",
    )
    sorted_boundaries_df = with_columns(paged_df, _turns="sort_array(_turns)")
    last_page = "size(filter(_turns, turn -> turn <= last_day))"
    pages = f"sequence(_page, IF(get(_turns, _page) <= last_day, {last_page}, _page))"
    return with_columns(
        with_columns(sorted_boundaries_df, _page=f"explode({pages})"),
        first_day="greatest(first_day, get(_turns, _page - 1))",
        last_day="least(last_day, get(_turns, _page) - 1)",
        without=["_start", "_turns"],
    )
