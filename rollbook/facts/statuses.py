"""Look up student statuses and programs that are active on a date or start during an enrollment.

A lookup adds one struct column per track, null if there is no match. Each struct contains the
selected row's ``start`` and ``flag``, plus any extra fields defined on the track.
"""

from pyspark.sql import DataFrame

from rollbook import domains
from rollbook.facts.pupils import COLLECTION_JOIN_KEY
from rollbook.functions.dates import FAR_FUTURE, holds
from rollbook.functions.ranking import best_entry, latest
from rollbook.functions.unknowns import as_word
from rollbook.operators.crosswalk import Code
from rollbook.operators.frames import (
    with_columns,
    first_per_key,
    project,
    union_by_name,
    aggregate_by,
)
from rollbook.operators.joins import lookup
from rollbook.operators.timelines import (
    PeriodIndex,
    RangeFunction,
    Track,
    own_days,
    build_periods,
)
from rollbook.plans.run import Run
from rollbook.sources.staging import ENROLLMENT_KEY

# Fields that a program track must include so its codes can be translated after the lookup.
DISABILITY_COLUMNS = {"disabilities": "disabilities", "school_year": "school_year"}
PROGRAM_TYPE_COLUMNS = {"program_type": "program_type", "school_year": "school_year"}


def read_program_participations(run: Run, kind: str) -> DataFrame:
    """Read the staged participation records for one program kind."""
    return run.staging.table("program_participation").filter(f"program_kind = '{kind}'")


def make_status_track(
    run: Run,
    status: str,
    where: str = "true",
    reach: RangeFunction = own_days,
    **extra_fields: str,
) -> Track:
    """Create a track that selects the periods of ``status`` from status rows."""
    start = f"{status}_start"
    candidate = latest(start, "status_id", start=start, flag=status, **extra_fields)
    return Track(*reach(start, run.closed(f"{status}_end")), candidate, where)


def make_program_track(
    run: Run,
    kind: str,
    where: str = "true",
    reach: RangeFunction = own_days,
    **extra_fields: str,
) -> Track:
    """Create a track for one program kind. Its ``flag`` is the special education indicator."""
    candidate = latest(
        "begin_date",
        "participation_id",
        start="begin_date",
        flag="idea_indicator",
        **extra_fields,
    )
    date_range = reach("begin_date", run.closed("end_date"))
    return Track(*date_range, candidate, f"program_kind = '{kind}' AND {where}")


def build_status_periods(run: Run, *statuses: str, **tracks: Track) -> DataFrame:
    """Build periods by enrollment key for ``statuses`` and any ``make_status_track`` tracks."""
    default_tracks = {status: make_status_track(run, status) for status in statuses}
    return build_periods(
        run.staging.table("person_status"), ENROLLMENT_KEY, **default_tracks, **tracks
    )


def build_program_periods(run: Run, **tracks: Track) -> DataFrame:
    """Build periods by enrollment key for each ``make_program_track`` track."""
    return build_periods(
        run.staging.table("program_participation"), ENROLLMENT_KEY, **tracks
    )


def with_statuses_as_of(
    df: DataFrame, as_of_date: str, *periods: DataFrame
) -> DataFrame:
    """Add each track's top-ranked period that contains ``as_of_date``, using a single join."""
    return PeriodIndex.of(union_by_name(periods), ENROLLMENT_KEY).on(df, as_of_date)


def with_statuses_started_during_enrollment(
    enrollments: DataFrame, run: Run, *periods: DataFrame
) -> DataFrame:
    """Add each track's top-ranked period starting during the enrollment, ignoring earlier ones."""
    recent_periods = run.recent(union_by_name(periods), "first_day")
    index = PeriodIndex.of(
        with_columns(recent_periods, last_day=FAR_FUTURE), ENROLLMENT_KEY
    )
    filtered_tracks = {
        track: f"IF({track}.start >= entry_date, {track}, NULL)"
        for track in index.tracks
    }
    return with_columns(
        index.on(enrollments, run.closed("exit_date")), **filtered_tracks
    )


def convert_flags_to_labels(df: DataFrame, *tracks: str) -> DataFrame:
    """Replace each track column with its flag's label: Yes, No or MISSING."""
    return with_columns(df, **{track: as_word(f"{track}.flag") for track in tracks})


def with_same_record_statuses(
    enrollments: DataFrame, run: Run, *columns: str
) -> DataFrame:
    """Add ``columns`` from the first status row in the same source record as the enrollment."""
    join_keys = (*COLLECTION_JOIN_KEY, "record_start")
    staged = run.in_collection().staging.table("person_status")
    statuses = project(staged, *join_keys, "status_id", *columns)
    return lookup(
        enrollments,
        first_per_key(statuses, join_keys, "status_id").drop("status_id"),
        join_keys,
    )


def with_latest_statuses(df: DataFrame, run: Run, *flags: str) -> DataFrame:
    """Add ``flags`` as labels from the latest status row per enrollment key and collection."""
    rank_struct = latest("record_start", "status_id", **{flag: flag for flag in flags})
    staged = run.in_collection().staging.table("person_status")
    joined = lookup(
        df,
        aggregate_by(staged, COLLECTION_JOIN_KEY, _newest=f"min({rank_struct})"),
        COLLECTION_JOIN_KEY,
    )
    labels = {flag: as_word(f"_newest.{flag}") for flag in flags}
    return with_columns(joined, **labels, without=["_newest"])


def with_latest_idea(df: DataFrame, run: Run) -> DataFrame:
    """Add the ``idea`` label from the latest special education record per key and collection."""
    latest_idea = aggregate_by(
        read_program_participations(run.in_collection(), "special_ed"),
        COLLECTION_JOIN_KEY,
        idea=f"min_by(idea_indicator, {latest('begin_date', 'participation_id')})",
    )
    return with_columns(
        lookup(df, latest_idea, COLLECTION_JOIN_KEY), idea=as_word("idea")
    )


def primary_disability(disabilities: str, as_of_date: str, open_end: str) -> str:
    """Return the top-ranked primary entry of ``disabilities`` that is valid on ``as_of_date``."""
    is_active = holds(
        "entry.start_date", f"coalesce(entry.end_date, {open_end})", as_of_date
    )
    return best_entry(disabilities, f"entry.is_primary AND {is_active}")


def with_disability_type(
    df: DataFrame, run: Run, as_of_date: str, open_end: str
) -> DataFrame:
    """Add the primary disability type. The ``idea`` track must include ``DISABILITY_COLUMNS``."""
    source = f"{primary_disability('idea.disabilities', as_of_date, open_end)}.disability_type"
    return run.codes.standardize(
        df, disability_type=Code(source, domains.DISABILITY_TYPE, "idea.school_year")
    )
