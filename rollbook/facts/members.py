"""Point-in-time lookups of person and organization dimension versions for fact rows.

Each lookup reads a stored dimension and adds ``<role>_key``, which is -1 if unmatched, and for most
roles ``<role>_version``, the version's start date.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from rollbook.dimensions.directory import read_org_versions
from rollbook.dimensions.generated import GENERATED_DIMENSIONS
from rollbook.dimensions.organizations import AGENCIES, DISTRICTS, SCHOOLS
from rollbook.dimensions.people import STUDENTS, read_people
from rollbook.facts.agency import agency_versions
from rollbook.functions.dates import FAR_FUTURE, LONG_AGO
from rollbook.functions.ranking import earliest, latest
from rollbook.functions.unknowns import or_unknown
from rollbook.operators.crowds import Crowd
from rollbook.operators.frames import with_columns, project, aggregate_by
from rollbook.operators.joins import lookup
from rollbook.operators.timelines import (
    PeriodIndex,
    RangeFunction,
    Track,
    as_of_join,
    own_days,
    build_periods,
)
from rollbook.plans.run import Run
from rollbook.session import run_concurrently

STUDENT_FACT_DIMENSIONS = (AGENCIES, DISTRICTS, SCHOOLS, STUDENTS, GENERATED_DIMENSIONS)

_RANK = ("start_date", "source_id")
_VERSION = {"key": "person_key", "start": "start_date"}
# When a person's versions overlap on a date, the one that minimizes this struct is selected.
LATEST_VERSION = latest(*_RANK, **_VERSION)


def build_facts_with_prefetch(
    run: Run, build_facts: Callable[[Run], DataFrame], *kinds: str
) -> DataFrame:
    """Return ``build_facts(run)``, running the small dimension profiling jobs concurrently."""
    skew_checks = [partial(crowded_organizations, kind=kind) for kind in kinds]
    steps = [build_facts, crowded_people, agency_versions, *skew_checks]
    return run_concurrently(run.spark, [partial(step, run) for step in steps])[0]


def crowded_people(run: Run, role: str = "student") -> Crowd:
    """Return the skewed person keys (those with very many versions) for ``role``."""
    return run.once(
        ("crowd", role), lambda: Crowd.among(read_people(run, role), ["person"])
    )


def crowded_organizations(run: Run, kind: str) -> Crowd:
    """Return the skewed organization keys (those with very many versions) for ``kind``."""
    return run.once(
        ("crowd", kind), lambda: Crowd.among(read_org_versions(run, kind), ["org_id"])
    )


def with_student(
    df: DataFrame,
    run: Run,
    as_of_date: str,
    how: str = "left",
    reach: RangeFunction = own_days,
    role: str = "student",
) -> DataFrame:
    """Add the latest version of each row's ``person`` that is valid on ``as_of_date``."""
    valid_track = Track(*reach("start_date", run.closed("end_date")), LATEST_VERSION)
    index = _get_version_index(run, role, _holding=valid_track)
    return with_version(index.on(df, as_of_date, how), "_holding", index.tracks)


def with_student_until(
    df: DataFrame, run: Run, as_of_date: str, open_end: str
) -> DataFrame:
    """Like ``with_student``, but open-ended versions expire on each row's ``open_end``."""
    index = _get_version_index(
        run,
        "student",
        _holding=Track(
            "start_date", f"coalesce(end_date, {FAR_FUTURE})", LATEST_VERSION
        ),
        _ended=Track("start_date", "end_date", LATEST_VERSION),
    )
    version = f"IF({as_of_date} <= {open_end}, _holding, _ended)"
    return with_version(index.on(df, as_of_date), version, index.tracks)


def with_version(df: DataFrame, version: str, tracks: Sequence[str]) -> DataFrame:
    """Extract the student key and start date from ``version`` and drop the ``tracks`` columns."""
    key = or_unknown(f"{version}.key")
    start = f"{version}.start"
    return with_columns(df, student_key=key, student_version=start, without=tracks)


def with_student_by_exact_period(enrollments: DataFrame, run: Run) -> DataFrame:
    """Inner join enrollments to student versions on person and exact start and end dates."""
    versions = project(
        read_people(run, "student"),
        "person",
        "start_date",
        "end_date",
        student_key="person_key",
        student_version="start_date",
    )
    join_keys = {
        "person": "person",
        "start_date": "entry_date",
        "end_date": "exit_date",
    }
    return lookup(enrollments, versions, join_keys, "inner")


def with_student_or_earliest(df: DataFrame, run: Run, as_of_date: str) -> DataFrame:
    """Like ``with_student``, but fall back to the person's earliest version, in a single join."""
    sentinel_date = f"{LONG_AGO} - 1"
    index = _get_version_index(
        run,
        "student",
        _holding=Track("start_date", run.closed("end_date"), LATEST_VERSION),
        _earliest=Track(sentinel_date, FAR_FUTURE, earliest(*_RANK, **_VERSION)),
    )
    joined = index.on(df, f"coalesce({as_of_date}, {sentinel_date})")
    return with_version(joined, "coalesce(_holding, _earliest)", index.tracks)


def with_organization(
    df: DataFrame,
    run: Run,
    kind: str,
    as_of_date: str,
    *,
    role: str | None = None,
    org_id: str | None = None,
    else_on: str | None = None,
    **extra_columns: str,
) -> DataFrame:
    """Add the organization version valid on ``as_of_date``, or else on the date ``else_on``.

    ``role`` defaults to ``kind``, and ``org_id`` to the column ``<kind>_id``. ``extra_columns``
    maps output names to additional columns to select from the version.
    """
    role = role or kind
    extra_fields = "".join(
        f", {column} AS {name}" for name, column in extra_columns.items()
    )
    versions = project(
        read_org_versions(run, kind),
        "org_id",
        first_day="start_date",
        last_day=run.closed("end_date"),
        _version=f"struct(org_key, start_date{extra_fields})",
    )
    join_key = {"org_id": org_id or f"{kind}_id"}
    skewed_keys = crowded_organizations(run, kind)
    joined, version = (
        as_of_join(df, versions, join_key, as_of_date, crowd=skewed_keys),
        "_version",
    )
    if else_on:
        joined = joined.withColumnRenamed("_version", "_first_choice")
        joined = as_of_join(joined, versions, join_key, else_on, crowd=skewed_keys)
        version = "coalesce(_first_choice, _version)"
    columns = {
        f"{role}_key": or_unknown(f"{version}.org_key"),
        f"{role}_version": f"{version}.start_date",
        **{name: f"{version}.{name}" for name in extra_columns},
    }
    return with_columns(joined, **columns, without=["_version", "_first_choice"])


def fill_with_earliest_organization(
    df: DataFrame, run: Run, kind: str, role: str, org_id: str
) -> DataFrame:
    """Fall back to the organization's earliest version where the ``role`` lookup had no match."""
    earliest_versions = aggregate_by(
        read_org_versions(run, kind),
        ["org_id"],
        _key="min_by(org_key, start_date)",
        _start="min(start_date)",
    )
    columns = {
        f"{role}_key": or_unknown(f"IF({role}_version IS NULL, _key, {role}_key)"),
        f"{role}_version": f"coalesce({role}_version, _start)",
    }
    return with_columns(
        lookup(df, earliest_versions, {"org_id": org_id}),
        **columns,
        without=["_key", "_start"],
    )


def with_district_and_school(df: DataFrame, run: Run, as_of_date: str) -> DataFrame:
    """Add the versions of ``lea_id`` and ``school_id`` that are valid on ``as_of_date``."""
    return with_organization(
        with_organization(df, run, "lea", as_of_date), run, "school", as_of_date
    )


def _get_version_index(run: Run, role: str, **tracks: Track) -> PeriodIndex:
    cache_key = ("versions", role, run.horizon, *tracks.items())

    def build_index() -> PeriodIndex:
        versions = run.recent(read_people(run, role), "end_date", "person_id")
        periods = build_periods(versions, ["person"], **tracks)
        index = PeriodIndex.of(periods, ["person"], crowded_people(run, role))
        return index._replace(lists=run.reuse(cache_key, index.lists))

    return run.once(cache_key, build_index)
