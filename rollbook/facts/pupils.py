"""Prepare enrollments for fact tables and match events to their enrollments."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook import domains
from rollbook.dimensions.people import person, read_people
from rollbook.facts.members import (
    LATEST_VERSION,
    crowded_people,
    with_student_until,
    with_version,
)
from rollbook.functions.dates import overlaps
from rollbook.functions.ranking import latest
from rollbook.functions.unknowns import or_missing
from rollbook.operators.crosswalk import Code
from rollbook.operators.crowds import Crowd
from rollbook.operators.frames import with_columns, project, union_by_name
from rollbook.operators.joins import lookup
from rollbook.operators.timelines import (
    PeriodIndex,
    Track,
    merge_periods,
    build_periods,
)
from rollbook.plans.run import Run
from rollbook.session import run_concurrently
from rollbook.sources.staging import ENROLLMENT_KEY

YEARLY_JOIN_KEY = (*ENROLLMENT_KEY, "school_year")
COLLECTION_JOIN_KEY = (*ENROLLMENT_KEY, "collection_name")

# Columns that other facts inherit from their matching enrollment.
STUDENT_DETAIL_COLUMNS = (
    "enrollment_id",
    "person",
    "birthdate",
    "sex",
    "grade_level",
    "hispanic",
)


def read_enrollments(run: Run) -> DataFrame:
    """Read all staged enrollments, add ``person``, and standardize the grade and sex codes.

    ``sent_grade`` keeps the source code; ``sex_unmapped`` flags a code that has no mapping.
    """
    df = run.codes.translate(
        run.staging.table("k12_enrollment"),
        _grade=Code("grade_level", domains.ENTRY_GRADE),
        _sex=Code("sex", domains.SEX),
    )
    return with_columns(
        df,
        person=person(),
        sent_grade="grade_level",
        grade_level=or_missing("_grade"),
        sex_unmapped="sex IS NOT NULL AND _sex IS NULL",
        sex=or_missing("_sex"),
        without=["_grade", "_sex"],
    )


def get_reportable_enrollments(run: Run) -> DataFrame:
    """Return enrollments in the run's school years, excluding those with an unmapped sex code."""
    return run.in_year(read_enrollments(run)).filter("NOT sex_unmapped")


class StayIndex(NamedTuple):
    """An index of enrollment periods for matching events to enrollments by date.

    An enrollment can match only on dates when its person also has a valid student version.
    Open-ended enrollments and versions end on ``open_end``, which may depend on the school year.

    Each period includes its student version, so one lookup returns both. If any person keys are
    skewed, versions are instead merged into contiguous periods and resolved in a second lookup.
    """

    run: Run
    stretches: PeriodIndex
    open_end: str
    has_versions: bool

    @classmethod
    def of(cls, run: Run, enrollments: DataFrame, open_end: str) -> "StayIndex":
        """Build the index from ``read_enrollments`` rows in the run's school years."""
        detect_skew = partial(
            Crowd.among,
            run.in_year(run.staging.table("k12_enrollment")),
            YEARLY_JOIN_KEY,
        )
        skewed_keys, skewed_people = run_concurrently(
            run.spark, [detect_skew, partial(crowded_people, run)]
        )
        enrollment_end = f"coalesce(exit_date, {open_end})"
        coverage_end = f"coalesce(last_day, {open_end})"
        has_overlap = overlaps("entry_date", enrollment_end, "first_day", coverage_end)
        details = f"struct({', '.join(STUDENT_DETAIL_COLUMNS)})"
        overlap_track = Track(
            "greatest(entry_date, first_day)",
            f"least({enrollment_end}, {coverage_end})",
            latest("entry_date", "enrollment_id", version="_version", details=details),
        )
        joined = lookup(
            enrollments,
            _get_person_coverage_periods(run, skewed_people),
            ["person"],
            "inner",
            has_overlap,
        )
        index = PeriodIndex.of(
            build_periods(joined, YEARLY_JOIN_KEY, _best=overlap_track),
            YEARLY_JOIN_KEY,
            skewed_keys,
        )
        return cls(run, index, open_end, has_versions=not skewed_people.hashes)

    def on(self, events: DataFrame, as_of_date: str) -> DataFrame:
        """Inner join events to the best enrollment and student version by key, year and date."""
        matched = self.stretches.on(events, as_of_date, "inner").selectExpr(
            "*", "_best.details.*"
        )
        if self.has_versions:
            return with_version(matched, "_best.version", self.stretches.tracks)
        return with_student_until(
            matched.drop("_best"), self.run, as_of_date, self.open_end
        )


def _get_person_coverage_periods(run: Run, skewed_people: Crowd) -> DataFrame:
    versions = read_people(run, "student")
    date_columns = {"first_day": "start_date", "last_day": "end_date"}
    if not skewed_people.hashes:
        return project(versions, "person", **date_columns, _version=LATEST_VERSION)
    merged = merge_periods(versions, ["person"], **date_columns)
    open_ended = project(versions.filter("end_date IS NULL"), "person", **date_columns)
    return with_columns(union_by_name([merged, open_ended]), _version="0")
