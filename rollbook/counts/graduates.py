"""Graduate and completer counts. The reporting year runs from 1 October to 30 September."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook import domains
from rollbook.counts.table import StudentCount, narrow_range_to_year
from rollbook.facts import statuses
from rollbook.facts.agency import with_agency
from rollbook.facts.members import with_student
from rollbook.facts.pupils import get_reportable_enrollments
from rollbook.facts.races import with_race
from rollbook.functions.dates import MonthDay, count_date, holds, school_year_of
from rollbook.operators.crosswalk import Code
from rollbook.operators.frames import with_columns, project
from rollbook.plans.run import Run

REPORTING_YEAR_START = MonthDay(10, 1)

_STATUSES = ("economic", "english_learner", "homeless", "migrant")
_ATTRIBUTES = ("diploma_type", "sex", "race", *_STATUSES, "idea")


def graduates(run: Run) -> DataFrame:
    """Return enrollments with a diploma, joined to the statuses that overlap the reporting year."""
    run = run.for_pupils_of(
        run.staging.table("k12_enrollment").filter("diploma_type IS NOT NULL")
    )
    df = run.codes.translate(
        with_columns(
            get_reportable_enrollments(run), year_start=count_date(REPORTING_YEAR_START)
        ),
        diploma_type=Code("diploma_type", domains.DIPLOMA_TYPE),
    )
    is_enrolled = holds(
        *_align_to_reporting_years("entry_date", run.closed("exit_date")), "year_start"
    )
    df = df.filter(f"diploma_type IS NOT NULL AND {is_enrolled}")
    df = with_agency(df, run, "year_start", "inner", _align_to_reporting_years)
    range_fn = narrow_range_to_year(
        run, partial(count_date, REPORTING_YEAR_START), _align_to_reporting_years
    )
    df = with_student(df, run, "year_start", "inner", range_fn)

    status_tracks = {
        name: statuses.make_status_track(run, name, name, range_fn)
        for name in _STATUSES
    }
    special_ed_track = statuses.make_program_track(run, "special_ed", reach=range_fn)
    df = statuses.with_statuses_as_of(
        with_columns(df, count_date="greatest(entry_date, year_start)"),
        "year_start",
        statuses.build_status_periods(run, **status_tracks),
        statuses.build_program_periods(run, idea=special_ed_track),
    )
    return with_race(statuses.convert_flags_to_labels(df, *_STATUSES, "idea"), run)


def _align_to_reporting_years(start: str, end: str) -> tuple[str, str]:
    """Adjust a period to contain the start dates of exactly the reporting years it overlaps.

    A period overlaps the year it starts in, and any later year that begins strictly before it ends.
    """
    aligned_start = count_date(
        REPORTING_YEAR_START, school_year_of(start, REPORTING_YEAR_START.month)
    )
    return aligned_start, f"greatest({aligned_start}, {end} - 1)"


GRADUATES = StudentCount(
    "load_graduate_counts", "grad", graduates, ("grade_level", *_ATTRIBUTES)
)


def load_graduate_counts(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Load graduates and completers with their statuses during the reporting year."""
    facts_df = GRADUATES.load(spark, staging_dir, **options)
    return project(facts_df, "enrollment_id", "school_year", *_ATTRIBUTES)
