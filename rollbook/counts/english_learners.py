"""English learner counts as of 1 October and for the school year.

An English learner period with a null start date defaults to a date in the distant past.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook import domains
from rollbook.counts.table import StudentCount, narrow_range_to_year
from rollbook.facts import statuses
from rollbook.facts.agency import with_agency
from rollbook.facts.members import with_student_by_exact_period
from rollbook.facts.pupils import get_reportable_enrollments
from rollbook.facts.races import with_race
from rollbook.functions import dates
from rollbook.functions.ranking import latest
from rollbook.functions.text import is_one_of
from rollbook.operators.crosswalk import Code
from rollbook.operators.frames import with_columns, project, aggregate_by
from rollbook.operators.joins import lookup
from rollbook.plans.run import Run
from rollbook.sources.staging import ENROLLMENT_KEY

OCTOBER_FIRST = dates.MonthDay(10, 1)
OCTOBER_GRADES = ("KG", *(f"{grade:02d}" for grade in range(1, 14)), "UG")
# Before this school year, the "school year" count was a single-day snapshot.
FIRST_FULL_YEAR_COUNT_YEAR = 2023

_STUDENT_ATTRIBUTES = (
    "grade_level",
    "sex",
    "race",
    "english_learner",
    "native_language",
)


def october_learners(run: Run) -> DataFrame:
    """Return school-age English learners who were enrolled on 1 October."""
    run = run.for_pupils_of(
        run.staging.table("person_status").filter("english_learner")
    )
    df = with_columns(
        get_reportable_enrollments(run), count_date=dates.count_date(OCTOBER_FIRST)
    )
    df = df.filter(dates.holds("entry_date", run.closed("exit_date"), "count_date"))
    count_date_fn = partial(dates.count_date, OCTOBER_FIRST)
    learner_range_fn = narrow_range_to_year(run, count_date_fn, _fill_null_start)
    learner_track = statuses.make_status_track(
        run,
        "english_learner",
        "english_learner",
        learner_range_fn,
        language="native_language",
    )
    special_ed_track = statuses.make_program_track(
        run, "special_ed", "idea_indicator", narrow_range_to_year(run, count_date_fn)
    )
    school_age_df = df.filter(is_one_of("grade_level", *OCTOBER_GRADES))
    df = statuses.with_statuses_as_of(
        with_agency(school_age_df, run, "count_date", "inner"),
        "count_date",
        statuses.build_status_periods(run, english_learner=learner_track),
        statuses.build_program_periods(run, idea=special_ed_track),
    )
    return with_columns(
        _select_english_learners(df, run), idea="IF(idea IS NULL, 'No', 'Yes')"
    )


def year_learners(run: Run) -> DataFrame:
    """Return students with an enrollment and an English learner period in the reporting window.

    A period qualifies regardless of its flag value.
    """
    window_start, window_end = _get_reporting_window("school_year")
    df = with_columns(get_reportable_enrollments(run), window_start=window_start)
    enrollment_period = ("entry_date", run.closed("exit_date"))
    df = df.filter(dates.overlaps(*enrollment_period, "window_start", window_end))
    range_fn = narrow_range_to_year(
        run, lambda year: _get_reporting_window(year)[0], _align_to_reporting_windows
    )
    learner_track = statuses.make_status_track(
        run, "english_learner", reach=range_fn, language="native_language"
    )
    df = statuses.with_statuses_as_of(
        with_agency(df, run, "window_start", "inner", _align_to_reporting_windows),
        "window_start",
        statuses.build_status_periods(run, english_learner=learner_track),
    )

    sort_key = latest(
        "begin_date",
        "participation_id",
        level="proficiency",
        **statuses.PROGRAM_TYPE_COLUMNS,
    )
    latest_participations_df = aggregate_by(
        statuses.read_program_participations(run, "title_iii"),
        ENROLLMENT_KEY,
        spell=f"min({sort_key})",
    )
    df = run.codes.standardize_together(
        lookup(df, latest_participations_df, ENROLLMENT_KEY),
        title_iii_program_type=Code(
            "spell.program_type", domains.TITLE_III_PROGRAM, "spell.school_year"
        ),
        proficiency=Code("spell.level", domains.PROFICIENCY, "spell.school_year"),
    )
    return with_columns(
        _select_english_learners(df, run),
        count_date="greatest(entry_date, window_start)",
    )


def _select_english_learners(df: DataFrame, run: Run) -> DataFrame:
    """Filter to rows with an English learner period and add language, race and student columns."""
    df = run.codes.standardize(
        with_race(df.filter("english_learner IS NOT NULL"), run),
        native_language=Code("english_learner.language", domains.LANGUAGE),
    )
    return with_student_by_exact_period(
        statuses.convert_flags_to_labels(df, "english_learner"), run
    )


def _get_reporting_window(school_year: str) -> tuple[str, str]:
    """Return SQL expressions for the first and last day covered by the school year count."""
    snapshot_date = dates.nearest_weekday(dates.count_date(OCTOBER_FIRST, school_year))
    is_full_year = f"{school_year} >= {FIRST_FULL_YEAR_COUNT_YEAR}"
    return (
        f"IF({is_full_year}, {dates.school_year_start(school_year)}, {snapshot_date})",
        f"IF({is_full_year}, {dates.school_year_end(school_year)}, {snapshot_date})",
    )


def _fill_null_start(start: str, end: str) -> tuple[str, str]:
    return f"coalesce({start}, {dates.LONG_AGO})", end


def _align_to_reporting_windows(start: str, end: str) -> tuple[str, str]:
    """Extend a period to contain the start dates of exactly the reporting windows it overlaps."""
    year = dates.school_year_of(start)
    aligned_start = f"IF({year} >= {FIRST_FULL_YEAR_COUNT_YEAR}, {dates.school_year_start(year)}, {start})"
    return _fill_null_start(aligned_start, end)


OCTOBER_COUNT = StudentCount(
    "load_english_learner_october_counts",
    "titleIIIELOct",
    october_learners,
    (*_STUDENT_ATTRIBUTES, "idea"),
)
YEAR_COUNT = StudentCount(
    "load_english_learner_year_counts",
    "titleIIIELSY",
    year_learners,
    (*_STUDENT_ATTRIBUTES, "title_iii_program_type", "proficiency"),
)


def load_english_learner_october_counts(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Load the English learners enrolled on 1 October, with language and disability flag."""
    return project(
        OCTOBER_COUNT.load(spark, staging_dir, **options),
        "enrollment_id",
        "school_year",
        "grade_level",
        "sex",
        "native_language",
        "idea",
    )


def load_english_learner_year_counts(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Load the school year's English learners, with language, program and proficiency."""
    return project(
        YEAR_COUNT.load(spark, staging_dir, **options),
        "enrollment_id",
        "school_year",
        "english_learner",
        "native_language",
        "title_iii_program_type AS program_type",
        "proficiency",
    )
