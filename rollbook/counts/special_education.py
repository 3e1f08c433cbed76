"""Special education counts: students served on the child count date, and students who exited."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook import domains
from rollbook.counts.table import (
    StudentCount,
    join_agency_and_student_on_count_date,
    narrow_range_to_year,
)
from rollbook.facts.agency import with_agency
from rollbook.facts.pupils import (
    STUDENT_DETAIL_COLUMNS,
    YEARLY_JOIN_KEY,
    StayIndex,
    get_reportable_enrollments,
)
from rollbook.facts.races import with_race
from rollbook.facts.statuses import (
    convert_flags_to_labels,
    primary_disability,
    read_program_participations,
    build_status_periods,
    make_status_track,
    with_statuses_as_of,
)
from rollbook.functions.dates import MAX_AGE, age_on, count_date, holds
from rollbook.functions.ranking import latest
from rollbook.operators.crosswalk import Code
from rollbook.operators.frames import with_columns, first_per_key, project
from rollbook.operators.joins import lookup
from rollbook.operators.timelines import RangeFunction, own_days
from rollbook.plans.run import Run

_STUDENT_ATTRIBUTES = ("age", "grade_level", "sex", "race")


def children_served(run: Run) -> DataFrame:
    """Return participations that are active and have a primary disability on the count date.

    Each participation is joined to its latest eligible enrollment.
    """
    count_date_fn = partial(count_date, run.settings.child_count_day)
    count_date_expr = count_date_fn("school_year")
    range_fn = narrow_range_to_year(run, count_date_fn)
    enrollments_df = with_columns(
        get_reportable_enrollments(run),
        count_date=count_date_expr,
        age=age_on(count_date_expr),
    )
    enrollments_df = enrollments_df.filter(
        f"{holds('entry_date', run.closed('exit_date'), 'count_date')} AND age <= {MAX_AGE}"
    )
    candidates_df = project(
        join_agency_and_student_on_count_date(enrollments_df, run, range_fn),
        *YEARLY_JOIN_KEY,
        *STUDENT_DETAIL_COLUMNS,
        "entry_date",
        "count_date",
        "age",
        "sea_key",
        "student_key",
        "student_version",
    )
    latest_enrollments_df = first_per_key(
        candidates_df, YEARLY_JOIN_KEY, latest("entry_date", "enrollment_id")
    )

    participations_df = run.in_year(read_program_participations(run, "special_ed"))
    participations_df = with_columns(
        participations_df.filter(
            holds("begin_date", run.closed("end_date"), count_date_expr)
        ),
        disability=primary_disability("disabilities", count_date_expr, run.today),
    )
    served_df = lookup(
        participations_df.filter("disability IS NOT NULL"),
        latest_enrollments_df,
        YEARLY_JOIN_KEY,
        "inner",
    )
    return run.codes.standardize(
        _with_race_and_english_learner_status(served_df, run, range_fn),
        disability_type=Code("disability.disability_type", domains.DISABILITY_TYPE),
        environment=Code("environment", domains.ENVIRONMENT),
    )


def leavers(run: Run) -> DataFrame:
    """Return participations that ended in the reporting period, with attributes as of the end date.

    Age is calculated as of the most recent child count date on or before the exit.
    """
    settings = run.settings
    current_count_date = count_date(settings.child_count_day)
    prior_count_date = count_date(settings.child_count_day, "school_year - 1")
    exit_period = (
        count_date(settings.exit_period_start),
        settings.exit_period_end.of("school_year"),
    )
    participations_df = run.in_year(
        read_program_participations(run, "special_ed")
    ).filter(holds(*exit_period, "end_date"))
    run = run.for_pupils_of(participations_df)

    # Students over the age limit on this year's count date qualify only for exits before that date.
    capped_exit_date = f"least({run.closed('exit_date')}, {current_count_date} - 1)"
    candidates_df = with_columns(
        get_reportable_enrollments(run).filter(
            f"{age_on(prior_count_date)} <= {MAX_AGE}"
        ),
        exit_date=f"IF({age_on(current_count_date)} > {MAX_AGE}, {capped_exit_date}, exit_date)",
    )
    exits_df = with_columns(
        StayIndex.of(run, candidates_df, run.today).on(participations_df, "end_date"),
        count_date="end_date",
        age=age_on(
            f"IF(end_date < {current_count_date}, {prior_count_date}, {current_count_date})"
        ),
        disability=primary_disability("disabilities", "end_date", run.today),
    )
    exits_df = with_agency(exits_df, run, "count_date", "inner")
    exit_reason_expr = "IF(disability IS NULL, NULL, exit_reason)"
    return run.codes.standardize_together(
        _with_race_and_english_learner_status(exits_df, run, own_days),
        exit_reason=Code(exit_reason_expr, domains.SPECIAL_ED_EXIT_REASON),
        disability_type=Code("disability.disability_type", domains.DISABILITY_TYPE),
    )


def _with_race_and_english_learner_status(
    df: DataFrame, run: Run, range_fn: RangeFunction
) -> DataFrame:
    learner_track = make_status_track(run, "english_learner", reach=range_fn)
    df = with_statuses_as_of(
        df, "count_date", build_status_periods(run, english_learner=learner_track)
    )
    return with_race(convert_flags_to_labels(df, "english_learner"), run)


CHILD_COUNT = StudentCount(
    "load_child_counts",
    "childcount",
    children_served,
    (
        "participation_id",
        *_STUDENT_ATTRIBUTES,
        "disability_type",
        "environment",
        "english_learner",
    ),
)
EXITS = StudentCount(
    "load_special_ed_exit_counts",
    "specedexit",
    leavers,
    (
        "participation_id",
        *_STUDENT_ATTRIBUTES,
        "exit_reason",
        "disability_type",
        "english_learner",
    ),
)


def load_child_counts(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Load students who received special education on ``child_count_day``."""
    return project(
        CHILD_COUNT.load(spark, staging_dir, **options),
        "participation_id",
        "school_year",
        "enrollment_id",
        *_STUDENT_ATTRIBUTES,
        "disability_type",
        "environment",
        "english_learner",
    )


def load_special_ed_exit_counts(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Load special education exits between ``exit_period_start`` and ``exit_period_end``."""
    return project(
        EXITS.load(spark, staging_dir, **options),
        "participation_id",
        "school_year",
        "count_date AS end_date",
        "enrollment_id",
        "age",
        "sex",
        "exit_reason",
        "disability_type",
        "english_learner",
    )
