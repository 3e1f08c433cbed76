"""Weekly discipline counts per school, from a feed with duplicate and late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession

from rollbook import domains
from rollbook.functions.text import is_one_of
from rollbook.operators.crosswalk import Code
from rollbook.operators.frames import with_columns, last_per_key, project, aggregate_by
from rollbook.operators.joins import lookup
from rollbook.plans.run import Run
from rollbook.sources.staging import normalize_staging_rows
from rollbook.sources.warehouse import Table
from rollbook.streaming.feeds import process_new_files
from rollbook.streaming.layers import LayeredTable

_INCIDENT_KEY = ("school_id", "student_id", "incident_id", "incident_date")
_SCHOOL_WEEK_KEY = ("school_id", "week_start", "week_year")
_WEEK_START_EXPR = "date_sub(incident_date, weekday(incident_date))"

DISTINCT_ACTIONS = LayeredTable(
    Table("discipline_actions", ("week_year",)), lambda df: df.distinct()
)
WEEKLY_DISCIPLINE = LayeredTable(
    Table("discipline_weekly", ("week_year",)),
    lambda df: last_per_key(df, _SCHOOL_WEEK_KEY, "batch"),
)


def compute_weekly_counts(actions_df: DataFrame) -> DataFrame:
    """Deduplicate actions and compute discipline counts per school and week."""
    return aggregate_by(
        actions_df.distinct(),
        _SCHOOL_WEEK_KEY,
        actions="count(*)",
        incidents="count(DISTINCT incident_id)",
        students="count(DISTINCT student_id)",
        removals=f"count_if({is_one_of('action_taken', *domains.REMOVALS)})",
    )


def apply_discipline(run: Run, batch: DataFrame, number: int) -> None:
    """Append a micro-batch of actions and recompute the counts for each affected school and week.

    Distinct counts are not additive, so the individual actions have to be stored.
    """
    standardized_df = run.codes.standardize(
        normalize_staging_rows(batch, "discipline").dropna(subset=_INCIDENT_KEY),
        action_taken=Code("action_taken", domains.ACTION_TAKEN),
    )
    incoming_df = project(
        standardized_df,
        *_INCIDENT_KEY,
        "action_taken",
        week_start=_WEEK_START_EXPR,
        week_year=f"year({_WEEK_START_EXPR})",
    )
    DISTINCT_ACTIONS.add(run.warehouse, incoming_df, number)
    affected_years = (
        aggregate_by(incoming_df, [], years="collect_set(week_year)").first().years
    )
    stored_df = run.warehouse.read(
        DISTINCT_ACTIONS.table, {"week_year": affected_years}
    )
    affected_df = lookup(
        stored_df,
        project(incoming_df, *_SCHOOL_WEEK_KEY).distinct(),
        _SCHOOL_WEEK_KEY,
        "left_semi",
    )
    WEEKLY_DISCIPLINE.add(
        run.warehouse,
        with_columns(compute_weekly_counts(affected_df), batch=f"{number}L"),
        number,
    )


def stream_discipline_weekly(
    spark: SparkSession, staging_dir: str, landing_dir: str | None = None, **options
) -> DataFrame:
    """Update the weekly discipline counts from ``landing_dir``; see ``process_new_files``."""
    run = Run.start(spark, staging_dir, **options)
    weekly_df = process_new_files(
        run, "discipline", WEEKLY_DISCIPLINE, apply_discipline, landing_dir
    )
    return weekly_df.drop("week_year", "batch")
