"""Running totals of course seats by school version and course level."""

from pyspark.sql import DataFrame, SparkSession

from rollbook import domains
from rollbook.dimensions.organizations import SCHOOLS
from rollbook.facts.members import with_organization
from rollbook.facts.storage import BY_YEAR
from rollbook.operators.crosswalk import Code
from rollbook.operators.frames import aggregate_by
from rollbook.plans.run import Run
from rollbook.sources.staging import normalize_staging_rows
from rollbook.sources.warehouse import Table
from rollbook.streaming.feeds import process_new_files
from rollbook.streaming.layers import LayeredTable

_GROUP_COLUMNS = ("school_year", "school_id", "school_version", "course_level")


def add_up(totals: DataFrame) -> DataFrame:
    """Sum partial totals into one row per group."""
    return aggregate_by(
        totals, _GROUP_COLUMNS, seats="sum(seats)", open_seats="sum(open_seats)"
    )


COURSE_TOTALS = LayeredTable(Table("course_totals", BY_YEAR), add_up)


def apply_seats(run: Run, batch: DataFrame, number: int) -> None:
    """Add a micro-batch to the totals, pre-aggregating so even large schools need few lookups."""
    seat_counts_df = aggregate_by(
        normalize_staging_rows(batch, "course_section"),
        ["school_year", "school_id", "entry_date", "course_level"],
        seats="count(*)",
        open_seats="count_if(exit_date IS NULL)",
    )
    enriched_df = run.codes.standardize(
        with_organization(seat_counts_df, run, "school", "entry_date"),
        course_level=Code("course_level", domains.COURSE_LEVEL),
    )
    COURSE_TOTALS.add(run.warehouse, enriched_df, number)


def stream_course_totals(
    spark: SparkSession, staging_dir: str, landing_dir: str | None = None, **options
) -> DataFrame:
    """Load school history, then update the seat totals from new files in ``landing_dir``."""
    run = SCHOOLS.run(spark, staging_dir, **options)
    return process_new_files(
        run, "course_section", COURSE_TOTALS, apply_seats, landing_dir
    )
