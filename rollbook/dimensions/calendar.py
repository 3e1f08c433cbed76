"""Calendar dimensions: dates, school years and ages. Keys are derived from the member values."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions import dates
from rollbook.functions.unknowns import MISSING, UNKNOWN_KEY
from rollbook.operators.frames import with_columns, project, aggregate_by
from rollbook.operators.history import with_unknown_member
from rollbook.operators.joins import lookup
from rollbook.plans.run import Run
from rollbook.session import run_concurrently
from rollbook.sources.warehouse import Table, Warehouse

DATES = Table("dim_dates")
SCHOOL_YEARS = Table("dim_school_years")
AGES = Table("dim_ages")

# Maximum age (inclusive) of each reporting band.
AGE_BANDS = {
    "0TO2": 2,
    "3TO5": 5,
    "6TO11": 11,
    "12TO13": 13,
    "14TO17": 17,
    "18TO21": 21,
    "ADULT": dates.MAX_AGE,
}

_DATE_PARTS = {
    "day_of_month": "day(date_value)",
    "day_of_week": "dayofweek(date_value)",
    "day_of_year": "dayofyear(date_value)",
    "month_number": "month(date_value)",
    "month_name": "date_format(date_value, 'MMMM')",
    "calendar_year": "year(date_value)",
    "submission_year": dates.school_year_of("date_value"),
}


def age_band(age: str) -> str:
    """Return SQL for an age's reporting band, or MISSING for ages outside the age dimension."""
    when_clauses = " ".join(
        f"WHEN {age} <= {max_age} THEN '{band}'" for band, max_age in AGE_BANDS.items()
    )
    return f"CASE WHEN {age} < 1 THEN '{MISSING}' {when_clauses} ELSE '{MISSING}' END"


def build_date_dimension(spark: SparkSession) -> DataFrame:
    """Build one row per date that facts can reference, plus the unknown member."""
    days = spark.sql(
        f"SELECT explode(sequence({dates.FIRST_DATE}, {dates.LAST_DATE})) date_value"
    )
    members = with_columns(days, date_key=dates.date_key("date_value"), **_DATE_PARTS)
    dimension = with_unknown_member(members, "date_key", month_name=MISSING).fillna(
        UNKNOWN_KEY
    )
    return with_columns(
        dimension, date_value=f"coalesce(date_value, {dates.NULL_DATE_SENTINEL})"
    )


def build_school_year_dimension(spark: SparkSession) -> DataFrame:
    """Build one row per school year with its first and last day, plus the unknown member."""
    members = project(
        spark.range(
            dates.FIRST_SCHOOL_YEAR, dates.LAST_SCHOOL_YEAR + 1, numPartitions=1
        ),
        school_year_key="id",
        school_year="int(id)",
        first_day=dates.school_year_start("int(id)"),
        last_day=dates.school_year_end("int(id)"),
    )
    return with_unknown_member(members, "school_year_key")


def build_age_dimension(spark: SparkSession) -> DataFrame:
    """Build one row per age with its reporting band, plus the unknown member."""
    ages = spark.range(1, dates.MAX_AGE + 1, numPartitions=1)
    members = project(ages, age_key="id", age="int(id)", age_band=age_band("id"))
    return with_unknown_member(members, "age_key", age_band=MISSING)


def store_calendar(warehouse: Warehouse) -> int:
    """Insert missing rows into the three calendar dimensions and return the number inserted."""
    spark = warehouse.root.spark
    dimensions = {
        DATES: (build_date_dimension(spark), ["date_key"]),
        SCHOOL_YEARS: (build_school_year_dimension(spark), ["school_year_key"]),
        AGES: (build_age_dimension(spark), ["age_key"]),
    }
    loads = [
        partial(warehouse.insert_missing, table, *insert_args)
        for table, insert_args in dimensions.items()
    ]
    return sum(run_concurrently(spark, loads))


def populate_calendar_dimensions(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Store the calendar dimensions and return enrollment counts by entry date."""
    run = Run.start(spark, staging_dir, **options)
    store_calendar(run.warehouse)
    entry_dates = project(
        run.staging.raw("k12_enrollment"), date_key=dates.date_key("entry_date")
    )
    entry_counts = aggregate_by(entry_dates, ["date_key"], entries="count(*)")
    days = lookup(run.warehouse.read(DATES), entry_counts, ["date_key"])
    return project(days, "date_value", *_DATE_PARTS, entries="coalesce(entries, 0)")
