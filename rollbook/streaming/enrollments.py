"""Streaming upserts that keep enrollments current as new records and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.dates import school_year_of
from rollbook.functions.text import clean_id
from rollbook.operators.frames import project, aggregate_by
from rollbook.plans.run import Run
from rollbook.sources.staging import ENROLLMENT_KEY, normalize_staging_rows
from rollbook.sources.warehouse import Table
from rollbook.streaming.feeds import process_new_files
from rollbook.streaming.layers import LayeredTable, is_new_batch

REJECTED_ENROLLMENTS = Table("rejected_enrollments")

_UPSERT_KEY = (*ENROLLMENT_KEY, "entry_date")
_VALUE_COLUMNS = ("exit_date", "grade_level", "run_datetime")
_VALID_ROW_CONDITION = (
    f"{clean_id('student_id')} IS NOT NULL AND entry_date IS NOT NULL"
)


def newest_per_stay(rows: DataFrame) -> DataFrame:
    """Return the latest record for each enrollment, with the total number of records received."""
    record_struct = f"struct(enrollment_id, {', '.join(_VALUE_COLUMNS)})"
    latest_record = f"max_by({record_struct}, struct(run_datetime, enrollment_id))"
    latest_df = aggregate_by(
        rows,
        [*_UPSERT_KEY, "entry_year"],
        newest=latest_record,
        deliveries="sum(deliveries)",
    )
    return project(latest_df, *_UPSERT_KEY, "entry_year", "newest.*", "deliveries")


CURRENT_ENROLLMENTS = LayeredTable(
    Table("current_enrollments", ("entry_year",)), newest_per_stay
)


def apply_enrollments(run: Run, batch: DataFrame, number: int) -> None:
    """Upsert a micro-batch, quarantining rows with a missing student id or entry date."""
    if is_new_batch(run.warehouse, REJECTED_ENROLLMENTS, number):
        run.warehouse.append(
            REJECTED_ENROLLMENTS, batch.filter(f"NOT ({_VALID_ROW_CONDITION})"), number
        )
    incoming_df = project(
        normalize_staging_rows(batch.filter(_VALID_ROW_CONDITION), "k12_enrollment"),
        "enrollment_id",
        *_UPSERT_KEY,
        *_VALUE_COLUMNS,
        entry_year=school_year_of("entry_date"),
        deliveries="1L",
    )
    CURRENT_ENROLLMENTS.add(run.warehouse, incoming_df, number)


def stream_enrollment_upserts(
    spark: SparkSession, staging_dir: str, landing_dir: str | None = None, **options
) -> DataFrame:
    """Update the current enrollments table from ``landing_dir``; see ``process_new_files``."""
    run = Run.start(spark, staging_dir, **options)
    current_df = process_new_files(
        run, "k12_enrollment", CURRENT_ENROLLMENTS, apply_enrollments, landing_dir
    )
    return project(
        current_df, "enrollment_id", *_UPSERT_KEY, *_VALUE_COLUMNS, "deliveries"
    )
