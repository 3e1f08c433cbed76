"""Roll the crosswalk over to school years that have no mappings yet."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.dimensions.directory import read_directory_rows
from rollbook.functions.literals import literals
from rollbook.operators.frames import (
    with_columns,
    distinct_years,
    project,
    union_by_name,
    aggregate_by,
)
from rollbook.plans.jobs import Job, Stage
from rollbook.plans.run import EXTENDED_CROSSWALK, Run, current_crosswalk
from rollbook.sources.run_log import ERROR, INFO


def _copy_crosswalk_year(
    crosswalk_df: DataFrame, from_year: int, to_years: list[int]
) -> DataFrame:
    """Copy a year to ``to_years``. New ids preserve order because the lowest takes precedence."""
    id_range = (
        aggregate_by(crosswalk_df, [], ids="max(crosswalk_id) - min(crosswalk_id) + 1")
        .first()
        .ids
    )
    years_expr = f"posexplode(CAST(array({literals(to_years)}) AS array<smallint>)) AS (place, to_year)"
    copied_df = with_columns(
        crosswalk_df.filter(f"school_year = {from_year}").selectExpr("*", years_expr),
        crosswalk_id=f"crosswalk_id + (place + 1) * {id_range}L",
        school_year="to_year",
        source_id="crosswalk_id",
        copied="true",
    )
    return copied_df.drop("place", "to_year")


def _load(run: Run) -> int:
    crosswalk_df = current_crosswalk(run.staging, run.warehouse)
    existing_years = distinct_years(crosswalk_df)
    if not existing_years:
        run.log.add(
            ROLLOVER.name,
            ERROR,
            message="The crosswalk is empty, so no year was filled.",
        )
        return run.warehouse.replace(EXTENDED_CROSSWALK, crosswalk_df)

    staged_years = distinct_years(read_directory_rows(run.staging, "sea"))
    missing_years = [year for year in staged_years if year not in existing_years]
    extended_df = union_by_name(
        [
            crosswalk_df,
            _copy_crosswalk_year(crosswalk_df, existing_years[-1], missing_years),
        ]
    )
    row_count = run.warehouse.replace(EXTENDED_CROSSWALK, extended_df)
    for year in missing_years:
        run.log.add(
            ROLLOVER.name,
            INFO,
            message=f"Filled school year {year} from {existing_years[-1]}.",
        )
    return row_count


ROLLOVER = Job("rollover_crosswalk", Stage.CODES, _load)


def rollover_crosswalk(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Copy the latest crosswalk year to each unmapped staged year and return the full crosswalk.

    Subsequent runs against the same warehouse also use the copied rows to translate codes.
    """
    run = ROLLOVER.run(spark, staging_dir, **options)
    return project(
        run.warehouse.read(EXTENDED_CROSSWALK),
        "int(school_year) AS school_year",
        "source_id",
        "copied",
        "table_name",
        "table_filter",
        "input_code",
        "output_code",
    )
