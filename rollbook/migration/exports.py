"""Export tables as delimited text for another system's bulk loader."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.dimensions.people import NAME_COLUMNS
from rollbook.operators.frames import project
from rollbook.plans.run import Run
from rollbook.sources.delimited import TAB, from_lines, to_lines
from rollbook.sources.run_log import INFO
from rollbook.sources.warehouse import Table, Warehouse


def export_table(name: str) -> Table:
    """Return the table for an export. Use ``Warehouse.locations`` to find its current files."""
    return Table(f"export_{name}", file_format="text")


def export_delimited(
    warehouse: Warehouse, name: str, df: DataFrame, separator: str = TAB
) -> DataFrame:
    """Overwrite the export with ``df`` and return the rows read back from the files."""
    warehouse.replace(export_table(name), to_lines(df, separator))
    return from_lines(warehouse.read(export_table(name)), df.schema, separator)


def export_enrollments_delimited(
    spark: SparkSession, staging_dir: str, separator: str = TAB, **options
) -> DataFrame:
    """Export all enrollments and read back the columns most prone to round-trip corruption."""
    run = Run.start(spark, staging_dir, **options)
    name = "k12_enrollment"
    exported_df = export_delimited(
        run.warehouse, name, run.staging.raw(name), separator
    )
    for location in run.warehouse.locations(export_table(name)):
        run.log.add(
            "export_enrollments_delimited", INFO, message=f"Exported to {location}"
        )
    return project(
        exported_df,
        "enrollment_id",
        "student_id",
        *NAME_COLUMNS,
        "birthdate",
        "hispanic",
        "fte",
        "record_start",
    )
