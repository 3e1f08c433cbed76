"""The validation suite: five checks per student table, summarized and published as JSON."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.text import starts_with
from rollbook.operators.frames import (
    create_literal_df,
    with_columns,
    project,
    union_by_name,
    aggregate_by,
    unpivot,
)
from rollbook.operators.joins import lookup
from rollbook.plans.jobs import Job, Stage
from rollbook.plans.run import Run
from rollbook.quality.staging_checks import IMPLAUSIBLE_YEAR_CONDITION
from rollbook.sources.run_log import INFO
from rollbook.sources.schemas import row_id
from rollbook.sources.warehouse import Table

VALIDATION_RESULTS = Table("validation_results")
REPORT_FOLDER = "validation_reports"

VALIDATED_TABLES = (
    "k12_enrollment",
    "k12_person_race",
    "program_participation",
    "discipline",
    "course_section",
)
# Maps each category to its violation description and the status to report if any are found.
VALIDATION_CHECKS = {
    "keys": ("null or repeated row ids", "FAIL"),
    "years": ("implausible school years", "FAIL"),
    "schools": ("unknown schools", "FAIL"),
    "students": ("blank student ids", "WARNING"),
    "collections": ("misnamed collections", "FAIL"),
}
# A run with failures still passes if it has at least this many passed checks per failure.
PASSES_PER_TOLERATED_FAILURE = 10

_STATUS_COUNTS = {
    "passed": "PASS",
    "failed": "FAIL",
    "warnings": "WARNING",
    "skipped": "SKIP",
}


def run_validation_checks(run: Run) -> DataFrame:
    """Return one row per table and category, with the number of invalid rows and a status."""
    tables = run.staging.tables([*VALIDATED_TABLES, "org_directory"])
    combined_df = union_by_name(
        project(
            tables[name],
            "student_id",
            "school_id",
            "school_year",
            "collection_name",
            table_name=f"'{name}'",
            row_id=row_id(name),
        )
        for name in VALIDATED_TABLES
    )
    id_counts_df = aggregate_by(combined_df, ["table_name", "row_id"], keys="count(*)")
    school_counts_df = aggregate_by(
        combined_df,
        ["table_name", "school_id"],
        rows="count(*)",
        years=f"count_if({IMPLAUSIBLE_YEAR_CONDITION})",
        students="count_if(student_id IS NULL)",
        collections=f"count_if(NOT {starts_with('collection_name', 'SY')})",
    )
    schools_df = project(
        tables["org_directory"].filter("org_kind = 'school'"), "org_id", known="true"
    )
    school_counts_df = with_columns(
        lookup(school_counts_df, schools_df.distinct(), {"org_id": "school_id"}),
        schools="IF(school_id IS NOT NULL AND known IS NULL, rows, 0)",
    )
    table_names_df = create_literal_df(
        run.spark, zip(VALIDATED_TABLES), "table_name string"
    )
    totals_df = aggregate_by(
        union_by_name(
            [
                table_names_df,
                school_counts_df,
                id_counts_df.filter("row_id IS NULL OR keys > 1"),
            ]
        ),
        ["table_name"],
        **{
            metric: f"coalesce(sum({metric}), 0)"
            for metric in ("rows", *VALIDATION_CHECKS)
        },
    )
    result_exprs = {
        category: {
            "name": f"table_name || ' has no {violation}'",
            "expected": "0L",
            "actual": category,
            "status": f"CASE WHEN rows = 0 THEN 'SKIP' WHEN {category} = 0 THEN 'PASS' "
            f"ELSE '{severity}' END",
        }
        for category, (violation, severity) in VALIDATION_CHECKS.items()
    }
    return unpivot(totals_df, "category", result_exprs)


def summarize_results(results_df: DataFrame) -> DataFrame:
    """Count check results by status and add a verdict, per category and overall (``ALL``)."""
    counts_df = aggregate_by(
        with_columns(results_df, category="explode(array(category, 'ALL'))"),
        ["category"],
        total="count(*)",
        **{
            name: f"count_if(status = '{status}')"
            for name, status in _STATUS_COUNTS.items()
        },
    )
    verdict_expr = (
        "CASE WHEN failed = 0 THEN 'PASS' "
        f"WHEN failed <= passed div {PASSES_PER_TOLERATED_FAILURE} THEN 'PASS_WITH_MINOR_ISSUES' "
        "ELSE 'FAIL' END"
    )
    return with_columns(counts_df, verdict=verdict_expr)


def build_json_report(results_df: DataFrame) -> str:
    """Serialize the overall summary, category summaries and all check results as JSON."""
    check_results = [row.asDict() for row in sorted(results_df.collect())]
    summaries = {
        row.category: row.asDict() for row in summarize_results(results_df).collect()
    }
    report = {
        "validation_summary": summaries.pop("ALL"),
        "test_results": check_results,
        "category_summary": [summaries[category] for category in sorted(summaries)],
    }
    return json.dumps(report, indent=1)


def _run_validation(run: Run) -> int:
    row_count = run.warehouse.replace(VALIDATION_RESULTS, run_validation_checks(run))
    folder = run.warehouse.root / REPORT_FOLDER
    filename = f"{uuid.uuid4().hex}.json"
    folder.publish_text(
        filename, build_json_report(run.warehouse.read(VALIDATION_RESULTS))
    )
    run.log.add(
        VALIDATION.name, INFO, message=f"The report is {(folder / filename).path}"
    )
    return row_count


VALIDATION = Job("validation_report", Stage.REPORTS, _run_validation)


def validation_report(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Run the suite, store its results, publish the JSON report, and return the summary."""
    return summarize_results(
        VALIDATION.run(spark, staging_dir, **options).warehouse.read(VALIDATION_RESULTS)
    )
