"""The annual federal directory of districts and schools."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.bridges.grades import GRADE_BRIDGES, GRADE_BRIDGE_TABLES
from rollbook.dimensions.directory import read_org_versions
from rollbook.facts.organizations import ORGANIZATION_COUNTS, ORGANIZATION_FACTS
from rollbook.facts.storage import BY_YEAR, store_facts, read_run_facts
from rollbook.operators.frames import project, union_by_name, aggregate_by
from rollbook.operators.joins import lookup
from rollbook.plans.jobs import Job, Stage
from rollbook.plans.run import Run
from rollbook.sources.warehouse import Table

DIRECTORY_REPORT = Table("report_directory", BY_YEAR)

_FUNDING_COLUMNS = ("allocation", "title_i_allocation", "parental_funds")
_LOCATION_COLUMNS = ("mailing_city", "physical_city", "out_of_state")
# Source expressions for the columns that differ between the district and school dimensions.
_COLUMNS_BY_ORG_KIND = {
    "lea": {
        "parent_id": "string(NULL)",
        "org_type": "lea_type",
        "charter": "charter_status",
    },
    "school": {"parent_id": "lea_id", "org_type": "school_type", "charter": "charter"},
}


def build_directory_entries(run: Run, kind: str) -> DataFrame:
    """Return one row per year and district or school, with the version its facts reference.

    Grants and grades are each pre-aggregated to one row per version to avoid join fan-out.
    """
    join_key = f"{kind}_key"
    facts_df = read_run_facts(run, ORGANIZATION_FACTS).filter(f"org_kind = '{kind}'")
    funding_df = aggregate_by(
        facts_df,
        ["school_year", "org_kind", join_key],
        **{c: f"sum({c})" for c in _FUNDING_COLUMNS},
    )
    versions_df = project(
        read_org_versions(run, kind),
        "org_key",
        "org_id",
        "start_date AS version",
        "org_name",
        "status",
        *_LOCATION_COLUMNS,
        **_COLUMNS_BY_ORG_KIND[kind],
    )
    grade_list_expr = "array_join(sort_array(collect_set(grade_level)), ',')"
    grades_df = aggregate_by(
        run.warehouse.read(GRADE_BRIDGE_TABLES[kind]),
        [join_key],
        grades=grade_list_expr,
    )
    return project(
        lookup(
            lookup(funding_df, versions_df, {"org_key": join_key}),
            grades_df,
            [join_key],
        ),
        "school_year",
        "org_kind",
        "org_id",
        "version",
        "org_name",
        "parent_id",
        "org_type",
        "status",
        "charter",
        *_LOCATION_COLUMNS,
        "grades",
        *_FUNDING_COLUMNS,
    )


def _write_report(run: Run) -> int:
    entries_df = union_by_name(
        build_directory_entries(run, kind) for kind in _COLUMNS_BY_ORG_KIND
    )
    return store_facts(run, DIRECTORY_REPORT, entries_df)


REPORT_DIRECTORY = Job(
    "federal_directory_report",
    Stage.REPORTS,
    _write_report,
    (ORGANIZATION_COUNTS, GRADE_BRIDGES),
)


def federal_directory_report(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Report each year's districts and schools with type, status, grades and federal funds."""
    return read_run_facts(
        REPORT_DIRECTORY.run(spark, staging_dir, **options), DIRECTORY_REPORT
    )
