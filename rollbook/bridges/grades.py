"""Bridge tables for the grades offered by each school version, rolled up to districts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.dimensions.catalog import with_member_keys
from rollbook.dimensions.directory import read_org_versions
from rollbook.dimensions.generated import GENERATED_DIMENSIONS
from rollbook.dimensions.organizations import DISTRICTS, SCHOOLS
from rollbook.facts.members import with_organization
from rollbook.operators.frames import project, union_by_name
from rollbook.plans.jobs import Job, Stage
from rollbook.plans.run import Run
from rollbook.session import run_concurrently
from rollbook.sources.warehouse import Table

GRADE_BRIDGE_TABLES = {
    "school": Table("bridge_school_grades"),
    "lea": Table("bridge_lea_grades"),
}


def get_offered_grades(run: Run, kind: str) -> DataFrame:
    """Return the distinct grades offered per school or district version, depending on ``kind``."""
    grades_df = project(
        read_org_versions(run, "school"),
        "lea_id",
        school_id="org_id",
        school_key="org_key",
        school_version="start_date",
        grade_level="explode(grade_levels)",
    )
    if kind == "lea":
        grades_df = with_organization(grades_df, run, "lea", "school_version")
    bridge_df = project(
        grades_df, f"{kind}_key", f"{kind}_id", f"{kind}_version", "grade_level"
    )
    return with_member_keys(bridge_df.dropna().distinct(), "grade_level")


def _store(run: Run, kind: str) -> int:
    grain = [f"{kind}_key", "grade_level_key"]
    return run.warehouse.insert_missing(
        GRADE_BRIDGE_TABLES[kind], get_offered_grades(run, kind), grain
    )


def _load(run: Run) -> int:
    return sum(
        run_concurrently(
            run.spark, [partial(_store, run, kind) for kind in GRADE_BRIDGE_TABLES]
        )
    )


GRADE_BRIDGES = Job(
    "load_bridge_grades_offered",
    Stage.BRIDGES,
    _load,
    (DISTRICTS, SCHOOLS, GENERATED_DIMENSIONS),
)


def load_bridge_grades_offered(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Load the grades that each school version offers, and roll them up to district versions."""
    run = GRADE_BRIDGES.run(spark, staging_dir, **options)
    return union_by_name(
        project(
            run.warehouse.read(table),
            org_kind=f"'{kind}'",
            org_id=f"{kind}_id",
            version=f"{kind}_version",
            grade_level="grade_level",
        )
        for kind, table in GRADE_BRIDGE_TABLES.items()
    )
