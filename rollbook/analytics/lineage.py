"""School lineage across mergers and id changes."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.dimensions.directory import read_directory_rows, get_latest_versions
from rollbook.operators.frames import project
from rollbook.operators.graphs import find_roots
from rollbook.operators.joins import lookup
from rollbook.plans.run import Run


def school_lineage(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Trace each school's prior ids back to the original school, so reports can span id changes.

    Traversal stops at a prior id that matches no school. Paths that reach a cycle are flagged as
    ``looped``.
    """
    staging = Run.start(spark, staging_dir, **options).staging
    schools_df = get_latest_versions(read_directory_rows(staging, "school"), "prior_id")
    edges_df = lookup(
        schools_df,
        project(schools_df, "org_id", parent="org_id"),
        {"org_id": "prior_id"},
    )
    return project(
        find_roots(project(edges_df, "parent", node="org_id")),
        school_id="node",
        origin_id="origin",
        hops="int(hops)",
        looped="origin IS NULL",
    )
