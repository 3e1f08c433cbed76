"""Entity resolution: cluster the student ids that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.dates import NULL_DATE_SENTINEL
from rollbook.functions.text import match_key
from rollbook.operators.frames import project, union_by_name, aggregate_by
from rollbook.operators.graphs import connected_components
from rollbook.operators.joins import lookup
from rollbook.plans.run import Run
from rollbook.session import materialize

# Placeholder that source systems use when a student's id is unknown.
PLACEHOLDER_STUDENT_ID = "9999999999"


def cluster_student_ids(people_df: DataFrame) -> DataFrame:
    """Cluster ``student_id`` values by matching on first name, last name and birthdate.

    Each id is linked to the minimum id with the same match key. This yields the same connected
    components as pairwise linking, with only one edge per row.
    """
    is_matchable = f"rtrim(first_name) <> '' AND rtrim(last_name) <> '' AND birthdate <> {NULL_DATE_SENTINEL}"
    signature = f"IF({is_matchable}, {match_key('first_name', 'last_name', 'string(birthdate)')}, NULL)"
    signatures_df = materialize(
        project(people_df, "student_id", signature=signature).distinct()
    )

    groups_df = aggregate_by(
        signatures_df, ["signature"], lowest="min(student_id)", ids="count(*)"
    )
    edges_df = lookup(
        signatures_df, groups_df.filter("ids > 1"), ["signature"], "inner"
    )
    components_df = connected_components(
        project(edges_df, left="student_id", right="lowest")
    )

    clustered_df = project(
        lookup(
            project(signatures_df, "student_id").distinct(),
            components_df,
            {"node": "student_id"},
        ),
        "student_id",
        cluster_id="coalesce(smallest, student_id)",
    )
    non_root_counts_df = aggregate_by(components_df, ["smallest"], others="count(*)")
    joined_df = lookup(clustered_df, non_root_counts_df, {"smallest": "cluster_id"})
    return project(
        joined_df, "student_id", "cluster_id", cluster_size="1 + coalesce(others, 0)"
    )


def person_identity_clusters(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Cluster K-12 and postsecondary student ids transitively across id and name changes."""
    staging = Run.start(spark, staging_dir, **options).staging
    people_df = union_by_name(
        project(df, "student_id", "first_name", "last_name", "birthdate")
        for df in staging.tables(["k12_enrollment", "ps_enrollment"]).values()
    )
    return cluster_student_ids(
        people_df.filter(f"student_id <> '{PLACEHOLDER_STUDENT_ID}'")
    )
