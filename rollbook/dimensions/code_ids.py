"""Stable numeric IDs for standard codes, for systems that reference codes by number."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rollbook import domains
from rollbook.functions.text import clean_code
from rollbook.operators.crosswalk import Crosswalk, Domain
from rollbook.operators.frames import with_columns, project, union_by_name, aggregate_by
from rollbook.operators.joins import lookup
from rollbook.plans.run import Run


def build_code_id_lookup(
    crosswalk: Crosswalk, code_lists: Mapping[str, Domain]
) -> DataFrame:
    """Map each ``code_list``, source ``code`` and ``school_year`` to the ID of its standard code.

    The ID is the standard code's lowest crosswalk ID across all years, so synonyms share it.
    """
    entries = union_by_name(
        with_columns(crosswalk.entries_of(domain), code_list=f"'{name}'")
        for name, domain in code_lists.items()
    )
    first_id = (
        f"min(crosswalk_id) OVER (PARTITION BY code_list, {clean_code('output_code')})"
    )
    return aggregate_by(
        with_columns(entries, first_id=first_id),
        ["code_list", "code", "school_year"],
        code_id="min_by(first_id, crosswalk_id)",
    )


def with_code_id(
    rows: DataFrame, id_lookup: DataFrame, output_column: str, code: str, code_list: str
) -> DataFrame:
    """Add the ID of ``code``. ``code_list`` is a SQL expression, so it can vary by parent type."""
    join_keys = {
        "code": clean_code(code),
        "code_list": code_list,
        "school_year": "school_year",
    }
    return lookup(rows, id_lookup, join_keys).withColumnRenamed(
        "code_id", output_column
    )


def resolve_reference_ids(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Resolve each directory row's type, status and state IDs using its ``org_kind``'s domains."""
    run = Run.start(spark, staging_dir, **options)
    id_lookup = build_code_id_lookup(
        run.codes,
        {
            "state": domains.STATE,
            **{
                f"type of {kind}": domain
                for kind, domain in domains.ORGANIZATION_TYPE.items()
            },
            **{
                f"status of {kind}": domain
                for kind, domain in domains.OPERATIONAL_STATUS.items()
            },
        },
    )
    rows = run.staging.table("org_directory")
    rows = with_code_id(
        rows, id_lookup, "type_ref", "org_type", "'type of ' || org_kind"
    )
    rows = with_code_id(
        rows, id_lookup, "status_ref", "operational_status", "'status of ' || org_kind"
    )
    rows = with_code_id(rows, id_lookup, "state_ref", "state_code", "'state'")
    return project(rows, "org_row_id", "type_ref", "status_ref", "state_ref")
