"""Generate and store the members of coded dimensions."""

from pyspark.sql import DataFrame, SparkSession

from rollbook import domains
from rollbook.dimensions.catalog import (
    CODED_DIMENSIONS,
    Dimensions,
    member_key_from_array,
    with_member_keys,
)
from rollbook.dimensions.federal_codes import FEDERAL_CODES, federal_code
from rollbook.functions.text import clean_code
from rollbook.functions.unknowns import MISSING
from rollbook.operators.combinations import combinations
from rollbook.operators.crosswalk import Code, Crosswalk
from rollbook.operators.frames import (
    create_literal_df,
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from rollbook.operators.joins import lookup
from rollbook.plans.run import Run
from rollbook.sources.warehouse import Table, Warehouse

CODED_MEMBERS = Table("dim_coded_members")


def build_attribute_options(crosswalk: Crosswalk, dimensions: Dimensions) -> DataFrame:
    """Build one row per dimension, attribute position (``place``) and allowed ``code``."""
    fixed_options = create_literal_df(
        crosswalk.rows.sparkSession,
        [
            (dimension, position, attribute.domain, code)
            for dimension, attributes in dimensions.items()
            for position, attribute in enumerate(attributes.values())
            for code in (MISSING, *attribute.fixed)
        ],
        "dimension string, place int, domain string, code string",
    )
    attributes = fixed_options.filter(f"code = '{MISSING}'").drop("code")
    domain_options = attributes.join(
        project(crosswalk.option_sets(), "domain", "code"), "domain"
    )
    all_options = union_by_name(
        [
            with_columns(fixed_options, precedence="1"),
            with_columns(domain_options, precedence="2"),
        ]
    )
    return aggregate_by(
        with_columns(all_options, compared=clean_code("code")),
        ["dimension", "place", "domain", "compared"],
        code="min_by(code, precedence)",
    )


def max_attribute_count(dimensions: Dimensions) -> int:
    """Return the maximum number of attributes in any of the dimensions."""
    return max(len(attributes) for attributes in dimensions.values())


def build_coded_members(crosswalk: Crosswalk, dimensions: Dimensions) -> DataFrame:
    """Build every dimension member with its key and its ``codes`` in attribute order."""
    options = with_columns(
        build_attribute_options(crosswalk, dimensions), option="code"
    )
    members = combinations(options, ["dimension"], max_attribute_count(dimensions))
    return project(
        members,
        "dimension",
        member_key=member_key_from_array("choices"),
        codes="choices",
    )


def store_coded_members(run: Run, dimensions: Dimensions) -> int:
    """Insert missing dimension members and return the number inserted."""
    members = build_coded_members(run.codes, dimensions)
    return run.warehouse.insert_missing(
        CODED_MEMBERS, members, ["member_key", "dimension"]
    )


def read_coded_dimension(
    warehouse: Warehouse, name: str, dimensions: Dimensions = CODED_DIMENSIONS
) -> DataFrame:
    """Read a coded dimension, with a column for each attribute and each federal code."""
    members = warehouse.read(CODED_MEMBERS).filter(f"dimension = '{name}'")
    attribute_columns = {
        attribute: f"codes[{position}]"
        for position, attribute in enumerate(dimensions[name])
    }
    federal_columns = {
        f"{attribute}_federal_code": federal_code(attribute, value)
        for attribute, value in attribute_columns.items()
        if attribute in FEDERAL_CODES
    }
    return project(members, "member_key", **attribute_columns, **federal_columns)


def with_discipline_status(actions: DataFrame, crosswalk: Crosswalk) -> DataFrame:
    """Map the discipline status attributes of disciplinary actions to standard codes."""
    return crosswalk.standardize_together(
        actions,
        {"services_after_removal": "services_after_removal"},
        action_taken=Code("action_taken", domains.ACTION_TAKEN),
        removal_method=Code("removal_method", domains.REMOVAL_METHOD),
        interim_removal=Code("interim_removal", domains.INTERIM_REMOVAL),
        interim_reason=Code("interim_reason", domains.INTERIM_REASON),
    )


def populate_junk_dimension(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Store the discipline status dimension and return the action count for each member."""
    run = Run.start(spark, staging_dir, **options)
    name = "discipline_status"
    store_coded_members(run, {name: CODED_DIMENSIONS[name]})
    actions = with_discipline_status(run.staging.table("discipline"), run.codes)
    action_counts = aggregate_by(
        with_member_keys(actions, name), [f"{name}_key"], actions="count(*)"
    )
    members = lookup(
        read_coded_dimension(run.warehouse, name),
        action_counts,
        {f"{name}_key": "member_key"},
    )
    return project(
        members,
        *CODED_DIMENSIONS[name],
        member_id="member_key",
        actions="coalesce(actions, 0)",
    )
