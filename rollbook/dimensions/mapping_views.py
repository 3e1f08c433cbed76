"""Views of the source values that map to each coded dimension member, by school year.

These views are for analysts and source system maintainers. Load jobs do not read them: translating
each attribute separately avoids the cross product of members, years and equivalent source values.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook import domains
from rollbook.dimensions.catalog import (
    MAPPED_DIMENSIONS,
    Dimensions,
    member_key_from_array,
)
from rollbook.dimensions.coded import build_attribute_options, max_attribute_count
from rollbook.functions.literals import literals
from rollbook.functions.text import clean_code, decode
from rollbook.functions.unknowns import FLAG_NUMBERS
from rollbook.operators.combinations import combinations
from rollbook.operators.crosswalk import Crosswalk
from rollbook.operators.frames import with_columns, project
from rollbook.operators.joins import lookup
from rollbook.plans.jobs import Job, Stage
from rollbook.plans.run import Run
from rollbook.sources.warehouse import Table, Warehouse

MAPPINGS = Table("member_mappings")


def build_member_mappings(crosswalk: Crosswalk, dimensions: Dimensions) -> DataFrame:
    """Return one row per member, crosswalk year and matching combination of source values.

    ``choices`` has one struct per attribute: its standard ``code``, the ``source`` value that maps
    to it (null if there is none), and the crosswalk row's ``input_code`` and ``use``.
    """
    yearly_options_df = with_columns(
        build_attribute_options(crosswalk, dimensions),
        school_year=f"explode(CAST(array({literals(crosswalk.years())}) AS array<int>))",
    )
    entries_df = project(
        crosswalk.entries,
        "domain",
        "school_year",
        "input_code",
        "use",
        compared=clean_code("output_code"),
        sent="coalesce(input_code, output_code)",
    )
    # Ethnicity is a separate source flag that maps directly to the Hispanic member.
    source_expr = (
        f"CASE WHEN domain IS NULL THEN string({decode('code', FLAG_NUMBERS)}) "
        f"WHEN sent IS NULL AND code = '{domains.HISPANIC}' THEN code ELSE sent END"
    )
    options_df = with_columns(
        lookup(yearly_options_df, entries_df, ["domain", "school_year", "compared"]),
        option=f"struct(code, {source_expr} AS source, input_code, use)",
    )
    mappings_df = combinations(
        options_df, ["dimension", "school_year"], max_attribute_count(dimensions)
    )
    return with_columns(mappings_df, member_key=member_key_from_array("choices.code"))


def read_mapping_view(warehouse: Warehouse, dimension: str) -> DataFrame:
    """Read one dimension's view, with each attribute's source value in ``<attribute>_map``."""
    columns = {}
    for index, attribute in enumerate(MAPPED_DIMENSIONS[dimension]):
        columns[attribute] = f"choices[{index}].code"
        columns[f"{attribute}_map"] = f"choices[{index}].source"
    mappings_df = warehouse.read(MAPPINGS).filter(f"dimension = '{dimension}'")
    return project(
        mappings_df,
        "member_key",
        "school_year",
        **columns,
        table_filter="array_max(choices.use)",
    )


def _publish(run: Run) -> int:
    return run.warehouse.replace(
        MAPPINGS, build_member_mappings(run.codes, MAPPED_DIMENSIONS)
    )


MAPPING_VIEWS = Job("build_all_mapping_views", Stage.DIMENSIONS, _publish)


def build_all_mapping_views(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Publish every mapping view, and return all their rows with the attributes as JSON objects."""
    run = MAPPING_VIEWS.run(spark, staging_dir, **options)
    when_clauses = " ".join(
        f"WHEN '{dimension}' THEN array({literals(attributes)})"
        for dimension, attributes in MAPPED_DIMENSIONS.items()
    )
    return project(
        with_columns(
            run.warehouse.read(MAPPINGS),
            attributes=f"CASE dimension {when_clauses} END",
        ),
        "dimension",
        "school_year",
        "member_key",
        table_filter="array_max(choices.use)",
        standard_codes="to_json(map_from_arrays(attributes, choices.code))",
        source_values="to_json(map_from_arrays(attributes, choices.source))",
    )


def economic_status_mapping_view(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Return the source values that map to each economic status, by school year."""
    crosswalk = Run.start(spark, staging_dir, **options).codes
    return project(
        build_member_mappings(
            crosswalk, {"economic_status": MAPPED_DIMENSIONS["economic_status"]}
        ),
        "school_year",
        economic="choices[0].code",
        economic_map="int(choices[0].source)",
        direct_certification="choices[1].code",
        direct_certification_map="int(choices[1].source)",
        food_eligibility="choices[2].code",
        food_eligibility_map="choices[2].input_code",
    )
