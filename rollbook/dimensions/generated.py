"""Populate the dimensions that are generated from option sets and rules rather than source data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.dimensions.calendar import AGES, DATES, SCHOOL_YEARS, store_calendar
from rollbook.dimensions.catalog import CODED_DIMENSIONS
from rollbook.dimensions.coded import CODED_MEMBERS, store_coded_members
from rollbook.dimensions.option_sets import LANGUAGES, store_languages
from rollbook.functions.unknowns import UNKNOWN_KEY
from rollbook.operators.frames import (
    create_literal_df,
    project,
    union_by_name,
    aggregate_by,
)
from rollbook.operators.history import with_unknown_member
from rollbook.plans.jobs import Job, Stage
from rollbook.plans.run import Run
from rollbook.session import run_concurrently
from rollbook.sources.warehouse import Table, Warehouse

FACT_TYPES = Table("dim_fact_types")

# Report types that facts are loaded for. Each code's 1-based position is its surrogate key.
FACT_TYPE_CODES = (
    "datapopulation",
    "submission",
    "childcount",
    "specedexit",
    "cte",
    "membership",
    "dropout",
    "grad",
    "titleIIIELOct",
    "titleIIIELSY",
    "sppapr",
    "titleI",
    "mep",
    "immigrant",
    "nord",
    "homeless",
    "chronic",
    "gradrate",
    "hsgradenroll",
    "other",
    "directory",
    "organizationstatus",
    "compsupport",
)

_DEDICATED_TABLES = {
    "date": DATES,
    "school_year": SCHOOL_YEARS,
    "age": AGES,
    "language": LANGUAGES,
    "fact_type": FACT_TYPES,
}
# Coded dimensions that share one table. Languages combine two code lists and have their own table.
COMBINED_DIMENSIONS = {
    name: attributes
    for name, attributes in CODED_DIMENSIONS.items()
    if name not in _DEDICATED_TABLES
}
GENERATED_NAMES = (*COMBINED_DIMENSIONS, *_DEDICATED_TABLES)


def fact_type_key(code: str) -> int:
    """Return the surrogate key for a fact type code."""
    return FACT_TYPE_CODES.index(code) + 1


def read_generated_keys(warehouse: Warehouse) -> DataFrame:
    """Return ``dimension`` and ``member_key`` for all stored members of generated dimensions."""
    exprs_by_table = {
        table: (f"'{name}'", f"{name}_key") for name, table in _DEDICATED_TABLES.items()
    }
    exprs_by_table[CODED_MEMBERS] = ("dimension", "member_key")
    key_dfs = [
        project(warehouse.read(table), dimension=dimension, member_key=key)
        for table, (dimension, key) in exprs_by_table.items()
        if warehouse.has(table)
    ]
    empty_df = create_literal_df(
        warehouse.root.spark, [], "dimension string, member_key bigint"
    )
    return union_by_name([empty_df, *key_dfs])


def _store_fact_types(run: Run) -> int:
    rows = [(fact_type_key(code), code) for code in FACT_TYPE_CODES]
    members_df = create_literal_df(
        run.spark, rows, "fact_type_key bigint, fact_type string"
    )
    dimension_df = with_unknown_member(members_df, "fact_type_key", fact_type="NA")
    return run.warehouse.insert_missing(FACT_TYPES, dimension_df, ["fact_type_key"])


def _load(run: Run) -> int:
    load_tasks = [
        partial(store_coded_members, run, COMBINED_DIMENSIONS),
        partial(store_calendar, run.warehouse),
        partial(store_languages, run),
        partial(_store_fact_types, run),
    ]
    return sum(run_concurrently(run.spark, load_tasks))


GENERATED_DIMENSIONS = Job(
    "populate_all_dimensions", Stage.DIMENSIONS, _load, beside_facts=True
)


def populate_all_dimensions(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Insert missing members into every generated dimension and return counts per dimension."""
    run = GENERATED_DIMENSIONS.run(spark, staging_dir, **options)
    return aggregate_by(
        read_generated_keys(run.warehouse),
        ["dimension"],
        members=f"count_if(member_key <> {UNKNOWN_KEY})",
        unknown_members=f"count_if(member_key = {UNKNOWN_KEY})",
    )
