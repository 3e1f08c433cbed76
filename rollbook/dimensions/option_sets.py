"""Load option sets as small dimensions with sequential ids, and load the language dimension."""

from pyspark.sql import DataFrame, SparkSession

from rollbook import domains
from rollbook.dimensions.catalog import member_key
from rollbook.functions.text import clean_code
from rollbook.functions.unknowns import MISSING, UNKNOWN_KEY
from rollbook.operators.crosswalk import Crosswalk, Domain
from rollbook.operators.frames import with_columns, project, union_by_name, aggregate_by
from rollbook.operators.history import (
    drop_unknown_member,
    find_new_rows,
    with_unknown_member,
)
from rollbook.operators.joins import lookup
from rollbook.plans.run import Run
from rollbook.sources.warehouse import Table

OPTIONS = Table("dim_options")
LANGUAGES = Table("dim_languages")

_OPTION_KEY = ("domain", "option")


def insert_missing_options(run: Run, before_year: int | None = None) -> int:
    """Insert missing options, assigning sequential ids after each domain's current maximum.

    If ``before_year`` is set, only include options that appear in the crosswalk before that year.
    """
    options_df = run.codes.option_sets().filter(f"option <> '{MISSING}'")
    if before_year is not None:
        options_df = options_df.filter(f"first_year < {before_year:d}")
    unknown_members_df = project(
        run.codes.rows,
        domain=clean_code("table_name"),
        option=f"'{MISSING}'",
        code=f"'{MISSING}'",
        member_id=f"{UNKNOWN_KEY}L",
    ).distinct()

    existing_df = run.warehouse.find(OPTIONS)
    new_df = with_columns(
        find_new_rows(existing_df, options_df.drop("first_year"), _OPTION_KEY),
        member_id="bigint(row_number() OVER (PARTITION BY domain ORDER BY option))",
    )
    if existing_df is not None:
        max_ids_df = aggregate_by(existing_df, ["domain"], taken="max(member_id)")
        new_df = with_columns(
            lookup(new_df, max_ids_df, ["domain"]),
            member_id="member_id + greatest(taken, 0)",
        )
    inserts_df = union_by_name(
        [
            new_df.drop("taken"),
            find_new_rows(existing_df, unknown_members_df, _OPTION_KEY),
        ]
    )
    return run.warehouse.append(OPTIONS, inserts_df)


def build_language_dimension(crosswalk: Crosswalk) -> DataFrame:
    """Return one row per language in the ISO 639-2 or 639-3 list, with its code from each."""

    def get_language_codes(domain: Domain, column: str) -> DataFrame:
        options_df = crosswalk.option_sets().filter(
            f"domain = '{domain.name}' AND option <> ''"
        )
        return project(options_df, "option AS language", f"code AS {column}")

    iso_639_2_df = get_language_codes(domains.LANGUAGE, "code_639_2")
    return iso_639_2_df.join(
        get_language_codes(domains.LANGUAGE_639_3, "code_639_3"), "language", "full"
    )


def store_languages(run: Run) -> int:
    """Insert missing languages into the language dimension."""
    members_df = with_columns(
        build_language_dimension(run.codes), language_key=member_key(["language"])
    )
    dimension_df = with_unknown_member(
        drop_unknown_member(members_df, "language_key"),
        "language_key",
        language=MISSING,
    )
    return run.warehouse.insert_missing(LANGUAGES, dimension_df, ["language_key"])


def populate_option_dimensions(
    spark: SparkSession, staging_dir: str, cutoff_year: int = 2023, **options
) -> DataFrame:
    """Load options from before ``cutoff_year``, then the rest, and flag the later additions."""
    run = Run.start(spark, staging_dir, **options)
    insert_missing_options(run, before_year=cutoff_year)
    initial_options_df = project(
        run.warehouse.read(OPTIONS), *_OPTION_KEY, known_earlier="true"
    )
    insert_missing_options(run)
    return project(
        lookup(run.warehouse.read(OPTIONS), initial_options_df, _OPTION_KEY),
        "nullif(domain, '') AS domain",
        "code",
        "known_earlier IS NULL AS added_later",
        "member_id",
    )


def populate_language_dimension(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Load the language dimension, including languages that appear in only one code list."""
    run = Run.start(spark, staging_dir, **options)
    store_languages(run)
    return drop_unknown_member(run.warehouse.read(LANGUAGES), "language_key").drop(
        "language_key"
    )
