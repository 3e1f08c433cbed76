"""Organization dimensions and the versioned attributes of each kind of organization.

Each ``load_`` function writes its dimension and returns the stored versions. See ``Run.start`` for
the supported ``options``; ``collection`` restricts a load to a single data collection.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook import domains
from rollbook.dimensions.directory import (
    ORG_VERSION_KEY,
    filter_versionable_rows,
    deduplicate_versions,
    read_directory_rows,
    make_organization_job,
    has_out_of_state_address,
    read_org_versions,
    with_addresses,
)
from rollbook.dimensions.people import OFFICERS
from rollbook.dimensions.states import ansi_code
from rollbook.functions.dates import overlaps
from rollbook.functions.text import clean_code, clean_id, decode, is_one_of
from rollbook.functions.unknowns import UNKNOWN_KEY, as_word, or_missing
from rollbook.operators.crosswalk import Code
from rollbook.operators.frames import with_columns, last_per_key, project, aggregate_by
from rollbook.operators.joins import lookup
from rollbook.plans.jobs import run_jobs
from rollbook.plans.run import Run

# Numeric codes used in federal reports for district statuses and school types.
DISTRICT_STATUS_NUMBERS = {
    "Open": 1,
    "Closed": 2,
    "New": 3,
    "Added": 4,
    "ChangedBoundary": 5,
    "Inactive": 6,
    "FutureAgency": 7,
    "Reopened": 8,
}
SCHOOL_TYPE_NUMBERS = {
    "Regular": 1,
    "Special": 2,
    "CareerAndTechnical": 3,
    "Alternative": 4,
    "Reportable": 5,
}
# District types that can have a charter status.
CHARTER_DISTRICT_TYPES = ("RegularNotInSupervisoryUnion", "IndependentCharterDistrict")

_BASE_COLUMNS = ("org_name", "state_code", "school_year", "addresses")
_FIRST_PHONE = "get(phones, 0).phone AS phone"
_PRIMARY_PHONE = "get(filter(phones, listed -> listed.is_primary), 0).phone AS phone"
_CITY_COLUMNS = ("mailing_city", "physical_city")


def agency_versions(run: Run, rows: DataFrame) -> DataFrame:
    """Build state agency versions. State names are stable, so any crosswalk year can be used."""
    versions_df = deduplicate_versions(
        rows, *_BASE_COLUMNS, "officer_id", "officer_name", _PRIMARY_PHONE
    )
    versions_df = with_columns(versions_df, state_ansi_code=ansi_code("state_code"))
    entries_df = run.codes.entries_of(domains.STATE)
    states_df = aggregate_by(
        entries_df, ["code"], state_name="min_by(output_code, crosswalk_id)"
    )
    return lookup(
        with_addresses(versions_df, run.codes),
        states_df,
        {"code": clean_code("state_code")},
    )


def regional_unit_versions(run: Run, rows: DataFrame) -> DataFrame:
    """Build versions of regional units, the level between the state agency and its districts."""
    versions_df = deduplicate_versions(
        rows, *_BASE_COLUMNS, "parent_id AS sea_id", _FIRST_PHONE
    )
    versions_df = with_addresses(versions_df, run.codes)
    return with_columns(
        versions_df, out_of_state=has_out_of_state_address("mailing", "physical")
    )


def district_versions(run: Run, rows: DataFrame) -> DataFrame:
    """Build district versions. ``NOTCHR`` is only assigned if the state has charter districts."""
    versions_df = deduplicate_versions(
        rows,
        *_BASE_COLUMNS,
        "parent_id AS ieu_id",
        "org_type AS lea_type",
        "operational_status AS status",
        "charter_status",
        "is_charter",
        "reported_federally",
        _FIRST_PHONE,
    )
    versions_df = run.codes.translate(
        with_addresses(versions_df, run.codes),
        lea_type=Code("lea_type", domains.ORGANIZATION_TYPE["lea"]),
        status=Code("status", domains.OPERATIONAL_STATUS["lea"]),
        charter_status=Code("charter_status", domains.CHARTER_STATUS),
    )
    charters_df = read_directory_rows(run.staging, "lea").filter(
        "is_charter AND org_id IS NOT NULL"
    )
    non_charter_status = "'NA'" if charters_df.isEmpty() else "'NOTCHR'"
    is_charter_district = (
        f"is_charter AND {is_one_of('lea_type', *CHARTER_DISTRICT_TYPES)}"
    )
    return with_columns(
        versions_df,
        status_number=decode("status", DISTRICT_STATUS_NUMBERS, UNKNOWN_KEY),
        charter_status=f"IF({is_charter_district}, {or_missing('charter_status')}, {non_charter_status})",
        out_of_state=has_out_of_state_address("mailing", "physical"),
    )


def school_versions(run: Run, rows: DataFrame) -> DataFrame:
    """Build school versions, including the grade levels offered."""
    versions_df = deduplicate_versions(
        rows,
        *_BASE_COLUMNS,
        "parent_id AS lea_id",
        "prior_id",
        "authorizer_id",
        "org_type AS school_type",
        "operational_status AS status",
        f"upper({as_word('is_charter')}) AS charter",
        "reported_federally",
        "grades_offered",
        _FIRST_PHONE,
    )
    versions_df = run.codes.translate(
        with_addresses(versions_df, run.codes),
        school_type=Code("school_type", domains.ORGANIZATION_TYPE["school"]),
        status=Code("status", domains.OPERATIONAL_STATUS["school"]),
    )
    grades = Code("grades_offered", domains.OFFERED_GRADE)
    return with_columns(
        run.codes.translate_list(versions_df, "grade_levels", grades).drop(
            "grades_offered"
        ),
        type_number=decode("school_type", SCHOOL_TYPE_NUMBERS, UNKNOWN_KEY),
        out_of_state=has_out_of_state_address("physical"),
    )


def charter_body_versions(kind: str, run: Run, rows: DataFrame) -> DataFrame:
    """Build authorizer or manager versions. Rows of unknown type never open or close a version."""
    translated_df = run.codes.translate(
        rows, org_type=Code("org_type", domains.ORGANIZATION_TYPE[kind])
    )
    valid_df = translated_df.filter("org_type IS NOT NULL")
    versions_df = deduplicate_versions(
        valid_df, *_BASE_COLUMNS, "org_type", _FIRST_PHONE
    )
    return with_addresses(versions_df, run.codes)


def network_versions(run: Run, rows: DataFrame) -> DataFrame:
    """Build education network versions."""
    return run.codes.translate(
        deduplicate_versions(rows, "org_name", "org_type", "school_year"),
        org_type=Code("org_type", domains.ORGANIZATION_TYPE["network"]),
    )


def college_versions(run: Run, rows: DataFrame) -> DataFrame:
    """Build college versions. Within a collection, only new attribute combinations open a version.

    Addresses must overlap the source row's date range. Each college's latest version stays open.
    """
    address_condition = overlaps(
        "entry.start_date",
        run.closed("entry.end_date"),
        "start_date",
        run.closed("record_end"),
    )
    enriched_df = run.codes.translate(
        with_addresses(filter_versionable_rows(rows), run.codes, address_condition),
        status=Code("operational_status", domains.OPERATIONAL_STATUS["ps_institution"]),
    )
    tracked_columns = ("org_name", "status", *_CITY_COLUMNS)
    normalized_columns = {f"_{column}": clean_id(column) for column in tracked_columns}
    deduplicated_df = aggregate_by(
        with_columns(enriched_df, **normalized_columns),
        ["org_id", "collection_name", *normalized_columns],
        start_date="min(start_date)",
        newest=f"max_by(struct(source_id, {', '.join(tracked_columns)}), source_id)",
    )
    candidates_df = project(
        deduplicated_df, *ORG_VERSION_KEY, "newest.*", record_end="date(NULL)"
    )
    return last_per_key(candidates_df, ORG_VERSION_KEY, "source_id")


AGENCIES = make_organization_job("load_dim_seas", "sea", agency_versions)
REGIONAL_UNITS = make_organization_job("load_dim_ieus", "ieu", regional_unit_versions)
DISTRICTS = make_organization_job("load_dim_leas", "lea", district_versions)
SCHOOLS = make_organization_job("load_dim_schools", "school", school_versions)
AUTHORIZERS = make_organization_job(
    "load_dim_charter_authorizers",
    "authorizer",
    partial(charter_body_versions, "authorizer"),
)
MANAGERS = make_organization_job(
    "load_dim_charter_managers", "manager", partial(charter_body_versions, "manager")
)
NETWORKS = make_organization_job("load_dim_networks", "network", network_versions)
COLLEGES = make_organization_job(
    "load_dim_ps_institutions", "ps_institution", college_versions
)


def load_dim_seas(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Load the history of the state agency, and add its chief officers to the people dimension."""
    run = run_jobs(Run.start(spark, staging_dir, **options), [AGENCIES, OFFICERS])
    officer_columns = ("officer_id", "officer_name")
    return _read_history(
        run,
        "sea",
        "state_code",
        "state_name",
        *officer_columns,
        *_CITY_COLUMNS,
        "phone",
    )


def load_dim_ieus(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Load the history of the regional units that districts belong to."""
    run = REGIONAL_UNITS.run(spark, staging_dir, **options)
    return _read_history(run, "ieu", "sea_id", *_CITY_COLUMNS, "out_of_state", "phone")


def load_dim_leas(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Load the history of districts, with type, status and charter status as standard codes."""
    run = DISTRICTS.run(spark, staging_dir, **options)
    code_columns = ("lea_type", "status", "status_number", "charter_status")
    return _read_history(run, "lea", *code_columns, *_CITY_COLUMNS, "out_of_state")


def load_dim_schools(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Load the history of schools, with their district, type, status and contact details."""
    run = SCHOOLS.run(spark, staging_dir, **options)
    code_columns = ("school_type", "type_number", "status", "charter")
    return _read_history(
        run, "school", "lea_id", *code_columns, *_CITY_COLUMNS, "out_of_state", "phone"
    )


def load_dim_charter_authorizers(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Load the history of charter school authorizers."""
    run = AUTHORIZERS.run(spark, staging_dir, **options)
    return _read_history(run, "authorizer", "org_type", *_CITY_COLUMNS, "phone")


def load_dim_charter_managers(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Load the history of charter management organizations."""
    run = MANAGERS.run(spark, staging_dir, **options)
    return _read_history(run, "manager", "org_type", *_CITY_COLUMNS, "phone")


def load_dim_networks(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Load the history of education networks."""
    return _read_history(
        NETWORKS.run(spark, staging_dir, **options), "network", "org_type"
    )


def load_dim_ps_institutions(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Load the history of colleges."""
    run = COLLEGES.run(spark, staging_dir, **options)
    return _read_history(run, "ps_institution", "status", *_CITY_COLUMNS)


def _read_history(run: Run, kind: str, *columns: str) -> DataFrame:
    return project(
        read_org_versions(run, kind), *ORG_VERSION_KEY, "end_date", "org_name", *columns
    )
