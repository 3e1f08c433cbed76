"""Organization version history (SCD Type 2), shared by all organization dimension loads.

The directory resends each organization every year and after every change. Rows with the same ID
and start date form one *version*, which takes its values from the most recently received row.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rollbook import domains
from rollbook.functions.ranking import best_entry
from rollbook.functions.text import clean_code, is_one_of
from rollbook.functions.unknowns import UNKNOWN_KEY
from rollbook.operators.crosswalk import Code, Crosswalk
from rollbook.operators.frames import with_columns, last_per_key, project, union_by_name
from rollbook.operators.history import (
    find_new_or_changed_rows,
    day_before_next_start,
    get_max_key,
    drop_unknown_member,
    upsert,
    assign_surrogate_keys,
    with_unknown_member,
)
from rollbook.plans.jobs import Job, Stage
from rollbook.plans.run import Run
from rollbook.session import materialize
from rollbook.sources.keyed import BY_BUCKET
from rollbook.sources.staging import Staging
from rollbook.sources.warehouse import Table

ORG_VERSION_KEY = ("org_id", "start_date")

_ADDRESS_TYPES = ("mailing", "physical")
_ADDRESS_PARTS = ("street", "city", "state_code", "postal_code")


def organization_table(kind: str) -> Table:
    """Return the dimension table for one kind of organization."""
    return Table(f"dim_{kind}s", BY_BUCKET)


def read_directory_rows(staging: Staging, kind: str) -> DataFrame:
    """Read the staged directory rows for one kind of organization."""
    return staging.table("org_directory").filter(f"org_kind = '{kind}'")


def filter_versionable_rows(rows: DataFrame) -> DataFrame:
    """Keep directory rows with an ID and start date, renaming columns to match the dimension."""
    valid_rows = rows.filter("org_id IS NOT NULL AND record_start IS NOT NULL")
    return valid_rows.withColumnsRenamed(
        {"org_row_id": "source_id", "record_start": "start_date"}
    )


def deduplicate_versions(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the latest directory row for each version, with the given columns."""
    projected = project(
        filter_versionable_rows(rows),
        *ORG_VERSION_KEY,
        "source_id",
        "record_end",
        *columns,
    )
    return last_per_key(projected, ORG_VERSION_KEY, "source_id")


def get_latest_versions(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each organization in the directory rows."""
    projected = project(
        filter_versionable_rows(rows), *ORG_VERSION_KEY, "source_id", *columns
    )
    return last_per_key(projected, ["org_id"], "struct(start_date, source_id)")


def with_end_dates(versions: DataFrame) -> DataFrame:
    """End each version the day before the next starts, using ``record_end`` for the last one."""
    end_dated_versions = with_columns(
        versions, end_date=day_before_next_start("org_id")
    )
    return with_columns(end_dated_versions, end_date="coalesce(end_date, record_end)")


def with_addresses(
    rows: DataFrame, crosswalk: Crosswalk, address_filter: str = "true"
) -> DataFrame:
    """Replace the address array with columns for the top-ranked mailing and physical addresses."""
    type_codes = Code("addresses.address_type", domains.ADDRESS_TYPE)
    preferred_addresses = {
        kind: best_entry(
            "addresses", f"{is_one_of('_types[place]', kind)} AND {address_filter}"
        )
        for kind in _ADDRESS_TYPES
    }
    address_columns = {
        f"{kind}_{field}": f"{kind}.{field}"
        for kind in preferred_addresses
        for field in _ADDRESS_PARTS
    }
    enriched = with_columns(
        crosswalk.translate_list(rows, "_types", type_codes), **preferred_addresses
    )
    return with_columns(
        enriched,
        **address_columns,
        without=["addresses", "_types", *preferred_addresses],
    )


def has_out_of_state_address(*address_types: str) -> str:
    """Return SQL testing if any given address is known to be outside the organization's state."""
    org_state = clean_code("state_code")
    is_out_of_state = " OR ".join(
        f"{clean_code(f'{kind}_state_code')} <> {org_state}" for kind in address_types
    )
    return f"coalesce({is_out_of_state}, false)"


def upsert_org_versions(run: Run, kind: str, incoming: DataFrame) -> int:
    """Upsert incoming versions into the stored dimension and return its total version count.

    Every fact load refreshes its dimensions first, so most batches change little or nothing.
    Only buckets containing changed organizations are rewritten, with recomputed end dates.
    """
    table = organization_table(kind)
    dimension = run.keyed(table, ["org_id"])
    existing_rows = dimension.around(incoming)
    if existing_rows is not None:
        incoming = materialize(
            find_new_or_changed_rows(existing_rows, incoming, ORG_VERSION_KEY)
        )

    def merge_versions(stored: DataFrame | None) -> DataFrame:
        max_key = get_max_key(run.warehouse.find(table), "org_key")
        incoming_with_keys = assign_surrogate_keys(
            incoming, ["source_id"], "org_key", max_key
        )
        if stored is None:
            return with_unknown_member(with_end_dates(incoming_with_keys), "org_key")
        versions = upsert(
            drop_unknown_member(stored, "org_key"),
            incoming_with_keys,
            ORG_VERSION_KEY,
            "org_key",
        )
        return union_by_name(
            [with_end_dates(versions), stored.filter(f"org_key = {UNKNOWN_KEY}")]
        )

    return dimension.rewrite(incoming, merge_versions) - 1


def read_org_versions(run: Run, kind: str) -> DataFrame:
    """Read the stored versions of one kind of organization, excluding the unknown member."""
    return drop_unknown_member(run.warehouse.read(organization_table(kind)), "org_key")


def make_organization_job(
    name: str, kind: str, build_versions: Callable[[Run, DataFrame], DataFrame]
) -> Job:
    """Create a job that applies ``build_versions`` to the run's directory rows and upserts them."""

    def load(run: Run) -> int:
        rows = read_directory_rows(run.in_collection().staging, kind)
        return upsert_org_versions(run, kind, build_versions(run, rows))

    return Job(name, Stage.DIMENSIONS, load)
