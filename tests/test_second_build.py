"""Tests that a rebuild from corrected input leaves no stale data in facts, bridges or reports."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rollbook.dimensions.directory import organization_table
from rollbook.dimensions.people import PEOPLE
from rollbook.plans.build import build
from rollbook.plans.run import Run
from rollbook.sources.schemas import STAGING_TABLES, row_id

ORG_KINDS = (
    "sea",
    "ieu",
    "lea",
    "school",
    "authorizer",
    "manager",
    "network",
    "ps_institution",
)
HISTORY_TABLES = (PEOPLE, *map(organization_table, ORG_KINDS))

# Dimensions retain every version, so their source tables are only corrupted by nulling these columns.
EMPTIED_COLUMNS = {
    "code_crosswalk": (),
    "org_directory": ("funding",),
    "k12_enrollment": ("grade_level", "exit_type", "hispanic"),
    "staff_assignment": ("classification", "fte"),
    "ps_enrollment": ("term", "race_types"),
}


def write_corrupted_staging(output_dir: Path, sample_dir: Path) -> str:
    """Write the sample with synthetic defects: null columns, dropped rows and wrong row IDs."""
    for name in STAGING_TABLES:
        table = pq.read_table(sample_dir / f"{name}.parquet")
        if name in EMPTIED_COLUMNS:
            overrides = {
                column: pa.nulls(len(table), table[column].type)
                for column in EMPTIED_COLUMNS[name]
            }
        else:
            table = table[::2]
            overrides = {row_id(name): pc.negate(table[row_id(name)])}
        columns = {
            column: overrides.get(column, table[column])
            for column in table.column_names
        }
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corrected(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def second_run(tmp_path_factory) -> dict:
    return {
        "warehouse_dir": str(tmp_path_factory.mktemp("warehouse")),
        "run_id": "second",
    }


@pytest.fixture(scope="module")
def manifests(spark, corrected, second_run, tmp_path_factory):
    """Build from corrupted, then corrected input; return the history table manifests after each."""
    corrupted_dir = write_corrupted_staging(
        tmp_path_factory.mktemp("flawed"), Path(corrected)
    )
    warehouse = Run.start(spark, corrected, **second_run).warehouse
    build(spark, corrupted_dir, second_run["warehouse_dir"])
    first_manifests = list(map(warehouse.manifest, HISTORY_TABLES))
    build(spark, corrected, **second_run)
    return first_manifests, list(map(warehouse.manifest, HISTORY_TABLES))


def test_history_tables_with_unchanged_input_are_not_rewritten(manifests):
    first_manifests, second_manifests = manifests
    assert (
        all(manifest.number for manifest in first_manifests)
        and first_manifests == second_manifests
    )
