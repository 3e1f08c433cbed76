"""Tests for atomic warehouse table writes and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from rollbook.operators.frames import create_literal_df
from rollbook.session import drop_materialized, materialize, scratch_folder
from rollbook.sources.folders import Folder
from rollbook.sources.warehouse import Table, Warehouse
from tests.staged import values

FACTS = Table("facts", ("year",))
FIRST_LOAD = [(None, "a"), (2022, "b"), (2023, "c")]


@pytest.fixture
def rows(spark):
    return lambda *records: create_literal_df(spark, records, "year int, value string")


@pytest.fixture
def warehouse(spark, warehouse_dir, rows):
    seeded_warehouse = Warehouse(Folder(spark, warehouse_dir))
    assert seeded_warehouse.replace(FACTS, rows(*FIRST_LOAD)) == 3
    return seeded_warehouse


def test_replace_overwrites_only_specified_partitions(warehouse, rows):
    warehouse.replace(FACTS, rows((2023, "d"), (None, "e")), {"year": [2023, None]})
    assert values(warehouse.read(FACTS)) == [(None, "e"), (2022, "b"), (2023, "d")]


def test_replace_with_empty_df_clears_target_partitions(warehouse, rows):
    warehouse.replace(FACTS, rows(), {"year": [2023]})
    assert values(warehouse.read(FACTS)) == FIRST_LOAD[:2]
    warehouse.replace(FACTS, rows())
    assert values(warehouse.read(FACTS), "value") == []


def test_failed_load_preserves_existing_partition(spark, warehouse):
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "2023 AS year", "IF(id = 99, raise_error('lost'), 'new') AS value"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(FACTS, failing_df, {"year": [2023]})
    assert values(warehouse.read(FACTS)) == FIRST_LOAD


def test_replace_rejects_rows_outside_specified_partitions(warehouse, rows):
    with pytest.raises(ValueError, match="outside"):
        warehouse.replace(FACTS, rows((2022, "x")), {"year": [2023]})
    assert values(warehouse.read(FACTS)) == FIRST_LOAD


def test_overwriting_table_from_itself_preserves_reader_snapshot(warehouse):
    snapshot_df = warehouse.read(FACTS)
    warehouse.replace(FACTS, snapshot_df.selectExpr("year", "upper(value) AS value"))
    assert values(warehouse.read(FACTS), "value") == ["A", "B", "C"]
    assert values(snapshot_df) == FIRST_LOAD
    (superseded_path,) = warehouse.superseded_loads(FACTS)
    assert Path(superseded_path).exists()


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(warehouse, rows):
    warehouse.replace(
        FACTS, rows((2023, "d")).selectExpr("*", "1 AS extra"), {"year": [2023]}
    )
    assert values(warehouse.read(FACTS), "value", "extra") == [
        ("a", None),
        ("b", None),
        ("d", 1),
    ]
    with pytest.raises(ValueError, match="type"):
        warehouse.append(FACTS, rows((2023, "d")).selectExpr("year", "1 AS value"))


def test_only_missing_rows_are_inserted(warehouse, rows):
    assert (
        warehouse.insert_missing(FACTS, rows((2021, "b"), (2021, "z")), ["value"]) == 1
    )
    assert values(warehouse.read(FACTS).filter("year = 2021")) == [(2021, "z")]


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.publish_text("state.json", "först")
    with pytest.raises(FileExistsError):
        folder.publish_text("state.json", "second")
    assert folder.read_text("state.json") == "först"


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_folder(spark).path.startswith(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_only_current_application_scratch_tables_can_be_dropped(spark, warehouse):
    materialized_df = materialize(warehouse.read(FACTS))
    data_file = Folder(spark, materialized_df.inputFiles()[0])
    assert data_file.exists()
    drop_materialized(materialized_df)
    assert not data_file.exists()
    with pytest.raises(KeyError):
        drop_materialized(warehouse.read(FACTS))
    with pytest.raises(PermissionError):
        warehouse.root.remove_temporary()
