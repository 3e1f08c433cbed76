"""Tests that rows for unrelated students and collections are pruned at scan time."""

import pytest
from rollbook.operators import key_filters
from rollbook.operators.key_filters import KeyFilter
from rollbook.plans.run import Run
from rollbook.sources import staging as staging_module
from tests.staged import enrollment, values


def get_scan_to_exchange_paths(df) -> list[list[str]]:
    """Return the plan operators from each scan up to the first shuffle or broadcast exchange."""

    def collect_paths(node, current_path):
        operator = node.simpleString(1000)
        current_path = (
            [] if "Exchange" in node.nodeName() else [operator, *current_path]
        )
        children = [node.children().apply(i) for i in range(node.children().size())]
        return [
            path for child in children for path in collect_paths(child, current_path)
        ] or [current_path]

    return collect_paths(df._jdf.queryExecution().executedPlan().initialPlan(), [])


@pytest.fixture(autouse=True)
def whole_plan_texts(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("max_keys", [1000, 100_000], ids=["joined", "broadcast"])
def test_full_key_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_keys
):
    monkeypatch.setattr(key_filters, "_WORDS", 256)
    events_df = spark.range(8 * 256).selectExpr("string(nullif(id, 0) * 50) AS pupil")
    students_df = spark.range(50 * 8 * 256).selectExpr(
        "id", "string(nullif(id, 0)) AS student"
    )
    key_filter = KeyFilter(events_df.union(events_df), "pupil", max_keys)
    retained_ids = values(key_filter.prune(students_df, "student"), "id")
    assert key_filter.is_broadcast == (max_keys > 8 * 256)
    assert [row_id for row_id in retained_ids if row_id % 50 == 0] == list(
        range(0, 50 * 8 * 256, 50)
    )
    assert len(retained_ids) < (0.02 + 0.05) * students_df.count()


COLLECTION_NAMES = [
    "SY2023 Main",
    "sy2023 main  ",
    " SY2023 Main",
    "SY2023 Fall",
    "it's",
    "",
    "  ",
    None,
]


@pytest.mark.parametrize("most", [1, 100], ids=["compared", "listed"])
def test_collection_filter_normalizes_names_like_ids(spark, stage, monkeypatch, most):
    monkeypatch.setattr(staging_module, "MAX_SPELLINGS", most)
    staging_dir = stage(
        k12_enrollment=[enrollment(collection_name=name) for name in COLLECTION_NAMES]
    )
    for name, expected_ids in {
        "": [6, 7, 8],
        "IT'S": [5],
        "sy2023 MAIN": [1, 2],
        "SY2031": [],
    }.items():
        run = Run.start(spark, staging_dir, collection=name).in_collection()
        assert (
            values(run.staging.table("k12_enrollment"), "enrollment_id") == expected_ids
        )
