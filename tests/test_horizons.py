"""Test that single-year loads prune older history but retain the records their lookups need."""

import pytest

from rollbook.counts.homeless import HOMELESS
from rollbook.counts.subgroups import IMMIGRANT, TITLE_I
from rollbook.facts.statuses import build_status_periods
from rollbook.operators.key_filters import Horizon, KeyFilter
from rollbook.plans.jobs import Stage, run_jobs
from rollbook.plans.run import Run
from tests.staged import make_student_row, day, enrollment, values
from tests.test_pruning import get_scan_to_exchange_paths


@pytest.mark.parametrize("max_keys", [1, 100_000], ids=["joined", "broadcast"])
def test_only_exempt_keys_retain_rows_ending_before_horizon(spark, max_keys):
    exempt_keys = KeyFilter(spark.range(0, 300, 100), "id", max_keys)
    history_df = spark.range(300).selectExpr(
        "id", "explode(array(4, 4, 5, NULL)) AS last_day"
    )
    retained_df = Horizon("5", exempt_keys).prune(history_df, "id", "last_day")
    assert (
        exempt_keys.is_broadcast == (max_keys > 3)
        and retained_df.columns == history_df.columns
    )
    assert values(retained_df.filter("last_day = 4"), "id") == [
        0,
        0,
        100,
        100,
        200,
        200,
    ]
    assert retained_df.count() == 6 + 2 * 300


def test_old_history_is_retained_only_for_students_entering_before_horizon(
    spark, stage
):
    expired_period = {
        "immigrant_start": day("2020-09-01"),
        "immigrant_end": day("2021-01-31"),
    }
    staging = stage(
        k12_enrollment=[
            enrollment("1", "2020-08-15", "2021-06-01", school_year=2021),
            enrollment("1"),
            enrollment("2", "2020-08-15", "2021-06-01"),
        ],
        person_status=[
            make_student_row(student_id, immigrant=True, **expired_period)
            for student_id in "12"
        ],
    )
    run = run_jobs(
        Run.start(spark, staging, school_year=2023), [IMMIGRANT.job], Stage.DIMENSIONS
    )
    periods_df = run.looking_from("entry_date").recent(
        build_status_periods(run, "immigrant"), "last_day"
    )
    assert values(periods_df, "student_id") == ["2"]
    assert values(
        IMMIGRANT.facts(run), "student_id", "student_version", "immigrant"
    ) == [
        ("1", day("2022-08-15"), "MISSING"),
        ("2", day("2020-08-15"), "Yes"),
    ]

    for count_spec in (TITLE_I, HOMELESS):
        paths = get_scan_to_exchange_paths(count_spec.facts(run))
        for id_column in ("status_id", "participation_id", "person_key"):
            scans = [" ".join(nodes) for nodes in paths if f"{id_column}#" in nodes[0]]
            assert scans and all(
                "2022-07-01" in scan and "_bits" in scan for scan in scans
            )
