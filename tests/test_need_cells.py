"""Tests that the needs report shuffles IDs per category only for students with multiple facts."""

from rollbook.facts.storage import store_facts
from rollbook.reports import wellbeing
from tests.plans import find_shuffles
from tests.staged import enrollment, values


def test_counts_with_duplicate_unique_and_missing_student_ids(
    spark, stage, monkeypatch
):
    shuffles = []

    def spy_store_facts(run, table, rows):
        shuffles.extend(find_shuffles(rows))
        return store_facts(run, table, rows)

    monkeypatch.setattr(wellbeing, "store_facts", spy_store_facts)
    staging_dir = stage(
        k12_enrollment=list(map(enrollment, ["1", "1", "2", "3", None, " "]))
    )
    state_df = wellbeing.student_needs_report(spark, staging_dir).filter(
        "report_level = 'sea'"
    )
    assert (
        values(state_df, "value", "enrollments", "students") == [("MISSING", 6, 3)] * 5
    )
    assert shuffles and not any(
        "category#" in shuffle and "student_id#" in shuffle for shuffle in shuffles
    )
