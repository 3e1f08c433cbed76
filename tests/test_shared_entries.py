"""Tests that counts loaded together look up each enrollment only once."""

from rollbook.counts import english_learners, graduates, homeless, subgroups
from rollbook.plans.jobs import Stage, run_jobs
from rollbook.plans.run import Run
from tests.plans import get_plan_text, find_shuffles
from tests.staged import to_multiset
from tests.tangled import write_fuzzed_staging


def test_entry_counts_share_lookups_and_small_populations_are_pruned(
    spark, data_dir, tmp_path
):
    initial_run = Run.start(spark, write_fuzzed_staging(tmp_path, data_dir / "sf0.001"))
    standalone_run = run_jobs(initial_run, [subgroups.DROPOUT.job], Stage.DIMENSIONS)
    shared_run = standalone_run.with_shared_results(keeps_rows=True)
    for count in (subgroups.DROPOUT, subgroups.TITLE_I):
        facts_df = count.facts(shared_run)
        assert find_shuffles(facts_df) == []
        assert (
            to_multiset(facts_df.collect())
            == to_multiset(count.facts(standalone_run).collect())
            != to_multiset([])
        )
    for count in (
        homeless.HOMELESS,
        english_learners.OCTOBER_COUNT,
        graduates.GRADUATES,
    ):
        assert "_bits" in get_plan_text(count.facts(shared_run))
