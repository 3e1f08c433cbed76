"""Tests point-in-time enrollment and student version lookups against a brute-force search."""

import random
from datetime import timedelta

import pytest

from rollbook.dimensions.people import STUDENTS, read_people
from rollbook.facts.pupils import StayIndex, read_enrollments
from rollbook.functions.dates import school_year_end
from rollbook.operators import crowds
from tests.staged import make_student_row, day, enrollment, values, write_staging

YEAR_END = day("2023-06-30")
DAYS = [YEAR_END + timedelta(offset) for offset in range(-12, 13)]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Stage open-ended, inverted and overlapping enrollments near year end, with daily actions."""
    rng = random.Random(11)
    student_ids = "12345678"
    school_ids = ("S1", "S2")
    enrollments = [
        enrollment(
            rng.choice(student_ids),
            str(rng.choice(DAYS)),
            rng.choice([None, *map(str, rng.sample(DAYS, 2))]),
            school_id=rng.choice(school_ids),
            last_name=rng.choice(["Quill", "Quill", "Lund"]),
        )
        for _ in range(70)
    ]
    enrollments += [
        enrollment("9", "2023-06-20", "2023-07-10"),
        enrollment("9", "2023-06-25"),
    ]
    actions = [
        make_student_row(student_id, school_id=school_id, action_start=action_date)
        for student_id in f"{student_ids}9"
        for school_id in school_ids
        for action_date in [None, *DAYS]
    ]
    staging_dir = tmp_path_factory.mktemp("staging")
    return STUDENTS.run(
        spark,
        write_staging(staging_dir, k12_enrollment=enrollments, discipline=actions),
    )


def brute_force_search(run) -> list[tuple]:
    enrollments = read_enrollments(run).collect()
    versions = read_people(run, "student").collect()
    matches = []
    for action in (
        run.staging.table("discipline").dropna(subset="action_start").collect()
    ):
        action_date = action.action_start
        candidates = [
            (row.entry_date, -row.enrollment_id, version.start_date, version.person_key)
            for row in enrollments
            if (row.student_id, row.school_id) == (action.student_id, action.school_id)
            if row.entry_date <= action_date <= (row.exit_date or YEAR_END)
            for version in versions
            if version.person == row.person
            if version.start_date <= action_date <= (version.end_date or YEAR_END)
        ]
        if candidates:
            _, negated_id, *version = max(candidates)
            matches.append((action.discipline_id, -negated_id, *version))
    return sorted(matches)


@pytest.mark.parametrize("few", [64, 2], ids=["one lookup", "crowded"])
def test_events_match_latest_active_enrollment_and_student_version(
    run, monkeypatch, few
):
    monkeypatch.setattr(crowds, "FEW_PERIODS", few)
    index = StayIndex.of(run, read_enrollments(run), school_year_end())
    matched_df = index.on(run.staging.table("discipline"), "action_start")
    assert index.has_versions == (few == 64)
    columns = ("discipline_id", "enrollment_id", "student_version", "student_key")
    expected = brute_force_search(run)
    assert len(expected) > 100 and values(matched_df, *columns) == expected
