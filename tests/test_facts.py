"""Test fact loads and their settings against hand-computed results."""

import pytest
from rollbook.bridges.grades import load_bridge_grades_offered
from rollbook.counts.english_learners import load_english_learner_year_counts
from rollbook.counts.special_education import load_special_ed_exit_counts
from rollbook.counts.subgroups import load_chronic_absence_counts
from rollbook.dimensions.directory import read_org_versions
from rollbook.dimensions.organizations import AGENCIES
from rollbook.facts.agency import INLINE_VERSION_LIMIT, with_agency
from rollbook.functions.dates import MonthDay
from rollbook.operators.frames import create_literal_df
from tests.staged import (
    make_student_row,
    code,
    day,
    enrollment,
    parse_timestamp,
    make_organization,
    values,
)


@pytest.mark.parametrize(
    "old_versions", [0, INLINE_VERSION_LIMIT], ids=["inlined", "joined"]
)
def test_agency_lookup_matches_on_date_only(spark, stage, old_versions):
    def make_version(agency, start, end=None):
        return make_organization(
            "sea", agency, start, record_end=end and parse_timestamp(end)
        )

    directory = [
        make_version("A", "2019-07-01", "2021-06-30"),
        make_version("B", "2020-01-01", "2020-01-31"),
        make_version("C", "2021-07-02"),
        *(
            make_version("Z", f"{1950 + i}-01-01", "1999-12-31")
            for i in range(old_versions)
        ),
    ]
    expected = {
        "2019-06-30": None,
        "2019-07-01": "A",
        "2020-01-31": "B",
        "2020-02-01": "A",
        "2021-07-01": None,
        "2026-12-31": "C",
        "2027-01-01": None,
    }
    run = AGENCIES.run(spark, stage(org_directory=directory))
    agencies = {
        -1: None,
        **dict(values(read_org_versions(run, "sea"), "org_key", "org_id")),
    }
    dates_df = create_literal_df(spark, zip(expected), "day date")

    def lookup_agencies(how):
        return {
            str(date): agencies[key]
            for date, key in values(with_agency(dates_df, run, "day", how))
        }

    assert lookup_agencies("left") == expected
    assert lookup_agencies("inner") == {
        date: agency for date, agency in expected.items() if agency
    }


def test_base_facts_filter_by_population_and_use_statuses_starting_during_enrollment(
    spark, stage
):
    staging = stage(
        k12_enrollment=[
            enrollment("1", school_days=180, days_absent=18),
            enrollment("2", school_days=180, days_absent=17),
        ],
        person_status=[
            make_student_row(homeless=True, homeless_start=day("2022-08-14")),
            make_student_row(
                economic=True,
                economic_start=day("2022-08-15"),
                economic_end=day("2020-01-01"),
            ),
        ],
    )
    populations = {"chronic": "days_absent * 10 >= school_days"}
    facts_df = load_chronic_absence_counts(spark, staging, populations=populations)
    assert values(facts_df, "enrollment_id", "homeless", "economic") == [
        (1, "MISSING", "Yes")
    ]


def test_special_ed_exits_in_custom_period_use_age_at_last_count_date(spark, stage):
    end_dates = ["2022-08-31", "2022-11-30", "2022-12-01", "2023-08-31"]
    staging = stage(
        k12_enrollment=[enrollment()],
        program_participation=[
            make_student_row(program_kind="special_ed", end_date=day(end))
            for end in end_dates
        ],
    )
    facts_df = load_special_ed_exit_counts(
        spark,
        staging,
        exit_period_start=MonthDay(9, 1),
        exit_period_end=MonthDay(8, 31),
    )
    assert values(facts_df, "participation_id", "age") == [(2, 9), (3, 10), (4, 10)]


def test_english_learner_window_widens_from_one_day_to_full_year_in_2023(spark, stage):
    staging = stage(
        k12_enrollment=[
            enrollment("1", "2021-08-15", school_year=2022),
            enrollment("2", "2022-08-15"),
            enrollment("3", "2021-08-15", school_year=2022),
        ],
        person_status=[
            make_student_row(
                "1", english_learner=True, english_learner_start=day("2022-02-01")
            ),
            make_student_row(
                "2", english_learner=True, english_learner_start=day("2023-02-01")
            ),
            make_student_row("3", english_learner=False),
        ],
    )
    facts_df = load_english_learner_year_counts(spark, staging)
    assert values(facts_df, "enrollment_id", "english_learner") == [
        (2, "Yes"),
        (3, "No"),
    ]


def test_grade_bridge_load_is_idempotent(spark, stage, warehouse_dir):
    school = make_organization(
        "school", "S1", parent_id="D1", grades_offered=["K", "k", "?", None]
    )
    staging = stage(
        code_crosswalk=[code("RefGradeLevel", "K", "KG", use="000131")],
        org_directory=[make_organization("lea", "D1"), school],
    )
    for _ in range(2):
        grades_df = load_bridge_grades_offered(
            spark, staging, warehouse_dir=warehouse_dir
        )
        assert values(grades_df, "org_id", "grade_level") == [
            ("D1", "KG"),
            ("S1", "KG"),
        ]
