"""Test reports and data quality checks on small datasets against hand-computed results."""

from decimal import Decimal

from rollbook.analytics.identities import person_identity_clusters
from rollbook.analytics.lineage import school_lineage
from rollbook.quality.staging_checks import (
    check_orphans,
    check_required_values,
    check_value_rules,
)
from rollbook.reports import demographics, membership, migrated
from rollbook.reports.outcomes import cohort_graduation_rates, ps_attainment_report
from rollbook.reports.schools import rank_schools_by_enrollment, student_staff_ratios
from tests.staged import (
    CROSSWALK,
    DIRECTORY,
    make_student_row,
    code,
    day,
    enrollment,
    make_organization,
    values,
)
from tests.test_migration import SCHOOL_LINE, STUDENT_LINE, make_extract_rows

CODES = [
    *CROSSWALK,
    *(code("RefHighSchoolDiplomaType", "R", "Regular", year) for year in (2023, 2024)),
    code("RefExitOrWithdrawalType", "DO", "Dropout"),
    code("RefExitOrWithdrawalType", "TR", "Transfer"),
    code("RefK12StaffClassification", "T", "ElementaryTeacher"),
]


def test_cohort_includes_late_graduates_and_excludes_transfers(spark, stage):
    def make_cohort_row(student_id, entry="2022-08-15", cohort="2023", **fields):
        return enrollment(student_id, entry, cohort_graduation_year=cohort, **fields)

    enrollments = [
        make_cohort_row("on time", diploma_type="R", exit_type="TR"),
        make_cohort_row("late"),
        make_cohort_row(
            "late", "2023-08-15", "2024", diploma_type="R", school_year=2024
        ),
        make_cohort_row("left", diploma_type="?", exit_type="DO"),
        make_cohort_row("came back", exit_type="DO", lea_id="D2"),
        make_cohort_row("came back", "2023-01-09"),
        make_cohort_row("moved", exit_type="TR"),
        make_cohort_row("no cohort", cohort="23", diploma_type="R"),
    ]
    rates = cohort_graduation_rates(
        spark, stage(code_crosswalk=CODES, k12_enrollment=enrollments)
    )
    assert values(rates) == [(2023, "D1", 4, 1, 1, 0.25)]


def test_attainment_counts_college_entry_1_to_487_days_after_graduation(spark, stage):
    def make_term_record(entry, credits):
        return make_student_row(
            "2", record_kind="term", entry_date=day(entry), credits=Decimal(credits)
        )

    entry_dates = {
        "1": "2023-06-01",
        "2": "2023-06-02",
        "3": "2024-09-30",
        "4": "2024-10-01",
    }
    staging = stage(
        code_crosswalk=CODES,
        k12_enrollment=[
            enrollment(student_id, exit="2023-06-01", diploma_type="R")
            for student_id in entry_dates
        ],
        ps_enrollment=[
            make_student_row(student_id, entry_date=day(entry))
            for student_id, entry in entry_dates.items()
        ],
        ps_academic_record=[
            make_term_record("2023-06-01", 100),
            make_term_record("2023-09-01", 12),
            make_term_record("2023-09-01", 9),
            *(
                make_student_row(
                    student_id,
                    record_kind="award",
                    award_date=day(entry_dates[student_id]),
                )
                for student_id in "122"
            ),
        ],
    )
    assert values(ps_attainment_report(spark, staging)) == [(2023, "D1", 4, 2, 1, 9)]


def test_ratios_use_students_and_teaching_assignments_active_on_december_1(
    spark, stage
):
    def make_assignment(staff_id, fte, start="2022-12-01", classification="T"):
        fields = {"assignment_start": day(start), "fte": Decimal(fte)}
        return make_student_row(
            staff_id=staff_id, classification=classification, **fields
        )

    staging = stage(
        code_crosswalk=CODES,
        k12_enrollment=[
            *[enrollment("1")] * 2,
            enrollment("2", exit="2022-12-01"),
            enrollment("3", exit="2022-11-30"),
            enrollment("4", school_id="S2"),
        ],
        staff_assignment=[
            make_assignment("E1", "1"),
            make_assignment("E1", "0.5"),
            make_assignment("E2", "1", "2022-12-02"),
            make_assignment("E3", "1", classification="?"),
        ],
    )
    assert values(student_staff_ratios(spark, staging)) == [
        (2023, "S1", 2, 1, Decimal("0.5"), 4.0),
        (2023, "S2", 1, 0, 0, None),
    ]


def test_school_ranking_breaks_ties_by_id_and_uses_latest_name(spark, stage):
    student_school_pairs = [
        ("1", "S2"),
        ("2", "S2"),
        ("3", "S1"),
        ("3", "s1 "),
        *[("4", "unlisted")] * 3,
    ]
    staging = stage(
        org_directory=[
            make_organization("school", "S1", "2030-01-01", org_name="Oak"),
            make_organization("school", "S1", org_name="Elm"),
            make_organization("school", "S2", org_name="Ash"),
        ],
        k12_enrollment=[
            enrollment(student_id, school_id=school_id)
            for student_id, school_id in student_school_pairs
        ],
    )
    assert values(rank_schools_by_enrollment(spark, staging)) == [
        (2023, 1, "S1", "Oak", 2, 1),
        (2023, 2, "S2", "Ash", 2, 2),
    ]


def test_age_band_changes_on_birthday_and_school_year_starts_in_july(spark, stage):
    birthdates = ["2010-07-01", "2010-07-02", "2016-07-01", "2022-01-01"]
    enrollments = [
        enrollment(entry="2022-07-01", birthdate=day(birthdate))
        for birthdate in birthdates
    ]
    enrollments.append(enrollment(entry="2022-06-30", birthdate=day("2000-06-30")))
    assert values(
        demographics.enrollment_age_bands(spark, stage(k12_enrollment=enrollments))
    ) == [
        (2022, "05", "ADULT", 1, 22.0),
        (2023, "05", "12TO13", 1, 12.0),
        (2023, "05", "6TO11", 2, 8.5),
        (2023, "05", "MISSING", 1, None),
    ]


def test_enrollment_with_multiple_races_is_counted_once(spark, stage):
    staging = stage(
        org_directory=[make_organization("school", "S1", state_code="zz")],
        k12_enrollment=[
            *[enrollment("1", hispanic=False)] * 2,
            enrollment("2", hispanic=True),
            enrollment("3", hispanic=True, sex=None),
            enrollment("4", school_id="unlisted"),
        ],
        k12_person_race=[
            make_student_row(student_id, race_type=race)
            for student_id in "12"
            for race in ("WH", "AS")
        ],
    )
    assert values(demographics.demographics_summary(spark, staging)) == [
        (2023, "ZZ", "HispanicorLatinoEthnicity", "Yes", "Female", 1, 1),
        (2023, "ZZ", "HispanicorLatinoEthnicity", "Yes", "MISSING", 1, 1),
        (2023, "ZZ", "TwoorMoreRaces", "No", "Female", 2, 1),
    ]
    assert values(demographics.race_ethnicity_rollup(spark, staging)) == [
        ("HispanicorLatinoEthnicity", "Yes", 2),
        ("TwoorMoreRaces", "No", 2),
    ]


def test_student_at_two_schools_counts_once_in_district_membership(
    spark, stage, warehouse_dir
):
    staging = stage(
        org_directory=[
            *DIRECTORY,
            make_organization("lea", "D1", "2022-07-01", org_name="North"),
            make_organization("lea", "D1", "2023-01-01", org_name="Greater North"),
        ],
        k12_enrollment=[
            enrollment(),
            enrollment(school_id="S2"),
            enrollment("2", school_id=" "),
        ],
        k12_person_race=[
            make_student_row("1", race_type="WH"),
            make_student_row("2", race_type="AS"),
        ],
    )
    options = {"warehouse_dir": warehouse_dir, "run_id": "shared"}
    totals = membership.membership_category_sets(spark, staging, **options)
    columns = ("report_level", "org_id", "students", "enrollments")
    assert values(totals.filter("category_set = 'total'"), *columns) == [
        ("lea", "D1", 2, 3),
        ("school", "S1", 1, 1),
        ("school", "S2", 1, 1),
        ("sea", "ALL", 2, 3),
    ]
    assert values(membership.district_membership(spark, staging, **options)) == [
        (2023, "D1", "North", "05", "Asian", 1, 1),
        (2023, "D1", "North", "05", "White", 2, 1),
    ]


def test_corrected_fact_is_counted_once_in_updated_year(spark, stage):
    facts = [
        (1, 2023, 9),
        (2, 2023, 4),
        (3, 2023, "NULL"),
        (4, 2020, "NULL"),
        (1, 2019, 1),
    ]
    lines = [
        f"{fact_id},{year},1,7,{count},{count},NULL,NULL"
        for fact_id, year, count in facts
    ]
    rows = make_extract_rows(
        schools=[SCHOOL_LINE], students=[STUDENT_LINE], enrollments=lines
    )
    staging = stage(migration_extract=rows)
    assert values(migrated.enrollment_summary(spark, staging)) == [
        ("ZZ", "North", "Elm", 2019, 1, 1, 1.0),
        ("ZZ", "North", "Elm", 2020, 1, 1, None),
        ("ZZ", "North", "Elm", 2023, 2, 1, 4.0),
    ]
    assert values(migrated.state_year_enrollment_totals(spark, staging)) == [
        ("ZZ", 2020, 1, 1, None),
        ("ZZ", 2023, 2, 1, 4),
    ]
    assert values(migrated.state_enrollment_totals(spark, staging)) == [("ZZ", 4, 1, 5)]
    assert values(migrated.school_year_totals(spark, staging)) == [(2, 4.0)]


def test_quality_checks_report_violation_counts_and_first_row_ids(spark, stage):
    staging = stage(
        k12_enrollment=[
            enrollment(exit="2022-08-15", fte=Decimal(0), birthdate=day("2026-12-31")),
            enrollment(
                exit="2022-08-14",
                fte=Decimal(-1),
                days_absent=Decimal(-1),
                school_id=" ",
            ),
            enrollment(birthdate=day("2027-01-01"), grade_level="?", school_id="s9 "),
            *[enrollment(last_name="missing", school_id="S9")] * 11,
        ]
    )
    completeness_df = check_required_values(spark, staging).filter(
        "table_name = 'k12_enrollment'"
    )
    assert values(
        completeness_df.filter("missing > 0"), "column_name", "missing", "first_ids"
    ) == [
        ("last_name", 11, "4, 5, 6, 7, 8, 9, 10, 11, 12, 13"),
        ("school_id", 1, "2"),
    ]
    assert values(check_orphans(spark, staging).filter("status = 'FAIL'")) == [
        ("k12_enrollment", "school_id", 13, 12, 1, "FAIL")
    ]
    assert values(
        check_value_rules(spark, staging), "rule", "violations", "first_id"
    ) == [
        ("exit_before_entry", 1, 2),
        ("future_birth", 1, 3),
        ("negative_measure", 1, 2),
        ("unknown_grade", 1, 3),
        ("year_out_of_range", 0, None),
    ]


def test_school_lineage_resolves_root_ids_and_detects_cycles(spark, stage):
    prior_ids = {"A": "unlisted", "B": "a ", "C": "B", "X": "X", "Y": "X"}
    schools = [
        make_organization("school", school_id, prior_id=prior_id)
        for school_id, prior_id in prior_ids.items()
    ]
    schools.append(make_organization("school", "A", "2001-01-01", prior_id="C"))
    assert values(school_lineage(spark, stage(org_directory=schools))) == [
        ("A", "A", 0, False),
        ("B", "A", 1, False),
        ("C", "A", 2, False),
        ("X", None, None, True),
        ("Y", None, None, True),
    ]


def test_identity_clusters_link_ids_across_name_changes_and_ignore_placeholders(
    spark, stage
):
    staging = stage(
        k12_enrollment=[
            enrollment("9"),
            enrollment("5"),
            enrollment("5", last_name="Reed"),
            enrollment("9999999999"),
            *(
                enrollment(student_id, birthdate=day("1900-01-01"))
                for student_id in "67"
            ),
        ],
        ps_enrollment=[enrollment("10", last_name="REED ")],
    )
    assert values(person_identity_clusters(spark, staging)) == [
        ("10", "10", 3),
        ("5", "10", 3),
        ("6", "6", 1),
        ("7", "7", 1),
        ("9", "10", 3),
    ]
