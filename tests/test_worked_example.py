"""End-to-end build of a small staging dataset, checked against hand-computed results."""

from decimal import Decimal

import pytest
from rollbook.plans.build import build, register_views
from rollbook.reports import federal, wellbeing
from rollbook.reports.pupil_counts import build_federal_count_reports
from rollbook.reports.value_usage import load_staged_value_dimensions
from tests.staged import (
    CROSSWALK,
    make_student_row,
    code,
    day,
    enrollment,
    parse_timestamp,
    make_organization,
    values,
    write_staging,
)

HISPANIC = "HispanicorLatinoEthnicity"
ENTRY_TIMESTAMP = parse_timestamp("2022-08-15")


def status(student_id, **fields):
    return make_student_row(student_id, record_start=ENTRY_TIMESTAMP, **fields)


def make_program_row(student_id, kind, begin, end=None, **fields):
    dates = {"begin_date": day(begin), "end_date": end and day(end)}
    return make_student_row(student_id, program_kind=kind, **dates, **fields)


def make_special_ed_row(student_id, begin, **fields):
    disabilities = [
        {"disability_type": "AU", "is_primary": True, "start_date": day("2020-01-01")}
    ]
    return make_program_row(
        student_id,
        "special_ed",
        begin,
        idea_indicator=True,
        disabilities=disabilities,
        **fields
    )


def make_suspension(student_id, incident_id, start, duration, **fields):
    timing = {
        "incident_date": day(start),
        "action_start": day(start),
        "duration": duration,
    }
    return make_student_row(
        student_id, incident_id=incident_id, action_taken="OSS", **timing, **fields
    )


def make_staff_assignment(start, fte):
    dates = {"assignment_start": day(start), "record_start": ENTRY_TIMESTAMP}
    return make_student_row(
        staff_id="E1", classification="T", fte=Decimal(fte), **dates
    )


# Student 1 meets every date cutoff; student 2 misses each by one day.
STAGING_DATA = {
    "code_crosswalk": [
        *CROSSWALK,
        code("RefFoodServiceEligibility", "F", "Free"),
        code("RefHomelessNighttimeResidence", "SH", "Shelter"),
        code("RefLanguage", "SP", "spa"),
        code("RefDisciplinaryActionTaken", "OSS", "OutOfSchoolSuspension"),
        code("RefK12StaffClassification", "T", "ElementaryTeacher"),
        code("RefHighSchoolDiplomaType", "R", "Regular"),
        code("RefExitOrWithdrawalType", "DO", "Dropout"),
        code("RefLeaType", "C", "IndependentCharterDistrict"),
        code("RefCharterLeaStatus", "Y", "CHRTIDEAESEA"),
        code("RefCharterSchoolAuthorizerType", "U", "University"),
        code("RefCharterSchoolManagementOrganizationType", "N", "Nonprofit"),
    ],
    "org_directory": [
        make_organization("sea", "SEA", state_code="mi "),
        make_organization("ieu", "R1"),
        make_organization("lea", "D1", parent_id="r1"),
        make_organization(
            "lea", "D2", "2022-08-16", org_type="C", is_charter=True, charter_status="Y"
        ),
        make_organization("school", "S1", parent_id="D1"),
        *(
            make_organization(kind, "B1", start, org_type=org_type)
            for kind, mapped_type in (("authorizer", "U"), ("manager", "N"))
            for start, org_type in (
                ("2020-01-01", mapped_type),
                ("2021-01-01", "?"),
                ("2022-01-01", mapped_type),
            )
        ),
        make_organization("ps_institution", "C1", "2020-01-01", org_name="Elm"),
        make_organization("ps_institution", "C1", "2021-01-01", org_name="ELM"),
        make_organization("ps_institution", "C1", "2022-01-01", org_name="Oak"),
    ],
    "k12_enrollment": [
        enrollment(
            "1",
            lea_attendance_id="D2",
            lea_funding_id="D2",
            lea_iep_id="D1",
            hispanic=True,
            diploma_type="R",
            school_days=Decimal(180),
            days_absent=Decimal(18),
        ),
        enrollment(
            "2", exit_type="DO", school_days=Decimal(180), days_absent=Decimal("17.99")
        ),
        enrollment("3", exit="2022-09-30", diploma_type="R", collection_name=" "),
    ],
    "k12_person_race": [status("1", race_type="WH")],
    "person_status": [
        status(
            "1",
            economic=True,
            food_eligibility="f",
            direct_certification=True,
            homeless=True,
            homeless_start=day("2022-08-15"),
            homeless_residence="SH",
            english_learner=True,
            english_learner_start=day("2022-10-01"),
            native_language="SP",
        ),
        status(
            "2",
            food_eligibility="?",
            direct_certification=True,
            homeless=True,
            homeless_start=day("2022-08-14"),
            english_learner=True,
            english_learner_start=day("2022-10-02"),
        ),
    ],
    "program_participation": [
        make_special_ed_row("1", "2022-12-01", baseline_rating=2, exit_rating=7),
        make_special_ed_row("2", "2022-12-02", baseline_rating=2, exit_rating=8),
        make_program_row("1", "title_i", "2022-08-15"),
        make_program_row("2", "title_i", "2022-08-14"),
        *[make_program_row("1", "general", "2022-09-01", "2050-12-31")] * 2,
        make_program_row("2", "general", "2022-09-01", "2051-01-01"),
    ],
    "discipline": [
        make_suspension("1", "I1", "2022-08-15", "6", number_secluded=1),
        make_suspension("1", "i1 ", "2022-08-15", "6", number_secluded=2),
        make_suspension("2", "I2", "2022-08-14", "30", number_restrained=-1),
        make_suspension("2", "I3", "2022-09-01", "1"),
        make_suspension("2", "I4", "2022-09-02", "a week"),
    ],
    "course_section": [
        make_student_row("1", course_code="02052 "),
        make_student_row("1", course_code="2052"),
        make_student_row("1", course_code="03051", school_id="S2"),
    ],
    "staff_assignment": [
        make_staff_assignment("2022-12-01", "0.5"),
        make_staff_assignment("2022-12-01", "1"),
        make_staff_assignment("2022-12-02", "1"),
    ],
    "ps_academic_record": [
        make_student_row(
            record_kind="award", award_date=day("2023-05-01"), award_title=title
        )
        for title in ("Nursing", "NURSING ", "missing")
    ],
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Build the warehouse and return a job runner. The jobs have already run, so calls only read."""
    input_dir = tmp_path_factory.mktemp("example")
    staging = write_staging(input_dir, **STAGING_DATA)
    codes_path = input_dir / "codes.csv"
    codes_path.write_text(
        "category,value,federal_code,description\ndiploma_type,regular,REGDIP,Usual\n"
    )
    options = {
        "warehouse_dir": str(tmp_path_factory.mktemp("warehouse")),
        "run_id": "example",
        "federal_codes_file": str(codes_path),
    }
    build(spark, staging, **options)
    register_views(spark, options["warehouse_dir"])
    return lambda job: job(spark, staging, **options)


def get_statewide_values(df, *columns):
    return values(df.filter("report_level = 'sea'"), *columns)


def test_star_join_returns_staged_attributes(spark, result):
    joined_df = spark.sql("""
        SELECT e.food_eligibility, e.direct_certification, h.homeless_residence, u.org_id,
            d.date_value, c.value
        FROM fact_enrollments f
        JOIN dim_economic_status e ON e.member_key = economic_status_key
        JOIN dim_homeless_status h ON h.member_key = homeless_status_key
        JOIN dim_ieus u ON u.org_key = ieu_key
        JOIN dim_dates d ON d.date_key = homeless_start_date_key
        JOIN dim_collections c ON c.member_key = collection_key
        WHERE enrollment_id = 1
    """)
    assert values(joined_df) == [
        ("Free", "Yes", "Shelter", "R1", day("2022-08-15"), "SY2023 MAIN")
    ]


def test_removal_length_deduplicates_suspensions_and_marks_invalid_duration_missing(
    result,
):
    report = result(federal.removal_length_report)
    assert get_statewide_values(report, "removal_length", "removals", "days") == [
        ("MISSING", 2, 1),
        ("SHORT", 1, 6),
    ]


def test_staff_fte_report_deduplicates_assignments(result):
    assert get_statewide_values(
        result(federal.staff_fte_report), "staff", "posts", "fte"
    ) == [(1, 1, 1)]


def test_child_count_groups_by_age(result):
    report = result(federal.child_count_category_sets).filter(
        "category_set = 'age_disability'"
    )
    assert get_statewide_values(report, "age_group", "age", "students") == [
        ("SCHOOL_AGE", "10", 1)
    ]


def test_direct_certification_is_missing_when_food_eligibility_is_unmapped(result):
    report = result(wellbeing.student_needs_report).filter(
        "category = 'direct_certification'"
    )
    assert get_statewide_values(report, "value", "enrollments") == [
        ("MISSING", 2),
        ("Yes", 1),
    ]
    assert values(report.filter("value = 'Yes'"), "org_id") == ["ALL", "D1", "R1", "S1"]


def test_early_outcomes_require_valid_baseline_and_exit_ratings(result):
    columns = ("subgroup", "students", "improved", "mean_baseline", "mean_exit")
    assert get_statewide_values(result(wellbeing.early_outcomes_report), *columns) == [
        (subgroup, 1, 1, 2, 7)
        for subgroup in ("ALL", "economic", "english_learner", "homeless")
    ]


def test_seclusion_report_keeps_latest_record_per_incident(result):
    report = result(wellbeing.seclusion_restraint_report)
    assert get_statewide_values(
        report, "subgroup", "event_type", "incidents", "events"
    ) == [
        (subgroup, "Seclusion", 1, 2)
        for subgroup in ("ALL", "economic", "homeless", "idea")
    ]


def test_count_reports_select_eligible_students_and_store_federal_codes(spark, result):
    totals = result(build_federal_count_reports).filter("category = 'total'")
    assert dict(get_statewide_values(totals, "report", "students")) == {
        "chronic_absence": 1,
        "dropout": 1,
        "english_learner_october": 1,
        "english_learner_year": 2,
        "graduate": 1,
        "homeless": 1,
        "title_i": 1,
    }
    stored_df = spark.table("report_student_counts").filter(
        "report = 'graduate' AND category IN ('diploma_type', 'sex', 'total')"
    )
    assert get_statewide_values(
        stored_df, "federal_code", "description", "state_ansi_code"
    ) == [
        ("F", "MISSING", "26"),
        ("MISSING", "MISSING", "26"),
        ("REGDIP", "Usual", "26"),
    ]


def test_staged_values_are_loaded_as_dimension_members(result):
    members = result(load_staged_value_dimensions)
    assert values(
        members, "dimension", "value", "sign(member_id)", "subject", "facts"
    ) == [
        ("award_title", "MISSING", -1, None, 1),
        ("award_title", "NURSING", 1, None, 2),
        ("collection", "MISSING", -1, None, 1),
        ("collection", "SY2023 DIRECTORY", 1, None, 0),
        ("collection", "SY2023 MAIN", 1, None, 2),
        ("course_code", "02052", 1, "02", 1),
        ("course_code", "03051", 1, "03", 0),
        ("course_code", "MISSING", -1, None, 1),
    ]
