"""Test the federal directory report and define test data for enrollment programs."""

from decimal import Decimal

import pytest
from rollbook.plans.build import register_views
from rollbook.reports.directory import federal_directory_report
from tests.staged import (
    CROSSWALK,
    make_student_row,
    code,
    day,
    enrollment,
    make_organization,
    values,
)

CODES = [
    *CROSSWALK,
    code("RefIdeaEnvironment", "RC", "RegularClass"),
    code("RefTitleIIILanguageInstructionProgramType", "DL", "DualLanguage"),
    code("RefProficiencyStatus", "P", "Proficient"),
]
NO_IDEA = ("MISSING", "MISSING", "MISSING", None, None, "MISSING", "MISSING")
NO_TITLE_III = ("MISSING", "MISSING", None, None)


def make_disability(kind, is_primary, start_date="2020-01-01"):
    return {
        "disability_type": kind,
        "is_primary": is_primary,
        "start_date": day(start_date),
    }


def make_special_ed_row(student_id, begin_date, **overrides):
    defaults = {
        "program_kind": "special_ed",
        "disabilities": [make_disability("AU", True)],
    }
    return (
        make_student_row(
            student_id, **defaults, begin_date=day(begin_date), idea_indicator=True
        )
        | overrides
    )


def make_title_iii_row(student_id, begin_date, **overrides):
    return make_student_row(
        student_id, program_kind="title_iii", begin_date=day(begin_date), **overrides
    )


def test_directory_report_does_not_fan_out_on_grades_or_grants(
    spark, stage, warehouse_dir
):
    grants = [
        {
            "program_code": "84.010",
            "allocation": Decimal("100.50"),
            "parental_funds": Decimal(3),
        },
        {"program_code": "84.027", "allocation": Decimal("20.99")},
    ]
    common_fields = {"reported_federally": True, "parent_id": "D1"}
    directory = [
        *(make_organization("sea", "SEA", school_year=year) for year in (2023, 2024)),
        make_organization("lea", "D1", **common_fields),
        make_organization(
            "school",
            "S1",
            **common_fields,
            grades_offered=["K", "1", "k"],
            funding=grants
        ),
        make_organization("school", "S2", **common_fields, is_charter=True),
    ]
    crosswalk = [
        code("RefGradeLevel", *pair, use="000131")
        for pair in (("K", "KG"), ("1", "01"))
    ]

    def build_report(rows, **options):
        staging = stage(org_directory=rows, code_crosswalk=crosswalk)
        return federal_directory_report(
            spark, staging, warehouse_dir=warehouse_dir, **options
        )

    columns = (
        "org_id",
        "parent_id",
        "charter",
        "grades",
        "allocation",
        "title_i_allocation",
    )
    assert values(
        build_report(directory).filter("school_year = 2023"), *columns, "parental_funds"
    ) == [
        ("D1", None, "NA", "01,KG", 0, 0, 0),
        ("S1", "D1", "MISSING", "01,KG", 120, 101, 3),
        ("S2", "D1", "YES", None, 0, 0, 0),
    ]
    assert build_report(directory[1:], school_year=2023).isEmpty()
    register_views(spark, warehouse_dir)
    assert values(spark.table("report_directory"), "school_year") == [2024] * 3
