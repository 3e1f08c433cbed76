"""Test individual load jobs on small datasets against hand-computed results."""

from decimal import Decimal

from rollbook.counts.subgroups import load_dropout_counts, load_immigrant_counts
from rollbook.dimensions.organizations import load_dim_ieus, load_dim_networks
from rollbook.dimensions.people import load_dim_staff
from tests.staged import (
    CROSSWALK,
    make_student_row,
    code,
    day,
    enrollment,
    parse_timestamp,
    make_organization,
    values,
)


def make_grant(program_code, allocation, parental_funds="0"):
    amounts = {
        "allocation": Decimal(allocation),
        "parental_funds": Decimal(parental_funds),
    }
    return {"program_code": program_code, **amounts}


def make_term_enrollment(student_id, entry="2022-09-01", exit="2022-12-20", **fields):
    return enrollment(
        student_id, entry, exit, **{"institution_id": "C1", "term": "FA", **fields}
    )


COLLEGE_STAGING_DATA = {
    "code_crosswalk": [*CROSSWALK, code("RefAcademicTermDesignator", "FA", "Fall")],
    "org_directory": [
        make_organization("ps_institution", "C1", "2022-09-01", org_name="Elm")
    ],
    "ps_enrollment": [
        make_term_enrollment("1", race_types=["WH", "AS", "wh", "?"], hispanic=True),
        make_term_enrollment("1", term="fa ", race_types=["AS"]),
        make_term_enrollment("2", "2022-08-31"),
        make_term_enrollment("3", sex=None),
        make_term_enrollment("4", sex="?"),
        make_term_enrollment("5", exit=None, term="?"),
    ],
}


def test_newer_version_closes_stored_dimension_version(spark, stage, warehouse_dir):
    def stage_versions(*versions):
        directory = [
            make_organization(
                kind, "N1", start, org_name=name, org_type="?", parent_id=name
            )
            for kind in ("network", "ieu")
            for start, name in versions
        ]
        return stage(org_directory=directory)

    first_batch = stage_versions(("2020-01-01", "ASH"), ("2020-01-01 09:00", "ELM"))
    second_batch = stage_versions(("2021-01-01", "OAK"))
    for load, column in ((load_dim_networks, "org_name"), (load_dim_ieus, "sea_id")):
        stored_df = load(spark, first_batch, warehouse_dir=warehouse_dir)
        assert values(stored_df, column, "end_date") == [("ELM", None)]
        stored_df = load(spark, second_batch, warehouse_dir=warehouse_dir)
        assert values(stored_df, column, "end_date") == [
            ("ELM", day("2020-12-31")),
            ("OAK", None),
        ]


def test_open_staff_version_is_closed_by_next_version_despite_name_change(spark, stage):
    def make_assignment(start, last_name, title, end=None):
        period = {
            "record_start": parse_timestamp(start),
            "record_end": end and parse_timestamp(end),
        }
        return make_student_row(
            staff_id="E1", last_name=last_name, position_title=title, **period
        )

    assignments = [
        make_assignment("2020-08-01", "Quill", "Aide"),
        make_assignment("2020-08-01 12:00", "QUILL ", "Coach"),
        make_assignment("2021-08-01", "Reed", "Teacher", "2025-01-01"),
        make_assignment("2022-08-01", "Reed", "Head"),
    ]
    staff = load_dim_staff(spark, stage(staff_assignment=assignments))
    assert values(staff, "source_id", "position_title", "end_date") == [
        (1, "Aide", day("2021-07-31")),
        (3, "Teacher", day("2025-01-01")),
        (4, "Head", None),
    ]


def test_subgroup_status_applies_only_if_started_between_entry_and_exit(spark, stage):
    start_dates = {
        "1": "2022-08-14",
        "2": "2022-08-15",
        "3": "2023-01-31",
        "4": "2023-02-01",
    }
    flags = {"migrant": True, "immigrant": False}
    staging = stage(
        code_crosswalk=[*CROSSWALK, code("RefGradeLevel", "05", "Fifth", use="001210")],
        k12_enrollment=[
            enrollment(student_id, exit="2023-01-31") for student_id in start_dates
        ],
        person_status=[
            make_student_row(
                student_id,
                migrant_start=day(start),
                immigrant_start=day(start),
                **flags
            )
            for student_id, start in start_dates.items()
        ],
    )
    dropouts = load_dropout_counts(spark, staging)
    assert values(dropouts, "enrollment_id", "migrant", "exit_grade") == [
        (1, "MISSING", "Fifth"),
        (2, "Yes", "Fifth"),
        (3, "Yes", "Fifth"),
        (4, "MISSING", "Fifth"),
    ]
    assert values(
        load_immigrant_counts(spark, staging), "enrollment_id", "immigrant"
    ) == [(1, "MISSING"), (2, "No"), (3, "No"), (4, "MISSING")]
