"""Tests that students are counted by role without shuffling every student ID once per role."""

from rollbook.facts.pupils import read_enrollments
from rollbook.operators.frames import create_literal_df, with_columns
from rollbook.reports import district_roles
from tests.plans import find_shuffles
from tests.staged import values


def test_counts_with_duplicate_unique_and_missing_student_ids(spark):
    rows = [("A", 1, 1, 2, 0), ("A", 1, 2, 1, 4), ("B", 1, 1, 1, 0), (None, 1, 2, 3, 1)]
    schema = "student_id string, lea_key int, ieu_key int, stays int, seats int"
    other_role_keys = (
        "attendance_lea_key",
        "funding_lea_key",
        "graduation_lea_key",
        "iep_lea_key",
    )
    students_df = with_columns(
        create_literal_df(spark, rows, schema),
        school_year="int(NULL)",
        **dict.fromkeys(other_role_keys, "-1")
    )
    counts_df = district_roles.aggregate_by_role(students_df, ["stays", "seats"])
    assert not any(
        "role#" in shuffle and "student_id#" in shuffle
        for shuffle in find_shuffles(counts_df)
    )
    known_orgs_df = counts_df.filter("org_key > 0")
    assert values(known_orgs_df, "job", "role", "org_key", "facts", "students") == [
        ("seats", "accountability", 1, 5, 1),
        ("seats", "ieu", 2, 5, 1),
        ("stays", "accountability", 1, 7, 2),
        ("stays", "ieu", 1, 3, 2),
        ("stays", "ieu", 2, 4, 1),
    ]
