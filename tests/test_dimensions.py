"""Test dimension history, surrogate key stability and the unknown member across multiple loads."""

import pytest

from rollbook.dimensions.catalog import FLAG, MAPPED_DIMENSIONS, codes
from rollbook.dimensions.coded import (
    read_coded_dimension,
    populate_junk_dimension,
    store_coded_members,
)
from rollbook.dimensions.deliveries import merge_student_batches
from rollbook.dimensions.directory import organization_table
from rollbook.dimensions.generated import GENERATED_NAMES, populate_all_dimensions
from rollbook.dimensions.mapping_views import build_all_mapping_views, read_mapping_view
from rollbook.dimensions.option_sets import populate_option_dimensions
from rollbook.dimensions.organizations import SCHOOLS, load_dim_seas
from rollbook.dimensions.people import PEOPLE, STAFF, STUDENTS, read_people
from rollbook.plain_sql import load_statement
from rollbook.plans.run import Run
from tests.plain import fetch_sql_rows
from tests.staged import (
    to_multiset,
    code,
    day,
    enrollment,
    parse_timestamp,
    make_organization,
    values,
)
from tests.tangled import write_fuzzed_staging


@pytest.fixture(scope="module")
def tangled(spark, data_dir, tmp_path_factory):
    return write_fuzzed_staging(
        tmp_path_factory.mktemp("tangled"), data_dir / "sf0.001", seed=2
    )


def test_later_collection_upserts_versions_and_preserves_keys(
    spark, stage, warehouse_dir
):
    staging = stage(
        org_directory=[
            make_organization(
                "school", "S1", "2020-07-01", org_name="Elm", collection_name="First"
            ),
            make_organization(
                "school", "s1 ", "2020-07-01", org_name="Oak", collection_name="Second"
            ),
            make_organization(
                "school", "S1", "2022-03-01", org_name="Ash", collection_name="Second"
            ),
        ]
    )

    def load(collection):
        run = SCHOOLS.run(
            spark, staging, warehouse_dir=warehouse_dir, collection=collection
        )
        schools_df = run.warehouse.read(organization_table("school"))
        return values(schools_df, "org_key", "org_name", "end_date")

    unknown_member, (key, *attributes) = load("first ")
    assert (unknown_member, attributes) == ((-1, None, None), ["Elm", None])
    merged = load("Second")
    assert merged[:2] == [unknown_member, (key, "Oak", day("2022-02-28"))]
    assert [version[1:] for version in merged[2:]] == [("Ash", None)]
    assert load("Second") == load(None) == merged


def test_late_arriving_row_preserves_existing_end_dates_and_keys(
    spark, stage, warehouse_dir
):
    def load(*entry_dates):
        staging = stage(
            k12_enrollment=[enrollment(entry=entry_date) for entry_date in entry_dates]
        )
        run = STUDENTS.run(spark, staging, warehouse_dir=warehouse_dir)
        return values(
            read_people(run, "student"), "person_key", "start_date", "end_date"
        )

    before = load("2023-01-01", "2023-01-01", "2023-03-01")
    end_dates = {str(start): end for _, start, end in before}
    assert len(before) == 2 and end_dates == {
        "2023-01-01": day("2023-02-28"),
        "2023-03-01": None,
    }
    after = load("2023-02-01")
    assert after[:2] == before
    assert after[2][1:] == (day("2023-02-01"), day("2023-02-28"))
    assert load("2023-02-01", "2023-03-01") == after


def test_all_roles_share_one_people_dimension_with_one_unknown_member(
    spark, stage, warehouse_dir
):
    staging = stage(
        org_directory=[
            make_organization("sea", "SEA", officer_id="E9", officer_name="Mia Jo Reed")
        ],
        k12_enrollment=[enrollment()],
        staff_assignment=[
            {"staff_id": "E1", "record_start": parse_timestamp("2022-08-01")}
        ],
    )
    for _ in range(2):
        load_dim_seas(spark, staging, warehouse_dir=warehouse_dir)
        STUDENTS.run(spark, staging, warehouse_dir=warehouse_dir)
        run = STAFF.run(spark, staging, warehouse_dir=warehouse_dir)
    people_df = run.warehouse.read(PEOPLE)
    assert values(people_df, "role") == ["officer", "staff", "student", "unknown"]
    assert len(set(values(people_df, "person_key"))) == 4
    assert values(read_people(run, "officer"), "first_name", "last_name") == [
        ("Mia Jo", "Reed")
    ]


def test_merged_student_batches_match_reference_sql_and_have_unique_keys(
    spark, tangled
):
    versions = merge_student_batches(spark, tangled).collect()
    expected = fetch_sql_rows(tangled, load_statement("merged_student_versions"))
    assert to_multiset(version[:-1] for version in versions) == to_multiset(expected)
    keys = {version.person_key for version in versions}
    assert len(keys) == len(versions) and min(keys) > 0


def test_every_action_resolves_to_one_discipline_status(spark, tangled):
    members_df = populate_junk_dimension(spark, tangled)
    expected = fetch_sql_rows(tangled, load_statement("discipline_status_members"))
    assert to_multiset(members_df.drop("member_id").collect()) == to_multiset(expected)
    unknown_member, *others = sorted(
        members_df.collect(), key=lambda member: member.member_id
    )
    assert unknown_member[:6] == (*["MISSING"] * 5, -1)
    assert others[0].member_id > 0 and len(
        {member.member_id for member in others}
    ) == len(others)


def test_option_ids_are_contiguous_with_new_options_last(spark, tangled):
    members = populate_option_dimensions(spark, tangled).collect()
    expected = fetch_sql_rows(tangled, load_statement("option_members"))
    assert to_multiset(member[:-1] for member in members) == to_multiset(expected)
    assert any(member.added_later for member in members)
    for domain in {member.domain for member in members}:
        domain_members = sorted(
            (m.added_later, m.member_id) for m in members if m.domain == domain
        )
        assert [member_id for _, member_id in domain_members] == [
            -1,
            *range(1, len(domain_members)),
        ]


def test_new_option_adds_only_its_own_combinations(spark, stage, warehouse_dir):
    dimensions = {"meal": {"eats": FLAG, "dish": codes("RefDish", "Soup")}}

    def load(*dishes):
        staging = stage(code_crosswalk=[code("RefDish", None, dish) for dish in dishes])
        run = Run.start(spark, staging, warehouse_dir)
        num_added = store_coded_members(run, dimensions)
        return num_added, set(
            values(read_coded_dimension(run.warehouse, "meal", dimensions))
        )

    num_added, before = load("Pie", "soup ")
    assert num_added == len(before) == 9
    num_added, after = load("PIE", "Rice")
    assert (
        num_added == 3
        and {dish for *_, dish in after - before} == {"Rice"}
        and before < after
    )


def test_members_include_federal_codes(spark, stage):
    run = Run.start(spark, stage())
    store_coded_members(run, {"race": MAPPED_DIMENSIONS["race"]})
    assert dict(
        values(read_coded_dimension(run.warehouse, "race"), "race", "race_federal_code")
    ) == {
        "Asian": "AS7",
        "White": "WH7",
        "TwoorMoreRaces": "MU7",
        "HispanicorLatinoEthnicity": "HI7",
        "RaceAndEthnicityUnknown": "MISSING",
        "MISSING": "MISSING",
    }


def test_populate_all_dimensions_is_complete_and_idempotent(
    spark, tangled, warehouse_dir
):
    summary = values(
        populate_all_dimensions(spark, tangled, warehouse_dir=warehouse_dir)
    )
    assert (
        values(populate_all_dimensions(spark, tangled, warehouse_dir=warehouse_dir))
        == summary
    )
    assert {unknown_count for *_, unknown_count in summary} == {1}
    sizes = {name: member_count for name, member_count, _ in summary}
    assert sizes.keys() == set(GENERATED_NAMES)
    assert (sizes["age"], sizes["school_year"], sizes["date"]) == (130, 201, 18_628)
    assert sizes["school_responsibility"] == 3**7 - 1


def test_mapping_views_include_synonyms_flags_and_table_filters(
    spark, stage, warehouse_dir
):
    staging = stage(
        code_crosswalk=[
            code("RefSex", "F", "Female"),
            code("RefSex", "2", "Female"),
            code("RefSex", None, "Male", 2024),
            code("RefGradeLevel", "K", "KG", use="000100"),
        ]
    )
    mappings_df = build_all_mapping_views(spark, staging, warehouse_dir=warehouse_dir)
    assert values(mappings_df.select("dimension").distinct()) == sorted(
        MAPPED_DIMENSIONS
    )

    warehouse = Run.start(spark, staging, warehouse_dir).warehouse
    demographic_df = read_mapping_view(warehouse, "demographic").filter(
        "member_key > 0"
    )
    assert values(demographic_df, "school_year", "sex", "sex_map") == [
        (2023, "Female", "2"),
        (2023, "Female", "F"),
        (2023, "Male", None),
        (2024, "Female", None),
        (2024, "Male", "Male"),
    ]
    foster_df = read_mapping_view(warehouse, "foster_status").filter(
        "school_year = 2023"
    )
    assert values(foster_df, "foster", "foster_map") == [
        ("MISSING", "-1"),
        ("No", "0"),
        ("Yes", "1"),
    ]
    grades_df = read_mapping_view(warehouse, "grade_level").filter(
        "grade_level_map = 'K'"
    )
    assert values(grades_df, "table_filter") == ["000100"]
