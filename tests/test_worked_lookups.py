"""Test subgroup counts, reloads, code lists and audits against hand-computed results."""

import pytest
from rollbook.counts import subgroups
from rollbook.dimensions.calendar import populate_calendar_dimensions
from rollbook.dimensions.code_ids import resolve_reference_ids
from rollbook.dimensions.deliveries import merge_school_batches
from rollbook.dimensions.mapping_views import economic_status_mapping_view
from rollbook.dimensions.option_sets import populate_language_dimension
from rollbook.facts.reloads import reload_fact_slices
from rollbook.migration.loads import migrate_school_extract
from rollbook.quality.staging_checks import audit_unmapped_codes
from tests import staged
from tests.staged import (
    make_student_row,
    code,
    day,
    enrollment,
    parse_timestamp,
    make_organization,
    values,
)
from tests.test_migration import SCHOOL_LINE, make_extract_rows

M = "MISSING"


@pytest.fixture(scope="module")
def load(spark, tmp_path_factory):
    """Return a job runner for three students. Student 2 exits on December 23; student 3 has an unmapped sex code."""
    fall_date = day("2022-09-01")
    spring_date = day("2023-02-01")
    day_before_entry = day("2022-08-14")
    disabilities = [
        {"disability_type": "AU", "start_date": day_before_entry},
        {
            "disability_type": "au",
            "start_date": day("2022-08-15"),
            "end_date": day("2022-08-15"),
        },
        {
            "disability_type": "SP",
            "start_date": day_before_entry,
            "end_date": day_before_entry,
        },
        {"disability_type": "??", "start_date": day_before_entry},
    ]
    identity_fields = {"last_name": "QUILL ", "birthdate": day("2012-03-04")}
    staging = staged.write_staging(
        tmp_path_factory.mktemp("staging"),
        code_crosswalk=[
            *staged.CROSSWALK,
            code("RefNeglectedProgramType", "GH", "GroupHome"),
        ],
        k12_enrollment=[
            enrollment("1"),
            enrollment("2", exit="2022-12-23"),
            enrollment("3", sex="?"),
        ],
        person_status=[
            make_student_row(
                "1",
                foster=True,
                foster_start=fall_date,
                economic=True,
                economic_start=day_before_entry,
            ),
            make_student_row("1", foster=False, foster_start=spring_date),
            make_student_row(
                "2",
                foster=True,
                foster_start=spring_date,
                economic=True,
                economic_start=fall_date,
            ),
        ],
        program_participation=[
            make_student_row(
                "1", program_kind="n_or_d", program_type="gh", begin_date=spring_date
            ),
            make_student_row(
                "2", program_kind="n_or_d", program_type="GH", begin_date=spring_date
            ),
            make_student_row(
                "2",
                program_kind="special_ed",
                begin_date=fall_date,
                idea_indicator=True,
            ),
            make_student_row("1", program_kind="special_ed", disabilities=disabilities),
        ],
        ps_enrollment=[
            *[{"student_id": "3", **identity_fields}] * 2,
            {"student_id": "1", "last_name": "Quill"},
        ],
    )
    options = {
        "warehouse_dir": str(tmp_path_factory.mktemp("warehouse")),
        "run_id": "worked",
    }
    return lambda job: job(spark, staging, **options)


def test_graduation_cohort_uses_latest_status_started_during_enrollment(load):
    facts = load(subgroups.load_graduation_cohort_counts)
    assert values(
        facts, "enrollment_id", "lea_version", "economic", "foster", "idea"
    ) == [
        (1, day("2015-07-01"), M, "No", M),
        (2, day("2015-07-01"), "Yes", M, "Yes"),
    ]


def test_college_going_matches_on_id_last_name_and_birthdate(load):
    assert values(load(subgroups.load_college_going_counts)) == [
        (1, 2023, False, "05", M, M, M),
        (2, 2023, False, "05", "Yes", M, "Yes"),
        (3, 2023, True, "05", M, M, M),
    ]


def test_neglected_delinquent_program_counts_only_if_started_during_enrollment(load):
    assert values(load(subgroups.load_neglected_delinquent_counts)) == [
        (1, 2023, "GroupHome", "05", "Female", M, M),
        (2, 2023, M, "05", "Female", M, "Yes"),
    ]


def test_late_arriving_rows_are_loaded_only_for_reloaded_years(spark, stage):
    early_batch = {"run_datetime": parse_timestamp("2023-06-30 23:59")}
    rows = [
        enrollment("1", school_year=2022, **early_batch),
        enrollment("2", school_year=2022),
        enrollment("1", **early_batch),
        enrollment("1 ", collection_name="sy2023 main"),
        enrollment("3", school_year=2022, collection_name="SY2022 Dscp", **early_batch),
        enrollment("", school_year=None, collection_name=None, **early_batch),
    ]
    assert values(reload_fact_slices(spark, stage(k12_enrollment=rows))) == [
        (None, None, 1, 0, 6),
        (2022, "SY2023 MAIN", 1, 1, 1),
        (2023, "SY2023 MAIN", 2, 1, 4),
    ]


def test_later_batch_upserts_and_closes_school_versions(spark, stage):
    early_batch = {"run_datetime": parse_timestamp("2022-06-30")}
    directory = [
        make_organization("school", "S2", org_name="Sent late"),
        make_organization("school", "S2", org_name="Sent early", **early_batch),
        make_organization("school", "S1", org_name="Elm", **early_batch),
        make_organization("school", "s1", "2020-07-01", org_name="Oak"),
    ]
    assert values(merge_school_batches(spark, stage(org_directory=directory))) == [
        ("S1", day("2015-07-01"), "Elm", "kept", None, day("2020-06-30")),
        ("S1", day("2020-07-01"), "Oak", "inserted", None, None),
        ("S2", day("2015-07-01"), "Sent late", "updated", None, None),
    ]


def test_entry_dates_outside_calendar_map_to_unknown_member(spark, stage):
    entry_dates = ["2024-02-29", "2024-02-29", "2024-07-01", "1999-12-31", None]
    staging = stage(k12_enrollment=[enrollment(entry=entry) for entry in entry_dates])
    calendar_df = populate_calendar_dimensions(spark, staging)
    assert calendar_df.count() == 51 * 365 + 13 + 1
    assert values(calendar_df.filter("entries > 0")) == [
        (day("1900-01-01"), -1, -1, -1, -1, M, -1, -1, 2),
        (day("2024-02-29"), 29, 5, 60, 2, "February", 2024, 2024, 2),
        (day("2024-07-01"), 1, 2, 183, 7, "July", 2024, 2025, 1),
    ]


def test_language_dimension_includes_codes_from_either_list(spark, stage):
    crosswalk = [
        code("RefLanguage", "S", "spa"),
        code("RefLanguage", "ES", "SPA", year=2024),
        code("RefLanguage", "G", "ger"),
        code("RefIso6393Language", None, "Spa"),
        code("RefIso6393Language", None, "deu"),
    ]
    assert values(
        populate_language_dimension(spark, stage(code_crosswalk=crosswalk))
    ) == [
        ("DEU", None, "deu"),
        ("GER", "ger", None),
        ("SPA", "spa", "Spa"),
    ]


def test_mapping_view_fans_out_on_synonymous_codes(spark, stage):
    meal_codes = [
        code("RefFoodServiceEligibility", input_code, "Free")
        for input_code in ("F", "1")
    ]
    staging = stage(
        code_crosswalk=[*meal_codes, code("RefSex", "F", "Female", year=2024)]
    )
    view = economic_status_mapping_view(spark, staging)
    assert view.count() == 9 * 5
    assert values(
        view.filter(f"economic = 'Yes' AND direct_certification = '{M}'")
    ) == [
        (2023, "Yes", 1, M, -1, "Free", "1"),
        (2023, "Yes", 1, M, -1, "Free", "F"),
        (2023, "Yes", 1, M, -1, M, None),
        (2024, "Yes", 1, M, -1, "Free", None),
        (2024, "Yes", 1, M, -1, M, None),
    ]


def test_reference_ids_are_shared_by_synonyms_and_distinct_per_use(spark, stage):
    crosswalk = [
        code("RefOperationalStatus", "O", "Open", year=2022, use="000533"),
        code("RefOperationalStatus", "O", "Open", use="000174"),
        code("RefOperationalStatus", "1", "Open", use="000533"),
        code("RefSchoolType", "R", "Regular"),
    ]
    directory = [
        make_organization("school", "S1", operational_status="1", org_type="r"),
        make_organization("lea", "D1", operational_status="O", org_type="R"),
        make_organization("school", "S2", operational_status="O"),
    ]
    resolved_df = resolve_reference_ids(
        spark, stage(code_crosswalk=crosswalk, org_directory=directory)
    )
    assert values(resolved_df) == [
        (1, 4, 1, None),
        (2, None, 2, None),
        (3, None, None, None),
    ]


def test_school_migration_takes_all_values_from_last_well_formed_line(spark, stage):
    lines = [
        SCHOOL_LINE,
        '01," Elm, ""Old"" ",X1,NULL,,Regular,2016-02-30,2020-01-01 08:00:00',
        "1,cut",
    ]
    staging = stage(migration_extract=make_extract_rows(schools=lines))
    assert values(migrate_school_extract(spark, staging)) == [
        (
            1,
            'Elm, "Old"',
            "X1",
            None,
            None,
            "Regular",
            None,
            parse_timestamp("2020-01-01 08:00"),
        )
    ]


def test_unmapped_codes_are_counted_by_year(spark, stage):
    rows = [enrollment(sex=sex) for sex in ("f ", "x", "X ", "", None)]
    rows.append(enrollment(school_year=2025, grade_level=None))
    assert values(
        audit_unmapped_codes(spark, stage(k12_enrollment=rows)).drop("table_name")
    ) == [
        ("sex", 2, 2023, "X", 2),
        ("sex", 4, 2023, "", 1),
        ("sex", 6, 2025, "F", 1),
    ]
