"""Test code translation with both inlined and joined crosswalks."""

import pyarrow.parquet as pq
import pytest
from rollbook.dimensions.rollover import rollover_crosswalk
from rollbook.facts.races import unduplicate_races
from rollbook.operators.crosswalk import Code, Crosswalk, Domain
from rollbook.operators.frames import create_literal_df
from rollbook.plans.run import EXTENDED_CROSSWALK, Run
from rollbook.sources.schemas import get_schema_ddl
from tests.staged import make_student_row, code, make_organization, values, write_table

SEX = Domain("RefSex")
ROWS = [
    (1, 2023, "RefSex", None, "F", None),
    (3, 2023, "refsex ", None, "f ", "Female"),
    (4, 2023, "RefSex", None, "F", "Male"),
    (5, 2024, "RefSex", None, "F", "it's ${x}"),
    (6, 2023, "RefSex", None, None, "Other"),
    (7, 2023, "RefGrade", "entry", "K", "KG"),
    (8, 2023, "RefGrade", "exit", "K", "PK"),
]


@pytest.fixture(params=[100, 2], ids=["inlined", "joined"])
def codes(request, spark):
    return Crosswalk(
        lambda: create_literal_df(spark, ROWS, get_schema_ddl("code_crosswalk")),
        request.param,
    )


def test_translate_uses_first_mapping_for_school_year(spark, codes):
    rows = [
        ("F ", 2023),
        ("F", 2024),
        ("other", 2023),
        ("F", 2025),
        ("F", None),
        ("", 2023),
    ]
    df = create_literal_df(spark, rows, "sex string, school_year int")
    translated_df = codes.translate(df, standard=Code("sex", SEX))
    expected = ["Female", "it's ${x}", "Other", None, None, None]
    assert set(values(translated_df)) == {
        (*row, standard) for row, standard in zip(rows, expected)
    }


def test_standardize_scopes_mappings_by_table_filter(spark, codes):
    standardized_df = codes.standardize(
        create_literal_df(spark, [("K", 2023)], "grade string, school_year int"),
        grade=Code("grade", Domain("RefGrade", "entry")),
        on_exit=Code("grade", Domain("RefGrade", "exit")),
        elsewhere=Code("grade", Domain("RefNothing")),
    )
    assert values(standardized_df, "grade", "on_exit", "elsewhere") == [
        ("KG", "PK", "MISSING")
    ]


def test_translate_list_preserves_element_positions(spark, codes):
    df = spark.sql(
        "VALUES (1, array('?', 'f', NULL, 'Other'), 2023), (2, array(), 2023), (3, NULL, 2023) "
        "AS lists(id, sent, school_year)"
    )
    translated_df = codes.translate_list(df, "standard", Code("sent", SEX))
    expected = [(1, [None, "Female", None, "Other"]), (2, []), (3, None)]
    assert values(translated_df, "id", "standard") == expected


def test_unmapped_code_sets_all_attributes_to_missing_but_null_does_not(spark, codes):
    df = create_literal_df(
        spark,
        [
            (1, "F", "K", True, 2023),
            (2, None, "K", False, 2023),
            (3, "?", "K", True, 2023),
        ],
        "id int, sex string, grade string, flag boolean, school_year int",
    )
    standardized_df = codes.standardize_together(
        df,
        {"flag": "flag"},
        sex=Code("sex", SEX),
        grade=Code("grade", Domain("RefGrade")),
    )
    assert values(standardized_df, "id", "sex", "grade", "flag") == [
        (1, "Female", "KG", "Yes"),
        (2, "MISSING", "KG", "No"),
        (3, "MISSING", "MISSING", "MISSING"),
    ]


def test_rollover_is_logged_once_and_used_by_later_runs(spark, stage, warehouse_dir):
    staging = stage(
        code_crosswalk=[
            code("RefRace", "W", "White", 2021),
            code("RefRace", "W", "Asian", 2021),
        ],
        org_directory=[make_organization("sea", "SEA")],
        k12_person_race=[make_student_row(race_type="W")],
    )
    for _ in range(2):
        df = rollover_crosswalk(spark, staging, warehouse_dir=warehouse_dir)
        assert values(df.filter("copied"), "school_year", "source_id") == [
            (2023, 1),
            (2023, 2),
        ]

    run = Run.start(spark, staging, warehouse_dir)
    assert values(run.warehouse.read(EXTENDED_CROSSWALK), "crosswalk_id") == [
        1,
        2,
        3,
        4,
    ]
    info_log_df = run.log.entries().filter("status = 'INFO'")
    assert values(info_log_df, "message") == ["Filled school year 2023 from 2021."]
    assert values(unduplicate_races(spark, staging), "race") == []
    races_df = unduplicate_races(spark, staging, warehouse_dir=warehouse_dir)
    assert values(races_df, "race") == ["White"]


def test_rollover_of_empty_crosswalk_logs_error(spark, stage, warehouse_dir):
    staging = stage(code_crosswalk=[])
    assert rollover_crosswalk(spark, staging, warehouse_dir=warehouse_dir).isEmpty()
    assert "ERROR" in values(
        Run.start(spark, staging, warehouse_dir).log.entries(), "status"
    )
