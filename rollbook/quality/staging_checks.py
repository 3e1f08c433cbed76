"""Staging data checks: required values, duplicate keys, orphans, value rules and unmapped codes."""

from pyspark.sql import DataFrame, SparkSession

from rollbook import domains
from rollbook.functions.text import clean_code, clean_id, is_one_of
from rollbook.functions.unknowns import MISSING
from rollbook.operators.crosswalk import Code
from rollbook.operators.frames import (
    create_literal_df,
    with_columns,
    project,
    union_by_name,
    aggregate_by,
    unpivot,
)
from rollbook.operators.joins import lookup
from rollbook.plans.run import Run
from rollbook.quality import checks
from rollbook.sources.schemas import STAGING_TABLES, row_id
from rollbook.sources.staging import ENROLLMENT_KEY

IMPLAUSIBLE_YEAR_CONDITION = "school_year NOT BETWEEN 1990 AND 2030"
MAX_LISTED_VIOLATIONS = 10

REQUIRED_COLUMNS = {
    "k12_enrollment": (
        "student_id",
        "school_id",
        "last_name",
        "birthdate",
        "entry_date",
    ),
    "org_directory": ("org_id", "org_name", "record_start"),
    "course_section": ("student_id", "course_code"),
    "staff_assignment": ("staff_id",),
    "ps_enrollment": ("student_id", "institution_id"),
}

NATURAL_KEYS = {
    "k12_enrollment": (*ENROLLMENT_KEY, "entry_date"),
    "k12_person_race": (*ENROLLMENT_KEY, "school_year", clean_id("race_type")),
    "course_section": (
        *ENROLLMENT_KEY,
        "school_year",
        clean_id("course_code"),
        "entry_date",
    ),
    "org_directory": ("org_kind", "org_id", "school_year", "record_start"),
    "code_crosswalk": (
        "school_year",
        clean_id("table_name"),
        clean_id("table_filter"),
        clean_id("coalesce(input_code, output_code)"),
    ),
}

# The parent of each foreign key: an organization kind, or an enrollment table for student IDs.
FOREIGN_KEYS = {
    "k12_enrollment": {"school_id": "school", "lea_id": "lea"},
    "course_section": {"school_id": "school", "student_id": "k12_enrollment"},
    "staff_assignment": {"school_id": "school"},
    "ps_enrollment": {"institution_id": "ps_institution"},
    "discipline": {"student_id": "k12_enrollment"},
    "program_participation": {"student_id": "k12_enrollment"},
    "ps_academic_record": {"student_id": "ps_enrollment"},
}

CODED_COLUMNS = {
    "k12_enrollment": {
        "sex": domains.SEX,
        "grade_level": domains.ENTRY_GRADE,
        "entry_type": domains.ENTRY_TYPE,
        "exit_type": domains.EXIT_TYPE,
        "diploma_type": domains.DIPLOMA_TYPE,
    },
    "k12_person_race": {"race_type": domains.RACE},
    "course_section": {"course_level": domains.COURSE_LEVEL},
    "discipline": {"action_taken": domains.ACTION_TAKEN},
}

_COLUMN_KEY = ("table_name", "column_name")


def check_required_values(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Count null, empty and MISSING values in required columns, and list their lowest row IDs."""
    tables = Run.start(spark, staging_dir, **options).staging.tables(REQUIRED_COLUMNS)
    count_dfs, violation_dfs = [], []
    for name, df in tables.items():
        rules = {column: _is_missing(name, column) for column in REQUIRED_COLUMNS[name]}
        labels = {"table_name": f"'{name}'", "column_name": "rule"}
        count_dfs.append(
            with_columns(checks.rule_violations(df, row_id(name), rules), **labels)
        )
        violation_dfs.append(
            with_columns(checks.offences(df, row_id(name), rules), **labels)
        )
    first_ids_df = checks.lowest_row_ids(
        union_by_name(violation_dfs), _COLUMN_KEY, MAX_LISTED_VIOLATIONS
    )
    report_df = lookup(union_by_name(count_dfs), first_ids_df, _COLUMN_KEY)
    return project(
        report_df, *_COLUMN_KEY, "checked", "violations AS missing", "first_ids"
    )


def check_duplicate_keys(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """List duplicate natural keys, including ambiguous code mappings."""
    tables = Run.start(spark, staging_dir, **options).staging.tables(NATURAL_KEYS)
    return union_by_name(
        checks.repeated_keys(df, row_id(name), NATURAL_KEYS[name]).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, df in tables.items()
    )


def check_orphans(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Count foreign keys in staging tables that match no organization or student on any date."""
    tables = Run.start(spark, staging_dir, **options).staging.tables(
        [*FOREIGN_KEYS, "org_directory"]
    )
    references_df = union_by_name(
        unpivot(
            tables[name],
            "column_name",
            {
                key: {"parent": f"'{parent}'", "value": key}
                for key, parent in foreign_keys.items()
            },
            f"'{name}' AS table_name",
        )
        for name, foreign_keys in FOREIGN_KEYS.items()
    )
    student_dfs = [
        project(tables[name], parent=f"'{name}'", value="student_id")
        for name in ("k12_enrollment", "ps_enrollment")
    ]
    organizations_df = project(
        tables["org_directory"], parent="org_kind", value="org_id"
    )
    orphan_counts_df = checks.orphans(
        references_df, union_by_name([organizations_df, *student_dfs]), _COLUMN_KEY
    )

    columns = [
        (name, column)
        for name, foreign_keys in FOREIGN_KEYS.items()
        for column in foreign_keys
    ]
    expected_df = create_literal_df(
        spark, columns, "table_name string, column_name string"
    )
    report_df = lookup(expected_df, orphan_counts_df.drop("blank"), _COLUMN_KEY).fillna(
        0
    )
    return with_columns(report_df, status="IF(orphan_rows = 0, 'PASS', 'FAIL')")


def check_value_rules(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Count enrollment rows with invalid or unknown values in each collection."""
    run = Run.start(spark, staging_dir, **options)
    enrollments_df = run.codes.translate(
        run.staging.table("k12_enrollment"),
        standard_grade=Code("grade_level", domains.ENTRY_GRADE),
    )
    rules = {
        "negative_measure": "least(fte, school_days, days_absent) < 0",
        "year_out_of_range": IMPLAUSIBLE_YEAR_CONDITION,
        "future_birth": f"birthdate > {run.today}",
        "unknown_grade": "grade_level IS NOT NULL AND standard_grade IS NULL",
        "exit_before_entry": "exit_date < entry_date",
    }
    return checks.rule_violations(
        enrollments_df, "enrollment_id", rules, by=["collection_name"]
    )


def audit_unmapped_codes(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """List source codes with no crosswalk mapping, and the number of rows each affects."""
    run = Run.start(spark, staging_dir, **options)
    source_codes_df = union_by_name(
        unpivot(
            df,
            "column_name",
            {column: {"code": clean_code(column)} for column in CODED_COLUMNS[name]},
            f"'{name}' AS table_name",
            f"{row_id(name)} AS row_id",
            "school_year",
        )
        for name, df in run.staging.tables(CODED_COLUMNS).items()
    )
    code_key = ("code", "school_year", *_COLUMN_KEY)
    code_counts_df = aggregate_by(
        source_codes_df.dropna(subset="code"),
        code_key,
        first_id="min(row_id)",
        row_count="count(*)",
    )
    column_domains_df = create_literal_df(
        spark,
        [
            (name, column, domain.name, domain.use)
            for name, columns in CODED_COLUMNS.items()
            for column, domain in columns.items()
        ],
        "table_name string, column_name string, domain string, only_use string",
    )
    use_condition = "only_use IS NULL OR only_use = use"
    mapped_df = lookup(
        run.codes.entries, column_domains_df, ["domain"], "inner", use_condition
    )
    unmapped_df = lookup(
        code_counts_df, project(mapped_df, *code_key), code_key, "left_anti"
    )
    return project(
        unmapped_df, *_COLUMN_KEY, "first_id", "school_year", "code", "row_count"
    )


def _is_missing(table: str, column: str) -> str:
    if STAGING_TABLES[table][column].data_type != "string":
        return f"{column} IS NULL"
    return f"{is_one_of(column, '', MISSING)} IS NOT FALSE"
