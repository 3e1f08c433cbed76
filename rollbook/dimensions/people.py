"""The people dimension: insert-only version history for students, staff and state officers.

A *person* is identified by id, first, middle and last name, and birthdate. Students who share a
placeholder id therefore remain distinct, and a change of last name creates a new person.

All roles share one table, partitioned by role and by whether a version is open or ended. Only open
versions can change, so ended versions are not rewritten. The exception is the linked role, where
any version can change and ``state`` holds an id bucket instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.dimensions.directory import deduplicate_versions, read_directory_rows
from rollbook.functions.dates import NULL_DATE_SENTINEL
from rollbook.functions.text import match_key
from rollbook.operators.frames import (
    with_columns,
    first_per_key,
    project,
    union_by_name,
)
from rollbook.operators.history import (
    close_open_versions,
    get_max_key,
    bucket_by_entity,
    get_bucket_columns,
    find_new_rows,
    assign_surrogate_keys,
    with_unknown_member,
)
from rollbook.operators.joins import lookup
from rollbook.plans.jobs import Job, Stage
from rollbook.plans.run import Run
from rollbook.session import materialize
from rollbook.sources.warehouse import Table

PEOPLE = Table("dim_people", ("role", "state"))
NAME_COLUMNS = ("first_name", "middle_name", "last_name")
PERSON_VERSION_KEY = ("person", "start_date")

_ROLES = ("student", "staff", "officer", "linked")
_UNKNOWN_ROLE = "unknown"


def person(id_column: str = "student_id") -> str:
    """Return the SQL expression for a staged person's natural key; null if the id is null."""
    natural_key = match_key(
        id_column, *NAME_COLUMNS, f"string(coalesce(birthdate, {NULL_DATE_SENTINEL}))"
    )
    return f"IF({id_column} IS NULL, NULL, {natural_key})"


def normalize_person_rows(
    rows: DataFrame,
    id_column: str,
    source_id_column: str,
    start_column: str,
    end_column: str,
    *extra_columns: str,
) -> DataFrame:
    """Map staged rows to the people dimension's columns, dropping those with a null id or start."""
    return project(
        rows.filter(f"{id_column} IS NOT NULL AND {start_column} IS NOT NULL"),
        *NAME_COLUMNS,
        "birthdate",
        *extra_columns,
        person=person(id_column),
        person_id=id_column,
        source_id=source_id_column,
        start_date=start_column,
        end_date=end_column,
    )


def bucket_person_rows(rows: DataFrame) -> list[DataFrame]:
    """Bucket normalized rows by id, recomputing the derived ``person`` to avoid shuffling it."""
    bucket_dfs = bucket_by_entity(rows.drop("person"), "person_id")
    return [with_columns(df, person=person("person_id")) for df in bucket_dfs]


def read_people(run: Run, role: str) -> DataFrame:
    """Read a role's stored versions, pruned by ``run.pupils`` if it is set."""
    versions_df = run.warehouse.read(PEOPLE, {"role": [role]})
    return (
        versions_df
        if run.pupils is None
        else run.pupils.prune(versions_df, "person_id")
    )


def read_people_if_exists(run: Run, role: str) -> DataFrame | None:
    """Return the result of ``read_people``, or None if the role has no versions yet."""
    return (
        read_people(run, role) if run.warehouse.has(PEOPLE, {"role": [role]}) else None
    )


def build_new_versions(
    run: Run, role: str, versions_df: DataFrame, *flag_columns: str
) -> DataFrame:
    """Return the rows of ``versions_df`` not yet stored for a role, with new surrogate keys.

    Each role's keys have a distinct remainder modulo the role count, so roles can load in parallel.
    """
    existing_df = read_people_if_exists(run, role)
    new_df = find_new_rows(
        existing_df, versions_df, [*PERSON_VERSION_KEY, *flag_columns]
    )
    return _with_next_keys(new_df, role, existing_df, *flag_columns)


def with_new_versions(
    run: Run, role: str, versions_df: DataFrame, *flag_columns: str
) -> DataFrame:
    """Union a role's stored versions with the result of ``build_new_versions``."""
    existing_df = read_people_if_exists(run, role)
    new_df = build_new_versions(run, role, versions_df, *flag_columns)
    return (
        new_df
        if existing_df is None
        else union_by_name([project(existing_df, *new_df.columns), new_df])
    )


def with_initial_keys(
    role: str, bucket_dfs: Sequence[DataFrame], *flag_columns: str
) -> DataFrame:
    """Union the buckets from ``bucket_person_rows`` and assign keys for a role's initial load."""
    versions_df = union_by_name(
        df.drop("person", *get_bucket_columns(df)) for df in bucket_dfs
    )
    grain = ["source_id", *flag_columns]
    key_offset = _ROLES.index(role)
    keyed_df = assign_surrogate_keys(
        versions_df, grain, "person_key", key_offset, step=len(_ROLES)
    )
    return with_columns(keyed_df, person=person("person_id"))


def store_people(run: Run, role: str, versions_df: DataFrame) -> int:
    """Overwrite a role's full history with versions whose end dates and keys are already set."""
    dimension_df = _with_unknown_person(_with_partition_columns(versions_df, role))
    return (
        run.warehouse.replace(PEOPLE, dimension_df, {"role": [role, _UNKNOWN_ROLE]}) - 1
    )


def store_unknown_person(run: Run, template_df: DataFrame) -> None:
    """Write the unknown member shared by all roles, if missing, using ``template_df``'s schema."""
    unknown_partition = {"role": [_UNKNOWN_ROLE]}
    if not run.warehouse.has(PEOPLE, unknown_partition):
        run.warehouse.replace(
            PEOPLE, _with_unknown_person(template_df.limit(0)), unknown_partition
        )


def store_students(run: Run, enrollments_df: DataFrame) -> int:
    """Insert a version for each new person and entry date pair in ``enrollments_df``."""
    rows = normalize_person_rows(
        enrollments_df, "student_id", "enrollment_id", "entry_date", "exit_date"
    )
    return _insert_new_versions(run, "student", rows)


def store_staff(run: Run, assignments_df: DataFrame) -> int:
    """Insert a version for each new person and record start pair in ``assignments_df``."""
    rows = normalize_person_rows(
        assignments_df,
        "staff_id",
        "assignment_id",
        "record_start",
        "record_end",
        "position_title",
    )
    return _insert_new_versions(run, "staff", rows)


def store_officers(run: Run) -> int:
    """Insert each state agency version's chief officer, using the name's last word as surname."""
    agencies_df = read_directory_rows(run.in_collection().staging, "sea")
    officers_df = with_columns(
        deduplicate_versions(agencies_df, "officer_id", "officer_name"),
        first_name="nullif(regexp_extract(trim(officer_name), '(.*[^ ]) '), '')",
        middle_name="string(NULL)",
        birthdate="date(NULL)",
        last_name="substring_index(trim(officer_name), ' ', -1)",
    )
    rows = normalize_person_rows(
        officers_df, "officer_id", "source_id", "start_date", "record_end"
    )
    return _insert_new_versions(run, "officer", rows)


def _insert_new_versions(run: Run, role: str, rows: DataFrame) -> int:
    """Insert any new versions and return the role's resulting version count."""
    existing_df = read_people_if_exists(run, role)
    if existing_df is None:
        bucket_dfs = map(_deduplicate_person_versions, bucket_person_rows(rows))
        end_dated = [close_open_versions(df, "person_id") for df in bucket_dfs]
        return store_people(run, role, with_initial_keys(role, end_dated))
    deduplicated_df = _deduplicate_person_versions(
        find_new_rows(existing_df, rows, PERSON_VERSION_KEY)
    )
    new_df = materialize(_with_next_keys(deduplicated_df, role, existing_df))
    if not new_df.isEmpty():
        open_partition = {"role": [role], "state": ["open"]}
        open_and_new_df = union_by_name(
            [
                project(run.warehouse.read(PEOPLE, open_partition), *new_df.columns),
                new_df,
            ]
        )
        affected_history_df = lookup(
            existing_df,
            project(new_df, "person_id").distinct(),
            ["person_id"],
            "left_semi",
        )
        end_dated = close_open_versions(
            open_and_new_df, "person_id", affected_history_df
        )
        run.warehouse.append(
            PEOPLE, _with_partition_columns(end_dated, role), instead_of=open_partition
        )
    return read_people(run, role).count()


def _with_next_keys(
    new_df: DataFrame, role: str, existing_df: DataFrame | None, *flag_columns: str
) -> DataFrame:
    key_offset = max(get_max_key(existing_df, "person_key"), _ROLES.index(role))
    return assign_surrogate_keys(
        new_df, ["source_id", *flag_columns], "person_key", key_offset, step=len(_ROLES)
    )


def _deduplicate_person_versions(rows: DataFrame) -> DataFrame:
    return first_per_key(
        rows, [*get_bucket_columns(rows), "person_id", *PERSON_VERSION_KEY], "source_id"
    )


def _with_unknown_person(versions_df: DataFrame) -> DataFrame:
    return with_unknown_member(
        versions_df, "person_key", role=_UNKNOWN_ROLE, state="open"
    )


def _with_partition_columns(versions_df: DataFrame, role: str) -> DataFrame:
    return with_columns(
        versions_df, role=f"'{role}'", state="IF(end_date IS NULL, 'open', 'ended')"
    )


STUDENTS = Job(
    "load_dim_students",
    Stage.DIMENSIONS,
    lambda run: store_students(run, run.staging.table("k12_enrollment")),
)
STAFF = Job(
    "load_dim_staff",
    Stage.DIMENSIONS,
    lambda run: store_staff(run, run.staging.table("staff_assignment")),
)
OFFICERS = Job("load_state_officers", Stage.DIMENSIONS, store_officers)


def load_dim_students(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Load student history using enrollment dates. Existing end dates are never changed."""
    students_df = read_people(STUDENTS.run(spark, staging_dir, **options), "student")
    identity_columns = (
        "source_id",
        "person_id AS student_id",
        *NAME_COLUMNS,
        "birthdate",
    )
    return project(students_df, *identity_columns, "start_date", "end_date")


def load_dim_staff(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Load staff history, including position titles. Existing end dates are never changed."""
    staff_df = read_people(STAFF.run(spark, staging_dir, **options), "staff")
    identity_columns = (
        "source_id",
        "person_id AS staff_id",
        *NAME_COLUMNS,
        "birthdate",
    )
    return project(
        staff_df, *identity_columns, "position_title", "start_date", "end_date"
    )
