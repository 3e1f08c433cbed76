"""Load legacy warehouse extracts, quarantine invalid lines and record audit counts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.migration.extracts import (
    ENROLLMENT_EXTRACT,
    EXTRACTS,
    SCHOOL_EXTRACT,
    STUDENT_EXTRACT,
    Extract,
    with_parent_flags,
)
from rollbook.operators.frames import project, union_by_name, aggregate_by
from rollbook.operators.history import find_new_or_changed_rows
from rollbook.operators.joins import lookup
from rollbook.plans.jobs import Job, Stage
from rollbook.plans.run import Run
from rollbook.session import run_concurrently, materialize
from rollbook.sources.keyed import BY_BUCKET
from rollbook.sources.run_log import INFO, WARNING
from rollbook.sources.warehouse import Table

QUARANTINE = Table("migration_quarantine", ("source_table",))
ORPHANS = Table("migration_orphans")
LEDGER = Table("migration_ledger", ("source_table",))


def migrated_table(extract: Extract) -> Table:
    """Return the target table for an extract."""
    return Table(f"migrated_{extract.source_table}", BY_BUCKET)


def _upsert(
    run: Run, extract: Extract, rows: DataFrame, dropped: DataFrame | None = None
) -> int:
    """Upsert ``rows`` and delete the keys in ``dropped``, writing only actual changes."""
    target = run.keyed(migrated_table(extract), [extract.key])
    key = [extract.key]
    if not run.warehouse.has(target.table):
        return target.swap(rows, rows)
    if dropped is None:
        rows = materialize(rows)
        dropped = rows.filter("false")
    existing_df = target.around(rows.select(*key).union(dropped.select(*key)))
    changed_df = materialize(find_new_or_changed_rows(existing_df, rows, key))
    deletes_df = materialize(
        lookup(dropped.select(*key), existing_df.select(*key), key, "left_semi")
    )
    return target.swap(union_by_name([changed_df, deletes_df]), changed_df)


def _store_schools(run: Run, rows: DataFrame) -> int:
    target_count = _upsert(run, SCHOOL_EXTRACT, rows)
    counts_by_id_df = aggregate_by(
        run.warehouse.read(migrated_table(SCHOOL_EXTRACT)),
        ["school_id"],
        schools="count(*)",
        unnamed="count_if(school_name IS NULL)",
    )
    n_unnamed, n_duplicate_ids = aggregate_by(
        counts_by_id_df,
        [],
        unnamed="sum(unnamed)",
        repeated="count_if(schools > 1 AND school_id IS NOT NULL)",
    ).first()
    for count, message in [
        (n_unnamed, "Schools without a name."),
        (n_duplicate_ids, "Repeated school ids."),
    ]:
        run.log.add(
            MIGRATE_SCHOOLS.name, WARNING if count else INFO, count or 0, message
        )
    return target_count


def _store_students(run: Run, rows: DataFrame) -> int:
    return _upsert(run, STUDENT_EXTRACT, rows)


def _store_enrollments(run: Run, rows: DataFrame) -> int:
    schools_df = run.warehouse.read(migrated_table(SCHOOL_EXTRACT))
    students_df = run.warehouse.read(migrated_table(STUDENT_EXTRACT))
    facts_df = materialize(with_parent_flags(rows, schools_df, students_df))
    matched_df = project(
        facts_df.filter("has_school AND has_student"), *ENROLLMENT_EXTRACT.fields
    )
    orphans_df = facts_df.filter("NOT (has_school AND has_student)")
    run.warehouse.replace(ORPHANS, orphans_df)
    # An orphaned correction still supersedes the stored fact, so delete that fact.
    return _upsert(run, ENROLLMENT_EXTRACT, matched_df, dropped=orphans_df)


def _create_migration_job(
    name: str,
    stage: Stage,
    extract: Extract,
    write_rows: Callable[[Run, DataFrame], int],
    *dependencies: Job,
) -> Job:
    def load_extract(run: Run) -> int:
        lines_df = run.staging.raw("migration_extract")
        partition = {"source_table": [extract.source_table]}
        latest_df = extract.current_lines(lines_df)
        counts_df = aggregate_by(
            latest_df, [], ids="count(*)", superseded="sum(sound_lines - 1)"
        ).fillna(0)
        target_count, invalid_count, source_stats = run_concurrently(
            run.spark,
            [
                partial(write_rows, run, extract.parse(latest_df)),
                partial(
                    run.warehouse.replace,
                    QUARANTINE,
                    extract.unsound_lines(lines_df),
                    partition,
                ),
                counts_df.first,
            ],
        )
        run.warehouse.replace(
            LEDGER,
            _build_ledger_entry(run, extract, invalid_count, *source_stats),
            partition,
        )
        message = (
            f"{source_stats.ids} rows in the source, {target_count} in the target."
        )
        run.log.add(
            name,
            INFO if target_count == source_stats.ids else WARNING,
            target_count,
            message,
        )
        return target_count

    return Job(name, stage, load_extract, dependencies)


def _build_ledger_entry(
    run: Run,
    extract: Extract,
    invalid_count: int,
    source_count: int,
    superseded_count: int,
) -> DataFrame:
    """Build an audit row with the extract's line counts, target row count and next unused key."""
    target_stats_df = aggregate_by(
        run.warehouse.read(migrated_table(extract)),
        [],
        target_count="count(*)",
        next_key=f"coalesce(max({extract.key}), 0) + 1",
    )
    return project(
        target_stats_df,
        source_table=f"'{extract.source_table}'",
        data_lines=f"{invalid_count + superseded_count + source_count}L",
        unsound=f"{invalid_count}L",
        superseded=f"{superseded_count}L",
        source_count=f"{source_count}L",
        target_count="target_count",
        status=f"IF(target_count = {source_count}, 'PASS', 'FAIL')",
        next_key="next_key",
    )


MIGRATE_SCHOOLS = _create_migration_job(
    "migrate_school_extract", Stage.DIMENSIONS, SCHOOL_EXTRACT, _store_schools
)
MIGRATE_STUDENTS = _create_migration_job(
    "migrate_student_extract", Stage.DIMENSIONS, STUDENT_EXTRACT, _store_students
)
MIGRATE_ENROLLMENTS = _create_migration_job(
    "migrate_enrollment_extract",
    Stage.FACTS,
    ENROLLMENT_EXTRACT,
    _store_enrollments,
    MIGRATE_SCHOOLS,
    MIGRATE_STUDENTS,
)


def migrate_school_extract(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Upsert legacy school records and log the counts of missing names and duplicate ids."""
    run = MIGRATE_SCHOOLS.run(spark, staging_dir, **options)
    return run.warehouse.read(migrated_table(SCHOOL_EXTRACT))


def migrate_student_extract(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Upsert legacy student records."""
    run = MIGRATE_STUDENTS.run(spark, staging_dir, **options)
    return run.warehouse.read(migrated_table(STUDENT_EXTRACT))


def migrate_enrollment_extract(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Upsert legacy enrollment facts after schools and students, storing orphans separately."""
    run = MIGRATE_ENROLLMENTS.run(spark, staging_dir, **options)
    return run.warehouse.read(migrated_table(ENROLLMENT_EXTRACT))


def reconcile_migration(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Migrate all extracts and return audit rows that reconcile line, source and target counts."""
    run = MIGRATE_ENROLLMENTS.run(spark, staging_dir, **options)
    return run.warehouse.read(LEDGER).drop("next_key")


def quarantine_extract_lines(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Quarantine invalid lines with their rejection reason, without loading the valid lines."""
    run = Run.start(spark, staging_dir, **options)
    lines_df = run.staging.raw("migration_extract")
    run.warehouse.replace(
        QUARANTINE,
        union_by_name(extract.unsound_lines(lines_df) for extract in EXTRACTS),
    )
    return run.warehouse.read(QUARANTINE).drop("source_table")
