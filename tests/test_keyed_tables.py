"""Test that updates to a keyed table rewrite only the affected buckets."""

import random

from rollbook.dimensions.directory import organization_table
from rollbook.dimensions.organizations import SCHOOLS
from rollbook.dimensions.people import STUDENTS
from rollbook.migration import loads
from rollbook.operators.frames import create_literal_df
from rollbook.plans.run import Run
from rollbook.session import materialize
from rollbook.sources.keyed import BY_BUCKET
from rollbook.sources.warehouse import Table
from tests.staged import day, make_organization, values
from tests.test_migration import SCHOOL_LINE, make_extract_rows

STUDENTS_TABLE = Table("pupils", BY_BUCKET)


def folders(run: Run, table: Table) -> set[str]:
    return set(run.warehouse.manifest(table).folders)


def test_single_school_update_rewrites_one_bucket_and_preserves_keys(
    spark, stage, warehouse_dir
):
    table = organization_table("school")
    columns = ("org_id", "start_date", "end_date", "org_key")

    def load(*rows):
        staging = stage(org_directory=list(rows))
        run = SCHOOLS.run(
            spark, staging, warehouse_dir=warehouse_dir, bucket_bytes=1500
        )
        return folders(run, table), set(
            values(run.warehouse.read(table), *columns, "org_name")
        )

    schools = [make_organization("school", f"S{i}") for i in range(60)]
    old_folders, old_rows = load(*schools)
    renamed = schools[7] | {"org_name": "Elm"}
    new_version = make_organization("school", "S7", "2020-01-01")
    new_folders, new_rows = load(*schools, renamed, new_version)

    assert len(old_folders) > 4 and len(old_rows) == 61
    assert len(old_folders - new_folders) == len(new_folders - old_folders) == 1
    ((*_, key, _),) = old_rows - new_rows
    updated_row, inserted_row = sorted(new_rows - old_rows)
    assert updated_row == ("S7", day("2015-07-01"), day("2019-12-31"), key, "Elm")
    assert inserted_row[3] > max(row[3] for row in old_rows)

    _, renamed_rows = load(*(school | {"org_name": "Oak"} for school in schools))
    assert {row[:4] for row in renamed_rows} == {row[:4] for row in new_rows}


def test_migration_rewrites_only_buckets_with_corrected_records(
    spark, stage, warehouse_dir
):
    students = [f"{i},x,Ada,Quill,2012-03-04,1" for i in range(80)]
    facts = [f"{i},2023,1,{i},1,1,NULL,NULL" for i in range(80)]
    tables = list(map(loads.migrated_table, loads.EXTRACTS))

    def migrate():
        rows = make_extract_rows(
            schools=[SCHOOL_LINE], students=students, enrollments=facts
        )
        options = {"warehouse_dir": warehouse_dir, "bucket_bytes": 1000}
        run = loads.MIGRATE_ENROLLMENTS.run(
            spark, stage(migration_extract=rows), **options
        )
        return run, [folders(run, table) for table in tables]

    _, before = migrate()
    assert migrate()[1] == before and min(map(len, before[1:])) > 3
    students.append("5,x,Ada,Lund,2012-03-04,1")
    facts.append("9,2023,1,999,1,1,NULL,NULL")
    run, after = migrate()
    assert [len(old - new) for old, new in zip(before, after)] == [0, 1, 1]
    assert (
        values(run.warehouse.read(tables[1]), "last_name") == ["Lund"] + ["Quill"] * 79
    )
    assert values(run.warehouse.read(tables[2]), "fact_id") == [
        n for n in range(80) if n != 9
    ]


def test_growing_table_is_rebucketed_and_matches_reference_dict(spark, stage):
    run = Run.start(spark, stage(), bucket_bytes=9000)
    rng, expected, bucket_counts = random.Random(4), {}, []
    for batch_size in (3, 5, 3000, 4, 4):
        ids = rng.sample([None, *range(batch_size + 1)], batch_size)
        changes = {
            row_id: rng.choice([None, rng.randbytes(20).hex()]) for row_id in ids
        }
        df = materialize(
            create_literal_df(spark, changes.items(), "id int, name string")
        )
        expected = {key: name for key, name in (expected | changes).items() if name}
        assert run.keyed(STUDENTS_TABLE, ["id"]).swap(
            df, df.dropna(subset="name")
        ) == len(expected)
        assert dict(run.warehouse.read(STUDENTS_TABLE).collect()) == expected
        bucket_counts.append(len(folders(run, STUDENTS_TABLE)))
    assert bucket_counts[1] == 1 < bucket_counts[2] == bucket_counts[4]
