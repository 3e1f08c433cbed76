"""Test incremental warehouse loads with changed and unchanged input."""

from rollbook import cli
from rollbook.dimensions.directory import organization_table, read_org_versions
from rollbook.dimensions.organizations import SCHOOLS
from rollbook.dimensions.people import PEOPLE, STUDENTS, read_people
from rollbook.migration import loads
from tests.staged import CROSSWALK, code, day, enrollment, make_organization, values
from tests.test_migration import SCHOOL_LINE, STUDENT_LINE, make_extract_rows


def test_closed_versions_are_not_rewritten(spark, stage, warehouse_dir):
    def load(*rows):
        return STUDENTS.run(
            spark, stage(k12_enrollment=list(rows)), warehouse_dir=warehouse_dir
        )

    initial_rows = [
        enrollment(exit="2022-12-31", enrollment_id=2**63 - 1),
        enrollment(entry="2023-01-09"),
    ]
    old_manifest = load(*initial_rows).warehouse.manifest(PEOPLE)
    assert load(*initial_rows).warehouse.manifest(PEOPLE).number == old_manifest.number
    run = load(*initial_rows, enrollment(entry="2023-03-01", enrollment_id=-(2**63)))
    (rewritten_partition,) = set(old_manifest.folders) - set(
        run.warehouse.manifest(PEOPLE).folders
    )
    assert rewritten_partition.endswith("role=student/state=open")
    end_dates = values(read_people(run, "student").filter("person_key > 0"), "end_date")
    assert end_dates == [None, day("2022-12-31"), day("2023-02-28")]


def test_organizations_are_rewritten_only_when_values_change(
    spark, stage, warehouse_dir
):
    directory = [
        make_organization("school", "S1", org_type="R"),
        make_organization("school", "S2"),
    ]

    def load(school_type):
        crosswalk = [*CROSSWALK, code("RefSchoolType", "R", school_type)]
        staging = stage(org_directory=directory, code_crosswalk=crosswalk)
        run = SCHOOLS.run(spark, staging, warehouse_dir=warehouse_dir)
        schools = values(
            read_org_versions(run, "school"), "org_id", "org_key", "school_type"
        )
        return run.warehouse.manifest(organization_table("school")).number, schools

    manifest_version, (first, second) = load("Regular")
    assert load("Regular") == (manifest_version, [(*first[:2], "Regular"), second])
    assert load("Special") == (manifest_version + 1, [(*first[:2], "Special"), second])


def test_fact_orphaned_by_correction_is_deleted(spark, stage, warehouse_dir):
    def migrate(*lines):
        rows = make_extract_rows(
            schools=[SCHOOL_LINE], students=[STUDENT_LINE], enrollments=lines
        )
        staging = stage(migration_extract=rows)
        return loads.MIGRATE_ENROLLMENTS.run(
            spark, staging, warehouse_dir=warehouse_dir
        ).warehouse

    lines = [
        f"{fact},2023,1,{student},1,1,NULL,NULL"
        for fact, student in ((1, 7), (2, 7), (2, 8))
    ]
    migrate(*lines[:2])
    warehouse = migrate(*lines)
    assert values(
        warehouse.read(loads.migrated_table(loads.ENROLLMENT_EXTRACT)), "fact_id"
    ) == [1]
    assert values(warehouse.read(loads.ORPHANS), "fact_id") == [2]
    ledger_df = warehouse.read(loads.LEDGER).filter("source_table = 'enrollments'")
    assert values(ledger_df, "source_count", "target_count", "status") == [
        (2, 1, "FAIL")
    ]


def test_cli_prints_latest_export_path(spark, stage, warehouse_dir, capsys):
    for student_id in ("old", "new"):
        staging = stage(k12_enrollment=[enrollment(student_id)])
        assert cli.main(["export", staging, warehouse_dir, "--separator", "comma"]) == 0
    (line,) = values(spark.read.text(capsys.readouterr().out.split()[-1]))
    assert line.startswith("1,new,D1,")
