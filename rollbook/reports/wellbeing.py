"""Reports on student needs and outcomes, built by joining stored facts to their dimensions.

The source facts are stored by collection, but the reports are yearly. Each function therefore reads
all collections and overwrites the run's years in its report table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.dimensions.coded import read_coded_dimension
from rollbook.dimensions.generated import GENERATED_DIMENSIONS
from rollbook.dimensions.option_sets import LANGUAGES
from rollbook.facts.discipline import SECLUSION_FACTS, SECLUSION_STATUSES, SECLUSIONS
from rollbook.facts.enrollments import ENROLLMENT_FACTS, ENROLLMENTS
from rollbook.facts.programs import (
    SPECIAL_ED_FACTS,
    SPECIAL_ED_STATUSES,
    SPECIAL_EDUCATION,
)
from rollbook.facts.storage import BY_YEAR, store_facts, read_run_facts
from rollbook.functions.unknowns import UNKNOWN_KEY, or_missing
from rollbook.operators.frames import last_per_key, project, aggregate_by, unpivot
from rollbook.operators.joins import lookup
from rollbook.plans.jobs import Job, Stage
from rollbook.plans.run import Run
from rollbook.reports.levels import (
    REPORTING_UNIT_KEY,
    explode_report_levels,
    with_repeated_id,
)
from rollbook.sources.warehouse import Table

NEEDS_REPORT = Table("report_student_needs", BY_YEAR)
OUTCOME_REPORT = Table("report_early_outcomes", BY_YEAR)
SECLUSION_REPORT = Table("report_seclusions_restraints", BY_YEAR)

_STUDENT_KEY = ("school_year", "student_id", "lea_id", "school_id")
_MEAL_COLUMNS = ("food_eligibility", "direct_certification")
_HOUSING_COLUMNS = ("homeless_residence", "homeless_unaccompanied")


def _join_dimension(
    rows: DataFrame, run: Run, dimension: str, *columns: str, role=""
) -> DataFrame:
    """Add ``columns`` from a coded dimension, joining on each row's foreign key."""
    members = project(
        read_coded_dimension(run.warehouse, dimension), "member_key", *columns
    )
    return lookup(rows, members, {"member_key": f"{role}{dimension}_key"})


def _explode_subgroups(rows: DataFrame, run: Run, statuses: Sequence[str]) -> DataFrame:
    """Emit each row once with ``subgroup`` ALL and once for each status that applies to it."""
    for status in statuses:
        rows = _join_dimension(rows, run, f"{status}_status", status)
    subgroups = {status: {"belongs": f"{status} = 'Yes'"} for status in statuses}
    return unpivot(
        rows, "subgroup", {"ALL": {"belongs": "true"}, **subgroups}, "*"
    ).filter("belongs")


def aggregate_student_needs(run: Run) -> DataFrame:
    """Count enrollments and distinct students by reporting level, need category and value.

    Each fact fans out to twenty groups, so only students with multiple facts in a year are grouped
    by id.
    """
    rows = project(
        run.in_year(run.warehouse.read(ENROLLMENT_FACTS)),
        "school_year",
        "student_id",
        "economic_status_key",
        "homeless_status_key",
        "language_key",
        **{
            f"{org_type}_id": f"IF({org_type}_key = {UNKNOWN_KEY}, NULL, {org_type}_id)"
            for org_type in ("ieu", "lea", "school")
        },
    )
    rows = _join_dimension(
        with_repeated_id(rows), run, "economic_status", *_MEAL_COLUMNS
    )
    rows = _join_dimension(rows, run, "homeless_status", *_HOUSING_COLUMNS)
    languages = project(
        run.warehouse.read(LANGUAGES), "language_key", native_language="code_639_2"
    )
    categories = {
        name: {"value": or_missing(name)}
        for name in (*_MEAL_COLUMNS, *_HOUSING_COLUMNS, "native_language")
    }
    rows_by_level = explode_report_levels(
        lookup(rows, languages, ["language_key"]), ieu="ieu_id"
    )
    group_columns = [*REPORTING_UNIT_KEY, "category", "value"]
    partial_counts = aggregate_by(
        unpivot(
            rows_by_level,
            "category",
            categories,
            *REPORTING_UNIT_KEY,
            "student_id",
            "repeated_id",
        ),
        [*group_columns, "repeated_id"],
        facts="count(*)",
        named="count(student_id)",
    )
    student_count = "sum(IF(repeated_id IS NULL, named, 1))"
    return aggregate_by(
        partial_counts, group_columns, enrollments="sum(facts)", students=student_count
    )


def _write_needs_report(run: Run) -> int:
    return store_facts(run, NEEDS_REPORT, aggregate_student_needs(run))


def _write_outcome_report(run: Run) -> int:
    outcome_keys = ("baseline_early_outcome_key", "exit_early_outcome_key")
    rated_facts = project(
        run.in_year(run.warehouse.read(SPECIAL_ED_FACTS)),
        *_STUDENT_KEY,
        "participation_id",
        "enrollment_id",
        *outcome_keys,
        *(f"{status}_status_key" for status in SPECIAL_ED_STATUSES),
    ).filter(f"{UNKNOWN_KEY} NOT IN ({', '.join(outcome_keys)})")
    rows = last_per_key(
        rated_facts, _STUDENT_KEY[:2], "struct(participation_id, enrollment_id)"
    )
    for phase in ("baseline", "exit"):
        rating = f"try_cast(rating AS int) AS {phase}"
        rows = _join_dimension(rows, run, "early_outcome", rating, role=f"{phase}_")
    report = aggregate_by(
        explode_report_levels(_explode_subgroups(rows, run, SPECIAL_ED_STATUSES)),
        [*REPORTING_UNIT_KEY, "subgroup"],
        students="count(*)",
        improved="count_if(exit > baseline)",
        mean_baseline="avg(baseline)",
        mean_exit="avg(exit)",
    )
    return store_facts(run, OUTCOME_REPORT, report)


def _write_seclusion_report(run: Run) -> int:
    statuses = (*SECLUSION_STATUSES, "idea")
    incident_key = ("incident_id", "incident_date", "event_type")
    events = project(
        run.in_year(run.warehouse.read(SECLUSION_FACTS)).filter("event_count > 0"),
        *_STUDENT_KEY,
        *incident_key,
        "discipline_id",
        "event_count",
        *(f"{status}_status_key" for status in statuses),
    )
    incidents = last_per_key(
        events, [*_STUDENT_KEY[:2], "school_id", *incident_key], "discipline_id"
    )
    report = aggregate_by(
        explode_report_levels(_explode_subgroups(incidents, run, statuses)),
        [*REPORTING_UNIT_KEY, "event_type", "subgroup"],
        students="count(DISTINCT student_id)",
        incidents="count(*)",
        events="sum(event_count)",
    )
    return store_facts(run, SECLUSION_REPORT, report)


REPORT_NEEDS = Job(
    "student_needs_report",
    Stage.REPORTS,
    _write_needs_report,
    (GENERATED_DIMENSIONS, ENROLLMENTS),
)
REPORT_OUTCOMES = Job(
    "early_outcomes_report",
    Stage.REPORTS,
    _write_outcome_report,
    (GENERATED_DIMENSIONS, SPECIAL_EDUCATION),
)
REPORT_SECLUSIONS = Job(
    "seclusion_restraint_report",
    Stage.REPORTS,
    _write_seclusion_report,
    (GENERATED_DIMENSIONS, SECLUSIONS),
)


def student_needs_report(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Count enrollments and students by meal eligibility, certification, housing and language.

    A fact counts toward a regional unit, district or school only if it matched a version of that
    organization in the dimension.
    """
    return read_run_facts(REPORT_NEEDS.run(spark, staging_dir, **options), NEEDS_REPORT)


def early_outcomes_report(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Compare early childhood ratings at special education entry and exit, by subgroup.

    Each student counts once per year, using the last submitted participation with both ratings.
    """
    return read_run_facts(
        REPORT_OUTCOMES.run(spark, staging_dir, **options), OUTCOME_REPORT
    )


def seclusion_restraint_report(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Count seclusion and restraint incidents, events and affected students by subgroup.

    Resubmitted incidents are deduplicated, keeping the latest submission.
    """
    return read_run_facts(
        REPORT_SECLUSIONS.run(spark, staging_dir, **options), SECLUSION_REPORT
    )
