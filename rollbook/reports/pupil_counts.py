"""Annual federal reports on student populations, built from the stored student counts.

Each report is a separate job, with its own partitions of a shared table and its own run log entry.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rollbook.counts import (
    english_learners,
    graduates,
    homeless,
    special_education,
    subgroups,
)
from rollbook.counts.table import StudentCount
from rollbook.dimensions.directory import read_org_versions
from rollbook.dimensions.federal_codes import build_federal_code_table
from rollbook.facts.storage import BY_YEAR, get_run_partitions, store_facts
from rollbook.functions.literals import literal
from rollbook.functions.text import clean_code
from rollbook.functions.unknowns import MISSING, or_missing
from rollbook.operators.frames import project, aggregate_by
from rollbook.operators.joins import lookup
from rollbook.plans.jobs import Job, Stage, run_jobs
from rollbook.plans.run import Run
from rollbook.reports.levels import REPORTING_UNIT_KEY, count_by_category_sets
from rollbook.sources.staging import ENROLLMENT_KEY
from rollbook.sources.warehouse import Table

COUNT_REPORTS = Table("report_student_counts", ("fact_type", *BY_YEAR))

_REPORT_COLUMNS = ("report", *REPORTING_UNIT_KEY, "category", "value", "students")


@dataclass(frozen=True)
class CountReport:
    """A report definition: its source student count, grouping categories and population filter."""

    name: str
    count: StudentCount
    categories: tuple[str, ...]
    population: str = "true"

    @cached_property
    def job(self) -> Job:
        """The job that overwrites this report's partitions for the run's years."""
        return Job(
            f"report_{self.name}_counts", Stage.REPORTS, self._store, (self.count.job,)
        )

    def cells(self, run: Run) -> DataFrame:
        """Count distinct students at each report level, in total and by category value."""
        key_columns = ("school_year", *ENROLLMENT_KEY)
        facts_df = project(
            self.count.stored(run).filter(self.population),
            *key_columns,
            *self.categories,
        )
        category_columns = facts_df.columns[len(key_columns) :]
        when_clauses = " ".join(
            f"WHEN '{name}' THEN {name}" for name in category_columns
        )
        return project(
            count_by_category_sets(
                facts_df, {"total": (), **{name: (name,) for name in category_columns}}
            ),
            *REPORTING_UNIT_KEY,
            "students",
            report=literal(self.name),
            category="category_set",
            value=f"CASE category_set {when_clauses} ELSE 'ALL' END",
        )

    def _store(self, run: Run) -> int:
        codes_df = build_federal_code_table(run.spark, run.settings.federal_codes_file)
        report_df = project(
            lookup(
                self.cells(run),
                codes_df,
                {key: clean_code(key) for key in ("value", "category")},
            ),
            *_REPORT_COLUMNS,
            federal_code=or_missing("federal_code"),
            description=or_missing("description"),
            state_ansi_code=f"string({literal(_get_state_ansi_code(run))})",
        )
        return store_facts(run, COUNT_REPORTS, report_df, self.count.fact_type)


_STUDENT_CATEGORIES = ("grade_level", "sex")
_SERVICE_CATEGORIES = ("english_learner", "idea")
_AT_RISK_CATEGORIES = ("homeless", "section504", "economic", *_SERVICE_CATEGORIES)

FEDERAL_COUNT_REPORTS = (
    CountReport(
        "special_ed_exit",
        special_education.EXITS,
        ("sex", "exit_reason", "disability_type", "english_learner"),
    ),
    CountReport(
        "homeless",
        homeless.HOMELESS,
        (
            "homeless_residence",
            "homeless_unaccompanied",
            "migrant",
            *_SERVICE_CATEGORIES,
        ),
    ),
    CountReport(
        "english_learner_october",
        english_learners.OCTOBER_COUNT,
        (*_STUDENT_CATEGORIES, "native_language", "idea"),
    ),
    CountReport(
        "english_learner_year",
        english_learners.YEAR_COUNT,
        (
            "english_learner",
            "native_language",
            "title_iii_program_type AS program_type",
            "proficiency",
        ),
    ),
    CountReport(
        "graduate",
        graduates.GRADUATES,
        (
            "diploma_type",
            "sex",
            "race",
            "economic",
            "homeless",
            "migrant",
            *_SERVICE_CATEGORIES,
        ),
    ),
    CountReport(
        "title_i",
        subgroups.TITLE_I,
        (
            "title_i_program_type AS program_type",
            *_STUDENT_CATEGORIES,
            "homeless",
            "migrant",
            *_SERVICE_CATEGORIES,
        ),
    ),
    CountReport(
        "immigrant",
        subgroups.IMMIGRANT,
        (*_STUDENT_CATEGORIES, "immigrant", "english_learner"),
        "immigrant = 'Yes'",
    ),
    CountReport(
        "migrant",
        subgroups.MIGRANT,
        ("grade_level", "migrant", *_SERVICE_CATEGORIES),
        "migrant = 'Yes'",
    ),
    CountReport(
        "neglected_delinquent",
        subgroups.NEGLECTED,
        (
            "neglected_program_type AS program_type",
            *_STUDENT_CATEGORIES,
            *_SERVICE_CATEGORIES,
        ),
        f"{clean_code('neglected_program_type')} <> '{MISSING}'",
    ),
    CountReport(
        "dropout",
        subgroups.DROPOUT,
        ("grade_level AS exit_grade", "sex", "race", "migrant", *_AT_RISK_CATEGORIES),
        "dropped_out",
    ),
    CountReport(
        "chronic_absence",
        subgroups.CHRONIC_ABSENCE,
        (*_STUDENT_CATEGORIES, *_AT_RISK_CATEGORIES),
        "chronically_absent",
    ),
)


def build_federal_count_reports(
    spark: SparkSession, staging_dir: str, reports: Collection[str] = (), **options
) -> DataFrame:
    """Load the source counts for ``reports`` (all by default), then write and return the reports.

    Stored rows also include each value's federal code and description, and the state's ANSI code.
    """
    reports_by_name = {report.name: report for report in FEDERAL_COUNT_REPORTS}
    if unknown_names := set(reports) - reports_by_name.keys():
        raise ValueError(f"Unknown reports: {', '.join(sorted(unknown_names))}.")
    selected_reports = [reports_by_name[name] for name in reports or reports_by_name]
    run = run_jobs(
        Run.start(spark, staging_dir, **options),
        [report.job for report in selected_reports],
    )
    partition_filter = {
        "fact_type": [report.count.fact_type for report in selected_reports]
    }
    reports_df = run.warehouse.read(
        COUNT_REPORTS, {**get_run_partitions(run, COUNT_REPORTS), **partition_filter}
    )
    return project(reports_df, *_REPORT_COLUMNS)


def _get_state_ansi_code(run: Run) -> str | None:
    versions_df = read_org_versions(run, "sea").filter("state_ansi_code IS NOT NULL")
    latest_code_expr = "max_by(state_ansi_code, struct(start_date, source_id))"
    return aggregate_by(versions_df, [], code=latest_code_expr).first().code
