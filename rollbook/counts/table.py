"""The fact table, dimension keys and job definition shared by all student counts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rollbook.dimensions.catalog import with_member_keys
from rollbook.dimensions.generated import fact_type_key
from rollbook.facts.agency import with_agency
from rollbook.facts.members import (
    STUDENT_FACT_DIMENSIONS,
    build_facts_with_prefetch,
    with_district_and_school,
    with_student,
)
from rollbook.facts.storage import BY_YEAR, date_keys, store_facts, read_run_facts
from rollbook.functions.dates import age_key, holds, school_year_key
from rollbook.functions.literals import literal
from rollbook.operators.frames import project
from rollbook.operators.timelines import RangeFunction, own_days
from rollbook.plans.jobs import Job, Stage
from rollbook.plans.run import Run
from rollbook.sources.staging import ENROLLMENT_KEY
from rollbook.sources.warehouse import Table

STUDENT_COUNTS = Table("fact_student_counts", ("fact_type", *BY_YEAR))

_CODED_DIMENSIONS = (
    "grade_level",
    "demographic",
    "race",
    "language",
    "diploma",
    "disability_type",
    "disability_status",
    "economic_status",
    "english_learner_status",
    "foster_status",
    "homeless_status",
    "idea_status",
    "immigrant_status",
    "migrant_status",
    "neglected_status",
    "title_i_status",
    "title_iii_status",
)


def narrow_range_to_year(
    run: Run, date_for_year: Callable[[str], str], range_fn: RangeFunction = own_days
) -> RangeFunction:
    """Narrow ``range_fn`` for lookups whose date depends only on the school year.

    A single-year run has only one lookup date. Periods that do not cover it, which are the
    majority in a long history, can then be filtered out before any shuffle.
    """
    if run.settings.school_year is None:
        return range_fn
    lookup_date = date_for_year(literal(run.settings.school_year))
    return lambda start, end: (
        f"IF({holds(*range_fn(start, end), lookup_date)}, {lookup_date}, NULL)",
        lookup_date,
    )


def join_agency_and_student_on_count_date(
    rows: DataFrame, run: Run, range_fn: RangeFunction = own_days
) -> DataFrame:
    """Inner join the state agency and student version in effect on each row's ``count_date``."""
    rows = with_agency(rows, run, "count_date", "inner")
    return with_student(rows, run, "count_date", "inner", range_fn)


@dataclass(frozen=True)
class StudentCount:
    """The definition of one population in the student count fact table.

    Attributes:
        name: The job name.
        fact_type: The ``fact_type`` partition that holds this population.
        pupils: Builds one row per counted student, with the enrollment columns, the agency and
            student keys, the ``count_date`` and the attributes. District and school are looked up
            unless already present.
        attributes: The columns stored in addition to the common ones. Those whose names match an
            attribute of a coded dimension determine that dimension's key.
    """

    name: str
    fact_type: str
    pupils: Callable[[Run], DataFrame]
    attributes: tuple[str, ...]

    @cached_property
    def job(self) -> Job:
        """The job that overwrites this population's partitions."""
        return Job(self.name, Stage.FACTS, self._store, STUDENT_FACT_DIMENSIONS)

    def facts(self, run: Run) -> DataFrame:
        """Build the fact rows to store."""
        students = self.pupils(run)
        if "school_key" not in students.columns:
            students = with_district_and_school(students, run, "count_date")
        rows = project(
            students,
            "enrollment_id",
            "school_year",
            *ENROLLMENT_KEY,
            *(f"{entity}_version" for entity in ("student", "lea", "school")),
            "count_date",
            *self.attributes,
            *(f"{entity}_key" for entity in ("student", "sea", "lea", "school")),
            fact_type_key=str(fact_type_key(self.fact_type)),
            school_year_key=school_year_key(),
            age_key=age_key("age" if "age" in self.attributes else "NULL"),
            **date_keys(count="count_date"),
            student_count="1",
        )
        return with_member_keys(rows, *_CODED_DIMENSIONS)

    def stored(self, run: Run) -> DataFrame:
        """Read this population's stored facts for the run's school years."""
        return read_run_facts(run, STUDENT_COUNTS, self.fact_type)

    def load(self, spark: SparkSession, staging_dir: str, **options) -> DataFrame:
        """Run the job and return the stored facts."""
        return self.stored(self.job.run(spark, staging_dir, **options))

    def _store(self, run: Run) -> int:
        facts = build_facts_with_prefetch(run, self.facts, "lea", "school")
        return store_facts(run, STUDENT_COUNTS, facts, self.fact_type)
