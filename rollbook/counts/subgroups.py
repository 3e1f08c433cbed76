"""Student counts by subgroup, as of each enrollment's entry date.

Statuses that started during the enrollment are included. Except for Title I, these are base facts:
they contain every enrollment, and reports apply their own student filters. To store fewer rows,
configure a population filter for the fact type, for example
``populations={"chronic": "days_absent * 10 >= school_days"}``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollbook import domains
from rollbook.counts.table import StudentCount, join_agency_and_student_on_count_date
from rollbook.facts import statuses
from rollbook.facts.members import with_district_and_school
from rollbook.facts.pupils import YEARLY_JOIN_KEY, read_enrollments
from rollbook.facts.races import with_race
from rollbook.functions.dates import NULL_DATE_SENTINEL
from rollbook.functions.text import clean_id, is_one_of
from rollbook.operators.crosswalk import Code
from rollbook.operators.frames import with_columns, project
from rollbook.operators.joins import lookup
from rollbook.plans.run import Run
from rollbook.sources.schemas import STATUSES

# Maps each program attribute to its program kind and program type domain.
_PROGRAM_ATTRIBUTES = {
    "title_i_program_type": ("title_i", domains.TITLE_I_PROGRAM),
    "neglected_program_type": ("n_or_d", domains.NEGLECTED_PROGRAM),
}
_ENTITY_DIMENSIONS = ("student", "lea", "school")


def build_enrollment_entries(run: Run, attributes: tuple[str, ...]) -> DataFrame:
    """Return enrollments with the given attributes, planning only the lookups they require."""
    run = run.looking_from("entry_date")
    rows = with_columns(run.in_year(read_enrollments(run)), count_date="entry_date")
    if "sex" in attributes:
        rows = rows.filter("NOT sex_unmapped")

    flags = [name for name in attributes if name in STATUSES]
    periods = [statuses.build_status_periods(run, *flags)]
    program_tracks, program_types = {}, {}
    if "idea" in attributes:
        program_tracks["idea"] = statuses.make_program_track(run, "special_ed")
        flags.append("idea")
    for name, (kind, domain) in _PROGRAM_ATTRIBUTES.items():
        if name in attributes:
            program_tracks[kind] = statuses.make_program_track(
                run, kind, **statuses.PROGRAM_TYPE_COLUMNS
            )
            program_types[name] = Code(
                f"{kind}.program_type", domain, f"{kind}.school_year"
            )
    if program_tracks:
        periods.append(statuses.build_program_periods(run, **program_tracks))

    rows = statuses.with_statuses_started_during_enrollment(
        join_agency_and_student_on_count_date(rows, run), run, *periods
    )
    rows = run.codes.standardize(
        statuses.convert_flags_to_labels(rows, *flags), **program_types
    )
    return with_race(rows, run) if "race" in attributes else rows


def get_shared_entries(run: Run) -> DataFrame:
    """Return enrollment entries with all attributes and organizations, built once for all counts."""
    cache_key = ("entries", run.settings.school_year)
    attributes = (*STATUSES, "idea", *_PROGRAM_ATTRIBUTES, "race")

    def build_entries() -> DataFrame:
        rows = project(
            with_district_and_school(
                build_enrollment_entries(run, attributes), run, "count_date"
            ),
            "enrollment_id",
            *YEARLY_JOIN_KEY,
            "count_date",
            "sea_key",
            *attributes,
            *(
                f"{entity}_{suffix}"
                for entity in _ENTITY_DIMENSIONS
                for suffix in ("key", "version")
            ),
            "grade_level",
            "sent_grade",
            "sex",
            "sex_unmapped",
            "last_name",
            "birthdate",
            "exit_type",
            "school_days",
            "days_absent",
            title_i="IF(title_i IS NULL, NULL, true)",
        )
        return run.reuse(cache_key, rows)

    return run.once(cache_key, build_entries)


def _get_entries_for_fact_type(
    run: Run, fact_type: str, attributes: tuple[str, ...]
) -> DataFrame:
    """Return the entries for a fact type, reusing the shared entries when possible.

    A population filter may reference any staged column, so a filtered count runs its own lookups.
    """
    has_required_tables = all(
        map(run.staging.has, ("program_participation", "k12_person_race"))
    )
    if (
        not (run.keeps_rows and has_required_tables)
        or fact_type in run.settings.populations
    ):
        return build_enrollment_entries(run, attributes)
    rows = get_shared_entries(run)
    return rows.filter("NOT sex_unmapped") if "sex" in attributes else rows


def _make_entry_count(
    name: str,
    fact_type: str,
    *attributes: str,
    refine: Callable[[DataFrame, Run], DataFrame] = lambda rows, run: rows,
) -> StudentCount:
    def build_population(run: Run) -> DataFrame:
        rows = refine(_get_entries_for_fact_type(run, fact_type, attributes), run)
        return rows.filter(run.settings.populations.get(fact_type, "true"))

    return StudentCount(name, fact_type, build_population, attributes)


def _filter_title_i(rows: DataFrame, run: Run) -> DataFrame:
    return rows.filter("title_i IS NOT NULL")


def _with_dropout_flag(rows: DataFrame, run: Run) -> DataFrame:
    rows = run.codes.standardize(
        rows,
        grade_level=Code("sent_grade", domains.EXIT_GRADE),
        outcome=Code("exit_type", domains.EXIT_TYPE),
    )
    return with_columns(rows, dropped_out=is_one_of("outcome", domains.DROPOUT))


def _with_chronic_absence_flag(rows: DataFrame, run: Run) -> DataFrame:
    is_chronically_absent = (
        "school_days > 0 AND school_days BETWEEN days_absent AND days_absent * 10"
    )
    return with_columns(rows, chronically_absent=f"({is_chronically_absent}) IS TRUE")


def _with_college_flag(rows: DataFrame, run: Run) -> DataFrame:
    """Flag students who have a college enrollment, joining on ID, surname and birthdate.

    Given names are excluded from the join key because colleges may spell them differently.
    """
    join_keys = {
        "student_id": "student_id",
        "surname": clean_id("last_name"),
        "born": f"coalesce(birthdate, {NULL_DATE_SENTINEL})",
    }
    college_students = project(
        run.staging.table("ps_enrollment"), **join_keys, in_college="true"
    )
    joined = lookup(
        rows, college_students.filter("surname IS NOT NULL").distinct(), join_keys
    )
    return with_columns(joined, in_college="in_college IS NOT NULL")


_STUDENT_ATTRIBUTES = ("grade_level", "sex")
_TITLE_I_FLAGS = ("homeless", "english_learner", "migrant", "idea")
_ABSENCE_FLAGS = ("homeless", "section504", "economic", "english_learner", "idea")
_DROPOUT_FLAGS = (
    "homeless",
    "section504",
    "economic",
    "english_learner",
    "migrant",
    "idea",
)
_COHORT_FLAGS = ("homeless", "economic", "english_learner", "foster", "idea")
_COLLEGE_COLUMNS = ("in_college", "grade_level", "economic", "english_learner", "idea")
_IMMIGRANT_FLAGS = ("immigrant", "english_learner")
_MIGRANT_COLUMNS = ("grade_level", "migrant", "english_learner", "idea")
_NEGLECTED_FLAGS = ("english_learner", "idea")

TITLE_I = _make_entry_count(
    "load_title_i_counts",
    "titleI",
    "title_i_program_type",
    *_STUDENT_ATTRIBUTES,
    "race",
    *_TITLE_I_FLAGS,
    refine=_filter_title_i,
)
CHRONIC_ABSENCE = _make_entry_count(
    "load_chronic_absence_counts",
    "chronic",
    *_STUDENT_ATTRIBUTES,
    "race",
    *_ABSENCE_FLAGS,
    "chronically_absent",
    refine=_with_chronic_absence_flag,
)
DROPOUT = _make_entry_count(
    "load_dropout_counts",
    "dropout",
    *_STUDENT_ATTRIBUTES,
    "race",
    *_DROPOUT_FLAGS,
    "dropped_out",
    refine=_with_dropout_flag,
)
GRADUATION_COHORT = _make_entry_count(
    "load_graduation_cohort_counts",
    "gradrate",
    *_STUDENT_ATTRIBUTES,
    "race",
    *_COHORT_FLAGS,
)
COLLEGE_GOING = _make_entry_count(
    "load_college_going_counts",
    "hsgradenroll",
    *_COLLEGE_COLUMNS,
    "race",
    refine=_with_college_flag,
)
IMMIGRANT = _make_entry_count(
    "load_immigrant_counts",
    "immigrant",
    *_STUDENT_ATTRIBUTES,
    "race",
    *_IMMIGRANT_FLAGS,
)
MIGRANT = _make_entry_count("load_migrant_counts", "mep", *_MIGRANT_COLUMNS)
NEGLECTED = _make_entry_count(
    "load_neglected_delinquent_counts",
    "nord",
    "neglected_program_type",
    *_STUDENT_ATTRIBUTES,
    "race",
    *_NEGLECTED_FLAGS,
)


def load_title_i_counts(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Load the facts for students who started Title I services while enrolled."""
    facts = TITLE_I.load(spark, staging_dir, **options)
    return _select_output_columns(
        facts,
        "title_i_program_type AS program_type",
        *_STUDENT_ATTRIBUTES,
        *_TITLE_I_FLAGS,
    )


def load_chronic_absence_counts(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Load the base facts for chronic absence reports (fact type ``chronic``)."""
    facts = CHRONIC_ABSENCE.load(spark, staging_dir, **options)
    return _select_output_columns(
        facts, "school_version", *_STUDENT_ATTRIBUTES, *_ABSENCE_FLAGS
    )


def load_dropout_counts(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Load the base facts for dropout reports (``dropout``), mapping the grade as an exit grade."""
    facts = DROPOUT.load(spark, staging_dir, **options)
    return _select_output_columns(
        facts, "grade_level AS exit_grade", "sex", "race", *_DROPOUT_FLAGS
    )


def load_graduation_cohort_counts(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Load the base facts for graduation rate reports (``gradrate``), including foster care."""
    facts = GRADUATION_COHORT.load(spark, staging_dir, **options)
    return _select_output_columns(
        facts, "lea_version", *_STUDENT_ATTRIBUTES, *_COHORT_FLAGS
    )


def load_college_going_counts(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Load the base facts that flag students who ever enrolled in college (``hsgradenroll``)."""
    return _select_output_columns(
        COLLEGE_GOING.load(spark, staging_dir, **options), *_COLLEGE_COLUMNS
    )


def load_immigrant_counts(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Load the base facts for reports on immigrant students (``immigrant``)."""
    facts = IMMIGRANT.load(spark, staging_dir, **options)
    return _select_output_columns(
        facts, "student_version", *_STUDENT_ATTRIBUTES, *_IMMIGRANT_FLAGS
    )


def load_migrant_counts(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Load the base facts for migrant education reports (``mep``)."""
    return _select_output_columns(
        MIGRANT.load(spark, staging_dir, **options), "school_version", *_MIGRANT_COLUMNS
    )


def load_neglected_delinquent_counts(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Load the base facts for reports on neglected or delinquent students (``nord``)."""
    facts = NEGLECTED.load(spark, staging_dir, **options)
    return _select_output_columns(
        facts,
        "neglected_program_type AS program_type",
        *_STUDENT_ATTRIBUTES,
        *_NEGLECTED_FLAGS,
    )


def _select_output_columns(facts: DataFrame, *columns: str) -> DataFrame:
    return project(facts, "enrollment_id", "school_year", *columns)
