"""Resolve each student's race records to a single reporting race."""

from pyspark.sql import DataFrame, SparkSession

from rollbook import domains
from rollbook.facts.pupils import YEARLY_JOIN_KEY
from rollbook.functions.unknowns import or_missing
from rollbook.operators.crosswalk import Code
from rollbook.operators.frames import with_columns, project, union_by_name, aggregate_by
from rollbook.operators.joins import lookup
from rollbook.plans.run import Run
from rollbook.sources.staging import ENROLLMENT_KEY


def get_race_groups(run: Run) -> DataFrame:
    """Return one race per enrollment key and year.

    Multiple rows count as multiracial, even if they are duplicates.
    """
    cache_key = ("race groups", run.settings.school_year)
    return run.once(cache_key, lambda: run.reuse(cache_key, _aggregate_races(run)))


def _aggregate_races(run: Run) -> DataFrame:
    df = run.staging.table("k12_person_race")
    if run.settings.school_year is not None:
        df = run.in_year(df)
    df = run.codes.translate(df, race=Code("race_type", domains.RACE))
    first_row = "min(struct(race_row_id, race))"
    return aggregate_by(
        df.filter("student_id IS NOT NULL AND race IS NOT NULL"),
        YEARLY_JOIN_KEY,
        first_row_id=f"{first_row}.race_row_id",
        race_rows="count(*)",
        race=f"IF(count(*) > 1, '{domains.SEVERAL_RACES}', {first_row}.race)",
    )


def with_race(df: DataFrame, run: Run) -> DataFrame:
    """Add ``race``, joined on enrollment key and year. Hispanic ethnicity takes precedence."""
    return with_columns(
        _join_exact_race_group(df, get_race_groups(run)), race=_reporting_race("race")
    )


def with_best_match_race(enrollments: DataFrame, run: Run) -> DataFrame:
    """Like ``with_race``, but fall back to a partial match on school, then on district.

    Matches are resolved on the distinct keys alone, so ``enrollments`` is joined only once.
    """
    non_hispanic = run.in_year(run.staging.table("k12_enrollment")).filter(
        "hispanic IS NOT TRUE"
    )
    distinct_keys = aggregate_by(
        union_by_name(
            [
                get_race_groups(run),
                project(
                    non_hispanic.filter("student_id IS NOT NULL"), *YEARLY_JOIN_KEY
                ),
            ]
        ),
        YEARLY_JOIN_KEY,
        first_row_id="min(first_row_id)",
        race="min(race)",
    )
    exact_match = "IF(lea_id IS NULL OR school_id IS NULL, NULL, race)"
    partial_matches = (
        f"IF({org_column} IS NULL, NULL, min_by(race, first_row_id) "
        f"OVER (PARTITION BY student_id, school_year, {org_column}))"
        for org_column in ("school_id", "lea_id")
    )
    best_matches = with_columns(
        distinct_keys.repartition("student_id", "school_year"),
        race=f"coalesce({exact_match}, {', '.join(partial_matches)})",
    )
    return with_columns(
        _join_exact_race_group(enrollments, best_matches), race=_reporting_race("race")
    )


def _join_exact_race_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    races = project(groups, *ENROLLMENT_KEY, "race", _year="school_year")
    # A range predicate keeps the year out of the join key. The join then shares its partitioning
    # with the status lookups, which avoids a shuffle of the facts.
    same_year = "_year <= school_year AND school_year <= _year"
    return lookup(df, races, ENROLLMENT_KEY, where=same_year, without=["_year"])


def _reporting_race(race: str) -> str:
    return f"IF(hispanic, '{domains.HISPANIC}', {or_missing(race)})"


def unduplicate_races(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Aggregate each student's race rows to one reporting race per enrollment key and year."""
    groups = get_race_groups(Run.start(spark, staging_dir, **options))
    return project(groups, "first_row_id", *YEARLY_JOIN_KEY, "race_rows", "race")
