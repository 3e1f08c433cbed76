"""Race bridge table for the course section fact."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.bridges.races import listed_race_links, with_race_list
from rollbook.dimensions.generated import GENERATED_DIMENSIONS
from rollbook.dimensions.organizations import AGENCIES
from rollbook.facts.courses import SEAT_KEY, seat_holders, seats
from rollbook.facts.storage import BY_YEAR, store_facts, read_run_facts
from rollbook.operators.frames import project
from rollbook.operators.joins import lookup
from rollbook.plans.jobs import Job, Stage
from rollbook.plans.run import Run
from rollbook.sources.warehouse import Table

COURSE_RACE_BRIDGE_TABLE = Table("bridge_course_races", BY_YEAR)

_FACT_KEY = ("course_row_id", "enrollment_id")


def _load(run: Run) -> int:
    """Load the bridge: aggregate races per enrollment, join once to course rows, then explode."""
    # The bridge is overwritten by year, so it must include races from all collections.
    run = run.with_settings(collection=None)
    enrollments_df = project(
        with_race_list(seat_holders(run), run), *SEAT_KEY, "enrollment_id", "races"
    )
    facts_df = lookup(seats(run), enrollments_df, SEAT_KEY, "inner")
    bridge_df = listed_race_links(facts_df, run, [*_FACT_KEY, "school_year"])
    return store_facts(run, COURSE_RACE_BRIDGE_TABLE, bridge_df)


COURSE_RACE_BRIDGE = Job(
    "load_bridge_course_races", Stage.BRIDGES, _load, (AGENCIES, GENERATED_DIMENSIONS)
)


def load_bridge_course_races(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Link each course section fact to all of the student's races, plus Hispanic ethnicity."""
    run = COURSE_RACE_BRIDGE.run(spark, staging_dir, **options)
    return project(read_run_facts(run, COURSE_RACE_BRIDGE_TABLE), *_FACT_KEY, "race")
