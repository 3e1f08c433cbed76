"""Approximate aggregations that use fixed-size sketches to avoid shuffling every row."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.frames import project, aggregate_by
from rollbook.plans.jobs import Job, Stage
from rollbook.plans.run import Run
from rollbook.reports.levels import REPORTING_UNIT_KEY, explode_report_levels
from rollbook.sources.warehouse import Table

COURSE_TAKER_SKETCHES = Table("sketch_course_takers")

# 2^14 HyperLogLog registers give a standard error of about 0.8 %.
SKETCH_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1_000


def _store_sketches(run: Run) -> int:
    seats_df = run.staging.table("course_section").dropna(
        subset=["student_id", "school_year"]
    )
    sketches_df = aggregate_by(
        seats_df,
        ["school_year", "lea_id", "school_id"],
        seats="count(*)",
        students=f"hll_sketch_agg(student_id, {SKETCH_BITS})",
    )
    return run.warehouse.replace(COURSE_TAKER_SKETCHES, sketches_df)


SKETCH_COURSE_TAKERS = Job("approx_distinct_students", Stage.REPORTS, _store_sketches)


def approx_distinct_students(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Write per-school HLL sketches of course takers and merge them at district and state level."""
    run = SKETCH_COURSE_TAKERS.run(spark, staging_dir, **options)
    return aggregate_by(
        explode_report_levels(run.warehouse.read(COURSE_TAKER_SKETCHES)),
        REPORTING_UNIT_KEY,
        seats="sum(seats)",
        students="hll_sketch_estimate(hll_union_agg(students))",
    )


def approx_absence_quantiles(
    spark: SparkSession, staging_dir: str, **options
) -> DataFrame:
    """Estimate each school's median and 90th percentile absence rate.

    The count of chronically absent students (absent for at least 10% of school days) is exact.
    """
    enrollments_df = Run.start(spark, staging_dir, **options).staging.table(
        "k12_enrollment"
    )
    group_cols = ["school_year", "school_id"]
    absence_rate = "double(days_absent) / double(school_days)"
    is_valid = "school_days > 0 AND days_absent BETWEEN 0 AND school_days"
    school_stats_df = aggregate_by(
        enrollments_df.dropna(subset=group_cols).filter(is_valid),
        group_cols,
        enrollments="count(*)",
        chronic="count_if(days_absent * 10 >= school_days)",
        rates=f"approx_percentile({absence_rate}, array(0.5, 0.9), {QUANTILE_ACCURACY})",
    )
    return project(
        school_stats_df,
        *group_cols,
        "enrollments",
        "chronic",
        median_rate="rates[0]",
        p90_rate="rates[1]",
    )
