"""Build a warehouse and register its tables as SQL views."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rollbook.dimensions.catalog import MAPPED_DIMENSIONS
from rollbook.dimensions.coded import CODED_MEMBERS, read_coded_dimension
from rollbook.dimensions.generated import COMBINED_DIMENSIONS
from rollbook.dimensions.mapping_views import MAPPINGS, read_mapping_view
from rollbook.dimensions.organizations import AGENCIES
from rollbook.dimensions.people import OFFICERS
from rollbook.functions.literals import literal, literals
from rollbook.operators.frames import aggregate_by
from rollbook.plans.catalog import JOBS_BY_NAME, STREAMED_TABLES
from rollbook.plans.jobs import Job, Stage, run_jobs
from rollbook.plans.run import Run
from rollbook.quality.warehouse_keys import KEY_CHECK, enforce_keys
from rollbook.session import scratch_folder
from rollbook.sources.folders import Folder
from rollbook.sources.run_log import ERROR, SUCCESS
from rollbook.sources.warehouse import Warehouse


def resolve_jobs(names: Iterable[str]) -> list[Job]:
    """Look up jobs by name, expanding the ``core`` and ``nightly`` job groups."""
    unknown = [name for name in names if name not in JOBS_BY_NAME]
    if unknown:
        raise ValueError(f"Unknown jobs: {', '.join(unknown)}.")
    return [job for name in names for job in JOBS_BY_NAME[name]]


def build(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str,
    jobs: Iterable[str] = ("nightly",),
    stop_after: Stage = Stage.CHECKS,
    audit_keys: bool = False,
    **options,
) -> DataFrame:
    """Run jobs in stage order (dimensions, facts, bridges, reports) and return their statuses.

    A build also populates the generated dimensions and ends by checking the fact tables for null
    or orphan keys. With ``audit_keys``, a load with such a key is rejected before it is published.

    To resume a build that failed or was stopped, call again with the same ``run_id``. See
    ``Run.start`` for that and the other options, such as ``school_year`` and ``collection``.
    """
    requested_jobs = resolve_jobs(list(jobs))
    run = Run.start(spark, staging_dir, warehouse_dir, **options)
    officer_jobs = [OFFICERS] if AGENCIES in requested_jobs else []
    planned_jobs = [*requested_jobs, *officer_jobs, KEY_CHECK]
    if audit_keys:
        run = run_jobs(run, planned_jobs, min(stop_after, Stage.DIMENSIONS))
        enforce_keys(run)
    run_jobs(run, planned_jobs, stop_after)
    outcomes_df = run.log.entries().filter(
        f"run_id = {literal(run.log.run_id)} AND status IN ('{SUCCESS}', '{ERROR}') "
        f"AND job IN ({literals(job.name for job in requested_jobs)})"
    )
    return aggregate_by(
        outcomes_df,
        ["job"],
        status="max_by(status, logged_at)",
        row_count="max_by(row_count, logged_at)",
        completed_runs=f"int(count_if(status = '{SUCCESS}'))",
    )


def build_warehouse(spark: SparkSession, staging_dir: str, **options) -> DataFrame:
    """Build the core warehouse in two phases, as when dimensions are reviewed before facts load.

    The second phase resumes from the run log and skips completed jobs.
    """
    options = {"run_id": uuid.uuid4().hex, **options}
    warehouse_dir = options.pop("warehouse_dir", None) or scratch_folder(spark).path
    build(
        spark,
        staging_dir,
        warehouse_dir,
        ["core"],
        stop_after=Stage.DIMENSIONS,
        **options,
    )
    return build(spark, staging_dir, warehouse_dir, ["core"], **options)


def register_views(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Register tables, coded dimensions and mappings as temp views, and return the view names."""
    warehouse = Warehouse(Folder(spark, warehouse_dir))
    views = {table.name: warehouse.read(table) for table in warehouse.tables()}
    for layered_table in STREAMED_TABLES:
        if layered_table.table.name in views:
            views[layered_table.table.name] = layered_table.read(warehouse)
    if warehouse.has(CODED_MEMBERS):
        views |= {
            f"dim_{name}": read_coded_dimension(warehouse, name)
            for name in COMBINED_DIMENSIONS
        }
    if warehouse.has(MAPPINGS):
        views |= {
            f"map_{name}": read_mapping_view(warehouse, name)
            for name in MAPPED_DIMENSIONS
        }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
