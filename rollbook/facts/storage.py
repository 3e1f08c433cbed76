"""Write facts, overwriting only the school year or collection partitions that a run read."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from rollbook.functions.dates import date_key
from rollbook.functions.literals import literal
from rollbook.functions.text import clean_id
from rollbook.operators.frames import with_columns
from rollbook.plans.run import Run
from rollbook.session import run_concurrently
from rollbook.sources.warehouse import PartitionFilter, Table

BY_YEAR = ("school_year",)
BY_COLLECTION = ("collection_slice",)

# Builds bridge table rows from facts, keeping the given fact columns.
BridgeBuilder = Callable[[DataFrame, Run, Sequence[str]], DataFrame]


def collection_partition_id(name: str = "collection_name") -> str:
    """Hash a normalized collection name to the id used in partition directory names."""
    return f"xxhash64({name})"


def get_run_partitions(
    run: Run, table: Table, fact_type: str | None = None
) -> PartitionFilter:
    """Return the partition filter on ``table`` for the run's school year or collection."""
    partition_filter = {"fact_type": [fact_type]} if fact_type else {}
    if "school_year" in table.slice_by and run.settings.school_year is not None:
        partition_filter["school_year"] = [run.settings.school_year]
    if "collection_slice" in table.slice_by and run.settings.collection is not None:
        partition_id = collection_partition_id(
            clean_id(literal(run.settings.collection))
        )
        partition_filter["collection_slice"] = list(
            run.spark.sql(f"SELECT {partition_id}").first()
        )
    return partition_filter


def store_facts(
    run: Run, table: Table, facts: DataFrame, fact_type: str | None = None
) -> int:
    """Overwrite the run's partitions of ``table``, including those with no rows in ``facts``."""
    if "collection_slice" in table.slice_by:
        facts = with_columns(facts, collection_slice=collection_partition_id())
    return run.warehouse.replace(
        table, facts, get_run_partitions(run, table, fact_type)
    )


def read_run_facts(run: Run, table: Table, fact_type: str | None = None) -> DataFrame:
    """Read the run's partitions of ``table``. Other partitions are pruned before file listing."""
    return run.warehouse.read(table, get_run_partitions(run, table, fact_type))


def store_with_bridges(
    run: Run,
    table: Table,
    facts: DataFrame,
    fact_key: Sequence[str],
    bridges: Mapping[Table, BridgeBuilder],
) -> int:
    """Write facts by collection, then load bridge tables for the stored rows and their students."""
    row_count = store_facts(run, table, facts)
    stored = read_run_facts(run, table)
    scoped_run = run.for_pupils_of(stored)
    load_tasks = [
        partial(
            store_facts,
            run,
            bridge,
            build_bridge(stored, scoped_run, [*fact_key, "collection_name"]),
        )
        for bridge, build_bridge in bridges.items()
    ]
    run_concurrently(run.spark, load_tasks)
    return row_count


def date_keys(**dates_by_role: str) -> dict[str, str]:
    """Return a ``<role>_date_key`` column expression for each date role of a fact."""
    return {
        f"{role}_date_key": date_key(date_expr)
        for role, date_expr in dates_by_role.items()
    }
