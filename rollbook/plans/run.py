"""The run context passed to every job: staging data, warehouse, run log and settings."""

import threading
import uuid
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.dates import is_school_year, school_year_start
from rollbook.functions.literals import literal
from rollbook.functions.text import clean_id
from rollbook.operators.crosswalk import Crosswalk
from rollbook.operators.frames import with_columns, union_by_name
from rollbook.operators.key_filters import Horizon, KeyFilter
from rollbook.quality.rules import enforce_rules
from rollbook.session import (
    Result,
    materialize,
    scratch_folder,
    set_shuffle_partitions,
    apply_runtime_defaults,
)
from rollbook.settings import Settings
from rollbook.sources.folders import Folder
from rollbook.sources.keyed import KeyedTable
from rollbook.sources.run_log import RunLog
from rollbook.sources.schemas import get_tables_with_column
from rollbook.sources.staging import Staging
from rollbook.sources.warehouse import Table, Warehouse

EXTENDED_CROSSWALK = Table("extended_crosswalk")


class StageResultCache:
    """Thread-safe cache of results shared by a stage's jobs, each computed on first access.

    DataFrames are materialized only if ``keeps_rows``, which pays off when enough jobs reuse them.
    """

    def __init__(self, keeps_rows: bool) -> None:
        self.keeps_rows = keeps_rows
        self._results: dict[Hashable, object] = {}
        self._computing: dict[Hashable, threading.Lock] = {}

    def get(self, cache_key: Hashable, compute: Callable[[], Result]) -> Result:
        """Return the cached result, computing it on a miss. Equal keys must imply equal results."""
        with self._computing.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._results:
                self._results[cache_key] = compute()
            return self._results[cache_key]


@dataclass(frozen=True)
class Run:
    """Execution context for a single run of one or more jobs."""

    spark: SparkSession
    staging: Staging
    warehouse: Warehouse
    log: RunLog
    settings: Settings
    codes: Crosswalk
    shared: StageResultCache | None = None
    pupils: KeyFilter | None = None
    horizon: Horizon | None = None

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        staging_dir: str,
        warehouse_dir: str | None = None,
        run_id: str | None = None,
        **settings,
    ) -> "Run":
        """Start a run. Job entry points forward their ``options`` here as keyword arguments.

        Args:
            spark: The Spark session.
            staging_dir: The directory containing the staging tables.
            warehouse_dir: The warehouse to load. If omitted, this is a trial run that loads a new
                warehouse in the session's scratch space.
            run_id: The ID of a stopped run to resume, or an ID for a new run.
            **settings: Fields of ``Settings``.
        """
        staging = Staging(spark, staging_dir)
        apply_runtime_defaults(spark)
        set_shuffle_partitions(spark, staging.root.size())
        root = Folder(spark, warehouse_dir) if warehouse_dir else scratch_folder(spark)
        warehouse = Warehouse(root)
        run_settings = Settings(**settings)
        log = RunLog(root, run_id or uuid.uuid4().hex, repr(run_settings))
        for table, rules in run_settings.rules.items():
            enforce_rules(warehouse, log, table, rules)
        crosswalk = Crosswalk(partial(current_crosswalk, staging, warehouse))
        return cls(spark, staging, warehouse, log, run_settings, crosswalk)

    def with_current_codes(self) -> "Run":
        """Return a copy that reloads the crosswalk, for use after the stored one has changed."""
        crosswalk = Crosswalk(partial(current_crosswalk, self.staging, self.warehouse))
        return replace(self, codes=crosswalk)

    def with_settings(self, **overrides) -> "Run":
        """Return a copy with the given settings overridden."""
        return replace(self, settings=replace(self.settings, **overrides))

    def with_staging(self, staging: Staging) -> "Run":
        """Return a copy that reads ``staging``, without the cache, which no longer applies."""
        return replace(self, staging=staging, shared=None)

    def with_shared_results(self, keeps_rows: bool) -> "Run":
        """Return a copy with a new result cache. Input tables must not change while it is used."""
        return replace(self, shared=StageResultCache(keeps_rows))

    def in_collection(self) -> "Run":
        """Return this run with staging data filtered to its collection, if one is set."""
        collection = self.settings.collection
        return (
            self
            if collection is None
            else self.with_staging(self.staging.of_collection(collection))
        )

    def for_pupils_of(self, events_df: DataFrame) -> "Run":
        """Return a copy that prunes most students absent from ``events_df``; see ``KeyFilter``."""
        student_filter = KeyFilter(events_df, "student_id")
        prune = partial(student_filter.prune, key=clean_id("student_id"))
        pruned_run = self.with_staging(
            self.staging.narrowed(get_tables_with_column("student_id"), prune)
        )
        return replace(pruned_run, pupils=student_filter).with_shared_results(
            keeps_rows=False
        )

    def for_delivered_people(self, table: str) -> "Run":
        """Return a run that, if a collection is set, prunes most stored people not in ``table``."""
        if self.settings.collection is None:
            return self
        student_filter = KeyFilter(
            self.in_collection().staging.table(table), "student_id"
        )
        return replace(self, pupils=student_filter).with_shared_results(
            keeps_rows=False
        )

    def looking_from(self, date_expr: str) -> "Run":
        """Return a run for lookups that need no history before each enrollment's ``date_expr``.

        If the run covers a single school year, the earlier history is pruned; see ``Horizon``.
        """
        year = self.settings.school_year
        if year is None:
            return self
        enrollments_df = self.in_year(self.staging.table("k12_enrollment"))
        compute_horizon = partial(
            Horizon.of,
            enrollments_df,
            "student_id",
            date_expr,
            school_year_start(literal(year)),
        )
        return replace(
            self, horizon=self.once(("horizon", year, date_expr), compute_horizon)
        )

    def recent(
        self, history_df: DataFrame, end_date: str, student_key: str = "student_id"
    ) -> DataFrame:
        """Prune rows whose ``end_date`` falls before the run's horizon, if one is set."""
        return (
            history_df
            if self.horizon is None
            else self.horizon.prune(history_df, student_key, end_date)
        )

    def once(self, cache_key: Hashable, compute: Callable[[], Result]) -> Result:
        """Return the result of ``compute``, memoized in the stage cache if there is one."""
        return compute() if self.shared is None else self.shared.get(cache_key, compute)

    def reuse(self, cache_key: Hashable, df: DataFrame) -> DataFrame:
        """Return ``df``, materialized once for reuse if the stage has enough jobs."""
        return (
            self.once(("rows", cache_key), partial(materialize, df))
            if self.keeps_rows
            else df
        )

    @property
    def keeps_rows(self) -> bool:
        """Whether the stage has enough jobs for ``reuse`` to materialize DataFrames."""
        return self.shared is not None and self.shared.keeps_rows

    def keyed(
        self, table: Table, entity_key: Sequence[str], **slice_spec: str
    ) -> KeyedTable:
        """Open a stored table, or the slice given by ``slice_spec``, for updates by entity key."""
        return KeyedTable(
            self.warehouse, table, entity_key, self.settings.bucket_bytes, slice_spec
        )

    @property
    def today(self) -> str:
        """The run date as a SQL literal."""
        return literal(self.settings.run_date)

    def closed(self, end_date: str) -> str:
        """Return SQL for ``end_date``, defaulting to the run date for open-ended periods."""
        return f"coalesce({end_date}, {self.today})"

    def in_year(self, df: DataFrame) -> DataFrame:
        """Filter to the run's school year, or to all supported years if none is set."""
        df = df.filter(is_school_year())
        year = self.settings.school_year
        return df if year is None else df.filter(f"school_year = {year:d}")


def current_crosswalk(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Return the staged crosswalk plus the stored copies for school years missing from it."""
    staged_df = with_columns(
        staging.raw("code_crosswalk"), source_id="crosswalk_id", copied="false"
    )
    stored_df = warehouse.find(EXTENDED_CROSSWALK)
    if stored_df is None:
        return staged_df
    staged_years_df = staged_df.select("school_year").distinct()
    return union_by_name(
        [
            staged_df,
            stored_df.filter("copied").join(
                staged_years_df, "school_year", "left_anti"
            ),
        ]
    )
