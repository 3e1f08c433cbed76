"""Summary tables maintained incrementally from changed facts, including distinct counts.

Each summary is backed by a *journal*, partitioned by school year, that records each fact's
contribution. A change appends an entry with sign -1 for every retracted contribution and +1 for
every new one, so applying a change is idempotent. The signs for one student in one group sum to
that student's fact count, and the group's distinct count changes only when that sum moves to or
from zero.

The journal is committed first, and the summary records the last batch it includes. Readers
therefore see the old summary until the new one is complete, and an interrupted refresh is finished
by the next one. An index maps each id to the years it has appeared in, so unchanged years are
neither read nor written.
"""

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from rollbook.functions.dates import school_year_key
from rollbook.operators.frames import with_columns, project, union_by_name, aggregate_by
from rollbook.operators.history import find_new_rows
from rollbook.operators.joins import lookup
from rollbook.operators.key_filters import KeyFilter
from rollbook.session import materialize
from rollbook.sources.keyed import BY_BUCKET
from rollbook.sources.warehouse import BUCKET, Table, Warehouse

# Years the warehouse does not support share one partition, which bounds the partition count.
_YEAR_BUCKET = {BUCKET: f"int({school_year_key()})"}


@dataclass(frozen=True)
class IncrementalSummary:
    """An incrementally maintained summary table and its journal.

    Attributes:
        name: The name of the summary table.
        fact_id: The non-null column that identifies a fact.
        group: The grouping columns, including ``school_year``. Null is a valid group value.
        member: The column whose distinct non-null values are counted.
        facts_as: The output column for each group's fact count.
        members_as: The output column for each group's distinct member count.
        sums: Additional measures, mapping each name to the per-fact SQL expression to sum.
        derived: Measures computed from the other measures, by name.
        max_layers: The number of journal batches above which a year is compacted into one batch.
    """

    name: str
    fact_id: str
    group: tuple[str, ...]
    member: str
    facts_as: str
    members_as: str
    sums: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    max_layers: int = 16

    @property
    def table(self) -> Table:
        """The summary table that readers query."""
        return Table(self.name, BY_BUCKET)

    @property
    def journal(self) -> Table:
        """The table of signed fact contributions."""
        return Table(f"{self.name}_journal", (BUCKET, "batch"))

    @property
    def index(self) -> Table:
        """The table mapping each fact id to the journal years that may contain it."""
        return Table(f"{self.name}_index")

    def has_journal(self, warehouse: Warehouse) -> bool:
        """Return False before the first ``refresh`` or after an external overwrite of the summary."""
        return warehouse.manifest(self.table).batch is not None

    def start(self, warehouse: Warehouse, facts: DataFrame) -> list[int]:
        """Rebuild the summary and its journal from ``facts`` and return the years written."""
        entries = materialize(with_columns(self._contributions(facts), batch="1"))
        warehouse.replace(self.index, self._homes(entries))
        warehouse.replace(self.journal, with_columns(entries, **_YEAR_BUCKET), batch=1)
        warehouse.replace(
            self.table, self._cells([self._deltas(entries, applied=0)]), batch=1
        )
        return sorted(
            int(partition[BUCKET]) for partition in warehouse.slices(self.table)
        )

    def refresh(
        self, warehouse: Warehouse, changed_ids: DataFrame, facts: DataFrame
    ) -> list[int]:
        """Replace the contributions of ``changed_ids`` with ``facts`` and return the years written.

        ``changed_ids`` must include every id in ``facts``. Ids absent from ``facts`` are deletes.
        """
        ids = materialize(changed_ids.select(self.fact_id).distinct())
        id_filter = KeyFilter(ids, self.fact_id)

        def filter_to_changed_ids(df: DataFrame) -> DataFrame:
            return lookup(
                id_filter.prune(df, self.fact_id), ids, [self.fact_id], "left_semi"
            )

        index_rows = filter_to_changed_ids(warehouse.read(self.index))
        years = aggregate_by(index_rows, [], years="collect_set(year)").first().years
        prior_entries = filter_to_changed_ids(
            warehouse.read(self.journal, {BUCKET: years})
        )
        adjustments = [
            with_columns(prior_entries, sign="-sign"),
            self._contributions(facts),
        ]
        entries = materialize(self._netted(union_by_name(adjustments)))
        if not entries.isEmpty():
            batch = warehouse.manifest(self.journal).batch + 1
            warehouse.append(
                self.index,
                find_new_rows(index_rows, self._homes(entries), index_rows.columns),
            )
            warehouse.append(
                self.journal,
                with_columns(entries, batch=str(batch), **_YEAR_BUCKET),
                batch,
            )
        return self._catch_up(warehouse)

    def _catch_up(self, warehouse: Warehouse) -> list[int]:
        """Apply pending journal batches to the summary, then compact the journal if needed."""
        applied, latest_batch = (
            warehouse.manifest(table).batch for table in (self.table, self.journal)
        )
        partitions = warehouse.slices(self.journal)
        years = sorted(
            {int(part[BUCKET]) for part in partitions if int(part["batch"]) > applied}
        )
        if years:
            entries = warehouse.read(self.journal, {BUCKET: years})
            member_filter = KeyFilter(entries.filter(f"batch > {applied}"), self.member)
            deltas = self._deltas(member_filter.prune(entries, self.member), applied)
            totals = self._cells([warehouse.read(self.table, {BUCKET: years}), deltas])
            warehouse.replace(self.table, totals, {BUCKET: years}, latest_batch)
        batch_counts = Counter(part[BUCKET] for part in partitions)
        if years_to_compact := [
            year for year, count in batch_counts.items() if count > self.max_layers
        ]:
            compacted = self._netted(
                warehouse.read(self.journal, {BUCKET: years_to_compact})
            )
            compacted = with_columns(compacted, batch=str(latest_batch), **_YEAR_BUCKET)
            warehouse.replace(
                self.journal, compacted, {BUCKET: years_to_compact}, latest_batch
            )
        return years

    def _contributions(self, facts: DataFrame) -> DataFrame:
        return project(
            facts, self.fact_id, *self.group, self.member, **self.sums, sign="1L"
        )

    def _homes(self, entries: DataFrame) -> DataFrame:
        return project(
            entries.filter("sign > 0"), self.fact_id, year=_YEAR_BUCKET[BUCKET]
        )

    def _netted(self, entries: DataFrame) -> DataFrame:
        contribution_key = [self.fact_id, *self.group, self.member, *self.sums]
        return aggregate_by(entries, contribution_key, sign="sum(sign)").filter(
            "sign <> 0"
        )

    def _deltas(self, entries: DataFrame, applied: int) -> DataFrame:
        """Compute measure deltas per group and member for the batches after ``applied``."""
        pending_filter = f"FILTER (WHERE batch > {applied})"
        sum_deltas = {
            name: f"sum(sign * {name}) {pending_filter}" for name in self.sums
        }
        prior_count = f"coalesce(sum(sign) FILTER (WHERE batch <= {applied}), 0)"
        distinct_delta = f"bigint(sum(sign) > 0) - bigint({prior_count} > 0)"
        count_deltas = {
            self.facts_as: f"sum(sign) {pending_filter}",
            self.members_as: f"IF({self.member} IS NULL, 0, {distinct_delta})",
        }
        return aggregate_by(
            entries, [*self.group, self.member], **count_deltas, **sum_deltas
        )

    def _cells(self, partial_aggregates: Collection[DataFrame]) -> DataFrame:
        measures = {
            name: f"sum({name})"
            for name in (self.facts_as, self.members_as, *self.sums)
        }
        totals = aggregate_by(
            union_by_name(partial_aggregates), self.group, **measures
        ).filter(f"{self.facts_as} > 0")
        return with_columns(totals, **self.derived, **_YEAR_BUCKET)
