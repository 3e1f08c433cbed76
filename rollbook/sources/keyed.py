"""Hash-bucketed tables that are updated by key, rewriting only the affected buckets.

Rows are bucketed by their *entity* key, so all versions of one school are co-located. The bucket
count scales with the table size and is encoded in each folder name::

    dim_schools/load=4f0c.../bucket=3of16/part-....parquet
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from rollbook.functions.literals import literal
from rollbook.operators.frames import with_columns, union_by_name, aggregate_by
from rollbook.operators.joins import lookup
from rollbook.session import estimate_input_bytes
from rollbook.sources.warehouse import BUCKET, PartitionFilter, Table, Warehouse

# Maps the existing rows of the affected buckets (None before the first load) to their new rows.
Merge = Callable[[DataFrame | None], DataFrame]

BY_BUCKET = (BUCKET,)

_MAX_BUCKETS = 4096
# A table is rebucketed, with one full rewrite, when buckets reach this multiple of the target size.
_BUCKET_GROWTH_FACTOR = 4
# Approximate Parquet footer overhead per bucket. Excluded from sizing, as more buckets multiply it.
_FOOTER_BYTES = 2**15


@dataclass(frozen=True)
class KeyedTable:
    """A stored table whose last partition column identifies buckets of about ``bucket_bytes``.

    This is usually the only partition column, as in ``BY_BUCKET``. Otherwise ``within`` gives a
    value for each of the others, and reads, counts and writes are limited to that partition.
    """

    warehouse: Warehouse
    table: Table
    entity: Sequence[str]
    bucket_bytes: int
    within: Mapping[str, str] = field(default_factory=dict)

    def around(self, df: DataFrame) -> DataFrame | None:
        """Read the buckets that the keys in ``df`` hash to, or return None before the first load."""
        num_buckets = self._bucket_count()
        return self._find(
            self._touched(df, num_buckets) if num_buckets > 1 else self._all_buckets()
        )

    def rewrite(
        self, changes: DataFrame, merge: Merge, incoming: DataFrame | None = None
    ) -> int:
        """Overwrite the buckets affected by ``changes`` with the result of ``merge`` on their rows.

        ``changes`` is read more than once, so it should be materialized. If it is empty, an existing
        table is left untouched. If it contains only entity keys, pass the new rows as ``incoming``
        so that the buckets are sized for them. Returns the table's total row count afterwards.
        """
        all_buckets = self._all_buckets()
        existing = self._find(all_buckets)
        num_buckets = self._bucket_count()
        if existing is not None and changes.isEmpty():
            return existing.count()
        incoming = changes if incoming is None else incoming
        total_bytes = sum(
            estimate_input_bytes(df) for df in (existing, incoming) if df is not None
        )
        target_buckets = min(
            (total_bytes - num_buckets * _FOOTER_BYTES) // self.bucket_bytes + 1,
            _MAX_BUCKETS,
        )
        if target_buckets >= _BUCKET_GROWTH_FACTOR * num_buckets:
            return self._replace(merge(existing), target_buckets, all_buckets)
        if num_buckets == 1:
            return self._replace(merge(existing), num_buckets, all_buckets)
        affected_buckets = self._touched(changes, num_buckets)
        self._replace(
            merge(self.warehouse.read(self.table, affected_buckets)),
            num_buckets,
            affected_buckets,
        )
        return self.warehouse.read(self.table, all_buckets).count()

    def swap(self, entity_keys: DataFrame, new_rows: DataFrame) -> int:
        """Replace the rows matching ``entity_keys`` with ``new_rows``.

        ``entity_keys`` must include every key in ``new_rows``.
        """

        def merge(existing: DataFrame | None) -> DataFrame:
            if existing is None:
                return new_rows
            keys_to_delete = entity_keys.select(*self.entity)
            unchanged = lookup(
                existing, keys_to_delete, self.entity, "left_anti", nulls_match=True
            )
            return union_by_name([unchanged, new_rows])

        return self.rewrite(entity_keys, merge, new_rows)

    def _replace(
        self, df: DataFrame, num_buckets: int, partition_filter: PartitionFilter | None
    ) -> int:
        partition_values = {name: literal(value) for name, value in self.within.items()}
        bucketed = with_columns(
            df, **partition_values, **{self._column: self._bucket(num_buckets)}
        )
        # Rebalance by bucket so that each task does not write a small file to every bucket.
        rebalanced = (
            bucketed.hint("rebalance", self._column) if num_buckets > 1 else bucketed
        )
        return self.warehouse.replace(self.table, rebalanced, partition_filter)

    @property
    def _column(self) -> str:
        return self.table.slice_by[-1]

    def _all_buckets(self) -> PartitionFilter | None:
        return {name: [value] for name, value in self.within.items()} or None

    def _find(self, partition_filter: PartitionFilter | None) -> DataFrame | None:
        """Read the matching partitions, or return None before the first load.

        An empty ``within`` partition counts as never loaded, as the table may not have its columns yet.
        """
        if self.within and not self.warehouse.has(self.table, self._all_buckets()):
            return None
        return self.warehouse.find(self.table, partition_filter)

    def _bucket_count(self) -> int:
        """Return the bucket count, or 0 if the table is empty or was last overwritten externally."""
        partitions = self.warehouse.slices(self.table)
        first_match = next(
            (spec for spec in partitions if self.within.items() <= spec.items()), {}
        )
        return int(first_match.get(self._column, "").partition("of")[2] or 0)

    def _bucket(self, num_buckets: int) -> str:
        bucket_id = (
            f"pmod(xxhash64({', '.join(self.entity)}), {num_buckets})"
            if num_buckets > 1
            else "0"
        )
        return f"concat({bucket_id}, 'of{num_buckets}')"

    def _touched(self, df: DataFrame, num_buckets: int) -> PartitionFilter:
        bucket_names = (
            aggregate_by(df, [], names=f"collect_set({self._bucket(num_buckets)})")
            .first()
            .names
        )
        return {**(self._all_buckets() or {}), self._column: bucket_names}
