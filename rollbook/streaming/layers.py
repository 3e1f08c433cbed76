"""Merge-on-read tables: each batch appends a layer of changes instead of rewriting the data."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollbook.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class LayeredTable:
    """A table whose current state is computed by merging all its layers with ``combine``.

    Attributes:
        table: The underlying table that stores the layers. It has one partition column.
        combine: Reduces rows to one per key. Must give the same result on partially reduced input.
        max_layers: Partitions with more layers are compacted into one layer to bound read cost.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]
    max_layers: int = 16

    def add(self, warehouse: Warehouse, changes_df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, then compact partitions that exceed ``max_layers``."""
        if is_new_batch(warehouse, self.table, batch_id):
            warehouse.append(self.table, self.combine(changes_df), batch_id)
        layer_counts = Counter(
            path.rpartition("=")[2] for path in warehouse.locations(self.table)
        )
        if to_compact := [
            value for value, count in layer_counts.items() if count > self.max_layers
        ]:
            partition_filter = dict.fromkeys(self.table.slice_by, to_compact)
            compacted_df = self.combine(warehouse.read(self.table, partition_filter))
            warehouse.replace(self.table, compacted_df, partition_filter, batch_id)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Merge all layers and return the current rows."""
        return self.combine(warehouse.read(self.table))


def is_new_batch(warehouse: Warehouse, table: Table, batch_id: int) -> bool:
    """Return True if the batch is not yet in the table. Spark replays incomplete batches."""
    last_batch_id = warehouse.manifest(table).batch
    return last_batch_id is None or last_batch_id < batch_id
