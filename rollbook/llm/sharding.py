"""Assign documents to shards by weighted rendezvous hashing over a region/rack/shard tree.

At each level, every child of the current node hashes the row key and its own name to an exponential
draw, divided by its weight, and the smallest draw is selected (Weil et al., 2006). Each child thus
receives rows in proportion to its weight, and its draw is independent of its siblings. When a
weight changes, rows move only into or out of the reweighted subtrees, never between two others.

Rows that move to a rack when its weight increases are spread over all its shards. New shards are
therefore added as an *expansion*, a separate subtree under the root (Wang et al., 2020), so rows
move only to the new shards. The traversal is one SQL expression, with no join, shuffle or Python.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.literals import literals
from rollbook.llm.rows import tune_shuffle_partitions, save, unique_column_name
from rollbook.operators.frames import with_columns, project, aggregate_by

# Slots are numbered within hash buckets of a shard. Target number of buckets per shuffle partition.
_BUCKETS_PER_PARTITION = 16


class Shard(NamedTuple):
    """A leaf of the shard tree. Rack names only need to be unique within a region."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    expansion: int = 0

    @property
    def path(self) -> tuple:
        """The path from the root (exclusive) to this shard."""
        return self.expansion, self.region, self.rack, self.number


@dataclass(frozen=True)
class ShardTree:
    """A topology of shards with their locations and weights. Shard order does not matter."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Shard numbers must differ.")
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "Weights must be finite and not negative, and one must be positive."
            )

    @classmethod
    def regular(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> "ShardTree":
        """Build a tree of equally weighted shards, numbered from 0."""
        indices = product(
            range(regions), range(racks_per_region), range(shards_per_rack)
        )
        locations = (
            (f"region-{region}", f"rack-{rack}") for region, rack, _ in indices
        )
        return cls(
            tuple(Shard(number, *location) for number, location in enumerate(locations))
        )

    def expanded(self, shards: Iterable[Shard]) -> "ShardTree":
        """Return a copy with ``shards`` added to existing or new racks. Rows move only to them."""
        expansion = max(shard.expansion for shard in self.shards) + 1
        return ShardTree(
            (*self.shards, *(shard._replace(expansion=expansion) for shard in shards))
        )

    def reweighted(self, weights: Mapping[int, float]) -> "ShardTree":
        """Return a copy with weights updated by shard number. A weight of 0 drains a shard."""
        if unknown := weights.keys() - {shard.number for shard in self.shards}:
            raise ValueError(f"There are no shards {sorted(unknown)}.")
        updated = (
            old._replace(weight=weights.get(old.number, old.weight))
            for old in self.shards
        )
        return ShardTree(tuple(updated))

    def leaf(self, key: str) -> str:
        """Build SQL that maps ``key`` to a struct of its ``region``, ``rack`` and ``shard``."""
        shards = sorted(
            (shard for shard in self.shards if shard.weight), key=lambda s: s.path
        )
        node, parents = "0", [()]
        for depth in range(1, len(shards[0].path) + 1):
            weights = defaultdict(float)
            for shard in shards:
                weights[shard.path[:depth]] += shard.weight
            children_by_parent = {parent: [] for parent in parents}
            for node_index, (path, weight) in enumerate(weights.items()):
                seed = xxhash.xxh64_intdigest(repr(path).encode()) >> 1
                child = f"struct({node_index} AS node, {seed}L AS seed, {weight!r}D AS weight)"
                children_by_parent[path[:-1]].append(child)
            children = ", ".join(
                f"array({', '.join(siblings)})"
                for siblings in children_by_parent.values()
            )
            uniform = f"(shiftrightunsigned(xxhash64(_child.seed, {key}), 12) + 0.5D) / {2**52}"
            draw = (
                f"struct(-ln({uniform}) / _child.weight AS wait, _child.node AS node)"
            )
            node = f"array_min(transform(array({children})[{node}], _child -> {draw})).node"
            parents = list(weights)
        leaves = ", ".join(f"struct({literals(shard.path[1:])})" for shard in shards)
        return f"CAST(array({leaves})[{node}] AS struct<region string, rack string, shard int>)"


def assign_shards(
    docs: DataFrame, tree: ShardTree, key: str = "bigint(doc_id)"
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns, based only on the SQL expression ``key``.

    Rows with equal keys, including nulls, share a shard; sharding by ``text`` co-locates duplicates.
    All rows are preserved, including duplicates and those with null, empty or very long text, and
    empty input gives empty output. Existing columns are preserved unless an output overwrites them.
    """
    leaf_col = unique_column_name(docs, "leaf")
    fields = {name: F.col(leaf_col)[name] for name in ("region", "rack", "shard")}
    return (
        docs.withColumn(leaf_col, F.expr(tree.leaf(key)))
        .withColumns(fields)
        .drop(leaf_col)
    )


def assign_slots(
    docs: DataFrame, tree: ShardTree, key: str = "bigint(doc_id)"
) -> DataFrame:
    """Apply ``assign_shards`` and add ``slot``, a contiguous zero-based row number per shard.

    Slots are ordered by a hash of id and text, which shuffles each shard deterministically. Rows
    with the same id and text get adjacent slots. To avoid numbering a whole shard in one task, the
    hash range is split into buckets, and only the bucket sizes are summed across tasks.
    """
    tune_shuffle_partitions(docs)
    hash_col, bucket_col, offset_col = (
        unique_column_name(docs, name) for name in ("lot", "lane", "lane_start")
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = max(
        (n_partitions * _BUCKETS_PER_PARTITION // len(tree.shards)).bit_length(), 1
    )
    bucketed_df = (
        assign_shards(docs, tree, key)
        .withColumn(hash_col, F.expr("xxhash64(bigint(doc_id), text)"))
        .withColumn(bucket_col, F.shiftright(hash_col, 64 - bucket_bits))
    )
    sizes_df = aggregate_by(bucketed_df, ["shard", bucket_col], rows="count(*)")
    offset_sql = f"sum(rows) OVER (PARTITION BY shard ORDER BY {bucket_col}) - rows"
    offsets_df = save(
        with_columns(sizes_df, **{offset_col: offset_sql}, without=["rows"])
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy(hash_col, "doc_id")
    )
    numbered_df = bucketed_df.join(offsets_df, ["shard", bucket_col]).withColumn(
        "slot", F.col(offset_col) + row_number - 1
    )
    return numbered_df.drop(hash_col, bucket_col, offset_col)


def write_shards(
    docs: DataFrame, tree: ShardTree, path: str, key: str = "bigint(doc_id)"
) -> None:
    """Write the output of ``assign_slots`` as Parquet, partitioned by region, rack and shard.

    ``path`` must not exist yet. Each file holds a sorted, contiguous range of slots, and large
    shards are written by multiple tasks.
    """
    partition_cols = ("region", "rack", "shard")
    assign_slots(docs, tree, key).orderBy(*partition_cols, "slot").write.parquet(
        path, partitionBy=partition_cols
    )


def plan_rebalance(
    docs: DataFrame,
    old_tree: ShardTree,
    new_tree: ShardTree,
    key: str = "bigint(doc_id)",
) -> DataFrame:
    """Return the ``n_rows`` and text ``n_bytes`` to move per ``from_shard`` and ``to_shard``."""
    assignments_df = project(
        docs,
        from_shard=f"{old_tree.leaf(key)}.shard",
        to_shard=f"{new_tree.leaf(key)}.shard",
        n_bytes="coalesce(octet_length(text), 0)",
    )
    moved_df = assignments_df.filter("from_shard <> to_shard")
    return aggregate_by(
        moved_df, ["from_shard", "to_shard"], n_rows="count(*)", n_bytes="sum(n_bytes)"
    )
