"""Tests for the shard tree: row distribution, rebalancing, slot assignment and output files."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash

from rollbook.llm.queries import sharding
from rollbook.llm.sharding import (
    Shard,
    ShardTree,
    assign_slots,
    assign_shards,
    plan_rebalance,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus,
    make_documents_df,
    run_reference_sql,
    generate_text,
)
from tests.staged import to_multiset, values

TREE = ShardTree.regular(3, 2, 2)
ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def docs(spark):
    return spark.range(ROW_COUNT).selectExpr("id AS doc_id", "'four' AS text")


def compute_expected_shard(tree: ShardTree, doc_id: int) -> int:
    """Return the shard for ``doc_id``, reproducing Spark's xxhash64 hashing in Python."""

    def compute_rendezvous_score(path):
        digest = 42
        for value in (xxhash.xxh64_intdigest(repr(path).encode()) >> 1, doc_id):
            digest = xxhash.xxh64_intdigest(
                value.to_bytes(8, "little", signed=True), digest
            )
        weight = sum(
            shard.weight for shard in candidates if shard.path[: len(path)] == path
        )
        return -math.log(((digest >> 12) + 0.5) / 2**52) / weight

    candidates = [shard for shard in tree.shards if shard.weight]
    for depth in range(1, 5):
        best_path = min(
            {shard.path[:depth] for shard in candidates}, key=compute_rendezvous_score
        )
        candidates = [shard for shard in candidates if shard.path[:depth] == best_path]
    return candidates[0].number


def test_assignment_matches_python_reference_and_is_proportional_to_weights(docs):
    tree = TREE.reweighted({0: 3, 5: 0.5, 7: 0}).expanded(
        [Shard(20, "north", "rack-0", 2.5)]
    )
    shards = [
        shard for _, shard in values(assign_shards(docs, tree), "doc_id", "shard")
    ]
    assert shards[:2000] == [
        compute_expected_shard(tree, doc_id) for doc_id in range(2000)
    ]
    total_weight = sum(shard.weight for shard in tree.shards)
    counts = Counter(shards)
    for shard in tree.shards:
        assert counts[shard.number] == pytest.approx(
            ROW_COUNT * shard.weight / total_weight, rel=0.1
        )


def test_adding_shard_moves_rows_only_to_new_shard(docs):
    tree = TREE
    for shard_id in (12, 13, 14):
        expanded_tree = tree.expanded([Shard(shard_id, "region-1", "rack-0")])
        moves = plan_rebalance(docs, tree, expanded_tree).collect()
        assert {move.to_shard for move in moves} == {shard_id}
        assert sum(move.n_rows for move in moves) == pytest.approx(
            ROW_COUNT / (shard_id + 1), rel=0.1
        )
        assert all(move.n_bytes == 4 * move.n_rows for move in moves)
        tree = expanded_tree


def test_increasing_shard_weight_moves_rows_only_into_subtrees_containing_it(docs):
    reweighted_path = TREE.shards[5].path
    moves = plan_rebalance(docs, TREE, TREE.reweighted({5: 2})).collect()
    assert moves
    for move in moves:
        source, target = (
            TREE.shards[move.from_shard].path,
            TREE.shards[move.to_shard].path,
        )
        divergence_depth = next(
            depth for depth in range(1, 5) if source[:depth] != target[:depth]
        )
        assert target[:divergence_depth] == reweighted_path[:divergence_depth]


def test_redistributing_weight_within_rack_keeps_rows_in_rack(docs):
    reweighted_tree = ShardTree(TREE.reweighted({4: 0.5, 5: 1.5}).shards[::-1])
    assert values(
        plan_rebalance(docs, TREE, reweighted_tree), "from_shard", "to_shard"
    ) == [(4, 5)]


def test_slots_match_row_number_regardless_of_partitioning(spark, docs):
    slot_expr = (
        "row_number() OVER (PARTITION BY shard ORDER BY xxhash64(doc_id, text)) - 1"
    )
    expected = values(assign_shards(docs, TREE), "doc_id", "shard", slot_expr)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "37")
    repartitioned_df = session.range(ROW_COUNT, numPartitions=3).selectExpr(
        "id AS doc_id", "'four' AS text"
    )
    for df in (docs, repartitioned_df):
        assert values(assign_slots(df, TREE), "doc_id", "shard", "slot") == expected


def test_sharding_query_handles_edge_case_texts_and_ids(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(100_000, 1), *["copy"] * 300], -3),
        *[(None, "a")] * 3,
    ]
    corpus = write_corpus(tmp_path, [*rows, *rows[:4]])
    result = sharding(spark, corpus).collect()
    slots_by_shard = defaultdict(list)
    assert to_multiset(row[:3] for row in result) == to_multiset(
        run_reference_sql(corpus, "text_checksums")
    )
    for row in result:
        assert row.law == "key" and row.grown_shard in (row.shard, 16)
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(16)) and any(
        row.grown_shard == 16 for row in result
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_handles_column_collisions_custom_key_and_empty_input(spark):
    extra_columns = dict.fromkeys(
        ["lot", "lane", "leaf", "lane_start", "_child", "shard", "slot"], "mine"
    )
    result_df = assign_slots(
        make_documents_df(spark, enumerate(["copy"] * 9), **extra_columns),
        TREE,
        key="text",
    )
    assert len(set(values(result_df, "shard"))) == 1 and values(
        result_df, "slot"
    ) == list(range(9))
    assert set(values(result_df, "lot", "lane", "leaf", "lane_start", "_child")) == {
        ("mine",) * 5
    }
    assert assign_slots(make_documents_df(spark, []), TREE).collect() == []


def test_each_file_contains_contiguous_slots_of_one_shard(spark, docs, tmp_path):
    write_shards(docs, TREE, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == ROW_COUNT
    files = list(tmp_path.glob("shards/region=region-1/rack=rack-0/shard=5/*.parquet"))
    slots_per_file = sorted(
        pq.ParquetFile(file).read()["slot"].to_pylist() for file in files
    )
    assert sum(slots_per_file, []) == list(
        range(assign_shards(docs, TREE).filter("shard = 5").count())
    )


def test_rejects_invalid_shard_trees():
    for weights in ({0: -1}, {0: math.nan}, {99: 1}, dict.fromkeys(range(12), 0)):
        with pytest.raises(ValueError):
            TREE.reweighted(weights)
    with pytest.raises(ValueError, match="differ"):
        TREE.expanded([Shard(0, "north", "rack-0")])
