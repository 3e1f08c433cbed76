"""Distributed exchange clustering over a sharded vocabulary.

In each step, every run looks up the classes of its words and counts its bigrams by word and
neighbouring class. These *context counts* are aggregated by shard, where each word is reassigned to
its best class. A task holds one run or shard in memory at a time, and only the current and
candidate context counts are materialized.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.batches import (
    map_groups,
    deserialize_batch,
    pack_numbers,
    serialize_batch,
    unpack_numbers,
    hash_words,
)
from rollbook.llm.rows import save
from rollbook.llm.vocabulary import (
    Corpus,
    Run,
    Vocabulary,
    map_rows,
    get_training_tokens,
)
from rollbook.llm.word_classes import (
    Clustering,
    log_likelihood,
    compute_batch_move_gains,
    sum_counts_to_matrix,
)
from rollbook.operators.frames import union_by_name
from rollbook.session import drop_materialized

_WORD_BATCH_SIZE = 256
_SHARD_SCHEMA = "shard long, words binary"


def cluster_vocabulary(
    corpus: Corpus,
    vocabulary: Vocabulary,
    seed_words: pa.Array,
    seeds: Clustering,
    steps: int,
) -> tuple[Vocabulary, np.ndarray]:
    """Assign a ``word_class`` to each word; return the vocabulary and class transition counts.

    ``seed_words`` are initialized from ``seeds``, whose last class is reserved for the end-of-text
    token. All other words start in the second-to-last (unassigned) class and are moved to their best
    class. Then ``steps`` exchange steps run over the full vocabulary. Ties go to the lowest class id.
    """
    total_classes = len(seeds.transitions)

    def reassign_and_recount(
        current: Vocabulary, transitions: np.ndarray, *step_args: int
    ) -> Vocabulary:
        reassigned = _run_exchange_step(current, transitions, *step_args)
        recounted = _count_contexts(corpus, reassigned, total_classes)
        drop_materialized(reassigned.shards)
        return recounted

    seeded = _count_contexts(
        corpus, _initialize_classes(vocabulary, seed_words, seeds), total_classes
    )
    best = reassign_and_recount(seeded, seeds.transitions)
    drop_materialized(seeded.shards)
    transitions, n_groups = _count_transitions(best, total_classes), 2
    for step in range(steps):
        candidate = reassign_and_recount(best, transitions, step, n_groups)
        candidate_transitions = _count_transitions(candidate, total_classes)
        if log_likelihood(candidate_transitions) >= log_likelihood(transitions):
            drop_materialized(best.shards)
            best, transitions = candidate, candidate_transitions
        else:
            drop_materialized(candidate.shards)
            n_groups *= 2
    return best, transitions


def _initialize_classes(
    vocabulary: Vocabulary, seed_words: pa.Array, seeds: Clustering
) -> Vocabulary:
    classes = np.r_[seeds.classes, len(seeds.transitions) - 2]

    def assign_classes(row: pa.StructScalar) -> dict:
        words = deserialize_batch(row["words"])
        seed_indices = pc.index_in(words["word"], seed_words).fill_null(-1).to_numpy()
        return _with_classes(row, words, classes[seed_indices])

    return vocabulary._replace(
        shards=map_rows(vocabulary.shards, assign_classes, _SHARD_SCHEMA)
    )


def _count_contexts(
    corpus: Corpus, vocabulary: Vocabulary, total_classes: int
) -> Vocabulary:
    """Add serialized ``contexts`` counts to each shard and materialize the vocabulary.

    Each word has one cell per following class, one per preceding class, and one for self-bigrams.
    Only nonzero cells are stored, as a count ``n`` and a delta-encoded cell index ``gap``.
    """
    cells_per_word = 2 * total_classes + 1

    def count_run_contexts(run: Run) -> dict:
        classes = run.entries["word_class"]
        cell_dtype = np.int32 if len(classes) * cells_per_word < 2**31 else np.int64
        right = get_training_tokens(run.texts).astype(cell_dtype)
        left = np.roll(right, 1)
        following = left * cells_per_word + np.where(
            left == right, 2 * total_classes, classes[right]
        )
        preceding = (right * cells_per_word + total_classes + classes[left])[
            left != right
        ]
        cells, counts = np.unique(np.r_[following, preceding], return_counts=True)
        word_ids, context_ids = np.divmod(cells, cells_per_word)
        shards, sizes = np.unique(run.entries["shard"][word_ids], return_counts=True)
        shard_cells = run.entries["place"][word_ids] * cells_per_word + context_ids
        return {
            "shard": shards,
            "size": sizes,
            "cells": pack_numbers(shard_cells.astype(np.int32), sizes),
            "counts": pack_numbers(counts.astype(np.int32), sizes),
        }

    def sum_counts(shard: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        words = sums = None
        for batch in batches:
            if words is None:
                words = batch["words"][0]
                sums = np.zeros(
                    len(deserialize_batch(words)) * cells_per_word, np.int64
                )
            counts = unpack_numbers(batch["counts"], np.int32).astype(np.int64)
            np.add.at(sums, unpack_numbers(batch["cells"], np.int32), counts)
        cells = np.flatnonzero(sums != 0)
        contexts = serialize_batch(
            {"gap": np.diff(cells, prepend=0).astype(np.int32), "n": sums[cells]}
        )
        yield {"shard": [shard], "words": [words.as_py()], "contexts": [contexts]}

    schema = "shard long, size long, cells binary, counts binary"
    partial_counts_df = vocabulary.map_runs(
        corpus, ("place", "word_class"), count_run_contexts, schema
    )
    combined_df = union_by_name(
        [vocabulary.shards.select("shard", "words"), partial_counts_df]
    )
    shards_df = map_groups(
        combined_df, "shard", "size", sum_counts, f"{_SHARD_SCHEMA}, contexts binary"
    )
    return vocabulary._replace(shards=save(shards_df))


def _run_exchange_step(
    vocabulary: Vocabulary, transitions: np.ndarray, step: int = 0, n_groups: int = 0
) -> Vocabulary:
    """Move unassigned words, plus one hash group if ``n_groups`` is set, to their best classes."""
    total_classes = len(transitions)
    n_regular_classes = total_classes - 2
    cells_per_word = 2 * total_classes + 1

    def reassign_words(row: pa.StructScalar) -> dict:
        words = deserialize_batch(row["words"])
        classes = words["word_class"].to_numpy().astype(np.int64)
        is_active = classes == n_regular_classes
        if n_groups:
            is_active |= (classes < n_regular_classes) & (
                hash_words(words["word"]) % n_groups == step % n_groups
            )
        word_ids, context_ids, counts = _get_nonzero_cells(row, total_classes)
        cell_mask = is_active[word_ids]
        cells = (np.cumsum(is_active) - 1)[
            word_ids[cell_mask]
        ] * cells_per_word + context_ids[cell_mask]
        counts = counts[cell_mask]
        active_ids = np.flatnonzero(is_active)
        for start in range(0, len(active_ids), _WORD_BATCH_SIZE):
            batch_ids = active_ids[start : start + _WORD_BATCH_SIZE]
            contexts = np.zeros((len(batch_ids), cells_per_word))
            first_cell = start * cells_per_word
            batch_slice = slice(
                *cells.searchsorted([first_cell, first_cell + contexts.size])
            )
            contexts.flat[cells[batch_slice] - first_cell] = counts[batch_slice]
            gains = compute_batch_move_gains(transitions, classes[batch_ids], contexts)[
                :, :n_regular_classes
            ]
            should_move = (gains.max(1) > 1e-6) | (
                classes[batch_ids] == n_regular_classes
            )
            classes[batch_ids[should_move]] = gains.argmax(1)[should_move]
        return _with_classes(row, words, classes)

    return vocabulary._replace(
        shards=save(map_rows(vocabulary.shards, reassign_words, _SHARD_SCHEMA))
    )


def _count_transitions(vocabulary: Vocabulary, total_classes: int) -> np.ndarray:
    def count_shard_transitions(row: pa.StructScalar) -> dict:
        word_ids, context_ids, counts = _get_nonzero_cells(row, total_classes)
        sources = (
            deserialize_batch(row["words"])["word_class"]
            .to_numpy()
            .astype(np.int64)[word_ids]
        )
        targets = np.where(context_ids == 2 * total_classes, sources, context_ids)
        totals = np.bincount(
            (sources * total_classes + targets)[targets < total_classes],
            counts[targets < total_classes],
        )
        return {"cell": np.flatnonzero(totals), "n": totals[totals > 0]}

    return sum_counts_to_matrix(
        map_rows(vocabulary.shards, count_shard_transitions, "cell long, n double"),
        total_classes,
    )


def _get_nonzero_cells(
    row: pa.StructScalar, total_classes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, context index and count of each nonzero cell in a shard."""
    contexts = deserialize_batch(row["contexts"])
    cells = np.cumsum(contexts["gap"].to_numpy())
    return *np.divmod(cells, 2 * total_classes + 1), contexts["n"].to_numpy()


def _with_classes(
    row: pa.StructScalar, words: pa.RecordBatch, classes: np.ndarray
) -> dict:
    columns = {
        "word": words["word"],
        "n": words["n"],
        "word_class": classes.astype(np.int16),
    }
    return {"shard": [row["shard"].as_py()], "words": [serialize_batch(columns)]}
