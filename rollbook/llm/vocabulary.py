"""A dictionary-encoded corpus and a sharded vocabulary that need not fit on one machine.

Texts are tokenised only once. A *run* is a chunk of a few megabytes of text, encoded as indices into
its own dictionary of distinct words. The vocabulary is hash-partitioned by word into *shards*. One
row is shuffled per (run, shard) pair, so each word is sent once per run regardless of its frequency.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm import batches
from rollbook.llm.batches import (
    Output,
    to_list_array,
    deserialize_batch,
    pack_numbers,
    serialize_batch,
    unpack_numbers,
    hash_words,
)
from rollbook.llm.rows import TEXT_SQL, tune_shuffle_partitions, save
from rollbook.operators.frames import project, union_by_name, aggregate_by

# Words are never empty, so the empty string can serve as the end-of-text token.
END = ""
# Sentinel returned in every lookup field for an out-of-vocabulary word.
UNSEEN_WORD = -1

_RUN_BYTES = 8 * 2**20
_ENTRIES_PER_SHARD = 2**16
_FIELD_TYPES = {"place": np.int32, "word_class": np.int16, "n": np.int64}


class Run(NamedTuple):
    """The ``texts`` of a run and the vocabulary ``entries`` for its words, keyed by field name."""

    texts: pa.RecordBatch
    entries: Mapping[str, np.ndarray]


class Corpus(NamedTuple):
    """Materialized ``runs`` and, per run and shard, the shard-local word indices (``places``)."""

    runs: DataFrame
    places: DataFrame


class Vocabulary(NamedTuple):
    """A vocabulary partitioned into ``n_shards`` shards.

    Each row has a ``shard`` id and a serialized ``words`` batch (``word``, ``n``, ``word_class``).
    """

    shards: DataFrame
    n_shards: int

    def map_shards(
        self, work: Callable[[pa.RecordBatch], Output], schema: str
    ) -> DataFrame:
        """Apply ``work`` to the words of each shard and return the resulting rows."""
        return map_rows(
            self.shards.select("words"),
            lambda row: work(deserialize_batch(row["words"])),
            schema,
        )

    def locate(self, runs: DataFrame) -> Corpus:
        """Resolve the words in ``runs`` to indices, so later lookups exchange only integers."""

        def lookup_indices(
            shard: int, parts: Iterator[pa.RecordBatch]
        ) -> Iterator[dict]:
            shard_row, requests = _split_first_row(parts)
            shard_words = deserialize_batch(shard_row["words"][0])["word"]
            for batch in requests:
                indices = (
                    pc.index_in(_parse_word_lists(batch), shard_words)
                    .fill_null(UNSEEN_WORD)
                    .to_numpy()
                )
                yield _build_lookup_response(batch, place=indices)

        requests_df = union_by_name(
            [
                self.shards.select("shard", "words"),
                _group_words_by_shard(runs, self.n_shards),
            ]
        )
        indices_df = batches.map_groups(
            requests_df.drop("counts"),
            "shard",
            "run",
            lookup_indices,
            _lookup_response_schema(["place"]),
        )
        return Corpus(runs, save(indices_df))

    def map_runs(
        self,
        corpus: Corpus,
        fields: Sequence[str],
        work: Callable[[Run], Output],
        schema: str,
    ) -> DataFrame:
        """Look up ``shard`` and ``fields`` for each run's words, then apply ``work`` to the run."""

        def lookup_fields(
            shard: int, parts: Iterator[pa.RecordBatch]
        ) -> Iterator[dict]:
            shard_row, requests = _split_first_row(parts)
            shard_words = deserialize_batch(shard_row["words"][0])
            shard_words = shard_words.append_column(
                "place", pa.array(np.arange(len(shard_words)))
            )
            values = {name: np.r_[shard_words[name], UNSEEN_WORD] for name in fields}
            for batch in requests:
                indices = unpack_numbers(batch["place"], _FIELD_TYPES["place"])
                yield _build_lookup_response(
                    batch, **{name: values[name][indices] for name in fields}
                )

        def process_run(run: int, parts: Iterator[pa.RecordBatch]) -> Iterator[Output]:
            run_row, response_batches = _split_first_row(parts)
            responses = pa.concat_batches(list(response_batches))
            entries = {
                name: unpack_numbers(responses[name], _FIELD_TYPES[name])
                for name in fields
            }
            entries["shard"] = np.repeat(
                responses["shard"].to_numpy(), responses["size"].to_numpy()
            )
            yield work(Run(deserialize_batch(run_row["texts"][0]), entries))

        requests_df = union_by_name(
            [self.shards.select("shard", "words"), corpus.places]
        )
        responses_df = batches.map_groups(
            requests_df, "shard", "run", lookup_fields, _lookup_response_schema(fields)
        )
        combined_df = union_by_name([corpus.runs.select("run", "texts"), responses_df])
        return batches.map_groups(combined_df, "run", "shard", process_run, schema)


def encode_runs(docs: DataFrame, training: str = "true") -> DataFrame:
    """Dictionary-encode ``docs`` into runs and materialize them.

    Each row has a ``run`` id, serialized ``texts`` and ``words``, and the dictionary size
    ``n_words``. Each text has a ``doc_id``, its ``tokens`` including ``END``, and a flag for the SQL
    predicate ``training``. Words are sorted by hash, and ``n`` is their count in the training texts.
    """
    tune_shuffle_partitions(docs)
    texts = project(
        docs, doc_id="bigint(doc_id)", text=TEXT_SQL, training=f"({training}) IS TRUE"
    )
    schema = "texts binary, words binary, n_words long"
    runs = batches.map_partitions(
        texts, lambda parts: map(_encode_run, _group_into_runs(parts)), schema
    )
    return save(project(runs, "*", run="monotonically_increasing_id()"))


def get_training_tokens(texts: pa.RecordBatch) -> np.ndarray:
    """Return the concatenated tokens of a run's training texts.

    The last token is ``END``, so it can wrap around as the left context of the first token.
    """
    return batches.flat(texts["tokens"].filter(texts["training"]))


def count_words(runs: DataFrame) -> Vocabulary:
    """Build and materialize the training vocabulary. Larger inputs get more shards, not larger ones."""

    def sum_counts(shard: int, parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        words = pa.array([], pa.string())
        counts = np.zeros(0, np.int64)
        for batch in parts:
            merged = pa.concat_arrays(
                [words, _parse_word_lists(batch)]
            ).dictionary_encode()
            weights = np.r_[counts, unpack_numbers(batch["counts"], np.int32)]
            words = merged.dictionary
            counts = np.bincount(merged.indices, weights).astype(np.int64)
        word_counts = pa.record_batch({"word": words, "n": counts}).filter(counts > 0)
        yield {
            "shard": [shard],
            "words": [serialize_batch(word_counts.sort_by("word"))],
        }

    n_entries = aggregate_by(runs, [], total="coalesce(sum(n_words), 0)").first().total
    n_shards = n_entries // _ENTRIES_PER_SHARD + 1
    shard_ids_df = runs.sparkSession.range(n_shards).toDF("shard")
    word_lists_df = union_by_name([shard_ids_df, _group_words_by_shard(runs, n_shards)])
    shards_df = batches.map_groups(
        word_lists_df, "shard", "run", sum_counts, "shard long, words binary"
    )
    return Vocabulary(save(shards_df), n_shards)


def map_rows(
    rows: DataFrame, work: Callable[[pa.StructScalar], Output], schema: str
) -> DataFrame:
    """Apply ``work`` row by row, so that only one run or shard is deserialized at a time."""
    return batches.map_partitions(
        rows,
        lambda parts: (work(row) for batch in parts for row in batch.to_struct_array()),
        schema,
    )


def _group_into_runs(parts: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    run, n_bytes = [], 0
    for batch in filter(len, parts):
        run.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _RUN_BYTES:
            yield run
            run, n_bytes = [], 0
    if run:
        yield run


def _encode_run(parts: list[pa.RecordBatch]) -> dict:
    word_arrays, lengths = zip(*(batches.split_words(batch["text"]) for batch in parts))
    unified = pa.chunked_array(word_arrays).unify_dictionaries().combine_chunks()
    words = pa.concat_arrays([unified.dictionary.cast(pa.string()), pa.array([END])])
    lengths = np.concatenate(lengths)
    order = np.argsort(hash_words(words))
    word_ids = np.insert(unified.indices.to_numpy(), np.cumsum(lengths), len(words) - 1)
    tokens = to_list_array(np.argsort(order).astype(np.int32)[word_ids], lengths + 1)
    texts = pa.concat_batches([batch.drop_columns("text") for batch in parts])
    texts = texts.append_column("tokens", tokens)
    counts = np.bincount(get_training_tokens(texts), minlength=len(words)).astype(
        np.int32
    )
    serialized_words = serialize_batch({"word": words.take(order), "n": counts})
    return {
        "texts": [serialize_batch(texts)],
        "words": [serialized_words],
        "n_words": [len(words)],
    }


def _group_words_by_shard(runs: DataFrame, n_shards: int) -> DataFrame:
    """Return one row per ``run`` and ``shard``, with its space-terminated words in ``listed``."""

    def partition_words(row: pa.StructScalar) -> dict:
        words = deserialize_batch(row["words"])
        word_shards = (hash_words(words["word"]) >> 32) * n_shards >> 32
        shards, sizes = np.unique(word_shards.astype(np.int64), return_counts=True)
        delimited_words = pc.binary_join_element_wise(words["word"], "", " ")
        return {
            "run": np.full(len(shards), row["run"].as_py()),
            "shard": shards,
            "size": sizes,
            "listed": pc.binary_join(to_list_array(delimited_words, sizes), ""),
            "counts": pack_numbers(words["n"].to_numpy(), sizes),
        }

    schema = "run long, shard long, size long, listed string, counts binary"
    return map_rows(runs.select("run", "words"), partition_words, schema)


def _parse_word_lists(lists: pa.RecordBatch) -> pa.Array:
    return pc.split_pattern(batches.concat_values(lists["listed"]), " ").flatten()[:-1]


def _build_lookup_response(requests: pa.RecordBatch, **fields: np.ndarray) -> dict:
    """Build one response row per request row, with the ``fields`` of its words packed as binary."""
    response = {name: requests[name] for name in ("run", "shard", "size")}
    for name, values in fields.items():
        response[name] = pack_numbers(
            values.astype(_FIELD_TYPES[name]), requests["size"].to_numpy()
        )
    return response


def _lookup_response_schema(fields: Sequence[str]) -> str:
    return ", ".join(
        ["run long, shard long, size long", *(f"{name} binary" for name in fields)]
    )


def _split_first_row(
    parts: Iterator[pa.RecordBatch],
) -> tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]:
    first_batch = next(parts)
    return first_batch[:1], filter(len, chain([first_batch[1:]], parts))
