"""Batch tokenization that encodes each distinct word only once."""

from array import array
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Size limit for each Python worker's cache of encoded segments.
_MAX_REMEMBERED_BYTES = 16 * 2**20


class SegmentEncoder:
    """Base tokenizer that splits texts at boundaries no token can span and caches the encodings.

    Subclasses define the split points and how to encode the resulting segments.
    """

    def __init__(self, spark: SparkSession) -> None:
        # A Python worker deserializes a broadcast only once, so all its tasks share this cache.
        self._remembered = spark.sparkContext.broadcast({})

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return the offsets at which the UTF-8 ``data`` can be split without changing any token."""
        raise NotImplementedError

    def encode_segments(self, segments: list[str]) -> Iterable[Sequence[int]]:
        """Return the token ids of each segment."""
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        text_offsets, data = _from_binary_array(texts.cast(pa.binary()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[self.cuts(data)] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary_array(segment_offsets, data).dictionary_encode()
        id_offsets, ids = _from_binary_array(
            self._look_up(segments.dictionary).take(segments.indices)
        )
        list_offsets = id_offsets[np.searchsorted(segment_offsets, text_offsets)] // 4
        return pa.ListArray.from_arrays(list_offsets, ids.view(np.int32))

    def _look_up(self, distinct: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of each segment as bytes, encoding only the cache misses."""
        segments, ids = self._remembered.value.get(
            "segments", [pa.array([], pa.binary())] * 2
        )
        # Build the hash table on the batch, since it is smaller than the cache.
        batch_indices = pc.index_in(segments, distinct).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(segments) + np.arange(len(misses))

        encoded = self.encode_segments(misses.cast(pa.string()).to_pylist())
        new_ids = pa.array(
            [array("i", token_ids).tobytes() for token_ids in encoded], pa.binary()
        )
        segments = pa.concat_arrays([segments, misses])
        ids = pa.concat_arrays([ids, new_ids])
        n_cached = len(segments)
        # Evict the newest entries first, since words first seen later tend to be rarer.
        while (
            segments[:n_cached].nbytes + ids[:n_cached].nbytes > _MAX_REMEMBERED_BYTES
        ):
            n_cached = n_cached * 7 // 8
        self._remembered.value["segments"] = segments[:n_cached], ids[:n_cached]
        return ids.take(cache_indices)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from slices of ``data`` between ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _from_binary_array(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of ``values``. Inverse of ``to_binary_array``."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
