"""Sequence packing: concatenate document tokens and split them into fixed-length training windows.

The first pass encodes each partition and assigns partition-local token offsets. A prefix sum over
the per-partition token counts converts these to offsets in one global stream, which the second pass
splits into sequences. No tokens are shuffled, and only the final sequence needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import map_partitions
from rollbook.llm.rows import save, select_texts
from rollbook.llm.segments import SegmentEncoder, to_binary_array
from rollbook.operators.frames import project, aggregate_by

# Ids are stored as little-endian unsigned 32-bit integers, which loaders can read without parsing.
ID_TYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame, encoder: SegmentEncoder, end_id: int, length: int = 2048
) -> DataFrame:
    """Pack documents into sequences of ``length`` tokens, returning one row per document chunk.

    Each document is encoded as its token ids followed by ``end_id``, for ``doc_tokens`` in total.
    A chunk holds ``length`` token ``ids`` beginning at ``start`` in its document, and is placed at
    ``offset`` in sequence ``sequence_id``. Documents are packed in input order, so sort or shuffle
    ``docs`` beforehand if order matters. The first pass is materialized so that task retries cannot
    change any offset.

    Every row is packed, including duplicates and rows with a null id. A null or empty text produces
    only ``end_id``, and a long text spans multiple sequences. Other columns are ignored, and empty
    input returns no rows.
    """
    if length < 1:
        raise ValueError("A sequence must hold at least one token.")
    encoded = map_partitions(
        select_texts(docs),
        lambda batches: _encode_and_concatenate(batches, encoder, end_id),
        "doc_id long, doc_tokens long, local_start long, ids binary",
    )
    token_stream = save(project(encoded, "*", part="spark_partition_id()"))
    docs_with_offsets = project(
        token_stream.join(
            F.broadcast(_compute_partition_offsets(token_stream)), "part"
        ),
        "doc_id",
        "doc_tokens",
        "ids",
        doc_start="part_start + local_start",
    )
    sequence_ids_sql = f"sequence(doc_start div {length:d}, (doc_start + doc_tokens - 1) div {length:d})"
    chunks = project(
        project(docs_with_offsets, "*", sequence_id=f"explode({sequence_ids_sql})"),
        "*",
        start=f"greatest(sequence_id * {length:d} - doc_start, 0)",
        stop=f"least((sequence_id + 1) * {length:d} - doc_start, doc_tokens)",
    )
    return project(
        chunks,
        "doc_id",
        "start",
        "stop - start AS length",
        "doc_tokens",
        "sequence_id",
        offset=f"(doc_start + start) % {length:d}",
        ids=f"substr(ids, start * {ID_TYPE.itemsize} + 1, (stop - start) * {ID_TYPE.itemsize})",
    )


def assemble_sequences(chunks: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Combine the chunks from ``pack_documents`` into one row per sequence.

    Each row has the sequence's ``ids``, ``n_tokens`` and document ``boundaries``. A short sequence
    is padded to ``length``, unless ``n_tokens`` is a power of two.
    """
    sorted_chunks_sql = (
        "sort_array(collect_list(struct(offset, doc_id, start, length, ids)))"
    )
    sequences = aggregate_by(
        chunks, ["sequence_id"], parts=sorted_chunks_sql, n_tokens="sum(length)"
    )
    concat_ids_sql = "aggregate(parts, X'', (head, part) -> concat(head, part.ids))"
    padded_length_sql = f"IF(bit_count(n_tokens) = 1, n_tokens, {length:d})"
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    return project(
        sequences,
        "sequence_id",
        "n_tokens",
        ids=f"rpad({concat_ids_sql}, int({padded_length_sql} * {ID_TYPE.itemsize}), X'{pad_hex}')",
        boundaries="""transform(parts, part -> struct(
            part.offset AS offset, part.doc_id AS doc_id, part.start AS start, part.length AS length
        ))""",
    )


def _encode_and_concatenate(
    batches: Iterator[pa.RecordBatch], encoder: SegmentEncoder, end_id: int
) -> Iterator[dict]:
    batch_offset = 0
    for batch in batches:
        encoded = encoder.encode(batch["text"])
        text_offsets = encoded.offsets.to_numpy()
        ids = np.insert(
            encoded.values.to_numpy().astype(ID_TYPE), text_offsets[1:], end_id
        )
        doc_offsets = text_offsets + np.arange(len(text_offsets))
        yield {
            "doc_id": batch["doc_id"],
            "doc_tokens": np.diff(doc_offsets),
            "local_start": batch_offset + doc_offsets[:-1],
            "ids": to_binary_array(doc_offsets * ID_TYPE.itemsize, ids),
        }
        batch_offset += len(ids)


def _compute_partition_offsets(token_stream: DataFrame) -> DataFrame:
    """Return each partition's global token offset, with one row per first-pass task."""
    totals = (
        aggregate_by(token_stream, ["part"], tokens="sum(doc_tokens)")
        .toArrow()
        .sort_by("part")
    )
    token_counts = totals["tokens"].to_numpy()
    offsets = pa.table(
        {"part": totals["part"], "part_start": np.cumsum(token_counts) - token_counts}
    )
    return token_stream.sparkSession.createDataFrame(offsets)
