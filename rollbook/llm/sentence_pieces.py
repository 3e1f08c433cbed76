"""Encode and decode text with a SentencePiece BPE vocabulary.

Adjacent symbols are merged in order of score; see ``pair_agendas``. The ``sentencepiece`` library
provides the vocabulary and normalisation. It also serves as the reference implementation: each
batch validates the token ids and decoded output of every full text against it.
"""

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from rollbook.llm.batches import add_columns, to_list_array
from rollbook.llm.pair_agendas import MergeTable, merge_pairs
from rollbook.llm.rows import TEXT_SQL
from rollbook.llm.segments import SegmentEncoder

_SPACE_MARK = "▁"
_INVALID_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")


class LibraryMismatchError(ValueError):
    """Raised when encoding or decoding differs from ``sentencepiece``, e.g. for a unigram model."""


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text, without BOS or EOS tokens.

    Texts are split at boundaries that no piece can span, and each distinct segment is encoded once.
    Every result is validated against ``sentencepiece``, and a mismatch fails the job.

    Rows are encoded independently, so null or duplicate document ids and duplicate rows pass
    through, and empty input gives empty output. A null or empty text has no token ids. Other
    columns are preserved, but an existing ``ids`` column is overwritten.
    """
    codec = PieceCodec(docs.sparkSession, model_file)
    return add_columns(
        docs, TEXT_SQL, lambda texts: {"ids": codec.encode(texts)}, "ids array<int>"
    )


def decode(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a new or overwritten ``decoded`` column, validated as in ``encode``.

    A null array is treated as empty, null and control ids are skipped, and each invalid UTF-8 byte
    becomes U+FFFD. An out-of-vocabulary id raises an error.
    """
    codec = PieceCodec(df.sparkSession, model_file)
    ids_sql = "CAST(coalesce(array_compact(ids), array()) AS array<int>)"
    return add_columns(
        df, ids_sql, lambda ids: {"decoded": codec.decode(ids)}, "decoded string"
    )


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass through the Python worker."""
    codec = PieceCodec(docs.sparkSession, model_file)

    def encode_and_decode(texts: pa.Array) -> dict:
        ids = codec.encode(texts)
        return {"ids": ids, "decoded": codec.decode(ids)}

    return add_columns(
        docs, TEXT_SQL, encode_and_decode, "ids array<int>, decoded string"
    )


class PieceCodec(SegmentEncoder):
    """Encoder and decoder for Arrow arrays, using a SentencePiece model with byte fallback."""

    def __init__(self, spark: SparkSession, model_file: str) -> None:
        super().__init__(spark)
        self._library = processor = SentencePieceProcessor(
            model_proto=Path(model_file).read_bytes()
        )
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError(f"{model_file} has no byte fallback.")

        piece_ids = range(len(processor))
        self._is_control = np.array(
            [processor.is_control(piece_id) for piece_id in piece_ids]
        )
        special_ids = {
            processor.unk_id(),
            *self._byte_ids,
            *np.flatnonzero(self._is_control),
        }
        self._ids = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in piece_ids
            if piece_id not in special_ids
        }
        self._scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._pairs = MergeTable(self._ids, self._scores)

        bytes_by_id = {
            piece_id: piece.encode() for piece, piece_id in self._ids.items()
        }
        self._is_cut = _find_splittable_byte_pairs(list(bytes_by_id.values()))
        # If encoding adds a prefix space, decoding must strip it from the first piece.
        adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        self._opens_with_space = np.array(
            [
                adds_space and bytes_by_id.get(piece_id, b"").startswith(b" ")
                for piece_id in piece_ids
            ]
        )
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        bytes_by_id[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self._surfaces = pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in piece_ids]
        )

    def cuts(self, data: np.ndarray) -> np.ndarray:
        return 1 + np.flatnonzero(self._is_cut[data[:-1], data[1:]])

    def encode_segments(self, segments: list[str]) -> Iterator[list[int]]:
        for segment, ids in zip(segments, self._pairs.merge_short(segments)):
            yield ids or self._encode_alone(segment)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        raw_texts = texts.to_pylist()
        normalised = [
            self._library.normalize(text).replace(_SPACE_MARK, " ")
            for text in raw_texts
        ]
        ids = super().encode(pa.array(normalised, pa.string()))
        expected = self._library.encode(raw_texts, return_type="numpy", num_threads=1)
        for row, expected_ids in enumerate(expected):
            if not np.array_equal(ids[row].values, expected_ids):
                raise LibraryMismatchError(
                    f"Text {row} of a batch is encoded differently."
                )
        return ids

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. Neither the lists nor the ids may be null."""
        piece_bytes = self._surfaces.take(ids.flatten())
        joined = pc.binary_join(to_list_array(piece_bytes, ids.value_lengths()), b"")
        texts = []
        for row, data in enumerate(joined.to_pylist()):
            row_ids = ids[row].values.to_numpy()
            row_ids = row_ids[~self._is_control[row_ids]]
            texts.append(
                _decode_utf8(
                    data[1:] if self._opens_with_space[row_ids[:1]].any() else data
                )
            )
            if texts[-1] != self._library.decode(row_ids):
                raise LibraryMismatchError(
                    f"Text {row} of a batch is decoded differently."
                )
        return texts

    def _encode_alone(self, segment: str) -> list[int]:
        ids = []
        for symbol in merge_pairs(segment, self._scores):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids


def _find_splittable_byte_pairs(pieces: list[bytes]) -> np.ndarray:
    """Return a 256x256 mask of byte pairs that span a character boundary and occur in no piece."""
    splittable = np.ones((256, 256), bool)
    splittable[:, 0x80:0xC0] = False
    data = np.frombuffer(b"\xff".join(pieces), np.uint8)
    splittable[data[:-1], data[1:]] = False
    return splittable


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
