"""Tests for both tokenizers against their reference libraries, and for sequence packing."""

import os
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rollbook.llm.byte_bpe import ByteBpeEncoder
from rollbook.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from rollbook.llm.pair_agendas import MergeTable, merge_pairs
from rollbook.llm.queries import packing, sentence_pieces
from rollbook.llm.sentence_pieces import (
    LibraryMismatchError,
    PieceCodec,
    decode,
    encode,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus,
    make_documents_df,
    generate_text,
)
from tests.staged import values

SENTENCEPIECE_MODEL_PATH = os.path.join(
    os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
)
BYTE_BPE_MODEL_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = SentencePieceProcessor(model_file=SENTENCEPIECE_MODEL_PATH)
BYTES = Tokenizer.from_file(BYTE_BPE_MODEL_PATH)

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(40_000, 1),
    "ab" * 20_000,
    " " * 100,
    *(generate_text(300, n) for n in range(9)),
]
FRAGMENTS = [*" \n\r\t\x1c\x85  　.,!'()×éªß1▁語", "  ", "the", "'s", "<|endoftext|>"]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join),
    max_size=4,
)


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark, SENTENCEPIECE_MODEL_PATH)


@pytest.fixture(scope="module")
def encoder(spark):
    return ByteBpeEncoder(spark, BYTE_BPE_MODEL_PATH)


def byte_ids(text: str | None) -> list[int]:
    return BYTES.encode(text or "", add_special_tokens=False).ids


def test_merges_highest_scoring_pair_first_with_leftmost_tiebreak():
    assert merge_pairs("abc", {"ab": -2, "bc": -1}) == ["a", "bc"]
    assert merge_pairs("aaa", {"aa": -1}) == ["aa", "a"]
    assert merge_pairs("abcd", {"ab": -3, "bc": -1, "bcd": -2, "abc": -4}) == [
        "a",
        "bcd",
    ]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(TRICKY_TEXTS)
def test_pretokenization_preserves_token_ids(codec, encoder, texts):
    batch = pa.array(["sliced off", *texts])[1:]
    assert codec.encode(batch).to_pylist() == list(map(PIECES.encode, texts))
    assert encoder.encode(batch).to_pylist() == list(map(byte_ids, texts))


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.integers(3, 300) | st.sampled_from([0, 28705, 31999])))
def test_decoding_arbitrary_ids_matches_reference_library(codec, ids):
    assert codec.decode(pa.array([[], [1, *ids, 2]])) == [
        "",
        PIECES.decode([1, *ids, 2]),
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-2, 0)),
    st.lists(st.text("ab", max_size=12), max_size=5),
)
def test_batched_merge_matches_per_segment_merge(merges, segments):
    scores = {"a": 0, "b": 0, **merges}
    vocab = {piece: token_id for token_id, piece in enumerate(scores)}
    expected = [
        [vocab[symbol] for symbol in merge_pairs(segment, scores)]
        for segment in segments
    ]
    assert MergeTable(vocab, scores).merge_short(["abc", *segments, "a" * 65]) == [
        [],
        *expected,
        [],
    ]


def test_cache_eviction_preserves_token_ids(spark, monkeypatch):
    monkeypatch.setattr("rollbook.llm.segments._MAX_REMEMBERED_BYTES", 5000)
    small_cache_encoder = ByteBpeEncoder(spark, BYTE_BPE_MODEL_PATH)
    for text in TEXTS[-9:]:
        assert small_cache_encoder.encode(pa.array([text])).to_pylist() == [
            byte_ids(text)
        ]


def test_detects_incorrect_merge_anywhere_in_batch(spark, monkeypatch):
    def faulty_merge(table, segments, original_merge=MergeTable.merge_short):
        return original_merge(
            table, [" rate" if segment == " rare" else segment for segment in segments]
        )

    monkeypatch.setattr(MergeTable, "merge_short", faulty_merge)
    with pytest.raises(LibraryMismatchError):
        PieceCodec(spark, SENTENCEPIECE_MODEL_PATH).encode(
            pa.array(["a common word", "a rare word"])
        )


def test_raises_on_reference_library_mismatch(spark, monkeypatch):
    monkeypatch.setattr(
        "rollbook.llm.sentence_pieces.merge_pairs", lambda text, scores: list(text)
    )
    with pytest.raises(LibraryMismatchError):
        PieceCodec(spark, SENTENCEPIECE_MODEL_PATH).encode(pa.array(["the" * 30]))


def test_digests_match_reference_library(spark, tmp_path):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(PIECES.decode(ids).encode()).hexdigest(),
        )
        for doc_id, ids in enumerate(PIECES.encode(text or "") for text in TEXTS)
    ]
    assert (
        sorted(
            sentence_pieces(spark, write_corpus(tmp_path, enumerate(TEXTS))).collect()
        )
        == expected
    )


def test_sentencepiece_handles_null_and_duplicate_ids_and_column_collisions(spark):
    docs_df = make_documents_df(
        spark, [(None, "ä b"), (1, "c"), (1, "c"), (2, None)], ids="old", decoded="old"
    )
    decoded_df = decode(
        encode(docs_df, SENTENCEPIECE_MODEL_PATH), SENTENCEPIECE_MODEL_PATH
    )
    assert values(decoded_df, "doc_id", "decoded") == [
        (None, "ä b"),
        (1, "c"),
        (1, "c"),
        (2, ""),
    ]
    assert (
        encode(make_documents_df(spark, []), SENTENCEPIECE_MODEL_PATH).collect() == []
    )
    null_ids_df = spark.sql("SELECT explode(array(NULL, array(NULL, 264))) AS ids")
    assert values(decode(null_ids_df, SENTENCEPIECE_MODEL_PATH), "decoded") == ["", "a"]


def test_chunks_cover_documents_and_sequences_without_gaps_or_overlaps(spark, tmp_path):
    chunks = packing(spark, write_corpus(tmp_path, enumerate(TEXTS))).collect()
    ids_by_doc = [np.array([*byte_ids(text), 1], ID_TYPE) for text in TEXTS]
    global_offset, doc_offsets = 0, [0] * len(TEXTS)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.sequence_id, chunk.offset) == divmod(global_offset, 2048)
        assert 0 < chunk.length <= 2048 - chunk.offset
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(token_ids[chunk.start :][: chunk.length])
        global_offset += chunk.length
        doc_offsets[chunk.doc_id] += chunk.length
    assert doc_offsets == list(map(len, ids_by_doc))


@pytest.mark.parametrize("length, padding", [(5, 2), (7, 0), (9, 0)])
def test_sequences_span_partitions_with_edge_case_rows(spark, encoder, length, padding):
    rows = [(None, "a b c d e f"), (1, "g h"), (1, "g h"), (2, None), (0, "i j k")]
    chunks_df = pack_documents(
        make_documents_df(spark, rows, ids="old", part="old"),
        encoder,
        end_id=1,
        length=length,
    )
    sequences = sorted(assemble_sequences(chunks_df, pad_id=7, length=length).collect())
    expected_ids = [token_id for _, text in rows for token_id in [*byte_ids(text), 1]]
    actual_ids = np.frombuffer(b"".join(row.ids for row in sequences), ID_TYPE)
    assert actual_ids.tolist() == expected_ids + [7] * padding
    assert sequences[0].boundaries[0] == (0, None, 0, min(length, 7))


def test_packing_empty_input_returns_no_rows(spark, encoder):
    assert (
        pack_documents(make_documents_df(spark, []), encoder, end_id=1).collect() == []
    )
