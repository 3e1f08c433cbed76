"""End-to-end pipeline tests on a corpus that exercises every stage."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rollbook.llm.packing import ID_TYPE
from rollbook.llm.rows import read_table, save
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus,
    make_documents_df,
    generate_text,
    table,
)
from tests.llm.test_quality import junk
from tests.llm.test_tokens import BYTES, byte_ids
from tests.staged import to_multiset

# The card number is synthetic test data.
CARD_NUMBER = "4111111111111111"
CLEAN_DOCUMENTS = {
    doc_id: f"{generate_text(90, doc_id)}\n{generate_text(30, 100 + doc_id)}"
    for doc_id in range(40)
}
ROWS = [
    *CLEAN_DOCUMENTS.items(),
    *((100 + seed, junk(seed)) for seed in range(12)),
    (112, None),
    (113, ""),
    (200, CLEAN_DOCUMENTS[0]),
    (201, f"{generate_text(30, 101)}\n{generate_text(50, 500)}"),
    (300, generate_text(20_000, 600)),
    (301, generate_text(19_990, 600)),
    (2, CLEAN_DOCUMENTS[2]),
    (None, f"{generate_text(50, 700)} {CARD_NUMBER}"),
]


def test_each_stage_produces_expected_output(spark, tmp_path):
    extra_columns = dict.fromkeys(
        ["quality", "removed", "document", "pseudonyms", "a.b c"], "mine"
    )
    docs_table = table(ROWS, lang=None, **extra_columns)
    n_chars = pc.utf8_length(docs_table["text"]).cast(pa.int64())
    pq.write_table(
        docs_table.append_column("n_chars", n_chars), tmp_path / "documents.parquet"
    )
    docs_df = read_table(spark, str(tmp_path), "documents")
    results = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs_df = save(stage(spark, docs_df, str(tmp_path)))
        results.append(docs_df.collect())
        assert name == "packing" or docs_df.dtypes == input_dtypes

    doc_ids = [
        sorted(row.doc_id for row in rows if row.doc_id is not None) for rows in results
    ]
    assert doc_ids[0] == sorted([*CLEAN_DOCUMENTS, 2, 200, 201, 300, 301])
    assert doc_ids[1] == sorted([*CLEAN_DOCUMENTS, 2, 201, 300, 301])
    assert doc_ids[2] == doc_ids[3] == [*CLEAN_DOCUMENTS, 201, 300]
    texts = {row.doc_id: row.text for row in results[3]}
    assert CLEAN_DOCUMENTS.items() <= texts.items() and texts[201] == generate_text(
        50, 500
    )
    assert (
        texts[None].startswith(generate_text(50, 700))
        and CARD_NUMBER not in texts[None]
    )
    for row in results[3]:
        assert row.n_chars == len(row.text) and {
            row[name] for name in extra_columns
        } == {"mine"}
        doc_chunks = sorted(
            (chunk.start, chunk.ids)
            for chunk in results[4]
            if chunk.doc_id == row.doc_id
        )
        tokens = np.frombuffer(b"".join(ids for _, ids in doc_chunks), ID_TYPE).tolist()
        assert BYTES.decode(tokens[:-1]) == row.text


@pytest.mark.parametrize("name", ["line_dedup", "jaccard_join", "pii", "packing"])
def test_downstream_stage_in_isolation_preserves_edge_case_texts(spark, tmp_path, name):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, None, "", generate_text(50_000, 1)]),
        (None, None),
        (0, "Same id"),
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_documents_df(spark, rows), str(tmp_path)
    )
    if name == "packing":
        rows = [(doc_id, len(byte_ids(text)) + 1) for doc_id, text in rows]
        result_df = result_df.filter("start = 0").select("doc_id", "doc_tokens")
    assert to_multiset(result_df.collect()) == to_multiset(rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
