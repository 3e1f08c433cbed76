"""Helpers for building small test corpora. All text is synthetic."""

import random
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rollbook.plain_sql import load_statement

_SYLLABLES = "ba co di fe gu ha ki lo mu ne pa qui ro su te vo wé zü".split()
_STOP_WORDS = "the of and to in is".split()

# Every operator must handle these: null, empty, blank, one word, unusual whitespace, non-Latin.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "Word",
    "  ÀB c d\x1ce \x00 İ K\n\n日本語の文。 🙂🙂 ",
    "▁a▁▁b <s> <|endoftext|> \n <|endoftext|>it's",
]


def words(count: int, seed: int) -> list[str]:
    """Generate ``count`` prose-like words, determined by ``seed``."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(count: int, seed: int) -> str:
    """Generate a single line of ``count`` words."""
    return " ".join(words(count, seed)).capitalize() + "."


def table(rows: Iterable[tuple], **extra) -> pa.Table:
    """Build an Arrow table from (doc_id, text) rows, adding ``extra`` as constant columns."""
    rows = list(rows)
    return pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            **{
                name: pa.array([value] * len(rows), pa.string())
                for name, value in extra.items()
            },
        }
    )


def make_documents_df(spark, rows: Iterable[tuple], **extra) -> DataFrame:
    """Build a documents DataFrame coalesced to two partitions."""
    return spark.createDataFrame(table(rows, **extra)).coalesce(2)


def write_corpus(path, rows: Iterable[tuple], **extra) -> str:
    """Write the rows to ``documents.parquet`` under ``path`` and return the directory."""
    pq.write_table(table(rows, **extra), path / "documents.parquet")
    return str(path)


def run_reference_sql(corpus_dir, name: str) -> list[tuple]:
    """Run the named reference SQL statement on a corpus in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        return connection.sql(load_statement(name)).fetchall()


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
