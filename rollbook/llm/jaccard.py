"""Exact clustering of near-duplicate documents by the Jaccard similarity of their word shingles.

Two steps prune the corpus before ``fragment_join`` runs, and neither loses a matching pair. First,
a document is excluded if it has more shingles unique to it than a similar pair may differ by.
Second, the remaining documents are deduplicated to one representative per distinct shingle set.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import to_list_array, map_batches
from rollbook.llm.fragment_join import find_similar_components
from rollbook.llm.rows import (
    DOCUMENT_KEY,
    TEXT_SQL,
    tune_shuffle_partitions,
    save,
    unique_column_name,
    select_texts,
)
from rollbook.llm.shingles import fingerprint, shingle_sets, signature
from rollbook.operators.frames import project, union_by_name, aggregate_by

# To prove that a document is isolated, it is enough to sample a fraction of the hash range slightly
# larger than the fraction by which similar sets may differ. This is the extra margin.
_PRUNING_MARGIN = Fraction(1, 10)


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id).

    Each document is represented by its set of ``width``-word shingles; a shorter document is a
    single shingle. Text is split on ASCII whitespace, with A-Z lowercased. Two documents are
    connected if their Jaccard similarity is at least ``threshold``. Shingles are compared by their
    64-bit hashes.

    Null, empty and blank texts have no shingles and match nothing. Long texts are not truncated.
    Rows are compared individually, even if they are duplicates or share an id. Rows with a null id
    are matched normally, and ``component_id`` is null if all ids in the component are null. Other
    columns are ignored, and empty input returns no rows.
    """
    isolated, clustered = _cluster_documents(docs, width, threshold)
    return union_by_name(
        [
            project(isolated, "doc_id", n_shingles="size", component_id="doc_id"),
            project(
                clustered,
                "document.doc_id",
                n_shingles="size",
                component_id="first.doc_id",
            ),
        ]
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per component of ``jaccard_components``, preserving all columns.

    The row with the smallest id is kept, with ties broken by smallest text hash. Rows with the
    same id and text are deduplicated.
    """
    _, clustered = _cluster_documents(docs, width, threshold)
    key_col = unique_column_name(docs, "document")
    keyed_docs = docs.withColumn(key_col, F.expr(DOCUMENT_KEY))
    duplicate_stats = aggregate_by(
        clustered, ["document"], beaten="any(document <> first)", rows="count(*)"
    )
    duplicate_keys = save(
        duplicate_stats.filter("beaten OR rows > 1").withColumnRenamed(
            "document", key_col
        )
    )
    deduplicated = keyed_docs.join(
        duplicate_keys.hint("shuffle_hash"), key_col, "left_anti"
    )
    # Dropping exact duplicates requires a sort, so restrict it to the affected rows.
    repeated_keys = duplicate_keys.filter("NOT beaten")
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(repeated_keys, key_col, "left_semi").dropDuplicates(
                [key_col]
            )
        )
    return deduplicated.drop(key_col)


def _cluster_documents(
    docs: DataFrame, width: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return isolated documents, and the rest with their component representative (``first``)."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1."
        )
    tune_shuffle_partitions(docs)
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    isolated = save(_find_isolated_documents(docs, width, ratio))
    keyed_docs = project(
        docs, doc_id="bigint(doc_id)", document=DOCUMENT_KEY, text=TEXT_SQL
    )
    # The isolated set grows with the corpus, so don't broadcast. A hash join avoids sorting texts.
    candidates = keyed_docs.join(
        isolated.hint("shuffle_hash"), "doc_id", "left_anti"
    ).drop("doc_id")
    shingled = map_batches(
        candidates,
        lambda batch: _describe_sets(batch, width),
        f"""document {candidates.schema["document"].dataType.simpleString()}, size long,
        fingerprint binary, signature array<long>, shingles array<long>""",
    )
    rows = save(project(shingled, "*", row="monotonically_increasing_id()"))

    non_empty = rows.filter("size > 0")
    distinct_sets = save(
        aggregate_by(
            non_empty, ["fingerprint"], set_id="min(row)", first="min(document)"
        )
    )
    sets = project(non_empty, "size", "signature", "shingles", set_id="row")
    components = find_similar_components(
        save(sets.join(distinct_sets, "set_id", "left_semi")), ratio
    )
    set_components = save(distinct_sets.join(components, "set_id"))
    representatives = save(
        aggregate_by(set_components, ["component"], first="min(first)")
    )
    clustered = non_empty.join(
        set_components.drop("first").join(representatives, "component"), "fingerprint"
    )
    blank_docs = project(rows.filter("size = 0"), "document", "size", first="document")
    return isolated, union_by_name([blank_docs, clustered.select(*blank_docs.columns)])


def _find_isolated_documents(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the ``doc_id`` and ``size`` of documents that provably have no near-duplicate."""
    max_hash = int(min(1 - threshold + _PRUNING_MARGIN, 1) * (2**64 - 1)) - 2**63

    def sample_shingles(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], width)
        samples = [
            shingles[: shingles.searchsorted(max_hash, "right")] for shingles in sets
        ]
        return {
            "doc_id": batch["doc_id"],
            "size": list(map(len, sets)),
            "low": _to_list_array(samples),
        }

    sets = map_batches(
        select_texts(docs), sample_shingles, "doc_id long, size long, low array<long>"
    )
    shingle_counts = aggregate_by(
        project(sets, "doc_id", "size", shingle="explode(low)"),
        ["shingle"],
        holders="count(*)",
        doc_id="min(doc_id)",
        size="min(size)",
    )
    unique_counts = aggregate_by(
        shingle_counts.filter("holders = 1"), ["doc_id", "size"], unique="count(*)"
    )
    numerator, denominator = threshold.as_integer_ratio()
    isolated = unique_counts.filter(
        f"(size - unique) * {denominator} < size * {numerator}"
    )
    # The bound applies to a single text, so it is only valid for ids that occur exactly once.
    id_counts = aggregate_by(
        project(docs, doc_id="bigint(doc_id)"), ["doc_id"], uses="count(*)"
    )
    return isolated.join(id_counts.filter("uses = 1"), "doc_id").select(
        "doc_id", "size"
    )


def _describe_sets(batch: pa.RecordBatch, width: int) -> dict:
    sets = shingle_sets(batch["text"], width)
    return {
        "document": batch["document"],
        "size": list(map(len, sets)),
        "fingerprint": list(map(fingerprint, sets)),
        "signature": _to_list_array(list(map(signature, sets))),
        "shingles": _to_list_array(sets),
    }


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate([np.zeros(0, np.int64), *arrays]), list(map(len, arrays))
    )
