"""Queries that run each operator on a corpus directory and return a flat report.

The directory contains ``documents.parquet`` and ``embeddings.parquet``. Vocabulary files are read
from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.literals import literals
from rollbook.llm.byte_bpe import ByteBpeEncoder
from rollbook.llm.embedding_dedup import find_near_duplicates
from rollbook.llm.hard_negatives import mine_hard_negatives
from rollbook.llm.jaccard import jaccard_components
from rollbook.llm.language_model import score_corpus
from rollbook.llm.licenses import LICENSE_NAMES, scan_licenses
from rollbook.llm.line_dedup import remove_common_blocks
from rollbook.llm.packing import pack_documents
from rollbook.llm.pii import pseudonymize
from rollbook.llm.quality_classifier import classify_quality
from rollbook.llm.quality_rules import apply_rules
from rollbook.llm.rows import read_table
from rollbook.llm.sentence_pieces import round_trip
from rollbook.llm.sharding import Shard, ShardTree, assign_slots
from rollbook.operators.frames import project

PSEUDONYM_KEY_SETTING = "spark.rollbook.pseudonyms.secret"

_DEMO_KEY = "rollbook trial key"
_END_ID = 1
_HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 7 = 2, false)"
_SIXTEEN_SHARDS = ShardTree.regular(regions=2, racks_per_region=2, shards_per_rack=4)

_log = logging.getLogger(__name__)


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the licenses mentioned in each document.

    The ``base`` columns, ``first_word`` and ``last_word`` cover only exact matches of the MIT,
    Apache and GNU license names. ``labels`` also includes all other notices, and ``score`` is the
    similarity of the best match.
    """
    names = literals(notice.phrase for notice in LICENSE_NAMES)
    is_exact_match = f"notice.phrase IN ({names}) AND notice.edits = 0"
    scanned_df = scan_licenses(_read_documents(spark, corpus_dir))
    return project(
        project(scanned_df, "*", base=f"filter(notices, notice -> {is_exact_match})"),
        "doc_id",
        "n_words",
        n_base="bigint(size(base))",
        first_word="array_min(base.first_word)",
        last_word="array_max(base.first_word)",
        base_labels=_join_distinct_sql("base.label"),
        labels=_join_distinct_sql("notices.label"),
        score="coalesce(array_max(notices.similarity), 0D)",
        spans="to_json(notices)",
    )


def pii_pseudonyms(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each pseudonymized text with the number and kinds of PII values replaced."""
    return project(
        pseudonymize(_read_documents(spark, corpus_dir), get_pseudonym_key(spark)),
        "doc_id",
        "text",
        n_replaced="bigint(size(pseudonyms))",
        kinds=_join_distinct_sql("pseudonyms.kind"),
    )


def quality_classifier(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag from a weakly supervised scorer."""
    return classify_quality(_read_documents(spark, corpus_dir)).select(
        "doc_id", "quality", "kept"
    )


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and report the lines removed."""
    return remove_common_blocks(_read_documents(spark, corpus_dir))


def quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return basic counts for each text and whether it passes all quality rules.

    ``base_failed`` flags texts that are too short or too repetitive, regardless of other rules.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return project(
        apply_rules(_read_documents(spark, corpus_dir), counts=counts),
        "doc_id",
        *counts,
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed",
        "kept",
    )


def sentence_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each text's SentencePiece token count and hashes of its token ids and decoded text."""
    model_file = _get_vocabulary_path(tokenizer_dir, "piece_bpe_32k.model")
    return project(
        round_trip(_read_documents(spark, corpus_dir), model_file),
        "doc_id",
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(btrim(to_json(ids), '[]'), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def lm_scoring(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each text's log10 probability under a class bigram model trained on 6/7 of the corpus.

    ``base_score`` is a baseline from an add-one smoothed unigram model trained on the same texts.
    """
    model, scores_df = score_corpus(
        _read_documents(spark, corpus_dir), held_out=_HOLDOUT_CONDITION
    )
    return project(
        scores_df,
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def packing(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    return pack_with_checksums(_read_documents(spark, corpus_dir), tokenizer_dir).drop(
        "ids"
    )


def embedding_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find connected components of embeddings with cosine similarity >= 0.95."""
    return find_near_duplicates(
        read_table(spark, corpus_dir, "embeddings"), min_cosine=0.95
    )


def jaccard_join(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    return jaccard_components(
        _read_documents(spark, corpus_dir), width=3, threshold=0.9
    )


def hard_negatives(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Mine three hard negatives from all rows for each of five positives per anchor.

    Every 50th embedding is an anchor. To simulate label noise, every seventh row's label is
    incremented modulo 10.
    """
    noisy_label = "IF(vec_id % 7 = 0, (bigint(label) + 1) % 10, label) AS label"
    df = project(
        read_table(spark, corpus_dir, "embeddings"), "vec_id", "embedding", noisy_label
    )
    return mine_hard_negatives(df, anchors="vec_id % 50 = 0")


def sharding(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard and slot across 16 shards, and its shard after adding a 17th.

    ``law`` is the sharding strategy: assignment depends only on the key. ``size`` is the text
    length in bytes plus one separator.
    """
    expanded_tree = _SIXTEEN_SHARDS.expanded([Shard(16, "region-0", "rack-0")])
    sized_df = project(
        _read_documents(spark, corpus_dir),
        "*",
        size="coalesce(octet_length(text), 0) + 1L",
        text_crc32="crc32(coalesce(text, ''))",
    )
    return project(
        assign_slots(sized_df, _SIXTEEN_SHARDS),
        "doc_id",
        "size",
        "text_crc32",
        "'key' AS law",
        "shard",
        "slot",
        f"{expanded_tree.leaf('bigint(doc_id)')}.shard AS grown_shard",
        "region",
        "rack",
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` with byte-level BPE, pack them and add a checksum of each chunk's ids."""
    tokenizer_file = _get_vocabulary_path(tokenizer_dir, "byte_bpe_50k.json")
    return project(
        pack_documents(
            docs, ByteBpeEncoder(docs.sparkSession, tokenizer_file), _END_ID
        ),
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, falling back to a public demo key if unset."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        _log.warning(
            "%s is not set; anyone can reverse these pseudonyms.", PSEUDONYM_KEY_SETTING
        )
    return key or _DEMO_KEY


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents").select("doc_id", "text")


def _get_vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _join_distinct_sql(values: str) -> str:
    return f"array_join(sort_array(array_distinct({values})), ',')"
