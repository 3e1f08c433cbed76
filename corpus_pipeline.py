"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All
stages except the last preserve the input columns and update ``n_chars`` when the text changes.
Each stage's output is materialized before the next stage reads it.

The first stage drops null and blank texts; later stages pass them through unchanged. Rows with a
null id are processed normally, and duplicate rows are removed in the third stage. Extra columns
are preserved regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.jaccard import drop_near_duplicates
from rollbook.llm.line_dedup import remove_common_blocks
from rollbook.llm.pii import pseudonymize
from rollbook.llm.quality_classifier import train_scorer
from rollbook.llm.queries import pack_with_checksums, get_pseudonym_key
from rollbook.llm.rows import read_table, save, unique_column_name


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the input documents and drop those that score below 0.5."""
    quality_col = unique_column_name(docs, "quality")
    return (
        train_scorer(docs)
        .score(docs, quality_col)
        .filter(f"{quality_col} >= 0.5")
        .drop(quality_col)
    )


def delete_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks that appear in an earlier document, and drop documents this leaves blank."""
    removed_col = unique_column_name(docs, "removed")
    deduped_df = remove_common_blocks(docs, removed_col).filter(
        rf"{removed_col} = 0 OR text RLIKE '\\S'"
    )
    return _recompute_char_count(deduped_df, f"{removed_col} > 0").drop(removed_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (0.8 Jaccard threshold on five-word shingles), keeping the first."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with format-preserving pseudonyms."""
    report_col = unique_column_name(docs, "pseudonyms")
    pseudonymized_df = pseudonymize(docs, get_pseudonym_key(spark), report=report_col)
    return _recompute_char_count(pseudonymized_df, f"size({report_col}) > 0").drop(
        report_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments packed into 2,048-token sequences."""
    return pack_with_checksums(docs)


def _recompute_char_count(docs: DataFrame, changed_condition: str) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.expr(f"IF({changed_condition}, length(text), n_chars)")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_copied_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir`` and return the packed segments."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs
