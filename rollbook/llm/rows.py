"""Shared helpers for reading documents, identifying rows and materializing intermediate tables."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.frames import project
from rollbook.session import (
    estimate_input_bytes,
    materialize,
    set_shuffle_partitions,
    apply_runtime_defaults,
)

# Normalizes text for Python tasks: null becomes an empty string and invalid UTF-8 becomes U+FFFD.
TEXT_SQL = "make_valid_utf8(coalesce(string(text), ''))"

# Identifies and orders documents even with duplicate or null ids. Null ids sort last.
DOCUMENT_KEY = "struct(doc_id IS NULL AS unnamed, bigint(doc_id) AS doc_id, xxhash64(text) AS digest)"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a normalized, non-null ``text``."""
    return project(docs, doc_id="bigint(doc_id)", text=TEXT_SQL)


def sample_texts(docs: DataFrame, n_rows: int) -> DataFrame:
    """Sample about ``n_rows`` texts by a hash, returned as ``lot``, independent of partitioning."""
    fraction = n_rows / max(docs.count(), 1)
    hashed_df = project(
        select_texts(docs),
        "text",
        lot="pmod(xxhash64(doc_id, text), 1000000000000) / 1e12",
    )
    return hashed_df.filter(f"lot < {fraction:.15e}")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def tune_shuffle_partitions(df: DataFrame) -> None:
    """Set the shuffle partition count from the size of ``df``, unless explicitly configured."""
    set_shuffle_partitions(df.sparkSession, estimate_input_bytes(df))


def save(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory so it survives executor loss.

    Upstream shuffle files are no longer needed, so Spark removes them immediately unless the
    session is configured otherwise. The table persists until it is passed to
    ``rollbook.session.drop_materialized`` or the application ends.
    """
    spark = df.sparkSession
    apply_runtime_defaults(spark)
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        return materialize(df)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
