"""Apply Python functions to size-limited Arrow batches, and tokenize batches into words."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The result of processing a batch: columns by name, or a list of rows.
Output = Mapping[str, Iterable] | list[Mapping[str, object]]

# Spark's default batch sizes suit narrow rows and are far too large for documents. These settings
# apply unless the session already sets them.
_BATCH_SIZES = {
    # A Python task uses about 20x the size of its input text in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # The Parquet reader buffers each column batch in one array, which it grows by doubling.
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}


def add_columns(
    df: DataFrame, input_expr: str, func: Callable[[pa.Array], Output], schema: str
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to the SQL ``input_expr``."""
    spark_schema, arrow_schema = _prepare_schemas(df, schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(values: pa.Array) -> pa.Array:
        return _to_record_batch(func(values), arrow_schema).to_struct_array()

    result = compute_columns(F.expr(input_expr))
    return df.withColumns({name: result[name] for name in spark_schema.names})


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Output]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    spark_schema, arrow_schema = _prepare_schemas(df, schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(output, arrow_schema) for output in func(batches)
        ),
        spark_schema,
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Output], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame,
    key: str,
    order_by: str,
    func: Callable[[int, Iterator[pa.RecordBatch]], Iterable[Output]],
    schema: str,
) -> DataFrame:
    """Group by the integer column ``key`` and stream each group to ``func`` in sorted batches."""

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            for start, stop in pairwise(
                [0, *np.flatnonzero(np.diff(keys)) + 1, len(keys)]
            ):
                yield int(keys[start]), batch.slice(start, stop - start)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
        for key_value, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(key_value, map(itemgetter(1), group))

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key, order_by), process_groups, schema
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split ``texts`` on ASCII whitespace, lowercasing ASCII letters only.

    Return all words in order, and the word count of each text.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.not_equal(tokens.flatten(), "")
    text_indices = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
    words = tokens.flatten().filter(non_empty).dictionary_encode()
    return words, np.bincount(text_indices, minlength=len(texts))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Iterable[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def flat(lists: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Flatten ``lists`` into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def pack_numbers(numbers: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Like ``to_list_array``, but return binary values, which Spark transfers as opaque bytes."""
    offsets = np.r_[0, np.cumsum(lengths) * numbers.itemsize].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(numbers))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack_numbers(values: pa.BinaryArray, dtype: type) -> np.ndarray:
    """Decode the output of ``pack_numbers`` into a flat NumPy array."""
    return np.frombuffer(concat_values(values)[0].as_buffer(), dtype)


def concat_values(values: pa.Array) -> pa.Array:
    """Concatenate all non-null string or binary ``values`` into a single-element array."""
    non_null = values.drop_null()
    return pc.binary_join(
        to_list_array(non_null, [len(non_null)]), pa.scalar("").cast(values.type)
    )


def serialize_batch(columns: Mapping[str, Iterable] | pa.RecordBatch) -> bytes:
    """Serialize a small batch as a zstd-compressed Arrow IPC stream."""
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(value: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a batch written by ``serialize_batch``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(value.as_buffer(), options=options).read_next_batch()


def _prepare_schemas(df: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    for name, value in _BATCH_SIZES.items():
        if df.sparkSession.conf.get(name, None) is None:
            df.sparkSession.conf.set(name, value)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _to_record_batch(output: Output, arrow_schema: pa.Schema) -> pa.RecordBatch:
    # Workers are reused across tasks, and allocators would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    if isinstance(output, list):
        return pa.RecordBatch.from_pylist(output, arrow_schema)
    return pa.RecordBatch.from_pydict(output, arrow_schema)
