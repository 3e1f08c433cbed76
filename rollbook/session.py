"""Spark session configuration, shared scratch storage and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.folders import Folder

Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8

# The largest shuffles are a few times the compressed size of the entire staging folder.
_STAGED_BYTES_PER_PARTITION = 32 * 2**20
_MAX_SHUFFLE_PARTITIONS = 200_000
# Records the auto-tuned partition count so that later runs do not mistake it for a user setting.
_AUTO_SHUFFLE_PARTITIONS_KEY = "spark.rollbook.shuffle.partitions"
_INPUT_BYTES_PER_FILE = 8 * 2**20
# Readers and writers buffer a whole row group in memory, and a few large rows can fill one.
_SCRATCH_WRITE_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 2,
}
# Sentinel that Spark reports for a source of unknown size.
_UNKNOWN_SIZE = 2**63 - 1

_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()

_RUNTIME_DEFAULTS = {
    # Fact loads chain joins on the same key. AQE splits a skewed partition in such a chain only if
    # it is allowed to add a shuffle afterwards.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With few shuffle partitions, a key with a third of all rows stays below Spark's factor of 5.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Rows compress to about 20 bytes, so even a small file or shuffle benefits from several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM does not JIT-compile larger methods, which whole-stage codegen emits for wide facts.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most of their stages, but Spark caches only 100 compiled classes by default.
    "spark.sql.codegen.cache.maxEntries": "5000",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Start a session for warehouse jobs. Under ``spark-submit``, leave ``master`` unset."""
    builder = SparkSession.builder.appName("rollbook")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(config or {})}).getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply the Spark settings that the jobs rely on, without overriding existing values."""
    for key, value in _RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def set_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Scale the shuffle partition count to a job's input size, unless the user has set it."""
    partitions_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(partitions_key, None) in (
        None,
        spark.conf.get(_AUTO_SHUFFLE_PARTITIONS_KEY, None),
    ):
        num_partitions = min(
            stored_bytes // _STAGED_BYTES_PER_PARTITION, _MAX_SHUFFLE_PARTITIONS
        )
        for key in (_AUTO_SHUFFLE_PARTITIONS_KEY, partitions_key):
            spark.conf.set(
                key, max(num_partitions, spark.sparkContext.defaultParallelism)
            )


def scratch_folder(spark: SparkSession) -> Folder:
    """Create a temporary folder that all executors can access and that is deleted on exit.

    The folder is created under ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.gettempdir()
    folder = Folder(spark, shared_dir) / f"rollbook-{uuid.uuid4().hex}"
    folder.make_temporary()
    return folder


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently so that they share the cluster, and return their results.

    Every step is attempted; the first failure is raised after all have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to scratch storage so that it is computed once and survives executor loss.

    Shuffles are sized for a job's largest step. To keep smaller steps from wasting time on nearly
    empty files, the output file count scales with the estimated input size of ``rows``.
    """
    spark = rows.sparkSession
    num_files = max(
        estimate_input_bytes(rows) // _INPUT_BYTES_PER_FILE,
        spark.sparkContext.defaultParallelism,
    )
    folder = scratch_folder(spark)
    path = (folder / "rows").path
    rows.coalesce(min(num_files, 2**31 - 1)).write.options(
        **_SCRATCH_WRITE_OPTIONS
    ).parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _materialized_folders[materialized] = folder
    return materialized


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files backing ``materialize`` results. The tables must not be read afterwards."""
    for table in tables:
        _materialized_folders.pop(table).remove_temporary()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the input size of ``rows`` from plan statistics, skipping sources of unknown size."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(sources.apply(i).computeStats().sizeInBytes())
        for i in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)
