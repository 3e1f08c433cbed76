"""Incremental file ingestion with exactly-once micro-batch processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rollbook.operators.frames import create_literal_df
from rollbook.plans.run import Run
from rollbook.sources.schemas import get_schema_ddl
from rollbook.streaming.layers import LayeredTable

_BEFORE_FIRST_BATCH = -1


def process_new_files(
    run: Run,
    source: str,
    target: LayeredTable,
    process_batch: Callable[[Run, DataFrame, int], None],
    landing_dir: str | None = None,
) -> DataFrame:
    """Process the files that arrived since the last call and return the rows of ``target``.

    Each micro-batch reads at most ``files_per_batch`` files. The checkpoint is stored with the
    target table, so the next call resumes from it after a stop or failure.

    Args:
        run: The run context, whose warehouse contains the target table.
        source: Name of the staging table that defines the input schema.
        target: The table that ``process_batch`` writes to.
        process_batch: Callback that takes the run, a micro-batch and its batch ID.
        landing_dir: Directory to watch for Parquet files. Defaults to reading the staging table.
            Either way, each file is read only once, so new rows must arrive in new files.
    """
    # Unlike a plain path, a glob pattern can match a single file as well as a directory.
    input_path = landing_dir or (run.staging.root / f"{source}[.]parquet").path
    query = (
        run.spark.readStream.schema(get_schema_ddl(source))
        .option("maxFilesPerTrigger", run.settings.files_per_batch)
        # By default, Spark skips files more than a week older than the newest file it has seen.
        .option("maxFileAge", "36500d")
        .parquet(input_path)
        .writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(run, batch_df, batch_id)
        )
        .option(
            "checkpointLocation",
            (run.warehouse.root / target.table.name / "_stream").path,
        )
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if run.warehouse.find(target.table) is None:
        # Spark triggers no batch without input files, so create the table from an empty batch.
        process_batch(
            run,
            create_literal_df(run.spark, [], get_schema_ddl(source)),
            _BEFORE_FIRST_BATCH,
        )
    return target.read(run.warehouse)
