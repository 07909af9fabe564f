"""Shared pieces of the streaming jobs: sources, exactly-once batch writes, run-to-completion.

Every streaming job keeps its progress in a checkpoint folder, so a stopped
job resumes where it left off. Sinks written from ``foreachBatch`` write each
micro-batch into its own ``batch_id=<n>`` partition with dynamic partition
overwrite: a batch that is replayed after a failure replaces its own earlier
output instead of adding to it, which makes the sinks exactly-once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from frameops.sources.tables import with_utc_instants


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def stream_path(path: str) -> str:
    """``path`` as a pattern that only it matches: the file stream source lists plain paths as
    folders, but takes what a pattern matches, be it a folder or a single file."""
    folder, name = os.path.split(path.rstrip("/"))
    return os.path.join(folder, f"[{name[0]}]{name[1:]}")


def parquet_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read Parquet files as a stream; the schema is taken from the files present now."""
    schema: StructType = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_utc_instants(reader.parquet(stream_path(path)))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into ``path/batch_id=<batch_id>``, replacing any earlier attempt."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read everything written by ``write_batch``; a sink that nothing was written to yet reads as empty."""
    schema = f"{schema}, batch_id bigint"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, unless the session names a state store itself.

    Keys to de-duplicate by are never dropped, so their state outgrows an executor's heap.
    """
    if STATE_STORE in spark.conf.getAll:
        yield
        return
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def run_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` sink; with ``available_now`` process all
    input present now and return once done."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
