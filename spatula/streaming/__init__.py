"""Structured Streaming jobs: landing ingest, running classification, parcel upserts.

Each job reads its input as a file stream, processes micro-batches with
``foreachBatch`` and writes every batch's output under a path named by the
batch id, so a batch replayed after a failure overwrites its own output and
nothing is counted twice.  Progress lives in the stream checkpoint, so a
restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """``<folder>/<name>.parquet`` as a stream.

    The table may be one file or a folder of files; a glob on the name lets
    the file source use the containing folder as its base in both cases.
    """
    schema = spark.read.parquet(f"{folder}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{name}.parque[t]")


def run_available(query_builder, checkpoint: str) -> None:
    """Start a stream on everything available now and wait until all of it is processed."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
