"""Change feeds read as streams with their declared schemas, and the sink that
streams append to."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartwright.plans import storage
from cartwright.schema import SCHEMAS


def feed_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of feed ``name`` at ``path``.

    ``path`` is either a folder that receives the feed's files or a single
    Parquet file; a single file is read by watching its folder for that name. The path may lie on any file system
    that Spark reads.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_folder(spark, path) or not path.endswith(".parquet"):
        return reader.parquet(path)
    folder, file_name = os.path.split(path)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def run_to_sink(df: DataFrame, out: str, name: str, partition_by: str | None = None,
                available_now: bool = True) -> str:
    """Append the stream ``df`` to the file sink ``out/name`` (checkpoint in
    ``out/_checkpoints/name``) and, with ``available_now``, wait until all
    arrived input is processed. Returns the sink folder."""
    sink = os.path.join(out, name)
    writer = (
        df.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", os.path.join(out, "_checkpoints", name))
        .option("path", sink)
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.trigger(processingTime="10 seconds").start()
    return sink
