"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a landing folder or a glob.

    A single file is turned into a glob that matches exactly that file,
    because the source lists a folder or a pattern, not a plain file.
    """
    stripped = path.rstrip("/")
    name = stripped.rsplit("/", 1)[-1]
    if "." in name and not any(ch in name for ch in "*?[{"):
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(stream_path(path))


def write_batch_partition(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write a micro-batch's rows under ``batch_id``; a replay replaces the same partitions."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def run(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``handle`` on every micro-batch with a checkpoint at ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table, or an empty frame of ``schema`` before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def with_batch_id(schema: T.StructType) -> T.StructType:
    """The schema of a table written by :func:`write_batch_partition`."""
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
