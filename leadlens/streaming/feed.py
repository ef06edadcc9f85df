"""Scored batches activated as they arrive: feed rows and dead-letter rejects."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadlens import schemas
from leadlens.config import ActivationConfig
from leadlens.operators.activation import conversion_feed, conversion_rejects, route_conversions
from leadlens.schemas import FEED_COLUMNS
from leadlens.streaming.common import read_parquet_or_empty, read_stream, run, with_batch_id, write_batch_partition


def start_conversion_feed(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    config: ActivationConfig = ActivationConfig(),
    available_now: bool = True,
) -> StreamingQuery:
    """Route every arriving scored row once into ``output/feed`` or ``output/rejects``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = route_conversions(batch, config).persist()
        try:
            write_batch_partition(conversion_feed(routed, config), f"{output}/feed", batch_id)
            write_batch_partition(conversion_rejects(routed), f"{output}/rejects", batch_id)
        finally:
            routed.unpersist()

    return run(read_stream(spark, source, schemas.SCORED_VISITORS), handle, checkpoint, available_now)


def _read(spark: SparkSession, path: str, result: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The stored rows of a result; none before any batch had some."""
    columns = result(route_conversions(spark.createDataFrame([], schemas.SCORED_VISITORS))).schema
    return read_parquet_or_empty(spark, path, with_batch_id(columns)).drop("batch_id")


def read_feed(spark: SparkSession, output: str) -> DataFrame:
    return _read(spark, f"{output}/feed", conversion_feed).select(*FEED_COLUMNS)


def read_rejects(spark: SparkSession, output: str) -> DataFrame:
    return _read(spark, f"{output}/rejects", conversion_rejects)
