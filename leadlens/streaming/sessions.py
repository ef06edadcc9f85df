"""Sessions kept current from a live event log, late events included.

Each micro-batch stores its events by user bucket, then builds the sessions of the users in it
anew from all of their events. An event that arrives late thus joins the session it belongs to,
moves its start, or closes the gap between two. Sessions are stored per batch; those of a user's
latest batch count, so outdated ones disappear without rewriting anybody else's. A batch that
runs again after a stop replaces its own events and sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlens import schemas
from leadlens.operators.sessionize import sessionize
from leadlens.streaming.common import read_parquet_or_empty, read_stream, run, with_batch_id, write_batch_partition

BUCKETS = 64


def start_event_sessions(
    spark: SparkSession,
    source: str,
    state: str,
    checkpoint: str,
    buckets: int = BUCKETS,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Stream events from ``source`` into ``state/events`` and the sessions of their users into ``state/sessions``."""
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        placed = batch.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).withColumn("bucket", bucket)
        write_batch_partition(placed, f"{state}/events", batch_id, ("bucket",))
        events = read_parquet_or_empty(spark, f"{state}/events", with_batch_id(placed.schema)).where(F.col("batch_id") <= batch_id)
        # The bucket is part of the key so that the scan can skip buckets without a user of this batch.
        users = events.where(F.col("batch_id") == batch_id).select("bucket", "user_id").distinct()
        theirs = events.join(users, ["bucket", "user_id"], "left_semi").drop("bucket", "batch_id")
        write_batch_partition(sessionize(theirs), f"{state}/sessions", batch_id)

    return run(read_stream(spark, source, schemas.EVENTS, max_files), handle, checkpoint, available_now)


def read_event_sessions(spark: SparkSession, state: str) -> DataFrame:
    """The current sessions of every user."""
    stored = read_parquet_or_empty(spark, f"{state}/sessions", with_batch_id(schemas.SCORING_SESSIONS))
    latest = stored.groupBy("fullVisitorId").agg(F.max("batch_id").alias("batch_id"))
    return stored.join(latest, ["fullVisitorId", "batch_id"], "left_semi").select(*schemas.SCORING_SESSIONS.names)
