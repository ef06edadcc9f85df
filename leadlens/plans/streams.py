"""Runnable forms of the streaming jobs: process everything available, then read the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.config import APRIL_2017
from leadlens.session import run_path
from leadlens.streaming import feed, features, kpis, sessions


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs maintained by a checkpointed stream over the session rows."""
    state = run_path(spark, "stream_daily_kpis")
    query = kpis.start_daily_kpis(spark, f"{data_dir}/ga_sessions.parquet", f"{state}/state", f"{state}/checkpoint")
    query.awaitTermination()
    return kpis.read_daily_kpis(spark, f"{state}/state")


def stream_visitor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """April 2017 visitor features upserted by a checkpointed stream."""
    state = run_path(spark, "stream_visitor_features")
    query = features.start_visitor_features(
        spark, f"{data_dir}/ga_sessions.parquet", f"{state}/state", f"{state}/checkpoint", APRIL_2017
    )
    query.awaitTermination()
    return features.read_visitor_features(spark, f"{state}/state")


def stream_conversion_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversion feed appended by a checkpointed stream over scored batches."""
    state = run_path(spark, "stream_conversion_feed")
    query = feed.start_conversion_feed(
        spark, f"{data_dir}/scored_visitors.parquet", f"{state}/out", f"{state}/checkpoint"
    )
    query.awaitTermination()
    return feed.read_feed(spark, f"{state}/out")


def live_event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors' sessions maintained by a checkpointed stream over the event log."""
    state = run_path(spark, "live_event_sessions")
    query = sessions.start_event_sessions(spark, f"{data_dir}/events.parquet", f"{state}/state", f"{state}/checkpoint")
    query.awaitTermination()
    return sessions.read_event_sessions(spark, f"{state}/state")
