"""Scoring over a flat event log: sessionize, then run the flagship scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators.sessionize import sessionize
from leadlens.plans.scoring import SCORED_COLUMNS, score_audience
from leadlens.session import run_path
from leadlens.sources.readers import read_table
from leadlens.sources.tables import store


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested sessions of the scoring schema, split at gaps over 30 minutes."""
    return sessionize(read_table(spark, data_dir, "events"))


def score_event_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship scoring over every session built from the event log."""
    sessions = store(sessionize(read_table(spark, data_dir, "events")), run_path(spark, "event_sessions"))
    return score_audience(sessions).select(*SCORED_COLUMNS)
