"""Reports and feed-health monitors over the sessions, scores and ad-platform tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.config import APRIL_2017, SESSION_SPAN
from leadlens.functions import round_half_away
from leadlens.operators import monitoring
from leadlens.operators.ranking import percentile_rank as percentile_of
from leadlens.operators.returning import daily_summaries, returning_between_weeks
from leadlens.plans.features import computed_from
from leadlens.plans.scoring import raw_scores, stored_audience
from leadlens.session import run_path, table_path
from leadlens.sources.readers import read_sessions, read_table
from leadlens.sources.tables import store, stored_once

DECILE_QUANTILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def _sessions(spark: SparkSession, data_dir: str, window=None) -> DataFrame:
    return read_sessions(spark, f"{data_dir}/ga_sessions.parquet", window)


def tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, share and propensity range per tier of the April 2017 scores."""
    return monitoring.tier_profile(stored_audience(spark, data_dir))


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored visitor's percentile position by unrounded raw score."""
    ranked = percentile_of(raw_scores(spark, data_dir).select("fullVisitorId", "raw_score"))
    return ranked.select("fullVisitorId", round_half_away("raw_score", 2).alias("raw_score"), "percentile_rank")


def approx_score_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate decile boundaries of the April 2017 raw scores."""
    return monitoring.score_cutpoints(raw_scores(spark, data_dir), "raw_score", DECILE_QUANTILES)


def signal_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions of April 2017 and how much the Tier 1 leads add to them."""
    return monitoring.signal_multiplier(_sessions(spark, data_dir, APRIL_2017), stored_audience(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions that received rows after their daily run and must be rescored."""
    return monitoring.late_arrivals(_sessions(spark, data_dir))


def session_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day quality counts; rows without a start time go to a quarantine folder."""
    sessions = _sessions(spark, data_dir)
    store(monitoring.unscorable_sessions(sessions), run_path(spark, "quarantine"))
    return monitoring.session_quality(sessions)


def session_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session rows for every date of March and April 2017, flagging empty days."""
    return monitoring.day_coverage(_sessions(spark, data_dir), SESSION_SPAN.start, SESSION_SPAN.end)


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per day and traffic source."""
    return monitoring.approx_daily_visitors(_sessions(spark, data_dir))


def signal_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions per keyword and month against the bidding threshold."""
    return monitoring.signal_density(
        read_table(spark, data_dir, "ad_conversions"), read_table(spark, data_dir, "ad_clicks")
    )


def returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which channels bring visitors who come back, and through which channel they return, for any two weeks.

    A small summary per day and medium is stored once; every period is answered from these.
    """
    path = table_path(spark, "visitor_summaries", computed_from(spark, data_dir))
    summaries = stored_once(spark, path, lambda: daily_summaries(_sessions(spark, data_dir)))
    return returning_between_weeks(summaries)
