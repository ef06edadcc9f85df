"""The flagship scoring job and the audiences built from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.config import APRIL_2017, EXPORT, FULL, TIERS, DateRange, ScoringModel, Tier
from leadlens.functions import round_half_away
from leadlens.operators.features import visitor_features
from leadlens.operators.ranking import assign_deciles, select_top_deciles, tier_of, tile_at, tile_starts
from leadlens.operators.scoring import score
from leadlens.plans.features import computed_from, stored_features
from leadlens.session import run_path, table_path
from leadlens.sources.tables import store, stored_once

SCORED_COLUMNS = (
    "fullVisitorId",
    "session_count",
    "total_pageviews",
    "total_minutes_on_site",
    "unique_products_viewed",
    "product_detail_views",
    "add_to_cart_events",
    "checkout_initiations",
    "raw_score",
    "propensity_score",
    "score_decile",
    "activation_tier",
    "last_visit_unixts",
)


def propensity(raw: str = "raw_score", lo: str = "group_min", hi: str = "group_max"):
    """``round(100 * (raw - min) / (max - min), 2)``, NULL when every score is equal."""
    spread = F.nullif(F.col(hi) - F.col(lo), F.lit(0.0))
    return round_half_away(F.lit(100.0) * (F.col(raw) - F.col(lo)) / spread, 2)


def rank_scored(
    scored: DataFrame,
    by: Sequence[str] = (),
    tiers: Sequence[Tier] = TIERS,
    ranges: int | None = None,
) -> DataFrame:
    """Deciles, tiers and the 0-100 propensity of scored rows, per ``by`` group."""
    ranked = assign_deciles(scored, "raw_score", "fullVisitorId", by=by, ranges=ranges)
    return ranked.withColumn("propensity_score", propensity()).withColumn(
        "activation_tier", tier_of(F.col("score_decile"), tiers)
    )


def rank_stored(scored: DataFrame, by: Sequence[str] = ("as_of",), tiers: Sequence[Tier] = TIERS) -> DataFrame:
    """As :func:`rank_scored`, for a stored table with many rows in each of a few groups: no row is moved."""
    decile = tile_at(F.col("raw_score"), F.col("fullVisitorId"), F.col("tile_starts"))
    ranked = scored.join(F.broadcast(tile_starts(scored, by=by)), list(by)).withColumn("score_decile", decile)
    return ranked.withColumn("propensity_score", propensity()).withColumn(
        "activation_tier", tier_of(F.col("score_decile"), tiers)
    )


def score_audience(
    sessions: DataFrame,
    model: ScoringModel = FULL,
    tiers: Sequence[Tier] = TIERS,
    ranges: int | None = None,
) -> DataFrame:
    """Score, scale, rank and tier every non-buying visitor of ``sessions``."""
    return rank_audience(visitor_features(sessions), model, tiers, ranges)


def rank_audience(
    features: DataFrame,
    model: ScoringModel = FULL,
    tiers: Sequence[Tier] = TIERS,
    ranges: int | None = None,
) -> DataFrame:
    """Score, scale, rank and tier every non-buyer of a feature table.

    Returns the scored-visitor columns plus ``raw_score_exact``, the unrounded
    score that ranks and ties are decided on.
    """
    scored = score(features, model)
    ranked = rank_scored(scored, tiers=tiers, ranges=ranges)
    return ranked.select(
        "fullVisitorId",
        "session_count",
        "total_pageviews",
        round_half_away(F.col("total_time_on_site_sec") / F.lit(60.0), 2).alias("total_minutes_on_site"),
        "unique_products_viewed",
        "product_detail_views",
        "add_to_cart_events",
        "checkout_initiations",
        round_half_away("raw_score", 2).alias("raw_score"),
        "propensity_score",
        "score_decile",
        "activation_tier",
        "last_visit_unixts",
        F.col("raw_score").alias("raw_score_exact"),
    )


def raw_scores(
    spark: SparkSession, data_dir: str, window: DateRange = APRIL_2017, model: ScoringModel = FULL
) -> DataFrame:
    """Features and unrounded raw score of every scored visitor of the window, not ranked."""
    return score(stored_features(spark, data_dir, window), model)


def stored_audience(
    spark: SparkSession,
    data_dir: str,
    window: DateRange = APRIL_2017,
    model: ScoringModel = FULL,
) -> DataFrame:
    """The scored audience of the window; stored by the first job that needs it, read by all others."""
    path = table_path(spark, "scored_audience", computed_from(spark, data_dir, window, model))
    return stored_once(spark, path, lambda: rank_audience(stored_features(spark, data_dir, window), model))


def top_scored(audience: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` highest propensities; ties by unrounded score, then visitor id."""
    return audience.orderBy(
        F.col("propensity_score").desc_nulls_last(),
        F.col("raw_score_exact").desc(),
        F.col("fullVisitorId").asc(),
    ).limit(k)


def export_audience_of(sessions: DataFrame, ranges: int | None = None) -> DataFrame:
    """Top two deciles under the export formula, with the last visit as a UTC instant."""
    return _top_deciles(visitor_features(sessions), ranges)


def _top_deciles(features: DataFrame, ranges: int | None = None) -> DataFrame:
    scored = score(features, EXPORT)
    ranked = rank_scored(scored, ranges=ranges)
    return select_top_deciles(ranked, 9).select(
        "fullVisitorId",
        "propensity_score",
        F.timestamp_seconds("last_visit_unixts").alias("last_visit_timestamp"),
        "activation_tier",
    )


# Runnable forms over a data folder.


def score_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: April 2017 non-buyers scored with the full model, ranked and tiered."""
    return stored_audience(spark, data_dir).select(*SCORED_COLUMNS)


def top_scored_visitors(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """The ``k`` best-scored visitors, ranked after scoring the whole population."""
    return top_scored(stored_audience(spark, data_dir), k).select(*SCORED_COLUMNS)


def export_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier 1 of April 2017 under the export formula, for offline conversion import."""
    return store(_top_deciles(stored_features(spark, data_dir)), run_path(spark, "export_audience"))
