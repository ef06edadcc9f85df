"""Audiences for retargeting: products left in carts, and browsers who resemble buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.config import APRIL_2017, TIER_3
from leadlens.operators import carts, similarity
from leadlens.plans.features import stored_features
from leadlens.plans.scoring import stored_audience
from leadlens.schemas import CART_SESSIONS, SCORING_SESSIONS
from leadlens.session import run_path
from leadlens.sources.readers import read_sessions
from leadlens.sources.tables import store


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What visitors left in their carts in April 2017, neither taken out nor bought."""
    return carts.abandoned_carts(read_sessions(spark, f"{data_dir}/ga_sessions.parquet", APRIL_2017, CART_SESSIONS))


def similar_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier 3 browsers of April 2017 whose product interests resemble those of a buyer, for top-of-funnel campaigns."""
    sessions = read_sessions(spark, f"{data_dir}/ga_sessions.parquet", APRIL_2017, SCORING_SESSIONS)
    interests = store(similarity.product_interests(sessions), run_path(spark, "product_interests"))
    browsers = stored_audience(spark, data_dir).where(F.col("activation_tier") == TIER_3)
    buyers = stored_features(spark, data_dir).where("completed_purchases > 0")
    found = similarity.most_similar(
        interests.join(browsers.select("fullVisitorId"), "fullVisitorId", "left_semi"),
        interests.join(buyers.select("fullVisitorId"), "fullVisitorId", "left_semi"),
    )
    return found.withColumnRenamed("similar_to", "similar_buyer")
