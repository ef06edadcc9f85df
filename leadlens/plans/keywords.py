"""Reports on the conversions that bidding learns from, per keyword, campaign and uploaded lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.config import APRIL_2017
from leadlens.operators import campaigns, keywords
from leadlens.plans.activation import attach_click_ids
from leadlens.sources.readers import read_table


def keyword_conversion_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Native conversions and their dollar value per keyword and month."""
    tables = [read_table(spark, data_dir, name) for name in ("ad_conversions", "ad_clicks", "exchange_rates")]
    return keywords.conversion_value(*tables)


def keyword_signal_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords that reach the conversions bidding needs in April 2017 once uploaded leads count."""
    return keywords.signal_lift(
        read_table(spark, data_dir, "ad_conversions"),
        attach_click_ids(spark, data_dir),
        read_table(spark, data_dir, "ad_clicks"),
        APRIL_2017.start,
    )


def double_counted_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded leads whose visitor then converted natively within 14 days."""
    tables = [read_table(spark, data_dir, name) for name in ("upload_ledger", "ad_clicks", "ad_conversions")]
    return keywords.double_counted_leads(*tables)


def campaign_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each ad campaign cost and brought in, week by week."""
    names = ("ad_clicks", "ad_conversions", "exchange_rates", "upload_ledger")
    return campaigns.campaign_returns(*[read_table(spark, data_dir, name) for name in names])
