"""Baseline KPI reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.config import APRIL_2017
from leadlens.operators.kpis import baseline_kpis
from leadlens.sources.readers import read_sessions


def _sessions(spark: SparkSession, data_dir: str, window=APRIL_2017) -> DataFrame:
    return read_sessions(spark, f"{data_dir}/ga_sessions.parquet", window)


def baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row KPI snapshot of April 2017."""
    return baseline_kpis(_sessions(spark, data_dir))


def kpis_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI snapshot of every session date present."""
    return baseline_kpis(_sessions(spark, data_dir, None), by=["session_date"])


def kpis_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """April 2017 KPIs per traffic source and medium, exact text."""
    return baseline_kpis(
        _sessions(spark, data_dir),
        by=[F.col("trafficSource.source").alias("source"), F.col("trafficSource.medium").alias("medium")],
    )


def kpis_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """April 2017 KPIs per device category."""
    return baseline_kpis(
        _sessions(spark, data_dir), by=[F.col("device.deviceCategory").alias("device_category")]
    )


def kpis_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """April 2017 KPIs per traffic campaign, exact text, NULL as its own group."""
    return baseline_kpis(_sessions(spark, data_dir), by=[F.col("trafficSource.campaign").alias("campaign")])
