"""Baseline KPI snapshot, overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions import nz, ratio, round_half_away

KPI_COLUMNS = (
    "total_sessions",
    "total_users",
    "total_conversions",
    "conversion_rate_pct",
    "average_order_value_usd",
    "average_session_duration_sec",
    "total_revenue_usd",
)


def baseline_kpis(sessions: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Sessions, users, conversions, conversion rate, order value, session length, revenue.

    Every row is a session. Revenue is summed as integer micro-units and
    divided once, so the total does not depend on partition order. With no
    ``by`` columns the result is exactly one row, also for empty input.
    """
    narrow = sessions.select(
        *by,
        F.col("fullVisitorId"),
        nz("totals.transactions").cast("long").alias("_tx"),
        nz("totals.transactionRevenue").cast("long").alias("_rev"),
        nz("totals.timeOnSite").cast("long").alias("_tos"),
    )
    group_cols = [n for n in narrow.columns if n not in ("fullVisitorId", "_tx", "_rev", "_tos")]
    grouped = narrow.groupBy(*group_cols) if group_cols else narrow.groupBy()
    agg = grouped.agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_distinct("fullVisitorId").alias("total_users"),
        F.sum("_tx").alias("_conversions"),
        F.sum("_rev").alias("_revenue_micros"),
        F.sum("_tos").alias("_seconds"),
    )
    return agg.select(*group_cols, *kpi_measures())


def kpi_measures(
    sessions: str = "total_sessions",
    users: str = "total_users",
    conversions: str = "_conversions",
    revenue_micros: str = "_revenue_micros",
    seconds: str = "_seconds",
) -> list[Column]:
    """The seven KPI columns from summed counts; shared by the batch and streaming jobs."""
    revenue = F.col(revenue_micros).cast("double") / F.lit(1e6)
    return [
        F.col(sessions).cast("long").alias("total_sessions"),
        F.col(users).cast("long").alias("total_users"),
        F.coalesce(F.col(conversions), F.lit(0)).cast("long").alias("total_conversions"),
        round_half_away(F.lit(100.0) * ratio(conversions, sessions), 4).alias("conversion_rate_pct"),
        round_half_away(ratio(revenue, F.nullif(F.col(conversions), F.lit(0))), 2).alias(
            "average_order_value_usd"
        ),
        round_half_away(ratio(seconds, sessions), 1).alias("average_session_duration_sec"),
        round_half_away(revenue, 2).alias("total_revenue_usd"),
    ]
