"""Identifiers for activation: real click ids, hashed e-mails, and suppression."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def normalized_email(col: str = "email"):
    """Trim surrounding white space and lower-case (Unicode case mapping)."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def hashed_customer_ids(identities: DataFrame, consented_only: bool = False) -> DataFrame:
    """Per visitor, the SHA-256 hex of the e-mail on its latest link (smallest e-mail on ties).

    ``consented_only`` keeps only links whose consent is true.
    """
    linked = identities.where(F.col("consent")) if consented_only else identities
    usable = (
        linked.where(F.col("email").isNotNull())
        .select("fullVisitorId", normalized_email().alias("email"), "linked_at")
        .where(F.col("email") != F.lit(""))
    )
    # Latest link first, then the smallest address: minimise (-linked_at, email).
    order = F.struct((-F.unix_micros("linked_at")).alias("k"), F.col("email").alias("e"))
    best = usable.groupBy("fullVisitorId").agg(
        F.min_by(F.struct("email", "linked_at"), order).alias("b")
    )
    return best.select(
        "fullVisitorId",
        F.sha2(F.col("b.email"), 256).alias("hashed_email"),
        F.col("b.linked_at").alias("email_linked_at"),
    )


def latest_clicks(audience: DataFrame, clicks: DataFrame, lookback_days: int = 14) -> DataFrame:
    """As-of join: per audience visitor, the latest click in ``[last visit - lookback, last visit]``.

    The click scan is narrowed to the audience's overall time span first (the
    bounds are scalar subqueries, pushed to the scan). The audience side is
    broadcast when its checked size allows; otherwise both sides shuffle on
    the visitor and adaptive execution splits a crawler's skewed partition.
    The per-visitor pick is a partial aggregation, so it never gathers one
    visitor's clicks into a single task.
    """
    lookback = F.expr(f"INTERVAL {int(lookback_days)} DAYS")
    aud = audience.where(F.col("last_visit_timestamp").isNotNull()).select(
        F.col("fullVisitorId").alias("_vid"), F.col("last_visit_timestamp").alias("_lv")
    )
    lo = aud.agg(F.min("_lv")).scalar() - lookback
    hi = aud.agg(F.max("_lv")).scalar()
    candidates = clicks.where(
        F.col("fullVisitorId").isNotNull() & F.col("click_time").between(lo, hi)
    ).select("fullVisitorId", "gclid", "click_time")
    cond = (
        (candidates["fullVisitorId"] == aud["_vid"])
        & (candidates["click_time"] >= aud["_lv"] - lookback)
        & (candidates["click_time"] <= aud["_lv"])
    )
    matched = candidates.join(aud, cond)
    # Latest click first, ties by smallest gclid: minimise (-click_time, gclid).
    order = F.struct((-F.unix_micros("click_time")).alias("k"), F.col("gclid").alias("g"))
    return matched.groupBy(F.col("_vid").alias("fullVisitorId")).agg(
        F.min_by("gclid", order).alias("gclid")
    )


def attach_click_ids(
    audience: DataFrame,
    clicks: DataFrame,
    hashed: DataFrame,
    lookback_days: int = 14,
    prefix: str = "LEAD_SCORE_",
) -> DataFrame:
    """Pick each visitor's identifier: latest real click, else hashed e-mail, else synthetic."""
    best = latest_clicks(audience, clicks, lookback_days)
    joined = audience.join(best, "fullVisitorId", "left").join(
        hashed.select("fullVisitorId", "hashed_email"), "fullVisitorId", "left"
    )
    identifier = F.coalesce(
        F.col("gclid"), F.col("hashed_email"), F.concat(F.lit(prefix), F.col("fullVisitorId"))
    )
    id_type = (
        F.when(F.col("gclid").isNotNull(), F.lit("gclid"))
        .when(F.col("hashed_email").isNotNull(), F.lit("hashed_email"))
        .otherwise(F.lit("synthetic"))
    )
    return joined.select(
        "fullVisitorId",
        identifier.alias("identifier"),
        id_type.alias("id_type"),
        "propensity_score",
        "last_visit_timestamp",
    )


def suppress_converted(
    audience: DataFrame, conversions: DataFrame, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Drop visitors with a native conversion at ``start <= time < end``."""
    converted = (
        conversions.where(
            F.col("fullVisitorId").isNotNull()
            & (F.col("conversion_time") >= F.lit(start))
            & (F.col("conversion_time") < F.lit(end))
        )
        .select("fullVisitorId")
        .distinct()
    )
    return audience.join(converted, "fullVisitorId", "left_anti")


def share_by(df: DataFrame, key: str, count_name: str = "visitors") -> DataFrame:
    """Rows per ``key`` and their rounded share of all rows."""
    from leadlens.functions import ratio, round_half_away

    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        key, count_name, round_half_away(F.lit(100.0) * ratio(count_name, total), 2).alias("share_pct")
    )
