"""Idempotent delivery against the upload ledger, and ledger health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions import ratio, round_half_away

UPLOADED, FAILED = "UPLOADED", "FAILED"
FEED_KEY = ("google_click_id", "conversion_name", "conversion_time")
LEDGER_KEY = ("click_id", "conversion_name", "conversion_time")


def delivered_keys(ledger: DataFrame) -> DataFrame:
    """Keys of conversions the platform accepted, in feed column names."""
    return (
        ledger.where(F.col("status") == UPLOADED)
        .select(
            F.col("click_id").alias(FEED_KEY[0]),
            F.col("conversion_name").alias(FEED_KEY[1]),
            F.col("conversion_time").alias(FEED_KEY[2]),
        )
        .distinct()
    )


def new_conversions(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Feed rows whose key was never accepted before, one row per key."""
    fresh = feed.join(delivered_keys(ledger), list(FEED_KEY), "left_anti")
    # Rows sharing a key keep the smallest (value, currency), a deterministic pick.
    pick = F.min(F.struct("conversion_value", "conversion_currency")).alias("_v")
    return fresh.groupBy(*FEED_KEY).agg(pick).select(
        *FEED_KEY, F.col("_v.conversion_value"), F.col("_v.conversion_currency")
    )


def lead_adjustments(leads: DataFrame, ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Corrections of accepted leads: ``RETRACT`` double-counted ones, ``RESTATE`` those whose value changed.

    ``leads`` tells which keys are double counted. A value changed if the feed has the key, but not with a value
    that was sent last. The restated value is the feed's, the greatest if there are several.
    """
    feed = feed.withColumnRenamed(FEED_KEY[0], LEDGER_KEY[0])
    values = (
        ledger.where(F.col("status") == UPLOADED)
        .select(*LEDGER_KEY, "conversion_value", "uploaded_at", F.lit(False).alias("current"))
        .unionByName(
            feed.select(*LEDGER_KEY, "conversion_value", F.lit(None).cast("timestamp").alias("uploaded_at"), F.lit(True).alias("current"))
        )
        .groupBy(*LEDGER_KEY, "conversion_value")
        .agg(F.max("uploaded_at").alias("sent_at"), F.max("current").alias("current"))
    )
    value = F.struct(F.col("conversion_value").try_cast("double").alias("number"), F.col("conversion_value").alias("text"))
    keys = values.groupBy(*LEDGER_KEY).agg(
        F.max(F.when(F.col("current"), value)).alias("new"),
        F.max("sent_at").alias("last_sent"),
        F.max(F.when(F.col("current"), F.col("sent_at"))).alias("current_sent"),
    )
    changed = F.col("new").isNotNull() & ~F.col("current_sent").eqNullSafe(F.col("last_sent"))
    adjustment = F.when(F.col("double_counted"), F.lit("RETRACT")).when(changed, F.lit("RESTATE"))
    return leads.join(keys, list(LEDGER_KEY)).select(
        *LEDGER_KEY,
        adjustment.alias("adjustment"),
        F.when(~F.col("double_counted"), F.col("new.text")).alias("conversion_value"),
    ).where("adjustment is not null")


def resend_failed_uploads(ledger: DataFrame) -> DataFrame:
    """Keys all of whose ledger rows failed, with their attempts and latest try."""
    grouped = ledger.groupBy(*LEDGER_KEY).agg(
        F.bool_and(F.col("status") == FAILED).alias("_all_failed"),
        F.sum("attempts").alias("total_attempts"),
        F.max("uploaded_at").alias("last_uploaded_at"),
    )
    return grouped.where("_all_failed").drop("_all_failed")


def upload_failure_batches(ledger: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Per batch: rows, failures, failure percentage and whether it exceeds ``threshold``."""
    grouped = ledger.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.min("uploaded_at").alias("first_uploaded_at"),
    )
    share = ratio("failed", "rows")
    return grouped.select(
        "batch_id",
        "rows",
        "failed",
        round_half_away(F.lit(100.0) * share, 2).alias("failure_pct"),
        (share > F.lit(threshold)).alias("alert"),
        "first_uploaded_at",
    )
