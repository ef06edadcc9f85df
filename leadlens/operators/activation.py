"""Routing of scored visitors into an offline-conversion feed, rejects and run counts.

Each scored row is routed exactly once: skipped when its known tier ranks
below the minimum, failed with the first failing reason, or exported. The tier
test comes first, so a malformed low-tier row counts as skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.config import ActivationConfig
from leadlens.functions import fixed_two_places, utc_text_from_epoch
from leadlens.schemas import FEED_COLUMNS

EXPORTED, SKIPPED, FAILED = "exported", "skipped", "failed"

# Reject reasons, in the order the checks run.
UNKNOWN_TIER = "unknown_tier"
MISSING_ID = "missing_id"
INVALID_SCORE = "invalid_score"
SCORE_OUT_OF_RANGE = "score_out_of_range"
INVALID_LAST_VISIT = "invalid_last_visit"


def tier_rank(tier: Column, config: ActivationConfig) -> Column:
    """Rank of an exactly matching tier name; NULL for NULL or unknown text."""
    expr = None
    for t in config.tiers:
        cond = tier == F.lit(t.name)
        expr = F.when(cond, F.lit(t.rank)) if expr is None else expr.when(cond, F.lit(t.rank))
    return expr


def filter_min_tier(scored: DataFrame, config: ActivationConfig = ActivationConfig(),
                    strict: bool = True) -> DataFrame:
    """Keep rows whose tier ranks at or above the minimum; an unknown tier raises when strict."""
    rank = tier_rank(F.col("activation_tier"), config)
    if strict:
        rank = F.coalesce(rank, F.raise_error(F.concat(
            F.lit("unknown activation tier: "), F.coalesce(F.col("activation_tier"), F.lit("NULL")))))
    return scored.where(rank >= F.lit(config.tier_rank(config.min_tier)))


def reject_reason(config: ActivationConfig) -> Column:
    """First failing check of a row whose tier passed; NULL when the row is valid."""
    vid = F.col("fullVisitorId")
    s = F.col("propensity_score")
    last = F.col("last_visit_unixts")
    return (
        F.when(vid.isNull() | (vid == F.lit("")), F.lit(MISSING_ID))
        .when(s.isNull() | F.isnan(s), F.lit(INVALID_SCORE))
        .when((s < F.lit(0.0)) | (s > F.lit(100.0)), F.lit(SCORE_OUT_OF_RANGE))
        .when(last.isNull() | (last <= F.lit(0)), F.lit(INVALID_LAST_VISIT))
    )


def route_conversions(scored: DataFrame, config: ActivationConfig = ActivationConfig(),
                      strict: bool = False) -> DataFrame:
    """Add ``route`` (exported / skipped / failed) and ``reject_reason``.

    ``strict=True`` makes an unknown tier abort the job instead of rejecting the row.
    """
    minimum = config.tier_rank(config.min_tier)
    rank = tier_rank(F.col("activation_tier"), config)
    unknown = F.lit(UNKNOWN_TIER)
    if strict:
        unknown = F.raise_error(F.concat(F.lit("unknown activation tier: "),
                                         F.coalesce(F.col("activation_tier"), F.lit("NULL"))))
    reason = F.when(rank.isNull(), unknown).when(rank < F.lit(minimum), F.lit(None)).otherwise(
        reject_reason(config)
    )
    route = (
        F.when(rank.isNull(), F.lit(FAILED))
        .when(rank < F.lit(minimum), F.lit(SKIPPED))
        .when(F.col("reject_reason").isNotNull(), F.lit(FAILED))
        .otherwise(F.lit(EXPORTED))
    )
    return scored.withColumn("reject_reason", reason.cast("string")).withColumn("route", route)


def feed_columns(config: ActivationConfig = ActivationConfig()) -> list[Column]:
    """The five text columns of a conversion row, in upload order."""
    value = F.col("propensity_score") * F.lit(float(config.value_multiplier))
    return [
        F.concat(F.lit(config.click_id_prefix), F.col("fullVisitorId")).alias(FEED_COLUMNS[0]),
        F.lit(config.conversion_name).alias(FEED_COLUMNS[1]),
        utc_text_from_epoch("last_visit_unixts").alias(FEED_COLUMNS[2]),
        fixed_two_places(value).alias(FEED_COLUMNS[3]),
        F.lit(config.currency).alias(FEED_COLUMNS[4]),
    ]


def conversion_feed(routed: DataFrame, config: ActivationConfig = ActivationConfig(),
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Feed rows of the exported rows; ``keep`` carries source columns along."""
    return routed.where(F.col("route") == EXPORTED).select(*feed_columns(config), *keep)


def conversion_rejects(routed: DataFrame) -> DataFrame:
    """Rejected rows with their first failing reason, values unchanged."""
    return routed.where(F.col("route") == FAILED).select(
        "fullVisitorId", "activation_tier", "propensity_score", "last_visit_unixts", "reject_reason"
    )


def run_summary(routed: DataFrame, uploaded: Column | None = None) -> DataFrame:
    """Input, exported, skipped, failed and uploaded counts; exactly one row.

    Without delivery receipts (a dry run) every exported row counts as uploaded.
    """
    route = F.col("route")
    exported = F.count_if(route == EXPORTED)
    return routed.agg(
        F.count(F.lit(1)).alias("input_rows"),
        exported.alias("exported"),
        F.count_if(route == SKIPPED).alias("skipped"),
        F.count_if(route == FAILED).alias("failed"),
        (uploaded if uploaded is not None else exported).alias("uploaded"),
    )


def freshness(feed_with_time: DataFrame, run_epoch: int, max_age_sec: int = 86400) -> DataFrame:
    """Counts of feed rows that are fresh, older than ``max_age_sec``, or dated after the run."""
    t = F.col("last_visit_unixts")
    future = t > F.lit(run_epoch)
    stale = t < F.lit(run_epoch - max_age_sec)
    return feed_with_time.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~future & ~stale).alias("fresh_rows"),
        F.count_if(stale).alias("stale_rows"),
        F.count_if(future).alias("future_rows"),
    )
