"""Activation jobs: conversion feed, rejects, CSV, ledger de-duplication and identifiers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.config import APRIL_2017, ActivationConfig
from leadlens.functions import fixed_two_places, round_half_away, utc_text_from_epoch
from leadlens.operators import activation as act
from leadlens.operators import identity, ledger
from leadlens.plans.scoring import export_audience as stored_export_audience
from leadlens.plans.scoring import stored_audience
from leadlens.session import run_path
from leadlens.sources.csv import csv_lines, write_conversions_csv
from leadlens.sources.readers import read_scored, read_table
from leadlens.sources.tables import store

UTC = dt.timezone.utc
# Freshness is judged at the daily run: 04:00 UTC on the day after the window.
RUN_TIME = dt.datetime(2017, 5, 1, 4, 0, 0, tzinfo=UTC)
WINDOW_START = dt.datetime(2017, 4, 1, tzinfo=UTC)
WINDOW_END = dt.datetime(2017, 5, 1, tzinfo=UTC)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scored(spark, f"{data_dir}/scored_visitors.parquet")


def _routed(spark, data_dir, config=ActivationConfig()):
    return act.route_conversions(_scored(spark, data_dir), config)


def read_scored_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored batch with its declared schema, every row as given."""
    return _scored(spark, data_dir)


def conversion_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline conversion rows of the valid rows at or above the minimum tier."""
    return act.conversion_feed(_routed(spark, data_dir))


def conversion_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that passed the tier test but failed validation, or carry an unknown tier.

    The rejects are written to a dead-letter folder and returned from there.
    """
    return store(act.conversion_rejects(_routed(spark, data_dir)), run_path(spark, "dead_letter"))


def activation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input, exported, skipped, failed and uploaded counts of a dry-run activation."""
    return act.run_summary(_routed(spark, data_dir))


def write_conversion_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as upload-ready CSV files and return their data lines."""
    path = run_path(spark, "conversion_csv")
    write_conversions_csv(act.conversion_feed(_routed(spark, data_dir)), path)
    return csv_lines(spark, path)


def new_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose key the platform never accepted, one per key."""
    feed = act.conversion_feed(_routed(spark, data_dir))
    return ledger.new_conversions(feed, read_table(spark, data_dir, "upload_ledger"))


def resend_failed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion keys that were sent but never accepted."""
    return ledger.resend_failed_uploads(read_table(spark, data_dir, "upload_ledger"))


def upload_failure_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rate per delivery batch, alerting above five percent."""
    return ledger.upload_failure_batches(read_table(spark, data_dir, "upload_ledger"))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows older than 24 hours or dated after the run."""
    feed = act.conversion_feed(_routed(spark, data_dir), keep=("last_visit_unixts",))
    return act.freshness(feed, int(RUN_TIME.timestamp()))


def hashed_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed e-mail per visitor for customer-matched uploads."""
    return identity.hashed_customer_ids(read_table(spark, data_dir, "visitor_identities"))


def _attached(spark: SparkSession, data_dir: str) -> DataFrame:
    audience = stored_export_audience(spark, data_dir)
    return identity.attach_click_ids(
        audience,
        read_table(spark, data_dir, "ad_clicks"),
        identity.hashed_customer_ids(read_table(spark, data_dir, "visitor_identities")),
    )


def attach_click_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export audience with the best identifier per visitor."""
    return _attached(spark, data_dir)


def click_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the export audience per identifier type."""
    attached = store(_attached(spark, data_dir), run_path(spark, "attached_ids"))
    return identity.share_by(attached, "id_type")


def suppress_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export audience without visitors who converted natively in April 2017."""
    audience = stored_export_audience(spark, data_dir)
    return identity.suppress_converted(
        audience, read_table(spark, data_dir, "ad_conversions"), WINDOW_START, WINDOW_END
    )


def tier_audiences_of(scored: DataFrame, tier_actions: DataFrame) -> DataFrame:
    """One audience per activated tier, with the tier's conversion name, value and currency."""
    actions = tier_actions.where(F.col("conversion_name").isNotNull()).select(
        "activation_tier", "conversion_name", "conversion_currency", "value_multiplier"
    )
    joined = scored.join(actions, "activation_tier")
    return joined.select(
        "fullVisitorId",
        "activation_tier",
        "conversion_name",
        round_half_away(F.col("propensity_score") * F.col("value_multiplier"), 2).alias("conversion_value"),
        "conversion_currency",
        "last_visit_unixts",
    )


def tier_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiers 1 to 3 of the April 2017 scores, written one folder per tier."""
    audiences = tier_audiences_of(stored_audience(spark, data_dir, APRIL_2017),
                                  read_table(spark, data_dir, "tier_actions"))
    return store(audiences, run_path(spark, "tier_audiences"), partition_by=["activation_tier"])


def customer_match_feed(spark: SparkSession, data_dir: str, config: ActivationConfig = ActivationConfig()) -> DataFrame:
    """Conversion rows keyed by hashed e-mail for Tier 1 visitors that have no recent click.

    Only consented identity links are used. Visitors with a click in the
    lookback go to the click feed instead, and visitors with neither are left out.
    """
    attached = identity.attach_click_ids(
        stored_export_audience(spark, data_dir),
        read_table(spark, data_dir, "ad_clicks"),
        identity.hashed_customer_ids(read_table(spark, data_dir, "visitor_identities"), consented_only=True),
    )
    matched = attached.where(F.col("id_type") == "hashed_email")
    return matched.select(
        F.col("identifier").alias("hashed_email"),
        F.lit(config.conversion_name).alias("conversion_name"),
        utc_text_from_epoch(F.unix_seconds("last_visit_timestamp")).alias("conversion_time"),
        fixed_two_places(F.col("propensity_score") * F.lit(config.value_multiplier)).alias("conversion_value"),
        F.lit(config.currency).alias("conversion_currency"),
    )


def write_tier_audiences(audiences: DataFrame, feed_path: str, rejects_path: str) -> None:
    """Write the audiences as CSV, one folder per tier, and rows that cannot be uploaded to ``rejects_path``.

    Rejected are rows without a conversion value or a valid last visit; their values stay unchanged.
    """
    last = F.col("last_visit_unixts")
    valid = F.coalesce(F.col("conversion_value").isNotNull() & (last > 0), F.lit(False))
    feed = audiences.where(valid).select(
        F.concat(F.lit(ActivationConfig().click_id_prefix), F.col("fullVisitorId")).alias("google_click_id"),
        "conversion_name",
        utc_text_from_epoch("last_visit_unixts").alias("conversion_time"),
        fixed_two_places("conversion_value").alias("conversion_value"),
        "conversion_currency",
        "activation_tier",
    )
    write_conversions_csv(feed, feed_path, partition_by=("activation_tier",))
    store(audiences.where(~valid), rejects_path)


def tier_audience_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload-ready CSV of the April 2017 tiers 1 to 3, one folder per tier.

    Each tier's rows carry that tier's conversion name, value multiplier and
    currency from the tier table; values use the feed's two-place text. Rows
    that cannot be uploaded are written to a rejects folder beside the feed.
    """
    audiences = tier_audiences_of(stored_audience(spark, data_dir, APRIL_2017),
                                  read_table(spark, data_dir, "tier_actions"))
    base = run_path(spark, "tier_audience_csv")
    write_tier_audiences(audiences, f"{base}/feed", f"{base}/rejects")
    return csv_lines(spark, f"{base}/feed", partition_by=("activation_tier",))


def activate(scored: DataFrame, feed_path: str, rejects_path: str,
             config: ActivationConfig = ActivationConfig()) -> DataFrame:
    """One activation: write the feed as CSV and the rejects to a dead-letter folder,
    and return the run counts.

    The counts are observed while the feed is written, so the batch is not
    read again for them.
    """
    from pyspark.sql import Observation

    routed = act.route_conversions(scored, config)
    route = F.col("route")
    watch = Observation("activation")
    observed = routed.observe(
        watch,
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(route == act.EXPORTED).alias("exported"),
        F.count_if(route == act.SKIPPED).alias("skipped"),
        F.count_if(route == act.FAILED).alias("failed"),
    )
    write_conversions_csv(act.conversion_feed(observed, config), feed_path)
    store(act.conversion_rejects(routed), rejects_path)
    counts = watch.get
    return scored.sparkSession.createDataFrame(
        [(counts["input_rows"], counts["exported"], counts["skipped"], counts["failed"], counts["exported"])],
        "input_rows bigint, exported bigint, skipped bigint, failed bigint, uploaded bigint",
    )


def activation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dry-run activation of the scored batch: feed CSV, dead-letter rejects, run counts."""
    base = run_path(spark, "activation_run")
    return activate(_scored(spark, data_dir), f"{base}/feed", f"{base}/rejects")
