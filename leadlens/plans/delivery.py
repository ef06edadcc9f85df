"""Delivery runs: de-duplicate against the ledger, send, and record what was sent."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leadlens import schemas
from leadlens.config import TIER_1, ActivationConfig, DateRange
from leadlens.operators import activation as act
from leadlens.operators import identity
from leadlens.operators import ledger as led
from leadlens.plans.activation import conversion_feed
from leadlens.plans.keywords import double_counted_leads
from leadlens.plans.scoring import export_audience_of
from leadlens.plans.validation import holdout_deciles, lift_gate_of
from leadlens.session import run_path, table_path
from leadlens.sources.delivery import deliver, result_schema
from leadlens.sources.readers import read_scored, read_sessions, read_table
from leadlens.sources.tables import commit_rows, committed_rows, store
from leadlens.streaming.common import read_parquet_or_empty

DAILY_AS_OF = dt.date(2017, 5, 1)
BATCHES_PER_TASK = 10
LEDGER = "upload_ledger_appended"  # shared by all delivery jobs, so that none resends what another sent


def full_ledger(spark: SparkSession, data_dir: str, appended: str) -> DataFrame:
    """The given upload ledger plus the rows this library appended after its own deliveries."""
    given = read_table(spark, data_dir, "upload_ledger")
    return given.unionByName(read_parquet_or_empty(spark, appended, schemas.UPLOAD_LEDGER))


def record_delivery(results: DataFrame, appended: str, batch_id: int, at: dt.datetime) -> None:
    """Append one ledger row per sent row."""
    rows = results.select(
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.col("google_click_id").alias("click_id"),
        "conversion_name",
        "conversion_time",
        "conversion_value",
        "conversion_currency",
        F.lit(at).cast("timestamp").alias("uploaded_at"),
        "status",
        F.greatest(F.col("attempts"), F.lit(1)).cast("long").alias("attempts"),
    )
    rows.write.mode("append").parquet(appended)


def in_even_tasks(rows: DataFrame, batch_size: int = 500) -> DataFrame:
    """Store the rows to send and deal them out to tasks of about ``BATCHES_PER_TASK`` batches.

    A refused batch keeps its task waiting, so a task's time depends on its batches. By size alone, a million
    of these short rows can end up in one task.
    """
    stored = store(rows, run_path(rows.sparkSession, "rows_to_send"))
    return stored.repartition(max(1, -(-stored.count() // (BATCHES_PER_TASK * batch_size))))


def deliver_new(feed: DataFrame, ledger: DataFrame, appended: str, dry_run: bool = True, **delivery_options) -> DataFrame:
    """Send the feed rows whose keys were never accepted; append what was sent to the ledger.

    Rows without a click id, time or value cannot be sent and are left out. The results are
    stored before the ledger append, so that the ledger rows and the returned results come
    from one delivery. A dry run records nothing, so a later live run still sends every row.
    """
    spark = feed.sparkSession
    sendable = feed.dropna(subset=["google_click_id", "conversion_time", "conversion_value"])
    fresh = in_even_tasks(led.new_conversions(sendable, ledger), delivery_options.get("batch_size", 500))
    results = store(deliver(fresh, dry_run=dry_run, **delivery_options), run_path(spark, "delivery_results"))
    if not dry_run:
        now = dt.datetime.now(dt.timezone.utc)
        record_delivery(results, appended, int(now.timestamp() * 1000), now)
    return results


def deliver_batch(scored: DataFrame, ledger: DataFrame, appended: str, rejects: str, **delivery_options) -> DataFrame:
    """Deliver a scored batch: invalid rows go to the ``rejects`` folder, new valid ones are sent."""
    routed = act.route_conversions(scored)
    act.conversion_rejects(routed).write.mode("overwrite").parquet(rejects)
    return deliver_new(act.conversion_feed(routed), ledger, appended, **delivery_options)


def deliver_conversions(spark: SparkSession, data_dir: str, **delivery_options) -> DataFrame:
    """Deliver the new rows of the scored batch; pass ``dry_run=False`` and ``send`` to send them."""
    appended = table_path(spark, LEDGER, scope=data_dir)
    scored = read_scored(spark, f"{data_dir}/scored_visitors.parquet")
    ledger = full_ledger(spark, data_dir, appended)
    return deliver_batch(scored, ledger, appended, run_path(spark, "dead_letter"), **delivery_options)


@dataclass(frozen=True)
class ActivationRun:
    """What a daily run would send: the lift gate's row, its audience before and after suppression, and the feed."""

    gate: Row
    audience: DataFrame
    kept: DataFrame
    feed: DataFrame


def prepare_run(spark: SparkSession, data_dir: str, as_of: dt.date = DAILY_AS_OF,
                config: ActivationConfig = ActivationConfig()) -> ActivationRun:
    """Score the 30 days before ``as_of`` and build the conversions of visitors who did not convert natively.

    The holdout gate ranks the first 20 days of the window and checks purchases in the last
    10. Rows that cannot be sent go to a dead-letter folder.
    """
    window = DateRange.trailing(as_of, 30)
    path = f"{data_dir}/ga_sessions.parquet"
    split = window.start + dt.timedelta(days=19)
    gate = lift_gate_of(
        holdout_deciles(
            read_sessions(spark, path, DateRange(window.start, split)),
            read_sessions(spark, path, DateRange(split + dt.timedelta(days=1), window.end)),
        )
    ).first()
    audience = store(export_audience_of(read_sessions(spark, path, window)), run_path(spark, "daily_audience"))
    start = dt.datetime.combine(window.start, dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)
    kept = identity.suppress_converted(audience, read_table(spark, data_dir, "ad_conversions"), start, end)
    attached = identity.attach_click_ids(
        kept,
        read_table(spark, data_dir, "ad_clicks"),
        identity.hashed_customer_ids(read_table(spark, data_dir, "visitor_identities")),
        prefix=config.click_id_prefix,
    )
    last_visit = F.unix_seconds("last_visit_timestamp").alias("last_visit_unixts")
    tiered = attached.select("*", F.lit(TIER_1).alias("activation_tier"), last_visit)
    routed = store(act.route_conversions(tiered, config), run_path(spark, "daily_conversions"))
    store(act.conversion_rejects(routed), run_path(spark, "dead_letter"))
    feed = act.conversion_feed(routed, config, keep=("identifier",))
    return ActivationRun(gate, audience, kept, feed.withColumn("google_click_id", F.col("identifier")).drop("identifier"))


def deliver_or_hold(run: ActivationRun, ledger: DataFrame, appended: str, **delivery_options) -> DataFrame:
    """Send the run's new conversions if its gate passed; otherwise return them as ``HELD``, without an attempt."""
    if run.gate.verdict == "pass":
        return deliver_new(run.feed, ledger, appended, **delivery_options)
    held = led.new_conversions(run.feed, ledger)
    return held.select("*", F.lit("HELD").alias("status"), F.lit(0).cast("long").alias("attempts"))


def daily_activation_run(spark: SparkSession, data_dir: str, as_of: dt.date = DAILY_AS_OF,
                         config: ActivationConfig = ActivationConfig(), **delivery_options) -> DataFrame:
    """Score the 30 days before ``as_of``, gate on lift, and deliver the new Tier 1 conversions.

    Unless the gate says ``pass`` nothing is sent. If it does, the
    Tier 1 audience gets its best identifier, native converters are
    suppressed, keys already accepted are dropped, and the rest is sent: in a dry
    run unless ``dry_run=False`` and ``send`` are passed. Returns one summary row.
    """
    run = prepare_run(spark, data_dir, as_of, config)
    gate, appended = run.gate, table_path(spark, LEDGER, scope=data_dir)
    results = deliver_or_hold(run, full_ledger(spark, data_dir, appended), appended, **delivery_options)
    summary = results.agg(
        F.count_if(F.col("status") == "UPLOADED").alias("uploaded"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
    )
    return summary.select(
        F.lit(as_of).alias("as_of"),
        F.lit(gate.verdict).alias("gate_verdict"),
        F.lit(gate.lift_ratio).cast("double").alias("lift_ratio"),
        F.lit(run.audience.count()).alias("tier1_audience"),
        F.lit(run.kept.count()).alias("after_suppression"),
        "uploaded",
        "failed",
    )


def lead_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads the ad platform should retract or restate, so that bidding stops learning from wrong events."""
    ledger = read_table(spark, data_dir, "upload_ledger")
    return led.lead_adjustments(double_counted_leads(spark, data_dir), ledger, conversion_feed(spark, data_dir))


def send_adjustments(adjustments: DataFrame, sent: str, **delivery_options) -> DataFrame:
    """Send the corrections that the table at ``sent`` does not hold as accepted; return all its accepted ones.

    They are recorded together when the last task is done. A repeated task sends its batches again but leaves
    one record each; a run that breaks off records nothing, and the next one sends its corrections again.
    """
    spark, columns = adjustments.sparkSession, schemas.ADJUSTMENT_COLUMNS
    schema = result_schema(columns)
    done = committed_rows(spark, sent, schema).where(F.col("status") == led.UPLOADED).alias("done")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"done.{c}")) for c in columns]
    fresh = in_even_tasks(adjustments.alias("new").join(done, same, "left_anti"), delivery_options.get("batch_size", 500))
    commit_rows(deliver(fresh, columns=columns, dry_run=False, **delivery_options), sent)
    return committed_rows(spark, sent, schema).where(F.col("status") == led.UPLOADED).select(*columns)
