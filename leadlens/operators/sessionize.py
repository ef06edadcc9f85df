"""Sessions of the scoring schema from a flat event log.

A user's events are ordered by (time, event id) and a gap of more than
``gap_seconds`` whole seconds starts a new session. The order is computed by
range partitioning on (user, time, event id), so one very active user is
spread over many balanced ranges instead of one task: the previous event of
a row is found inside its range, and for the first row of a range it comes
from a small table of each range's last row. A row's session is then the
latest session start at or before it, again as a running maximum inside the
range plus a carry from earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions import epoch_seconds_ntz
from leadlens.operators.ranking import with_positions, with_previous, with_run_starts

# Action code of an event: its type and value threshold (value >= threshold).
EVENT_ACTIONS = (
    ("view", None, "2"),
    ("click", 25.0, "3"),
    ("signup", 75.0, "5"),
    ("purchase", 200.0, "6"),
)
NO_ACTION = "0"
PURCHASE_ACTION = "6"

# Labels picked by the first event's product key modulo the list length.
DEVICE_LABELS = ("desktop", "mobile", "tablet")
SOURCE_LABELS = ("google", "(direct)", "bing", "newsletter", "facebook")
MEDIUM_LABELS = ("organic", "cpc")


def event_action(event_type: Column, value: Column) -> Column:
    expr = None
    for etype, threshold, code in EVENT_ACTIONS:
        cond = event_type == F.lit(etype)
        if threshold is not None:
            cond = cond & (value >= F.lit(threshold))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(NO_ACTION))


def _label(k: Column, labels: tuple[str, ...]) -> Column:
    # The explicit NULL branch matters: element_at of a literal array with a NULL
    # index does not return NULL.
    pick = F.element_at(F.array(*[F.lit(x) for x in labels]), (F.pmod(k, F.lit(len(labels))) + 1).cast("int"))
    return F.when(k.isNotNull(), pick)


def sessionize(events: DataFrame, gap_seconds: int = 1800, ranges: int | None = None) -> DataFrame:
    """Nested session rows (scoring schema) from events (event_id, ts, user_id, event_type, value, props).

    Events without a user or a time cannot be placed in a session and are
    left out. Repeated events are kept, each as its own hit.
    """
    keyed = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id",
        "event_id",
        "ts",
        epoch_seconds_ntz("ts").alias("sec"),
        event_action(F.col("event_type"), F.col("value")).alias("action"),
        F.get_json_object("props", "$.k").alias("sku"),
        F.get_json_object("props", "$.k").try_cast("long").alias("k"),
        "value",
        "event_type",
        "props",
    )
    # Everything after (user, time, event id) only makes the order of repeated events total.
    order = ["user_id", "ts", "event_id", "event_type", "value", "props"]
    positioned = with_positions(keyed, order, ranges=ranges, keep_range=True)
    with_prev = with_previous(positioned, ["user_id", "sec"])
    is_start = (
        ~F.col("_has_prev")
        | (F.col("_prev_user_id") != F.col("user_id"))
        | ((F.col("sec") - F.col("_prev_sec")) > F.lit(gap_seconds))
    )
    flagged = with_prev.withColumn("_start", is_start)
    assigned = with_run_starts(flagged, "_start", "row_position", "_session")
    return nest_sessions(assigned)


def nest_sessions(events: DataFrame) -> DataFrame:
    """Group events tagged with ``_session`` into one nested row per session."""
    purchase = F.col("action") == F.lit(PURCHASE_ACTION)
    micros = F.round(F.col("value") * F.lit(1e6)).cast("long")
    grouped = events.groupBy("user_id", "_session").agg(
        F.array_sort(F.collect_list(F.struct("ts", "event_id", "action", "sku"))).alias("_events"),
        F.count(F.lit(1)).alias("_n"),
        F.min("sec").alias("_first"),
        F.max("sec").alias("_last"),
        F.min_by("k", F.struct("ts", "event_id")).alias("_k"),
        F.min("ts").alias("_ts"),
        F.count_if(purchase).alias("_purchases"),
        F.sum(F.when(purchase, micros)).alias("_revenue"),
    )
    hits = F.transform(
        "_events",
        lambda e: F.struct(
            F.struct(e["action"].alias("action_type")).alias("eCommerceAction"),
            F.array(F.struct(e["sku"].alias("productSKU"))).alias("product"),
        ),
    )
    span = F.col("_last") - F.col("_first")
    return grouped.select(
        F.to_date("_ts").alias("session_date"),
        F.col("user_id").cast("string").alias("fullVisitorId"),
        F.col("_first").alias("visitId"),
        F.col("_first").alias("visitStartTime"),
        F.struct(
            F.col("_n").alias("pageviews"),
            F.when(span != 0, span).alias("timeOnSite"),
            F.when(F.col("_purchases") > 0, F.col("_purchases")).alias("transactions"),
            F.when(F.col("_n") == 1, F.lit(1).cast("long")).alias("bounces"),
            F.when(F.col("_purchases") > 0, F.col("_revenue")).alias("transactionRevenue"),
        ).alias("totals"),
        F.struct(_label(F.col("_k"), DEVICE_LABELS).alias("deviceCategory")).alias("device"),
        F.struct(
            _label(F.col("_k"), SOURCE_LABELS).alias("source"),
            _label(F.col("_k"), MEDIUM_LABELS).alias("medium"),
        ).alias("trafficSource"),
        hits.alias("hits"),
    )
