"""Sessions built from a flat event log."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from leadlens import schemas
from leadlens.operators.sessionize import sessionize
from leadlens.sources.readers import read_table
from oracle import data_dir, duck_rows, normalized

PLANS = Path(__file__).resolve().parents[1] / "leadlens" / "plans"


def _flat(sessions):
    from pyspark.sql import functions as F

    return sessions.select(
        "session_date", "fullVisitorId", "visitId", "visitStartTime",
        F.col("totals.pageviews").alias("pageviews"), F.col("totals.timeOnSite").alias("time_on_site"),
        F.col("totals.transactions").alias("transactions"), F.col("totals.bounces").alias("bounces"),
        F.col("totals.transactionRevenue").alias("revenue"), F.size("hits").cast("bigint").alias("hit_count"),
        F.array_join(F.transform("hits", lambda h: h["eCommerceAction"]["action_type"]), "").alias("actions"),
    )


def test_sessions_match_sql_summary(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        got = _flat(sessionize(read_table(spark, folder, "events"), ranges=5))
        _, want = duck_rows((PLANS / "sessionize_events_summary.sql").read_text(), folder)
        assert normalized(got.collect()) == normalized(want)


def test_gap_rule_and_totals(spark):
    t0 = dt.datetime(2024, 1, 1, 10, 0, 0)
    # Invented events for the test: user 1 has a gap of exactly 1800 s (same session), then 1801 s.
    rows = [
        (1, t0, 1, "view", 1.0, '{"k": 5}'),
        (2, t0 + dt.timedelta(seconds=1800), 1, "purchase", 250.5, '{"k": 6}'),
        (3, t0 + dt.timedelta(seconds=3601), 1, "click", 30.0, '{"k": 7}'),
        (4, t0, 2, "signup", 10.0, '{"k": 1}'),
        (5, None, 2, "view", 1.0, '{"k": 1}'),
    ]
    events = spark.createDataFrame(rows, schemas.EVENTS)
    out = sorted(sessionize(events, ranges=3).collect(), key=lambda r: (r.fullVisitorId, r.visitId))
    assert [(r.fullVisitorId, r.totals.pageviews) for r in out] == [("1", 2), ("1", 1), ("2", 1)]
    first = out[0]
    assert first.totals.timeOnSite == 1800 and first.totals.transactions == 1
    assert first.totals.transactionRevenue == 250_500_000 and first.totals.bounces is None
    assert [h.eCommerceAction.action_type for h in first.hits] == ["2", "6"]
    assert [h.product[0].productSKU for h in first.hits] == ["5", "6"]
    assert out[1].totals.bounces == 1 and out[1].totals.timeOnSite is None
    assert out[1].hits[0].eCommerceAction.action_type == "3"
    assert out[2].hits[0].eCommerceAction.action_type == "0"


def test_one_busy_user_spans_many_ranges(spark):
    t0 = dt.datetime(2024, 1, 1)
    # Invented events: one user with 600 events a minute apart forms a single session.
    rows = [(i, t0 + dt.timedelta(minutes=i), 7, "view", 1.0, '{"k": 1}') for i in range(600)]
    out = sessionize(spark.createDataFrame(rows, schemas.EVENTS), ranges=8).collect()
    assert len(out) == 1 and out[0].totals.pageviews == 600


def test_malformed_props_do_not_fail_the_job(spark):
    t0 = dt.datetime(2024, 1, 2, 8, 0, 0)
    # Made-up event payloads for the test: a non-numeric key, broken JSON and no payload.
    rows = [
        (1, t0, 3, "view", 1.0, '{"k": "abc"}'),
        (2, t0 + dt.timedelta(seconds=5), 3, "view", 1.0, "{not json"),
        (3, t0 + dt.timedelta(seconds=9), 3, "view", 1.0, None),
    ]
    (row,) = sessionize(spark.createDataFrame(rows, schemas.EVENTS), ranges=2).collect()
    assert row.totals.pageviews == 3
    assert [h.product[0].productSKU for h in row.hits] == ["abc", None, None]
    assert row.device.deviceCategory is None
