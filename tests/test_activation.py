"""Activation routing, formatting and accounting on small scored batches."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from leadlens.config import ActivationConfig
from leadlens.functions import fixed_two_places, utc_text_from_epoch
from leadlens.operators.activation import conversion_feed, conversion_rejects, route_conversions, run_summary
from leadlens.schemas import SCORED_VISITORS

# A made-up row for these tests.
DEFAULT = dict(
    fullVisitorId="0731905526418", session_count=5, total_pageviews=23, total_minutes_on_site=31.75,
    unique_products_viewed=4, product_detail_views=11, add_to_cart_events=2, checkout_initiations=0,
    raw_score=58.5, propensity_score=61.25, score_decile=9, activation_tier="TIER_1_HIGH_INTENT",
    last_visit_unixts=1491300000,
)


def scored(spark, *changes):
    rows = [tuple({**DEFAULT, **c}[f.name] for f in SCORED_VISITORS.fields) for c in changes]
    return spark.createDataFrame(rows, SCORED_VISITORS)


def summary(df, config=ActivationConfig()):
    return run_summary(route_conversions(df, config)).first().asDict()


def test_empty_batch(spark):
    assert summary(scored(spark)) == dict(input_rows=0, exported=0, skipped=0, failed=0, uploaded=0)


def test_default_row_formats_exactly(spark):
    row = conversion_feed(route_conversions(scored(spark, {}))).first()
    assert tuple(row) == ("LEAD_SCORE_0731905526418", "Predictive Lead Score - Tier 1",
                          "2017-04-04 10:00:00+00:00", "61.25", "USD")


@pytest.mark.parametrize("last", [0, -100, -1, None])
def test_bad_last_visit_is_rejected(spark, last):
    rej = conversion_rejects(route_conversions(scored(spark, {"last_visit_unixts": last}))).first()
    assert rej.reject_reason == "invalid_last_visit"


@pytest.mark.parametrize(
    "change,reason",
    [
        ({"fullVisitorId": ""}, "missing_id"),
        ({"fullVisitorId": None}, "missing_id"),
        ({"propensity_score": math.nan}, "invalid_score"),
        ({"propensity_score": None}, "invalid_score"),
        ({"propensity_score": 150.0}, "score_out_of_range"),
        ({"propensity_score": -0.5}, "score_out_of_range"),
        ({"activation_tier": "tier_1_high_intent"}, "unknown_tier"),
        ({"activation_tier": None}, "unknown_tier"),
    ],
)
def test_first_failing_reason(spark, change, reason):
    rej = conversion_rejects(route_conversions(scored(spark, change))).collect()
    assert [r.reject_reason for r in rej] == [reason]


@pytest.mark.parametrize(
    "last,text",
    [
        (253402300799, "9999-12-31 23:59:59+00:00"),
        (253402300800, "10000-01-01 00:00:00+00:00"),
        (253402300800 + 146097 * 86400 * 3 + 86400 * 59, "11200-02-29 00:00:00+00:00"),
    ],
)
def test_far_future_is_valid(spark, last, text):
    row = conversion_feed(route_conversions(scored(spark, {"last_visit_unixts": last}))).first()
    assert row.conversion_time == text


def test_bounds_are_valid(spark):
    feed = conversion_feed(route_conversions(scored(spark, {"propensity_score": 0.0}, {"propensity_score": 100.0})))
    assert sorted(r.conversion_value for r in feed.collect()) == ["0.00", "100.00"]


def test_tier_threshold_and_skips(spark):
    df = scored(spark, {"activation_tier": "TIER_1_HIGH_INTENT"}, {"activation_tier": "TIER_2_WARM"},
                {"activation_tier": "TIER_4_LOW_SIGNAL"})
    assert summary(df) == dict(input_rows=3, exported=1, skipped=2, failed=0, uploaded=1)
    two = ActivationConfig(min_tier="TIER_2_WARM")
    assert summary(df, two) == dict(input_rows=3, exported=2, skipped=1, failed=0, uploaded=2)


def test_malformed_low_tier_row_is_skipped(spark):
    df = scored(spark, {"activation_tier": "TIER_3_BROWSER", "fullVisitorId": ""})
    assert summary(df) == dict(input_rows=1, exported=0, skipped=1, failed=0, uploaded=0)


def test_bad_row_is_counted_not_raised(spark):
    df = scored(spark, {}, {"fullVisitorId": ""})
    assert summary(df) == dict(input_rows=2, exported=1, skipped=0, failed=1, uploaded=1)


def test_strict_mode_raises_on_unknown_tier(spark):
    with pytest.raises(Exception):
        route_conversions(scored(spark, {"activation_tier": "GOLD"}), strict=True).collect()


@pytest.mark.parametrize(
    "value,text",
    [(1.005, "1.00"), (0.125, "0.13"), (0.375, "0.38"), (2.675, "2.67"), (87.5, "87.50"), (0.0, "0.00"),
     (100.0, "100.00"), (1234.5678, "1234.57"), (0.005, "0.01"), (99.995, "100.00"),
     (0.285, "0.28"), (8.345, "8.35")],
)
def test_two_places_round_exact_binary_half_up(spark, value, text):
    got = spark.range(1).select(fixed_two_places(F.lit(value)).alias("t")).first().t
    assert got == text


def test_utc_text_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = spark.range(1).select(utc_text_from_epoch(F.lit(1493078400)).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2017-04-25 00:00:00+00:00"


def test_multiplier_applies_to_value(spark):
    config = ActivationConfig(value_multiplier=0.5)
    row = conversion_feed(route_conversions(scored(spark, {}), config), config).first()
    assert row.conversion_value == "30.63"


def test_two_places_equal_exact_decimal_rounding(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rnd = random.Random(11)
    values = [rnd.randrange(0, 10_000_000) / 1000.0 for _ in range(3000)]
    values += [k / 8.0 for k in range(0, 800)] + [rnd.random() * 100 for _ in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(fixed_two_places(F.col("v")).alias("t")).collect()]
    want = [str(Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for v in values]
    assert got == want


def test_tier_audience_rows_without_value_or_visit_go_to_rejects(spark, scratch):
    from leadlens.plans.activation import write_tier_audiences

    rows = [("a", 1.5, 1_490_000_000), ("b", None, 1_490_000_000), ("c", 2.0, None), ("d", 2.0, 0)]
    audiences = spark.createDataFrame(
        [(i, "TIER_1", "Lead", value, "USD", last) for i, value, last in rows],
        "fullVisitorId string, activation_tier string, conversion_name string, conversion_value double, "
        "conversion_currency string, last_visit_unixts long",
    )
    write_tier_audiences(audiences, f"{scratch}/feed", f"{scratch}/rejects")
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert {tuple(r) for r in rejects.collect()} == {tuple(r) for r in audiences.where("fullVisitorId <> 'a'").collect()}
    sent = spark.read.option("recursiveFileLookup", True).text(f"{scratch}/feed").where("value like '%Lead%'")
    assert sent.count() == 1
