"""The lift gate at its boundary, and streaming results before any row passed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from test_activation import scored

from leadlens import schemas
from leadlens.config import APRIL_2017, TIERS
from leadlens.plans.validation import lift_gate_of
from leadlens.streaming import features, feed, kpis


@pytest.mark.parametrize(
    ("top", "bottom", "verdict"),
    [
        ((11, 3), (11, 1), "pass"),  # exactly three times as many
        ((11, 3), (10, 1), "block"),
        ((7, 1), (9, 0), "pass"),
        ((7, 0), (9, 1), "block"),
        ((7, 0), (9, 0), "no_evidence"),
        ((7, 1), None, "no_evidence"),
        (None, None, "no_evidence"),
    ],
)
def test_gate(spark, top, bottom, verdict):
    rows = [(decile, *counts) for decile, counts in ((10, top), (1, bottom), (5, (8, 8))) if counts]
    gate = lift_gate_of(spark.createDataFrame(rows, "decile long, scored_users long, converters long")).collect()
    assert [r.verdict for r in gate] == [verdict]
    if top == (11, 3) and bottom == (11, 1):
        assert (gate[0].top_rate_pct, gate[0].bottom_rate_pct, gate[0].lift_ratio) == (27.273, 9.091, 3.0)


def test_streams_without_rows_give_empty_results(spark, scratch):
    landing = os.path.join(scratch, "none")
    spark.createDataFrame([], schemas.SESSIONS).write.parquet(landing)
    kpis.start_daily_kpis(spark, landing, f"{scratch}/kpis", f"{scratch}/c1").awaitTermination()
    assert kpis.read_daily_kpis(spark, f"{scratch}/kpis").count() == 0
    features.start_visitor_features(spark, landing, f"{scratch}/features", f"{scratch}/c2", APRIL_2017).awaitTermination()
    assert features.read_visitor_features(spark, f"{scratch}/features").count() == 0


def test_a_batch_below_the_minimum_tier_gives_an_empty_feed(spark, scratch):
    landing = os.path.join(scratch, "warm")
    scored(spark, {}).withColumn("activation_tier", F.lit(TIERS[1].name)).write.parquet(landing)
    feed.start_conversion_feed(spark, landing, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert feed.read_feed(spark, f"{scratch}/out").columns == list(schemas.FEED_COLUMNS)
    assert feed.read_feed(spark, f"{scratch}/out").count() == feed.read_rejects(spark, f"{scratch}/out").count() == 0
