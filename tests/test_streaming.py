"""Streaming jobs: final state equals the batch result, and restarts never double count."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from leadlens import schemas
from leadlens.config import APRIL_2017
from leadlens.operators.features import visitor_features
from leadlens.operators.kpis import baseline_kpis
from leadlens.sources.readers import read_sessions
from leadlens.streaming import features as feature_stream
from leadlens.streaming import kpis as kpi_stream
from oracle import data_dir, normalized
from sessions import frame, hit, session


def _landing(spark, scratch, parts):
    """Copy the session rows into a landing folder as several files, oldest exports first."""
    src = read_sessions(spark, f"{data_dir('sf0.01')}/ga_sessions.parquet")
    landing = os.path.join(scratch, "landing")
    ordered = src.withColumn("_part", F.ntile(parts).over(Window.orderBy("exported_at")))
    staged = os.path.join(scratch, "staged")
    ordered.write.partitionBy("_part").parquet(staged)
    os.makedirs(landing)
    return staged, landing


def _land(staged, landing, part):
    folder = os.path.join(staged, f"_part={part}")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(folder, name), os.path.join(landing, f"p{part}-{name}"))


def test_daily_kpis_survive_restart(spark, scratch):
    staged, landing = _landing(spark, scratch, 3)
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    _land(staged, landing, 1)
    kpi_stream.start_daily_kpis(spark, landing, state, ckpt).awaitTermination()
    for part in (2, 3):
        _land(staged, landing, part)
    # A restart with the same checkpoint processes only the new files.
    kpi_stream.start_daily_kpis(spark, landing, state, ckpt).awaitTermination()
    kpi_stream.start_daily_kpis(spark, landing, state, ckpt).awaitTermination()
    got = kpi_stream.read_daily_kpis(spark, state)
    want = baseline_kpis(spark.read.schema(schemas.SESSIONS).parquet(landing), by=["session_date"])
    assert normalized(got.collect()) == normalized(want.collect())


def test_visitor_features_upsert_matches_batch(spark, scratch):
    staged, landing = _landing(spark, scratch, 2)
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    _land(staged, landing, 1)
    feature_stream.start_visitor_features(spark, landing, state, ckpt, APRIL_2017, buckets=4).awaitTermination()
    _land(staged, landing, 2)
    feature_stream.start_visitor_features(spark, landing, state, ckpt, APRIL_2017, buckets=4).awaitTermination()
    got = feature_stream.read_visitor_features(spark, state)
    sessions = spark.read.schema(schemas.SESSIONS).parquet(landing).where(
        F.col("session_date").between(F.lit(APRIL_2017.start), F.lit(APRIL_2017.end))
    )
    assert normalized(got.collect()) == normalized(visitor_features(sessions).collect())


def test_conversion_feed_stream_survives_restart(spark, scratch):
    from leadlens.operators.activation import conversion_feed, conversion_rejects, route_conversions
    from leadlens.sources.readers import read_scored
    from leadlens.streaming import feed as feed_stream

    scored = read_scored(spark, f"{data_dir('odd')}/scored_visitors.parquet")
    staged = os.path.join(scratch, "staged")
    scored.withColumn("_part", F.when(F.rand(7) < 0.5, 1).otherwise(2)).write.partitionBy("_part").parquet(staged)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _land(staged, landing, 1)
    feed_stream.start_conversion_feed(spark, landing, out, ckpt).awaitTermination()
    _land(staged, landing, 2)
    feed_stream.start_conversion_feed(spark, landing, out, ckpt).awaitTermination()
    feed_stream.start_conversion_feed(spark, landing, out, ckpt).awaitTermination()
    routed = route_conversions(scored)
    assert normalized(feed_stream.read_feed(spark, out).collect()) == normalized(conversion_feed(routed).collect())
    assert normalized(feed_stream.read_rejects(spark, out).collect()) == normalized(conversion_rejects(routed).collect())


def test_visitor_features_keep_only_what_they_count(spark, scratch, monkeypatch):
    read, asked = feature_stream.read_stream, []
    monkeypatch.setattr(feature_stream, "read_stream", lambda s, path, schema: asked.append(schema) or read(s, path, schema))
    frame(spark, [session("a", 1, hits=[hit("2", "sku")])]).write.parquet(f"{scratch}/landing")
    feature_stream.start_visitor_features(spark, f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ckpt", APRIL_2017).awaitTermination()
    row = feature_stream.read_visitor_features(spark, f"{scratch}/state").first()
    assert (row.fullVisitorId, row.product_detail_views, row.unique_products_viewed) == ("a", 1, 1)
    assert "v2ProductName" not in asked[0].simpleString() and "pagePath" not in asked[0].simpleString()
