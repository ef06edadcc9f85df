"""Sessions from a live event log equal those of the whole log, whatever order the events arrive in."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from leadlens import schemas
from leadlens.operators.sessionize import sessionize
from leadlens.plans import streams
from leadlens.sources.readers import read_table
from leadlens.streaming import sessions
from oracle import data_dir


def _texts(df) -> list[str]:
    return sorted(str(r) for r in df.collect())


def test_late_events_and_restarts(spark, scratch):
    events = read_table(spark, data_dir("odd"), "events").where("user_id % 5 = 0 OR user_id IS NULL")
    landing, state, checkpoint = (os.path.join(scratch, n) for n in ("landing", "state", "checkpoint"))
    staged = os.path.join(scratch, "staged")
    events.withColumn("part", F.pmod(F.xxhash64("event_id"), F.lit(3))).repartition(1).write.partitionBy("part").parquet(staged)
    os.makedirs(landing)

    def land(part: int) -> None:
        folder = os.path.join(staged, f"part={part}")
        for name in (n for n in os.listdir(folder) if n.endswith(".parquet")):
            shutil.copy(os.path.join(folder, name), os.path.join(landing, f"{part}-{name}"))

    for parts in ((0,), (1, 2), ()):  # the last start finds nothing new
        for part in parts:
            land(part)
        sessions.start_event_sessions(spark, landing, state, checkpoint, buckets=4, max_files=1).awaitTermination()
        landed = spark.read.schema(schemas.EVENTS).parquet(landing)
        found = sessions.read_event_sessions(spark, state)
        assert _texts(found) == _texts(sessionize(landed).select(found.columns))


def test_whole_log_and_empty_log(spark, scratch):
    found = streams.live_event_sessions(spark, data_dir("sf0.001"))
    assert _texts(found) == _texts(sessionize(read_table(spark, data_dir("sf0.001"), "events")).select(found.columns))
    spark.createDataFrame([], schemas.EVENTS).write.parquet(f"{scratch}/events.parquet")
    assert streams.live_event_sessions(spark, scratch).count() == 0
