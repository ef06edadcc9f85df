"""A trailing window of visitor activity that moves by whole days.

The window holds one record per visit and per (visitor, SKU), each the sum of its days. A day
that enters is added, a day that leaves is subtracted: with a count per record, a visit or an SKU
disappears exactly when its last row does, so distinct visits and products stay right. The
latest visit start is not a sum; each record keeps the start of every day it has, usually one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.operators.features import METRICS, VISITOR, features_of_records, record_totals, session_signals

KEYS = (VISITOR, "visit", "sku")
SUMS = ("visit_rows", *METRICS)


def day_records(sessions: DataFrame) -> DataFrame:
    """The records of each session day, with the day as ``as_of``."""
    signals = session_signals(sessions).withColumn("as_of", F.col("session_date"))
    return record_totals(signals, keys=("as_of",))


def move_window(window: DataFrame | None, added: DataFrame, removed: DataFrame, removed_days: Collection[dt.date]) -> DataFrame:
    """``window`` with the records of some days added and those of others taken out.

    ``removed`` must be the records that were added for ``removed_days``. A day may be in both, to replace
    its records by corrected ones. Without a window, the result holds the added days alone.
    """
    start = F.struct(F.col("as_of").alias("day"), "start")
    none = F.array().cast("array<struct<day:date,start:bigint>>")
    starts = F.when(F.col("visit").isNotNull(), F.array(start)).otherwise(none)
    parts = added.select(*KEYS, *SUMS, starts.alias("starts")).unionByName(
        removed.select(*KEYS, *[(-F.col(c)).alias(c) for c in SUMS], none.alias("starts"))
    )
    if window is not None:
        staying = F.filter("starts", lambda s: ~s["day"].isin(*removed_days)) if removed_days else F.col("starts")
        parts = parts.unionByName(window.select(*KEYS, *SUMS, staying.alias("starts")))
    moved = parts.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS], F.flatten(F.collect_list("starts")).alias("starts"))
    return moved.where("visit_rows > 0")


def window_features(window: DataFrame) -> DataFrame:
    """The feature row of every visitor in the window."""
    return features_of_records(window.withColumn("start", F.array_max(F.col("starts")["start"])))
