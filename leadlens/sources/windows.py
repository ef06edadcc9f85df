"""A stored moving window: the records of each day, and the windows built from them.

``days`` holds the records of each session day, ``windows`` one table per activation date, and
``contents`` says which stored day went into which window. A window is made from the latest
earlier one: only days that entered, left or were stored anew since then are read. Nothing is
overwritten, so a run that fails before its last write changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.config import DateRange
from leadlens.operators.moving_window import day_records, move_window
from leadlens.schemas import DAY_RECORDS, DAYS_SEEN, WINDOW_CONTENTS, WINDOW_RECORDS
from leadlens.sources.tables import latest_runs, read_runs, replace_dates
from leadlens.streaming.common import read_parquet_or_empty


def refresh_days(sessions: DataFrame, root: str, dates: Collection[dt.date]) -> list[dt.date]:
    """Store the records of those ``dates`` that are new or got further rows; return these dates.

    A day counts as changed when its number of rows or its latest export time differs from when it
    was stored. Finding that out reads two narrow columns; whole rows are read of changed days only.
    """
    spark = sessions.sparkSession
    landed = sessions.where(F.col("session_date").isin(*dates)).groupBy(F.col("session_date").alias("as_of"))
    present = {r.as_of: (r.n, r.latest) for r in landed.agg(F.count("*").alias("n"), F.max("exported_at").alias("latest")).collect()}
    log = read_parquet_or_empty(spark, f"{root}/seen", DAYS_SEEN).where(F.col("as_of").isin(*dates))
    latest = log.groupBy("as_of").agg(F.max_by(F.struct("rows", "latest"), "written_at").alias("s"))
    seen = {r.as_of: (r.s.rows, r.s.latest) for r in latest.collect()}  # one row per date, as above
    changed = [d for d in dates if present.get(d, (0, None)) != seen.get(d)]
    if changed:
        replace_dates(day_records(sessions.where(F.col("session_date").isin(*changed))), f"{root}/days", changed)
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(d, *present.get(d, (0, None)), now) for d in changed]
        spark.createDataFrame(rows, DAYS_SEEN).coalesce(1).write.mode("append").parquet(f"{root}/seen")
    return changed


def _latest_window(spark: SparkSession, root: str, as_of: dt.date, days: int) -> tuple[str | None, dict[dt.date, str]]:
    """The nearest stored window that overlaps the one before ``as_of``, and the stored days in it."""
    log = read_parquet_or_empty(spark, f"{root}/contents", WINDOW_CONTENTS)
    near = log.where(F.col("as_of").between(F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of)))
    nearest = near.agg(F.max(F.struct("as_of", "written_at", "window")).alias("w")).first().w
    if nearest is None:
        return None, {}
    return nearest.window, {r.day: r.run for r in near.where(F.col("window") == nearest.window).collect()}


def move_to(spark: SparkSession, root: str, as_of: dt.date, days: int = 30) -> DataFrame:
    """The records of the ``days`` days before ``as_of``, all of which must be stored."""
    stored = latest_runs(spark, f"{root}/days")
    wanted = {day: stored[day] for day in DateRange.trailing(as_of, days).dates()}
    window, held = _latest_window(spark, root, as_of, days)
    added, removed = dict(wanted.items() - held.items()), dict(held.items() - wanted.items())

    def records(runs: dict[dt.date, str]) -> DataFrame:
        return read_runs(spark, f"{root}/days", DAY_RECORDS, runs)

    def read(name: str) -> DataFrame:
        return spark.read.schema(WINDOW_RECORDS).parquet(f"{root}/windows/{name}")

    if window is not None and not added and not removed:
        return read(window)
    moved = move_window(read(window) if window else None, records(added), records(removed), list(removed))
    name, now = uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc)
    moved.write.parquet(f"{root}/windows/{name}")
    contents = [(as_of, name, day, run, now) for day, run in wanted.items()]
    spark.createDataFrame(contents, WINDOW_CONTENTS).coalesce(1).write.mode("append").parquet(f"{root}/contents")
    return read(name)
