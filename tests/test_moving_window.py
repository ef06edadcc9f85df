"""Windows that move by whole days hold what a window computed from all sessions holds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadlens.config import DateRange
from leadlens.operators.features import visitor_features
from leadlens.operators.moving_window import window_features
from leadlens.sources import windows
from oracle import normalized
from sessions import frame, hit, session


def day(n: int) -> dt.date:
    return dt.date(2017, 4, n)


def test_distinct_visits_products_and_starts_survive_subtraction(spark, scratch):
    rows = [
        session("a", 1, day="2017-04-01", start=100, hits=[hit("2", "X"), hit("3", "Y")]),
        session("a", 1, day="2017-04-02", start=50, pageviews=2, hits=[hit("2", "X")]),  # a visit split at midnight
        session("a", 2, day="2017-04-03", start=70, hits=[hit("2", "Y", "Y")]),
        session("a", 2, day="2017-04-03", start=70, hits=[hit("2", "Y", "Y")]),  # an exact copy
        session("b", 3, day="2017-04-01", start=None, bounces=1, hits=None),
        session("c", 4, day="2017-04-04", seconds=9, hits=[hit("6", "Z")]),
    ]
    table = frame(spark, rows)
    for as_of in (3, 4, 5, 7, 4, 9):  # forward, over a gap, back, and past all sessions
        span = DateRange.trailing(day(as_of), 2)
        windows.refresh_days(table, scratch, span.dates())
        got = window_features(windows.move_to(spark, scratch, day(as_of), 2))
        want = visitor_features(table.where(F.col("session_date").between(F.lit(span.start), F.lit(span.end))))
        assert got.columns == want.columns
        assert normalized(got.collect()) == normalized(want.collect())


def test_only_new_and_changed_days_are_read_again(spark, scratch):
    early = [session("a", i, day=f"2017-04-{i:02d}", hits=[hit("2", "X")]) for i in range(1, 6)]
    late = session("z", 9, day="2017-04-03", hits=[hit("3", "Y")], exported=dt.datetime(2017, 5, 9))
    span = [day(i) for i in range(1, 5)]
    assert windows.refresh_days(frame(spark, early), scratch, span) == span
    assert windows.refresh_days(frame(spark, early), scratch, span) == []
    windows.move_to(spark, scratch, day(5), 4)
    table = frame(spark, [*early, late])
    assert windows.refresh_days(table, scratch, [*span[1:], day(5)]) == [day(3), day(5)]
    got = window_features(windows.move_to(spark, scratch, day(6), 4))
    assert normalized(got.collect()) == normalized(visitor_features(table.where("session_date > '2017-04-01'")).collect())
