"""Which channels earn purchases.

A purchase's path is the person's visits of the days before it, itself included. Paths of one person
overlap, so they are never listed: visits are numbered along each person's time line, a path is a
span of numbers, and a visit's share comes from a running sum over the spans that begin and end
there. A person with very many visits is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.config import DateRange
from leadlens.functions import nz
from leadlens.operators.features import VISIT, VISITOR
from leadlens.operators.ranking import with_positions, with_running_totals

SECONDS_PER_DAY = 86_400


def visits_of_people(sessions: DataFrame, people: DataFrame) -> DataFrame:
    """One row per visit with a start: its person, day, transactions, revenue, and channel of its earliest row."""
    channel = F.struct(
        F.col("visitStartTime").isNull(),
        "visitStartTime",
        F.col("trafficSource.source").isNull(),
        F.col("trafficSource.source").alias("source"),
        F.col("trafficSource.medium").isNull(),
        F.col("trafficSource.medium").alias("medium"),
    )
    visits = sessions.groupBy(VISITOR, VISIT).agg(
        F.min("visitStartTime").alias("start"),
        F.min("session_date").alias("day"),
        F.max(nz("totals.transactions")).alias("transactions"),
        F.max(nz("totals.transactionRevenue")).alias("revenue"),
        F.min(channel).alias("channel"),
    ).where("start is not null")
    known = visits.join(people, VISITOR, "left")
    person = F.coalesce("person_id", VISITOR).alias("person")
    return known.select(person, VISITOR, VISIT, "start", "day", "transactions", "revenue", "channel.source", "channel.medium")


def channel_attribution(sessions: DataFrame, people: DataFrame, window: DateRange, lookback_days: int = 14) -> DataFrame:
    """Transactions of ``window`` per channel: by first visit, by last visit, and shared by all visits of the path.

    ``people`` maps visitors to persons; others are persons of their own. Channels on no path have no row.
    """
    visits = visits_of_people(sessions, people)
    bought = F.col("day").between(F.lit(window.start), F.lit(window.end)) & (F.col("transactions") > 0)
    visits = visits.join(visits.where(bought).select("person").distinct(), "person", "left_semi")

    # A marker before the first moment of each path counts the visits that came earlier.
    moments = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("is_visit")),
        F.struct((F.col("start") - lookback_days * SECONDS_PER_DAY).alias("at"), F.lit(0).alias("is_visit")),
    )
    stacked = visits.withColumn("bought", bought).select("*", F.inline(moments)).where("is_visit = 1 or bought")
    ordered = with_positions(stacked, ["person", "at", "is_visit", VISITOR, VISIT], keep_range=True)
    counted = with_running_totals(ordered, "person", {"number": "is_visit"})
    numbered = counted.groupBy("person", VISITOR, VISIT).agg(
        F.max(F.when(F.col("is_visit") == 1, F.col("number"))).alias("number"),
        F.max(F.when(F.col("is_visit") == 0, F.col("number") + 1)).alias("path_start"),
        *[F.first(c).alias(c) for c in ("bought", "transactions", "revenue", "source", "medium")],
    )

    # Each path opens before its first visit and closes after its last one.
    length = F.col("number") - F.col("path_start") + 1
    share, revenue = F.col("transactions") / length, F.col("revenue") / F.lit(1e6) / length
    zero, count, none = F.lit(0), F.col("transactions"), F.lit(None).cast("string")

    def event(number, kind, paths, shared, money, first, last, source=none, medium=none):
        values = {
            "number": number, "kind": F.lit(kind), "paths": paths.cast("long"), "shared_delta": shared.cast("double"),
            "revenue_delta": money.cast("double"), "first": first.cast("long"), "last": last.cast("long"),
            "source": source, "medium": medium,
        }
        return F.struct(*[value.alias(name) for name, value in values.items()])

    own = F.when(F.col("bought"), count).otherwise(zero)
    opened = event(F.col("path_start"), 0, F.lit(1), share, revenue, count, zero)
    closed = event(F.col("number") + 1, 0, F.lit(-1), -share, -revenue, zero, zero)
    visit = event(F.col("number"), 1, zero, zero, zero, zero, own, F.col("source"), F.col("medium"))
    events = numbered.select("person", F.inline(F.when(F.col("bought"), F.array(visit, opened, closed)).otherwise(F.array(visit))))
    merged = events.groupBy("person", "number").agg(
        F.max("kind").alias("is_visit"),
        *[F.sum(c).alias(c) for c in ("paths", "shared_delta", "revenue_delta", "first", "last")],
        F.max("source").alias("source"),
        F.max("medium").alias("medium"),
    )
    spans = with_positions(merged, ["person", "number"], keep_range=True)
    sums = {"open_paths": "paths", "shared": "shared_delta", "shared_revenue_usd": "revenue_delta"}
    credited = with_running_totals(spans, "person", sums).where("is_visit = 1 and open_paths > 0")
    return credited.groupBy("source", "medium").agg(
        F.sum("first").alias("first_touch"),
        F.sum("last").alias("last_touch"),
        F.sum("shared").alias("shared"),
        F.sum("shared_revenue_usd").alias("shared_revenue_usd"),
    )
