"""Distinct visitors of any period or channel, and how many two of them share, from small summaries.

A theta sketch keeps a fixed sample of hashed visitor ids: at most ``2**SIZE`` of them, some hundred
kilobytes for any number of visitors. Sketches of days can be united to any period, and two periods
intersected, without reading sessions again. Counts are right to within about two percent, and
an overlap to within two percent of the visitors of both groups together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 14


def daily_summaries(sessions: DataFrame) -> DataFrame:
    """``(session_date, medium, sketch)``: the visitors of each day and medium."""
    medium = F.col("trafficSource.medium").alias("medium")
    return sessions.groupBy("session_date", medium).agg(F.theta_sketch_agg("fullVisitorId", F.lit(SIZE)).alias("sketch"))


def _estimate(sketch: Column | str) -> Column:
    return F.theta_sketch_estimate(sketch).cast("double")


def returning_between_weeks(summaries: DataFrame) -> DataFrame:
    """For each two groups of a week and a medium, one later than the other: their visitors, and those in both.

    Weeks start on Monday. The groups are few: one for each week and medium, whatever the number of sessions.
    """
    week = F.trunc("session_date", "week").alias("week")
    groups = summaries.groupBy(week, "medium").agg(F.theta_union_agg("sketch", F.lit(SIZE)).alias("sketch"))
    groups = groups.withColumn("visitors", _estimate("sketch"))
    later = groups.select(*[F.col(c).alias(f"later_{c}") for c in groups.columns])
    return groups.join(later, F.col("week") < F.col("later_week")).select(
        "week",
        "medium",
        "later_week",
        "later_medium",
        "visitors",
        "later_visitors",
        _estimate(F.theta_intersection("sketch", "later_sketch")).alias("returned"),
    )
