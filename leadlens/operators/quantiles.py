"""Ranks from small summaries of scores (KLL sketches), which can be stored and merged.

A sketch of ``ACCURACY`` 2048 takes some ten kilobytes for any number of scores. It is read at ``POINTS``
evenly spaced ranks; the share of scores below a value is the share of these points that are
lower, right to within half a percentage point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 2_048
POINTS = 500


def summarise(scores: DataFrame, run: str = "as_of", value: str = "raw_score") -> DataFrame:
    """``(run, sketch)``: the summary of each run's scores."""
    return scores.groupBy(run).agg(F.kll_sketch_agg_double(value, F.lit(ACCURACY)).alias("sketch"))


def _points(sketch: str) -> Column:
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    return F.kll_sketch_get_quantile_double(sketch, ranks)


def _share_below(points: str, value: str) -> Column:
    """The share of the ascending ``points`` below ``value``, found by halving."""
    halves = F.array(*[F.lit(1 << bit) for bit in reversed(range(POINTS.bit_length()))])

    def reach(below: Column, step: Column) -> Column:
        return F.when(F.get(points, below + step - 1) < F.col(value), below + step).otherwise(below)

    share = F.aggregate(halves, F.lit(0), reach) / F.size(points)
    return F.when(F.col(points).isNotNull(), share)


def ranks_over_time(scores: DataFrame, sketches: DataFrame, run: str = "as_of", value: str = "raw_score") -> DataFrame:
    """Add ``rank_in_run`` and ``rank_in_past``: the share of lower scores in the row's own and in all earlier runs.

    ``sketches`` holds the summaries of these runs and of earlier ones. Every row looks its score up in the
    points of its run, one small row for each run, so no row is moved.
    """
    earlier = sketches.select(F.col(run).alias("_earlier"), F.col("sketch").alias("_sketch"))
    asked = scores.select(run).distinct()
    # Both sides have one row per run.
    past = asked.join(earlier, F.col("_earlier") < F.col(run)).groupBy(run).agg(F.kll_merge_agg_double("_sketch").alias("_past"))
    past = past.select(run, _points("_past").alias("_past_points"))
    known = sketches.select(run, _points("sketch").alias("_points")).join(past, run, "left")
    return scores.join(F.broadcast(known), run).select(
        *scores.columns,
        _share_below("_points", value).alias("rank_in_run"),
        _share_below("_past_points", value).alias("rank_in_past"),
    )
