"""Approximate reports stay inside their stated error, checked against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadlens.operators.monitoring import approx_daily_visitors, score_cutpoints
from leadlens.plans import monitoring
from leadlens.plans.scoring import stored_audience
from leadlens.sources.readers import read_sessions
from oracle import data_dir


def test_daily_visitor_estimates_within_five_percent(spark):
    for scale in ("sf0.01", "odd"):
        sessions = read_sessions(spark, f"{data_dir(scale)}/ga_sessions.parquet")
        exact = sessions.groupBy("session_date", F.col("trafficSource.source").alias("source")).agg(
            F.count_distinct("fullVisitorId").alias("exact"), F.count(F.lit(1)).alias("rows")
        )
        approx = approx_daily_visitors(sessions)
        cond = (approx.session_date == exact.session_date) & approx.source.eqNullSafe(exact.source)
        joined = approx.join(exact, cond, "full_outer").collect()
        assert len(joined) == exact.count()
        for r in joined:
            assert r.sessions == r.rows
            assert abs(r.approx_visitors - r.exact) <= 0.05 * r.exact


def test_cutpoints_are_scores_with_ranks_near_their_quantile(spark):
    folder = data_dir("sf0.01")
    scores = [r.raw_score_exact for r in stored_audience(spark, folder).select("raw_score_exact").collect()]
    n = len(scores)
    cuts = monitoring.approx_score_cutpoints(spark, folder).orderBy("q").collect()
    assert [round(r.q, 1) for r in cuts] == [round(0.1 * i, 1) for i in range(1, 10)]
    previous = None
    for r in cuts:
        assert r.cut_score in scores
        rank = sum(1 for s in scores if s <= r.cut_score)
        assert abs(rank - r.q * n) <= 0.01 * n + 1
        assert previous is None or r.cut_score >= previous
        previous = r.cut_score


def test_cutpoints_of_a_small_frame(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)], "s double")
    got = {round(r.q, 1): r.cut_score for r in score_cutpoints(df, "s", [0.1, 0.5, 0.9]).collect()}
    assert got == {0.1: 10.0, 0.5: 50.0, 0.9: 90.0}
