"""Ranks taken from stored summaries stay within their stated error of exact ranks."""

from __future__ import annotations

import bisect
import random

from leadlens.operators import quantiles


def assert_close(rows, scores: dict) -> None:
    past: list[float] = []
    for run in sorted(scores):
        own = sorted(scores[run])
        seen = {}
        for r in (r for r in rows if r.as_of == run):
            assert abs(r.rank_in_run - bisect.bisect_left(own, r.raw_score) / len(own)) <= 0.01
            if past:
                assert abs(r.rank_in_past - bisect.bisect_left(past, r.raw_score) / len(past)) <= 0.01
            else:
                assert r.rank_in_past is None
            assert seen.setdefault(r.raw_score, (r.rank_in_run, r.rank_in_past)) == (r.rank_in_run, r.rank_in_past)
        ordered = [seen[v] for v in sorted(seen)]
        assert all(a[0] <= b[0] and (a[1] or 0) <= (b[1] or 0) for a, b in zip(ordered, ordered[1:]))
        past = sorted(past + own)


def test_ranks_with_heavy_ties_and_many_rows(spark):
    rng = random.Random(8)
    scores = {run: [rng.choice([0.0, -1.5, 2.0, round(rng.gauss(run, 9), 2)]) for _ in range(20_000)] for run in (1, 2, 4)}
    table = spark.createDataFrame([(run, v) for run, values in scores.items() for v in values], "as_of int, raw_score double")
    assert_close(quantiles.ranks_over_time(table, quantiles.summarise(table)).collect(), scores)


def test_ranks_move_no_rows(spark):
    scores = [(run, float(score)) for run in (1, 2) for score in range(quantiles.POINTS)]
    table = spark.createDataFrame(scores, "as_of int, raw_score double")
    asked = spark.createDataFrame([(2, -5.0), (2, 0.0), (2, 1e9), (2, 7.5)], table.schema)
    ranked = quantiles.ranks_over_time(asked, quantiles.summarise(table))
    above_summaries = ranked._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in above_summaries and "SortMergeJoin" not in above_summaries
    found = {r.raw_score: r.rank_in_run for r in ranked.collect()}
    assert (found[-5.0], found[0.0], found[1e9]) == (0.0, 0.0, 1.0) and abs(found[7.5] - 8 / quantiles.POINTS) < 0.01
