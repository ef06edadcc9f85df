"""Visitors of two weeks and their overlap, estimated from stored summaries, against exact counts."""

from __future__ import annotations

import duckdb

from leadlens.operators.returning import daily_summaries, returning_between_weeks
from leadlens.plans import monitoring
from oracle import data_dir

EXACT = """
    WITH seen AS (
      SELECT DISTINCT CAST(date_trunc('week', session_date) AS DATE) AS week, trafficSource.medium AS medium, fullVisitorId AS v
      FROM {source}
    ), sizes AS (SELECT week, medium, COUNT(*) AS n FROM seen GROUP BY ALL),
    shared AS (
      SELECT a.week, a.medium, b.week AS later_week, b.medium AS later_medium, COUNT(*) AS n
      FROM seen a JOIN seen b ON a.v = b.v AND a.week < b.week GROUP BY ALL
    )
    SELECT a.week, a.medium, b.week, b.medium, a.n, b.n, COALESCE(s.n, 0)
    FROM sizes a JOIN sizes b ON a.week < b.week
    LEFT JOIN shared s ON s.week = a.week AND s.later_week = b.week
      AND s.medium IS NOT DISTINCT FROM a.medium AND s.later_medium IS NOT DISTINCT FROM b.medium
"""


def assert_close(found, source: str) -> None:
    exact = {tuple(r[:4]): r[4:] for r in duckdb.sql(EXACT.format(source=source)).fetchall()}
    assert len(found) == len(exact) and {tuple(r[:4]) for r in found} == set(exact)
    for r in found:
        first, later, shared = exact[tuple(r[:4])]
        assert abs(r.visitors - first) <= 0.05 * first and abs(r.later_visitors - later) <= 0.05 * later
        assert abs(r.returned - shared) <= 0.05 * (first + later - shared)


def test_against_exact_counts(spark):
    for folder in (data_dir("sf0.1"), data_dir("odd")):
        found = monitoring.returning_visitors(spark, folder).collect()
        assert_close(found, f"'{folder}/ga_sessions.parquet'")


def test_more_visitors_than_a_summary_holds(spark, scratch):
    rows = spark.range(200_000).selectExpr(
        "date_add(DATE '2017-03-01', CAST(id % 14 AS INT)) AS session_date",
        "CAST(xxhash64(id DIV 14) % 90000 AS STRING) AS fullVisitorId",
        "named_struct('medium', IF(id % 3 = 0, NULL, 'cpc')) AS trafficSource",
    )
    rows.unionByName(rows.limit(5000)).write.parquet(f"{scratch}/rows")  # repeated rows change nothing
    table = spark.read.parquet(f"{scratch}/rows")
    assert_close(returning_between_weeks(daily_summaries(table)).collect(), f"'{scratch}/rows/*.parquet'")
