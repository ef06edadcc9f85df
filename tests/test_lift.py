"""Intervals of the lift against resampling the visitors themselves."""

from __future__ import annotations

import math

import duckdb
import numpy as np

from leadlens.operators.lift import CELLS, lift_intervals
from leadlens.plans import backtest, models
from oracle import data_dir

COLUMNS = "model_name string, " + ", ".join(f"{c} bigint" for c in CELLS)


def resampled_lifts(cells: tuple[int, ...], draws: int = 4000) -> np.ndarray:
    """Lifts of samples that draw every single visitor with replacement."""
    visitors = np.repeat(np.arange(5), cells)
    lifts = []
    rng = np.random.default_rng(1)
    for _ in range(draws):
        n = np.bincount(rng.choice(visitors, len(visitors)), minlength=5)
        top, bottom = (n[i] / (n[i] + n[i + 1]) if n[i] + n[i + 1] else 0.0 for i in (0, 2))
        if top or bottom:
            lifts.append(top / bottom if bottom else math.inf)
    return np.array(lifts)


def test_bounds_enclose_the_middle_of_resampled_lifts(spark):
    tables = {"clear": (40, 60, 10, 90, 800), "few": (3, 7, 1, 9, 80), "small": (1, 1, 1, 0, 3), "one sided": (5, 45, 0, 50, 400)}
    rows = [(name, *cells) for name, cells in tables.items()]
    rows += [("nobody", 0, 10, 0, 10, 80), ("alone", 1, 0, 0, 0, 0)]
    table = spark.createDataFrame(rows, COLUMNS)
    found = {r.model_name: r for r in lift_intervals(table).collect()}
    assert found == {r.model_name: r for r in lift_intervals(table.repartition(3)).collect()}
    for name, cells in tables.items():
        lifts, r = resampled_lifts(cells), found[name]
        assert np.mean(lifts < r.lower) <= 0.04 and np.mean(lifts <= r.lower) >= 0.01
        assert np.mean(lifts < r.upper) <= 0.99 and np.mean(lifts <= r.upper) >= 0.96
        assert r.lower <= r.lift <= r.upper
    assert found["one sided"].lift == math.inf == found["alone"].lift == found["alone"].lower
    assert (found["nobody"].lift, found["nobody"].lower, found["nobody"].upper) == (None, None, None)


def test_counts_of_the_weight_sets(spark, monkeypatch):
    """Decile counts of every model, from the scores of the same span by another engine."""
    folder = data_dir("odd")
    found = {r.model_name: (r.top_buyers, r.bottom_buyers) for r in backtest.lift_confidence(spark, folder).collect()}
    monkeypatch.setattr(models, "APRIL_2017", backtest.HOLDOUT_SCORING)
    scores = models.model_scores(spark, folder).toPandas()
    sessions = f"{folder}/ga_sessions.parquet"
    wanted = duckdb.sql(f"""
        WITH ranked AS (
          SELECT *, NTILE(10) OVER (PARTITION BY model_name ORDER BY raw_score, fullVisitorId) AS decile
          FROM scores WHERE raw_score > 0
        ), buyers AS (
          SELECT fullVisitorId FROM '{sessions}' WHERE session_date BETWEEN '2017-04-21' AND '2017-04-30'
          GROUP BY 1 HAVING SUM(totals.transactions) > 0
        )
        SELECT model_name, COUNT(*) FILTER (decile = 10 AND b.fullVisitorId IS NOT NULL),
               COUNT(*) FILTER (decile = 1 AND b.fullVisitorId IS NOT NULL)
        FROM ranked LEFT JOIN buyers b USING (fullVisitorId) GROUP BY 1
    """).fetchall()
    assert found == {name: (top, bottom) for name, top, bottom in wanted}
