"""Hand-computed scores over small nested sessions: caps, NULLs, empty hits and pooled visits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadlens.config import APRIL_2017, EXPORT, FULL
from leadlens.operators.features import visitor_features
from leadlens.operators.scoring import score
from leadlens.plans.scoring import export_audience_of, score_audience
from sessions import frame, hit, session


def fixture_rows():
    rows = [
        session("bounce1", 1, bounces=1, pageviews=1),
        session("bounce2", 2, bounces=1, pageviews=1),
        session("bounce2", 3, bounces=1, pageviews=1),
        session("nohits", 4, pageviews=2, hits=[]),
        session("txbuyer", 5, seconds=60, transactions=1, hits=[hit("1")]),
        session("hitbuyer", 6, seconds=60, hits=[hit("6", "A")]),
        session("browser", 7, seconds=120, hits=[hit("2", "A"), hit("2", "B")]),
        # Two rows of one visit: their hits pool, and each row adds the pooled count.
        session("split", 8, seconds=60, hits=[hit("3", "A")]),
        session("split", 8, day="2017-04-11", seconds=60, hits=[hit("3", "A")]),
        session("carter", 9, seconds=600, hits=[hit("2", "A"), hit("3", "A"), hit("5", None)]),
        session("outside", 10, day="2017-05-01", seconds=6000, hits=[hit("5", "Z")] * 5),
    ]
    views = [hit("2", f"S{i % 16:02d}") for i in range(25)]
    heavy = views + [hit("3", "S00")] * 12 + [hit("5")] * 6
    for v in range(9):
        rows.append(session("capped", 100 + v, seconds=400, hits=heavy if v == 0 else [hit("1")]))
    return rows


@pytest.fixture()
def sessions(spark):
    df = frame(spark, fixture_rows())
    return df.where(F.col("session_date").between(F.lit(APRIL_2017.start), F.lit(APRIL_2017.end)))


def test_full_raw_scores(sessions):
    got = {r.fullVisitorId: r.raw_score for r in score(visitor_features(sessions), FULL).collect()}
    assert got == pytest.approx({"bounce2": 3, "nohits": 4, "txbuyer": 5, "browser": 16, "split": 40,
                                 "carter": 42, "capped": 307})


def test_export_raw_scores(sessions):
    got = {r.fullVisitorId: r.raw_score for r in score(visitor_features(sessions), EXPORT).collect()}
    assert got == pytest.approx({"bounce2": 3, "nohits": 4, "hitbuyer": 5, "browser": 12, "split": 38,
                                 "carter": 40, "capped": 277})


def test_flagship_scaling_deciles_and_tiers(sessions):
    rows = {r.fullVisitorId: r for r in score_audience(sessions).collect()}
    assert {k: r.propensity_score for k, r in rows.items()} == {
        "bounce2": 0.0, "nohits": 0.33, "txbuyer": 0.66, "browser": 4.28, "split": 12.17,
        "carter": 12.83, "capped": 100.0,
    }
    order = ["bounce2", "nohits", "txbuyer", "browser", "split", "carter", "capped"]
    assert [rows[k].score_decile for k in order] == [1, 2, 3, 4, 5, 6, 7]
    assert rows["capped"].activation_tier == "TIER_2_WARM"
    assert rows["browser"].activation_tier == "TIER_3_BROWSER"
    assert rows["bounce2"].activation_tier == "TIER_4_LOW_SIGNAL"
    assert rows["split"].add_to_cart_events == 4
    assert rows["carter"].unique_products_viewed == 1


def test_seven_visitors_give_no_export(sessions):
    assert export_audience_of(sessions).count() == 0


def test_equal_scores_give_null_propensity_and_id_order(spark):
    rows = [session(f"v{i}", i, pageviews=1, hits=[hit("1")]) for i in range(12)]
    out = score_audience(frame(spark, rows)).orderBy("fullVisitorId").collect()
    assert all(r.propensity_score is None for r in out)
    ids = sorted(r.fullVisitorId for r in out)
    deciles = [r.score_decile for r in sorted(out, key=lambda r: r.fullVisitorId)]
    assert ids == [r.fullVisitorId for r in out]
    assert deciles == [1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10]


def test_empty_window_scores_nobody(spark):
    empty = frame(spark, fixture_rows()).where(F.lit(False))
    assert score_audience(empty).count() == 0
