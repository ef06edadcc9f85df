"""The score history: reruns replace whole dates, and results read earlier stay readable."""

import datetime as dt

from sessions import frame, hit, session

from leadlens.config import ScoringModel, Term
from leadlens.operators.monitoring import score_stability
from leadlens.plans import features, monitoring, scoring
from leadlens.sources.tables import read_dates, replace_dates, store

FIRST, SECOND = dt.date(2017, 4, 1), dt.date(2017, 4, 2)


def test_an_empty_rerun_clears_its_date_only(spark, scratch):
    path = f"{scratch}/history"
    rows = spark.createDataFrame([(FIRST, 1), (SECOND, 2)], "as_of date, v int")

    def stored():
        return sorted(tuple(r) for r in read_dates(spark, path, rows.schema, [FIRST, SECOND]).select("as_of", "v").collect())

    assert stored() == []
    replace_dates(rows, path, [FIRST, SECOND])
    earlier = read_dates(spark, path, rows.schema, [FIRST, SECOND])
    replace_dates(rows.where("v = 2").withColumn("v", rows.v + 7), path, [SECOND])
    assert stored() == [(FIRST, 1), (SECOND, 9)]
    replace_dates(rows.limit(0), path, [SECOND])
    assert stored() == [(FIRST, 1)]
    assert earlier.count() == 2


def test_dates_without_folders_are_replaced_one_by_one(spark, scratch):
    path = f"{scratch}/history"
    rows = spark.createDataFrame([(FIRST, 1), (SECOND, 2)], "as_of date, v int")
    replace_dates(rows, path, [FIRST, SECOND], folders=False)
    replace_dates(rows.where("v = 2").withColumn("v", rows.v + 7), path, [SECOND], folders=False)
    stored = read_dates(spark, path, rows.schema, [FIRST, SECOND])
    assert sorted((r.as_of, r.v) for r in stored.collect()) == [(FIRST, 1), (SECOND, 9)]
    replace_dates(rows.where("v = 1"), path, [FIRST, SECOND])
    assert [(r.as_of, r.v) for r in read_dates(spark, path, rows.schema, [FIRST, SECOND]).collect()] == [(FIRST, 1)]


def test_consumers_share_one_scoring_run(spark, scratch, monkeypatch):
    source, runs = f"{scratch}/ga_sessions.parquet", []
    compute = features.feat.visitor_features
    monkeypatch.setattr(features.feat, "visitor_features", lambda *a: runs.append(a) or compute(*a))
    frame(spark, [session("a", 1, hits=[hit("2", "sku")])]).write.parquet(source)
    for job in (scoring.score_visitors, scoring.top_scored_visitors, features.visitor_features, monitoring.tier_profile, scoring.score_visitors):
        assert job(spark, scratch).count() == 1
    assert len(runs) == 1
    light = scoring.stored_audience(spark, scratch, model=ScoringModel("LIGHT", (Term("session_count", None, 7.0),)))
    assert [r.raw_score for r in light.collect()] == [7.0] and len(runs) == 1  # other weights, the same features
    frame(spark, [session("b", 2, hits=[hit("2", "sku")])]).write.mode("append").parquet(source)
    assert scoring.score_visitors(spark, scratch).count() == 2 and len(runs) == 2


def test_tier_churn_shuffles_one_row_per_visitor(spark, scratch):
    day = [dt.date(2017, 4, n) for n in range(1, 7)]
    high, warm = "TIER_1_HIGH_INTENT", "TIER_2_WARM"
    rows = [("stays", d, high) for d in day[:4]] + [("moves", day[0], high), ("moves", day[1], warm), ("back", day[0], warm), ("back", day[2], warm)]
    rows += [(None, day[0], high), (None, day[1], high), ("late", day[5], warm)]
    churn = score_stability(spark.createDataFrame(rows, "fullVisitorId string, as_of date, activation_tier string"))
    found = {r.as_of.day: (r.carried_over, r.tier_changes, r.change_pct, r.entered, r.left) for r in churn.collect()}
    # A row without a visitor id enters and leaves every day; nobody was scored on the fifth day.
    assert found == {2: (2, 1, 50.0, 1, 2), 3: (1, 0, 0.0, 1, 2), 4: (1, 0, 0.0, 0, 1), 5: (0, 0, None, 0, 1), 6: (0, 0, None, 1, 0)}

    visitors = spark.range(2_000).selectExpr("CAST(id AS string) AS fullVisitorId", "explode(sequence(DATE'2017-04-01', DATE'2017-04-30')) AS as_of")
    stored = store(visitors.selectExpr("*", f"'{warm}' AS activation_tier").coalesce(1), f"{scratch}/by_visitor")
    churn = score_stability(stored)
    assert churn.count() == 29 and "Join" not in churn._jdf.queryExecution().executedPlan().toString()
    assert score_stability(stored.limit(0)).count() == 0
