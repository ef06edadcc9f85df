"""Persons behind visitors, customers for nurture, and the weekly verdict on a weight set, by hand."""

import datetime as dt

from sessions import frame, hit, session

from leadlens.operators.people import nurture_feed, people
from leadlens.plans.backtest import model_verdicts
from leadlens.plans.customers import score_people

LINKS = "fullVisitorId string, customer_id long, consent boolean"


def test_visitors_linked_through_a_chain_are_one_person(spark):
    links = [("b", 1, True), ("c", 1, None), ("c", 2, False), ("a", 2, True), ("c", 2, False), ("z", 3, True)]
    found = people(spark.createDataFrame(links, LINKS)).collect()
    assert sorted(map(tuple, found)) == [("a", "a"), ("b", "a"), ("c", "a")]


def test_a_purchase_on_one_device_removes_the_person(spark):
    viewed, bought = [hit("2", "sku")], [hit("6", "sku")]
    rows = [
        session("phone", 1, pageviews=3, seconds=60, hits=viewed),
        session("laptop", 2, pageviews=4, seconds=60, hits=viewed),
        session("home", 3, pageviews=1, hits=viewed),
        session("work", 4, pageviews=1, hits=bought),
        session("alone", 5, pageviews=1, hits=viewed),
    ]
    links = [("phone", 1, True), ("laptop", 1, True), ("home", 2, True), ("work", 2, True)]
    found = score_people(frame(spark, rows), spark.createDataFrame(links, LINKS)).collect()
    assert sorted((r.person_id, r.visitors, r.session_count, r.total_pageviews) for r in found) == [
        ("alone", 1, 1, 1),
        ("laptop", 2, 2, 7),
    ]


def test_nurture_feed_takes_the_best_scored_consenting_visitor(spark):
    scored = [("a", 10.0, "T", 1), ("b", 30.0, "T", 2), ("c", None, "T", 3), ("d", 30.0, "T", 4)]
    audience = spark.createDataFrame(
        scored, "fullVisitorId string, propensity_score double, activation_tier string, last_visit_unixts long"
    )
    links = [("a", 1, True), ("d", 1, True), ("b", 1, True), ("b", 1, True), ("c", 2, True), ("a", 3, None), ("x", 4, True)]
    found = nurture_feed(audience, spark.createDataFrame(links, LINKS)).collect()
    assert sorted(map(tuple, found)) == [(1, 3, "b", 30.0, "T", 2), (2, 1, "c", None, "T", 3)]


def test_verdicts(spark):
    day = dt.date(2017, 4, 3)
    scores = [(day, m, f"{m}{i:02d}", float(i + 1)) for m, n in (("big", 20), ("tiny", 4)) for i in range(n)]
    scores = spark.createDataFrame(scores, "as_of date, model_name string, fullVisitorId string, raw_score double")

    def verdicts(*buyers):
        bought = spark.createDataFrame([(day, b) for b in buyers], "as_of date, fullVisitorId string")
        return {r.model_name: tuple(r)[2:] for r in model_verdicts(scores, bought).collect()}

    assert verdicts("big19", "big16", "big05") == {
        "big": (20, 3, 2, 0.5, 0.0, "pass"),
        "tiny": (4, 0, 0, None, 0.0, "no_evidence"),
    }
    assert verdicts("big19", "big18", "big00")["big"] == (20, 3, 2, 1.0, 0.5, "block")
    assert verdicts("big10")["big"][-1] == "no_evidence"
