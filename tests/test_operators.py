"""Small building blocks: hit explosion, flattening, tier filter, bounds and JSON batches."""

from __future__ import annotations

import json
import os

import pytest

from leadlens.config import ActivationConfig
from leadlens.operators.activation import filter_min_tier
from leadlens.operators.features import explode_hits, flatten_sessions
from leadlens.operators.models import models_from_table
from leadlens.operators.ranking import score_bounds, tier_distribution
from leadlens.sources.readers import read_scored
from sessions import frame, hit, session
from test_activation import DEFAULT, scored


def test_explode_hits_drops_empty_parents(spark):
    df = frame(spark, [
        session("a", 1, hits=[hit("2", "X", "Y"), hit("3")]),
        session("b", 2, hits=[]),
        session("c", 3, hits=None),
    ])
    assert sorted((r.fullVisitorId, r.action_type) for r in explode_hits(df).collect()) == [("a", "2"), ("a", "3")]
    assert sorted(r.productSKU for r in explode_hits(df, products=True).collect()) == ["X", "Y"]


def test_flatten_sessions_defaults_missing_totals(spark):
    row = flatten_sessions(frame(spark, [session("a", 1, pageviews=None, seconds=30)])).first()
    assert (row.pageviews, row.time_on_site_sec, row.transactions, row.device_category) == (0, 30, 0, "desktop")


def test_filter_min_tier(spark):
    df = scored(spark, {"activation_tier": "TIER_1_HIGH_INTENT"}, {"activation_tier": "TIER_3_BROWSER"})
    assert filter_min_tier(df).count() == 1
    assert filter_min_tier(df, ActivationConfig(min_tier="TIER_3_BROWSER")).count() == 2
    with pytest.raises(Exception):
        filter_min_tier(scored(spark, {"activation_tier": "bogus"})).collect()


def test_score_bounds_and_distribution(spark):
    df = spark.createDataFrame([("a", 1.0, "T1"), ("b", 5.0, "T1"), ("c", 3.0, "T2")],
                               "fullVisitorId string, raw_score double, activation_tier string")
    b = score_bounds(df).first()
    assert (b.group_min, b.group_max) == (1.0, 5.0)
    got = {r.activation_tier: (r.user_count, r.share_pct) for r in tier_distribution(df).collect()}
    assert got == {"T1": (2, 66.67), "T2": (1, 33.33)}


def test_scored_batch_from_json_array_and_lines(spark, scratch):
    # Made-up rows in the shape of a scored batch.
    rows = [DEFAULT, {**DEFAULT, "fullVisitorId": "0042", "propensity_score": None}]
    array_path = os.path.join(scratch, "batch.json")
    with open(array_path, "w") as fh:
        json.dump(rows, fh)
    lines_path = os.path.join(scratch, "batch.jsonl")
    with open(lines_path, "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in rows))
    a = read_scored(spark, array_path, fmt="json", multiLine="true").collect()
    b = read_scored(spark, lines_path, fmt="json").collect()
    assert [r.fullVisitorId for r in a] == [r.fullVisitorId for r in b] == [DEFAULT["fullVisitorId"], "0042"]
    assert a[1].propensity_score is None


def test_scored_batch_rejects_malformed_json(spark, scratch):
    path = os.path.join(scratch, "bad.jsonl")
    with open(path, "w") as fh:
        fh.write('{"fullVisitorId": "1", "session_count": "many"}\n')
    with pytest.raises(Exception):
        read_scored(spark, path, fmt="json").collect()


def test_scored_batch_document_must_be_an_array(spark, scratch):
    from leadlens.sources.readers import NotAJsonArrayError

    path = os.path.join(scratch, "object.json")
    with open(path, "w") as fh:
        json.dump(DEFAULT, fh)
    with pytest.raises(NotAJsonArrayError):
        read_scored(spark, path, fmt="json", multiLine="true")


def test_every_weight_set_of_a_large_table_is_read(spark):
    terms = spark.range(12_000).selectExpr(
        "concat('model ', id div 4) AS model_name", "int(id % 4) AS term_order", "'total_pageviews' AS term",
        "double(10) AS cap", "double(id) AS weight", "'transactions' AS buyer_test",
    )
    found = models_from_table(terms)
    assert len(found) == 3_000
    assert sorted(t.weight for m in found for t in m.terms) == list(range(12_000))
