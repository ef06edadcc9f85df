"""Properties the jobs promise, checked on the shipped tables and on derived inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadlens.config import APRIL_2017
from leadlens.operators.activation import route_conversions, run_summary
from leadlens.operators.features import visitor_features
from leadlens.operators.identity import hashed_customer_ids
from leadlens.plans import monitoring
from leadlens.sources.readers import read_scored, read_sessions, read_table
from oracle import data_dir, normalized


def test_count_once_features_ignore_added_copies(spark):
    sessions = read_sessions(spark, f"{data_dir('odd')}/ga_sessions.parquet", APRIL_2017)
    copies = sessions.limit(200).withColumn("exported_at", F.col("exported_at") + F.expr("INTERVAL 3 DAYS"))
    base = visitor_features(sessions, count_once=True).collect()
    grown = visitor_features(sessions.unionByName(copies).unionByName(copies), count_once=True).collect()
    assert normalized(base) == normalized(grown)


def test_hash_ignores_case_and_surrounding_spaces(spark):
    ids = read_table(spark, data_dir("sf0.01"), "visitor_identities")
    noisy = ids.withColumn("email", F.concat(F.lit("  "), F.upper("email"), F.lit("\t ")))
    assert normalized(hashed_customer_ids(ids).collect()) == normalized(hashed_customer_ids(noisy).collect())


def test_routing_accounts_for_every_row(spark):
    for scale in ("sf0.01", "odd"):
        scored = read_scored(spark, f"{data_dir(scale)}/scored_visitors.parquet")
        s = run_summary(route_conversions(scored)).first()
        assert s.input_rows == s.exported + s.skipped + s.failed == scored.count()


def test_percentiles_are_bounded_and_monotone(spark):
    rows = monitoring.percentile_rank(spark, data_dir("sf0.01")).collect()
    assert all(0.0 <= r.percentile_rank <= 1.0 for r in rows)
    ordered = sorted(rows, key=lambda r: (r.raw_score, r.percentile_rank))
    assert all(a.percentile_rank <= b.percentile_rank for a, b in zip(ordered, ordered[1:]))
