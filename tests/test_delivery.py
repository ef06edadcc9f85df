"""Delivery against the ledger: what is sent, what is recorded, and what a rerun does."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from test_activation import scored

from leadlens import schemas
from leadlens.operators import learning
from leadlens.operators.monitoring import row_fingerprint
from leadlens.plans.delivery import ActivationRun, deliver_batch, deliver_new, deliver_or_hold
from leadlens.schemas import FEED_COLUMNS
from leadlens.streaming.common import read_parquet_or_empty


@pytest.fixture()
def accept():
    return lambda batch: None


@pytest.fixture()
def job(spark, scratch):
    batch = scored(spark, {}, {"fullVisitorId": "2"}, {"fullVisitorId": "2"}, {"fullVisitorId": "3", "last_visit_unixts": None})
    appended = f"{scratch}/ledger"

    def run(**options):
        ledger = read_parquet_or_empty(spark, appended, schemas.UPLOAD_LEDGER)
        return deliver_batch(batch, ledger, appended, f"{scratch}/rejects", **options).collect()

    return run


def test_a_dry_run_does_not_stop_the_live_run_and_a_second_live_run_sends_nothing(spark, scratch, job, accept):
    assert len(job()) == 2
    sent = job(dry_run=False, send=accept)
    assert sorted(r.google_click_id for r in sent) == ["LEAD_SCORE_0731905526418", "LEAD_SCORE_2"]
    assert job(dry_run=False, send=accept) == []
    rejects = spark.read.parquet(f"{scratch}/rejects").collect()
    assert [(r.fullVisitorId, r.reject_reason) for r in rejects] == [("3", "invalid_last_visit")]


def test_refused_rows_are_sent_again(job, accept):
    def refuse(batch):
        raise OSError("down")

    assert {r.status for r in job(dry_run=False, send=refuse, backoff_ms=0)} == {"FAILED"}
    assert {r.status for r in job(dry_run=False, send=accept)} == {"UPLOADED"}


def test_a_run_is_held_unless_its_gate_passed(spark, scratch, accept):
    feed = spark.createDataFrame([("c1", "lead", "2017-04-02 00:00:00+00:00", "1.00", "USD")], schemas.FEED)
    ledger = spark.createDataFrame([], schemas.UPLOAD_LEDGER)

    def statuses(verdict):
        run = ActivationRun(Row(verdict=verdict), feed, feed, feed)
        results = deliver_or_hold(run, ledger, f"{scratch}/{verdict}", dry_run=False, send=accept)
        return [(r.google_click_id, r.status, r.attempts) for r in results.collect()]

    assert statuses("no_evidence") == statuses("block") == [("c1", "HELD", 0)]
    assert statuses("pass") == [("c1", "UPLOADED", 1)]


def test_learned_probabilities(spark):
    names = [t.feature.replace("minutes_on_site", "total_time_on_site_sec") for t in learning.FULL.terms]
    rows = [(str(i), i % 2, *[float(5 * (i % 2))] * len(names)) for i in range(60)]
    table = spark.createDataFrame(rows, f"fullVisitorId string, label int, {', '.join(f'{n} double' for n in names)}")
    found = learning.predict(*learning.fit_propensity(table), table).collect()
    assert len(found) == 60
    assert all(0 <= r.purchase_probability <= 1 and (r.purchase_probability > 0.5) == bool(r.label) for r in found)
    assert learning.predict(*learning.fit_propensity(table.limit(0)), table.limit(0)).count() == 0


def test_rows_a_microsecond_apart_have_different_fingerprints(spark):
    times = spark.range(2).select(F.timestamp_micros(F.col("id") + 1_491_300_000_000_000).alias("at"))
    assert times.select(row_fingerprint(times)).distinct().count() == 2


def test_many_short_rows_are_sent_by_many_tasks(spark, scratch):
    ledger = spark.createDataFrame([], schemas.UPLOAD_LEDGER)
    columns = [F.concat(F.lit(f"{c} "), F.col("id").cast("string")).alias(c) for c in FEED_COLUMNS]
    feed = spark.range(0, 2_000, 1, 1).select(*columns)  # made up for the test
    sent = deliver_new(feed, ledger, f"{scratch}/ledger", batch_size=10).groupBy("partition_id").count().collect()
    assert len(sent) == 20 and max(r["count"] for r in sent) <= 110 and sum(r["count"] for r in sent) == 2_000
