"""CSV bytes, delivery retries, stored tables and declared-schema reads."""

from __future__ import annotations

import glob
import os

import pandas as pd
import pytest

from leadlens import schemas
from leadlens.sources.csv import csv_lines, write_conversions_csv
from leadlens.sources.delivery import deliver, receipts
from leadlens.sources.readers import MissingColumnsError, read_scored

HEADER = "Google Click ID,Conversion Name,Conversion Time,Conversion Value,Conversion Currency"


def feed(spark, rows):
    return spark.createDataFrame(rows, schemas.FEED)


def _files(path):
    out = []
    for name in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(name, "rb") as fh:
            out.append(fh.read().decode("utf-8"))
    return out


def test_csv_quoting_and_header(spark, scratch):
    rows = [("plain", "with,comma", 'with"quote', "line\nbreak", "")]
    path = os.path.join(scratch, "csv")
    write_conversions_csv(feed(spark, rows).coalesce(1), path)
    (text,) = _files(path)
    assert text == HEADER + '\nplain,"with,comma","with""quote","line\nbreak",\n'
    assert [r.line for r in csv_lines(spark, path).collect()] == ['plain,"with,comma","with""quote","line\nbreak",']


def test_csv_keeps_spaces_and_carriage_returns(spark, scratch):
    rows = [(" lead ", "a\rb", "x", "1.00", "USD")]
    path = os.path.join(scratch, "csv")
    write_conversions_csv(feed(spark, rows).coalesce(1), path)
    (text,) = _files(path)
    assert text == HEADER + '\n lead ,"a\rb",x,1.00,USD\n'


def test_empty_feed_still_has_a_header(spark, scratch):
    path = os.path.join(scratch, "csv")
    write_conversions_csv(feed(spark, []), path)
    texts = _files(path)
    assert texts and all(t == HEADER + "\n" for t in texts)
    assert csv_lines(spark, path).count() == 0


ROWS = [(f"LEAD_SCORE_{i}", "n", "2017-04-25 00:00:00+00:00", "1.00", "USD") for i in range(7)]


def test_delivery_success(spark):
    sent = []
    out = deliver(feed(spark, ROWS).coalesce(1), send=lambda b: sent.append(len(b)), batch_size=3,
                  dry_run=False, sleep=lambda s: None)
    got = receipts(out).orderBy("batch_no").collect()
    assert [(r.rows, r.uploaded, r.failed, r.attempts) for r in got] == [(3, 3, 0, 1), (3, 3, 0, 1), (1, 1, 0, 1)]


def test_delivery_recovers_after_retries(spark, tmp_path):
    marker = tmp_path / "calls"

    def flaky(batch: pd.DataFrame) -> None:
        n = int(marker.read_text()) if marker.exists() else 0
        marker.write_text(str(n + 1))
        if n < 2:
            raise ConnectionError("temporarily unavailable")

    waits = []
    out = deliver(feed(spark, ROWS[:2]).coalesce(1), send=flaky, batch_size=10, dry_run=False,
                  sleep=waits.append)
    (r,) = receipts(out).collect()
    assert (r.uploaded, r.failed, r.attempts) == (2, 0, 3)


def test_delivery_gives_up_after_four_attempts(spark):
    def broken(batch):
        raise RuntimeError("rejected")

    out = deliver(feed(spark, ROWS[:4]).coalesce(1), send=broken, batch_size=10, dry_run=False,
                  sleep=lambda s: None).collect()
    assert {(r.status, r.attempts) for r in out} == {("FAILED", 4)}
    assert out[0].error.startswith("RuntimeError")


def test_dry_run_sends_nothing(spark):
    out = deliver(feed(spark, ROWS), dry_run=True).collect()
    assert len(out) == 7 and {r.status for r in out} == {"UPLOADED"}


def test_backoff_doubles_from_500ms():
    from leadlens.sources.delivery import send_with_retries

    waits = []
    status, attempts, _ = send_with_retries(lambda b: (_ for _ in ()).throw(IOError("x")), None,
                                            sleep=waits.append)
    assert (status, attempts, waits) == ("FAILED", 4, [0.5, 1.0, 2.0])


def test_missing_declared_column_fails_before_reading(spark, scratch):
    path = os.path.join(scratch, "scored")
    spark.range(3).withColumnRenamed("id", "fullVisitorId").write.parquet(path)
    with pytest.raises(MissingColumnsError):
        read_scored(spark, path)


def test_activation_writes_feed_and_rejects_and_counts_once(spark, scratch):
    from leadlens.plans.activation import activate
    from test_activation import scored

    batch = scored(spark, {}, {"fullVisitorId": ""}, {"activation_tier": "TIER_2_WARM"}, {"activation_tier": "x"})
    feed_path, rejects_path = os.path.join(scratch, "feed"), os.path.join(scratch, "rejects")
    counts = activate(batch, feed_path, rejects_path).first().asDict()
    assert counts == dict(input_rows=4, exported=1, skipped=1, failed=2, uploaded=1)
    lines = [line for text in _files(feed_path) for line in text.splitlines()]
    assert lines.count(HEADER) >= 1 and "LEAD_SCORE_0731905526418" in "".join(lines)
    reasons = sorted(r.reject_reason for r in spark.read.parquet(rejects_path).collect())
    assert reasons == ["missing_id", "unknown_tier"]
