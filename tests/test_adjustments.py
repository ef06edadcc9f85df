"""Corrections of uploaded leads: what to send, and what is recorded when sending breaks off."""

import datetime as dt

import pytest

from leadlens.operators.ledger import lead_adjustments
from leadlens.plans.delivery import send_adjustments
from leadlens.schemas import ADJUSTMENT_COLUMNS, FEED, UPLOAD_LEDGER

TEXTS = ", ".join(f"{c} string" for c in ADJUSTMENT_COLUMNS)


def test_only_wrong_leads_are_corrected(spark):
    def sent(click, value, day, status="UPLOADED"):
        return (1, click, "n", "t", value, "USD", dt.datetime(2017, 4, day), status, 1)

    ledger = [
        sent("double", "1.00", 1),
        sent("changed", "5.00", 1),
        sent("changed", "7.00", 2),
        sent("same", "5.00", 2),
        sent("same", "7.00", 1),
        sent("failed", "5.00", 1),
        sent("failed", "9.00", 2, "FAILED"),
        sent("gone", "5.00", 1),
    ]
    feed = [("changed", "5.00"), ("changed", "10.00"), ("same", "5.00"), ("same", "8.00"), ("failed", "9.00"), ("new", "1.00")]
    leads = spark.createDataFrame(
        [(click, "n", "t", click == "double") for click in ("double", "changed", "same", "failed", "gone")],
        "click_id string, conversion_name string, conversion_time string, double_counted boolean",
    )
    rows = [(click, "n", "t", value, "USD") for click, value in feed]
    for times in (1, 2):
        found = lead_adjustments(leads, spark.createDataFrame(ledger * times, UPLOAD_LEDGER), spark.createDataFrame(rows * times, FEED))
        assert sorted((r.click_id, r.adjustment, r.conversion_value) for r in found.collect()) == [
            ("changed", "RESTATE", "10.00"),
            ("double", "RETRACT", None),
            ("failed", "RESTATE", "9.00"),
        ]


def test_an_aborted_run_records_nothing_and_a_rerun_each_correction_once(spark, scratch):
    rows = [(f"c{i}", "n", "t", "RETRACT", None) if i % 2 else (f"c{i}", "n", "t", "RESTATE", "1.00") for i in range(40)]
    corrections, sent = spark.createDataFrame(rows, TEXTS).repartition(4), f"{scratch}/sent"

    def break_off(batch):
        if "c7" in set(batch.click_id):
            raise SystemExit("the worker is lost")  # made up for the test; not a refusal, so it ends the task

    with pytest.raises(Exception):
        send_adjustments(corrections, sent, send=break_off)
    everything = sorted(rows, key=str)
    for _ in range(2):
        recorded = send_adjustments(corrections, sent, send=lambda batch: None)
        assert sorted(map(tuple, recorded.collect()), key=str) == everything


def test_refused_corrections_are_sent_again(spark, scratch):
    corrections = spark.createDataFrame([("c", "n", "t", "RETRACT", None)], TEXTS)

    def refuse(batch):
        raise ConnectionError("refused")

    assert send_adjustments(corrections, f"{scratch}/sent", send=refuse, backoff_ms=0).count() == 0
    assert send_adjustments(corrections, f"{scratch}/sent", send=lambda batch: None).count() == 1
