"""Physical plans: the scan is pruned and filtered, and scoring runs without Python."""

from __future__ import annotations

import re

from leadlens.config import APRIL_2017, FULL
from leadlens.operators.features import visitor_features
from leadlens.operators.kpis import baseline_kpis
from leadlens.operators.scoring import score
from leadlens.sources.readers import read_sessions
from oracle import data_dir


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _sessions(spark):
    return read_sessions(spark, f"{data_dir('sf0.01')}/ga_sessions.parquet", APRIL_2017)


def test_window_filter_reaches_the_scan(spark, capsys):
    plan = _plan(baseline_kpis(_sessions(spark)), capsys)
    assert "PushedFilters: [IsNotNull(session_date), GreaterThanOrEqual(session_date,2017-04-01)" in plan


def test_feature_scans_read_only_needed_leaves(spark, capsys):
    plan = _plan(score(visitor_features(_sessions(spark)), FULL), capsys)
    reads = re.findall(r"ReadSchema: (.*)", plan)
    assert len(reads) >= 1
    for read in reads:
        for unused in ("pagePath", "hitNumber", "exported_at", "browser", "campaign", "step"):
            assert unused not in read, (unused, read)


def test_scoring_has_no_python_udf(spark, capsys):
    plan = _plan(score(visitor_features(_sessions(spark)), FULL), capsys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sku_expression_is_evaluated_once(spark, capsys):
    plan = _plan(visitor_features(_sessions(spark)), capsys)
    assert plan.count("zip_with(") <= 2


def test_features_scan_the_sessions_once_without_a_join(spark, capsys):
    plan = _plan(visitor_features(_sessions(spark)), capsys)
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == 1
    assert "Join" not in plan
