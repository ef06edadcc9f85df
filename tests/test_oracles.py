"""Every query that has a DuckDB statement beside it must return the same rows."""

from __future__ import annotations

import importlib
import pkgutil
from pathlib import Path

import pytest

import leadlens.plans as plans
from oracle import assert_same, data_dir

PLANS = Path(plans.__file__).parent


def _jobs():
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"leadlens.plans.{info.name}")
        for sql in PLANS.glob("*.sql"):
            fn = getattr(module, sql.stem, None)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                found[sql.stem] = fn
    return found


JOBS = _jobs()
NAMES = sorted(JOBS)
# Every oracle is also checked on the small table with nulls, repeats and reused keys.
ODD = NAMES


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle_sf001(spark, name):
    folder = data_dir("sf0.01")
    assert_same(JOBS[name](spark, folder), (PLANS / f"{name}.sql").read_text(), folder)


@pytest.mark.parametrize("name", ODD)
def test_matches_oracle_odd(spark, name):
    folder = data_dir("odd")
    assert_same(JOBS[name](spark, folder), (PLANS / f"{name}.sql").read_text(), folder)
