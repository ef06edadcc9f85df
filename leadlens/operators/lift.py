"""The lift of a ranking: the purchase rate of its top decile over that of its bottom one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESAMPLES = 40_000
CELLS = ("top_buyers", "top_others", "bottom_buyers", "bottom_others", "elsewhere")


def lift_verdict(top_bought: Column, top: Column, bottom_bought: Column, bottom: Column, needed: int) -> Column:
    """``pass`` if the top decile buys at least ``needed`` times as often as the bottom one, else ``block``.

    ``no_evidence`` if a decile is missing or nobody bought. Rates are compared as exact fractions, so a lift
    of exactly ``needed`` passes.
    """
    missing = F.coalesce(top, F.lit(0)) * F.coalesce(bottom, F.lit(0)) == 0
    weak = top_bought * bottom < F.lit(needed) * bottom_bought * top
    return F.when(missing | (top_bought + bottom_bought == 0), "no_evidence").when(weak, "block").otherwise("pass")


def _lift(top_buyers, top, bottom_buyers, bottom) -> np.ndarray:
    """Rate of the top over rate of the bottom, where an empty decile has rate 0; NaN for 0 over 0."""
    with np.errstate(divide="ignore", invalid="ignore"):
        rates = [np.where(n > 0, bought / np.maximum(n, 1), 0.0) for bought, n in ((top_buyers, top), (bottom_buyers, bottom))]
        return rates[0] / rates[1]


def _interval(cells: np.ndarray, coverage: float, seed: int) -> tuple[float | None, float | None, float | None]:
    """The lift, and the bounds of the middle ``coverage`` of the lifts of resampled visitors."""
    lift = float(_lift(cells[0], cells[0] + cells[1], cells[2], cells[2] + cells[3]))
    if np.isnan(lift):
        return None, None, None
    drawn = np.random.default_rng(seed).multinomial(cells.sum(), cells / cells.sum(), RESAMPLES).T
    lifts = _lift(drawn[0], drawn[0] + drawn[1], drawn[2], drawn[2] + drawn[3])
    lifts = np.sort(lifts[~np.isnan(lifts)])
    outside = (1 - coverage) / 2
    lower, upper = lifts[int(outside * len(lifts))], lifts[int(np.ceil((1 - outside) * len(lifts))) - 1]
    return lift, float(lower), float(upper)


def lift_intervals(deciles: DataFrame, coverage: float = 0.95, seed: int = 11) -> DataFrame:
    """Per model its ``lift`` with ``lower`` and ``upper`` bound, from a bootstrap over visitors.

    ``deciles`` has one row per model with the five counts in ``CELLS``. A resample draws as many visitors
    with replacement. Its lift depends only on how many fall into each of the five cells, and those
    numbers follow a multinomial distribution: drawing them gives the same lifts as drawing visitors,
    at a cost that does not grow with their number. The seed is fixed, so reruns give the same bounds.
    """

    def intervals(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [_interval(cells, coverage, seed) for cells in part[list(CELLS)].to_numpy(np.int64)]
            bounds = pd.DataFrame(found, columns=["lift", "lower", "upper"], index=part.index, dtype=object)
            yield pd.concat([part[["model_name", "top_buyers", "bottom_buyers"]], bounds], axis=1)

    columns = "model_name string, top_buyers bigint, bottom_buyers bigint, lift double, lower double, upper double"
    return deciles.select("model_name", *CELLS).mapInPandas(intervals, columns)
