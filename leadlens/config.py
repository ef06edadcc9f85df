"""Frozen configuration objects: date windows, scoring models, tiers, activation.

Weights, caps, tier bands and activation defaults are data, not code: every
operator takes them as parameters, and the presets below are the three standard
score formulas.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Hit-level e-commerce action codes of the session export.
ACTION_DETAIL_VIEW = "2"
ACTION_ADD_TO_CART = "3"
ACTION_REMOVE_FROM_CART = "4"
ACTION_CHECKOUT = "5"
ACTION_PURCHASE = "6"

# Funnel feature name -> action code it counts.
FUNNEL_ACTIONS = {
    "product_detail_views": ACTION_DETAIL_VIEW,
    "add_to_cart_events": ACTION_ADD_TO_CART,
    "checkout_initiations": ACTION_CHECKOUT,
    "completed_purchases": ACTION_PURCHASE,
}

# Actions whose products count towards product breadth.
BREADTH_ACTIONS = (ACTION_DETAIL_VIEW, ACTION_ADD_TO_CART, ACTION_CHECKOUT)


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of session dates."""

    start: dt.date
    end: dt.date

    @classmethod
    def of(cls, start: str | dt.date, end: str | dt.date) -> "DateRange":
        return cls(_as_date(start), _as_date(end))

    @classmethod
    def trailing(cls, as_of: str | dt.date, days: int = 30) -> "DateRange":
        """The ``days`` days that end the day before ``as_of``."""
        as_of = _as_date(as_of)
        return cls(as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1))

    def dates(self) -> list[dt.date]:
        n = (self.end - self.start).days + 1
        return [self.start + dt.timedelta(days=i) for i in range(max(n, 0))]


APRIL_2017 = DateRange.of("2017-04-01", "2017-04-30")
MARCH_2017 = DateRange.of("2017-03-01", "2017-03-31")
HOLDOUT_SCORING = DateRange.of("2017-04-01", "2017-04-20")
HOLDOUT_OUTCOME = DateRange.of("2017-04-21", "2017-04-30")
LAST_DAYS_OF_APRIL = DateRange.of("2017-04-28", "2017-04-30")
SESSION_SPAN = DateRange.of("2017-03-01", "2017-04-30")


# Part of the key of stored scores: raise it with every change of what features or scores mean.
SCORING_VERSION = 1


@dataclass(frozen=True)
class Term:
    """One score term: ``least(feature, cap) * weight``; ``cap=None`` is uncapped."""

    feature: str
    cap: float | None
    weight: float


@dataclass(frozen=True)
class ScoringModel:
    """A capped, weighted sum of visitor features.

    ``buyer_test`` names how buyers are excluded before scoring:
    ``"purchase_hits"`` (any purchase hit), ``"transactions"`` (summed
    transactions) or ``None`` (nobody is excluded).
    ``positive_only`` keeps only scores above zero before bounds and ranks.
    """

    name: str
    terms: tuple[Term, ...]
    buyer_test: str | None = "purchase_hits"
    positive_only: bool = True

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(t.feature for t in self.terms)


# The three standard score formulas, terms in order of addition.
FULL = ScoringModel(
    "FULL",
    (
        Term("product_detail_views", 20.0, 3.0),
        Term("add_to_cart_events", 10.0, 8.0),
        Term("checkout_initiations", 5.0, 15.0),
        Term("unique_products_viewed", 15.0, 2.0),
        Term("session_count", 8.0, 4.0),
        Term("minutes_on_site", 30.0, 1.0),
        Term("bounce_rate", None, -5.0),
    ),
    buyer_test="purchase_hits",
)
EXPORT = ScoringModel(
    "EXPORT",
    (
        Term("product_detail_views", 20.0, 3.0),
        Term("add_to_cart_events", 10.0, 8.0),
        Term("checkout_initiations", 5.0, 15.0),
        Term("session_count", 8.0, 4.0),
        Term("minutes_on_site", 30.0, 1.0),
        Term("bounce_rate", None, -5.0),
    ),
    buyer_test="transactions",
)
CART_CHECKOUT = ScoringModel(
    "CART_CHECKOUT",
    (
        Term("add_to_cart_events", None, 8.0),
        Term("checkout_initiations", None, 15.0),
    ),
    buyer_test=None,
    positive_only=False,
)


@dataclass(frozen=True)
class Tier:
    """An activation tier covering deciles ``min_decile..max_decile``; rank 4 is best."""

    name: str
    rank: int
    min_decile: int
    max_decile: int


# Activation tiers by score decile, best first.
TIERS = (
    Tier("TIER_1_HIGH_INTENT", 4, 9, 10),
    Tier("TIER_2_WARM", 3, 7, 8),
    Tier("TIER_3_BROWSER", 2, 4, 6),
    Tier("TIER_4_LOW_SIGNAL", 1, 1, 3),
)
TIER_1 = TIERS[0].name
TIER_3 = TIERS[2].name


@dataclass(frozen=True)
class ActivationConfig:
    """Offline-conversion settings of one activation run."""

    conversion_name: str = "Predictive Lead Score - Tier 1"
    currency: str = "USD"
    value_multiplier: float = 1.0
    min_tier: str = TIER_1
    click_id_prefix: str = "LEAD_SCORE_"
    tiers: tuple[Tier, ...] = field(default=TIERS)

    def tier_rank(self, name: str) -> int:
        for tier in self.tiers:
            if tier.name == name:
                return tier.rank
        raise ValueError(f"unknown activation tier: {name!r}")
