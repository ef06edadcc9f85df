"""Capped weighted scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.config import ScoringModel, Term
from leadlens.functions import capped

# Score features that are not stored columns of the feature table.
DERIVED_FEATURES = {
    "minutes_on_site": lambda: F.col("total_time_on_site_sec").cast("double") / F.lit(60.0),
}


def feature_value(name: str) -> Column:
    """The column a score term reads."""
    make = DERIVED_FEATURES.get(name)
    return make() if make is not None else F.col(name)


def term_value(term: Term) -> Column:
    return capped(feature_value(term.feature), term.cap) * F.lit(float(term.weight))


def score_column(model: ScoringModel) -> Column:
    """``sum(least(feature, cap) * weight)``, added in the model's term order."""
    total = None
    for term in model.terms:
        value = term_value(term)
        total = value if total is None else total + value
    return (total if total is not None else F.lit(0.0)).cast("double")


def buyer_filter(buyer_test: str | None) -> Column:
    """Predicate that keeps non-buyers under the named buyer test."""
    if buyer_test is None:
        return F.lit(True)
    if buyer_test == "purchase_hits":
        return F.coalesce(F.col("completed_purchases"), F.lit(0)) == 0
    if buyer_test == "transactions":
        return F.coalesce(F.col("total_transactions"), F.lit(0)) == 0
    raise ValueError(f"unknown buyer test: {buyer_test!r}")


def exclude_converters(features: DataFrame, buyer_test: str | None) -> DataFrame:
    """Keep visitors that did not buy in the window."""
    return features.where(buyer_filter(buyer_test))


def positive_scores(scored: DataFrame, column: str = "raw_score") -> DataFrame:
    """Drop scores at or below zero before bounds and ranks are taken."""
    return scored.where(F.col(column) > 0)


def score(features: DataFrame, model: ScoringModel, column: str = "raw_score") -> DataFrame:
    """Exclude buyers, add the unrounded score, and keep positive scores if the model says so."""
    scored = exclude_converters(features, model.buyer_test).withColumn(column, score_column(model))
    return positive_scores(scored, column) if model.positive_only else scored
