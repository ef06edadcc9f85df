"""Checks of the ranking: spot check, tier shares, holdout backtest and the lift gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.config import APRIL_2017, CART_CHECKOUT, HOLDOUT_OUTCOME, HOLDOUT_SCORING, ScoringModel
from leadlens.functions import nz, ratio, round_half_away
from leadlens.operators.features import hit_totals, visitor_engagement
from leadlens.operators.lift import lift_verdict
from leadlens.operators.ranking import assign_deciles, tier_distribution, tier_of, top_k
from leadlens.operators.scoring import score_column
from leadlens.sources.readers import read_sessions


def _sessions(spark, data_dir, window):
    return read_sessions(spark, f"{data_dir}/ga_sessions.parquet", window)


def top_engaged_non_buyers_of(sessions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active visitors without a transaction, by pageviews then sessions."""
    engaged = visitor_engagement(sessions).where(F.col("purchases") == 0)
    top = top_k(
        engaged,
        k,
        F.col("total_pageviews").desc(),
        F.col("session_count").desc(),
        F.col("fullVisitorId").asc(),
    )
    return top.select(
        "fullVisitorId",
        "session_count",
        "total_pageviews",
        round_half_away(F.col("total_time_on_site_sec") / F.lit(60.0), 1).alias("minutes_on_site"),
        "purchases",
    )


def tier_check_of(sessions: DataFrame, model: ScoringModel = CART_CHECKOUT) -> DataFrame:
    """Share of hit-bearing non-buyers per tier under ``model``.

    Buyers are visitors whose transactions, summed once per hit, are above zero.
    """
    visitors = hit_totals(sessions).where(F.col("hit_transactions") == 0)
    scored = visitors.withColumn("raw_score", score_column(model))
    ranked = assign_deciles(scored)
    return tier_distribution(ranked.withColumn("activation_tier", tier_of(F.col("score_decile"))))


def holdout_deciles(
    scoring_sessions: DataFrame, outcome_sessions: DataFrame, model: ScoringModel = CART_CHECKOUT
) -> DataFrame:
    """Per score decile of the scoring window: users and converters in the outcome window."""
    scored = hit_totals(scoring_sessions).withColumn("raw_score", score_column(model))
    ranked = assign_deciles(scored).select("fullVisitorId", F.col("score_decile").alias("decile"))
    return decile_conversion(attach_outcomes(ranked, holdout_purchases(outcome_sessions)))


def holdout_purchases(outcome_sessions: DataFrame) -> DataFrame:
    """Transactions per visitor in the outcome window (NULL as 0)."""
    return outcome_sessions.select("fullVisitorId", nz("totals.transactions").alias("tx")).groupBy(
        "fullVisitorId"
    ).agg(F.sum("tx").alias("transactions"))


def attach_outcomes(ranked: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Left-join later purchases; no match means no purchase; outcome-only visitors are ignored."""
    buyers = outcomes.where(F.col("transactions") > 0).select("fullVisitorId", F.lit(True).alias("converted"))
    return ranked.join(buyers, "fullVisitorId", "left").withColumn(
        "converted", F.coalesce(F.col("converted"), F.lit(False))
    )


def decile_conversion(labelled: DataFrame) -> DataFrame:
    """Scored users and converters per decile."""
    return labelled.groupBy("decile").agg(
        F.count(F.lit(1)).alias("scored_users"),
        F.count_if(F.col("converted")).alias("converters"),
    )


def holdout_report(deciles: DataFrame) -> DataFrame:
    return deciles.select(
        "decile",
        "scored_users",
        "converters",
        round_half_away(F.lit(100.0) * ratio("converters", "scored_users"), 3).alias(
            "holdout_conversion_rate_pct"
        ),
    )


def holdout_gains_of(deciles: DataFrame) -> DataFrame:
    """Gain curve: share of users and of converters in the top deciles, best first.

    ``deciles`` has at most one row per decile, so the ordered windows run over
    a table of at most ten rows.
    """
    best_first = Window.orderBy(F.col("decile").desc()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    users = F.sum("scored_users").over(best_first)
    converters = F.sum("converters").over(best_first)
    users_pct = F.lit(100.0) * ratio(users, F.sum("scored_users").over(everything))
    converters_pct = F.lit(100.0) * ratio(converters, F.sum("converters").over(everything))
    return deciles.select(
        "decile",
        "scored_users",
        "converters",
        round_half_away(users_pct, 2).alias("cumulative_users_pct"),
        round_half_away(converters_pct, 2).alias("cumulative_converters_pct"),
        round_half_away(ratio(converters_pct, users_pct), 3).alias("cumulative_lift"),
    )


def lift_gate_of(deciles: DataFrame, lift_needed: int = 3, top: int = 10, bottom: int = 1) -> DataFrame:
    """Pass, block, or report no evidence, from the top and bottom deciles' purchase rates."""

    def count(decile: int, column: str) -> Column:
        return F.sum(F.when(F.col("decile") == decile, F.col(column)))

    summary = deciles.agg(
        count(top, "converters").alias("top_bought"),
        count(top, "scored_users").alias("top"),
        count(bottom, "converters").alias("bottom_bought"),
        count(bottom, "scored_users").alias("bottom"),
    )
    tops, bottoms = (F.col("top_bought"), F.col("top")), (F.col("bottom_bought"), F.col("bottom"))
    return summary.select(
        round_half_away(F.lit(100.0) * ratio(*tops), 3).alias("top_rate_pct"),
        round_half_away(F.lit(100.0) * ratio(*bottoms), 3).alias("bottom_rate_pct"),
        F.try_divide(tops[0] * bottoms[1], bottoms[0] * tops[1]).alias("lift_ratio"),
        lift_verdict(*tops, *bottoms, lift_needed).alias("verdict"),
    )


# Runnable forms over a data folder.


def top_engaged_non_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot check: the ten most active April 2017 non-buyers."""
    return top_engaged_non_buyers_of(_sessions(spark, data_dir, APRIL_2017))


def tier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier shares of April 2017 non-buyers under the cart-and-checkout score."""
    return tier_check_of(_sessions(spark, data_dir, APRIL_2017))


def _holdout(spark, data_dir):
    return holdout_deciles(
        _sessions(spark, data_dir, HOLDOUT_SCORING), _sessions(spark, data_dir, HOLDOUT_OUTCOME)
    )


def holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest: rank on April 1-20, measure purchase rates per decile on April 21-30."""
    return holdout_report(_holdout(spark, data_dir))


def holdout_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative share of April 21-30 converters captured by the top April 1-20 deciles."""
    return holdout_gains_of(_holdout(spark, data_dir))


def lift_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block the export when the top decile converts at under three times the bottom one."""
    return lift_gate_of(_holdout(spark, data_dir))

