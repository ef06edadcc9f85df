"""Weekly backtest of the weight sets against the purchases that followed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.config import HOLDOUT_OUTCOME, HOLDOUT_SCORING, DateRange
from leadlens.functions import ratio
from leadlens.operators import models
from leadlens.operators.features import visitor_features
from leadlens.operators.lift import lift_intervals, lift_verdict
from leadlens.operators.ranking import assign_deciles
from leadlens.plans.features import stored_features
from leadlens.plans.validation import holdout_purchases
from leadlens.sources.readers import read_sessions, read_table

MONDAYS = tuple(dt.date(2017, 4, day) for day in (3, 10, 17, 24))


def model_verdicts(scores: DataFrame, buyers: DataFrame, lift_needed: int = 3) -> DataFrame:
    """Per date and model: converters among the scored, and whether the top decile buys often enough.

    ``scores`` has one positive ``raw_score`` per ``as_of``, model and visitor; ``buyers`` the
    visitors of each ``as_of`` who bought afterwards. Rates are compared as exact fractions.
    """
    ranked = assign_deciles(scores, by=["as_of", "model_name"])
    bought = buyers.select("as_of", "fullVisitorId", F.lit(True).alias("bought"))
    joined = ranked.join(bought, ["as_of", "fullVisitorId"], "left")
    decile, converted = F.col("score_decile"), F.coalesce("bought", F.lit(False))
    counts = joined.groupBy("as_of", "model_name").agg(
        F.count("*").alias("scored_visitors"),
        F.count_if(converted).alias("converters"),
        F.count_if(converted & (decile >= 9)).alias("tier1_converters"),
        F.count_if(decile == 10).alias("top"),
        F.count_if(converted & (decile == 10)).alias("top_bought"),
        F.count_if(decile == 1).alias("bottom"),
        F.count_if(converted & (decile == 1)).alias("bottom_bought"),
    )
    tops, bottoms = (F.col("top_bought"), F.col("top")), (F.col("bottom_bought"), F.col("bottom"))
    return counts.select(
        "as_of",
        "model_name",
        "scored_visitors",
        "converters",
        "tier1_converters",
        ratio("top_bought", F.nullif("top", F.lit(0))).alias("top_rate"),
        ratio("bottom_bought", F.nullif("bottom", F.lit(0))).alias("bottom_rate"),
        lift_verdict(*tops, *bottoms, lift_needed).alias("verdict"),
    )


def weekly_model_backtest(spark: SparkSession, data_dir: str, dates: Sequence[dt.date] = MONDAYS) -> DataFrame:
    """Do the visitors that each weight set ranks highest buy in the week after each date?"""
    weight_sets = models.models_from_table(read_table(spark, data_dir, "scoring_models"))

    def sessions(window: DateRange) -> DataFrame:
        return read_sessions(spark, f"{data_dir}/ga_sessions.parquet", window)

    def dated(rows: DataFrame, as_of: dt.date) -> DataFrame:
        return rows.withColumn("as_of", F.lit(as_of))

    scores, buyers = [], []
    for as_of in dates:
        features = visitor_features(sessions(DateRange.trailing(as_of, 30)))
        scores.append(dated(models.model_scores(features, weight_sets).where("raw_score > 0"), as_of))
        week = sessions(DateRange(as_of, as_of + dt.timedelta(days=6)))
        buyers.append(dated(holdout_purchases(week).where("transactions > 0"), as_of))
    return model_verdicts(reduce(DataFrame.unionByName, scores), reduce(DataFrame.unionByName, buyers))


def lift_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the lift of each weight set real, or luck with few buyers?

    Visitors are scored over April 1-20; buyers are those who purchase on April 21-30.
    """
    weight_sets = models.models_from_table(read_table(spark, data_dir, "scoring_models"))
    path = f"{data_dir}/ga_sessions.parquet"
    features = stored_features(spark, data_dir, HOLDOUT_SCORING)
    ranked = assign_deciles(models.model_scores(features, weight_sets).where("raw_score > 0"), by=["model_name"])
    buyers = holdout_purchases(read_sessions(spark, path, HOLDOUT_OUTCOME)).where("transactions > 0")
    joined = ranked.join(buyers.select("fullVisitorId", F.lit(True).alias("bought")), "fullVisitorId", "left")
    bought, top, bottom = F.coalesce("bought", F.lit(False)), F.col("score_decile") == 10, F.col("score_decile") == 1
    counted = joined.groupBy("model_name").agg(
        F.count_if(top & bought).alias("top_buyers"),
        F.count_if(top & ~bought).alias("top_others"),
        F.count_if(bottom & bought).alias("bottom_buyers"),
        F.count_if(bottom & ~bought).alias("bottom_others"),
        F.count_if(~top & ~bottom).alias("elsewhere"),
    )
    return lift_intervals(counted)
