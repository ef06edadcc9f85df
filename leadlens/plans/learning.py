"""Learned purchase propensity: fit on April 1-20 features, label by April 21-30 purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.config import HOLDOUT_OUTCOME, HOLDOUT_SCORING
from leadlens.functions import nz
from leadlens.operators import learning
from leadlens.plans.features import stored_features
from leadlens.session import run_path
from leadlens.sources.readers import read_sessions
from leadlens.sources.tables import store


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{data_dir}/ga_sessions.parquet"
    features = stored_features(spark, data_dir, HOLDOUT_SCORING)
    outcomes = (
        read_sessions(spark, path, HOLDOUT_OUTCOME)
        .groupBy("fullVisitorId")
        .agg(F.sum(nz("totals.transactions")).alias("transactions"))
    )
    return store(learning.labelled_population(features, outcomes), run_path(spark, "labelled_population"))


def fit_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per score term with its learned weight, plus the intercept."""
    labelled = _labelled(spark, data_dir)
    weights, intercept = learning.fit_propensity(labelled)
    return spark.createDataFrame([*weights.items(), ("intercept", intercept)], "term string, weight double")


def learned_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each April 1-20 non-buyer's predicted chance of purchasing on April 21-30."""
    labelled = _labelled(spark, data_dir)
    weights, intercept = learning.fit_propensity(labelled)
    return learning.predict(weights, intercept, labelled)


def learned_ranking_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Would a learned model rank visitors better than the hand-set weights?

    Both rankings side by side, on predictions for visitors that the model was not trained on.
    """
    predicted = learning.unseen_probabilities(_labelled(spark, data_dir))
    return learning.compare_rankings(store(predicted, run_path(spark, "unseen_probabilities")))
