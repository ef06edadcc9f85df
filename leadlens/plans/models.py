"""Weight sets from the model table: side-by-side scores and tier moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.config import APRIL_2017
from leadlens.operators import models
from leadlens.plans.features import stored_features
from leadlens.sources.readers import read_table

BASELINE_MODEL = "FULL"


def _model_scores(spark: SparkSession, data_dir: str):
    weight_sets = models.models_from_table(read_table(spark, data_dir, "scoring_models"))
    return weight_sets, models.model_scores(stored_features(spark, data_dir, APRIL_2017), weight_sets)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """April 2017 non-buyers' raw scores under every weight set of the model table."""
    return _model_scores(spark, data_dir)[1]


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors moving between tiers when another weight set replaces the full model."""
    weight_sets, scores = _model_scores(spark, data_dir)
    others = [m.name for m in weight_sets if m.name != BASELINE_MODEL]
    return models.compare_models(scores, BASELINE_MODEL, others)
