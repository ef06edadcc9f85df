"""Weights learned from later purchases instead of set by hand (Spark ML)."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.config import FULL, ScoringModel, Term
from leadlens.operators.ranking import assign_deciles
from leadlens.operators.scoring import score_column, term_value

FEATURES = "features"


def term_columns(model: ScoringModel = FULL) -> list:
    """The capped (unweighted) value of each score term, one column per term."""
    return [term_value(Term(t.feature, t.cap, 1.0)).alias(t.feature) for t in model.terms]


def labelled_population(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Non-buyers of the scoring window with label 1 when they purchase in the outcome window."""
    population = features.where(
        (F.col("completed_purchases") == 0) & (F.col("total_transactions") == 0)
    )
    buyers = outcomes.where(F.col("transactions") > 0).select("fullVisitorId", F.lit(1).alias("_bought"))
    return population.join(buyers, "fullVisitorId", "left").withColumn(
        "label", F.coalesce(F.col("_bought"), F.lit(0)).cast("int")
    ).drop("_bought")


def fit_propensity(labelled: DataFrame, model: ScoringModel = FULL, reg: float = 0.01,
                   max_iter: int = 100) -> tuple[dict[str, float], float]:
    """Weight of each capped score term and the intercept of a logistic regression.

    Without any rows there is nothing to learn: all weights are zero.
    """
    names = [t.feature for t in model.terms]
    if labelled.isEmpty():
        return dict.fromkeys(names, 0.0), 0.0
    assembled = VectorAssembler(inputCols=names, outputCol=FEATURES, handleInvalid="keep").transform(
        labelled.select("label", *term_columns(model))
    )
    fitted = LogisticRegression(featuresCol=FEATURES, labelCol="label", regParam=reg, maxIter=max_iter).fit(assembled)
    return dict(zip(names, map(float, fitted.coefficients.toArray()), strict=True)), float(fitted.intercept)


def predict(weights: dict[str, float], intercept: float, labelled: DataFrame, model: ScoringModel = FULL) -> DataFrame:
    """Purchase probability of each row, by column arithmetic on the fitted weights."""
    total = F.lit(float(intercept))
    for name in weights:
        total = total + F.lit(float(weights[name])) * F.col(name)
    terms = labelled.select("fullVisitorId", "label", *term_columns(model))
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-total))
    return terms.select("fullVisitorId", probability.alias("purchase_probability"), "label")


BEHAVIOUR = (
    "session_count",
    "total_pageviews",
    "total_time_on_site_sec",
    "product_detail_views",
    "add_to_cart_events",
    "checkout_initiations",
    "unique_products_viewed",
    "bounce_rate",
)


def _calibrated_trees(training: DataFrame, calibration: DataFrame, unseen: DataFrame, seed: int) -> DataFrame:
    """``unseen`` with ``purchase_probability`` from trees fitted on one part and corrected on another."""
    classes = training.select("label").distinct().count()  # 0, 1 or 2
    if classes < 2 or calibration.isEmpty():
        rate = training.unionByName(calibration).agg(F.avg("label")).first()[0] or 0.0
        return unseen.withColumn("purchase_probability", F.lit(float(rate)))
    trees = GBTClassifier(featuresCol=FEATURES, labelCol="label", maxDepth=3, maxIter=10, subsamplingRate=0.8, seed=seed)
    model = trees.fit(training)

    def predicted(rows: DataFrame) -> DataFrame:
        chance = vector_to_array("probability")[1].alias("chance")
        return model.transform(rows).select("fullVisitorId", "label", "raw_score", chance)

    correction = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="purchase_probability")
    return correction.fit(predicted(calibration).withColumn("label", F.col("label").cast("double"))).transform(predicted(unseen))


def unseen_probabilities(labelled: DataFrame, parts: int = 4, seed: int = 7) -> DataFrame:
    """``(fullVisitorId, label, raw_score, purchase_probability)``, each visitor predicted by a model that never saw them.

    Visitors fall into ``parts`` by a hash of their id. For each part, boosted trees learn from all others but
    one; that one corrects their probabilities to the purchase rates observed in it. ``raw_score`` is the
    hand-set score of the full model.
    """
    behaviour = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in BEHAVIOUR]
    part = F.pmod(F.xxhash64("fullVisitorId", F.lit(seed)), F.lit(parts)).alias("part")
    rows = labelled.select("fullVisitorId", "label", score_column(FULL).alias("raw_score"), part, *behaviour)
    rows = VectorAssembler(inputCols=list(BEHAVIOUR), outputCol=FEATURES).transform(rows).drop(*BEHAVIOUR)
    found = []
    for k in range(parts):
        held = F.col("part").isin(k, (k + 1) % parts)
        one = _calibrated_trees(rows.where(~held), rows.where(F.col("part") == (k + 1) % parts), rows.where(F.col("part") == k), seed)
        found.append(one.select("fullVisitorId", "label", "raw_score", "purchase_probability"))
    return reduce(DataFrame.unionByName, found)


def compare_rankings(predicted: DataFrame) -> DataFrame:
    """Buyers per decile when visitors rank by learned probability and when they rank by hand-set score."""
    learned = assign_deciles(predicted, "purchase_probability").groupBy(F.col("score_decile").alias("decile")).agg(
        F.count("*").alias("visitors"),
        F.sum("label").alias("learned_buyers"),
        F.sum("purchase_probability").alias("predicted_buyers"),
    )
    by_score = assign_deciles(predicted, "raw_score").groupBy(F.col("score_decile").alias("decile"))
    both = learned.join(by_score.agg(F.sum("label").alias("set_buyers")), "decile")
    return both.select("decile", "visitors", "learned_buyers", "set_buyers", "predicted_buyers")
