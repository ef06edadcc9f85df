"""Weight sets stored as a table, scored side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.config import ScoringModel, Term
from leadlens.operators.ranking import assign_deciles, tier_of
from leadlens.operators.scoring import buyer_filter, score_column


def models_from_table(table: DataFrame, positive_only: bool = False) -> list[ScoringModel]:
    """Read weight sets from rows of (model_name, term_order, term, cap, weight, buyer_test)."""
    rows = (
        table.dropDuplicates(["model_name", "term_order"])
        .select("model_name", "term_order", "term", "cap", "weight", "buyer_test")
        .collect()
    )
    by_model: dict[str, list] = {}
    for r in rows:
        by_model.setdefault(r.model_name, []).append(r)
    models = []
    for name in sorted(by_model):
        terms = sorted(by_model[name], key=lambda r: r.term_order)
        models.append(
            ScoringModel(
                name,
                tuple(Term(r.term, r.cap, r.weight) for r in terms),
                buyer_test=terms[0].buyer_test,
                positive_only=positive_only,
            )
        )
    return models


def model_scores(features: DataFrame, models: Sequence[ScoringModel]) -> DataFrame:
    """One row per (model, eligible visitor) with that model's unrounded raw score.

    The features are read once: each visitor row carries one (model, eligible,
    score) entry per model, which is exploded.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(m.name).alias("model_name"),
                buyer_filter(m.buyer_test).alias("eligible"),
                score_column(m).alias("raw_score"),
            )
            for m in models
        ]
    )
    exploded = features.select("fullVisitorId", F.explode(entries).alias("m"))
    return exploded.where(F.col("m.eligible")).select(
        F.col("m.model_name").alias("model_name"), "fullVisitorId", F.col("m.raw_score").alias("raw_score")
    )


UNSCORED = "UNSCORED"


def compare_models(scores: DataFrame, baseline: str, others: Sequence[str]) -> DataFrame:
    """Tier moves per model against ``baseline``, over visitors scored by either."""
    positive = scores.where(F.col("raw_score") > 0)
    ranked = assign_deciles(positive, by=["model_name"])
    tiered = ranked.select("model_name", "fullVisitorId", tier_of(F.col("score_decile")).alias("tier"))
    base = tiered.where(F.col("model_name") == baseline).select(
        "fullVisitorId", F.col("tier").alias("from_tier")
    )
    base_per_model = base.select(
        "fullVisitorId", "from_tier", F.explode(F.array(*[F.lit(o) for o in others])).alias("model_name")
    )
    alt = tiered.where(F.col("model_name").isin(*others)).select(
        "model_name", "fullVisitorId", F.col("tier").alias("to_tier")
    )
    joined = base_per_model.join(alt, ["model_name", "fullVisitorId"], "full_outer")
    return joined.groupBy(
        "model_name",
        F.coalesce("from_tier", F.lit(UNSCORED)).alias("from_tier"),
        F.coalesce("to_tier", F.lit(UNSCORED)).alias("to_tier"),
    ).agg(F.count(F.lit(1)).alias("users"))
