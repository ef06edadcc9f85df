"""Visitors as people: links between devices and known customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.operators.components import connected_components
from leadlens.operators.monitoring import utc_date


def people(identities: DataFrame) -> DataFrame:
    """``(fullVisitorId, person_id)`` of visitors that share a customer, directly or through a chain.

    The person is named by its smallest visitor id. Visitors known alone have no row.
    """
    links = identities.select("customer_id", "fullVisitorId").distinct()
    smallest = links.groupBy("customer_id").agg(F.min("fullVisitorId").alias("a"))
    same = links.join(smallest, "customer_id").select("a", F.col("fullVisitorId").alias("b"))
    return connected_components(same).select(
        F.col("node").alias("fullVisitorId"), F.col("component").alias("person_id")
    )


def link_quality(identities: DataFrame) -> DataFrame:
    """Per UTC day, the share of its different links with an e-mail, a phone, consent, and all three."""

    def given(column: str):
        return F.coalesce(F.regexp_replace(column, r"(?U)\s+", "") != "", F.lit(False))

    consent = F.coalesce("consent", F.lit(False))
    links = identities.distinct().select(
        utc_date(F.col("linked_at")).alias("link_day"),
        given("email").alias("email"),
        given("phone").alias("phone"),
        consent.alias("consent"),
    )
    shares = {
        "email_share": F.col("email"),
        "phone_share": F.col("phone"),
        "consent_share": F.col("consent"),
        "all_share": F.col("email") & F.col("phone") & F.col("consent"),
    }
    return links.groupBy("link_day").agg(
        F.count("*").alias("links"), *[(F.count_if(has) / F.count("*")).alias(name) for name, has in shares.items()]
    )


def nurture_feed(audience: DataFrame, identities: DataFrame) -> DataFrame:
    """Per consenting customer: its scored visitors, and the scores of the one with the highest propensity."""
    links = identities.where("consent").select("customer_id", "fullVisitorId").distinct()
    score = F.col("propensity_score")
    best_first = F.struct(score.isNull().alias("unscored"), (-score).alias("score"), F.col("fullVisitorId").alias("id"))
    best = F.struct("fullVisitorId", "propensity_score", "activation_tier", "last_visit_unixts")
    grouped = links.join(audience, "fullVisitorId").groupBy("customer_id").agg(
        F.count("*").alias("scored_visitors"), F.min_by(best, best_first).alias("best")
    )
    return grouped.select("customer_id", "scored_visitors", "best.*")
