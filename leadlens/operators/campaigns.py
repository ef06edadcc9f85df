"""What ad campaigns cost and return per week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions import nz, ratio
from leadlens.operators.keywords import delivered_leads, in_dollars
from leadlens.operators.monitoring import utc_date

MEASURES = ("clicks", "cost_micros", "conversions", "value_usd", "leads")


def campaign_returns(clicks: DataFrame, conversions: DataFrame, rates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Spend, clicks, native conversions, their dollar value and uploaded leads per campaign and UTC week.

    Copies of a click count once. A conversion belongs to its own campaign, with or without a click; an
    uploaded lead to that of the click it names. The three sources are stacked and summed in one
    aggregation, so no source is joined to another by week.
    """
    clicks = clicks.dropDuplicates(["gclid"])
    of_click = clicks.select(F.col("gclid").alias("click_id"), "campaign_id")
    leads = delivered_leads(ledger).join(of_click, "click_id")
    facts = [
        _facts(clicks, "click_time", clicks=F.lit(1), cost_micros=F.col("cost_micros")),
        _facts(in_dollars(conversions, rates), "conversion_time", conversions=F.lit(1), value_usd=nz("dollars")),
        _facts(leads, "delivered_at", leads=F.lit(1)),
    ]
    summed = facts[0].unionByName(facts[1]).unionByName(facts[2]).groupBy("campaign_id", "week").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES]
    )
    cost = F.col("cost_micros") / F.lit(1e6)
    return summed.select(
        "campaign_id",
        "week",
        "clicks",
        cost.alias("cost_usd"),
        "conversions",
        "value_usd",
        "leads",
        ratio(cost, "conversions").alias("cost_per_conversion"),
        ratio("value_usd", cost).alias("return_on_spend"),
    )


def _facts(rows: DataFrame, time: str, **given: Column) -> DataFrame:
    types = {m: "double" if m == "value_usd" else "long" for m in MEASURES}
    measures = [given.get(m, F.lit(None)).cast(types[m]).alias(m) for m in MEASURES]
    return rows.select("campaign_id", F.trunc(utc_date(F.col(time)), "week").alias("week"), *measures)
