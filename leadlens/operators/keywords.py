"""What ad keywords bring: conversions, their value in dollars, and the leads added by uploads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.operators.ledger import LEDGER_KEY, UPLOADED
from leadlens.operators.monitoring import utc_date


def click_column(clicks: DataFrame, column: str) -> DataFrame:
    """``column`` of every click id, once; logged copies of a click are equal."""
    return clicks.select("gclid", column).dropDuplicates(["gclid"])


def in_dollars(conversions: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``dollars``: the conversion value at the latest rate up to the conversion's UTC date.

    It is NULL without a value, or without a rate that early.
    """
    by_currency = Window.partitionBy("_code").orderBy("_from")
    known = rates.select(F.upper("currency").alias("_code"), F.col("rate_date").alias("_from"), "usd_per_unit")
    spans = known.distinct().withColumn("_until", F.lead("_from").over(by_currency))
    code, day = F.upper("currency"), utc_date(F.col("conversion_time"))
    valid = (F.col("_code") == code) & (day >= F.col("_from")) & (F.col("_until").isNull() | (day < F.col("_until")))
    dollars = F.when(code == "USD", F.col("conversion_value")).otherwise(F.col("conversion_value") * F.col("usd_per_unit"))
    # The rate table has one row per currency and bank day.
    return conversions.join(F.broadcast(spans), valid, "left").select(*conversions.columns, dollars.alias("dollars"))


def conversion_value(conversions: DataFrame, clicks: DataFrame, rates: DataFrame, threshold: int = 30) -> DataFrame:
    """Conversions and their dollar value per keyword and UTC month of the conversion."""
    matched = in_dollars(conversions, rates).join(click_column(clicks, "keyword"), "gclid")
    month = F.trunc(utc_date(F.col("conversion_time")), "month").alias("month")
    return matched.groupBy("keyword", month).agg(
        F.count("*").alias("conversions"),
        (F.count("*") < threshold).alias("below_threshold"),
        F.count("dollars").alias("valued_conversions"),
        F.sum("dollars").alias("value_usd"),
    )


def signal_lift(
    conversions: DataFrame, attached: DataFrame, clicks: DataFrame, month: dt.date, threshold: int = 30
) -> DataFrame:
    """Per keyword: native conversions of ``month``, uploaded leads with a click, and whether bidding has enough.

    ``attached`` holds the audience's identifiers; only real click ids have a keyword.
    """
    native = conversions.where(F.trunc(utc_date(F.col("conversion_time")), "month") == F.lit(month))
    leads = attached.where(F.col("id_type") == "gclid").select(F.col("identifier").alias("gclid"))
    signals = native.select("gclid", F.lit(False).alias("lead")).unionByName(leads.withColumn("lead", F.lit(True)))
    counted = signals.join(click_column(clicks, "keyword"), "gclid").groupBy("keyword").agg(
        F.count_if(~F.col("lead")).alias("native_conversions"), F.count_if("lead").alias("tier1_leads")
    )
    total = F.col("native_conversions") + F.col("tier1_leads")
    return counted.select(
        "*",
        total.alias("total_conversions"),
        (F.col("native_conversions") >= threshold).alias("reached_before"),
        (total >= threshold).alias("reached_after"),
    )


def delivered_leads(ledger: DataFrame) -> DataFrame:
    """Each accepted key of the upload ledger, with the time it was first accepted."""
    return ledger.where(F.col("status") == UPLOADED).groupBy(*LEDGER_KEY).agg(F.min("uploaded_at").alias("delivered_at"))


def double_counted_leads(
    ledger: DataFrame, clicks: DataFrame, conversions: DataFrame, days: int = 14, prefix: str = "LEAD_SCORE_"
) -> DataFrame:
    """Uploaded leads, with the native conversions of the same click or visitor in the ``days`` after delivery.

    Leads and conversions meet by id and period of ``days``, so that a busy visitor's whole
    history is never paired with itself.
    """
    sent = delivered_leads(ledger)
    owners = click_column(clicks, "fullVisitorId").withColumnRenamed("gclid", "click_id")
    scored = F.col("click_id").startswith(prefix)
    visitor = F.when(scored, F.substr("click_id", F.lit(len(prefix) + 1))).otherwise(F.col("fullVisitorId"))

    def period(time: str):
        return F.floor(F.unix_date(utc_date(F.col(time))) / days)

    def ids(click, person):
        kinds = (("click", click), ("visitor", person))
        return F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("id")) for kind, value in kinds]))

    leads = sent.join(owners, "click_id", "left").select(*LEDGER_KEY, "delivered_at", ids(F.col("click_id"), visitor))
    first = period("delivered_at")
    leads = leads.select("*", F.explode(F.array(first, first + 1)).alias("period"))
    native = conversions.select(
        "conversion_id",
        F.col("conversion_time").alias("native_at"),
        period("conversion_time").alias("period"),
        ids(F.col("gclid"), F.col("fullVisitorId")),
    ).where("id is not null")
    joined = leads.join(native, ["kind", "id", "period"], "left")
    end = F.col("delivered_at") + F.make_dt_interval(F.lit(days))
    counts = F.col("native_at").between(F.col("delivered_at"), end)
    return joined.groupBy(*LEDGER_KEY, "delivered_at").agg(
        F.count_distinct(F.when(counts, F.col("conversion_id"))).alias("native_conversions"),
        F.min(F.when(counts, F.col("native_at"))).alias("first_native_at"),
        F.coalesce(F.bool_or(counts), F.lit(False)).alias("double_counted"),
    )
