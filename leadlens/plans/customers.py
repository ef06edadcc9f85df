"""Scores and purchase paths of people, from the links between visitors and known customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.config import APRIL_2017
from leadlens.operators import attribution, people
from leadlens.plans.scoring import SCORED_COLUMNS, score_audience, stored_audience
from leadlens.schemas import SCORING_SESSIONS
from leadlens.sources.readers import read_sessions, read_table


def score_people(sessions: DataFrame, identities: DataFrame) -> DataFrame:
    """The scored audience with all devices of a person as one visitor, who never bought on any of them."""
    known = people.people(identities)
    owner = F.coalesce("person_id", "fullVisitorId")
    merged = sessions.join(known, "fullVisitorId", "left").withColumn("fullVisitorId", owner).drop("person_id")
    devices = sessions.select("fullVisitorId").distinct().join(known, "fullVisitorId", "left")
    counted = devices.groupBy(owner.alias("person_id")).agg(F.count("*").alias("visitors"))
    scored = score_audience(merged).select(*SCORED_COLUMNS).withColumnRenamed("fullVisitorId", "person_id")
    return scored.join(counted, "person_id").select("person_id", "visitors", *SCORED_COLUMNS[1:])


def cross_device_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """April 2017 scores of people instead of devices."""
    sessions = read_sessions(spark, f"{data_dir}/ga_sessions.parquet", APRIL_2017)
    return score_people(sessions, read_table(spark, data_dir, "visitor_identities"))


def crm_nurture_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current intent of each known, consenting customer, for nurture sequences."""
    return people.nurture_feed(stored_audience(spark, data_dir), read_table(spark, data_dir, "visitor_identities"))


def identity_link_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many new identity links a day can be used for customer matching."""
    return people.link_quality(read_table(spark, data_dir, "visitor_identities"))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which channels earn April 2017's purchases, across the devices of each person."""
    sessions = read_sessions(spark, f"{data_dir}/ga_sessions.parquet", schema=SCORING_SESSIONS)
    known = people.people(read_table(spark, data_dir, "visitor_identities"))
    return attribution.channel_attribution(sessions, known, APRIL_2017)
