"""Feature tables and session-level diagnostics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from leadlens.config import APRIL_2017, SCORING_VERSION, DateRange
from leadlens.operators import features as feat
from leadlens.schemas import SCORING_SESSIONS
from leadlens.session import table_path
from leadlens.sources.readers import read_sessions
from leadlens.sources.tables import input_version, stored_once

AS_OF_MAY_2017 = dt.date(2017, 5, 1)


def _april(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sessions(spark, f"{data_dir}/ga_sessions.parquet", APRIL_2017)


def computed_from(spark: SparkSession, data_dir: str, *parameters: object) -> str:
    """What stored features and scores depend on: the session files, the version of the code and ``parameters``."""
    version = input_version(spark, f"{data_dir}/ga_sessions.parquet")
    return "@".join(map(str, (data_dir.rstrip("/"), version, SCORING_VERSION, *parameters)))


def stored_features(spark: SparkSession, data_dir: str, window: DateRange = APRIL_2017) -> DataFrame:
    """The feature table of a window, buyers included; stored by the first job that needs it, read by all others."""

    def compute() -> DataFrame:
        # The narrow schema keeps names and prices of products out of the scan.
        return feat.visitor_features(read_sessions(spark, f"{data_dir}/ga_sessions.parquet", window, SCORING_SESSIONS))

    return stored_once(spark, table_path(spark, "visitor_features", computed_from(spark, data_dir, window)), compute)


def visitor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored per-visitor feature table of April 2017, buyers included."""
    return stored_features(spark, data_dir)


def visitor_features_count_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """April 2017 features with exact copies and re-exports counted once."""
    return feat.visitor_features(_april(spark, data_dir), count_once=True)


def visit_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel step counts per visit of April 2017."""
    return feat.visit_funnel_counts(_april(spark, data_dir))


def buyer_test_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors the purchase-hit and transaction buyer tests classify differently."""
    return feat.buyer_test_disagreement(_april(spark, data_dir))


def extra_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, device consistency and source loyalty of April 2017 visitors."""
    return feat.extra_features(_april(spark, data_dir), AS_OF_MAY_2017)
