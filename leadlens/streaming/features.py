"""The per-visitor feature table, upserted as session rows stream in.

Visit-level partials of each micro-batch are stored by visitor bucket and
batch. After a batch, the features of every bucket it touched are rebuilt
from that bucket's partials and written over the bucket's previous files, an
upsert at bucket granularity: visitors in untouched buckets are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlens import schemas
from leadlens.config import DateRange
from leadlens.functions import ratio
from leadlens.operators.features import FEATURE_COLUMNS, FUNNEL_COLUMNS, VISIT, VISITOR, session_signals, visitor_features
from leadlens.streaming.common import (
    read_parquet_or_empty,
    read_stream,
    run,
    with_batch_id,
    write_batch_partition,
)

DEFAULT_BUCKETS = 64


def _bucket(n: int):
    return F.pmod(F.xxhash64(VISITOR), F.lit(n)).cast("int").alias("bucket")


def visit_partials(signals: DataFrame, buckets: int) -> DataFrame:
    return signals.groupBy(_bucket(buckets), VISITOR, VISIT).agg(
        F.count(F.lit(1)).alias("visit_rows"),
        F.sum("pageviews").alias("pageviews"),
        F.sum("time_on_site_sec").alias("time_on_site_sec"),
        F.sum("transactions").alias("transactions"),
        F.sum("bounces").alias("bounces"),
        F.max("visitStartTime").alias("visitStartTime"),
        *[F.sum(c).alias(c) for c in FUNNEL_COLUMNS],
    )


def sku_partials(signals: DataFrame, buckets: int) -> DataFrame:
    return signals.select(_bucket(buckets), VISITOR, F.explode_outer("skus").alias("sku")).where(F.col("sku").isNotNull()).distinct()


def features_from_partials(visits: DataFrame, skus: DataFrame) -> DataFrame:
    """Visitor features from visit partials of any number of batches."""
    pooled = visits.groupBy("bucket", VISITOR, VISIT).agg(
        F.sum("visit_rows").alias("visit_rows"),
        F.sum("pageviews").alias("pageviews"),
        F.sum("time_on_site_sec").alias("time_on_site_sec"),
        F.sum("transactions").alias("transactions"),
        F.sum("bounces").alias("bounces"),
        F.max("visitStartTime").alias("visitStartTime"),
        *[F.sum(c).alias(c) for c in FUNNEL_COLUMNS],
    )
    visitors = pooled.groupBy("bucket", VISITOR).agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum("pageviews").alias("total_pageviews"),
        F.sum("time_on_site_sec").alias("total_time_on_site_sec"),
        F.sum("transactions").alias("total_transactions"),
        *[F.sum(F.col("visit_rows") * F.col(c)).alias(c) for c in FUNNEL_COLUMNS],
        F.sum("bounces").alias("_bounces"),
        F.sum("visit_rows").alias("_rows"),
        F.max("visitStartTime").alias("last_visit_unixts"),
    )
    breadth = skus.select("bucket", VISITOR, "sku").distinct().groupBy("bucket", VISITOR).agg(
        F.count(F.lit(1)).alias("unique_products_viewed")
    )
    return visitors.join(breadth, ["bucket", VISITOR], "left").select(
        "bucket",
        VISITOR,
        "session_count",
        "total_pageviews",
        "total_time_on_site_sec",
        "total_transactions",
        *FUNNEL_COLUMNS,
        F.coalesce("unique_products_viewed", F.lit(0)).cast("long").alias("unique_products_viewed"),
        ratio("_bounces", "_rows").alias("bounce_rate"),
        "last_visit_unixts",
    )


def start_visitor_features(
    spark: SparkSession,
    source: str,
    state: str,
    checkpoint: str,
    window: DateRange,
    buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream ``source`` (rows outside ``window`` ignored) into ``state/features``, bucketed by visitor."""
    visits_path, skus_path, features_path = f"{state}/visits", f"{state}/skus", f"{state}/features"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("session_date").between(F.lit(window.start), F.lit(window.end)))
        # Both partial tables read the batch; only its narrow form is kept, as hits take many times their size on disk.
        signals = session_signals(rows).persist()
        new_visits, new_skus = visit_partials(signals, buckets), sku_partials(signals, buckets)
        try:
            write_batch_partition(new_visits, visits_path, batch_id, ("bucket",))
            write_batch_partition(new_skus, skus_path, batch_id, ("bucket",))
        finally:
            signals.unpersist()
        visits = read_parquet_or_empty(spark, visits_path, with_batch_id(new_visits.schema))
        skus = read_parquet_or_empty(spark, skus_path, with_batch_id(new_skus.schema))
        touched = visits.where(F.col("batch_id") == batch_id).select("bucket").distinct()
        # At most ``buckets`` rows; the semi-joins prune the partial scans to touched buckets.
        touched = F.broadcast(touched)
        features = features_from_partials(
            visits.join(touched, "bucket", "left_semi"),
            skus.join(touched, "bucket", "left_semi"),
        )
        (
            features.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(features_path)
        )

    return run(read_stream(spark, source, schemas.SCORING_SESSIONS), handle, checkpoint, available_now)


def read_visitor_features(spark: SparkSession, state: str) -> DataFrame:
    """The feature row of every visitor so far; none before the first session."""
    columns = visitor_features(spark.createDataFrame([], schemas.SESSIONS)).schema
    return read_parquet_or_empty(spark, f"{state}/features", columns).select(*FEATURE_COLUMNS)
