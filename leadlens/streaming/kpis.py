"""Daily KPIs kept current as session rows land, late rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlens import schemas
from leadlens.functions import nz
from leadlens.operators.kpis import kpi_measures
from leadlens.streaming.common import read_parquet_or_empty, read_stream, run, with_batch_id, write_batch_partition

KPI_SCHEMA = (
    "session_date date, total_sessions bigint, total_users bigint, total_conversions bigint, "
    "conversion_rate_pct double, average_order_value_usd double, average_session_duration_sec double, "
    "total_revenue_usd double"
)


def daily_partials(sessions: DataFrame) -> DataFrame:
    """Per (date, visitor): rows, conversions, revenue micros and seconds."""
    return sessions.groupBy("session_date", "fullVisitorId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(nz("totals.transactions")).alias("conversions"),
        F.sum(nz("totals.transactionRevenue")).alias("revenue_micros"),
        F.sum(nz("totals.timeOnSite")).alias("seconds"),
    )


def kpis_from_partials(partials: DataFrame) -> DataFrame:
    grouped = partials.groupBy("session_date").agg(
        F.sum("rows").alias("total_sessions"),
        F.count_distinct("fullVisitorId").alias("total_users"),
        F.sum("conversions").alias("_conversions"),
        F.sum("revenue_micros").alias("_revenue_micros"),
        F.sum("seconds").alias("_seconds"),
    )
    return grouped.select("session_date", *kpi_measures())


def start_daily_kpis(
    spark: SparkSession, source: str, state: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Stream ``source`` into per-batch partials and rewrite the KPI rows of every touched date.

    ``state/partials`` holds one partition per (date, batch); ``state/kpis`` one per date.
    """
    partials_path, kpis_path = f"{state}/partials", f"{state}/kpis"

    def handle(batch: DataFrame, batch_id: int) -> None:
        partials = daily_partials(batch)
        write_batch_partition(partials, partials_path, batch_id, ("session_date",))
        stored = read_parquet_or_empty(spark, partials_path, with_batch_id(partials.schema))
        touched = stored.where(F.col("batch_id") == batch_id).select("session_date").distinct()
        # The join on the partition column lets the scan skip untouched dates.
        affected = stored.join(F.broadcast(touched), "session_date", "left_semi")
        (
            kpis_from_partials(affected)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("session_date")
            .parquet(kpis_path)
        )

    return run(read_stream(spark, source, schemas.SESSIONS), handle, checkpoint, available_now)


def read_daily_kpis(spark: SparkSession, state: str) -> DataFrame:
    """The KPI row of every date so far; none before the first session."""
    empty = spark.createDataFrame([], KPI_SCHEMA)
    return read_parquet_or_empty(spark, f"{state}/kpis", empty.schema).select(*empty.columns)
