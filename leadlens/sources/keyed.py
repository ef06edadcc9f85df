"""A stored table with one row per key, kept current by merging new versions of rows.

Keys are spread over a fixed number of buckets. A merge rewrites only buckets that get a newer row;
a log says which run holds each bucket, so the files of all others stay as they are, a failed
merge changes nothing, and earlier readers keep their files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.schemas import BUCKET_LOG
from leadlens.streaming.common import read_parquet_or_empty

ROWS_PER_BUCKET, FEWEST_BUCKETS = 1_000_000, 16


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _latest_runs(spark: SparkSession, path: str) -> tuple[int | None, dict[int, str]]:
    """The table's number of buckets, and the run that holds each of them."""
    log = read_parquet_or_empty(spark, f"{path}/log", BUCKET_LOG)
    latest = log.groupBy("bucket").agg(F.max_by(F.struct("run", "buckets"), "written_at").alias("r")).collect()
    return (latest[0].r.buckets if latest else None), {row.bucket: row.r.run for row in latest}


def _read(spark: SparkSession, path: str, like: DataFrame, runs: dict[int, str]) -> DataFrame:
    held: dict[str, list[int]] = {}
    for bucket, run in runs.items():
        held.setdefault(run, []).append(bucket)
    schema = like.withColumn("_bucket", F.lit(0)).schema
    parts = [
        spark.read.schema(schema).parquet(f"{path}/runs/{run}").where(F.col("_bucket").isin(mine))
        for run, mine in sorted(held.items())
    ]
    return reduce(DataFrame.unionByName, parts, like.limit(0).withColumn("_bucket", F.lit(0)))


def read_current(path: str, like: DataFrame) -> DataFrame:
    """The row of every key; ``like`` gives the columns."""
    spark = like.sparkSession
    return _read(spark, path, like, _latest_runs(spark, path)[1]).select(like.columns)


def merge(changes: DataFrame, path: str, key: str, version: str, buckets: int | None = None) -> list[int]:
    """Keep, for each key, the row with the greatest ``version`` among the stored row and ``changes``.

    Rows of equal version are ordered by their other columns, so the order of merges does not matter.
    Returns the buckets that were rewritten. The first merge fixes the number of ``buckets``, by default
    one for each million rows.
    """
    spark = changes.sparkSession
    stored_buckets, runs = _latest_runs(spark, path)
    buckets = stored_buckets or buckets or max(FEWEST_BUCKETS, changes.count() // ROWS_PER_BUCKET)
    row = F.struct(version, *[c for c in changes.columns if c not in (key, version)]).alias("_row")
    best = changes.groupBy(_bucket(key, buckets).alias("_bucket"), key).agg(F.max(row).alias("_new"))
    stored = _read(spark, path, changes, runs).select("_bucket", key, row.alias("_old"))
    joined = best.join(stored.drop("_bucket"), key, "left").where("_old is null or _new > _old")
    run = uuid.uuid4().hex
    joined.select("_bucket", key, "_new").write.parquet(f"{path}/changes/{run}")
    newer = spark.read.schema(joined.select("_bucket", key, "_new").schema).parquet(f"{path}/changes/{run}")
    touched = [r[0] for r in newer.select("_bucket").distinct().collect()]  # at most one row per bucket
    if touched:
        kept = stored.where(F.col("_bucket").isin(touched)).select("_bucket", key, F.col("_old").alias("_new"))
        merged = kept.unionByName(newer).groupBy("_bucket", key).agg(F.max("_new").alias("_row"))
        rows = merged.select("_bucket", *[F.col(c) if c == key else F.col(f"_row.{c}").alias(c) for c in changes.columns])
        rows.repartition("_bucket").write.partitionBy("_bucket").parquet(f"{path}/runs/{run}")
        now = dt.datetime.now(dt.timezone.utc)
        entries = spark.createDataFrame([(b, run, buckets, now) for b in touched], BUCKET_LOG)
        entries.coalesce(1).write.mode("append").parquet(f"{path}/log")
    return sorted(touched)
