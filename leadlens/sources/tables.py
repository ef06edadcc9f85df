"""Stored tables: write once and read back, or replace single dates of a history."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.streaming.common import read_parquet_or_empty

_LOG = T.StructType(
    [
        T.StructField("as_of", T.DateType()),
        T.StructField("run", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the stored table.

    Consumers read the stored rows instead of recomputing the plan, and the
    written files cut the lineage.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stored_once(spark: SparkSession, path: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """The table stored at ``path``; computed only if no earlier call has stored it.

    The rows go to a folder of their own, which a log entry then names: a failed run leaves no table.
    """
    run = read_parquet_or_empty(spark, f"{path}/log", _LOG).agg(F.max_by("run", "written_at")).first()[0]
    if run is None:
        run = uuid.uuid4().hex
        compute().write.parquet(f"{path}/runs/{run}")
        entry = spark.createDataFrame([(None, run, dt.datetime.now(dt.timezone.utc))], _LOG)
        entry.coalesce(1).write.mode("append").parquet(f"{path}/log")
    return spark.read.parquet(f"{path}/runs/{run}")


def commit_rows(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` to the table at ``path``, all of them or none.

    Spark keeps the output of one attempt of each task, and a log entry made after the last task makes the rows
    part of the table: repeated tasks add nothing twice, and an aborted run adds nothing.
    """
    run = uuid.uuid4().hex
    df.write.parquet(f"{path}/runs/{run}")
    entry = df.sparkSession.createDataFrame([(None, run, dt.datetime.now(dt.timezone.utc))], _LOG)
    entry.coalesce(1).write.mode("append").parquet(f"{path}/log")


def committed_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows that finished runs of :func:`commit_rows` added."""
    runs = read_parquet_or_empty(spark, f"{path}/log", _LOG).select("run").collect()  # one row per run
    folders = [f"{path}/runs/{row.run}" for row in runs]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def input_version(spark: SparkSession, path: str) -> str:
    """A text that changes when a file under ``path`` is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    each = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
    return "{0}-{1}".format(*files.agg(F.count("*"), F.sum(each)).first())


def replace_dates(df: DataFrame, path: str, dates: Collection[dt.date], folders: bool = True) -> None:
    """Make ``df`` the content of ``dates`` in the history at ``path``, also of dates without rows.

    The rows go to a folder of their own; a log entry per date then points to it. A run that
    fails before its log entries changes nothing, and tables read earlier keep their files.
    Replaced folders stay until a retention job removes them.

    By default each date has a folder, for which every task sorts its rows. Without ``folders`` rows are
    written as they come: for many dates at once that are mostly read together.
    """
    run, now = uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc)
    writer = df.write.partitionBy("as_of") if folders else df.write
    writer.parquet(f"{path}/runs/{run}")
    entries = df.sparkSession.createDataFrame([(date, run, now) for date in dates], _LOG)
    entries.coalesce(1).write.mode("append").parquet(f"{path}/log")


def latest_runs(spark: SparkSession, path: str) -> dict[dt.date, str]:
    """The run that holds each stored date of a history."""
    log = read_parquet_or_empty(spark, f"{path}/log", _LOG)
    latest = log.groupBy("as_of").agg(F.max_by("run", "written_at").alias("run"))
    return {row.as_of: row.run for row in latest.collect()}  # one row per calendar date


def read_dates(spark: SparkSession, path: str, schema: T.StructType, dates: Collection[dt.date]) -> DataFrame:
    """The stored rows of ``dates``; dates never written have none."""
    return read_runs(spark, path, schema, {d: run for d, run in latest_runs(spark, path).items() if d in dates})


def read_runs(spark: SparkSession, path: str, schema: T.StructType, runs: Mapping[dt.date, str]) -> DataFrame:
    """The rows of each date as the given run stored them."""
    held: dict[str, list[dt.date]] = {}
    for date, run in runs.items():
        held.setdefault(run, []).append(date)
    parts = [
        spark.read.schema(schema).parquet(f"{path}/runs/{run}").where(F.col("as_of").isin(mine))
        for run, mine in sorted(held.items())
    ]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
