"""Partition-parallel delivery of conversion rows to an ad platform.

Each task sends its partition's rows in batches through a caller-supplied
``send(batch: pandas.DataFrame)`` that raises on failure. A failed batch is
retried after 500, 1000 and 2000 ms (by default) and then counted as
failed as a whole. Nothing passes through the Spark driver. Delivery is at
least once: a retried task sends its batches again, so receivers must
de-duplicate on the conversion key, and a job should append the returned
results to the upload ledger exactly once.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from leadlens.schemas import FEED_COLUMNS

UPLOADED, FAILED = "UPLOADED", "FAILED"

_SENT_FIELDS = [
    T.StructField("partition_id", T.IntegerType(), False),
    T.StructField("batch_no", T.LongType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("attempts", T.LongType(), False),
    T.StructField("duration_ms", T.LongType(), False),
    T.StructField("error", T.StringType(), True),
]


def result_schema(columns: Sequence[str] = FEED_COLUMNS) -> T.StructType:
    """The text columns that were sent, and how their sending went."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns] + _SENT_FIELDS)


RESULT_SCHEMA = result_schema()


def send_with_retries(
    send: Callable[[pd.DataFrame], None],
    batch: pd.DataFrame,
    max_retries: int = 3,
    backoff_ms: int = 500,
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[str, int, str | None]:
    """Send one batch; returns (status, attempts, last error)."""
    error = None
    for attempt in range(max_retries + 1):
        if attempt:
            sleep(backoff_ms * (2 ** (attempt - 1)) / 1000.0)
        try:
            send(batch)
            return UPLOADED, attempt + 1, None
        except Exception as exc:  # the sender's failure is recorded, never raised
            error = f"{type(exc).__name__}: {exc}"
    return FAILED, max_retries + 1, error


def deliver(
    feed: DataFrame,
    send: Callable[[pd.DataFrame], None] | None = None,
    batch_size: int = 500,
    max_retries: int = 3,
    backoff_ms: int = 500,
    dry_run: bool = True,
    sleep: Callable[[float], None] = time.sleep,
    columns: Sequence[str] = FEED_COLUMNS,
) -> DataFrame:
    """One result row per feed row: its batch, status and attempts.

    ``columns`` are the text columns to send.
    ``dry_run=True`` sends nothing and marks every row uploaded with zero attempts.
    """
    if not dry_run and send is None:
        raise ValueError("a live delivery needs a send function")
    cols, schema = list(columns), result_schema(columns)

    def emit(rows: pd.DataFrame, pid: int, batch_no: int) -> pd.DataFrame:
        started = time.monotonic()
        if dry_run:
            status, attempts, error = UPLOADED, 0, None
        else:
            status, attempts, error = send_with_retries(send, rows[cols], max_retries, backoff_ms, sleep)
        out = rows[cols].copy()
        out["duration_ms"] = int((time.monotonic() - started) * 1000)
        out["partition_id"] = pid
        out["batch_no"] = batch_no
        out["status"] = status
        out["attempts"] = attempts
        out["error"] = error
        return out[schema.names]

    def run_partition(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx is not None else 0
        pending = pd.DataFrame(columns=cols)
        batch_no = 0
        for chunk in chunks:
            pending = chunk[cols] if pending.empty else pd.concat([pending, chunk[cols]], ignore_index=True)
            while len(pending) >= batch_size:
                yield emit(pending.iloc[:batch_size], pid, batch_no)
                pending = pending.iloc[batch_size:].reset_index(drop=True)
                batch_no += 1
        if len(pending):
            yield emit(pending, pid, batch_no)

    return feed.select(*cols).mapInPandas(run_partition, schema)


def receipts(results: DataFrame) -> DataFrame:
    """Per sent batch: rows, uploaded and failed counts, and attempts."""
    from pyspark.sql import functions as F

    return results.groupBy("partition_id", "batch_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == UPLOADED).alias("uploaded"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.max("attempts").alias("attempts"),
        F.max("duration_ms").alias("duration_ms"),
    )
