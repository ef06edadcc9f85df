"""Texts packed into compressed blocks, for jobs that ask shuffled buckets about their content.

A block holds many documents. It sends compact arrays to hash buckets, which answer with
arrays in the same order, so that the texts themselves are never shuffled: the blocks lie in
a table bucketed by block, to which the answers are joined.
"""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.session import run_path

BLOCK_BYTES = 6 << 20
GAP = b"\xff" * 42  # between texts; this byte never occurs in UTF-8
NO_KEY = 2**63 - 1


def mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def pack(values: np.ndarray) -> bytes:
    """Integers with their equal-ranked bytes side by side, compressed."""
    import zstandard

    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), 1)


def unpack(data: bytes, kind: str) -> np.ndarray:
    import zstandard

    width = np.dtype(kind).itemsize
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(width, -1).T).view(kind)[:, 0]


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zstandard

    task, made, held, size = TaskContext.get().partitionId(), 0, [], 0

    def row() -> pa.RecordBatch:
        held.sort(key=lambda d: d[0])
        texts = [d[1] for d in held]
        return pa.RecordBatch.from_pylist(
            [
                {
                    "block": (task << 32) + made,
                    "keys": np.array([d[0] for d in held], np.int64).tobytes(),
                    "sizes": np.array([len(t) for t in texts], np.int64).tobytes(),
                    "data": zstandard.compress(GAP + b"".join(t + GAP for t in texts), 3),
                }
            ]
        )

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            held.append((key, text))
            size += len(text)
            if size >= BLOCK_BYTES:
                yield row()
                made, held, size = made + 1, [], 0
    if held:
        yield row()


def _return_freed_memory() -> None:
    """Give back what earlier jobs of a reused worker freed; the allocators keep it, and it counts against the executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim is not None:
        trim(0)


def block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    _return_freed_memory()
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def to_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"bucket": pa.int32(), "block": pa.int64(), "base": pa.int64()}
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds.get(n, pa.binary())) for n, c in zip(names, columns, strict=True)], names
    )


def stored_blocks(spark: SparkSession, docs: DataFrame, key: str, text: str, buckets: int) -> DataFrame:
    """Documents packed into blocks, in a table bucketed by block; only its files stay.

    Null keys become ``NO_KEY``, null texts empty.
    """
    source = docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("k"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("t"),
    )
    packed = source.mapInArrow(_pack_blocks, "block long, keys binary, sizes binary, data binary")
    name = f"text_blocks_{uuid.uuid4().hex}"
    packed.write.bucketBy(buckets, "block").option("path", run_path(spark, "text_blocks")).saveAsTable(name)
    blocks = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return blocks
