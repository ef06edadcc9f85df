"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

Each table rotates unit vectors by three rounds of random signs and a fast Hadamard transform
and hashes a vector to its nearest signed axis. A query looks into the ``probes`` nearest axes
of every table; what it meets there is ranked by exact cosines in double precision. Queries
that meet too few vectors this way are compared with all of them.

Equal vectors have equal cosines to everything, so only the smallest ids among them can be
in a result: they are searched once, as one class. Crowded cells are cut into chunks, each
compared with all queries of the cell in a task of its own.

Odd input: vectors that are null, zero, of another length than most, or that hold null or
non-finite components take no part, neither as query nor as candidate; rows without an id
neither. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.session import run_path

CHUNK = 8_192


def rotations(dimension: int, tables: int, seed: int) -> np.ndarray:
    """Random signs (table, round, coordinate) for vectors padded to a power of two."""
    padded = 1 << max(0, dimension - 1).bit_length()
    return np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, padded))


def signed_axes(vectors: np.ndarray, signs: np.ndarray, nearest: int) -> np.ndarray:
    """The ``nearest`` signed axes of each row after one pseudo-rotation; axis + d stands for the negative one."""
    x = np.zeros((len(vectors), signs.shape[1]))
    x[:, : vectors.shape[1]] = vectors
    for sign in signs:
        x = x * sign
        half = 1
        while half < x.shape[1]:
            pair = x.reshape(len(x), -1, 2, half)
            x = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], 2).reshape(len(x), -1)
            half *= 2
    return np.argsort(-np.concatenate([x, -x], 1), axis=1, kind="stable")[:, :nearest]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _hashed(classes: DataFrame, signs: np.ndarray, nearest: int) -> DataFrame:
    """One row for each class, table and probed cell."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("v"))
            for table, own in enumerate(signs):
                axes = signed_axes(vectors, own, nearest)
                rows = pa.Table.from_batches([batch]).take(np.repeat(np.arange(len(vectors)), nearest))
                rows = rows.append_column("t", pa.array(np.full(rows.num_rows, table), pa.int32()))
                yield from rows.append_column("cell", pa.array(axes.ravel(), pa.int32())).to_batches()

    kinds = ", ".join(f"{name} {kind}" for name, kind in classes.dtypes)
    return classes.mapInArrow(cells, f"{kinds}, t int, cell int")


def _nearest(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """The best ``count`` ids for every query of a cell among one chunk of its candidates."""
    found: dict[str, list] = {"rep": [], "id": [], "score": []}
    if queries.num_rows and candidates.num_rows:
        q, c = (_matrix(t.column("v").combine_chunks()) for t in (queries, candidates))
        q_norm, c_norm = np.sqrt((q * q).sum(1)), np.sqrt((c * c).sum(1))
        ids = candidates.column("ids").to_pylist()
        keep = min(count, len(c))
        for at in range(0, len(q), 512):
            rough = (q[at : at + 512] @ c.T) / np.outer(q_norm[at : at + 512], c_norm)
            least = np.partition(rough, len(c) - keep, axis=1)[:, len(c) - keep]
            for i, row in enumerate(rough, at):
                near = np.flatnonzero(row >= least[i - at] - 1e-12)
                exact = (c[near] * q[i]).sum(1) / (c_norm[near] * q_norm[i])
                best = sorted((-s, k) for s, n in zip(exact.tolist(), near, strict=True) for k in ids[n])[:count]
                found["rep"] += [queries.column("rep")[i].as_py()] * len(best)
                found["id"] += [k for _, k in best]
                found["score"] += [-s for s, _ in best]
    return pa.table(found, pa.schema([("rep", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]))


def _met(queries: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """``(rep, id, score)``: the best ``count`` ids for every query, or all if fewer, among the candidates in its cells."""
    chunks = candidates.groupBy("t", "cell").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    chunks = F.broadcast(chunks)  # at most two cells per table and coordinate
    place = ["t", "cell", "chunk"]
    candidates = candidates.join(chunks, ["t", "cell"]).withColumn("chunk", F.pmod(F.xxhash64("rep"), "chunks").cast("int"))
    queries = queries.join(chunks, ["t", "cell"]).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    met = (
        queries.select(*place, "rep", "v")
        .groupBy(*place)
        .cogroup(candidates.select(*place, "ids", "v").groupBy(*place))
        .applyInArrow(lambda q, c: _nearest(q, c, count), "rep long, id long, score double")
    )
    best = Window.partitionBy("rep").orderBy(F.desc("score"), "id")
    shortlist = met.groupBy("rep", "id").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(best))
    return shortlist.where(F.col("place") <= count).drop("place")


def nearest_neighbours(
    rows: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    count: int = 5,
    tables: int = 16,
    probes: int = 4,
    seed: int = 5,
) -> DataFrame:
    """``(query_id, rank, key, score)``: the ``count`` nearest other rows found for each query row."""
    spark = rows.sparkSession
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), is_query.alias("q"))
        .where(F.col("id").isNotNull() & F.col("v").isNotNull())
        .where(finite & F.exists("v", lambda x: x != 0))
    )
    dimension = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if dimension is None:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    usable = usable.where(F.size("v") == dimension.n)
    order = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    classes = (
        usable.distinct().withColumn("place", order).where(F.col("place") <= count + 1)
        .groupBy("v").agg(F.min("id").alias("rep"), F.array_sort(F.collect_set("id")).alias("ids"))
        .select("rep", "ids", "v")
    )
    asked = usable.where("q").select("id", "v").distinct().join(classes.select("rep", "v"), "v").select("id", "rep", "v")
    signs = rotations(dimension.n, tables, seed)
    searched = asked.select("rep", "v").dropDuplicates(["rep"])
    path = run_path(spark, "neighbours")
    _met(_hashed(searched, signs, probes), _hashed(classes, signs, 1), count + 1).write.parquet(path)
    shortlist = spark.read.parquet(path)
    # A query meets all of its own nearest cell, itself included, so at most ``count`` a cell are short.
    short = shortlist.groupBy("rep").agg(F.count("*").alias("n")).where(F.col("n") <= count).select("rep")
    if not short.isEmpty():
        one_cell = [F.lit(0).alias("t"), F.lit(0).alias("cell")]
        missed = searched.join(F.broadcast(short), "rep").select("rep", F.col("v").alias("v"), *one_cell)
        everything = classes.select(F.col("rep").alias("rep"), "ids", F.col("v").alias("v"), *one_cell)
        whole = _met(missed, everything, count + 1)
        shortlist = shortlist.join(F.broadcast(short), "rep", "left_anti").unionByName(whole)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (
        asked.select(F.col("id").alias("query_id"), "rep")
        .join(shortlist, "rep")
        .where("query_id <> id")
        .select("query_id", F.col("id").alias(key), "score")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", key, "score")
    )
