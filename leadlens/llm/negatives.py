"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Components are scaled and rounded down to whole numbers; closeness is the exact inner product. For each anchor, the rows
of its own label with the highest products are its positives. For each positive, the negatives
are the closest rows of other labels whose product lies between a lower and an upper share of
the positive's: hard, but not so close that the label itself is in doubt.

Products are computed for several candidates at once. Their components are shifted to be
non-negative and put side by side into the fields of one wide number, each field wide enough for
a whole product. One multiplication for each component of the anchor then advances all of them; the
fields of the sum, less what the shifts added, are the exact products. Wide numbers are doubles
while they stay below 2**53, where doubles hold whole numbers exactly, and Python integers beyond.

Anchors and candidates meet in cells, each a block of anchors with a block of candidates; a cell
reports only its best rows for each anchor, so no task holds all rows or all products of an anchor.

Odd input: rows without an id, label or vector, with empty vectors or with null or non-finite
components take no part. Of rows that share an id one counts. Vectors of different length are
not compared. An anchor without positives has no negatives. Products beyond 64 bits count as the
nearest 64-bit number. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.session import run_path
from leadlens.sources.tables import store

ANCHOR_BLOCK, CANDIDATE_BLOCK = 4_096, 8_192
STRIPE = 128  # anchors whose products are held at a time
EXACT = 53  # bits of whole numbers in a double
NONE, LEAST, MOST = -(2**63), -(2**63) + 1, 2**63 - 1


def products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of each anchor with each candidate; both hold whole numbers as doubles."""
    size = anchors.shape[1]
    low_a, low_c = int(anchors.min()), int(candidates.min())
    high_a, high_c = int(anchors.max()) - low_a, int(candidates.max()) - low_c
    width = max(1, (size * high_a * high_c).bit_length())
    largest = size * (abs(low_a) + high_a) * (abs(low_c) + high_c)
    small = width <= EXACT and largest < 2**60
    fields = EXACT // width if small else 8
    whole, wide = (np.int64, np.float64) if small else (object, object)
    # Python's int turns a double into the same whole number, whatever its size.
    exact = (lambda x: x.astype(np.int64)) if small else np.vectorize(int, otypes=[object])
    a, c = exact(anchors) - low_a, exact(candidates) - low_c
    padded = np.concatenate([c, np.zeros((-len(c) % fields, size), whole)]).reshape(fields, -1, size)
    packed = sum(lane * (1 << width * i) for i, lane in enumerate(padded))
    sums = (a.astype(wide) @ packed.astype(wide).T).astype(whole)
    shifted = np.concatenate([(sums >> (width * i)) & ((1 << width) - 1) for i in range(fields)], axis=1)
    scores = shifted[:, : len(c)] + low_c * a.sum(1)[:, None] + low_a * c.sum(1) + size * low_a * low_c
    return scores if small else np.clip(scores, LEAST, MOST).astype(np.int64)


def _first(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``count`` highest allowed scores of each row; of equal ones the first columns."""
    left, every = np.where(allowed, scores, NONE), np.arange(len(scores))
    rows, columns = [every[:0]], [every[:0]]
    for _ in range(count):
        best = left.argmax(1)
        held = left[every, best] > NONE
        rows.append(every[held])
        columns.append(best[held])
        left[every, best] = NONE
    return np.concatenate(rows), np.concatenate(columns)


def _vectors(table: pa.Table, scale: float) -> np.ndarray:
    column = table.column("v").combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).reshape(len(column), -1)


def _in_cells(
    anchors: DataFrame,
    candidates: DataFrame,
    blocks: tuple[int, int],
    found: Callable[[pa.Table, pa.Table], pa.Table],
    result: str,
) -> DataFrame:
    """``found`` in each pair of a block of anchors and a block of candidates with vectors of one length."""

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    cell = ["size", "a", "c"]
    size = F.size("v").alias("size")
    left = anchors.select("*", size, block(blocks[0]).alias("a"), every(blocks[1]).alias("c"))
    renewed = [F.col(name).alias(name) for name in candidates.columns]  # both sides may come from one table
    right = candidates.select(*renewed).select("*", size, every(blocks[0]).alias("a"), block(blocks[1]).alias("c"))
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(found, result)


def _positives_in(count: int, scale: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The closest ``count`` rows of each anchor's own label in a cell."""

    def find(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        parts = [_ids([], [], [])]
        if anchors.num_rows and candidates.num_rows:
            candidates = candidates.sort_by("id")
            a, c = _vectors(anchors, scale), _vectors(candidates, scale)
            (own, label), (ids, labels) = ([t.column(n).to_numpy() for n in ("id", "label")] for t in (anchors, candidates))
            for at in range(0, len(a), STRIPE):
                part = slice(at, at + STRIPE)
                scores = products(a[part], c)
                rows, columns = _first(scores, (label[part, None] == labels) & (own[part, None] != ids), count)
                parts.append(_ids(own[part][rows], ids[columns], scores[rows, columns]))
        return pa.concat_tables(parts)

    return find


def _ids(anchor: np.ndarray, other: np.ndarray, score: np.ndarray, **more: np.ndarray) -> pa.Table:
    columns = {"anchor": anchor, "other": other, "score": score, **more}
    return pa.table({name: pa.array(values, pa.int64()) for name, values in columns.items()})


def _negatives_in(count: int, positives: int, shares: tuple[int, int], scale: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each positive of an anchor, the closest ``count`` rows of other labels within its bounds in a cell."""

    def bounds(scores: list[list[int]], place: int) -> tuple[np.ndarray, np.ndarray]:
        held = [s[place] if place < len(s) else None for s in scores]
        low = [MOST if s is None else -(-s * shares[0] // 100) for s in held]
        high = [LEAST if s is None else s * shares[1] // 100 for s in held]
        return np.array(low, np.int64)[:, None], np.array(high, np.int64)[:, None]

    def find(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        parts = [_ids([], [], [], place=[])]
        if anchors.num_rows and candidates.num_rows:
            candidates = candidates.sort_by("id")
            a, c = _vectors(anchors, scale), _vectors(candidates, scale)
            (own, label), (ids, labels) = ([t.column(n).to_numpy() for n in ("id", "label")] for t in (anchors, candidates))
            near = anchors.column("scores").to_pylist()
            for at in range(0, len(a), STRIPE):
                part = slice(at, at + STRIPE)
                scores = products(a[part], c)
                others = label[part, None] != labels
                for place in range(positives):
                    low, high = bounds(near[part], place)
                    rows, columns = _first(scores, others & (scores >= low) & (scores <= high), count)
                    found = _ids(own[part][rows], ids[columns], scores[rows, columns], place=np.full(len(rows), place))
                    parts.append(found)
        return pa.concat_tables(parts)

    return find


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    shares: tuple[int, int] = (50, 95),
    scale: float = 256.0,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``shares`` are the least and the largest share of the positive's product, in percent, that a negative's
    may have. Equally close rows rank by their id.
    """
    spark = rows.sparkSession
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        rows.select(
            F.col(key).cast("long").alias("id"),
            F.col(label).cast("long").alias("label"),
            F.col(vector).alias("v"),
            F.coalesce(is_anchor, F.lit(False)).alias("asked"),
        )
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & finite)
        .groupBy("id")
        .agg(F.min(F.struct("label", "v", "asked")).alias("r"))
        .select("id", "r.*")
    )
    candidates = store(usable, run_path(spark, "labelled_vectors"))
    asked, all_rows = candidates.agg(F.count_if("asked"), F.count("*")).first()
    blocks = max(1, -(-asked // ANCHOR_BLOCK)), max(1, -(-all_rows // CANDIDATE_BLOCK))
    anchors, candidates = candidates.where("asked").drop("asked"), candidates.drop("asked")

    closest = Window.partitionBy("anchor").orderBy(F.desc("score"), "other")
    met = _in_cells(anchors, candidates, blocks, _positives_in(positives, scale), "anchor long, other long, score long")
    near = met.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= positives)
    near = store(near, run_path(spark, "positives"))
    ordered = F.array_sort(F.collect_list(F.struct("place", "score")))["score"]
    bounded = anchors.join(near.groupBy(F.col("anchor").alias("id")).agg(ordered.alias("scores")), "id")
    find = _negatives_in(negatives, positives, shares, scale)
    hard = _in_cells(bounded, candidates, blocks, find, "anchor long, other long, score long, place long")
    hardest = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "other")
    hard = hard.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
    owners = near.select("anchor", (F.col("place") - 1).alias("place"), F.col("other").alias("positive"), F.col("score").alias("reached"))
    return hard.join(owners, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("other").alias("negative_id"),
        F.col("reached").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
