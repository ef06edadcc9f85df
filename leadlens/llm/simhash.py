"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A fingerprint has one bit per position that is set in more than half of the hashes of
the text's word shingles. Fingerprints that differ in at most ``distance`` bits are
linked, and linked documents form groups.

Different fingerprints are compared once each. Six bit ranges split the 64 bits; two
fingerprints within 4 bits agree on at least two ranges, so candidates meet in one of 15
tables keyed by a pair of ranges. Inside a bucket, 64 fingerprints at a time are stored
as vertical bit planes: one machine word holds one bit of 64 fingerprints. The distances
from a fingerprint to all 64 grow in bitwise carry-save counters, and a block is abandoned
as soon as all of its distances exceed the radius. Buckets above ``TILE`` fingerprints are
cut into chunks whose pairs are compared by separate tasks.

Odd input: null and blank texts have fingerprint zero and are linked like any other. A row
with a null key gets a fingerprint but no group. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.operators.components import connected_components
from leadlens.session import checkpoint_root

RANGES = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]  # first bit, bits
TABLES = list(combinations(range(len(RANGES)), 2))
TILE = 8_192  # fingerprints of a bucket that one task holds from each side
LARGE = 64  # buckets above this are searched from seeds first
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The 64-bit SimHash of whole texts as a signed long."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def _simhash(text: bytes | None, width: int) -> int:
    from xxhash import xxh64_digest

    words = text.lower().split() if text else []  # bytes: only A-Z change, only ASCII blanks split
    if not words:
        return 0
    if len(words) < width:
        shingles = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
        n = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        size = min(SHINGLES_AT_ONCE, n - at)
        digests = b"".join([xxh64_digest(next(shingles), 42) for _ in range(size)])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(size, 8), axis=1)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(">i8")[0])


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """``(key, fingerprint, component_id)``: the smallest key reachable over links."""
    if not 0 <= distance <= len(RANGES) - 2:
        raise ValueError("distance must be between 0 and 4")
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(key).alias("k"), fingerprint(F.col(text), shingle_words).alias("f")).checkpoint()
    classes = prints.groupBy("f").agg(F.min("k").alias("rep")).where("rep is not null").checkpoint()
    groups = connected_components(fingerprint_links(classes, distance))
    found = classes.join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
        "f", F.coalesce("component", "rep").alias("c")
    )
    return prints.join(found, "f", "left").select(
        F.col("k").alias(key),
        F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"),
        F.when(F.col("k").isNotNull(), F.col("c")).alias("component_id"),
    )


def fingerprint_links(classes: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` between the ``rep`` of different fingerprints ``f`` that connect all within ``distance``."""
    masks = [sum(((1 << RANGES[i][1]) - 1) << RANGES[i][0] for i in pair) for pair in TABLES]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    tables = F.array(*(F.struct(F.lit(i).alias("t"), F.lit(m).cast("long").alias("m")) for i, m in enumerate(signed)))
    rows = classes.select("f", "rep", F.explode(tables).alias("x")).select(
        "f", "rep", F.col("x.t").alias("t"), F.col("f").bitwiseAND(F.col("x.m")).alias("bucket")
    )
    sizes = rows.groupBy("t", "bucket").count().where("count > 1")
    chunks = sizes.select("t", "bucket", F.ceil(F.col("count") / TILE).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("f", F.lit(1)), F.col("chunks")).cast("int")
    others = F.sequence(F.lit(0), F.col("chunks") - 1)
    tiles = (
        rows.join(chunks, ["t", "bucket"])
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .select("t", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "f", "rep")
    )
    cell = ["t", "bucket", "i", "j"]
    parts = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiles.repartition(parts, *cell)
        .sortWithinPartitions(*cell)
        .mapInArrow(lambda batches: _compare(batches, distance), "a long, b long")
    )


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare inside each run of rows with equal cell; a run may span batches."""
    rest: list[np.ndarray] | None = None
    for batch in batches:
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(6)]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns, strict=True)]
        new = np.zeros(len(columns[0]), bool)
        for c in columns[:4]:
            new[1:] |= c[1:] != c[:-1]
        starts = np.flatnonzero(new)
        if not len(starts):
            rest = columns
            continue
        done = starts[-1]
        yield from _links(np.append(0, starts), columns[4][:done], columns[5][:done], radius)
        rest = [c[done:] for c in columns]
    if rest is not None and len(rest[0]):
        yield from _links(np.array([0, len(rest[0])]), rest[4], rest[5], radius)


def _links(bounds: np.ndarray, prints: np.ndarray, reps: np.ndarray, radius: int) -> Iterator[pa.RecordBatch]:
    sizes = np.diff(bounds)
    pieces = []
    for g in np.flatnonzero(sizes > LARGE):
        a, b = bounds[g], bounds[g + 1]
        pieces += [(a + x, a + y) for x, y in _dense(prints[a:b], radius)]
    small = np.repeat((sizes > 1) & (sizes <= LARGE), sizes)
    at = np.flatnonzero(small)
    if len(at):
        ends = np.cumsum(sizes[(sizes > 1) & (sizes <= LARGE)])
        last = np.repeat(ends, np.diff(np.append(0, ends)))
        pieces += [(at[x], at[y]) for x, y in _later_partners(prints[at], last, radius)]
    if pieces:
        x, y = (np.concatenate(side) for side in zip(*pieces, strict=True))
        a, b = spanning_links(reps[x], reps[y])
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect the same nodes: each node to the smallest one of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, label[x], low)
        np.minimum.at(new, label[y], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[label[moved]], nodes[moved]


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """(blocks, 64): word ``[k, b]`` holds bit ``b`` of the 64 fingerprints of block ``k``."""
    blocks = -(-len(prints) // 64)
    padded = np.zeros(blocks * 64, np.int64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(blocks, 64, 8), axis=2, bitorder="little")
    planes = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(planes).view(np.uint64)[:, :, 0]


def within(planes: np.ndarray, blocks: np.ndarray, queries: np.ndarray, lanes: np.ndarray, radius: int) -> np.ndarray:
    """For each pair of a block and a query, the ``lanes`` at most ``radius`` bits away, as a bit set."""
    out = np.zeros(len(blocks), np.uint64)
    pair, queries = np.arange(len(blocks)), queries.view(np.uint64)
    c0, c1, c2, over = (np.zeros(len(blocks), np.uint64) for _ in range(4))
    for bit in range(64):
        flip = np.uint64(0) - ((queries >> np.uint64(bit)) & np.uint64(1))
        differs = planes[blocks, bit] ^ flip
        carry = c0 & differs
        c0 = c0 ^ differs
        carry, c1 = c1 & carry, c1 ^ carry
        carry, c2 = c2 & carry, c2 ^ carry
        over = over | carry
        if bit % 4 == 3 or bit == 63:
            far = over | _above(c0, c1, c2, radius)
            near = lanes & ~far
            if bit == 63:
                out[pair] = near
            elif bit >= 7:
                keep = near != 0
                if 5 * keep.sum() < 4 * len(keep):
                    pair, blocks, queries, lanes = pair[keep], blocks[keep], queries[keep], lanes[keep]
                    c0, c1, c2, over = c0[keep], c1[keep], c2[keep], over[keep]
    return out


def _above(c0: np.ndarray, c1: np.ndarray, c2: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose three-bit count exceeds ``radius`` (0 to 4)."""
    return [c0 | c1 | c2, c1 | c2, (c0 & c1) | c2, c2, c2 & (c0 | c1)][radius]


def _lanes(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and lane of every set bit."""
    hit = np.flatnonzero(sets)
    row, lane = np.nonzero(np.unpackbits(sets[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return hit[row], lane


def _later_partners(prints: np.ndarray, last: np.ndarray, radius: int, at_once: int = 1 << 18):
    """Index pairs within ``radius``; row ``i`` is compared with the rows up to ``last[i]`` (exclusive)."""
    planes, n = bit_planes(prints), len(prints)
    first = np.arange(n) // 64
    reach = (last - 1) // 64 - first + 1
    for a in _cuts(reach, at_once):
        i = np.repeat(np.arange(*a), reach[slice(*a)])
        step = np.arange(len(i)) - np.repeat(np.cumsum(reach[slice(*a)]) - reach[slice(*a)], reach[slice(*a)])
        block = first[i] + step
        lanes = _span(i + 1 - block * 64, last[i] - block * 64)
        row, lane = _lanes(within(planes, block, prints[i], lanes, radius))
        if len(row):
            yield i[row], block[row] * 64 + lane


def _cuts(work: np.ndarray, at_once: int) -> Iterator[tuple[int, int]]:
    total, at = np.cumsum(work), 0
    while at < len(work):
        done = total[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(total, done + at_once, "right")))
        yield at, end
        at = end


def _span(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Bit sets of the lanes from ``low`` to ``high`` (exclusive), both cut to 0..64."""
    full = np.append((np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1), np.uint64(2**64 - 1))
    return full[np.clip(high, 0, 64)] & ~full[np.clip(low, 0, 64)]


def _dense(prints: np.ndarray, radius: int, seeds: int = 12):
    """Links of a large bucket: whole clusters from spread seeds first, then all pairs of the rest."""
    planes, n = bit_planes(prints), len(prints)
    alive = _span(np.zeros(len(planes), int), n - np.arange(len(planes)) * 64)
    left = np.ones(n, bool)
    for seed in (np.arange(seeds) * n) // seeds:
        if not left[seed]:
            continue
        front, left[seed] = np.array([seed]), False
        alive[seed // 64] &= ~(np.uint64(1) << np.uint64(seed % 64))
        while len(front):
            now, front = front[:64], front[64:]
            blocks = np.flatnonzero(alive)
            if not len(blocks):
                break
            pairs = np.tile(blocks, len(now))
            near = within(planes, pairs, np.repeat(prints[now], len(blocks)), alive[pairs], radius)
            reached = np.bitwise_or.reduce(near.reshape(len(now), -1), axis=0)
            alive[blocks] &= ~reached
            row, lane = _lanes(reached)
            found = blocks[row] * 64 + lane
            left[found] = False
            if len(found):
                yield np.full(len(found), seed), found
                front = np.concatenate([front, found])
    rest = np.flatnonzero(left)
    for x, y in _later_partners(prints[rest], np.full(len(rest), len(rest)), radius):
        a, b = spanning_links(rest[x], rest[y])
        yield a, b
