"""Remove passages that repeat across documents, found by a depth-limited radix sort of suffixes.

A byte is removed if it lies in a run of ``LENGTH`` bytes that also starts in a document with
a smaller key. Suffixes need sorting through their first ``LENGTH`` bytes only: those that
still tie then are exactly the repeated windows.

Sorting every suffix would move the text many times over, so suffixes are first thinned
without loss. Every window holds at least one *anchor*, the 16-byte gram with the smallest
hash in it, and equal windows hold equal anchors. Three steps use that:

1. ``_offer``: blocks of documents send one entry for each different surrounding of an anchor
   (every byte of every window that holds it) to the bucket of its gram. Where a surrounding
   also occurs in a smaller key, all of its windows repeat, and the bucket answers so.
2. ``_show``: only grams with several different surroundings, the edges of repeats, are left.
   Their bytes go to the bucket, which sorts the windows by most-significant-digit passes of
   eight bytes and answers which of them repeat from a smaller key.
3. ``_strip``: each block marks the windows named by the answers and cuts their bytes.

Documents are packed into compressed blocks in a bucketed table, so the answers are joined to
them without moving the texts again. A surrounding that many documents of a block share is
sent once.

Odd input: a null text is empty; a null key counts as larger than all others; rows with equal
keys never remove each other's text. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.blocks import GAP, NO_KEY, block_rows, mix, pack, stored_blocks, to_batch, unpack
from leadlens.session import run_path

LENGTH = 50
GRAM = 16
BEFORE = LENGTH - GRAM  # windows that hold an anchor start at most this far before it
AROUND = BEFORE + LENGTH  # bytes of all windows that hold an anchor
ALL = np.uint64((1 << (BEFORE + 1)) - 1)
PIECE = 1 << 18
SPANS = "array<struct<start: long, end: long>>"


def _eights(data: bytes) -> np.ndarray:
    """A view of the eight bytes that start at each position, as one number."""
    return np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))


def _slide(x: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    span, out = 1, x
    while 2 * span <= width:
        out = pick(out[:-span], out[span:])
        span *= 2
    count = len(x) - width + 1
    return pick(out[:count], out[width - span : width - span + count])


@dataclass
class Anchors:
    """The anchors of a block, and its different pairs of gram and surrounding (``first`` to ``cuts``).

    The pairs are ordered by bucket, so ``cuts[b]:cuts[b + 1]`` are those of bucket ``b``; reading
    the same block again gives the same order.
    """

    data: bytes
    starts: np.ndarray  # of each document in ``data``
    sizes: np.ndarray
    keys: np.ndarray
    at: np.ndarray
    document: np.ndarray
    pair: np.ndarray  # of each anchor
    first: np.ndarray  # for each pair, the anchor in the smallest key
    gram: np.ndarray
    around: np.ndarray
    cuts: np.ndarray


def _anchors(row: dict, buckets: int) -> Anchors:
    import zstandard

    keys, sizes = np.frombuffer(row["keys"], np.int64), np.frombuffer(row["sizes"], np.int64)
    data = zstandard.decompress(row["data"])
    starts = len(GAP) + np.cumsum(sizes + len(GAP)) - sizes - len(GAP)
    found = []
    for low in range(0, len(data), PIECE):
        # anchors from low to low + PIECE depend on the bytes of all windows that hold them
        a, b = max(0, low - BEFORE), min(len(data), low + PIECE + LENGTH + 8)
        part = data[a:b]
        eights = _eights(part)
        if len(part) < LENGTH + 8:
            continue
        gram = mix(eights[:-8] * np.uint64(0x9FB21C651E98DF25) ^ mix(eights[8:]))
        rank = (gram >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        lowest = _slide(rank, BEFORE + 1, np.minimum)
        gaps = np.append(0, np.cumsum(np.frombuffer(part, np.uint8) == 255))
        lowest[gaps[LENGTH : LENGTH + len(lowest)] != gaps[: len(lowest)]] = 0
        edge = np.zeros(BEFORE, np.uint32)
        held = _slide(np.concatenate([edge, lowest, edge]), BEFORE + 1, np.maximum)
        at = np.flatnonzero(held[: len(rank)] == rank)
        at = at[(at + a >= low) & (at + a < low + PIECE)]
        found.append((at + a, gram[at]))
    at = np.concatenate([f[0] for f in found]) if found else np.zeros(0, np.int64)
    gram = np.concatenate([f[1] for f in found]) if found else np.zeros(0, np.uint64)
    eights = _eights(data)
    around = np.zeros(len(at), np.uint64)
    for step in (*range(-BEFORE, LENGTH - 8, 8), LENGTH - 8):
        around = mix(around ^ eights[at + step])
    document = np.searchsorted(starts, at, "right") - 1
    bucket = ((gram >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    gram = gram.astype(np.uint32)
    order = np.lexsort((keys[document], around, gram, bucket))
    new = np.ones(len(order), bool)
    for x in (around, gram, bucket):
        y = x[order]
        new[1:] = (y[1:] != y[:-1]) if x is around else new[1:] | (y[1:] != y[:-1])
    pair = np.empty(len(order), np.int64)
    pair[order] = np.cumsum(new) - 1
    first = order[new]
    cuts = np.searchsorted(bucket[first], np.arange(buckets + 1))
    return Anchors(data, starts, sizes, keys, at, document, pair, first, gram[first], around[first], cuts)


def _offer(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for row in block_rows(batches):
        x = _anchors(row, buckets)
        keys = x.keys[x.document[x.first]]
        out = []
        for b in np.flatnonzero(np.diff(x.cuts)):
            part = slice(x.cuts[b], x.cuts[b + 1])
            base = int(keys[part].min())
            step = np.diff(x.gram[part], prepend=np.uint32(0))
            out.append((int(b), row["block"], base, pack(step), x.around[part].tobytes(), pack(keys[part] - base)))
        yield to_batch(out, ["bucket", "block", "base", "grams", "arounds", "keys"])


def _answers(bucket: int, blocks: np.ndarray, source: np.ndarray, place: np.ndarray, masks: np.ndarray) -> pa.Table:
    """One row for each block: which of its pairs in this bucket have repeated windows, and which windows."""
    order = np.argsort(source, kind="stable")
    source, place, masks = source[order], place[order].astype(np.uint32), masks[order]
    ends = np.searchsorted(source, np.arange(len(blocks) + 1))
    rows = [
        (bucket, int(block), pack(place[a:b]), pack(masks[a:b]))
        for block, a, b in zip(blocks, ends[:-1], ends[1:], strict=True)
        if b > a
    ]
    return pa.Table.from_batches([to_batch(rows, ["bucket", "block", "places", "masks"])])


def _judge_surroundings(table: pa.Table) -> pa.Table:
    """All windows repeat where the surrounding is known from a smaller key; mask 0 asks for the bytes."""
    rows = table.to_pylist()
    gram = [np.cumsum(unpack(r["grams"], "u4"), dtype=np.uint32) for r in rows]
    keys = np.concatenate([unpack(r["keys"], "i8") + r["base"] for r in rows])
    around = np.concatenate([np.frombuffer(r["arounds"], np.uint64) for r in rows])
    source = np.repeat(np.arange(len(rows)), [len(g) for g in gram])
    place = np.concatenate([np.arange(len(g)) for g in gram])
    gram = np.concatenate(gram)
    order = np.lexsort((keys, around, gram))
    gram, around, keys, source, place = gram[order], around[order], keys[order], source[order], place[order]
    new_gram = np.append(True, gram[1:] != gram[:-1])
    new = new_gram | np.append(True, around[1:] != around[:-1])
    smallest = keys[new][np.cumsum(new) - 1]
    group = np.cumsum(new_gram) - 1
    several = np.bincount(group, new)[group] > 1
    repeated = keys > smallest
    told = repeated | several  # also every block that has the smallest key
    masks = np.where(repeated, ALL, np.uint64(0))
    blocks = np.array([r["block"] for r in rows])
    return _answers(rows[0]["bucket"], blocks, source[told], place[told], masks[told])


def _told(answers: list[dict], x: Anchors) -> tuple[np.ndarray, np.ndarray]:
    """Pairs and masks of all answers to a block."""
    pairs = [unpack(a["places"], "u4").astype(np.int64) + x.cuts[a["bucket"]] for a in answers]
    masks = [unpack(a["masks"], "u8") for a in answers]
    return np.concatenate(pairs or [np.zeros(0, np.int64)]), np.concatenate(masks or [np.zeros(0, np.uint64)])


def _show(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    import zstandard

    for row in block_rows(batches):
        x = _anchors(row, buckets)
        pairs, masks = _told(row["answers"], x)
        pairs = np.sort(pairs[masks == 0])
        ends = np.searchsorted(pairs, x.cuts)
        data, out = np.frombuffer(x.data, np.uint8), []
        for b in np.flatnonzero(np.diff(ends)):
            part = pairs[ends[b] : ends[b + 1]]
            chosen = x.first[part]
            bytes_around = data[x.at[chosen][:, None] + np.arange(-BEFORE, LENGTH)]
            out.append(
                (
                    int(b),
                    row["block"],
                    pack(x.gram[part]),
                    zstandard.compress(bytes_around.tobytes(), 3),
                    pack(x.keys[x.document[chosen]]),
                    pack((part - x.cuts[b]).astype(np.uint32)),
                )
            )
        yield to_batch(out, ["bucket", "block", "grams", "bytes", "keys", "places"])


def _sort_windows(table: pa.Table) -> pa.Table:
    """Radix passes over the windows around equal grams; groups of one leave after every pass."""
    import zstandard

    rows = table.to_pylist()
    grams = [unpack(r["grams"], "u4") for r in rows]
    data = b"".join(zstandard.decompress(r["bytes"]) for r in rows)
    keys = np.concatenate([unpack(r["keys"], "i8") for r in rows])
    place = np.concatenate([unpack(r["places"], "u4") for r in rows])
    source = np.repeat(np.arange(len(rows)), [len(g) for g in grams])
    gram = np.unique(np.concatenate(grams), return_inverse=True)[1]
    outside = np.frombuffer(data, np.uint8).reshape(-1, AROUND) == 255
    gaps = np.concatenate([np.zeros((len(gram), 1), np.int16), np.cumsum(outside, 1, dtype=np.int16)], 1)
    eights = _eights(data)
    masks = np.zeros(len(gram), np.uint64)
    for before in range(BEFORE + 1):
        start = BEFORE - before
        item = np.flatnonzero(gaps[:, start + LENGTH] == gaps[:, start])
        group = gram[item]
        for digit in (*range(0, LENGTH - 8, 8), LENGTH - 8):
            value = eights[item * AROUND + start + digit]
            order = np.lexsort((value, group))
            item, group, value = item[order], group[order], value[order]
            new = np.append(True, (group[1:] != group[:-1]) | (value[1:] != value[:-1]))[: len(item)]
            group = np.cumsum(new) - 1
            tied = np.bincount(group, minlength=1)[group] > 1
            item, group = item[tied], group[tied]
        if len(item):
            order = np.lexsort((keys[item], group))
            item, group = item[order], group[order]
            new = np.append(True, group[1:] != group[:-1])
            repeated = keys[item] > keys[item][new][np.cumsum(new) - 1]
            masks[item[repeated]] |= np.uint64(1 << before)
    hit = masks != 0
    return _answers(rows[0]["bucket"], np.array([r["block"] for r in rows]), source[hit], place[hit], masks[hit])


def _covered(data: np.ndarray, at: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Which bytes lie in repeated windows, given the windows (``masks``) around the anchors ``at``."""
    steps = np.zeros(len(data) + 1, np.int32)  # +1 and -1 around runs of repeated windows
    whole = masks == ALL
    np.add.at(steps, np.maximum(at[whole] - BEFORE, 0), 1)
    np.add.at(steps, at[whole] + 1, -1)
    some = np.flatnonzero((masks != 0) & ~whole)
    for before in range(BEFORE + 1):
        start = at[some[(masks[some] >> np.uint64(before)) & np.uint64(1) == 1]] - before
        np.add.at(steps, start, 1)
        np.add.at(steps, start + 1, -1)
    gaps = np.append(np.int32(0), np.cumsum(data == 255, dtype=np.int32))
    window = np.cumsum(steps[:-1], dtype=np.int32)[: len(data) - LENGTH + 1] > 0
    window &= gaps[LENGTH:] == gaps[: len(window)]
    steps[:] = 0
    first = np.flatnonzero(window)
    steps[first] += 1
    steps[first + LENGTH] -= 1
    return np.cumsum(steps[:-1], dtype=np.int32) > 0


def _strip(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Cut the repeated bytes out of a block's documents, about ``PIECE`` bytes of whole documents at a time."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for row in block_rows(batches):
        x = _anchors(row, buckets)
        by_pair = np.zeros(len(x.first), np.uint64)
        pairs, masks = _told(row["answers"] or [], x)
        np.bitwise_or.at(by_pair, pairs, masks)
        known_here = x.keys[x.document] > x.keys[x.document[x.first]][x.pair]
        masks = np.where(known_here, ALL, by_pair[x.pair])
        block, at, keys, starts, sizes = np.frombuffer(x.data, np.uint8), x.at, x.keys, x.starts, x.sizes
        del x, row, pairs, by_pair, known_here
        cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(block), PIECE)), len(keys)))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            low, high = starts[a] - len(GAP), starts[b - 1] + sizes[b - 1] + len(GAP)
            part = slice(*np.searchsorted(at, [low, high]))
            data = block[low:high]
            removed = _covered(data, at[part] - low, masks[part])
            runs = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(-1, 2)
            ends = np.searchsorted(runs[:, 0], starts[a:b] - low)
            ends = np.append(ends, len(runs))
            kept, spans = [], []
            for d, (start, size) in enumerate(zip(starts[a:b] - low, sizes[a:b], strict=True)):
                own = runs[ends[d] : ends[d + 1]] - start
                text = data[start : start + size]
                kept.append(text[~removed[start : start + size]].tobytes() if len(own) else text.tobytes())
                spans.append([{"start": int(i), "end": int(j)} for i, j in own])
            arrays = [pa.array(keys[a:b]), pa.array(sizes[a:b]), pa.array(spans, kind), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["k", "n_bytes", "removed", "kept"])


def _gathered(answers: DataFrame) -> DataFrame:
    return answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "places", "masks")).alias("answers"))


def strip_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_bytes, removed, kept)``: the removed byte spans and the remaining bytes of every text."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * parts
    blocks = stored_blocks(spark, docs, key, text, parts)
    kind = "bucket int, block long, places binary, masks binary"

    def stored(answers: DataFrame, name: str) -> DataFrame:
        path = run_path(spark, name)
        answers.write.parquet(path)
        return spark.read.schema(kind).parquet(path)

    offers = blocks.mapInArrow(
        lambda b: _offer(b, buckets), "bucket int, block long, base long, grams binary, arounds binary, keys binary"
    )
    known = stored(offers.groupBy("bucket").applyInArrow(_judge_surroundings, kind), "known_surroundings")
    shown = blocks.join(_gathered(known), "block").mapInArrow(
        lambda b: _show(b, buckets), "bucket int, block long, grams binary, bytes binary, keys binary, places binary"
    )
    sorted_windows = stored(shown.groupBy("bucket").applyInArrow(_sort_windows, kind), "repeated_windows")
    answers = _gathered(known.unionByName(sorted_windows))
    stripped = blocks.join(answers, "block", "left").mapInArrow(
        lambda b: _strip(b, buckets), f"k long, n_bytes long, removed {SPANS}, kept binary"
    )
    return stripped.select(F.nullif("k", F.lit(NO_KEY)).alias(key), "n_bytes", "removed", "kept")


def readable(kept: Column) -> Column:
    """Remaining bytes as text, without characters that a cut left incomplete."""

    @F.pandas_udf("string")
    def decode(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t.decode(errors="ignore"), na_action="ignore")

    return decode(kept)
