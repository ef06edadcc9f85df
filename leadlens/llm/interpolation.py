"""Score texts with a word bigram model smoothed by deleted interpolation.

The probability of a word after another is a mixture of three maximum-likelihood estimates:
from the pair, from the word alone, and equal for all words. The mixture weights depend on how
often the context was seen, in buckets of doubling size. Expectation-maximisation learns them
on deleted counts: every training text is predicted from the counts without itself and its copies.

All pairs and words of the training texts are counted. Blocks of documents send their
different words and pairs, as sorted hashes with counts, to hash buckets; the buckets answer
with the total counts in the same order, and each block then scores its own texts. A word or
pair is sent once per block however often it occurs, so common ones do not pile up.

Odd input: a null or blank text has only its end token. A null key is never learned from.
Without training texts every score is 0. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.blocks import GAP, NO_KEY, block_rows, mix, pack, stored_blocks, to_batch, unpack
from leadlens.session import run_path

START, END = np.uint64(0x51AF2C6D10B3A9E7), np.uint64(0xC2B2AE3D27D4EB4F)
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
LOW = 48  # hash bits compared inside a bucket; the bits above choose the bucket
UNSEEN = -999  # bin of an estimate of zero
RESULT = "k long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass
class Tokens:
    """Token hashes of a block in order, and the slots of its different words, pairs and texts."""

    keys: np.ndarray
    document: np.ndarray
    first: np.ndarray  # whether a token starts its document
    learned: np.ndarray
    slots: list[np.ndarray]  # sorted different keys: of words, of pairs, of whole texts
    at: list[np.ndarray]  # for each token, its place in the first two; for each text, in the last
    cuts: list[np.ndarray]  # for each bucket, where its keys start


def _tokens(row: dict, buckets: int, held_out: Callable[[int], bool]) -> Tokens:
    import zstandard

    keys, sizes = np.frombuffer(row["keys"], np.int64), np.frombuffer(row["sizes"], np.int64)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    data = lower[np.frombuffer(zstandard.decompress(row["data"]), np.uint8)]
    blank = np.zeros(256, bool)
    blank[[9, 10, 11, 12, 13, 32, 255]] = True
    edges = np.flatnonzero(np.diff(blank[data]))
    begin, end = edges[::2] + 1, edges[1::2] + 1
    letters = mix(np.arange(1, 257, dtype=np.uint64))
    powers = np.full(len(data), BASE, np.uint64)
    powers[0] = 1
    sums = np.append(np.uint64(0), np.cumsum(letters[data] * np.cumprod(powers)))
    powers[1:] = pow(BASE, -1, 1 << 64)
    words = mix((sums[end] - sums[begin]) * np.cumprod(powers)[begin] + (end - begin).astype(np.uint64))
    starts = len(GAP) + np.cumsum(sizes + len(GAP)) - sizes - len(GAP)
    owner = np.searchsorted(starts, begin, "right") - 1
    tokens = np.full(len(words) + len(keys), END)
    tokens[np.arange(len(words)) + owner] = words  # every earlier document has one end token
    counts = np.bincount(owner, minlength=len(keys)) + 1
    document = np.repeat(np.arange(len(keys)), counts)
    first = np.append(True, document[1:] != document[:-1])
    before = np.where(first, START, np.append(START, tokens[:-1]))
    learned = np.array([k != NO_KEY and not held_out(int(k)) for k in keys])[document]
    slots, at, cuts = [], [], []
    place = np.arange(len(tokens), dtype=np.uint64)
    places = mix(tokens ^ mix(place - place[first][document]))
    texts = np.add.reduceat(places, np.flatnonzero(first))
    for value in (tokens, mix(before * np.uint64(3) ^ mix(tokens)), texts):
        bucket = (value >> np.uint64(LOW)) % np.uint64(buckets)
        distinct, place = np.unique((bucket << np.uint64(LOW)) | (value & np.uint64((1 << LOW) - 1)), return_inverse=True)
        slots.append(distinct)
        at.append(place)
        cuts.append(np.searchsorted(distinct >> np.uint64(LOW), np.arange(buckets + 1, dtype=np.uint64)))
    return Tokens(keys, document, first, learned, slots, at, cuts)


def _ask(batches: Iterator[pa.RecordBatch], buckets: int, held_out: Callable[[int], bool]) -> Iterator[pa.RecordBatch]:
    for row in block_rows(batches):
        x, out = _tokens(row, buckets, held_out), []
        for kind, counted in enumerate((x.learned, x.learned, x.learned[x.first])):
            learned = np.bincount(x.at[kind], counted, len(x.slots[kind])).astype(np.uint32)
            for b in np.flatnonzero(np.diff(x.cuts[kind])):
                part = slice(x.cuts[kind][b], x.cuts[kind][b + 1])
                steps = np.diff(x.slots[kind][part] & np.uint64((1 << LOW) - 1), prepend=np.uint64(0))
                out.append((int(b) + kind * buckets, row["block"], pack(steps), pack(learned[part])))
        yield to_batch(out, ["bucket", "block", "keys", "counts"])


def _count(table: pa.Table) -> pa.Table:
    asked = table.to_pylist()
    keys = [np.cumsum(unpack(r["keys"], "u8"), dtype=np.uint64) for r in asked]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, np.concatenate([unpack(r["counts"], "u4") for r in asked]), len(distinct))
    answers = np.split(total[place].astype(np.uint64), np.cumsum([len(k) for k in keys])[:-1])
    n = len(asked)
    return pa.table(
        {
            "bucket": pa.array([r["bucket"] for r in asked], pa.int32()),
            "block": pa.array([r["block"] for r in asked], pa.int64()),
            "counts": pa.array([pack(a) for a in answers], pa.binary()),
            "types": pa.array([int((total > 0).sum())] + [0] * (n - 1), pa.int64()),
            "tokens": pa.array([int(total.sum())] + [0] * (n - 1), pa.int64()),
        }
    )


@dataclass
class Estimates:
    """For each token: its count, its context's count, and the estimates from pair and word."""

    word: np.ndarray
    context: np.ndarray
    from_pair: np.ndarray
    from_word: np.ndarray


def _repeats(x: Tokens, kind: int) -> np.ndarray:
    """For each token, how often its text holds the same word or pair."""
    own = x.document * len(x.slots[kind]) + x.at[kind]
    _, place, times = np.unique(own, return_inverse=True, return_counts=True)
    return times[place]


def _estimates(x: Tokens, answers: list[dict], buckets: int, tokens: int, texts: int, deleted: bool) -> Estimates:
    """``deleted`` leaves each text and all of its copies out of the counts that its own tokens are given."""
    totals = [np.zeros(len(s)) for s in x.slots]
    for a in answers:
        kind, b = divmod(a["bucket"], buckets)
        totals[kind][x.cuts[kind][b] : x.cuts[kind][b + 1]] = unpack(a["counts"], "u8")
    word, pair = totals[0][x.at[0]], totals[1][x.at[1]]
    if deleted:
        copies = totals[2][x.at[2]][x.document]
        word, pair = (np.maximum(n - copies * _repeats(x, kind), 0) for kind, n in enumerate((word, pair)))
        tokens, texts = tokens - copies * np.bincount(x.document)[x.document], texts - copies
    context = np.where(x.first, texts, np.append(0, word[:-1]))
    return Estimates(word, context, pair / np.maximum(context, 1), word / np.maximum(tokens, 1))


def _level(context: np.ndarray) -> np.ndarray:
    """0 for an unseen context, then one level for each doubling of its count."""
    return np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0)


def _bin(p: np.ndarray) -> np.ndarray:
    return np.where(p > 0, np.floor(2 * np.log2(np.maximum(p, 1e-300))), UNSEEN).astype(np.int64)


def mixture_weights(cells: np.ndarray, types: int, rounds: int = 60) -> np.ndarray:
    """Weights of (pair, word, equal) per level, by expectation-maximisation.

    ``cells`` has rows (level, bin of the pair's estimate, bin of the word's, tokens).
    """
    weights = np.tile([0.0, 0.5, 0.5], (65, 1))
    for level in range(65):
        own = cells[cells[:, 0] == level]
        if not len(own):
            weights[level] = weights[level - 1] if level else weights[0]
            continue
        p = np.where(own[:, 1:3] == UNSEEN, 0.0, 2.0 ** ((own[:, 1:3] + 0.5) / 2))
        p = np.column_stack([p, np.full(len(own), 1 / (types + 1))])
        mix_of = np.full(3, 1 / 3)
        for _ in range(rounds):
            share = p * mix_of
            mix_of = (own[:, 3] @ (share / share.sum(1, keepdims=True))) / own[:, 3].sum()
            mix_of = np.maximum(mix_of, [0.0, 1e-6, 1e-6])
            mix_of /= mix_of.sum()
        weights[level] = mix_of
    return weights


def score_texts(
    docs: DataFrame, held_out: Callable[[int], bool], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Log10 probabilities of all texts, learned from those whose key is not ``held_out``.

    Returns the key, the tokens, how many of them are known, the number of training tokens,
    ``base_score`` (add-one smoothed single words) and ``score`` (the interpolated model).
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = min(2 * parts, 1 << 16)
    blocks = stored_blocks(spark, docs, key, text, parts)
    asked = blocks.mapInArrow(lambda b: _ask(b, buckets, held_out), "bucket int, block long, keys binary, counts binary")
    path = run_path(spark, "word_counts")
    kind = "bucket int, block long, counts binary, types long, tokens long"
    asked.groupBy("bucket").applyInArrow(_count, kind).write.parquet(path)
    counted = spark.read.schema(kind).parquet(path)
    tokens, types = counted.where(F.col("bucket") < buckets).agg(F.sum("tokens"), F.sum("types")).first()
    tokens, types = tokens or 0, types or 0
    gathered = counted.groupBy("block").agg(F.collect_list(F.struct("bucket", "counts")).alias("answers"))
    answered = blocks.join(gathered, "block")

    def end_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.concatenate([np.frombuffer(k, np.int64) for k in batch.column(0).to_pylist()])
            yield pa.RecordBatch.from_pydict({"n": [sum(k != NO_KEY and not held_out(int(k)) for k in keys)]})

    texts = blocks.select("keys").mapInArrow(end_count, "n long").agg(F.sum("n")).first()[0] or 0

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in block_rows(batches):
            x = _tokens(row, buckets, held_out)
            e = _estimates(x, row["answers"], buckets, tokens, texts, deleted=True)
            cells = (_level(e.context) << 24) + ((_bin(e.from_pair) - UNSEEN) << 12) + _bin(e.from_word) - UNSEEN
            cells, n = np.unique(cells[x.learned], return_counts=True)
            columns = [cells >> 24, (cells >> 12 & 4095) + UNSEEN, (cells & 4095) + UNSEEN, n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["level", "pair", "word", "n"])

    cells = (
        answered.mapInArrow(survey, "level long, pair long, word long, n long")
        .groupBy("level", "pair", "word")
        .agg(F.sum("n"))
        .collect()  # at most one row for each level and pair of bins, whatever the input
    )
    weights = mixture_weights(np.array(cells, np.float64).reshape(-1, 4), types)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in block_rows(batches):
            x = _tokens(row, buckets, held_out)
            e = _estimates(x, row["answers"], buckets, tokens, texts, deleted=False)
            w, n = weights[_level(e.context)], len(x.keys)
            p = w[:, 0] * e.from_pair + w[:, 1] * e.from_word + w[:, 2] / (types + 1)
            base = np.log10((e.word + 1) / (tokens + types + 1))
            columns = [
                x.keys,
                np.bincount(x.document, minlength=n),
                np.bincount(x.document, e.word > 0, n).astype(np.int64),
                np.full(n, tokens),
                np.bincount(x.document, base, n),
                np.bincount(x.document, np.log10(p), n) if tokens else np.zeros(n),
            ]
            names = ["k", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    scored = answered.mapInArrow(score, RESULT)
    return scored.withColumn("k", F.nullif("k", F.lit(NO_KEY))).withColumnRenamed("k", key)
