"""SentencePiece encoding with sampled segmentations, and exact decoding.

Each text is a lattice of vocabulary pieces; a segmentation's probability is proportional to
the product of its piece weights. ``sample_segmentations`` draws distinct segmentations
without replacement: it perturbs log-probabilities with Gumbel noise and takes the largest.

The search is best-first. A node of the search is the set of all segmentations that share
their first words with a found one and then differ; the noise of the best segmentation below
a node can be drawn from the node's total probability alone, so only nodes that win are
opened. Pieces do not cross blanks, hence a word's part of the lattice is summed once and
shared by all its occurrences. The next best value bounds what was left out and gives every
sample its inclusion probability (as a logarithm).

The model is a trained BPE vocabulary without probabilities; a piece of merge rank r weighs
1 / (r + 10). Characters outside the vocabulary are spelled in byte pieces, so decoding any
sample returns the text exactly. Noise depends on the row's key and ``seed`` only.

Odd input: null and empty texts have one segmentation, of no pieces. Texts with fewer
segmentations than asked for give fewer rows. A null key is seeded like 0. Equal keys draw
equal noise. Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.blocks import mix

BLANK = "▁"  # the vocabulary's sign for a blank
SPELLED = 1 << 24  # codes from here stand for a character spelled in bytes
Reading = tuple[list[int], float]  # the codes of a word and their log-probability
CHARS_AT_ONCE = 1 << 19
KEPT_EDGES = 3 << 20  # lattices of more edges are built anew
STEP = 0x9E3779B97F4A7C15  # multiplier of the character hash


class Vocabulary:
    """Pieces of a serialised model, found by the hashes of their characters and of all their beginnings."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self.byte = np.zeros(256, np.int32)
        self.text: list[bytes] = []
        codes: dict[int, int] = {}
        for i in range(size):
            piece = processor.id_to_piece(i).replace(BLANK, " ")
            if processor.is_byte(i):
                self.byte[int(piece[3:5], 16)] = i
                self.text.append(bytes([int(piece[3:5], 16)]))
            elif processor.is_control(i) or processor.is_unknown(i):
                self.text.append(b"")
            else:
                self.text.append(piece.encode())
                if " " not in piece[1:]:
                    name = 0
                    for char in piece:
                        name = (name * STEP + ord(char) + 1) % (1 << 64)
                        codes.setdefault(name, -1)
                    codes[name] = i
        self.names = np.array(sorted(codes), np.uint64)
        self.codes = np.array([codes[n] for n in sorted(codes)], np.int32)  # -1 for a mere beginning
        self.weight = -np.log([10 - min(0.0, processor.get_score(i)) for i in range(size)])
        self.spelling = -math.log(10 + size)

    def edges(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and last character, code and log-weight of every piece in ``chars``."""
        at, name, found, length = np.arange(len(chars)), np.zeros(len(chars), np.uint64), [], 0
        lone = np.ones(len(chars), bool)
        while len(at):
            name = name * np.uint64(STEP) + chars[at + length] + np.uint64(1)
            place = np.minimum(np.searchsorted(self.names, name), len(self.names) - 1)
            code = np.where(self.names[place] == name, self.codes[place], -2)
            whole = code >= 0
            found.append((at[whole], at[whole] + length, code[whole], self.weight[code[whole]]))
            if not length:
                lone[at[whole]] = False
            length += 1
            more = (code > -2) & (at + length < len(chars))
            at, name = at[more], name[more]
        lone = np.flatnonzero(lone)
        size = 1 + (chars[lone] > 0x7F).astype(int) + (chars[lone] > 0x7FF) + (chars[lone] > 0xFFFF)
        found.append((lone, lone, SPELLED + chars[lone].astype(np.int32), self.spelling * size))
        return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _order(values: np.ndarray) -> np.ndarray:
    """Stable order of numbers below 2**32, by their two halves: 16-bit keys are sorted in linear time."""
    low = np.argsort(values.astype(np.uint16), kind="stable")
    return low[np.argsort((values[low] >> 16).astype(np.uint16), kind="stable")]


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


class Lattices:
    """The lattices of different words: a node after each character, an edge for each piece that ends there."""

    def __init__(self, vocabulary: Vocabulary, words: list[str]) -> None:
        chars = np.frombuffer("".join([" " + w for w in words]).encode("utf-32-le"), np.uint32).astype(np.uint64)
        begin = np.flatnonzero(chars == 32)
        self.end = dict(zip(words, np.append(begin[1:], len(chars)) - 1, strict=True))  # each word's last node
        depth = np.arange(len(chars)) - np.repeat(begin, np.diff(np.append(begin, len(chars))))
        start, node, code, log = vocabulary.edges(chars)
        order = _order(node)
        order = order[_order(depth[node[order]])]
        start, node, code, log = start[order], node[order], code[order], log[order]
        source = np.where(depth[start] > 0, start - 1, -1)
        total = np.append(np.zeros(len(chars)), 0.0)  # log-weight of all ways to a node; last, of none
        ends = np.searchsorted(depth[node], np.arange(depth.max(initial=0) + 2))
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            log[a:b] += total[source[a:b]]
            first = np.flatnonzero(np.append(True, node[a + 1 : b] != node[a : b - 1]))
            top = np.maximum.reduceat(log[a:b], first)
            share = np.exp(log[a:b] - np.repeat(top, np.diff(np.append(first, b - a))))
            total[node[a + first]] = top + np.log(np.add.reduceat(share, first))
        order = _order(node)
        node, self.source, self.code = node[order], source[order], code[order]
        self.log = log[order] - total[node]
        sums = np.append(0, np.cumsum(np.exp(self.log)))
        self.first = np.append(0, np.cumsum(np.bincount(node, minlength=len(chars))))  # edge of each node
        self.reach = sums[1:] - sums[self.first[node]]  # share of a node's edges so far
        self.reach[self.first[1:] - 1] = 1.0
        self.source = self.source.astype(np.int32)

    def add(self, other: Lattices) -> None:
        """Take in the lattices of further words."""
        nodes, edges = len(self.first) - 1, len(self.source)
        self.end.update({word: node + nodes for word, node in other.end.items()})
        self.first = np.append(self.first, other.first[1:] + edges)
        self.source = np.append(self.source, np.where(other.source >= 0, other.source + np.int32(nodes), other.source))
        self.code, self.log, self.reach = (np.append(getattr(self, n), getattr(other, n)) for n in ("code", "log", "reach"))

    def _edges(self, node: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The edge into each node whose share covers ``at``, between 0 and 1."""
        edge = self.first[node]
        left = np.flatnonzero(self.reach[edge] < at)
        while len(left):
            edge[left] += 1
            left = left[self.reach[edge[left]] < at[left]]
        return edge

    def draw(self, ends: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One reading of each word: its log-probability, and all codes with the word they belong to."""
        log, live, node = np.zeros(len(ends)), np.arange(len(ends)), ends
        codes, owners = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        while len(live):
            seeds = mix(seeds + np.uint64(1))
            edge = self._edges(node, _uniform(seeds))
            log[live] += self.log[edge]
            codes.append(self.code[edge])
            owners.append(live)
            node = self.source[edge]
            more = node >= 0
            live, node, seeds = live[more], node[more], seeds[more]
        codes, owners = np.concatenate(codes[::-1]), np.concatenate(owners[::-1])
        order = _order(owners)
        return log, codes[order], owners[order]

    def draw_other(self, end: int, banned: list[Reading], seed: np.ndarray) -> Reading:
        """A reading of one word that is none of the ``banned``, whose shares are taken out on the way."""
        node, spent, codes = end, 0.0, []
        while node >= 0:
            seed = mix(seed + np.uint64(1))
            low = int(self.first[node])
            edges = slice(low, int(self.first[node + 1]))
            share = np.exp(self.log[edges])
            left = share.copy()
            for other, log in banned:
                left[self.code[edges] == other[-1 - len(codes)]] -= math.exp(log - spent)
            left[left < 1e-13 * share] = 0
            edge = low + int(np.searchsorted(np.cumsum(left), float(_uniform(seed)[0]) * left.sum(), "right"))
            codes.append(int(self.code[edge]))
            spent += float(self.log[edge])
            banned = [b for b in banned if b[0][-len(codes)] == codes[-1]]
            node = int(self.source[edge])
        return codes[::-1], spent


def _uniform(seeds: np.ndarray) -> np.ndarray:
    return ((seeds >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def _below(mass: np.ndarray, noise: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """Largest perturbed value in sets of log-probability ``mass``, known to lie under ``bound``."""
    free = mass - np.log(-np.log(_uniform(noise)))
    with np.errstate(invalid="ignore"):
        return np.where(np.isneginf(mass), -np.inf, -np.logaddexp(-bound, -free))


def _rest(log: np.ndarray, taken: np.ndarray | float = 0.0) -> np.ndarray:
    """Log-probability of a word's readings other than this one and those ``taken``."""
    left = 1 - taken - np.exp(log)
    return np.where(left > 1e-12, np.log(np.maximum(left, 1e-12)), -np.inf)


@dataclass
class _Found:
    """One segmentation for each document of a batch."""

    log: np.ndarray  # per word
    codes: np.ndarray
    owners: np.ndarray  # word of each code, ascending
    value: np.ndarray  # perturbed log-probability per document; -inf if there is none
    split: np.ndarray  # the first word that differs from the segmentation it was split from
    banned: list[list[Reading]]  # readings of that word that earlier ones have
    open: np.ndarray  # per word, the best value among those that differ there first

    def reading(self, word: int) -> Reading:
        a, b = np.searchsorted(self.owners, [word, word + 1])
        return self.codes[a:b].tolist(), float(self.log[word])


def _search(lattices: Lattices, ends: np.ndarray, bounds: np.ndarray, keys: np.ndarray, samples: int) -> tuple[list[_Found], np.ndarray]:
    """The ``samples`` largest perturbed segmentations of each document, and the next value."""
    documents = np.repeat(np.arange(len(keys)), np.diff(bounds))
    words, first = np.arange(len(ends)), bounds[:-1]
    own = mix(keys[documents] ^ mix((words - first[documents]).astype(np.uint64)))

    def before(log: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(log))[:-1]
        return sums - sums[first[documents]]

    log, codes, owners = lattices.draw(ends, own)
    value = -np.log(-np.log(_uniform(mix(keys + np.uint64(77)))))
    opened = _below(before(log) + _rest(log), mix(own + np.uint64(55)), value[documents])
    found = [_Found(log, codes, owners, value, first - 1, [[] for _ in keys], opened)]
    while True:
        tops = np.stack([np.maximum.reduceat(f.open, first) for f in found])
        best, origin, turn = tops.max(0), tops.argmax(0), np.uint64(len(found))
        if len(found) == samples:
            return found, best
        exists = best > -np.inf
        at, log = np.full(len(keys), len(ends)), np.zeros(len(ends))
        banned: list[list[Reading]] = [[] for _ in keys]
        parts = []
        for i, f in enumerate(found):
            mine = exists & (origin == i)
            hit = np.flatnonzero(mine[documents] & (f.open == best[documents]))
            chosen, place = np.unique(documents[hit], return_index=True)
            at[chosen] = hit[place]
            f.open[at[chosen]] = -np.inf
            for d, word in zip(chosen.tolist(), at[chosen].tolist(), strict=True):
                banned[d] = [*(f.banned[d] if word == f.split[d] else []), f.reading(word)]
                reading, log[word] = lattices.draw_other(int(ends[word]), banned[d], mix(own[word : word + 1] + turn))
                parts.append((np.array(reading, np.int32), np.full(len(reading), word)))
            same = mine[documents] & (words < at[documents])
            log[same] = f.log[same]
            parts.append((f.codes[same[f.owners]], f.owners[same[f.owners]]))
        fresh = np.flatnonzero(exists[documents] & (words > at[documents]))
        log[fresh], codes, owners = lattices.draw(ends[fresh], mix(own[fresh] ^ mix(turn + np.zeros(1, np.uint64))))
        parts.append((codes, fresh[owners]))
        codes, owners = (np.concatenate(side) for side in zip(*parts, strict=True))
        order = _order(owners)
        taken = np.zeros(len(ends))
        taken[at[exists]] = [sum(math.exp(b[1]) for b in banned[d]) for d in np.flatnonzero(exists)]
        opened = _below(before(log) + _rest(log, taken), mix(own ^ mix(turn + np.full(1, 55, np.uint64))), best[documents])
        opened[(words < at[documents]) | ~exists[documents]] = -np.inf
        found.append(_Found(log, codes[order], owners[order], best, at, banned, opened))


def _spelled(codes: np.ndarray, counts: np.ndarray, documents: np.ndarray, vocabulary: Vocabulary):
    """Replace codes of spelled characters by their byte pieces; new codes and counts per document."""
    odd = np.flatnonzero(codes >= SPELLED)
    if not len(odd):
        return codes, counts
    spelled = [vocabulary.byte[np.frombuffer(chr(c - SPELLED).encode(), np.uint8)] for c in codes[odd].tolist()]
    extra = np.array([len(s) - 1 for s in spelled])
    times = np.ones(len(codes), np.int64)
    times[odd] += extra
    out = np.repeat(codes, times)
    out[out >= SPELLED] = np.concatenate(spelled)
    return out, counts + np.bincount(documents[odd], extra, len(counts)).astype(np.int64)


def sample_segmentations(
    docs: DataFrame, model_file: str, samples: int = 2, seed: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, sample, pieces, log_prob, log_inclusion)``: up to ``samples`` rows for each text."""
    with open(model_file, "rb") as file:
        model = file.read()
    kinds = pa.schema(
        [("k", pa.int64()), ("sample", pa.int32()), ("pieces", pa.list_(pa.int32())), ("log_prob", pa.float64()), ("log_inclusion", pa.float64())]
    )

    def segment(ids: pa.Array, texts: list[str], lattices: Lattices, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
        words = [t.split(" ") for t in texts]
        new = sorted(set(chain.from_iterable(words)).difference(lattices.end))
        if new:
            lattices.add(Lattices(vocabulary, new))
        ends = np.fromiter(map(lattices.end.__getitem__, chain.from_iterable(words)), np.int64)
        bounds = np.append(0, np.cumsum([len(ws) for ws in words]))
        keys = mix(ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64) ^ mix(np.array([seed], np.uint64)))
        found, left = _search(lattices, ends, bounds, keys, samples)
        documents = np.repeat(np.arange(len(texts)), np.diff(bounds))
        empty = np.array([not t for t in texts])
        for turn, f in enumerate(found):
            whose = documents[f.owners]
            codes = f.codes[~empty[whose]]
            whose = whose[~empty[whose]]
            codes, counts = _spelled(codes, np.bincount(whose, minlength=len(texts)), whose, vocabulary)
            log = np.where(empty, 0.0, np.add.reduceat(f.log, bounds[:-1]))
            with np.errstate(over="ignore", divide="ignore"):
                gap = log - left
                inclusion = np.where(gap < -30, gap, np.log(-np.expm1(-np.exp(gap))))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(codes, pa.int32()))
            rows = [ids, pa.array(np.full(len(texts), turn + 1), pa.int32()), lists, pa.array(log), pa.array(inclusion)]
            exists = (f.value > -np.inf) & ((turn == 0) | ~empty)
            yield pa.RecordBatch.from_arrays(rows, schema=kinds).filter(pa.array(exists))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        lattices = Lattices(vocabulary, [""])
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sizes = np.cumsum([len(t) + 1 for t in texts])
            cuts = np.unique(np.append(np.searchsorted(sizes, np.arange(0, sizes[-1], CHARS_AT_ONCE)), len(texts)))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if len(lattices.source) > KEPT_EDGES:
                    lattices = Lattices(vocabulary, [""])
                yield from segment(batch.column(0).slice(a, b - a), texts[a:b], lattices, vocabulary)

    source = docs.select(F.col(key).cast("long").alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    encoded = source.mapInArrow(encode, "k long, sample int, pieces array<int>, log_prob double, log_inclusion double")
    return encoded.withColumnRenamed("k", key)


def decode(pieces: Column, model_file: str) -> Column:
    """The text of a sequence of pieces."""
    with open(model_file, "rb") as file:
        model = file.read()

    @F.arrow_udf("string")
    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array(_vocabulary(model).text, pa.binary())
        for rows in batches:
            sizes = np.append(0, np.cumsum(pc.list_value_length(rows).to_numpy(zero_copy_only=False)))
            parts = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), table.take(rows.flatten()))
            yield pc.utf8_slice_codeunits(pc.binary_join(parts, b"").cast(pa.string()), 1)

    return join(F.coalesce(pieces, F.array().cast("array<int>")))
