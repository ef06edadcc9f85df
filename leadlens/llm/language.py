"""Language identification with a bidirectional gated recurrent network over bytes.

A text is read as runs of non-blank bytes. For every byte the network combines a
forward and a backward recurrent state into language probabilities; a document's
probabilities are the mean over all of its bytes. Runs that repeat inside a task are
evaluated once, so the cost follows the number of different words, not of bytes.

Odd input: a null text, and a text without any letter, is ``und`` with score 0. Rows
with a null language are not learned from. An empty training table gives a model that
answers ``und``. Other columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
RUN_BYTES = 24  # longer runs of non-blank bytes are read in pieces of this length
CACHED_RUNS = 400_000  # per task; the store of evaluated runs starts anew beyond that
BYTES_AT_ONCE = 1 << 20  # texts are split into runs in parts of about this size


@dataclass
class ByteNetwork:
    """Weights of the network: ``gates`` in two directions, then a softmax layer."""

    languages: list[str]
    hidden: int = 16
    seed: int = 7
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.weights:
            return
        rng, h = np.random.default_rng(self.seed), self.hidden
        for way in ("fw", "bw"):
            self.weights[f"{way}_in"] = rng.normal(0, 0.3, (256, 3 * h)).astype(np.float32)
            self.weights[f"{way}_rec"] = rng.normal(0, h**-0.5, (h, 3 * h)).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.3, (2 * h, len(self.languages))).astype(np.float32)
        self.weights["bias"] = np.zeros(len(self.languages), np.float32)

    def positions(self, x: np.ndarray, live: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Language probabilities at each position of ``x`` (time, run); ``live`` marks real bytes."""
        steps, runs = x.shape
        states = np.zeros((steps, runs, 2 * self.hidden), np.float32)
        for way, order, part in self._ways(steps):
            w_in, w_rec = self.weights[f"{way}_in"], self.weights[f"{way}_rec"]
            h, s = np.zeros((runs, self.hidden), np.float32), self.hidden
            for t in order:
                a, u = w_in[x[t]], h @ w_rec
                gates = 1 / (1 + np.exp(-(a[:, : 2 * s] + u[:, : 2 * s])))
                z, r = gates[:, :s] * live[t][:, None], gates[:, s:]
                n = np.tanh(a[:, 2 * s :] + r * u[:, 2 * s :])
                if trace is not None:
                    trace[way, t] = (h, z, r, n, u[:, 2 * s :], gates[:, :s])
                h = h + z * (n - h)
                states[t, :, part] = h
        logits = states @ self.weights["out"] + self.weights["bias"]
        logits -= logits.max(-1, keepdims=True)
        p = np.exp(logits)
        if trace is not None:
            trace["states"] = states
        return p / p.sum(-1, keepdims=True)

    def _ways(self, steps: int):
        yield "fw", range(steps), slice(0, self.hidden)
        yield "bw", range(steps - 1, -1, -1), slice(self.hidden, 2 * self.hidden)

    def gradients(self, x: np.ndarray, live: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all live positions, and its gradients by backpropagation through time."""
        trace: dict = {}
        p = self.positions(x, live, trace)
        steps, runs = x.shape
        total, s = live.sum(), self.hidden
        loss = -(np.log(p[:, np.arange(runs), y] + 1e-9) * live).sum() / total
        d = p.copy()
        d[:, np.arange(runs), y] -= 1
        d *= live[:, :, None] / total
        grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
        grads["out"] = np.einsum("trh,trl->hl", trace["states"], d)
        grads["bias"] = d.sum((0, 1))
        d_states = d @ self.weights["out"].T
        onehot = np.eye(256, dtype=np.float32)[x]
        for way, order, part in self._ways(steps):
            w_rec = self.weights[f"{way}_rec"]
            dh = np.zeros((runs, s), np.float32)
            for t in reversed(order):
                h, z, r, n, un, gate = trace[way, t]
                dh = dh + d_states[t, :, part]
                dn = dh * z * (1 - n * n)
                dz = dh * (n - h) * live[t][:, None] * gate * (1 - gate)
                dr = dn * un * r * (1 - r)
                da = np.concatenate([dz, dr, dn], 1)
                du = np.concatenate([dz, dr, dn * r], 1)
                grads[f"{way}_in"] += onehot[t].T @ da
                grads[f"{way}_rec"] += h.T @ du
                dh = dh * (1 - z) + du @ w_rec.T
        return float(loss), grads

    def fit(self, runs: list[bytes], labels: np.ndarray, steps: int, batch: int = 384, rate: float = 0.01) -> None:
        """Adam on batches of runs of similar length."""
        rng = np.random.default_rng(self.seed)
        order = np.argsort([len(r) for r in runs], kind="stable")
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            at = int(rng.integers(0, max(1, len(runs) - batch + 1)))
            chosen = order[at : at + batch]
            x, live = _padded([runs[i] for i in chosen])
            _, grads = self.gradients(x, live, labels[chosen])
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                self.weights[k] -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)


def _padded(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, runs), np.int64, len(runs))
    x = np.zeros((len(runs), int(lengths.max())), np.uint8)
    live = np.arange(x.shape[1]) < lengths[:, None]
    x[live] = np.frombuffer(b"".join(runs), np.uint8)
    return np.ascontiguousarray(x.T), np.ascontiguousarray(live.T.astype(np.float32))


def _runs(text: bytes) -> list[bytes]:
    runs = text.split()
    if runs and len(max(runs, key=len)) > RUN_BYTES:
        runs = [r[i : i + RUN_BYTES] for r in runs for i in range(0, len(r), RUN_BYTES)]
    return runs


def train(
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    texts_per_language: int = 256,
    excerpt_chars: int = 2_000,
    steps: int = 500,
) -> ByteNetwork:
    """Learn from at most ``texts_per_language`` texts of each language.

    The sample is one text per hash bucket of the key, so it is spread over the table and
    the same on every run; from each text an excerpt at a hashed offset is used.
    """
    usable = labelled.select(
        F.col(key).alias("k"), F.col(text).alias("t"), F.col(language).alias("l")
    ).where(F.col("k").isNotNull() & F.col("l").isNotNull() & F.col("t").rlike(r"\p{L}"))
    chosen = usable.groupBy("l", F.pmod(F.xxhash64("k"), F.lit(texts_per_language)).alias("b")).agg(F.min("k").alias("k"))
    spare = F.greatest(F.length("t") - excerpt_chars, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("k", F.lit(1)), spare) + 1).cast("int")
    rows = (
        usable.join(F.broadcast(chosen.select("k", "l")), ["k", "l"], "left_semi")  # bounded by the sample
        .select("l", F.substring(F.col("t"), start, F.lit(excerpt_chars)).alias("t"), "k")
        .collect()
    )
    rows.sort(key=lambda r: (r.l, str(r.k)))
    languages = sorted({r.l for r in rows})
    network = ByteNetwork(languages)
    pairs = sorted({(run, languages.index(r.l)) for r in rows for run in _runs(r.t.encode())})
    if len(languages) > 1 and pairs:
        network.fit([p[0] for p in pairs], np.array([p[1] for p in pairs]), steps)
    return network


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(network: ByteNetwork, text: Column) -> Column:
    """A struct ``(lang_pred, score)`` for each whole text."""
    languages, weights = network.languages, network.weights
    hidden = network.hidden

    @F.pandas_udf("lang_pred string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = ByteNetwork(languages, hidden, weights=weights)
        known: dict[bytes, int] = {}
        sums = np.zeros((0, len(languages)), np.float32)
        for texts in batches:
            shares = [np.zeros((0, len(languages)))]
            sizes = np.cumsum([len(t) if t else 0 for t in texts])
            for part in np.split(texts.to_numpy(), np.flatnonzero(np.diff(sizes // BYTES_AT_ONCE)) + 1):
                if len(known) > CACHED_RUNS:
                    known, sums = {}, sums[:0]
                split = [_runs(t) if t else [] for t in part]
                fresh = sorted({r for runs in split for r in runs if r not in known}, key=len)
                known.update(zip(fresh, range(len(known), len(known) + len(fresh)), strict=True))
                found = [sums]
                for i in range(0, len(fresh), 4096):
                    x, live = _padded(fresh[i : i + 4096])
                    found.append((model.positions(x, live) * live[:, :, None]).sum(0))
                sums = np.concatenate(found)
                pooled = np.zeros((len(split), len(languages)))
                for i, runs in enumerate(split):
                    if runs:
                        pooled[i] = sums[np.fromiter(map(known.__getitem__, runs), np.int64, len(runs))].sum(0, dtype=np.float64)
                shares.append(pooled / np.maximum(pooled.sum(1, keepdims=True), 1e-30))
            share = np.concatenate(shares)
            yield pd.DataFrame(
                {"lang_pred": np.array(languages, object)[share.argmax(1)], "score": share.max(1).clip(0, 1)}
            )

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not languages:
        return nothing
    readable = has_letters(text)
    label = label.asNondeterministic()  # so that a filter on the result does not run the network again
    return F.when(readable, label(F.when(readable, text.cast("binary")))).otherwise(nothing)
