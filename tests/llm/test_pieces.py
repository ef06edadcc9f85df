import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens.llm import pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="needs a vocabulary file")


def test_samples_are_distinct_and_decode_exactly(docs, texts, no_docs):
    found = pieces.sample_segmentations(docs, MODEL, samples=3).withColumn("text", pieces.decode(F.col("pieces"), MODEL))
    rows = found.collect()
    assert {r.doc_id for r in rows} == set(texts)
    assert all(r.text == (texts[r.doc_id] or "") for r in rows)
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == len(rows)
    assert all(r.log_inclusion <= 0 and r.log_prob <= 1e-9 for r in rows)
    again = pieces.sample_segmentations(docs.repartition(1), MODEL, samples=3).collect()
    assert {(r.doc_id, r.sample, tuple(r.pieces)) for r in again} == {(r.doc_id, r.sample, tuple(r.pieces)) for r in rows}
    assert pieces.sample_segmentations(no_docs, MODEL).count() == 0


def _all_readings(vocabulary, word):
    table = {t.decode(): i for i, t in enumerate(vocabulary.text) if i not in set(vocabulary.byte.tolist()) and t}
    found, open_ = {}, [((), " " + word, 0.0)]
    while open_:
        codes, left, log = open_.pop()
        if not left:
            found[codes] = log
        for n in range(1, len(left) + 1):
            if left[:n] in table:
                open_.append(((*codes, table[left[:n]]), left[n:], log + vocabulary.weight[table[left[:n]]]))
    total = math.log(sum(map(math.exp, found.values())))
    return {k: v - total for k, v in found.items()}


def test_pairs_follow_sampling_without_replacement(spark):
    readings = _all_readings(pieces.Vocabulary(open(MODEL, "rb").read()), "then")
    n = 20_000
    rows = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("then").alias("text"))
    drawn = pieces.sample_segmentations(rows, MODEL, samples=2).collect()
    pairs = {}
    for r in sorted(drawn, key=lambda r: r.sample):
        assert abs(r.log_prob - readings[tuple(r.pieces)]) < 1e-9
        pairs.setdefault(r.doc_id, []).append(tuple(r.pieces))
    counts = Counter(map(tuple, pairs.values()))
    for a, log_a in readings.items():
        for b, log_b in readings.items():
            if a != b:
                p = math.exp(log_a + log_b) / (1 - math.exp(log_a))
                assert abs(counts[a, b] / n - p) < 5 * np.sqrt(p / n) + 2 / n
    # weighting each sample by its inclusion probability estimates totals without bias
    assert abs(sum(math.exp(r.log_prob - r.log_inclusion) for r in drawn) / n - 1) < 0.05


def test_many_texts_in_one_batch_decode_exactly(spark):
    texts = [" ".join(["wörd", "🙂", "a"][i % 3] for i in range(n % 40)) for n in range(6000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = pieces.sample_segmentations(table, MODEL, samples=1)
    decoded = found.select("doc_id", pieces.decode(found["pieces"], MODEL).alias("t")).collect()
    assert {r.doc_id: r.t for r in decoded} == dict(enumerate(texts))
