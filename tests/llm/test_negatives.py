import math

import numpy as np
from pyspark.sql import functions as F

from leadlens.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string, size string"


def plain(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    """Hard negatives by comparing every anchor with every row, in Python's whole numbers."""
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows]
    found = set()
    for i, v, label in usable:
        if i not in anchors:
            continue
        near = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in usable if j != i and len(w) == len(v))
        for s, j, _ in [n for n in near if n[2] == label][:5]:
            hard = [n for n in near if n[2] != label and 50 * -s <= 100 * -n[0] <= 95 * -s][:3]
            found |= {(i, j, rank, n[1], -s, -n[0]) for rank, n in enumerate(hard, 1)}
    return found


def test_equals_plain_comparison(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(260, 12)) / 4 + 0.2, 2)
    vectors[100:180] = vectors[100]  # many equal rows
    rows = [(int(i), v.tolist(), int(i) % 3, "clash", "clash") for i, v in enumerate(vectors)]
    rows += [(400 + i, [float(i), 1.0], i % 2, "clash", "clash") for i in range(9)]
    odd = [None, [], [None, 1.0], [float("nan")] * 12, [float("inf")] * 12]
    unusable = [(1000 + 10 * i, v, 1, "", "") for i, v in enumerate(odd)] + [(2000, [1.0] * 12, None, "", ""), (None, [1.0] * 12, 1, "", "")]
    table = spark.createDataFrame([*rows, *unusable, *rows[:30]], SCHEMA).repartition(3)
    wanted = plain(rows, {r[0] for r in rows if r[0] % 10 == 0})
    assert wanted
    for anchors, candidates in ((4096, 8192), (8, 50)):  # one cell, then many
        monkeypatch.setattr(negatives, "ANCHOR_BLOCK", anchors)
        monkeypatch.setattr(negatives, "CANDIDATE_BLOCK", candidates)
        found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
        assert len(found) == len(wanted)
        assert {tuple(r) for r in found} == wanted
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_packed_products_are_exact():
    rng = np.random.default_rng(6)
    for largest in (1, 3, 300, 10**6, 10**9, 2**52):
        a, c = (rng.integers(-largest, largest, (n, 7), endpoint=True).astype(float) for n in (3, 11))
        exact = [[sum(int(x) * int(y) for x, y in zip(v, w)) for w in c] for v in a]
        limited = [[min(max(s, negatives.LEAST), negatives.MOST) for s in row] for row in exact]
        assert negatives.products(a, c).tolist() == limited
