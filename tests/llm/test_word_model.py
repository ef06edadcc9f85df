import math
from collections import Counter

from leadlens.llm import interpolation


def test_counts_and_base_score_match_brute_force(docs, texts, no_docs):
    tokens = {k: [*(t or "").encode().lower().split(), None] for k, t in texts.items()}
    counts = Counter(w for k, ws in tokens.items() if k % 3 for w in ws)
    n, v = sum(counts.values()), len(counts)
    found = interpolation.score_texts(docs, held_out=lambda k: k % 3 == 0).collect()
    assert {r.doc_id for r in found} == set(texts)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert r.score <= 1e-9 and math.isfinite(r.score)
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    assert interpolation.score_texts(no_docs, held_out=lambda k: False).count() == 0


def test_seen_pairs_are_likelier_than_new_ones(spark):
    train = [(i, t) for i, t in enumerate(["a b", "a c", "b a c", "a b b"] * 3)]
    table = spark.createDataFrame([*train, (100, "a a"), (101, "a b"), (102, "a new")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in interpolation.score_texts(table, lambda k: k >= 100).collect()}
    assert score[101] > score[100] > score[102]
