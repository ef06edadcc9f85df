import numpy as np
import xxhash

from leadlens.llm import simhash
from leadlens.operators.components import connected_components


def _print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _components(prints, radius=4):
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] < group[b]:
                    group[b], changed = group[a], True
    return group


def test_groups_match_brute_force(docs, texts, no_docs):
    prints = {k: _print(t) for k, t in texts.items()}
    groups = _components(prints)
    found = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        k: (f"{prints[k]:016x}", groups[k]) for k in texts
    }
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_links_of_random_and_crowded_fingerprints(spark):
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 2**63, 40).tolist()
    near = [c ^ (1 << int(a)) ^ (1 << int(b)) for c in centre[:8] for a, b in rng.integers(0, 63, (60, 2))]
    prints = dict(enumerate(dict.fromkeys(centre + near), 1))
    table = spark.createDataFrame(list(prints.items()), "rep long, f long")
    links = connected_components(simhash.fingerprint_links(table, 4))
    found = {k: k for k in prints} | {r.node: r.component for r in links.collect()}
    assert found == _components(prints)


def test_dense_search_connects_the_same_as_all_pairs():
    rng = np.random.default_rng(5)
    prints = np.unique(np.int64(12345) ^ (1 << rng.integers(0, 62, 300)) ^ (1 << rng.integers(0, 62, 300)))
    prints = np.append(prints, rng.integers(0, 2**62, 100))
    pieces = [np.stack(p) for p in simhash._dense(prints, 4)]
    a, b = np.concatenate(pieces, 1)
    low, high = simhash.spanning_links(a, b)
    group = dict(zip(high.tolist(), low.tolist(), strict=True))
    want = _components({i: int(p) for i, p in enumerate(prints)})
    assert {i: group.get(i, i) for i in range(len(prints))} == want


def test_long_chain_is_one_component(spark):
    chain = spark.range(60).selectExpr("id AS a", "id + 1 AS b")
    assert {tuple(r) for r in connected_components(chain).collect()} == {(i, 0) for i in range(61)}
