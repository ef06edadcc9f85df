import hashlib

from leadlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, copied long"
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top over ``nodes`` and the siblings of each, by plain recursion."""
    if len(nodes) < 2:
        return nodes[0], [[]] * len(nodes)
    pairs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
    top, above = tree([sha(*pair) for pair in pairs])
    return top, [[*(p[1 - j : 2 - j] if len(p) == 2 else []), *above[i]] for i, p in enumerate(pairs) for j in range(len(p))]


def expected(rows: list[tuple]) -> dict[int, tuple]:
    groups: dict[str | None, list[tuple]] = {}
    for row in sorted(rows):
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf(r[:5]) for r in groups[g]]) for g in order}
    root, above = tree([trees[g][0] for g in order])
    return {
        row[0]: (leaf(row[:5]), trees[g][0], root, "".join(trees[g][1][i] + above[j]))
        for j, g in enumerate(order)
        for i, row in enumerate(groups[g])
    }


def test_trees_of_many_sizes(spark, monkeypatch):
    sizes = {None: 1, "": 2, "aa": 3, "é": 17, "zz": 5, "b": 64, "c": 70, "d": 1}
    rows, n = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            n += 1
            text = None if n % 9 == 0 else "né" * (n % 5)
            rows.append((n * 37 % 1009, f"s{n % 3}", lang, None if n % 4 == 0 else n, text, "clash", n + (n % 7 == 0)))
    for levels in (10, 2):  # one run for each tree, then runs of four leaves and several tables
        monkeypatch.setattr(manifest, "LEVELS", levels)
        monkeypatch.setattr(manifest, "RUN", 1 << levels)
        table = spark.createDataFrame(rows, SCHEMA).repartition(3)
        found = {r.doc_id: r for r in manifest.manifest(table, COLUMNS).collect()}
        want = expected(rows)
        assert len(found) == len(rows)
        for key, (own, subroot, root, proof) in want.items():
            r = found[key]
            assert (r.leaf, r.subroot, r.root, "".join(r.proof)) == (own, subroot, root, proof)
            assert r.folded_root == root and r.verified


def test_changed_rows_are_found(spark):
    rows = [(i, "s", "ab"[i % 2], i, f"text {i}", "clash", i + (i % 5 == 0)) for i in range(40)]
    table = spark.createDataFrame(rows, SCHEMA)
    received = ["doc_id", "source", "lang", "copied", "text"]
    for r in manifest.manifest(table, COLUMNS, received=received).collect():
        assert r.verified == (r.doc_id % 5 != 0) == (r.folded_root == r.root)


def test_repeated_rows_lone_rows_and_empty_tables(spark):
    row = (None, None, None, None, None, "clash", 1)
    table = spark.createDataFrame([row] * 3, SCHEMA)
    found = manifest.manifest(table, COLUMNS).collect()
    one = sha("-----")
    top = sha(sha(one, one), sha(one))
    assert [(r.leaf, r.subroot, r.root) for r in found] == [(one, top, top)] * 3
    alone = manifest.manifest(table.limit(1), COLUMNS).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in alone] == [(one, one, one, [])]
    assert manifest.manifest(table.limit(0), COLUMNS).count() == 0
