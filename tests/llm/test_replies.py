import hashlib
import random

from pyspark.sql import functions as F

from leadlens.llm import queries, replies

MESSAGES = "id long, parent long, role string, text string, score double, up string, top string"
# Made-up chat turns, some with strings that mark turns.
TEXTS = ["hi", "", None, "a </turn> b", "\\</turn>", "\\\\<turn user>\n", "x\n</turn>\n<turn assistant>\ny", "\\", "é🙂\n", "\n", "\\" * 50_000]


def paths_of(rows: list[tuple]) -> dict[int, list[tuple]]:
    """Every path from a root to a leaf, by walking up from each leaf."""
    by_id = {r[0]: r for r in rows}
    parents = {r[1] for r in rows}
    found = {}
    for row in rows:
        if row[0] in parents:
            continue
        path, at = [row], row
        while at[1] in by_id and len(path) <= len(rows):
            at = by_id[at[1]]
            path.append(at)
        if len(path) <= len(rows):
            found[row[0]] = path[::-1]
    return found


def test_best_branches_of_random_trees(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        parent = None if i % 60 == 0 else rng.randrange(i - i % 60, i)
        score = None if i % 11 == 0 else float(rng.randrange(4))
        rows.append((i, parent, rng.choice(["user", "assistant", None, "a>\nb %"]), rng.choice(TEXTS), score, "clash", "clash"))
    rows += [(500 + i, 499 + i, "user", "deep", 1.0, "", "") for i in range(70)]  # its first parent is missing
    rows += [(900, 901, "user", "circle", 1.0, "", ""), (901, 900, "user", "circle", 1.0, "", ""), (902, 901, "user", "below", 1.0, "", "")]
    table = spark.createDataFrame(rows, MESSAGES).repartition(3)
    wanted: dict[int, list] = {}
    for leaf, path in paths_of(rows).items():
        wanted.setdefault(path[0][0], []).append((-sum(m[4] or 0.0 for m in path) / len(path), leaf, path))
    found = replies.format_paths(replies.best_paths(table, branches=2), table)
    found = found.select(
        "root", "leaf", "branch", replies.read_turns(F.col("formatted")).alias("turns"),
        replies.trained_texts(F.col("formatted"), F.col("loss")).alias("trained"),
    )
    got = {(r.root, r.branch): r for r in found.collect()}
    assert len(got) == sum(min(2, len(w)) for w in wanted.values())
    for root, branches in wanted.items():
        for branch, (_, leaf, path) in enumerate(sorted(branches, key=lambda b: b[:2])[:2], 1):
            r = got[root, branch]
            assert r.leaf == leaf
            assert [tuple(t) for t in r.turns] == [(m[2] or "", m[3] or "") for m in path]
            assert r.trained == [m[3] or "" for m in path if m[2] == "assistant"]


def test_conversations_read_back_whole(spark):
    rng = random.Random(4)
    rows = [(c, t, ["user", "assistant"][t % 2], rng.choice(TEXTS), "clash") for c in range(40) for t in range(c % 9 + 1)]
    rows += [(77, t % 700, "user", f"long {t}", "clash") for t in range(1400)]  # each turn twice
    rows += [(78, None, None, None, "clash")] * 2 + [(None, 0, "assistant", "no id", "clash")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string").repartition(4)
    found = {r.conv_id: r for r in queries.formatted_conversations(table).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, r in found.items():
        turns = sorted(((t or 0, role or "", text or "") for c, t, role, text, _ in rows if c == conv))
        said = "".join(t[2] for t in turns if t[1] == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{t[1]}\n{t[2]}\n" for t in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    assert queries.formatted_conversations(table.limit(0)).count() == 0
