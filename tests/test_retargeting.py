"""Carts by hand, and similar visitors against a comparison of all pairs."""

import random

from sessions import frame, hit, session

from leadlens.operators.carts import abandoned_carts
from leadlens.operators.similarity import most_similar, product_interests


def moves(*steps):
    """Hits numbered from 1: an action and one product each, made up for the test."""
    return [{**hit(action, *skus), "hitNumber": number} for number, (action, *skus) in enumerate(steps, 1)]


def left_in_carts(spark, *rows):
    return sorted((r.fullVisitorId, r.product, r.added_in_visit) for r in abandoned_carts(frame(spark, list(rows))).collect())


def test_products_leave_the_cart_when_removed_or_bought(spark):
    rows = [
        session("removed", 1, hits=moves(("3", "a"), ("3", "b"), ("4", " A "))),
        session("bought", 1, hits=moves(("3", "a"), ("6",), ("3", "b"))),
        session("untracked", 1, transactions=1, hits=moves(("3", "a"))),
        session("untracked", 2, hits=moves(("3", "b"))),
        session("again", 1, hits=moves(("3", "a"), ("4", "a"))),
        session("again", 2, hits=moves(("3", "a"))),
        session("empty", 1, hits=None),
        session("odd", 1, hits=moves(("3", None), ("3", "  "))),
    ]
    kept = [("again", "A", 2), ("bought", "B", 1), ("removed", "B", 1), ("untracked", "B", 2)]
    assert left_in_carts(spark, *rows) == kept
    assert left_in_carts(spark, *rows, *rows) == kept


def test_an_add_comes_first_at_the_same_position(spark):
    both = [{**hit("4", "a"), "hitNumber": 1}, {**hit("3", "a", "b"), "hitNumber": 1}]
    assert left_in_carts(spark, session("v", 1, hits=both)) == [("v", "B", 1)]


def test_interests_are_distinct_products(spark):
    rows = [session("v", 1, hits=[hit("2", "b", "a"), hit("5", "a", None), hit("1", "c")]), session("w", 2, hits=[hit("6", "a")])]
    assert [tuple(r) for r in product_interests(frame(spark, rows)).collect()] == [("v", ["a", "b"])]


def test_finds_the_most_similar_buyer_of_nearly_all(spark):
    draw = random.Random(7)
    sets = [sorted({f"sku{int(draw.paretovariate(0.6)) % 60}" for _ in range(draw.randint(1, 9))}) for _ in range(500)]
    rows = [(f"v{i:03d}", products) for i, products in enumerate(sets)]
    table = spark.createDataFrame(rows, "fullVisitorId string, products array<string>")
    found = most_similar(table.where("fullVisitorId >= 'v100'"), table.where("fullVisitorId < 'v100'")).collect()
    products = dict(rows)

    def similarity(a, b):
        a, b = set(products[a]), set(products[b])
        return len(a & b) / len(a | b)

    best = {v: max(similarity(v, b) for b, _ in rows[:100]) for v, _ in rows[100:]}
    expected = {v: s for v, s in best.items() if s >= 0.3}
    assert all(abs(similarity(r.fullVisitorId, r.similar_to) - r.similarity) < 1e-12 and r.similarity >= 0.3 for r in found)
    reached = [r for r in found if abs(r.similarity - expected[r.fullVisitorId]) < 1e-12]
    assert len(expected) > 100 and len(reached) >= 0.9 * len(expected)


def test_few_shared_products_always_find_the_smallest_set(spark):
    rows = [(f"b{n:02d}", ["hot", *(f"s{n}-{i}" for i in range(n % 5 + 1)), "top"]) for n in range(40)]
    rows += [(f"c{n:03d}", [f"x{n}", f"y{n}", f"z{n}"]) for n in range(1_000)]
    table = spark.createDataFrame(rows, "fullVisitorId string, products array<string>")
    asked = [("a1", ["hot"]), ("a2", ["hot", "top"]), ("a3", ["hot", "other", "top"]), *((f"d{n:03d}", [f"x{n}"]) for n in range(1_000))]
    found = {tuple(r) for r in most_similar(spark.createDataFrame(asked, table.schema), table).collect()}
    popular = {("a1", "b00", 1 / 3), ("a2", "b00", 2 / 3), ("a3", "b00", 0.5)}
    assert found == popular | {(f"d{n:03d}", f"c{n:03d}", 1 / 3) for n in range(1_000)}


def test_nobody_to_compare_with(spark):
    table = spark.createDataFrame([("v", ["a"])], "fullVisitorId string, products array<string>")
    assert most_similar(table, table.limit(0)).count() == 0
    assert most_similar(table.limit(0), table).count() == 0
