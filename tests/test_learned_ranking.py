"""Out-of-sample probabilities: right in total and by bin, and better than hand-set weights where behaviour differs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from leadlens.operators import learning
from leadlens.plans.learning import learned_ranking_check
from oracle import data_dir


def _visitors(spark, n: int, buys):
    rng = random.Random(9)
    rows = []
    for i in range(n):
        views, carts, pages = rng.randrange(9), rng.randrange(5), rng.randrange(40)
        rows.append((f"v{i}", views, carts, pages, int(rng.random() < buys(views, carts, pages))))
    table = spark.createDataFrame(rows, "fullVisitorId string, product_detail_views long, add_to_cart_events long, total_pageviews long, label int")
    others = set(learning.BEHAVIOUR) - set(table.columns)
    return table.withColumns({c: F.lit(1).cast("long") for c in others})


def test_unseen_visitors_are_ranked_and_calibrated(spark):
    # Made-up buyers: those who put little into the cart but read many pages.
    table = _visitors(spark, 6000, lambda views, carts, pages: 0.3 if carts < 2 and pages > 25 else 0.02)
    predicted = learning.unseen_probabilities(table).persist()
    assert predicted.count() == predicted.select("fullVisitorId").distinct().count() == 6000
    rows = learning.compare_rankings(predicted).orderBy("decile").collect()
    buyers = sum(r.learned_buyers for r in rows)
    assert [r.visitors for r in rows] == [600] * 10
    assert buyers == sum(r.set_buyers for r in rows) == table.agg(F.sum("label")).first()[0]
    assert abs(sum(r.predicted_buyers for r in rows) - buyers) < 0.1 * buyers
    assert rows[-1].learned_buyers > 2 * rows[-1].set_buyers
    for chosen in (F.col("purchase_probability") > 0.15, F.col("purchase_probability") <= 0.15):
        seen, said = predicted.where(chosen).agg(F.avg("label"), F.avg("purchase_probability")).first()
        assert abs(seen - said) < 0.04


def test_tables_without_buyers_or_rows(spark):
    nobody = learning.compare_rankings(learning.unseen_probabilities(_visitors(spark, 50, lambda *_: -1))).collect()
    assert len(nobody) == 10 and {(r.visitors, r.learned_buyers, r.set_buyers, r.predicted_buyers) for r in nobody} == {(5, 0, 0, 0.0)}
    assert learning.compare_rankings(learning.unseen_probabilities(_visitors(spark, 50, lambda *_: -1).limit(0))).count() == 0


def test_on_sessions(spark):
    rows = learned_ranking_check(spark, data_dir("odd")).collect()
    assert sorted(r.decile for r in rows) == list(range(1, 11))
    assert sum(r.learned_buyers for r in rows) == sum(r.set_buyers for r in rows)
