"""Visitors whose product interests resemble those of others.

Two visitors are as similar as the share of products both looked at among those either did (Jaccard).
Visitors with equal product sets are compared once. Of all sets that share the same few products with
a visitor and no others, the smallest is the most similar; so up to ``FEW`` shared products need one
comparison for each choice of products, however popular these are. Sets that share more are found by
MinHash signatures: those that agree on a whole band of the signature meet. With 40 bands of 2, a pair
at a similarity of 0.3 meets with a chance of 97.7 %, a more similar one with a higher chance, and an
equal one always. Every pair found in either way gets its exact similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.operators.features import VISITOR, session_signals

BANDS, BAND_ROWS = 40, 2
FEW = 3


def product_interests(sessions: DataFrame) -> DataFrame:
    """The sorted distinct SKUs of each visitor's detail views, cart adds and checkouts."""
    seen = session_signals(sessions).select(VISITOR, F.explode_outer("skus").alias("sku")).where("sku is not null")
    return seen.distinct().groupBy(VISITOR).agg(F.array_sort(F.collect_list("sku")).alias("products"))


def _band_keys(products: str) -> Column:
    """One hash for each band: the smallest hashes of the set under the band's hash functions."""
    def smallest(seed: Column) -> Column:
        return F.array_min(F.transform(products, lambda sku: F.xxhash64(sku, seed)))

    def band(number: Column) -> Column:
        return F.xxhash64(number, *[smallest(number * BAND_ROWS + row) for row in range(BAND_ROWS)])

    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)


def _choices(products: str, threshold: float) -> Column:
    """One hash for each choice of up to ``FEW`` products that can alone make the set similar to another."""
    def later(place: Column) -> Column:
        return F.slice(products, place + 2, F.size(products))

    def triples(a: Column, i: Column) -> Column:
        return F.flatten(F.transform(later(i), lambda b, j: F.transform(later(i + j + 1), lambda c: F.xxhash64(a, b, c))))

    ones = F.transform(products, lambda a: F.xxhash64(a))
    twos = F.flatten(F.transform(products, lambda a, i: F.transform(later(i), lambda b: F.xxhash64(a, b))))
    threes = F.flatten(F.transform(products, triples))
    none = F.array().cast("array<bigint>")
    enough = [F.when(F.size(products) * F.lit(threshold) <= n, c).otherwise(none) for n, c in enumerate((ones, twos, threes), 1)]
    return F.concat(*enough)


def most_similar(candidates: DataFrame, others: DataFrame, threshold: float = 0.3) -> DataFrame:
    """For each candidate, the most similar of ``others`` found at ``threshold`` or above.

    Both tables have a visitor and its sorted distinct ``products``. Returns the visitor, ``similar_to``
    and their exact ``similarity``; among equally similar others with different sets, and within one set,
    the smallest id is taken.
    """
    sought = candidates.select("products").distinct()
    offered = others.groupBy(F.col("products").alias("theirs")).agg(F.min(VISITOR).alias("similar_to"))
    sizes = F.size("products"), F.size("theirs")
    common = F.size(F.array_intersect("products", "theirs"))
    similarity = common / (sizes[0] + sizes[1] - common)
    best_first = F.struct((-similarity).alias("s"), "similar_to").alias("best")

    smallest = F.min(F.struct(F.size("theirs").alias("size"), "similar_to", "theirs")).alias("o")
    by_choice = offered.select("*", F.explode(_choices("theirs", threshold)).alias("choice")).groupBy("choice").agg(smallest)
    few = sought.select("products", F.explode(_choices("products", threshold)).alias("choice")).join(by_choice, "choice")
    few = few.select("products", "o.theirs", "o.similar_to").where(similarity >= threshold).select("products", best_first)
    few = few.groupBy("products").agg(F.min("best").alias("best"))

    # Only pairs that can still be as similar as the best one so far are compared.
    so_far = sought.where(F.size("products") > FEW).join(few, "products", "left")
    least = F.greatest(F.lit(threshold), -F.col("best.s")).alias("least")
    left = so_far.select("products", least, F.explode(_band_keys("products")).alias("band"))
    right = offered.where(F.size("theirs") > FEW).select("theirs", "similar_to", F.explode(_band_keys("theirs")).alias("band"))
    # The pairs of a band take long, not its bytes: a given number of tasks keeps small bands apart.
    tasks = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = left.repartition(tasks, "band").join(right, "band").where(F.least(*sizes) >= F.greatest(*sizes) * F.col("least"))
    many = met.where(similarity >= F.col("least")).select("products", best_first)
    best = few.unionByName(many).groupBy("products").agg(F.min("best").alias("best"))
    return candidates.join(best, "products").select(
        VISITOR, F.col("best.similar_to").alias("similar_to"), (-F.col("best.s")).alias("similarity")
    )
