from collections import Counter

from llm_texts import prose
from pyspark.sql import functions as F

from leadlens.llm import quality, sharding


def test_rules_separate_held_out_texts(spark, docs, texts):
    rows = [(i, prose(i, 40 + i % 50) if i % 2 else "$$ ".join([prose(i, 1)] * 40), i % 2) for i in range(240)]
    table = spark.createDataFrame([*rows, (999, "x", None)], "doc_id long, text string, quality int")
    described = table.select("doc_id", "quality", quality.statistics(F.col("text")).alias("s")).select("doc_id", "quality", "s.*")
    rules = quality.fit_rules(described.where("doc_id < 160 OR doc_id = 999"), trees=6)
    assert rules.weights
    held = described.where("doc_id BETWEEN 160 AND 240").select("quality", rules.score().alias("p")).collect()
    assert sum((r.p >= 0.5) == bool(r.quality) for r in held) >= 0.95 * len(held)
    odd = docs.select(quality.statistics(F.col("text")).alias("s")).select("s.*").select(rules.score().alias("p")).collect()
    assert len(odd) == len(texts) and all(0 <= r.p <= 1 for r in odd)
    assert quality.fit_rules(described.limit(0)).weights == {}


def test_slots_are_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    before, after = (sharding.lookup_table(n, 1009) for n in (names, names[:-1]))
    counts = Counter(before).values()
    assert max(counts) - min(counts) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 0.25 * 1009


def test_placement_keeps_every_row(docs, texts, no_docs):
    placed = sharding.place(docs.withColumn("slot", F.lit("old")), "doc_id", ["a", "b", "c"], 101).collect()
    owner = sharding.lookup_table(["a", "b", "c"], 101)
    assert len(placed) == len(texts) and all(r.shard == "abc"[owner[r.slot]] for r in placed)
    assert sharding.place(no_docs, "doc_id", ["a"], 3).count() == 0
