"""Find benchmark passages in documents with a prefix-filtered join, in DataFrame operations only.

Every run of ``window_words`` consecutive words of a benchmark item is a window; a shorter
item is one window. A document contains a window exactly if it has all of its words in
order, so it must have the window's rarest word: that single word is the prefix to join on.
Words are ordered by how often the documents use them. A match of the prefix word fixes where
the window would start; bounds on position and length are tested first, then the words
themselves. Documents are not shuffled, only one aggregated row for each of them.

The windows are broadcast, at most ``WINDOWS_PER_PASS`` at a time; a larger benchmark takes
more passes over the documents.

Odd input: null and blank texts have no words. An item without words has no windows; one
with a null id marks words as hit but is not counted or listed. Repeated items count once. A
null document key is kept as one group. Extra columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.session import run_path

WINDOWS_PER_PASS = 400_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # after lower-casing


def words(text: Column) -> Column:
    """Digits, a-z and all characters beyond ASCII form words; only A-Z are lower-cased."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def benchmark_windows(benchmark: DataFrame, item: str, text: str, window_words: int) -> DataFrame:
    """``(window, items)``: each different window with the ids of the items it occurs in."""
    size = F.size("w")
    starts = F.sequence(F.lit(1), F.greatest(size - window_words + 1, F.lit(1)))
    return (
        benchmark.select(F.col(item).alias("item"), words(F.col(text)).alias("w"))
        .where(size > 0)
        .select("item", "w", F.explode(starts).alias("s"))
        .groupBy(F.slice("w", F.col("s"), F.lit(window_words)).alias("window"))
        .agg(F.collect_set("item").alias("items"))
    )


def _with_prefix(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``rare``, the window's rarest word in ``documents(w)``, and its ``offset`` in the window."""
    used = windows.select(F.explode("window").alias("word")).distinct()
    counts = (
        documents.select(F.explode("w").alias("word"))
        .join(F.broadcast(used), "word")
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    placed = windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("p")
    return (
        placed.join(counts, "word", "left")
        .groupBy("window")
        .agg(rarest, F.first("items").alias("items"))
        .select("window", "items", F.col("p.word").alias("rare"), F.col("p.offset").alias("offset"))
    )


def _occurrences(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """``(k, start, length, items)`` for each window found.

    The empty word, put after the last word of every document, meets a window of no words:
    this gives each document one row of length 0 that starts at its number of words.
    """
    size = F.size("window")
    start = F.col("at") - F.col("offset")
    return (
        documents.select("k", "w", F.posexplode(F.concat("w", F.array(F.lit("")))).alias("at", "word"))
        .join(F.broadcast(windows), F.col("word") == F.col("rare"))
        .where((start >= 0) & (start + size <= F.size("w")))
        .where(F.slice("w", start + 1, size) == F.col("window"))
        .select("k", start.alias("start"), size.alias("length"), "items")
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window_words: int = 10,
) -> DataFrame:
    """``(key, n_words, n_hit, items, contaminated)``: the words inside benchmark windows, per document."""
    spark = docs.sparkSession
    path = run_path(spark, "benchmark_windows")
    benchmark_windows(benchmark, item, item_text, window_words).write.parquet(path)
    windows = spark.read.parquet(path)
    documents = docs.select(F.col(key).alias("k"), words(F.col(text)).alias("w"))
    passes = max(1, -(-windows.count() // WINDOWS_PER_PASS))
    found = []
    for i in range(passes):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == i)
        prefixed = f"{run_path(spark, 'benchmark_prefixes')}"
        _with_prefix(part, documents).write.parquet(prefixed)
        prefixes = spark.read.parquet(prefixed)
        if i == 0:
            prefixes = prefixes.unionByName(_no_words(prefixes))
        found.append(_occurrences(documents, prefixes))
    span = F.when(F.col("length") > 0, F.struct("start", "length"))
    by_document = reduce(DataFrame.unionByName, found).groupBy("k").agg(
        F.max(F.when(F.col("length") == 0, F.col("start"))).cast("long").alias("n_words"),
        F.array_sort(F.collect_set(span)).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    return by_document.select(
        F.col("k").alias(key), "n_words", _covered("spans").alias("n_hit"), "items", (F.size("spans") > 0).alias("contaminated")
    )


def _no_words(prefixes: DataFrame) -> DataFrame:
    """One row: the window without words, met by the empty word."""
    kinds = dict(prefixes.dtypes)
    return prefixes.sparkSession.range(1).select(
        F.array().cast(kinds["window"]).alias("window"),
        F.array().cast(kinds["items"]).alias("items"),
        F.lit("").alias("rare"),
        F.lit(0).alias("offset"),
    )


def _covered(spans: str) -> Column:
    """Number of words inside the union of sorted ``(start, length)`` spans."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(done: Column, span: Column) -> Column:
        end = (span["start"] + span["length"]).cast("long")
        fresh = F.greatest(end - F.greatest(done["end"], span["start"].cast("long")), F.lit(0).cast("long"))
        return F.struct((done["n"] + fresh).alias("n"), F.greatest(done["end"], end).alias("end"))

    return F.aggregate(spans, zero, add, lambda done: done["n"])
