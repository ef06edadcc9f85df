"""Runnable jobs ``(spark, data_dir)`` of this package over the tables of a data folder."""

from __future__ import annotations

import os
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm import (
    decontamination,
    interpolation,
    language,
    neighbours,
    pieces,
    quality,
    repeats,
    replies,
    sharding,
    simhash,
    warc,
)
from leadlens.session import run_path
from leadlens.sources.tables import store


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A fixed fold of each row: CRC-32 of its key as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside fold 2 of 4."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold("doc_id", 4) == 2
    network = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(network, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie inside benchmark passages, and of how many items."""
    found = decontamination.contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without passages of 50 bytes known from a smaller ``doc_id``."""
    found = repeats.strip_repeats(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, over 64 shards."""
    shards = [f"shard-{i:02d}" for i in range(64)]
    return sharding.place(_table(spark, data_dir, "documents").select("doc_id", "source", "n_chars"), "doc_id", shards)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, equal payloads once, and report each record as read back."""
    streams, target = run_path(spark, "page_streams"), run_path(spark, "page_archives")
    warc.write_archives(_table(spark, data_dir, "pages"), streams)
    records = warc.read_archives(warc.split_members(spark, streams, target))

    def page(name: str) -> Column:
        return F.regexp_extract(F.col("fields")[name], r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.col("fields")["Payload-Length"].cast("long").alias("payload_bytes"),
        F.substring_index(F.col("fields")["WARC-Payload-Digest"], ":", -1).alias("payload_digest"),
        F.col("fields")["WARC-Type"].alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside fold 1 of 3."""
    docs = _table(spark, data_dir, "documents").select("doc_id", quality.statistics(F.col("text")).alias("s"))
    path = run_path(spark, "text_statistics")
    docs.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "s.*").write.parquet(path)
    described = spark.read.parquet(path)
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality")
    rules = quality.fit_rules(described.where("not held_out").join(labels, "doc_id"))
    scored = described.select("doc_id", "held_out", rules.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a word model learned outside fold 2 of 7."""
    scores = interpolation.score_texts(
        _table(spark, data_dir, "documents"), held_out=lambda key: crc32(str(key).encode()) % 7 == 2
    )
    return scores.select("doc_id", (_fold("doc_id", 7) == 2).alias("held_out"), *scores.columns[1:])


def piece_model(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, and a digest of the text they decode to."""
    model = piece_model()
    found = pieces.sample_segmentations(_table(spark, data_dir, "documents"), model, samples=2)
    return found.select(
        "doc_id",
        "sample",
        F.size("pieces").cast("long").alias("n_pieces"),
        "log_prob",
        "log_inclusion",
        F.sha2(pieces.decode(F.col("pieces"), model), 256).alias("text_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), is_query=F.col("vec_id") % 50 == 0)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation, and report its turns and the trained text as read back from the result."""
    path = run_path(conversations.sparkSession, "messages")
    messages = store(replies.threads(conversations), path)
    formatted = replies.format_paths(replies.best_paths(messages), messages)
    owners = messages.select(F.col("id").alias("root"), F.col("conversation").alias("conv_id"))
    turns = replies.read_turns(F.col("formatted"))
    read = formatted.join(owners, "root").select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        turns.alias("turns"),
        F.array_join(replies.trained_texts(F.col("formatted"), F.col("loss")), "").alias("trained"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
