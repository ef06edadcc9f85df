"""Clean a document table for language-model training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on what the stage before it kept:

1. drop documents without any readable language, and name the language of those that had none;
2. keep one document of each near-duplicate group, the one with the smallest ``doc_id``;
3. cut passages of 50 bytes or more that a document with a smaller ``doc_id`` also has;
4. drop documents that hold passages of the benchmark in ``data_dir``;
5. encode the texts as vocabulary pieces, each in two different segmentations if it has them.

All but the last return the columns of ``docs``. Rows without a ``doc_id`` pass stages 2 to 4
unchanged; rows that share a ``doc_id`` are one document, of which stage 3 keeps one row. An
empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm import decontamination, language, pieces, repeats, simhash
from leadlens.llm.queries import piece_model
from leadlens.session import run_path


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have."""
    while name in docs.columns:
        name += "_"
    return name


def name_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    network = language.train(docs)
    if not network.languages:  # without labels every text is undetermined, readable ones too
        return docs.where(language.has_letters(F.col("text")))
    found = _unused(docs, "found")
    predicted = docs.withColumn(found, language.identify(network, F.col("text"))["lang_pred"])
    readable = predicted.where(F.col(found) != language.UNDETERMINED)
    return readable.withColumn("lang", F.coalesce("lang", found)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    groups = simhash.near_duplicate_groups(docs.select("doc_id", "text"))
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    stripped = repeats.strip_repeats(docs.select("doc_id", "text")).where(F.size("removed") > 0)
    kept = _unused(docs, "kept")
    changed = stripped.select("doc_id", repeats.readable(F.col("kept")).alias(kept)).where("doc_id is not null")
    joined = docs.where("doc_id is not null").join(changed, "doc_id", "left").dropDuplicates(["doc_id"])
    columns = {"text": F.coalesce(kept, "text")}
    if "n_chars" in docs.columns:
        length = F.coalesce(F.length(kept), F.col("n_chars"))
        columns["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return joined.withColumns(columns).select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = decontamination.contamination(docs.select("doc_id", "text"), benchmark).where("contaminated")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pieces.sample_segmentations(docs, piece_model())


STAGES = [
    ("language ID", name_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is stored and read again by the next."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = run_path(spark, name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
