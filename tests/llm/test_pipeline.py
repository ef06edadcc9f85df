import os

import pytest
from llm_texts import prose

import corpus_pipeline

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")


@needs_vocabulary
def test_stages_keep_clean_documents(spark, texts, scratch):
    rows = [(k, t, "xx" if k % 2 else "yy", "s", len(t or "")) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    items = [(1, texts[6][:200])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    assert kept.isdisjoint({6, 30, 31, 40, 41, 42})
    assert set(range(1, 25)) - {6} <= kept


@needs_vocabulary
def test_stages_return_the_columns_of_documents(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame([(1, prose(1, 40))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).schema.simpleString() == docs.schema.simpleString()


def test_readable_texts_stay_when_no_language_is_known(spark, scratch):
    rows = [(1, prose(1, 40), None), (2, "é", None), (3, None, None), (4, " 12 ", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.name_languages(spark, docs, scratch).collect()} == {1, 2}


def test_missing_languages_are_named_and_other_columns_stay(spark, scratch):
    rows = [(i, prose(i, 60, "etaoin" if i % 2 else "xyzvwk"), ["ab", "cd"][i % 2] if i > 9 else None, "1", "2") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, found string")
    named = corpus_pipeline.name_languages(spark, docs, scratch)
    assert {r.doc_id: r.lang for r in named.collect()} == {i: ["ab", "cd"][i % 2] for i in range(60)}
    assert named.columns == corpus_pipeline.cut_repeats(spark, docs, scratch).columns == docs.columns


@needs_vocabulary
def test_texts_are_encoded_in_two_segmentations(spark, scratch):
    docs = spark.createDataFrame([(1, prose(1, 40))], "doc_id long, text string")
    found = corpus_pipeline.encode(spark, docs, scratch).collect()
    assert [r.sample for r in found] == [1, 2] and found[0].pieces != found[1].pieces
