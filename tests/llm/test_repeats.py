from leadlens.llm import blocks, repeats


def _strip(texts):
    """Kept bytes of each text by trying every window."""
    seen, kept = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        kept[key] = bytes(b for i, b in enumerate(data) if i not in gone)
        seen.update(windows)
    return kept


def test_kept_bytes_match_brute_force(docs, texts, no_docs, monkeypatch):
    want = _strip(texts)
    found = repeats.strip_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == want
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert r.n_bytes == len(data)
        assert sum(s.end - s.start for s in r.removed) == len(data) - len(want[r.doc_id])
    assert repeats.strip_repeats(no_docs).count() == 0
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3_000)
    assert {r.doc_id: bytes(r.kept) for r in repeats.strip_repeats(docs).collect()} == want


def test_null_keys_count_as_largest_and_never_remove_each_other(spark):
    text = "0123456789" * 4 + "abcdefghijklmno"
    rows = spark.createDataFrame([(None, text), (None, text + "!"), (None, "é" + text)], "doc_id long, text string")
    assert rows.count() == repeats.strip_repeats(rows).where("size(removed) = 0 AND doc_id IS NULL").count()
    mixed = rows.limit(1).unionByName(spark.createDataFrame([(5, text)], rows.schema))
    assert {(r.doc_id, len(r.kept)) for r in repeats.strip_repeats(mixed).collect()} == {(5, 55), (None, 0)}


def test_repeated_rows_in_different_blocks_lose_the_same_passages(spark):
    passage = "".join(chr(97 + i * i % 23) + chr(65 + i % 19) for i in range(30))
    copy = (7, f"before it {passage} after it")
    rows = [(1, f"another {passage} text"), copy, copy, (None, copy[1] + "!"), (None, copy[1] + "!")]
    # one partition, and so one block, for each row
    table = spark.sparkContext.parallelize(rows, len(rows)).toDF("doc_id long, text string")
    kept = sorted((r.doc_id or 9, bytes(r.kept)) for r in repeats.strip_repeats(table).collect())
    want = _strip(dict([rows[0], copy, (9, rows[3][1])]))
    assert kept == [(1, want[1]), (7, want[7]), (7, want[7]), (9, want[9]), (9, want[9])]
    assert want[7] == b"before itafter it"
