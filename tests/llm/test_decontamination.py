import re

from llm_texts import prose

from leadlens.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_hits_match_brute_force(spark, docs, texts, no_docs):
    items = [(1, texts[3][5:150]), (2, "É"), (3, None), (4, "%%"), (5, prose(99, 30)), (5, prose(99, 30)), (None, texts[6][:90])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = [(i, w[s : s + 10]) for i, t in items if (w := _words(t)) for s in range(max(1, len(w) - 9))]
    want = {}
    for key, text in texts.items():
        words, hit, ids = _words(text), set(), set()
        for item, window in windows:
            for s in range(len(words) - len(window) + 1):
                if words[s : s + len(window)] == window:
                    hit.update(range(s, s + len(window)))
                    ids.add(item)
        want[key] = (len(words), len(hit), ids - {None}, bool(hit))
    found = decontamination.contamination(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, set(r["items"]), r.contaminated) for r in found} == want
    assert decontamination.contamination(no_docs, benchmark).count() == 0
    clean = decontamination.contamination(docs, benchmark.limit(0))
    assert clean.where("contaminated").count() == 0 and clean.count() == len(texts)
    assert len(found) == len(texts)


def test_several_passes_find_the_same(spark, docs, texts, monkeypatch):
    benchmark = spark.createDataFrame([(1, texts[3]), (2, texts[8][:300])], "item_id long, text string")
    once = {tuple(map(str, r)) for r in decontamination.contamination(docs, benchmark).collect()}
    monkeypatch.setattr(decontamination, "WINDOWS_PER_PASS", 20)
    assert {tuple(map(str, r)) for r in decontamination.contamination(docs, benchmark).collect()} == once
