import numpy as np
from llm_texts import prose
from pyspark.sql import functions as F

from leadlens.llm import language


def test_gradients_match_finite_differences():
    net = language.ByteNetwork(["a", "b"], hidden=3)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    x, live = language._padded([b"abc", b"de"])
    y = np.array([0, 1])
    _, grads = net.gradients(x, live, y)
    for name, at in (("fw_in", (97, 1)), ("fw_rec", (1, 7)), ("bw_rec", (0, 2)), ("bw_in", (101, 6)), ("out", (4, 1))):
        old, losses = net.weights[name][at], []
        for step in (1e-3, -1e-3):
            net.weights[name][at] = old + step
            losses.append(net.gradients(x, live, y)[0])
        net.weights[name][at] = old
        assert abs((losses[0] - losses[1]) / 2e-3 - grads[name][at]) < 1e-3


def test_held_out_accuracy_and_odd_texts(spark, no_docs):
    letters = {"low": "etaoin", "mid": "bcdfgh", "high": "uvwxyz"}
    rows = [(i, prose(i, 5 + i % 40, letters[lang]), lang) for i in range(150) for lang in [list(letters)[i % 3]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language.train(table.where("doc_id < 100"), steps=150)
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "12 %% 3", None)], table.schema)
    found = table.unionByName(odd).select("*", language.identify(net, F.col("text")).alias("r")).collect()
    held = [r for r in found if 100 <= r.doc_id < 900]
    assert sum(r.r.lang_pred == r.lang for r in held) >= 0.95 * len(held)
    assert all(0 <= r.r.score <= 1 for r in found)
    assert [tuple(r.r) for r in found if r.doc_id >= 900] == [("und", 0.0)] * 3
    nothing = language.train(no_docs)
    assert table.select(language.identify(nothing, F.col("text"))["lang_pred"]).distinct().collect() == [("und",)]
