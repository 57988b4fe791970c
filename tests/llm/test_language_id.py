"""Accuracy on held-out documents, odd texts, and gradients against finite differences."""

import numpy as np
from pyspark.sql import functions as F

from funnelscope.llm import language_id


def test_held_out_accuracy(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("held", F.col("doc_id") % 4 == 2)
    model = language_id.train(docs.where("NOT held"))
    found = {r["doc_id"]: r for r in language_id.identify(docs.where("held"), model).collect()}
    truth = {r["doc_id"]: r["lang"] for r in docs.where("held AND lang IS NOT NULL").collect()}
    assert sum(found[i]["lang_pred"] == lang for i, lang in truth.items()) >= 0.95 * len(truth)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3!"), (3, "12 + 3!"), (4, "x" * 5000)], "doc_id long, text string")
    rows = sorted((r["doc_id"], r["lang_pred"]) for r in language_id.identify(odd, model).collect())
    assert [lang for _, lang in rows[:4]] == ["und"] * 4 and rows[4][1] in model.languages


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, lang string")
    model = language_id.train(docs)
    assert model is None
    assert [r["lang_pred"] for r in language_id.identify(docs, model).collect()] == ["und"]


def test_gradients():
    model = language_id.ByteGRU(["a", "b"], hidden=3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    text, label, weight = np.frombuffer(b"helloworld", np.uint8).reshape(2, 5), np.array([0, 1]), np.ones(2)
    loss = lambda: -np.log(model.probabilities(text)[:, [0, 1], label]).sum() / 10
    grads = model.gradients(text, label, weight)
    for name, place in (("in0", (ord("l"), 1)), ("re0", (1, 7)), ("re1", (2, 4)), ("in1", (ord("o"), 8)), ("out", (3, 1))):
        start = model.weights[name][place]
        values = []
        for step in (1e-3, -1e-3):
            model.weights[name][place] = start + step
            values.append(loss())
        model.weights[name][place] = start
        assert abs((values[0] - values[1]) / 2e-3 - grads[name][place]) < 1e-4
