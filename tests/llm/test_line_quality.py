"""The line field against enumeration of all labellings, and its accuracy on held-out documents."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from crease.llm import line_quality


def test_marginals_match_enumeration():
    scores, coupling = np.array([[0.4, -1.2, 2.0, 0.3, -0.5]]), 0.8
    before, after = line_quality.forward_backward(scores, coupling)
    weight = np.zeros(5)
    total = 0.0
    for labels in product([0, 1], repeat=5):
        p = np.exp(scores[0] @ labels + coupling * sum(a == b for a, b in zip(labels, labels[1:])))
        total += p
        weight += p * np.array(labels)
    assert np.allclose(1 / (1 + np.exp(-(scores + before + after))), weight / total)


def test_padding_and_odd_texts_do_not_change_scores():
    field = line_quality.LineField(np.random.RandomState(1).normal(size=25), 0.7)
    texts = ["A line.\nAnother one\n\nEND", None, "", "x\n" * 3000, "word " * 50_000, "\n"]
    together = field.score(texts)
    assert np.allclose(together, [field.score([t])[0] for t in texts])
    assert ((together >= 0) & (together <= 1)).all() and together[1] == together[2]


def test_held_out_accuracy(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    found = line_quality.document_quality(spark, mid_dir).where("held_out").join(labels, "doc_id").collect()
    right = [r.predicted == r.quality for r in found]
    assert len(right) > 50 and sum(right) >= 0.95 * len(right)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "Good text here.", 9), (1, "Good text here.", 9), (None, None, 9)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 1), (7, 0)], "doc_id long, quality int").withColumn("text", F.lit(""))
    field = line_quality.fit_line_field(docs, labels)
    rows = line_quality.score_documents(docs, field).collect()
    assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)
    assert line_quality.score_documents(docs.limit(0), line_quality.fit_line_field(docs, labels.limit(0))).count() == 0


def test_repeated_ids_do_not_swell_the_sample(spark, monkeypatch):
    monkeypatch.setattr(line_quality, "TRAINING_DOCUMENTS", 6)
    monkeypatch.setattr(line_quality, "fit", lambda documents: documents)
    rows = [(1, f"text {i}") for i in range(200)] + [(i, "other text") for i in range(2, 30)]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(1, 1), (3, 0)], "doc_id long, quality int")
    assert len(line_quality.fit_line_field(docs, labels)) == 6
