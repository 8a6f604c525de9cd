"""Repeated-text removal against a brute-force count of all windows."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crease.llm import repeated_text


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    w = repeated_text.WINDOW
    seen = Counter(d[i : i + w] for d in data for i in range(len(d) - w + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - w + 1):
            if seen[d[i : i + w]] > 1:
                gone[i : i + w] = b"\1" * w
        yield len(d), sum(gone), bytes(b for b, g in zip(d, gone) if not g)


def made_up_texts():
    """Random letters with copied, overlapping and edited passages, made up for the test."""
    r = random.Random(5)
    word = lambda n: "".join(r.choice("abcdé \n") for _ in range(n))
    passage = word(900)
    texts = [word(r.randrange(2000)) for _ in range(30)]
    texts += [word(r.randrange(300)) + passage[a : a + r.randrange(380, 700)] + word(r.randrange(300)) for a in range(0, 500, 17)]
    texts += [passage, passage, passage[:450] + "X" + passage[451:], "z" * 1000, "ab" * 210, None, "", "short", word(399)]
    return [*texts, texts[3], texts[3] + "tail"]


@pytest.mark.parametrize("limit", [repeated_text.SORT_LIMIT, 3])
def test_removes_what_brute_force_removes(spark, monkeypatch, limit):
    monkeypatch.setattr(repeated_text, "SORT_LIMIT", limit)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.lit(1)).withColumn("kept", F.lit(2))
    got = {r.doc_id: r for r in repeated_text.remove_repeats(docs.repartition(5)).collect()}
    assert len(got) == len(texts)
    for i, (n, removed, kept) in enumerate(brute_force(texts)):
        spans = got[i].removed
        assert (got[i].n_bytes, sum(s.stop - s.start for s in spans), bytes(got[i].kept)) == (n, removed, kept), i
        assert all(a.stop < b.start for a, b in zip(spans, spans[1:]))


def test_long_text_spans_blocks(monkeypatch):
    monkeypatch.setattr(repeated_text, "_BLOCK", 1000)
    data = random.Random(1).randbytes(5500)
    covered = [w for _, first, last, _ in repeated_text.anchors(data) for f, t in zip(first, last) for w in range(f, t + 1)]
    assert covered == list(range(5500 - repeated_text.WINDOW + 1))


def test_null_ids_repeated_rows_and_no_rows(spark):
    text = hashlib.sha256(b"1").hexdigest() * 10
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, None)], "doc_id long, text string")
    rows = repeated_text.remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, 0)]
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0
