"""Source targets against repeated resharing, and draws against their balance."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import source_mix


def resharing(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in full]
        target = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = [s for s in open_ if target[s] > 2 * sizes[s]]
        if not above:
            return target | full
        full |= {s: 2.0 * sizes[s] for s in above}
        left = 1.5 * sum(sizes.values()) - sum(full.values())


@pytest.mark.parametrize("group", [source_mix.GROUP, 20])
def test_mix_meets_targets(spark, monkeypatch, group):
    monkeypatch.setattr(source_mix, "GROUP", group)
    r = random.Random(4)
    rows = [(i, r.choice(["a", "b", "é", "Z", None, "big", "big", "big", "big"]), "w " * r.randrange(60)) for i in range(3000)]
    rows += [(9000, "tiny", "one"), (9001, "", None), (9002, None, ""), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("x"))
    got = source_mix.mix_sources(docs.repartition(7)).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, _, _ in rows)
    source, words = {i: s for i, s, _ in rows}, {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, _, t in rows}
    sizes: dict = {}
    for i, s, _ in rows:
        sizes[s] = sizes.get(s, 0) + words[i]
    targets, taken = resharing(sizes), dict.fromkeys(sizes, 0)
    for x in got:
        s = source[x.doc_id]
        assert x.size == words[x.doc_id] and x.source_size == sizes[s] and x.target == pytest.approx(targets[s])
        assert 0 <= x.copies <= 2
        taken[s] += x.size * x.copies
    assert all(abs(taken[s] - targets[s]) <= 60 for s in sizes)
    again = source_mix.mix_sources(docs.repartition(2)).collect()
    assert sorted((x.row, x.copies) for x in again) == sorted((x.row, x.copies) for x in got)


def test_draw_keeps_sums_and_chances():
    size = np.array([5.0, 1, 1, 1, 30, 2, 7, 7, 3, 3])
    chance = np.full(10, 0.3)
    draws = [source_mix.draw(chance, size, np.random.default_rng(i)) for i in range(4000)]
    for d in draws[:50]:
        assert ((d > 0) & (d < 1)).sum() <= 2 and np.isclose(d.sum(), 3) and np.isclose(d @ size, chance @ size)
    assert np.allclose(np.mean(draws, axis=0), 0.3, atol=0.03)


def test_repeated_documents_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x y z"), (1, "a", "x y z"), (2, "b", "x"), (3, None, None)], "doc_id long, source string, text string")
    mixed = source_mix.repeat_documents(docs)
    copies = source_mix.mix_sources(docs).agg(F.sum("copies")).first()[0]
    assert mixed.columns == docs.columns and mixed.count() == copies
    assert source_mix.repeat_documents(docs.limit(0)).count() == 0
