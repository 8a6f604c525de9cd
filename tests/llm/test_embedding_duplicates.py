"""Vector links against the full matrix of cosines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import embedding_duplicates


def brute_force(vectors):
    n = len(vectors)
    good = [v is not None and None not in v and np.isfinite(v).all() and any(v) for v in vectors]
    # Each length has its own dimensions, so that vectors of different lengths are at right angles.
    unit, lengths = np.zeros((n, 99)), sorted({len(v) for v, g in zip(vectors, good) if g})
    for i in np.flatnonzero(good):
        at = sum(k for k in lengths if k < len(vectors[i]))
        unit[i, at : at + len(vectors[i])] = np.array(vectors[i]) / np.linalg.norm(vectors[i])
    linked = unit @ unit.T >= embedding_duplicates.THRESHOLD
    np.fill_diagonal(linked, False)
    group = np.arange(n)
    for _ in range(n):
        new = np.array([min([group[i], *group[linked[i]]]) for i in range(n)])
        if (new == group).all():
            break
        group = new
    return [(i, int(linked[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(n)]


@pytest.mark.parametrize("tile", [embedding_duplicates.TILE, 7])
def test_links_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_duplicates, "TILE", tile)
    r = np.random.RandomState(2)
    base = r.normal(size=(12, 8))
    near = [b + r.normal(size=8) * 0.25 for b in base for _ in range(12)]
    vectors = [[float(x) for x in v] for v in near]
    vectors += [vectors[0]] * 3 + [[2 * x for x in vectors[0]]]
    vectors += [None, [0.0] * 8, [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], []]
    vectors += [[1.0, 2.0], [2.0, 4.1], [2.0, -1.0], [3.0], *(v[:5] for v in vectors[:30])]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").withColumn("node", F.lit(0))
    got = sorted(map(tuple, embedding_duplicates.near_duplicate_vectors(rows).collect()))
    assert got == brute_force(vectors)


def test_few_rows(spark):
    rows = spark.createDataFrame([(None, [1.0, 0.0]), (5, [1.0, 0.0]), (5, [0.0, 1.0])], "vec_id long, embedding array<float>")
    got = embedding_duplicates.near_duplicate_vectors(rows).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in got) == [(0, 1, 5), (5, 0, 5), (5, 1, 5)]
    assert embedding_duplicates.near_duplicate_vectors(rows.limit(1)).count() == 1
    assert embedding_duplicates.near_duplicate_vectors(rows.limit(0)).count() == 0
