"""Components and coordinates against the covariance of whole small tables."""

import numpy as np
import pytest
from crease.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, vector array<long>, n string, component int"


def whitened(spark, vectors, **options):
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors)]
    return whitened_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), **options).collect()


def spread_out(seed, n, spreads, far=1_000_000):
    """Random vectors whose directions have very different variances."""
    r = np.random.RandomState(seed)
    turn, _ = np.linalg.qr(r.randn(len(spreads), len(spreads)))
    return (np.floor(r.randn(n, len(spreads)) * spreads @ turn) + far).astype(int)


@pytest.mark.parametrize("spreads", [[50, 40, 30, 20, 10], [1e6, 3e4, 700, 20, 5]])
def test_components(spark, spreads):
    x = spread_out(1, 300, spreads)
    table = [*x.tolist(), *x[:40].tolist(), None, [1, None, 3, 4, 5]]
    found = whitened(spark, table, components=4)
    distinct = np.unique(x, axis=0)
    n, centred = len(distinct), distinct - distinct.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 340 * 4
    expected = (x - distinct.mean(axis=0)) @ axes / np.sqrt(values)
    for k in range(4):
        rows = {r.vec_id: r for r in found if r.component == k + 1}
        got = np.array([rows[i].whitened for i in range(300)])
        sign = np.sign(got @ expected[:, k])
        assert np.abs(got * sign - expected[:, k]).max() < 1e-6
        assert abs(rows[0].explained / (values[k] / values.sum()) - 1) < 1e-6
        assert rows[300].whitened == rows[0].whitened
    for r in found:
        off = [n * int(v) - int(s) for v, s in zip(table[r.vec_id], distinct.sum(axis=0), strict=True)]
        assert r.n == n and int(r.deviation) == sum(v * v for v in off) and r.identity_error < 1e-9


def test_entries_that_follow_from_others(spark):
    x = spread_out(2, 100, [30, 20, 10])
    table = np.column_stack([x, x[:, 0] + x[:, 1], np.full(100, 7)])
    found = whitened(spark, table.tolist())
    assert {r.component for r in found} == {1, 2, 3} and len(found) == 300
    assert found[0].identity_error < 1e-9 and abs(sum(r.explained for r in found[:3]) - 1) < 1e-9


def test_lengths_are_whitened_apart(spark):
    a, b = spread_out(3, 50, [9, 5]).tolist(), spread_out(4, 60, [9, 5, 4]).tolist()
    found = whitened(spark, a + b)
    alone = {(r.vec_id, r.component): r for r in whitened(spark, a)}
    assert len(found) == 50 * 2 + 60 * 3
    for r in found:
        if r.vec_id < 50:
            assert r.n == alone[r.vec_id, r.component].n and abs(abs(r.whitened) - abs(alone[r.vec_id, r.component].whitened)) < 1e-9


def test_very_large_entries(spark):
    x = spread_out(5, 40, [9, 5], far=10**17)
    found = whitened(spark, x.tolist())
    distinct = np.unique(x, axis=0).tolist()
    first = next(r for r in found if r.vec_id == 0)
    assert int(first.deviation) == sum((len(distinct) * v - sum(s)) ** 2 for v, s in zip(x[0].tolist(), zip(*distinct)))


@pytest.mark.parametrize("table", [[], [None], [[]], [[5, 6]], [[5, 6]] * 9])
def test_without_variance(spark, table):
    assert whitened(spark, table) == []
