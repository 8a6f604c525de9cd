"""Form of sides and adjusted scoring strength on small made-up feeds."""

import numpy as np
import pytest

from crease.plans import form


def exact_strength(balls, shrinkage):
    """The effects by a direct solution over all balls."""
    names = sorted({(role, ball[i]) for ball in balls for i, role in enumerate(form.ROLES)})
    place = {name: k for k, name in enumerate(names)}
    x = np.zeros((len(balls), len(names)))
    for row, ball in zip(x, balls, strict=True):
        row[[place[role, ball[i]] for i, role in enumerate(form.ROLES)]] = 1
    runs = np.array([b[3] for b in balls], float)
    effects = np.linalg.solve(x.T @ x + shrinkage * np.eye(len(names)), x.T @ (runs - runs.mean()))
    return {name: (int(n), r / n, runs.mean() + e) for name, n, r, e in zip(names, x.sum(0), x.T @ runs, effects, strict=True)}


@pytest.mark.parametrize("grounds", [1, 4])
def test_strength_matches_direct_solution(spark, grounds):
    r = np.random.RandomState(grounds)
    skill = r.randint(0, 3, 12)
    balls = [(f"bat{b}", f"bowl{w}", f"ground{g}", int(skill[b] + r.randint(0, 4) + g)) for b, w, g in
             zip(r.randint(0, 12, 3000) ** 2 // 12, r.randint(0, 9, 3000), r.randint(0, grounds, 3000), strict=True)]
    df = spark.createDataFrame(balls, "batsman string, bowler string, ground string, total_runs long")
    found = {(x.role, x.name_): x for x in form.adjusted_strength(df).withColumnRenamed("name", "name_").collect()}
    expected = exact_strength(balls, form.SHRINKAGE)
    assert found.keys() == expected.keys()
    for name, (n, plain, adjusted) in expected.items():
        row = found[name]
        assert (row.balls, row.runs_per_ball) == (n, pytest.approx(plain))
        assert row.adjusted_runs_per_ball == pytest.approx(adjusted, rel=1e-4)


def test_strength_of_an_empty_or_even_feed(spark):
    df = spark.createDataFrame([("a", "b", "c", 1)] * 3, "batsman string, bowler string, ground string, total_runs long")
    assert form.adjusted_strength(df.limit(0)).count() == 0
    assert [x.adjusted_runs_per_ball for x in form.adjusted_strength(df).collect()] == [1.0, 1.0, 1.0]


def test_form_counts_earlier_days_and_regular_innings_only(spark):
    rows = [(k, 1, f"2024-01-{k:02}", "A", 100 + k) for k in range(1, 9)]
    rows += [(8, 2, "2024-01-08", "A", 500), (9, 3, "2024-01-09", "A", 900), (10, 1, "2024-01-10", "A", 1), (11, 1, None, "A", 7), (12, 1, "2024-01-10", None, 7)]
    df = spark.createDataFrame(rows, "id long, inning int, day string, side string, inning_score long").selectExpr("*", "date(day) as match_date")
    found = {(r.id, r.inning): r.form for r in form.with_form(df, "side", "form").collect()}
    assert len(found) == len(rows)
    assert found[1, 1] is None and found[3, 1] == 101.5 and found[8, 1] == found[8, 2] == 105
    assert found[9, 3] == found[10, 1] == (500 + 108 + 107 + 106 + 105) / 5
    assert found[11, 1] is None and found[12, 1] is None
