"""Approximate aggregates against exact brute-force answers computed in Python."""

import math
from collections import defaultdict

import pytest

from crease.plans import feed, innings
from crease.plans.common import Tables, innings_with_fixture, season_lookup, with_canonical_venue


def _rank_gap(sorted_scores, value, q):
    """How far ``value``'s ranks in ``sorted_scores`` lie from the exact rank of ``q``."""
    n = len(sorted_scores)
    exact = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, s in enumerate(sorted_scores) if s == value]
    if not ranks:
        return math.inf
    return 0 if ranks[0] <= exact <= ranks[-1] else min(abs(exact - ranks[0]), abs(exact - ranks[-1]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_score_quantiles_rank_within_one_percent(spark, folder):
    from conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    t = Tables(spark, data_dir)
    rows = with_canonical_venue(innings_with_fixture(t, ["venue"]), t.venue_aliases).select("venue", "inning_score").collect()
    scores = defaultdict(list)
    for r in rows:
        scores[r.venue].append(r.inning_score)
    got = {r.venue: r for r in innings.innings_score_quantiles_approx(spark, data_dir).collect()}
    assert set(got) == set(scores)
    for venue, values in scores.items():
        values.sort()
        r = got[venue]
        assert r.innings == len(values)
        assert _rank_gap(values, r.p50, 0.5) <= 0.01 * len(values)
        assert _rank_gap(values, r.p90, 0.9) <= 0.01 * len(values)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_players_within_five_percent(spark, folder):
    from conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    t = Tables(spark, data_dir)
    seasons = {r.id: r.season for r in season_lookup(t).collect()}
    balls = defaultdict(int)
    players = defaultdict(set)
    for r in t.deliveries.select("match_id", "batsman", "non_striker", "bowler").collect():
        if r.match_id not in seasons:
            continue
        season = seasons[r.match_id]
        balls[season] += 1
        players[season].update(p for p in (r.batsman, r.non_striker, r.bowler) if p is not None)
    got = {r.season: r for r in feed.distinct_players_per_season_approx(spark, data_dir).collect()}
    assert set(got) == set(balls)
    for season, n in balls.items():
        assert got[season].balls == n
        exact = len(players[season])
        assert abs(got[season].players - exact) <= 0.05 * exact
