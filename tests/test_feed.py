"""Ball-feed jobs on a handful of hand-built rows with known answers."""

import pytest
from crease.plans import innings
from crease.plans.common import Tables
from crease.plans.feed import partnership_runs, phase_scoring_by_venue


def _write(spark, folder, name, like_dir, rows):
    """Write ``rows`` (dicts; absent columns are null) with the schema of the real table."""
    schema = spark.read.parquet(f"{like_dir}/{name}.parquet").schema
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def _ball(match_id, inning, over, ball, runs, **extra):
    return {"match_id": match_id, "inning": inning, "over": over, "ball": ball, "total_runs": runs, "is_super_over": 0, **extra}


def test_phase_scoring_counts_regulation_balls_once(spark, small_dir, tmp_path):
    folder = str(tmp_path)
    balls = [
        _ball(1, 1, 1, 1, 4),
        _ball(1, 1, 1, 2, 1, wide_runs=1),               # a wide: runs count, the ball is not legal
        _ball(1, 1, 6, 1, 0, player_dismissed="P. One"),  # powerplay wicket
        _ball(1, 2, 7, 1, 6),                             # middle overs
        _ball(1, 2, 16, 1, 2),
        _ball(1, 2, 16, 1, 2),                            # resent copy of the ball above
        _ball(1, 2, 20, 6, None),                         # null runs count as 0
        _ball(1, 3, 1, 1, 9, is_super_over=1),            # super over: left out
        _ball(1, 1, 21, 1, 5),                            # over out of range: left out
        _ball(1, 1, None, 1, 5),                          # over unknown: left out
        _ball(2, 1, 3, 1, 3),                             # second match, alias spelling
        _ball(3, 1, 3, 1, 7),                             # no match sheet: left out
    ]
    for i, b in enumerate(balls):
        b.setdefault("ball", i)
    _write(spark, folder, "deliveries", small_dir, balls)
    _write(spark, folder, "fixtures", small_dir, [
        {"id": 1, "season": 2020, "venue": "Ground A"},
        {"id": 2, "season": 2020, "venue": "ground a "},
        {"id": 1, "season": 2021, "venue": "Ground B"},  # later copy of match 1: not the first stored
    ])
    _write(spark, folder, "venue_aliases", small_dir, [{"alias": "ground a ", "canonical": "Ground A"}])

    got = {(r["venue"], r["season"], r["phase"]): r.asDict() for r in phase_scoring_by_venue(spark, folder).collect()}
    assert set(got) == {("Ground A", 2020, "powerplay"), ("Ground A", 2020, "middle"), ("Ground A", 2020, "death")}
    pp = got[("Ground A", 2020, "powerplay")]
    assert (pp["matches"], pp["balls"], pp["legal_balls"], pp["runs"], pp["wickets"]) == (2, 4, 3, 8, 1)
    assert pp["run_rate"] == 8 * 6 / 3
    mid = got[("Ground A", 2020, "middle")]
    assert (mid["matches"], mid["balls"], mid["runs"]) == (1, 1, 6)
    death = got[("Ground A", 2020, "death")]
    assert (death["balls"], death["legal_balls"], death["runs"], death["wickets"]) == (2, 2, 2, 0)


def test_partnerships_pair_batters_either_way_round(spark, small_dir, tmp_path):
    folder = str(tmp_path)
    balls = [
        _ball(1, 1, 1, 1, 4, batsman="B. Two", non_striker="A. One"),
        _ball(1, 1, 1, 2, 1, batsman="A. One", non_striker="B. Two"),   # the same pair, swapped
        _ball(1, 1, 1, 2, 1, batsman="A. One", non_striker="B. Two"),   # resent copy
        _ball(1, 1, 1, 3, None, batsman="A. One", non_striker="B. Two"),
        _ball(1, 1, 2, 1, 6, batsman="C. Three", non_striker="B. Two"),
        _ball(1, 1, 2, 2, 2, batsman=None, non_striker="B. Two"),        # unknown batter: left out
        _ball(1, 2, 1, 1, 3, batsman="A. One", non_striker="B. Two"),   # another innings
    ]
    _write(spark, folder, "deliveries", small_dir, balls)
    from crease.plans.feed import partnership_runs

    got = sorted(tuple(r) for r in partnership_runs(spark, folder).collect())
    assert got == [
        (1, 1, "A. One", "B. Two", 5, 3),
        (1, 1, "B. Two", "C. Three", 6, 1),
        (1, 2, "A. One", "B. Two", 3, 1),
    ]


def test_balls_are_dealt_out_before_they_are_grouped(spark, small_dir, monkeypatch):
    monkeypatch.setattr(innings, "GROUPED_ROWS", 500)
    balls = Tables(spark, small_dir).deliveries
    found = innings.deliveries_dedup(spark, small_dir)
    assert found.rdd.getNumPartitions() == balls.count() // 500 + 1  # more balls, more parts
    assert found.count() == balls.drop("ingested_at").distinct().count()


@pytest.mark.parametrize("job", [innings.innings_scores_deduped, partnership_runs, phase_scoring_by_venue])
def test_jobs_that_count_balls_once_deal_them_out_first(spark, small_dir, monkeypatch, capsys, job):
    monkeypatch.setattr(innings, "GROUPED_ROWS", 500)
    parts = Tables(spark, small_dir).deliveries.count() // 500 + 1
    job(spark, small_dir).explain()
    dealt = [line for line in capsys.readouterr().out.splitlines() if "REPARTITION_BY_NUM" in line]
    assert any(f", {parts})" in line for line in dealt)


def test_balls_are_told_apart_by_columns_that_are_not_kept(spark):
    rows = [
        (1, 4, "A", None, 1), (1, 4, "A", None, 2),  # the second was resent
        (1, 4, "A", "", 1), (1, 4, None, "A", 1),    # these only look alike
        (1, 4, "B", None, 1), (1, None, "B", None, 1), (1, None, "B", None, 5),
    ]
    balls = spark.createDataFrame(rows, "match_id long, total_runs long, bowler string, fielder string, ingested_at int")
    found = innings.balls_sent_once(balls, ["match_id", "total_runs"])
    assert sorted(found.collect(), key=str) == sorted([(1, 4)] * 4 + [(1, None)], key=str)
    assert found.columns == ["match_id", "total_runs"]
