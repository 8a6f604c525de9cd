"""Jobs over the raw ball-by-ball feed: season statistics, quality quarantines and
arrival delays.

The feed is the largest table and one archive match can hold a large share of its rows.
Every job here therefore aggregates balls per match (or per match and player) first --
Spark combines that map-side -- and only then joins the per-match result to the match
sheets, so no join ever shuffles the raw, skewed ball rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.dates import parse_mixed_dates, utc_date
from crease.operators.profiling import write_side_table
from crease.operators.relational import all_not_null, broadcast_if_small
from crease.plans.common import DELIVERY_COLUMNS, Tables, first_stored_fixtures, season_lookup, with_canonical_venue
from crease.plans.innings import balls_sent_once
from crease.sources.tables import POSITION_COLUMNS
from crease.sources.tables import run_dir

#: Scoring phases of a 20-over innings as (name, first over, last over): the powerplay,
#: the middle overs and the death overs.
PHASES = (("powerplay", 1, 6), ("middle", 7, 15), ("death", 16, 20))

#: Relative-error parameter of the distinct-player sketch (2^14 registers, about 0.8%).
PLAYER_SKETCH_LG_K = 14


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def _with_season(per_match: DataFrame, t: Tables) -> DataFrame:
    """Attach the season of the first-stored sheet; matches without a sheet drop out."""
    seasons = season_lookup(t)
    return per_match.join(seasons, per_match["match_id"] == seasons["id"], "inner").drop("id")


def team_season_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, balls, wickets and matches per batting side and season."""
    t = Tables(spark, data_dir)
    per_match = t.deliveries.groupBy("match_id", "batting_team").agg(
        F.sum("total_runs").alias("runs"),
        F.count(F.lit(1)).alias("balls"),
        F.count("player_dismissed").alias("wickets"),
    )
    return _with_season(per_match, t).groupBy("batting_team", "season").agg(
        F.coalesce(F.sum("runs"), F.lit(0)).cast("long").alias("runs"),
        F.sum("balls").alias("balls"),
        F.sum("wickets").alias("wickets"),
        F.count(F.lit(1)).alias("matches"),
    )


def batsman_season_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs off the bat, balls faced (wides excluded) and dismissals per batsman and season."""
    t = Tables(spark, data_dir)
    per_match = (
        t.deliveries.where(F.col("batsman").isNotNull())
        .groupBy("match_id", "batsman")
        .agg(
            F.sum("batsman_runs").alias("runs"),
            F.count_if(_zero("wide_runs") == 0).alias("balls_faced"),
            F.count_if(F.col("player_dismissed") == F.col("batsman")).alias("dismissals"),
        )
    )
    return _with_season(per_match, t).groupBy("batsman", "season").agg(
        F.coalesce(F.sum("runs"), F.lit(0)).cast("long").alias("runs"),
        F.sum("balls_faced").alias("balls_faced"),
        F.sum("dismissals").alias("dismissals"),
    )


def bowler_season_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs conceded (bat runs, wides, no-balls), legal balls, wickets (run-outs not
    credited) and economy per bowler and season."""
    t = Tables(spark, data_dir)
    conceded = _zero("batsman_runs") + _zero("wide_runs") + _zero("noball_runs")
    legal = (_zero("wide_runs") == 0) & (_zero("noball_runs") == 0)
    wicket = F.col("player_dismissed").isNotNull() & ~F.col("dismissal_kind").eqNullSafe(F.lit("run out"))
    per_match = (
        t.deliveries.where(F.col("bowler").isNotNull())
        .groupBy("match_id", "bowler")
        .agg(F.sum(conceded).alias("conceded"), F.count_if(legal).alias("legal_balls"), F.count_if(wicket).alias("wickets"))
    )
    season = _with_season(per_match, t).groupBy("bowler", "season").agg(
        F.sum("conceded").cast("long").alias("conceded"),
        F.sum("legal_balls").alias("legal_balls"),
        F.sum("wickets").alias("wickets"),
    )
    economy = F.when(F.col("legal_balls") > 0, F.col("conceded") * 6 / F.col("legal_balls"))
    return season.withColumn("economy", economy.cast("double"))


def distinct_players_per_season_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balls and approximate distinct players (batsmen, non-strikers, bowlers) per season.

    Each match keeps a HyperLogLog sketch of its players; sketches of a season are
    merged, so the cost is one small sketch per match whatever the number of balls.
    """
    t = Tables(spark, data_dir)
    balls = t.deliveries.groupBy("match_id").agg(F.count(F.lit(1)).alias("balls"))
    players = (
        t.deliveries.select("match_id", F.explode(F.array("batsman", "non_striker", "bowler")).alias("player"))
        .where(F.col("player").isNotNull())
        .groupBy("match_id")
        .agg(F.hll_sketch_agg("player", PLAYER_SKETCH_LG_K).alias("sketch"))
    )
    per_match = balls.join(players, "match_id", "left")
    return _with_season(per_match, t).groupBy("season").agg(
        F.sum("balls").alias("balls"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)), F.lit(0)).alias("players"),
    )


def run_rule_failures(deliveries: DataFrame) -> DataFrame:
    """One row per ball and failing run rule: extras must equal the sum of the five extra
    kinds, and total runs must equal bat runs plus extras.  A rule with a null operand is
    reported as ``missing_*`` instead of checked."""
    extras_parts = ["wide_runs", "bye_runs", "legbye_runs", "noball_runs", "penalty_runs"]
    extras_sum = sum((F.col(c) for c in extras_parts[1:]), F.col(extras_parts[0]))
    extras_known = F.col("extra_runs").isNotNull() & extras_sum.isNotNull()
    total_known = F.col("total_runs").isNotNull() & F.col("batsman_runs").isNotNull() & F.col("extra_runs").isNotNull()
    extras_reason = F.when(~extras_known, F.lit("missing_extras")).when(
        F.col("extra_runs") != extras_sum, F.lit("extras_mismatch")
    )
    total_reason = F.when(~total_known, F.lit("missing_total")).when(
        F.col("total_runs") != F.col("batsman_runs") + F.col("extra_runs"), F.lit("total_mismatch")
    )
    return deliveries.select(
        "match_id", "inning", "over", "ball", "ingested_at", "total_runs",
        F.explode(F.array_compact(F.array(extras_reason, total_reason))).alias("reason"),
    )


def deliveries_run_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balls whose run columns disagree, written to a quarantine table."""
    flagged = run_rule_failures(Tables(spark, data_dir).deliveries)
    return write_side_table(flagged, f"{run_dir(spark, 'run_consistency')}/quarantine")


def split_orphans(deliveries: DataFrame, fixtures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, held)``: balls whose match has a sheet, and balls without one (null match
    id included).  Sheet ids are broadcast after a size check, else shuffled."""
    ids = fixtures.select(F.col("id").alias("_id")).distinct()
    ids = broadcast_if_small(ids)
    kept = deliveries.join(ids, deliveries["match_id"] == ids["_id"], "left_semi")
    held = deliveries.join(ids, deliveries["match_id"] == ids["_id"], "left_anti")
    return kept, held


def release_orphans(held: DataFrame, fixtures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(released, still_held)``: held balls whose match sheet has since arrived, and
    the rest."""
    return split_orphans(held, fixtures)


ORPHAN_COLUMNS = ["match_id", "inning", "over", "ball", "total_runs", "ingested_at"]


def orphan_deliveries_quarantine(spark: SparkSession, data_dir: str, held_path: str | None = None) -> DataFrame:
    """Balls whose match id has no match sheet, written to their own table (``held_path``, or a
    fresh one in the shared folder).  When new sheets arrive, :func:`release_orphans` parts that
    table into balls that can go on and balls that stay."""
    t = Tables(spark, data_dir)
    _, held = split_orphans(t.deliveries, t.fixtures)
    stored = write_side_table(held, held_path or f"{run_dir(spark, 'orphan_deliveries')}/held")
    return stored.select(*ORPHAN_COLUMNS)


#: A ball is late when it arrives more than this many days after its match day.
LATE_AFTER_DAYS = 1


def late_deliveries_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dated match with late balls: all balls, late balls and the longest delay in
    days between the match day and the UTC day a ball arrived."""
    t = Tables(spark, data_dir)
    per_day = t.deliveries.groupBy("match_id", utc_date("ingested_at").alias("arrived")).agg(
        F.count(F.lit(1)).alias("n")
    )
    days = first_stored_fixtures(t.fixtures_with_position).select(
        F.col("id"), parse_mixed_dates("date").alias("match_date")
    ).where(F.col("match_date").isNotNull())
    j = per_day.join(days, per_day["match_id"] == days["id"], "inner")
    delay = F.datediff("arrived", "match_date")
    report = j.groupBy("match_id", "match_date").agg(
        F.sum("n").alias("balls"),
        F.sum(F.when(delay > LATE_AFTER_DAYS, F.col("n")).otherwise(0)).alias("late_balls"),
        F.max(delay).alias("max_delay_days"),
    )
    return report.where(F.col("late_balls") > 0)


def _phase(over: Column) -> Column:
    phase = F.lit(None).cast("string")
    for name, first, last in reversed(PHASES):
        phase = F.when(over.between(first, last), F.lit(name)).otherwise(phase)
    return phase


def phase_scoring_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, legal balls, wickets and run rate per canonical ground, season and scoring
    phase (powerplay, middle, death overs).

    Only regulation balls count: innings 1 and 2, not flagged as a super over, over 1 to
    20; resent balls are counted once.  Ground and season come from the match's
    first-stored sheet; balls of matches without a sheet drop out.  The run rate is runs
    per six legal balls, null without legal balls.  Balls are reduced to one row per
    match and phase before meeting the sheets.
    """
    t = Tables(spark, data_dir)
    used = ["match_id", "inning", "over", "is_super_over", "wide_runs", "noball_runs", "total_runs", "player_dismissed"]
    balls = balls_sent_once(t.deliveries.select(*DELIVERY_COLUMNS), used)
    regulation = F.col("inning").isin(1, 2) & ~F.coalesce(F.col("is_super_over"), F.lit(0)).eqNullSafe(F.lit(1))
    legal = (_zero("wide_runs") == 0) & (_zero("noball_runs") == 0)
    per_match = (
        balls.where(regulation & F.col("over").between(1, 20))
        .withColumn("phase", _phase(F.col("over")))
        .groupBy("match_id", "phase")
        .agg(
            F.sum(_zero("total_runs")).alias("runs"),
            F.count(F.lit(1)).alias("balls"),
            F.count_if(legal).alias("legal_balls"),
            F.count("player_dismissed").alias("wickets"),
        )
    )
    sheets = first_stored_fixtures(t.fixtures_with_position.select("id", "season", "venue", *POSITION_COLUMNS))
    sheets = with_canonical_venue(sheets, t.venue_aliases)
    joined = per_match.join(sheets, per_match["match_id"] == sheets["id"], "inner")
    out = joined.groupBy("venue", "season", "phase").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("balls").alias("balls"),
        F.sum("legal_balls").alias("legal_balls"),
        F.sum("runs").cast("long").alias("runs"),
        F.sum("wickets").alias("wickets"),
    )
    rate = F.when(F.col("legal_balls") > 0, F.col("runs") * 6 / F.col("legal_balls"))
    return out.withColumn("run_rate", rate.cast("double"))


def partnership_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and balls per batting partnership and innings: the two batters at the crease
    (striker and non-striker, either way round, named in code-point order), over the
    feed with resent balls counted once.  Balls with a null match, innings or batter are
    left out; null runs count as 0.  Grouped by match, innings and pair, so a long
    match spreads over many groups."""
    used = ["match_id", "inning", "batsman", "non_striker", "total_runs"]
    balls = balls_sent_once(Tables(spark, data_dir).deliveries.select(*DELIVERY_COLUMNS), used)
    pair = [F.least("batsman", "non_striker").alias("batter_a"), F.greatest("batsman", "non_striker").alias("batter_b")]
    keyed = balls.where(all_not_null(["match_id", "inning", "batsman", "non_striker"])).select(
        "match_id", "inning", *pair, _zero("total_runs").alias("runs")
    )
    return keyed.groupBy("match_id", "inning", "batter_a", "batter_b").agg(
        F.sum("runs").cast("long").alias("runs"),
        F.count(F.lit(1)).alias("balls"),
    )
