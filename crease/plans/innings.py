"""Innings-level jobs over the ball-by-ball feed: scores, match attachment, venue usage
and scoring summaries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.relational import all_not_null, top_k_per_group
from crease.operators.temporal import days_since_previous, group_running_count, with_global_position
from crease.plans.common import (
    DELIVERY_COLUMNS,
    Tables,
    TablesBefore,
    innings_with_fixture,
    latest_fixtures,
    score_innings,
    with_canonical_venue,
    with_match_date,
)
from crease.sources.tables import POSITION_COLUMNS, cut_lineage

#: Default gap, in days, for an innings with no earlier innings at its venue.
NO_PREVIOUS_MATCH_DAYS = 365


def innings_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per innings, summed over every ball of the feed (repeats, late and orphan
    balls included)."""
    return score_innings(Tables(spark, data_dir).deliveries)


#: Balls are grouped in parts of about so many rows.  With more than 200 parts, Spark would hold
#: the rows of a task in memory to sort them by part.
GROUPED_ROWS, MAX_PARTS = 100_000, 200


def dedup_resent_balls(deliveries: DataFrame) -> DataFrame:
    """Collapse balls that the feed sent more than once: rows equal in every column but
    ``ingested_at`` (null equal to null) become one row with the earliest arrival.

    Few balls are resent, so grouping them before the shuffle would only fill memory.  They are
    dealt out first, into parts that follow from their number."""
    keys = [c for c in deliveries.columns if c != "ingested_at"]
    parts = min(MAX_PARTS, deliveries.count() // GROUPED_ROWS + 1)
    first = deliveries.repartition(parts, *keys).groupBy(*keys).agg(F.min("ingested_at").alias("ingested_at"))
    return first.select(*deliveries.columns)


def balls_sent_once(deliveries: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every ball, counting balls that the feed sent more than once only once.

    Balls are told apart by a SHA-256 digest of all they hold but ``ingested_at``, so only the
    digest and ``columns`` are dealt out and grouped."""
    whole = F.to_json(F.struct(*[c for c in deliveries.columns if c != "ingested_at"]))
    balls = deliveries.select(*columns, F.unhex(F.sha2(whole, 256)).alias("_ball"))
    parts = min(MAX_PARTS, deliveries.count() // GROUPED_ROWS + 1)
    return balls.repartition(parts, "_ball").distinct().drop("_ball")


def deliveries_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ball feed with resent balls removed, keeping each ball's earliest arrival."""
    return dedup_resent_balls(Tables(spark, data_dir).deliveries.select(*DELIVERY_COLUMNS))


def innings_scores_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Innings scores and ball counts after removing resent balls."""
    balls = balls_sent_once(Tables(spark, data_dir).deliveries.select(*DELIVERY_COLUMNS), ["match_id", "inning", "total_runs"])
    return (
        balls.where(all_not_null(["match_id", "inning"]))
        .groupBy("match_id", "inning")
        .agg(
            F.coalesce(F.sum("total_runs"), F.lit(0)).cast("long").alias("inning_score"),
            F.count(F.lit(1)).alias("balls"),
        )
    )


def innings_with_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each innings score beside its match sheet (the first stored sheet of a repeated id)."""
    cols = ["season", "date", "venue", "team1", "team2", "toss_winner", "toss_decision", "winner", "city"]
    return innings_with_fixture(Tables(spark, data_dir), cols)


def venue_usage(innings: DataFrame, tiebreak: list[str]) -> DataFrame:
    """Add ``days_since_last`` and ``matches_this_season`` to innings rows carrying
    ``venue``, ``season`` and ``match_date``.  The rows are read three times (rows,
    per-day gaps, per-day counts), so pass a materialised input.

    Within a venue, rows are ordered by match day (undated last) and then ``tiebreak``.
    The features count innings, not matches, so a match's second innings has a gap of 0
    and raises the season count again -- the feature build's definition.
    """
    out = days_since_previous(innings, ["venue"], "match_date", tiebreak, "days_since_last", NO_PREVIOUS_MATCH_DAYS)
    return group_running_count(out, ["season", "venue"], ["match_date", *tiebreak], "matches_this_season")


USAGE_COLUMNS = ["id", "inning", "venue", "season", "match_date", "inning_score", "days_since_last", "matches_this_season"]


def usage_as_typed(t: Tables) -> DataFrame:
    """Innings venue usage by the venue text as typed (see :func:`innings_venue_usage`)."""
    innings = with_match_date(innings_with_fixture(t, ["season", "date", "venue"], keep_position=True))
    return venue_usage(cut_lineage(innings), [*POSITION_COLUMNS, "inning"]).select(*USAGE_COLUMNS)


def innings_venue_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Innings venue usage by the venue text as typed; same-day ties follow the sheet's
    position in its file, then the innings number."""
    return usage_as_typed(Tables(spark, data_dir))


#: Values whose change between two builds is reported.
COMPARED_COLUMNS = ["venue", "season", "match_date", "inning_score", "days_since_last", "matches_this_season"]


def feature_rebuild_changes(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2023, 6, 1, tzinfo=timezone.utc)
) -> DataFrame:
    """Innings that late balls and re-issued match sheets added or changed since an earlier
    build, to review before a model is trained again.

    The earlier build sees the balls that had arrived and the sheets that had been issued
    before ``since``.  ``changed_columns`` names the values that differ, null equal to null.
    """
    old = usage_as_typed(TablesBefore(spark, data_dir, since))
    old = old.select(*[F.col(c).alias(f"old_{c}") for c in USAGE_COLUMNS])
    new = usage_as_typed(Tables(spark, data_dir))
    both = new.join(old, (F.col("id") == F.col("old_id")) & (F.col("inning") == F.col("old_inning")), "left")
    added = F.col("old_id").isNull()
    differs = [F.when(~added & ~F.col(c).eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in COMPARED_COLUMNS]
    both = both.withColumn("changed_columns", F.array_compact(F.array(*differs))).where(added | (F.size("changed_columns") > 0))
    values = [
        F.col(f"{prefix}{c}").alias(f"{name}_{c}")
        for c in ("inning_score", "days_since_last", "matches_this_season")
        for prefix, name in (("old_", "old"), ("", "new"))
    ]
    return both.select("id", "inning", F.when(added, "added").otherwise("changed").alias("change"), "changed_columns", *values)


def canonical_venue_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Innings venue usage after merging alias spellings, so every spelling of a ground
    shares one history; same-day ties follow match id, then innings number."""
    t = Tables(spark, data_dir)
    innings = innings_with_fixture(t, ["season", "date", "venue"])
    innings = with_match_date(with_canonical_venue(innings, t.venue_aliases))
    return venue_usage(cut_lineage(innings), ["id", "inning"]).select(*USAGE_COLUMNS)


def innings_ordered_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Innings in the feature build's sort order -- venue as typed, match day, match id,
    innings -- numbered 1..n."""
    t = Tables(spark, data_dir)
    innings = with_match_date(innings_with_fixture(t, ["date", "venue"])).select(
        "id", "inning", "venue", "match_date", "inning_score"
    )
    return with_global_position(innings, ["venue", "match_date", "id", "inning"], "position")


def innings_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Innings per ten-run score bucket and innings number."""
    innings = score_innings(Tables(spark, data_dir).deliveries)
    bucket = (F.floor(F.col("inning_score") / 10) * 10).cast("long")
    return innings.groupBy("inning", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("innings"))


def innings_per_match_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many matches have 0, 1, 2, ... recorded innings."""
    t = Tables(spark, data_dir)
    counts = (
        t.deliveries.where(F.col("inning").isNotNull())
        .groupBy("match_id")
        .agg(F.count_distinct("inning").alias("n"))
    )
    ids = t.fixtures.select("id").distinct()
    per_match = ids.join(counts, ids["id"] == counts["match_id"], "left").select(
        "id", F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("innings_count")
    )
    return per_match.groupBy("innings_count").agg(F.count(F.lit(1)).alias("matches"))


def top_innings_per_venue(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest innings scores at each canonical ground (ties by match id, then
    innings)."""
    t = Tables(spark, data_dir)
    innings = with_canonical_venue(innings_with_fixture(t, ["venue"]), t.venue_aliases).where(
        F.col("venue").isNotNull()
    )
    order = [F.col("inning_score").desc(), F.col("id").asc(), F.col("inning").asc()]
    top = top_k_per_group(innings, ["venue"], order, k, "rank")
    return top.select("venue", F.col("rank").cast("int"), "id", "inning", F.col("inning_score").alias("score"))


def venue_season_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Innings count, mean and best score per canonical ground and season."""
    t = Tables(spark, data_dir)
    innings = with_canonical_venue(innings_with_fixture(t, ["season", "venue"]), t.venue_aliases)
    return innings.groupBy("venue", "season").agg(
        F.count(F.lit(1)).alias("innings"),
        F.avg("inning_score").alias("mean_score"),
        F.max("inning_score").alias("max_score"),
    )


def innings_score_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile innings score per canonical ground.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the work is
    combined map-side; ``accuracy`` bounds the rank error at ``innings / accuracy``.
    """
    t = Tables(spark, data_dir)
    innings = with_canonical_venue(innings_with_fixture(t, ["venue"]), t.venue_aliases)
    q = F.percentile_approx("inning_score", [0.5, 0.9], accuracy)
    return innings.groupBy("venue").agg(F.count(F.lit(1)).alias("innings"), q.alias("_q")).select(
        "venue", "innings", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90")
    )


def result_margin_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches won by runs whose recorded margin differs from first-innings runs minus
    second-innings runs in the ball feed (latest sheet of each match)."""
    t = Tables(spark, data_dir)
    sheets = latest_fixtures(t.fixtures).where(
        (F.col("result") == "normal") & F.col("winner").isNotNull() & (F.col("win_by_runs") > 0)
    ).select("id", "win_by_runs")
    balls = t.deliveries.where(F.col("inning").isin(1, 2))
    totals = balls.groupBy("match_id").agg(
        F.sum(F.when(F.col("inning") == 1, F.col("total_runs"))).alias("_r1"),
        F.sum(F.when(F.col("inning") == 2, F.col("total_runs"))).alias("_r2"),
    )
    joined = sheets.join(totals, sheets["id"] == totals["match_id"], "left").select(
        "id",
        "win_by_runs",
        F.coalesce(F.col("_r1"), F.lit(0)).cast("long").alias("inning1_runs"),
        F.coalesce(F.col("_r2"), F.lit(0)).cast("long").alias("inning2_runs"),
    )
    return joined.where(F.col("inning1_runs") - F.col("inning2_runs") != F.col("win_by_runs"))
