"""How well sides and players score: recent form of both sides of an innings, and runs per
ball adjusted for the opposition and the ground."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.operators.relational import all_not_null, broadcast_if_small, group_sum, top_k_per_group
from crease.operators.temporal import group_running_count
from crease.plans.common import Tables, first_stored_fixtures, with_canonical_venue, with_match_date
from crease.sources.tables import POSITION_COLUMNS, cut_lineage

#: Innings that count towards a side's form.
FORM_INNINGS = 5


def innings_with_sides(t: Tables) -> DataFrame:
    """Innings scores with the match day and the side named on most balls as batting and as
    bowling (the first by code point on a tie)."""
    keys = ["match_id", "inning"]
    balls = t.deliveries.where(all_not_null(keys)).groupBy(*keys, "batting_team", "bowling_team")
    balls = cut_lineage(balls.agg(F.count(F.lit(1)).alias("balls"), F.sum("total_runs").alias("runs")), "sides")
    innings = group_sum(balls, keys, "runs", "inning_score")
    for side in ("batting_team", "bowling_team"):
        named = balls.where(F.col(side).isNotNull()).groupBy(*keys, side).agg(F.sum("balls").alias("balls"))
        most = named.groupBy(*keys).agg(F.min_by(side, F.struct(-F.col("balls"), side)).alias(side))
        innings = innings.join(most, keys, "left")
    sheets = first_stored_fixtures(t.fixtures_with_position.select("id", "date", *POSITION_COLUMNS))
    return innings.join(with_match_date(sheets), F.col("match_id") == F.col("id"))


def with_form(innings: DataFrame, side: str, out: str) -> DataFrame:
    """Add the mean score of the last five innings of ``side`` before the match day.

    Only regular innings (1 and 2) count, none of the same day.  At most five innings of each
    side and day are kept before days are put in order, so a side with very many innings
    leaves no more rows to one task than there are days.  Pass a stored table.
    """
    counts = F.col("inning").isin(1, 2)
    latest = [counts.desc(), F.col("id").desc(), F.col("inning").desc()]
    played = top_k_per_group(innings.where(all_not_null([side, "match_date"])), [side, "match_date"], latest, FORM_INNINGS, "_rank")
    scores = F.sort_array(F.collect_list(F.when(counts, F.struct("_rank", "inning_score"))))
    days = played.groupBy(side, "match_date").agg(scores["inning_score"].alias("_scores"))
    # A day's number is how many days with scores came before it: the last five of those are enough.
    earlier = Window.partitionBy(side).orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_day", F.coalesce(F.count_if(F.size("_scores") > 0).over(earlier), F.lit(0)))
    last_days = Window.partitionBy(side).orderBy("_day").rangeBetween(-FORM_INNINGS, -1)
    last = F.slice(F.flatten(F.reverse(F.collect_list("_scores").over(last_days))), 1, FORM_INNINGS)
    days = days.withColumn("_last", last)
    total = F.aggregate("_last", F.lit(0).cast("long"), lambda a, x: a + x)
    form = F.when(F.size("_last") > 0, total / F.size("_last")).alias(out)
    return innings.join(days.select(side, "match_date", form), [side, "match_date"], "left")


def team_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent scoring form of both sides of every innings, as known before its match day: the
    mean score of the last five innings that the batting side batted and the bowling side bowled."""
    innings = cut_lineage(innings_with_sides(Tables(spark, data_dir)), "innings")
    innings = with_form(with_form(innings, "batting_team", "batting_form"), "bowling_team", "bowling_form")
    return innings.select("id", "inning", "match_date", "batting_team", "bowling_team", "inning_score", "batting_form", "bowling_form")


#: Players and grounds met on every ball.
ROLES = ("batsman", "bowler", "ground")
#: How strongly effects are drawn to zero: the weight of their squares beside those of the errors.
SHRINKAGE = 100.0


def adjusted_strength(balls: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """Runs per ball of every batsman, bowler and ground, plain and adjusted for the others met.

    ``balls`` has ``batsman``, ``bowler``, ``ground`` and ``total_runs``, none of them null.  A
    ridge regression gives each name one effect on the runs of a ball.  It works on one weighted
    row for each combination that met, which has the same solution as all balls.
    """
    met = balls.groupBy(*ROLES).agg(F.count(F.lit(1)).alias("balls"), F.sum("total_runs").alias("runs"))
    met = cut_lineage(met, "met")
    n, runs = met.agg(F.sum("balls"), F.sum("runs")).first()
    mean = runs / n if n else 0.0
    names = met.select("balls", "runs", F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("name")) for r in ROLES])).alias("_"))
    names = names.groupBy("_.role", "_.name").agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs"))
    names = cut_lineage(group_running_count(names, ["role"], ["name"], "number"), "names")
    effects = []
    if n:
        rows = met
        for r in ROLES:
            number = names.where(F.col("role") == r).select(F.col("name").alias(r), (F.col("number") - 1).cast("double").alias(f"_{r}"))
            rows = rows.join(broadcast_if_small(number), r)
        encoder = OneHotEncoder(inputCols=[f"_{r}" for r in ROLES], outputCols=[f"_is_{r}" for r in ROLES], dropLast=False)
        rows = encoder.fit(rows).transform(rows)
        rows = VectorAssembler(inputCols=encoder.getOutputCols(), outputCol="features").transform(rows)
        rows = rows.select("features", (F.col("runs") / F.col("balls") - mean).alias("label"), F.col("balls").cast("double").alias("weight"))
        sizes = dict(names.groupBy("role").count().collect())
        # The regression gives no effect to a column that never changes, such as an only ground.
        # A row without names changes every column and adds no error.
        nobody = (SparseVector(sum(sizes.values()), {}), 0.0, 1.0)
        rows = rows.union(balls.sparkSession.createDataFrame([nobody], rows.schema))
        # The regression divides its penalty by the weighted deviation of the labels.
        spread = rows.select(Summarizer.metrics("std").summary(array_to_vector(F.array("label")), F.col("weight")).alias("_")).first()[0]["std"][0]
        ridge = LinearRegression(
            weightCol="weight", regParam=shrinkage / (n + 1) * float(spread), fitIntercept=False, standardization=False, solver="l-bfgs", maxIter=1000, tol=1e-7
        )
        found = iter(ridge.fit(rows).coefficients.toArray().tolist())
        effects = [(r, k + 1, next(found)) for r in ROLES for k in range(sizes[r])]
    effects = balls.sparkSession.createDataFrame(effects, "role string, number long, effect double")
    return names.join(effects, ["role", "number"]).select(
        "role", "name", "balls", (F.col("runs") / F.col("balls")).alias("runs_per_ball"), (F.col("effect") + mean).alias("adjusted_runs_per_ball")
    )


def adjusted_scoring_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batsmen, bowlers and grounds rated over the whole ball feed, each adjusted for the others
    it met.  Balls without a named batsman, bowler or ground or without runs are left out."""
    t = Tables(spark, data_dir)
    sheets = first_stored_fixtures(t.fixtures_with_position.select("id", "venue", *POSITION_COLUMNS))
    grounds = with_canonical_venue(sheets, t.venue_aliases).select("id", F.col("venue").alias("ground"))
    balls = t.deliveries.select("match_id", "batsman", "bowler", "total_runs")
    balls = balls.join(broadcast_if_small(grounds), F.col("match_id") == F.col("id"))
    return adjusted_strength(balls.where(all_not_null([*ROLES, "total_runs"])).select(*ROLES, "total_runs"))
