"""Structured Streaming jobs over the arriving feeds.

Every job reads a folder of Parquet files as a stream, keeps running results in Spark's
checkpointed state store (stateful aggregation; the ball-by-ball deduplication asks its own
table instead) and merges each micro-batch into a keyed Parquet table
(:mod:`crease.streaming.keyed_table`).  Stopping a query and
starting it again with the same checkpoint folder resumes from the recorded offsets and
state, so no row is lost or counted twice, and the final table equals the batch result
however the input was split into files and batches.

``run_*`` functions start a query; the ``(spark, data_dir)`` jobs run one to completion
over a table folder and return the resulting table.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crease.functions.weather import OK_STATUS, hourly_metrics
from crease.plans.common import DELIVERY_COLUMNS
from crease.plans.innings import dedup_resent_balls
from crease.sources.tables import read_table, run_dir, table_path
from crease.streaming.keyed_table import merge_batch, put_rows, read_current


def stream_source(spark: SparkSession, data_dir: str, name: str, *, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet table ``name`` of ``data_dir``.  Files already present form the
    first batches; files added later are picked up as they arrive.  ``files_per_batch``
    bounds the files read per micro-batch."""
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _start(updates: DataFrame, table: str, keys: Sequence[str], checkpoint: str, *, available_now: bool) -> StreamingQuery:
    return _start_with(merge_batch(table, keys), updates, checkpoint, available_now=available_now)


def _start_with(put: Callable[[DataFrame, int], None], updates: DataFrame, checkpoint: str, *, available_now: bool) -> StreamingQuery:
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(put)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---- the stateful transformations -------------------------------------------------------


def innings_totals(balls: DataFrame) -> DataFrame:
    """Running totals per innings: score (0 when all runs are null), balls and the last
    arrival time."""
    return (
        balls.where(F.col("match_id").isNotNull() & F.col("inning").isNotNull())
        .groupBy("match_id", "inning")
        .agg(
            F.coalesce(F.sum("total_runs"), F.lit(0)).cast("long").alias("inning_score"),
            F.count(F.lit(1)).alias("balls"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


BALL_KEY = [c for c in DELIVERY_COLUMNS if c != "ingested_at"]


def first_arrivals(balls: DataFrame) -> DataFrame:
    """One row per ball (all columns but ``ingested_at`` equal, null equal to null) with
    its earliest arrival."""
    return dedup_resent_balls(balls.select(*DELIVERY_COLUMNS))


def append_new_balls(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends the balls which the table does not have yet, or
    has with a later arrival.  The table itself tells which those are, so no state has to hold
    every ball, however late a resend comes.  Only matches in the batch's range are read."""

    def append(batch: DataFrame, batch_id: int) -> None:
        found = first_arrivals(batch)
        stored = read_current(batch.sparkSession, table, before=batch_id)
        if stored is not None:
            least, most = batch.agg(F.min("match_id"), F.max("match_id")).first()
            stored = stored.where(F.col("match_id").isNull() | F.col("match_id").between(least, most)).alias("stored")
            same = [F.col(f"found.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in BALL_KEY]
            earlier = F.coalesce(F.col("found.ingested_at") < F.col("stored.ingested_at"), F.lit(False))
            found = found.alias("found").join(stored, reduce(and_, same) & ~earlier, "left_anti")
        put_rows(table, BALL_KEY, found, batch_id)

    return append


def latest_sheets(sheets: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per match id, the sheet with the greatest ``updated_at`` seen so far; an older
    re-issue arriving later never replaces it."""
    others = [c for c in cols if c != "id"]
    picked = sheets.groupBy("id").agg(F.max_by(F.struct(*others), F.col("updated_at")).alias("_s"))
    return picked.select("id", *[F.col("_s").getField(c).alias(c) for c in others])


def reply_state(replies: DataFrame) -> DataFrame:
    """Per match: the latest successful reply seen so far and the number of failures."""
    ok = F.col("http_status") == OK_STATUS
    return replies.groupBy("match_id").agg(
        F.max_by(F.when(ok, F.struct("fetched_at", "body")), F.when(ok, F.col("fetched_at"))).alias("_r"),
        F.count_if(~ok).alias("failures"),
    )


def hourly_volume_parts(balls: DataFrame) -> DataFrame:
    """Per arrival hour and match: balls and runs.  Hours are tumbling UTC windows on
    ``ingested_at``; with no watermark, a late ball still counts in its hour."""
    w = F.window("ingested_at", "1 hour")
    return balls.groupBy(w.start.alias("window_start"), "match_id").agg(
        F.count(F.lit(1)).alias("balls"), F.coalesce(F.sum("total_runs"), F.lit(0)).cast("long").alias("runs")
    )


def innings_progress(balls: DataFrame) -> DataFrame:
    """Latest (over, ball) position, wickets, runs and super-over flag per innings."""
    pos = F.when(F.col("over").isNotNull() & F.col("ball").isNotNull(), F.struct("over", "ball"))
    return (
        balls.where(F.col("match_id").isNotNull() & F.col("inning").isNotNull())
        .groupBy("match_id", "inning")
        .agg(
            F.max(pos).alias("_last"),
            F.count("player_dismissed").alias("wickets"),
            F.coalesce(F.sum("total_runs"), F.lit(0)).cast("long").alias("runs"),
            F.coalesce(F.max(F.col("is_super_over") == 1), F.lit(False)).alias("super_over"),
        )
    )


# ---- starting queries ---------------------------------------------------------------------


def run_innings_scores(source: DataFrame, table: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    return _start(innings_totals(source), table, ["match_id", "inning"], checkpoint, available_now=available_now)


def run_deliveries_dedup(source: DataFrame, table: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    return _start_with(append_new_balls(table), source, checkpoint, available_now=available_now)


UPSERT_COLUMNS = ["id", "updated_at", "season", "date", "venue", "winner", "win_by_runs", "win_by_wickets", "result"]


def run_fixtures_upsert(source: DataFrame, table: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    return _start(latest_sheets(source, UPSERT_COLUMNS), table, ["id"], checkpoint, available_now=available_now)


def run_weather_replies(source: DataFrame, table: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    return _start(reply_state(source), table, ["match_id"], checkpoint, available_now=available_now)


def run_feed_volume(source: DataFrame, table: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    return _start(hourly_volume_parts(source), table, ["window_start", "match_id"], checkpoint, available_now=available_now)


def run_innings_progress(source: DataFrame, table: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    return _start(innings_progress(source), table, ["match_id", "inning"], checkpoint, available_now=available_now)


# ---- reading the current tables ------------------------------------------------------------


def _current(spark: SparkSession, table: str, schema) -> DataFrame:
    stored = read_current(spark, table)
    return stored if stored is not None else spark.createDataFrame([], schema)


def innings_scores_table(spark: SparkSession, table: str) -> DataFrame:
    return _current(spark, table, "match_id long, inning int, inning_score long, balls long, last_ingested_at timestamp")


def dedup_table(spark: SparkSession, table: str, schema) -> DataFrame:
    return _current(spark, table, schema).select(*DELIVERY_COLUMNS)


def fixtures_table(spark: SparkSession, table: str, schema) -> DataFrame:
    return _current(spark, table, schema).select(*UPSERT_COLUMNS)


def weather_table(spark: SparkSession, table: str) -> DataFrame:
    stored = _current(spark, table, "match_id long, _r struct<fetched_at: timestamp, body: string>, failures long")
    latest = stored.where(F.col("_r").isNotNull())
    return latest.select("match_id", F.col("_r.fetched_at").alias("fetched_at"), *hourly_metrics(F.col("_r.body")), "failures")


def feed_volume_table(spark: SparkSession, table: str) -> DataFrame:
    parts = _current(spark, table, "window_start timestamp, match_id long, balls long, runs long")
    return parts.groupBy("window_start").agg(
        F.sum("balls").alias("balls"), F.count("match_id").alias("matches"), F.sum("runs").cast("long").alias("runs")
    )


def progress_table(spark: SparkSession, table: str) -> DataFrame:
    stored = _current(
        spark, table,
        "match_id long, inning int, _last struct<over: int, ball: int>, wickets long, runs long, super_over boolean",
    )
    return stored.select(
        "match_id", "inning", F.col("_last.over").alias("last_over"), F.col("_last.ball").alias("last_ball"),
        "wickets", "runs", "super_over",
    )


# ---- jobs over a table folder -------------------------------------------------------------


def _run_to_end(spark: SparkSession, data_dir: str, name: str, job: str, start) -> str:
    out = run_dir(spark, job)
    table = f"{out}/table"
    query = start(stream_source(spark, data_dir, name), table, f"{out}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return table


def stream_innings_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running innings totals kept by a streaming query over the ball feed."""
    return innings_scores_table(spark, _run_to_end(spark, data_dir, "deliveries", "stream_innings_scores", run_innings_scores))


def stream_deliveries_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live ball feed with resends dropped, each ball at its first arrival."""
    schema = read_table(spark, data_dir, "deliveries").select(*DELIVERY_COLUMNS).schema
    table = _run_to_end(spark, data_dir, "deliveries", "stream_deliveries_dedup", run_deliveries_dedup)
    return dedup_table(spark, table, schema)


def stream_fixtures_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current match sheet per id, maintained from a stream of (re-)issued sheets."""
    table = _run_to_end(spark, data_dir, "fixtures", "stream_fixtures_upsert", run_fixtures_upsert)
    return fixtures_table(
        spark, table,
        "id long, updated_at timestamp, season int, date string, venue string, winner string, win_by_runs int, "
        "win_by_wickets int, result string",
    )


def stream_weather_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current match-day weather per match, folded from arriving lookup replies."""
    return weather_table(spark, _run_to_end(spark, data_dir, "weather_responses", "stream_weather_replies", run_weather_replies))


def feed_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balls, matches and runs per arrival hour of the ball feed."""
    return feed_volume_table(spark, _run_to_end(spark, data_dir, "deliveries", "feed_volume_by_hour", run_feed_volume))


def innings_feed_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known position, wickets and runs of every innings in the live feed."""
    return progress_table(spark, _run_to_end(spark, data_dir, "deliveries", "innings_feed_progress", run_innings_progress))

