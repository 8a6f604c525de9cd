"""Streaming jobs survive a stop and restart: the keyed table after a restart over more
files equals the batch result over all rows, with nothing lost or counted twice."""

import datetime as dt

from pyspark.sql import functions as F

from crease.plans.common import Tables
from crease.streaming import feed


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _write_parts(df, folder, parts, column):
    """Write ``df`` as ``parts`` Parquet files into ``folder``, split by a hash of ``column``."""
    bucket = F.pmod(F.xxhash64(column), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.mode("append").parquet(str(folder))


def test_innings_totals_resume_after_restart(spark, small_dir, tmp_path):
    balls = Tables(spark, small_dir).deliveries
    src = tmp_path / "feed"
    first, rest = balls.randomSplit([0.5, 0.5], seed=7)
    first, rest = first.cache(), rest.cache()
    _write_parts(first, src, 3, "ingested_at")
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")

    def run():
        source = spark.readStream.schema(balls.schema).option("maxFilesPerTrigger", 1).parquet(str(src))
        query = feed.run_innings_scores(source, table, checkpoint)
        query.awaitTermination()
        assert query.exception() is None

    run()
    partial = feed.innings_scores_table(spark, table)
    assert _sorted(partial) == _sorted(feed.innings_totals(first))
    _write_parts(rest, src, 2, "ingested_at")
    run()
    run()  # a restart with no new files changes nothing
    assert _sorted(feed.innings_scores_table(spark, table)) == _sorted(feed.innings_totals(balls))


def test_fixture_upsert_ignores_an_older_issue_arriving_late(spark, tmp_path):
    cols = feed.UPSERT_COLUMNS
    schema = (
        "id long, updated_at timestamp, season int, date string, venue string, winner string, "
        "win_by_runs int, win_by_wickets int, result string"
    )
    t0 = dt.datetime(2024, 5, 1)
    # Made-up match sheets for the test.
    newer = [(1, t0 + dt.timedelta(hours=2), 2024, "01/05/2024", "Ground A", "Team X", 10, 0, "normal")]
    older = [(1, t0, 2024, "01/05/2024", "Ground A", "Team Y", 0, 3, "normal"), (2, t0, 2024, "02/05/2024", None, None, None, None, "no result")]
    src = tmp_path / "sheets"
    spark.createDataFrame(newer, schema).write.mode("append").parquet(str(src))
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")

    def run():
        source = spark.readStream.schema(schema).parquet(str(src))
        query = feed.run_fixtures_upsert(source, table, checkpoint)
        query.awaitTermination()

    run()
    spark.createDataFrame(older, schema).write.mode("append").parquet(str(src))
    run()
    got = {r.id: r for r in feed.fixtures_table(spark, table, schema).collect()}
    assert got[1].winner == "Team X"
    assert got[2].result == "no result"
    assert list(got[1].asDict()) == cols


def test_dedup_keeps_the_first_arrival_of_a_late_resend(spark, small_dir, tmp_path):
    balls = Tables(spark, small_dir).deliveries
    resend = balls.withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 3 DAYS"))
    src = tmp_path / "feed"
    balls.write.mode("append").parquet(str(src))
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    for _ in range(2):
        query = feed.run_deliveries_dedup(spark.readStream.schema(balls.schema).parquet(str(src)), table, checkpoint)
        query.awaitTermination()
        resend.write.mode("append").parquet(str(src))
    got = feed.dedup_table(spark, table, balls.select(*feed.DELIVERY_COLUMNS).schema)
    assert _sorted(got) == _sorted(feed.first_arrivals(balls.unionByName(resend)).select(*feed.DELIVERY_COLUMNS))
    assert got.count() == balls.select(*feed.BALL_KEY).distinct().count()
    # Later resends are not appended again; an earlier arrival is.
    assert spark.read.parquet(f"{table}/rows").count() == got.count()
    one = balls.limit(1).withColumn("ingested_at", F.lit(dt.datetime(2001, 2, 3)))
    one.write.mode("append").parquet(str(src))
    feed.run_deliveries_dedup(spark.readStream.schema(balls.schema).parquet(str(src)), table, checkpoint).awaitTermination()
    again = feed.dedup_table(spark, table, got.schema)
    assert again.count() == got.count() and again.where("year(ingested_at) = 2001").count() == 1
    assert spark.read.parquet(f"{table}/rows").count() == got.count() + 1
