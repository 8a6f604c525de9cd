"""Running counts and day gaps, with groups too large for one task."""

import datetime as dt
import random

import pytest
from crease.functions.dates import elapsed_days
from crease.operators.relational import drop_columns
from crease.operators.temporal import group_running_count
from pyspark.sql import functions as F


def test_running_count_of_a_group_over_many_partitions(spark):
    r = random.Random(1)
    days = [None, None, None, dt.date(2020, 1, 1), dt.date(2020, 1, 2)]
    rows = [(r.choice(["hot"] * 9 + ["b", None]), r.choice(days), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "ground string, day date, id int").repartition(7)
    found = group_running_count(df, ["ground"], ["day", "id"], "n")
    got = {x.id: x.n for x in found.collect()}
    counts, expected = {}, {}
    for ground, _, i in sorted(rows, key=lambda x: (x[1] is None, x[1] or dt.date.max, x[2])):
        counts[ground] = counts.get(ground, 0) + 1
        expected[i] = counts[ground] if ground else None
    assert got == expected and found.columns == ["ground", "day", "id", "n"]


def test_sorted_segments_share_a_large_group(spark, monkeypatch):
    from crease.operators import temporal

    seen = []
    monkeypatch.setattr(temporal, "cut_lineage", lambda df, name="x": seen.append(df := df.persist()) or df)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(20_000).select(F.lit("hot").alias("ground"), F.lit(None).cast("date").alias("day"), "id")
        found = group_running_count(df, ["ground"], ["day", "id"], "n")
        assert found.where("n != id + 1").count() == 0
        largest = seen[0].groupBy("_segment").count().agg(F.max("count")).first()[0]
        assert largest < 10_000  # undated rows of one ground are numbered by several tasks
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_elapsed_days_are_whole(spark):
    times = [("2020-01-01 23:00:00", "2020-01-02 01:00:00", 0), ("2020-01-01 23:00:00", "2020-01-02 23:00:00", 1), (None, "2020-01-02 23:00:00", None)]
    df = spark.createDataFrame(times, "a string, b string, days int")
    row = df.select(elapsed_days(F.to_timestamp("a"), F.to_timestamp("b")).eqNullSafe(F.col("days")).alias("ok"), elapsed_days(F.to_date("a"), F.to_date("b")).alias("d"))
    assert [tuple(x) for x in row.collect()] == [(True, 1), (True, 1), (True, None)]


def test_drop_columns(spark):
    df = spark.range(1).withColumn("x", F.lit(1))
    assert drop_columns(df, ["x", "absent"]).columns == ["id"]
    assert drop_columns(df, ["x"], strict=True).columns == ["id"]
    with pytest.raises(ValueError, match="absent"):
        drop_columns(df, ["x", "absent"], strict=True)
