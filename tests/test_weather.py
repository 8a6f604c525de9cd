"""Weather banding at its edges."""

from pyspark.sql import functions as F

from crease.functions.weather import hourly_metrics, reply_kind
from crease.plans.weather import _band


def test_bands_take_the_lower_edge_and_keep_nulls(spark):
    df = spark.createDataFrame([(-0.5,), (0.0,), (4.99,), (5.0,), (37.2,), (None,)], "t double")
    got = [r["b"] for r in df.select(_band("t", 5).alias("b")).collect()]
    assert got == [-5, 0, 0, 5, 35, None]


def test_replies_that_are_not_one_json_value_hold_nothing(spark):
    # Made-up replies for the test.
    good = '{"hourly":[{"temp":30,"humidity":"NaN","wind_speed":"x"}]}'
    bodies = [good, f" {good} ", good + " more", good + ", 1", good + "]", good + "}", good + good, "", None]
    df = spark.createDataFrame(list(enumerate(bodies)), "k int, body string")
    rows = df.select("k", reply_kind(F.lit(200), "body").alias("kind"), *hourly_metrics("body")).orderBy("k").collect()
    assert [r.kind for r in rows] == ["ok"] * 2 + ["not_json"] * 6 + ["no_body"]
    assert [r.match_temp for r in rows] == [30.0] * 2 + [None] * 7
    assert rows[0].match_humidity is None and rows[0].match_wind_speed is None
