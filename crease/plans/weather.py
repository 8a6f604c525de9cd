"""Match-day weather jobs over stored lookup replies: decoding, auditing, coverage,
lookup requests and attaching weather to innings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.dates import offset_epoch_seconds, parse_mixed_dates
from crease.functions.weather import METRIC_COLUMNS, OK_STATUS, first_hourly, hourly_length, hourly_metrics, reply_kind
from crease.operators.enrichment import REPLY_SCHEMA, fetch_replies
from crease.operators.profiling import write_side_table
from crease.operators.relational import broadcast_if_small, keep_latest
from crease.plans.common import Tables, first_stored_fixtures, score_innings, with_canonical_venue
from crease.sources.tables import cut_lineage, run_dir

#: Lookups ask for the weather at this hour (UTC) of the match day.
MATCH_START_HOUR_UTC = 18


def latest_ok_replies(replies: DataFrame) -> DataFrame:
    """The successful reply with the latest ``fetched_at`` per match; failures and other
    statuses never count.  Rows tied on ``(match_id, fetched_at)`` are identical."""
    ok = replies.where(F.col("http_status") == OK_STATUS).select("match_id", "fetched_at", "body")
    return keep_latest(ok, ["match_id"], ["fetched_at"])


def weather_by_match(replies: DataFrame) -> DataFrame:
    """``match_id``, ``fetched_at`` and the four ``match_*`` values of each match's
    latest successful reply (null when its body is unusable)."""
    return latest_ok_replies(replies).select("match_id", "fetched_at", *hourly_metrics("body"))


def match_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four match-day weather values per match, with whether any lookup succeeded."""
    t = Tables(spark, data_dir)
    ids = t.fixtures.select("id").distinct()
    w = weather_by_match(t.weather_responses).drop("fetched_at")
    j = ids.join(w, ids["id"] == w["match_id"], "left")
    return j.select(
        F.col("id").alias("match_id"), F.col("match_id").isNotNull().alias("looked_up"), *METRIC_COLUMNS
    )


def classify_replies(replies: DataFrame) -> DataFrame:
    """Every stored reply with its kind (``ok``, ``failed``, ``no_body``, ``not_json``,
    ``error_object``, ``empty_hourly``) and, for ``ok``, the number of hourly entries."""
    kind = reply_kind("http_status", "body")
    return replies.select(
        "match_id", "fetched_at", "http_status", kind.alias("kind"),
        F.when(kind == "ok", hourly_length("body")).alias("hours"),
    )


def weather_reply_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified replies; those not ``ok`` are written to a retry list."""
    audit = classify_replies(Tables(spark, data_dir).weather_responses)
    out = run_dir(spark, "weather_audit")
    stored = write_side_table(audit, f"{out}/audit")
    stored.where(F.col("kind") != "ok").select("match_id", "fetched_at", "http_status", "kind").write.mode(
        "overwrite"
    ).parquet(f"{out}/retry")
    return stored


def weather_coverage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: matches, matches with a successful lookup, matches whose latest
    successful reply has a usable temperature, and the usable share."""
    t = Tables(spark, data_dir)
    seasons = first_stored_fixtures(t.fixtures_with_position).select("id", "season")
    latest = latest_ok_replies(t.weather_responses).select(
        "match_id", first_hourly("body").getField("temp").isNotNull().alias("_usable")
    )
    j = seasons.join(latest, seasons["id"] == latest["match_id"], "left")
    return j.groupBy("season").agg(
        F.count_distinct("id").alias("matches"),
        F.count_if(F.col("match_id").isNotNull()).alias("looked_up"),
        F.count_if(F.coalesce(F.col("_usable"), F.lit(False))).alias("usable"),
    ).withColumn("usable_share", F.col("usable") / F.col("matches"))


def lookup_requests(sheets: DataFrame, stadiums: DataFrame, aliases: DataFrame) -> DataFrame:
    """One weather request per match sheet: canonical ground, match day, the request time
    (18:00 UTC of the match day as Unix seconds) and the ground's coordinates for the
    match year, if registered.

    The registry is reduced to one coordinate pair per (ground, year) -- preferring a
    row with coordinates -- so a duplicated registry key never duplicates a request.
    """
    m = with_canonical_venue(sheets.select("id", "venue", "date"), aliases)
    m = m.withColumn("match_date", parse_mixed_dates("date"))
    coords = stadiums.groupBy(F.col("stadium").alias("_s"), F.col("year").alias("_y")).agg(
        F.min(F.struct((F.col("latitude").isNull() | F.col("longitude").isNull()).alias("missing"), "latitude", "longitude")).alias("_c")
    )
    coords = broadcast_if_small(coords)
    j = m.join(coords, (m["venue"] == coords["_s"]) & (F.year(m["match_date"]) == coords["_y"]), "left")
    return j.select(
        F.col("id").alias("match_id"),
        "venue",
        "match_date",
        offset_epoch_seconds("match_date", MATCH_START_HOUR_UTC).alias("request_epoch"),
        F.col("_c.latitude").alias("latitude"),
        F.col("_c.longitude").alias("longitude"),
    )


def weather_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weather lookup request per match, with or without coordinates."""
    t = Tables(spark, data_dir)
    return lookup_requests(first_stored_fixtures(t.fixtures_with_position), t.stadiums, t.venue_aliases)


def weather_live_lookup(
    spark: SparkSession, data_dir: str, fetch: Callable, replies_path: str | None = None, log_path: str | None = None
) -> DataFrame:
    """Match-day weather of every match, asked of a live service where no usable value is stored.

    ``fetch(latitude, longitude, request_epoch)`` returns (HTTP status, body) and is called
    once for each such match, on the executors (see :func:`fetch_replies`, also for
    ``log_path``).  Its replies are appended to the table ``replies_path``, if given, in the shape
    of the stored ones.  A later run that is given the same table reads them, so it asks for
    failed matches only.  ``source`` is ``stored``, ``fetched`` or ``failed``.
    """
    t = Tables(spark, data_dir)
    known = t.weather_responses.select("match_id", "fetched_at", "http_status", "body")
    if replies_path and (earlier := stored_replies(spark, replies_path)) is not None:
        # Fetched because nothing of use was stored, so they count as later than that.
        usable = weather_by_match(known).where(F.coalesce(*METRIC_COLUMNS).isNotNull()).select("match_id")
        earlier = earlier.join(usable, "match_id", "left_anti").where(F.col("http_status") == OK_STATUS)
        known = known.join(earlier.select("match_id"), "match_id", "left_anti").unionByName(earlier)
    weather = weather_by_match(known).drop("fetched_at")
    stored = cut_lineage(t.fixtures.select(F.col("id").alias("match_id")).distinct().join(weather, "match_id", "left"), "stored_weather")
    usable = F.coalesce(*METRIC_COLUMNS).isNotNull()
    requests = lookup_requests(first_stored_fixtures(t.fixtures_with_position), t.stadiums, t.venue_aliases)
    asked = requests.join(stored.where(~usable).select("match_id"), "match_id", "left_semi")
    replies = fetch_replies(asked, fetch, log_path)
    if replies_path:
        replies.write.mode("append").parquet(replies_path)
    ok = F.col("http_status") == OK_STATUS
    metrics = replies.select("match_id", ok.alias("_ok"), *hourly_metrics(F.when(ok, F.col("body"))))
    fetched = metrics.select("match_id", F.when(F.col("_ok"), "fetched").otherwise("failed").alias("source"), *METRIC_COLUMNS)
    return stored.where(usable).select("match_id", F.lit("stored").alias("source"), *METRIC_COLUMNS).unionByName(fetched)


def stored_replies(spark: SparkSession, path: str) -> DataFrame | None:
    """The replies that earlier runs appended to ``path``; none before the first run."""
    try:
        return spark.read.schema(REPLY_SCHEMA).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def innings_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Innings scores (of matches with a sheet) with their match's weather values.

    Both sides grow with the data, so this is a shuffle join on the match id; the
    innings side is pre-aggregated from balls and the weather side holds one row per
    match.
    """
    t = Tables(spark, data_dir)
    innings = score_innings(t.deliveries)
    ids = t.fixtures.select(F.col("id")).distinct()
    innings = innings.join(ids, innings["match_id"] == ids["id"], "inner").drop("match_id")
    w = weather_by_match(t.weather_responses).drop("fetched_at")
    j = innings.join(w, innings["id"] == w["match_id"], "left")
    return j.select("id", "inning", "inning_score", *METRIC_COLUMNS)


#: Band widths for grouping match-day weather: degrees of temperature, points of humidity.
TEMP_BAND_WIDTH = 5
HUMIDITY_BAND_WIDTH = 10


def _band(col: str, width: int):
    return (F.floor(F.col(col) / F.lit(width)) * F.lit(width)).cast("int")


def weather_band_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Innings count, mean and best score per band of match-day temperature (5 degrees,
    lower edge) and humidity (10 points), over innings of matches with a sheet.  Innings
    whose weather value is missing fall in a null band, so every innings is counted once:
    shows whether the weather features carry signal for the score."""
    rows = innings_weather_join(spark, data_dir)
    return rows.groupBy(
        _band("match_temp", TEMP_BAND_WIDTH).alias("temp_band"),
        _band("match_humidity", HUMIDITY_BAND_WIDTH).alias("humidity_band"),
    ).agg(
        F.count(F.lit(1)).alias("innings"),
        F.avg("inning_score").alias("mean_score"),
        F.max("inning_score").cast("long").alias("max_score"),
    )
