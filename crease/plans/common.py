"""Building blocks shared by the jobs: innings scores, current match sheets, canonical
venues and parsed match days.

The jobs read Parquet tables from a data folder (see :mod:`crease.sources.tables`):
``deliveries`` (one row per ball), ``fixtures`` (match sheets), ``stadiums`` (ground
registry per year), ``venue_aliases`` (spelling map), ``weather_responses`` (stored
weather lookups) and ``stadium_workbooks`` (submitted registry workbooks).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.dates import extract_year, parse_mixed_dates
from crease.operators.enrichment import canonicalize_values
from crease.operators.relational import dedup_keep_first, group_sum, keep_latest
from crease.sources.tables import POSITION_COLUMNS, read_table

FIXTURE_COLUMNS = (
    "id", "season", "city", "date", "team1", "team2", "toss_winner", "toss_decision", "result",
    "dl_applied", "winner", "win_by_runs", "win_by_wickets", "player_of_match", "venue",
    "umpire1", "umpire2", "umpire3", "updated_at",
)
DELIVERY_COLUMNS = (
    "match_id", "inning", "batting_team", "bowling_team", "over", "ball", "batsman", "non_striker",
    "bowler", "is_super_over", "wide_runs", "bye_runs", "legbye_runs", "noball_runs", "penalty_runs",
    "batsman_runs", "extra_runs", "total_runs", "player_dismissed", "dismissal_kind", "fielder",
    "ingested_at",
)
STADIUM_COLUMNS = (
    "stadium", "year", "latitude", "longitude", "country", "city", "capacity", "pitch_soil_type",
    "wind_condition",
)


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str, *, position: bool = False) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, position=position)

    @property
    def deliveries(self) -> DataFrame:
        return self.read("deliveries")

    @property
    def fixtures(self) -> DataFrame:
        return self.read("fixtures")

    @property
    def fixtures_with_position(self) -> DataFrame:
        return self.read("fixtures", position=True)

    @property
    def stadiums(self) -> DataFrame:
        return self.read("stadiums")

    @property
    def venue_aliases(self) -> DataFrame:
        return self.read("venue_aliases")

    @property
    def weather_responses(self) -> DataFrame:
        return self.read("weather_responses")

    @property
    def stadium_workbooks(self) -> DataFrame:
        return self.read("stadium_workbooks")


class TablesBefore(Tables):
    """The tables as they were at ``moment``: balls that had arrived and match sheets that had
    been issued before it."""

    def __init__(self, spark: SparkSession, data_dir: str, moment: datetime):
        super().__init__(spark, data_dir)
        self.moment = moment

    @property
    def deliveries(self) -> DataFrame:
        return super().deliveries.where(F.col("ingested_at") < F.lit(self.moment))

    @property
    def fixtures_with_position(self) -> DataFrame:
        return super().fixtures_with_position.where(F.col("updated_at") < F.lit(self.moment))


def score_innings(deliveries: DataFrame) -> DataFrame:
    """``(match_id, inning, inning_score)``: runs per innings over every ball, repeats and
    orphans included; balls with a null key are ignored and an all-null innings scores 0."""
    return group_sum(deliveries.select("match_id", "inning", "total_runs"), ["match_id", "inning"], "total_runs", "inning_score")


def first_stored_fixtures(fixtures_with_position: DataFrame, *, keep_position: bool = False) -> DataFrame:
    """One match sheet per id: the row stored first in the fixtures files, whatever its
    ``updated_at`` (the feature build's keep-first rule)."""
    first = dedup_keep_first(fixtures_with_position, ["id"], list(POSITION_COLUMNS))
    return first if keep_position else first.drop(*POSITION_COLUMNS)


def latest_fixtures(fixtures: DataFrame) -> DataFrame:
    """One match sheet per id: the latest issue (greatest ``updated_at``)."""
    return keep_latest(fixtures, ["id"], ["updated_at"])


def with_canonical_venue(df: DataFrame, aliases: DataFrame, col: str = "venue", out: str | None = None) -> DataFrame:
    return canonicalize_values(df, col, aliases, key="alias", value="canonical", out=out)


def with_match_date(df: DataFrame, text_col: str = "date", out: str = "match_date") -> DataFrame:
    return df.withColumn(out, parse_mixed_dates(text_col))


def with_match_year(df: DataFrame, text_col: str = "date", out: str = "year") -> DataFrame:
    return df.withColumn(out, extract_year(parse_mixed_dates(text_col)))


def innings_with_fixture(t: Tables, fixture_cols: list[str], *, keep_position: bool = False) -> DataFrame:
    """Innings scores inner-joined to the first-stored sheet of their match.

    The scores are aggregated before the join, so the join sees one row per innings
    instead of one per ball.  Output: ``id, inning, inning_score`` and ``fixture_cols``.
    """
    innings = score_innings(t.deliveries)
    cols = ["id", *[c for c in fixture_cols if c != "id"]]
    if keep_position:
        cols += list(POSITION_COLUMNS)
    sheets = first_stored_fixtures(t.fixtures_with_position, keep_position=keep_position).select(*cols)
    joined = innings.join(sheets, innings["match_id"] == sheets["id"], "inner")
    return joined.select("id", "inning", "inning_score", *[c for c in cols if c != "id"])


def season_lookup(t: Tables) -> DataFrame:
    """``(id, season)`` from the first-stored sheet of each match id."""
    return first_stored_fixtures(t.fixtures_with_position.select("id", "season", *POSITION_COLUMNS))


def deliveries_with_season(t: Tables, cols: list[str]) -> DataFrame:
    """Balls whose match has a sheet, with the season of its first-stored sheet.

    The sheet side is one row per match; under adaptive execution it is broadcast when
    small and shuffled otherwise.  Skew in the ball feed (one archive match can hold a
    large share of balls) is handled by adaptive skew-join splitting.
    """
    seasons = season_lookup(t)
    balls = t.deliveries.select(*cols)
    return balls.join(seasons, balls["match_id"] == seasons["id"], "inner").drop("id")
