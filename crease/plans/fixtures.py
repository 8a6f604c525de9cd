"""Match-sheet jobs: date parsing, venue spellings, re-issues, profiles, imputation and
per-venue calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.dates import extract_year, parse_mixed_dates, strip_ws, unparsed_date
from crease.operators.cleaning import column_means, impute_mean
from crease.operators.profiling import column_profile, write_side_table
from crease.operators.relational import all_not_null, broadcast_if_small, changed_columns, keep_latest
from crease.operators.temporal import days_since_previous, group_running_count
from crease.plans.common import (
    FIXTURE_COLUMNS,
    Tables,
    first_stored_fixtures,
    with_canonical_venue,
    with_match_date,
)
from crease.sources.tables import run_dir
from crease.streaming.keyed_table import put_rows, read_current

#: Numeric match-sheet columns that are averaged and mean-filled.
NUMERIC_SHEET_COLUMNS = ("season", "dl_applied", "win_by_runs", "win_by_wickets")


def parse_match_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match sheet's date text, its parsed match day (day first) and calendar year."""
    f = Tables(spark, data_dir).fixtures
    day = parse_mixed_dates("date")
    return f.select("id", F.col("date").alias("date_text"), day.alias("match_date"), extract_year(day).alias("year"))


def unparsed_dates_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside match sheets whose date text is present but unreadable.

    The rows are written to their own table in the shared folder and returned from there;
    sheets with readable or missing dates are left for the feature build untouched.
    """
    f = Tables(spark, data_dir).fixtures
    bad = f.where(unparsed_date("date")).select("id", F.col("date").alias("date_text"), "updated_at")
    return write_side_table(bad, f"{run_dir(spark, 'unparsed_dates')}/quarantine")


def season_year_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sheets whose season differs from the year of their match day."""
    f = Tables(spark, data_dir).fixtures
    year = extract_year(parse_mixed_dates("date"))
    rows = f.select("id", "season", year.alias("match_year"), F.col("date").alias("date_text"))
    return rows.where(F.col("season").isNotNull() & F.col("match_year").isNotNull() & (F.col("season") != F.col("match_year")))


def canonical_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match sheet's venue as typed and its canonical ground name."""
    t = Tables(spark, data_dir)
    f = t.fixtures.select("id", F.col("venue").alias("venue_raw"))
    return with_canonical_venue(f, t.venue_aliases, col="venue_raw", out="venue").select("id", "venue_raw", "venue")


def _has_loose_space(c: str):
    return F.col(c).rlike(r"^\s|\s$") | F.col(c).contains("  ")


def alias_map_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems in the venue alias map: identity rows, chained aliases, stray white space
    and canonical names the ground registry does not know."""
    t = Tables(spark, data_dir)
    m = t.venue_aliases.select("alias", "canonical")
    other = m.select(F.col("alias").alias("_o_alias"), F.col("canonical").alias("_o_canonical"))
    chained = (
        m.join(broadcast_if_small(other), (m["canonical"] == other["_o_alias"]) & (other["_o_canonical"] != m["canonical"]), "left_semi")
        .select("alias", "canonical", F.lit("chained").alias("issue"))
    )
    names = broadcast_if_small(t.stadiums.select(F.col("stadium").alias("_stadium")).distinct())
    unknown = m.join(names, m["canonical"] == names["_stadium"], "left_anti").select(
        "alias", "canonical", F.lit("unknown_canonical").alias("issue")
    )
    identity = m.where(F.col("alias") == F.col("canonical")).select("alias", "canonical", F.lit("identity").alias("issue"))
    spaces = m.where(_has_loose_space("alias") | _has_loose_space("canonical")).select(
        "alias", "canonical", F.lit("white_space").alias("issue")
    )
    return identity.unionByName(chained).unionByName(spaces).unionByName(unknown)


def _fold(c) -> F.Column:
    return F.lower(strip_ws(c))


def venue_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct venue spelling with its canonical name, how often it is used, whether
    the registry knows the canonical name and whether it looks like a near-miss."""
    t = Tables(spark, data_dir)
    spellings = (
        t.fixtures.where(F.col("venue").isNotNull())
        .groupBy("venue")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("matches"))
    )
    spellings = with_canonical_venue(spellings, t.venue_aliases, col="venue", out="canonical")
    names = t.stadiums.where(F.col("stadium").isNotNull()).select("stadium").distinct()
    exact = broadcast_if_small(names.select(F.col("stadium").alias("_exact"), F.lit(True).alias("_known")))
    folded = broadcast_if_small(names.select(_fold("stadium").alias("_folded")).distinct().withColumn("_near", F.lit(True)))
    joined = spellings.join(exact, spellings["canonical"] == exact["_exact"], "left").join(
        folded, _fold(spellings["venue"]) == folded["_folded"], "left"
    )
    in_registry = F.coalesce(F.col("_known"), F.lit(False))
    near_canonical = (F.col("venue") != F.col("canonical")) & (_fold("venue") == _fold("canonical"))
    suspect = near_canonical | (~in_registry & F.coalesce(F.col("_near"), F.lit(False)))
    return joined.select("venue", "canonical", "rows", "matches", in_registry.alias("in_registry"), suspect.alias("suspect"))


def fixture_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ids on more than one sheet row: copies, distinct versions, issue times and
    the (sorted) columns that differ between the rows."""
    f = Tables(spark, data_dir).fixtures.select(*FIXTURE_COLUMNS)
    stats = f.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*FIXTURE_COLUMNS)).alias("versions"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
    ).where(F.col("copies") > 1)
    others = sorted(c for c in FIXTURE_COLUMNS if c != "id")
    changed = changed_columns(f.join(stats.select("id"), "id", "left_semi"), ["id"], others)
    return stats.join(changed, "id").select("id", "copies", "versions", "first_updated_at", "last_updated_at", "changed")


def merge_latest(current: DataFrame | None, updates: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """Upsert ``updates`` into ``current``: per ``key`` the row with the greatest
    ``version`` wins, so merging in any order, or merging a row twice, gives the same
    table."""
    rows = updates if current is None else current.unionByName(updates)
    return keep_latest(rows, [key], [version])


def upsert_latest(updates: DataFrame, path: str, key: str = "id", version: str = "updated_at") -> DataFrame:
    """Merge ``updates`` into the keyed table at ``path``, which is made if there is none, and
    return the table.  Only rows that are new or newer than the stored ones are written."""
    newest, current = merge_latest(None, updates, key, version), read_current(updates.sparkSession, path)
    if current is not None:
        stored = current.select(F.col(key).alias("_key"), F.col(version).alias("_version"))
        newest = newest.join(stored, F.col(key) == F.col("_key"), "left").where(F.col("_key").isNull() | (F.col(version) > F.col("_version")))
        newest = newest.drop("_key", "_version")
    put_rows(path, [key], newest)
    return read_current(updates.sparkSession, path)


def fixtures_latest_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The current match sheet per id (latest issue wins), kept as a table at ``table_path``.

    Later runs with the same path merge new sheet rows into it; without one, a fresh table is
    made in the shared folder.
    """
    sheets = Tables(spark, data_dir).fixtures.select(*FIXTURE_COLUMNS)
    return upsert_latest(sheets, table_path or f"{run_dir(spark, 'fixtures_current')}/current").select(*FIXTURE_COLUMNS)


def fixtures_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and distinct value counts for every match-sheet column."""
    f = Tables(spark, data_dir).fixtures.select(*FIXTURE_COLUMNS)
    return column_profile(f)


def numeric_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each numeric match-sheet column over all rows (the later fill values)."""
    return column_means(Tables(spark, data_dir).fixtures, list(NUMERIC_SHEET_COLUMNS))


def fixtures_mean_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sheets with missing numeric values replaced by their column mean."""
    f = Tables(spark, data_dir).fixtures.select("id", "venue", "updated_at", *NUMERIC_SHEET_COLUMNS)
    return impute_mean(f, list(NUMERIC_SHEET_COLUMNS))


def toss_decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each toss decision is taken and how often the toss winner then wins."""
    f = first_stored_fixtures(Tables(spark, data_dir).fixtures_with_position)
    decided = F.col("winner").isNotNull()
    return (
        f.withColumn("decision", F.lower(strip_ws("toss_decision")))
        .groupBy("decision")
        .agg(
            F.count_distinct("id").alias("matches"),
            F.count_if(decided).alias("decided"),
            F.count_if(decided & (F.col("winner") == F.col("toss_winner"))).alias("toss_winner_won"),
        )
        .withColumn("win_share", F.when(F.col("decided") > 0, F.col("toss_winner_won") / F.col("decided")))
    )


def _current_matches(t: Tables) -> DataFrame:
    """First-stored sheet per id with canonical venue and parsed match day."""
    f = first_stored_fixtures(t.fixtures_with_position).select("id", "season", "venue", "date")
    return with_match_date(with_canonical_venue(f, t.venue_aliases))


def match_venue_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match: rest days of its canonical ground since the previous match there and
    its number within the season at that ground, counted by match."""
    m = _current_matches(Tables(spark, data_dir))
    m = m.withColumn("_venue", F.when(F.col("match_date").isNotNull(), F.col("venue")))
    m = days_since_previous(m, ["_venue"], "match_date", ["id"], "days_since_last", default=None)
    m = group_running_count(m, ["season", "_venue"], ["match_date", "id"], "match_in_season")
    return m.select("id", "venue", "season", "match_date", "days_since_last", "match_in_season")


def venue_previous_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dated match at a known ground, the previous match there and the gap.

    Only the last match of each ``(ground, day)`` is carried across days, so the
    ground-wide ordering runs over one row per ground and day.
    """
    m = _current_matches(Tables(spark, data_dir)).where(all_not_null(["venue", "match_date"]))
    in_day = Window.partitionBy("venue", "match_date").orderBy("id")
    m = m.withColumn("_prev_in_day", F.lag("id").over(in_day))
    days = m.groupBy(F.col("venue").alias("_v"), F.col("match_date").alias("_d")).agg(F.max("id").alias("_last_id"))
    across = Window.partitionBy("_v").orderBy("_d")
    days = days.select(
        "_v", "_d", F.lag("_d").over(across).alias("_prev_day"), F.lag("_last_id").over(across).alias("_prev_day_id")
    )
    j = m.join(days, (m["venue"] == days["_v"]) & (m["match_date"] == days["_d"]), "left")
    same_day = F.col("_prev_in_day").isNotNull()
    prev_id = F.when(same_day, F.col("_prev_in_day")).otherwise(F.col("_prev_day_id"))
    prev_date = F.when(same_day, F.col("match_date")).otherwise(F.col("_prev_day"))
    return j.select(
        "id",
        "venue",
        "match_date",
        prev_id.alias("previous_id"),
        prev_date.alias("previous_date"),
        F.datediff("match_date", prev_date).alias("gap_days"),
    )


def venue_season_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match calendar per canonical ground and season: matches, first and last match day
    and undated matches."""
    m = _current_matches(Tables(spark, data_dir)).where(all_not_null(["venue", "season"]))
    return m.groupBy("venue", "season").agg(
        F.count_distinct("id").alias("matches"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
        F.count_if(F.col("match_date").isNull()).alias("undated"),
    )
