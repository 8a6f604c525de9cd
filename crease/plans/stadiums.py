"""Ground-registry jobs: validation, tidying, workbook ingestion and the stadium joins of
the feature build."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.dates import strip_ws
from crease.operators.profiling import column_profile, write_side_table
from crease.operators.relational import (
    all_not_null,
    broadcast_if_small,
    changed_columns,
    keep_latest,
    null_safe_left_join,
)
from crease.plans.common import (
    STADIUM_COLUMNS,
    Tables,
    innings_with_fixture,
    with_canonical_venue,
    with_match_year,
)
from crease.sources.tables import cut_lineage, run_dir
from crease.sources.workbooks import decode_workbooks

#: Workbook columns kept as text, exactly as typed.
WORKBOOK_TEXT_COLUMNS = ("stadium", "country", "pitch_soil_type", "wind_condition", "notes")


def stadium_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry keys (ground, year -- as stored) carrying more than one distinct row, with
    the columns that differ."""
    s = Tables(spark, data_dir).stadiums.select(*STADIUM_COLUMNS)
    keys = ["stadium", "year"]
    stats = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*STADIUM_COLUMNS)).alias("versions")
    ).where(F.col("versions") > 1)
    conflicted = s.join(stats.select(*keys), [s[k].eqNullSafe(stats[k]) for k in keys], "left_semi")
    changed = changed_columns(conflicted, keys, [c for c in STADIUM_COLUMNS if c not in keys])
    return stats.join(changed, [stats[k].eqNullSafe(changed[k]) for k in keys]).select(
        stats["stadium"], stats["year"], "rows", "versions", "changed"
    )


def tidy_registry(stadiums: DataFrame, aliases: DataFrame) -> dict[str, DataFrame]:
    """Split the registry into ``clean`` (one row per canonical ground and year),
    ``conflicts`` (every row of a key whose rows still differ) and ``rejected`` (rows
    with no year).  Ground names are trimmed and mapped through the alias table first."""
    s = stadiums.select(*STADIUM_COLUMNS).withColumn("stadium", strip_ws("stadium"))
    s = with_canonical_venue(s, aliases, col="stadium").select(*STADIUM_COLUMNS)
    rejected = s.where(F.col("year").isNull())
    dated = s.where(F.col("year").isNotNull())
    versions = dated.distinct()
    per_key = versions.groupBy("stadium", "year").agg(F.count(F.lit(1)).alias("_versions"))
    single = per_key.where(F.col("_versions") == 1).drop("_versions")
    multi = per_key.where(F.col("_versions") > 1).drop("_versions")
    return {
        "clean": versions.join(single, ["stadium", "year"], "left_semi"),
        "conflicts": dated.join(multi, ["stadium", "year"], "left_semi"),
        "rejected": rejected,
    }


def stadium_registry_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tidied registry; rejected and conflicting rows are written to their own tables."""
    t = Tables(spark, data_dir)
    parts = tidy_registry(t.stadiums, t.venue_aliases)
    out = run_dir(spark, "stadium_registry")
    write_side_table(parts["rejected"], f"{out}/rejected")
    write_side_table(parts["conflicts"], f"{out}/conflicts")
    return write_side_table(parts["clean"], f"{out}/clean")


def stadium_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years missing inside each ground's registry history (between its first and last
    registered year)."""
    s = Tables(spark, data_dir).stadiums.where(F.col("year").isNotNull()).select("stadium", "year")
    span = s.groupBy("stadium").agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    inner = span.where(F.col("last_year") - F.col("first_year") > 1).select(
        "stadium",
        "first_year",
        "last_year",
        F.explode(F.sequence(F.col("first_year") + 1, F.col("last_year") - 1)).alias("missing_year"),
    )
    gaps = inner.join(s.distinct(), (inner["stadium"] == s["stadium"]) & (inner["missing_year"] == s["year"]), "left_anti")
    return gaps.select("stadium", "missing_year", "first_year", "last_year")


def stadium_registry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column completeness of the registry: nulls, blanks, padded text, distinct values."""
    return column_profile(Tables(spark, data_dir).stadiums.select(*STADIUM_COLUMNS), padded=True)


def _current_match_grounds(t: Tables) -> DataFrame:
    from crease.plans.common import first_stored_fixtures

    f = first_stored_fixtures(t.fixtures_with_position).select("id", "venue", "date")
    return with_match_year(with_canonical_venue(f, t.venue_aliases))


def matches_without_stadium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated matches at a named ground whose (ground, year) has no registry row, with the
    reason: the ground is unknown, or only that year is missing."""
    t = Tables(spark, data_dir)
    m = _current_match_grounds(t).where(all_not_null(["venue", "year"]))
    reg = t.stadiums.select(F.col("stadium").alias("_s"), F.col("year").alias("_y"))
    keys = broadcast_if_small(reg.where(F.col("_y").isNotNull()).distinct())
    names = broadcast_if_small(reg.select(F.col("_s").alias("_name")).distinct())
    missing = m.join(keys, (m["venue"] == keys["_s"]) & (m["year"] == keys["_y"]), "left_anti")
    flagged = missing.join(names, missing["venue"] == names["_name"], "left")
    reason = F.when(F.col("_name").isNull(), F.lit("unknown_ground")).otherwise(F.lit("missing_year"))
    return flagged.select("id", "venue", F.col("year").cast("int"), reason.alias("reason"))


def _innings_grounds(t: Tables) -> DataFrame:
    """Innings with score, canonical venue and the match day's year."""
    innings = innings_with_fixture(t, ["venue", "date"])
    return with_match_year(with_canonical_venue(innings, t.venue_aliases)).withColumn("year", F.col("year").cast("int"))


def _registry(t: Tables, cols: list[str]) -> DataFrame:
    """Registry columns renamed with a ``_r_`` prefix, broadcast after a size check."""
    reg = t.stadiums.select(*[F.col(c).alias(f"_r_{c}") for c in ["stadium", "year", *cols]])
    return broadcast_if_small(reg)


def _ground_join(innings: DataFrame, reg: DataFrame) -> DataFrame:
    return null_safe_left_join(innings, reg, {"venue": "_r_stadium", "year": "_r_year"})


def stadium_coordinates_for_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground coordinates per innings by canonical ground and match year (null matching
    null); an innings matching k registry rows appears k times."""
    t = Tables(spark, data_dir)
    j = _ground_join(_innings_grounds(t), _registry(t, ["latitude", "longitude"]))
    return j.select("id", "inning", "venue", "year", F.col("_r_latitude").alias("latitude"), F.col("_r_longitude").alias("longitude"))


ATTRIBUTE_COLUMNS = ["country", "city", "capacity", "pitch_soil_type", "wind_condition"]


def innings_stadium_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground attributes per innings as the feature build attaches them: the registry is
    joined once for coordinates and again for the other attributes, so an innings whose
    key matches k registry rows appears k * k times."""
    t = Tables(spark, data_dir)
    coords = _ground_join(_innings_grounds(t), _registry(t, ["latitude"])).drop("_r_stadium", "_r_year", "_r_latitude")
    j = _ground_join(coords, _registry(t, ATTRIBUTE_COLUMNS))
    return j.select("id", "inning", "inning_score", "venue", "year", *[F.col(f"_r_{c}").alias(c) for c in ATTRIBUTE_COLUMNS])


def ground_conditions_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean innings score by pitch soil type and wind condition of the ground that year."""
    t = Tables(spark, data_dir)
    j = _ground_join(_innings_grounds(t), _registry(t, ["pitch_soil_type", "wind_condition"]))
    return j.groupBy(F.col("_r_pitch_soil_type").alias("pitch_soil_type"), F.col("_r_wind_condition").alias("wind_condition")).agg(
        F.count(F.lit(1)).alias("innings"), F.avg("inning_score").alias("mean_score")
    )


# ---- workbooks -------------------------------------------------------------------------


def _cell(name: str) -> Column:
    return F.col("cells").getItem(name)


def _number(text: Column) -> Column:
    """Text (a stored number or numeric text) as a finite double, else null.  Spark's cast
    alone would also take a type suffix, as in ``12d``."""
    x = F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def _whole(text: Column) -> Column:
    x = _number(text)
    return F.when(x % 1 == 0, x.try_cast("int"))


def _decoded(files: DataFrame) -> DataFrame:
    return files if "cells" in files.columns else decode_workbooks(files)


def workbook_rows(files: DataFrame) -> DataFrame:
    """Typed registry rows from workbooks, decoded already or not: text columns as typed,
    ``year`` as int and coordinates as double whether stored as numbers or numeric text."""
    decoded = _decoded(files).where(F.col("readable"))
    return decoded.select(
        "file_name",
        "modified_at",
        "row_number",
        _cell("stadium").alias("stadium"),
        _whole(_cell("year")).alias("year"),
        _number(_cell("latitude")).alias("latitude"),
        _number(_cell("longitude")).alias("longitude"),
        *[_cell(c).alias(c) for c in ("country", "pitch_soil_type", "wind_condition", "notes")],
        F.col("cells"),
    )


def workbook_problems(files: DataFrame) -> DataFrame:
    """Quarantine of unreadable files and of data rows that cannot be typed: missing
    stadium, a year that is not a whole number, or coordinates that are missing,
    non-numeric or out of range."""
    decoded = _decoded(files)
    unreadable = decoded.where(~F.col("readable")).select(
        "file_name",
        F.lit(None).cast("int").alias("row_number"),
        F.lit("unreadable_file").alias("reason"),
        F.lit(None).cast("string").alias("raw_value"),
    )
    rows = decoded.where(F.col("readable"))
    stadium, year, lat, lon = _cell("stadium"), _cell("year"), _cell("latitude"), _cell("longitude")
    lat_bad = _number(lat).isNull() | (F.abs(_number(lat)) > 90)
    lon_bad = _number(lon).isNull() | (F.abs(_number(lon)) > 180)
    problems = F.array(
        F.when(stadium.isNull() | (strip_ws(stadium) == ""), F.struct(F.lit("missing_stadium").alias("reason"), stadium.alias("raw_value"))),
        F.when(_whole(year).isNull(), F.struct(F.lit("bad_year").alias("reason"), year.alias("raw_value"))),
        F.when(
            lat_bad | lon_bad,
            F.struct(F.lit("bad_coordinates").alias("reason"), F.when(lat_bad, lat).otherwise(lon).alias("raw_value")),
        ),
    )
    bad = rows.select("file_name", "row_number", F.explode(F.array_compact(problems)).alias("p")).select(
        "file_name", "row_number", "p.reason", "p.raw_value"
    )
    return unreadable.unionByName(bad)


def stadium_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every submitted registry workbook; unreadable files and rows with
    untypeable numbers are written to quarantine tables beside the result."""
    files = cut_lineage(decode_workbooks(Tables(spark, data_dir).stadium_workbooks), "workbooks")
    out = run_dir(spark, "workbook_ingest")
    problems = write_side_table(workbook_problems(files), f"{out}/problems")
    problems.where(F.col("reason") == "unreadable_file").select("file_name").write.mode("overwrite").parquet(f"{out}/unreadable_files")
    rows = workbook_rows(files).select("file_name", "row_number", *[c for c in ["stadium", "year", "latitude", "longitude", "country", "pitch_soil_type", "wind_condition", "notes"]])
    return write_side_table(rows, f"{out}/rows")


def workbook_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of workbook files and rows that cannot be loaded as typed values."""
    files = Tables(spark, data_dir).stadium_workbooks
    return write_side_table(workbook_problems(files), f"{run_dir(spark, 'workbook_quarantine')}/bad_rows")


def merge_workbooks_into_registry(registry: DataFrame, rows: DataFrame) -> DataFrame:
    """Upsert typed workbook rows into the registry by exact (stadium, year).

    For a key present in any workbook, the row from the most recently modified file
    (then the highest sheet row) replaces every registry row of that key; workbooks carry
    no city or capacity.  Other registry rows stay as they are.  The result depends only
    on the inputs, so re-running the merge changes nothing.
    """
    keyed = rows.where(all_not_null(["stadium", "year"]))
    latest = keep_latest(keyed.select("stadium", "year", "modified_at", "row_number", "latitude", "longitude", "country", "pitch_soil_type", "wind_condition"), ["stadium", "year"], ["modified_at", "row_number"])
    incoming = latest.select(
        "stadium", "year", "latitude", "longitude", "country",
        F.lit(None).cast("string").alias("city"), F.lit(None).cast("long").alias("capacity"),
        "pitch_soil_type", "wind_condition", F.lit("workbook").alias("source"),
    )
    kept = registry.select(*STADIUM_COLUMNS).join(incoming.select("stadium", "year"), ["stadium", "year"], "left_anti")
    return kept.withColumn("source", F.lit("registry")).unionByName(incoming)


def stadium_registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry with submitted workbook rows upserted, written as a table."""
    t = Tables(spark, data_dir)
    merged = merge_workbooks_into_registry(t.stadiums, workbook_rows(t.stadium_workbooks))
    return write_side_table(merged, f"{run_dir(spark, 'stadium_registry_merge')}/registry")
