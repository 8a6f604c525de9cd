"""CSV export and ingest jobs for the match sheets and the ball feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crease.plans.common import DELIVERY_COLUMNS, FIXTURE_COLUMNS, Tables
from crease.sources.csv import csv_read_back, csv_scan, csv_sink, has_line_breaks
from crease.sources.csv_folder import read_csv_text, with_types
from crease.sources.tables import run_dir

_T = {"long": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "timestamp": T.TimestampType()}

#: Declared types of the ball-by-ball export.
DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField(name, _T[kind], True)
        for name, kind in zip(
            DELIVERY_COLUMNS,
            ["long", "int", "string", "string", "int", "int", "string", "string", "string", "int", "int", "int",
             "int", "int", "int", "int", "int", "long", "string", "string", "string", "timestamp"],
            strict=True,
        )
    ]
)

#: Declared types of the match-sheet export.
FIXTURES_SCHEMA = T.StructType(
    [
        T.StructField(name, _T[kind], True)
        for name, kind in zip(
            FIXTURE_COLUMNS,
            ["long", "int", "string", "string", "string", "string", "string", "string", "string", "int", "string",
             "int", "int", "string", "string", "string", "string", "string", "timestamp"],
            strict=True,
        )
    ]
)


def read_deliveries_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a ball-by-ball CSV export (headed, timestamps as ISO text) with the declared
    deliveries schema; empty fields and the usual missing-value tokens read as null.  Large files
    are split over tasks, also where quoted text holds line breaks."""
    if not has_line_breaks(spark, path):
        return csv_scan(spark, path, DELIVERIES_SCHEMA, multi_line=False)
    text, files = read_csv_text(spark, path, columns=DELIVERY_COLUMNS)
    if missing := [c for c in DELIVERY_COLUMNS if files.get(c, 0) < max(files.values())]:
        raise ValueError(f"CSV input {path} lacks the columns {missing}; it has {list(files)}")
    return with_types(text, {f.name: f.dataType.simpleString() for f in DELIVERIES_SCHEMA}).select(*DELIVERY_COLUMNS)


def export_fixtures_csv(fixtures: DataFrame, path: str) -> DataFrame:
    """Write match sheets as a headed CSV folder at ``path`` (replacing earlier output)
    and return the folder read back with the match-sheet schema."""
    csv_sink(fixtures.select(*FIXTURE_COLUMNS), path)
    return csv_read_back(fixtures.sparkSession, path, FIXTURES_SCHEMA)


def fixtures_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """All match sheets written as a headed CSV folder and read back unchanged."""
    return export_fixtures_csv(Tables(spark, data_dir).fixtures, f"{run_dir(spark, 'fixtures_csv')}/fixtures")
