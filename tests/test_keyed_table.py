"""Keyed tables over several batches, and the jobs that keep their results in a given place."""

import datetime as dt

from crease.plans.common import Tables
from crease.plans.feed import orphan_deliveries_quarantine, release_orphans
from crease.plans.fixtures import fixtures_latest_upsert, upsert_latest
from crease.streaming.keyed_table import put_rows, read_current
from pyspark.sql import functions as F

SCHEMA = "id long, part string, value int"


def table(spark, path):
    return sorted(map(tuple, read_current(spark, path).collect()), key=repr)


def test_batches_replace_rows_and_count_once(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_current(spark, path) is None
    rows = lambda *x: spark.createDataFrame(list(x), SCHEMA)
    put_rows(path, ["id", "part"], rows((1, "a", 1), (1, None, 2), (2, "a", 3)), 0)
    put_rows(path, ["id", "part"], rows((1, None, 7)), 1)
    put_rows(path, ["id", "part"], rows((1, None, 8)), 1)  # replayed after a failure
    put_rows(path, ["id", "part"], rows((3, "c", 9)))
    assert table(spark, path) == [(1, "a", 1), (1, None, 8), (2, "a", 3), (3, "c", 9)]
    assert spark.read.parquet(f"{path}/rows").count() == 5  # a batch costs what it holds


def test_a_batch_that_broke_off_is_not_seen(spark, tmp_path):
    path = str(tmp_path / "table")
    put_rows(path, ["id"], spark.createDataFrame([(1, "a", 1)], SCHEMA), 0)
    spark.createDataFrame([(1, "a", 5)], SCHEMA).write.parquet(f"{path}/rows/version=1")
    assert table(spark, path) == [(1, "a", 1)]
    put_rows(path, ["id"], spark.createDataFrame([(1, "a", 6)], SCHEMA))
    assert table(spark, path) == [(1, "a", 6)]


def test_later_sheets_are_merged_into_the_table(spark, small_dir, tmp_path):
    path = str(tmp_path / "sheets")
    first = fixtures_latest_upsert(spark, small_dir, path)
    before = {r.id: r for r in first.collect()}
    one = next(r for r in before.values() if r.venue)
    old, new = one.updated_at - dt.timedelta(days=1), one.updated_at + dt.timedelta(days=1)
    sheet = first.where(F.col("id") == one.id)
    again = [sheet.withColumns({"updated_at": F.lit(t), "venue": F.lit(v)}) for t, v in ((old, "Old Ground"), (new, "New Ground"))]
    after = {r.id: r for r in upsert_latest(again[0].union(again[1]), path).collect()}
    assert after[one.id].venue == "New Ground" and len(after) == len(before)
    assert all(tuple(after[i][c] for c in first.columns) == tuple(r) for i, r in before.items() if i != one.id)
    assert {r.id: r.venue for r in fixtures_latest_upsert(spark, small_dir, path).collect()}[one.id] == "New Ground"
    assert spark.read.parquet(f"{path}/rows").count() == len(before) + 1  # only what was new


def test_orphans_go_on_when_their_sheet_arrives(spark, small_dir, tmp_path):
    path = str(tmp_path / "held")
    held = orphan_deliveries_quarantine(spark, small_dir, path)
    found = held.where("match_id is not null").first().match_id
    sheets = Tables(spark, small_dir).fixtures.limit(1).withColumn("id", F.lit(found))
    released, rest = release_orphans(spark.read.parquet(path), sheets)
    n = held.where(F.col("match_id") == found).count()
    assert released.count() == n > 0 and rest.count() == held.count() - n
    assert rest.where(F.col("match_id") == found).count() == 0
