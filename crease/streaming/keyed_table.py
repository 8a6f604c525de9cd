"""A Parquet table kept current by batches of changed rows, one row per key.

Every batch is written once, as the folder ``rows/version=<number>``, and costs what it holds
itself, however large the table is.  A small marker in ``done`` follows when the batch is there in
full.  The current table is the last row of each key among the marked batches.  A batch that is
replayed after a failure replaces its own folder, so each takes effect exactly once.

Rows that later ones replaced stay on disk; to be rid of them, write the current table elsewhere
and go on from there.  No external table format is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.relational import keep_latest

VERSION = "version"


def _done(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{path}/done")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_current(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The table at ``path``, or None before the first batch; with ``before``, as it was before
    that batch."""
    done = _done(spark, path)
    if done is not None and before is not None:
        done = done.where(F.col(VERSION) < before)
    first = done and done.limit(2).collect()
    if not first:
        return None
    rows = spark.read.parquet(f"{path}/rows")
    if len(first) == 1:  # a batch has one row for each key
        return rows.where(F.col(VERSION) == first[0][VERSION]).drop(VERSION)
    rows = rows.join(done.select(VERSION), VERSION, "left_semi")
    return keep_latest(rows, first[0]["keys"], [VERSION]).drop(VERSION)


def put_rows(path: str, keys: Sequence[str], rows: DataFrame, version: int | None = None) -> None:
    """Put ``rows``, one for each key, in place of those with the same ``keys`` (null equal to
    null), as the batch ``version``, by default the next one."""
    spark = rows.sparkSession
    if version is None:
        done = _done(spark, path)
        version = 0 if done is None else done.agg(F.max(VERSION)).first()[0] + 1
    rows.write.mode("overwrite").parquet(f"{path}/rows/{VERSION}={version}")
    marker = spark.createDataFrame([(list(keys),)], "keys array<string>").coalesce(1)
    marker.write.mode("overwrite").parquet(f"{path}/done/{VERSION}={version}")


def merge_batch(path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that puts each batch into the keyed table at ``path``."""
    return lambda batch, batch_id: put_rows(path, keys, batch, batch_id)
