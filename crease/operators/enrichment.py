"""Lookups that enrich rows from small reference tables or stored replies."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.relational import broadcast_if_small
from crease.sources.tables import cut_lineage, run_dir


def canonicalize_values(
    df: DataFrame,
    col: str,
    mapping: DataFrame,
    *,
    key: str = "alias",
    value: str = "canonical",
    out: str | None = None,
) -> DataFrame:
    """Replace values of ``col`` found in ``mapping[key]`` by ``mapping[value]``.

    Matching is exact and case-sensitive (white space and accents matter); one pass only,
    so a canonical name that is itself an alias is not mapped again.  Other values, and
    null, are unchanged.  The map is a small table joined by broadcast after a size check;
    should it hold an alias twice, the smallest canonical name is used so that the row
    count never changes.
    """
    out = out or col
    m = (
        mapping.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_alias"))
        .agg(F.min(value).alias("_canonical"))
    )
    m = broadcast_if_small(m)
    joined = df.join(m, df[col] == m["_alias"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_canonical"), F.col(col))).drop("_alias", "_canonical")


#: Shape of a stored lookup reply, as kept in the ``weather_responses`` table.
REPLY_SCHEMA = "match_id long, fetched_at timestamp, http_status int, body string"


def fetch_replies(
    requests: DataFrame,
    fetch: Callable,
    log_path: str | None = None,
    *,
    key: str = "match_id",
    args: tuple[str, ...] = ("latitude", "longitude", "request_epoch"),
) -> DataFrame:
    """Call ``fetch(*args)`` once per ``key`` of ``requests`` on the executors and return its
    replies in the stored-reply shape (``match_id, fetched_at, http_status, body``).

    ``fetch`` returns ``(http_status, body)``.  A call that raises is recorded as status 599 with
    no body, so one failed lookup never stops the run.  Every reply is written to the folder
    ``log_path`` as it arrives, a small file for each request, and a task looks there before it
    asks.  So a task that is tried again, or a run that is started again with the same folder,
    repeats no call that was answered.  The folder, by default a fresh one under the shared
    checkpoint folder, must be one that Python on the executors can write to.  Concurrency is
    bounded by the number of partitions of ``requests``; speculative execution should be off, as
    two copies of a task may ask at the same time.
    """
    log = f"{log_path or run_dir(requests.sparkSession, 'lookup_log')}"

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = FileSystem.from_uri(log if "://" in log or log.startswith("file:") else f"file://{log}")
        for batch in batches:
            replies = []
            for request, *values in zip(*(batch[c].to_pylist() for c in (key, *args)), strict=True):
                # Spread over folders, which stores and listings handle better than one large one.
                path = f"{folder}/{zlib.crc32(str(request).encode()) % 1024:04d}/{request}.json"
                if files.get_file_info(path).type == FileType.NotFound:
                    try:
                        status, body = fetch(*values)
                    except Exception:
                        status, body = 599, None
                    reply = {"fetched_at": datetime.now(timezone.utc).isoformat(), "http_status": int(status), "body": body}
                    files.create_dir(path.rpartition("/")[0])
                    with files.open_output_stream(f"{path}.part") as out:
                        out.write(json.dumps(reply).encode())
                    files.move(f"{path}.part", path)  # a reply is there in full or not at all
                with files.open_input_stream(path) as stored:
                    reply = json.loads(stored.read())
                replies.append((request, datetime.fromisoformat(reply["fetched_at"]), reply["http_status"], reply["body"]))
            columns = zip(*replies, strict=True) if replies else [()] * 4
            types = [pa.int64(), pa.timestamp("us", "UTC"), pa.int32(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["match_id", "fetched_at", "http_status", "body"])

    asked = cut_lineage(requests.select(key, *args).dropDuplicates([key]), "requests")
    return cut_lineage(asked.mapInArrow(call, REPLY_SCHEMA), "replies")
