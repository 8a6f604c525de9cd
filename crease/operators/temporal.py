"""Ordered, per-group features: previous-row gaps, running counts and global positions.

A plain ``Window.partitionBy(venue).orderBy(date)`` sorts every row of a venue in one task,
so parallelism is capped by the number of venues and one busy ground becomes the
bottleneck.  These operators split the work instead:

* gaps are windowed within ``(key, day)`` groups, which are small, and over one row per
  ``(key, day)``, a table bounded by the calendar;
* counts are taken within the partitions of a sorted table, and one number for each key and
  partition is carried forward.

The results equal those of the single-window formulation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.dates import elapsed_days
from crease.operators.relational import all_not_null
from crease.sources.tables import cut_lineage


def _order_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in cols]


def _spread(numbered: Column, tiebreak: Sequence[str]) -> Column:
    """Deals rows that need no number over many window groups, so that they never share a task."""
    return F.when(~numbered, F.pmod(F.xxhash64(*tiebreak), F.lit(4096)))


def group_lag(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], col: str, out: str) -> DataFrame:
    """The previous row's ``col`` within ``keys`` in ``order_by`` order (nulls last).

    This is the direct window form; use it where groups are bounded.  For day-ordered
    features over large groups use :func:`days_since_previous`.
    """
    w = Window.partitionBy(*keys).orderBy(*_order_cols(order_by))
    return df.withColumn(out, F.lag(col).over(w))


def days_since_previous(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    tiebreak: Sequence[str],
    out: str,
    default: int = 365,
) -> DataFrame:
    """Whole days from the previous row of the same ``keys`` group to this row.

    Rows are ordered by ``day`` (nulls last) and then ``tiebreak``.  Only the first row of a
    ``(keys, day)`` group can follow a row with another day; later rows of that day get 0.
    ``default`` is used where there is no previous row, or ``day`` or a key is null.  The
    gap is not capped.
    """
    keys = list(keys)
    present = all_not_null([*keys, day])
    spread = _spread(present, tiebreak)
    first_of_day = F.row_number().over(Window.partitionBy(*keys, day, spread).orderBy(*_order_cols(tiebreak))) == 1

    days = df.where(present).select(*keys, day).distinct()
    days = days.withColumn(
        "_prev_day", F.lag(day).over(Window.partitionBy(*keys).orderBy(day))
    ).withColumnRenamed(day, "_day")
    for k in keys:
        days = days.withColumnRenamed(k, f"_k_{k}")

    marked = df.withColumn("_first_of_day", first_of_day)
    cond = [marked[k] == days[f"_k_{k}"] for k in keys] + [marked[day] == days["_day"]]
    joined = marked.join(days, cond, "left")
    gap = (
        F.when(~present, F.lit(default))
        .when(~F.col("_first_of_day"), F.lit(0))
        .otherwise(F.coalesce(elapsed_days("_prev_day", day), F.lit(default)))
    )
    return joined.withColumn(out, gap.cast("int")).drop(
        "_first_of_day", "_prev_day", "_day", *[f"_k_{k}" for k in keys]
    )


def group_running_count(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], out: str) -> DataFrame:
    """1-based position of each row within its ``keys`` group in ``order_by`` order (nulls last);
    null when a key is null.

    Rows are sorted over the whole table, which cuts a large group into segments, one for each
    sorted partition it reaches.  Rows are numbered within their segment, and the sizes of a
    group's earlier segments are added, so no group has to fit one task.
    """
    keys = list(keys)
    present = all_not_null(keys)
    rows = df.where(present).orderBy(*_order_cols([*keys, *order_by]))
    rows = cut_lineage(rows.withColumns({"_segment": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}), "sorted")
    sizes = rows.groupBy("_segment", *keys).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_segment", *keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = rows.withColumn("_number", F.row_number().over(Window.partitionBy("_segment", *keys).orderBy("_place")))
    counted = numbered.join(before, ["_segment", *keys]).withColumn(out, (F.col("_before") + F.col("_number")).cast("int"))
    return counted.select(*df.columns, out).unionByName(df.where(~present).withColumn(out, F.lit(None).cast("int")))


def with_global_position(df: DataFrame, order_by: Sequence[str | Column], out: str = "position") -> DataFrame:
    """Sort ``df`` by ``order_by`` (strings sort ascending, nulls last) and number the rows
    1..n without gaps.

    The sort is a range-partitioned shuffle; each partition then numbers its rows locally
    and a prefix sum of the per-partition counts (one small row per partition) gives the
    offsets -- a distributed ``zipWithIndex`` with no single-task window.  The sorted data
    is checkpointed so that both passes see the same partitions.
    """
    order = _order_cols(order_by)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = cut_lineage(ordered)
    part = F.shiftrightunsigned(F.col("_mid"), 33)
    counts = ordered.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets: dict[int, int] = {}
    running = 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets[row["_pid"]] = running
        running += row["_n"]
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) if offsets else None
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    if offset_map is None:
        return ordered.drop("_mid").withColumn(out, F.lit(None).cast("long"))
    pos = (F.element_at(offset_map, part) + local + F.lit(1)).cast("long")
    return ordered.select(pos.alias(out), *[c for c in df.columns])
