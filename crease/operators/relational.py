"""Generic relational operators: projections, grouping, deduplication and joins.

Every operator takes column names as arguments and returns a lazy DataFrame.  Row order
never carries meaning: where "first" or "latest" matters, the caller names the ordering
columns and the operator resolves it with an aggregate, which Spark combines map-side
before the shuffle, so a key holding a large share of the rows does not land whole in
one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Dimension tables up to this many rows are broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in cols])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, cols: Sequence[str], *, strict: bool = False) -> DataFrame:
    """Drop ``cols``.  With ``strict`` an absent column is an error instead of a no-op."""
    if strict:
        missing = [c for c in cols if c not in df.columns]
        if missing:
            raise ValueError(f"cannot drop absent columns {missing}; present: {df.columns}")
    return df.drop(*cols)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of numeric columns (booleans, strings and dates excluded)."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]


def select_numeric(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    return select_columns(df, numeric_columns(df, exclude))


def all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def group_sum(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Sum ``value`` per group of ``keys``.

    Rows with a null key belong to no group; a group whose values are all null sums to 0,
    never null.  The sum is partially aggregated before the shuffle, so skewed keys are cheap.
    """
    return (
        df.where(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(out))
    )


def _pick_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *, latest: bool) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(f"`{c}`") for c in others])
    order = F.struct(*[F.col(c) for c in order_by])
    pick = F.max_by(packed, order) if latest else F.min_by(packed, order)
    picked = df.groupBy(*keys).agg(pick.alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col("_row").getField(c).alias(c) for c in df.columns])


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the one that sorts first by ``order_by``.

    Implemented as ``min_by`` over a struct of the row, an aggregate rather than a window,
    so a hot key is reduced map-side instead of being sorted in one task.
    """
    return _pick_by(df, keys, order_by, latest=False)


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the one that sorts last by ``order_by``."""
    return _pick_by(df, keys, order_by, latest=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows.  A larger table is returned unmarked and
    Spark joins it with a shuffle (or, under adaptive execution, broadcasts it if its
    measured size turns out small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def inner_join(left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str]) -> DataFrame:
    """Inner equi-join keeping both key columns; unmatched rows on either side are lost."""
    cond = [left[a] == right[b] for a, b in zip(left_on, right_on, strict=True)]
    return left.join(right, cond, "inner")


def null_safe_left_join(left: DataFrame, right: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Left join where each ``left column -> right column`` pair matches with null equal to
    null, as a pandas merge does.  A left row matching k right rows appears k times."""
    cond = None
    for a, b in on.items():
        term = left[a].eqNullSafe(right[b])
        cond = term if cond is None else cond & term
    return left.join(right, cond, "left")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows, null equal to null."""
    return df.distinct()


def changed_columns(df: DataFrame, keys: Sequence[str], cols: Sequence[str], out: str = "changed") -> DataFrame:
    """Per group of ``keys``: the names of ``cols`` whose values are not all equal in the
    group (null counts as a value that differs from any other), in the order given.

    Each column needs only its distinct count and a null count, both map-side combinable.
    """
    aggs = []
    for c in cols:
        aggs.append(F.count_distinct(F.col(f"`{c}`")).alias(f"_d_{c}"))
        aggs.append(F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n_{c}"))
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    flags = [
        F.when(
            (F.col(f"_d_{c}") > 1) | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("_rows"))),
            F.lit(c),
        )
        for c in cols
    ]
    return grouped.select(*keys, F.array_compact(F.array(*flags)).alias(out))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``keys`` group in ``order_by`` order, numbered 1..k.

    ``order_by`` must be a total order within a group.  The ``row_number() <= k`` filter
    lets Spark insert a partial per-group limit before the shuffle, so at most ``k`` rows
    per group and input partition are exchanged even when one group is huge.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
