"""Load validation: per-column completeness profiles and side tables for rejected rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(df: DataFrame, cols: Sequence[str] | None = None, *, padded: bool = False) -> DataFrame:
    """One row per column: ``rows``, ``nulls``, ``blanks`` (non-null text that is empty or
    only white space; 0 for other types), optionally ``padded`` (text with leading or
    trailing white space) and ``distinct_values`` (distinct non-null values).

    The table is unpivoted to ``(column_name, value)`` so that all columns are profiled by
    one aggregation keyed by column name; the distinct counts are computed in two
    map-side-combined phases rather than one wide expansion per column.
    """
    cols = list(cols) if cols is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    text_cols = [c for c in cols if isinstance(types[c], T.StringType)]
    as_text = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in cols])
    long = as_text.unpivot([], cols, "column_name", "value")
    is_text = F.col("column_name").isin(text_cols) & F.col("value").isNotNull()
    blank = is_text & (F.regexp_replace("value", r"\s", "") == "")
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(blank).alias("blanks"),
    ]
    if padded:
        aggs.append(F.count_if(is_text & F.col("value").rlike(r"^\s|\s$")).alias("padded"))
    aggs.append(F.count_distinct("value").alias("distinct_values"))
    return long.groupBy("column_name").agg(*aggs)


def write_side_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` (replacing an earlier one) and return
    the table read back, so callers continue from the stored rows rather than
    recomputing them."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
