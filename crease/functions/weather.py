"""Decoding stored weather lookup replies.

A reply body is JSON with an ``hourly`` array of objects; the first element, whatever its
time, describes the match.  Decoding is done by Spark's JSON reader on the executors:
no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields read from the first hourly element and the feature names they become.
HOURLY_FIELDS = ("temp", "humidity", "wind_speed", "dew_point")
METRIC_PREFIX = "match_"
METRIC_COLUMNS = tuple(METRIC_PREFIX + f for f in HOURLY_FIELDS)

HOURLY_SCHEMA = "struct<hourly: array<struct<{}>>>".format(", ".join(f"{f}: double" for f in HOURLY_FIELDS))

OK_STATUS = 200


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_json(body: Column) -> Column:
    """Whether the whole text is one JSON value.  Spark's readers stop after the first value;
    within brackets and within braces, whatever follows it breaks one of the two."""
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    return F.coalesce(F.size(listed) == 1, F.lit(False)) & F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNotNull()


def first_hourly(body: Column | str) -> Column:
    """The first ``hourly`` element as a struct of doubles, or null.

    Whole numbers read as doubles; an absent or non-numeric field, text such as "NaN"
    included, is null.  The struct is
    null when the body is null, not JSON, has no ``hourly``, or ``hourly`` is null, empty
    or not an array of objects.
    """
    body = _col(body)
    parsed = F.from_json(F.when(_is_json(body), body), HOURLY_SCHEMA)
    return F.get(parsed.getField("hourly"), 0)


def _finite(x: Column) -> Column:
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def hourly_metrics(body: Column | str) -> list[Column]:
    """The four ``match_*`` columns taken from the first hourly element."""
    first = first_hourly(body)
    return [_finite(first.getField(f)).alias(METRIC_PREFIX + f) for f in HOURLY_FIELDS]


def reply_kind(status: Column | str, body: Column | str) -> Column:
    """Classify a stored reply: ``failed``, ``no_body``, ``not_json``, ``error_object``,
    ``empty_hourly`` or ``ok``."""
    status, body = _col(status), _col(body)
    doc = F.try_parse_json(body)
    hourly = F.try_variant_get(doc, "$.hourly", "variant")
    items = F.try_variant_get(doc, "$.hourly", "array<variant>")
    return (
        F.when(status != F.lit(OK_STATUS), F.lit("failed"))
        .when(body.isNull(), F.lit("no_body"))
        .when(~_is_json(body), F.lit("not_json"))
        .when(hourly.isNull(), F.lit("error_object"))
        .when(F.is_variant_null(hourly) | (F.size(items) == 0), F.lit("empty_hourly"))
        .otherwise(F.lit("ok"))
    )


def hourly_length(body: Column | str) -> Column:
    """Length of the ``hourly`` array, null when it is not an array."""
    items = F.try_variant_get(F.try_parse_json(_col(body)), "$.hourly", "array<variant>")
    return F.when(items.isNotNull(), F.size(items))
