"""Column helpers: time windows, percentages, ages and text normalisation.

All helpers return :class:`pyspark.sql.Column` objects so that they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reports are evaluated at this instant unless a caller passes another one.
DEFAULT_AS_OF = _dt.datetime(2024, 4, 1, 0, 0, 0)

MICROS = 1_000_000


def ts_lit(value: _dt.datetime) -> Column:
    """A timestamp literal, read in the session time zone (UTC)."""
    return F.lit(value).cast("timestamp")


def trailing(ts: Column | str, as_of: _dt.datetime, seconds: float) -> Column:
    """``as_of - W < ts <= as_of``: the trailing window used by every report."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts > ts_lit(as_of - _dt.timedelta(seconds=seconds))) & (ts <= ts_lit(as_of))


def between_open_closed(ts: Column, lo: _dt.datetime, hi: _dt.datetime) -> Column:
    """``lo < ts <= hi``."""
    return (ts > ts_lit(lo)) & (ts <= ts_lit(hi))


def norm(c: Column | str) -> Column:
    """Trimmed, lower-cased text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def blank(c: Column | str) -> Column:
    """True when the text is null or only white space."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (F.trim(c) == "")


def pct(a: Column, b: Column, digits: int = 2) -> Column:
    """``round(100 * a / b, digits)``; null when ``b`` is zero or null."""
    return F.round(F.try_divide(a.cast("double") * 100.0, b.cast("double")), digits)


def ipct(a: Column, b: Column) -> Column:
    """Truncated integer percentage ``100 * a div b``; null when ``b`` is zero."""
    return F.when(b != 0, (a.cast("long") * 100) / b.cast("long")).cast("double").cast("long")


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def whole_seconds(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor(micros_between(later, earlier) / F.lit(MICROS)).cast("long")


def hour_floor(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("hour", ts)


def hour_ceil(ts: Column | str) -> Column:
    """The first clock hour at or after ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    step = 3600 * MICROS
    us = F.unix_micros(ts)
    return F.timestamp_micros(F.ceil(us / F.lit(step)).cast("long") * F.lit(step))


def day_ceil(ts: Column | str) -> Column:
    """The first midnight at or after ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    step = 86400 * MICROS
    us = F.unix_micros(ts)
    return F.timestamp_micros(F.ceil(us / F.lit(step)).cast("long") * F.lit(step))


def bucket_floor(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    step = seconds * MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def round_half_up(c: Column, digits: int = 0) -> Column:
    """SQL ROUND (half away from zero)."""
    return F.round(c, digits)


def status_kind(status: Column | str) -> Column:
    """Normalised run status: success, failure, running or other."""
    s = norm(status)
    return (
        F.when(s == "success", "success")
        .when(s.isin("failed", "error"), "failure")
        .when(s == "running", "running")
        .otherwise("other")
    )


def alert_level(level: Column | str) -> Column:
    """Normalised alert level: critical, warning or info; null for anything else."""
    lv = norm(level)
    lv = F.when(lv == "error", "critical").otherwise(lv)
    return F.when(lv.isin("critical", "warning", "info"), lv)


def days_covering(df, as_of: _dt.datetime, seconds: float, column: str = "day"):
    """Restrict a day-partitioned table to the days of a trailing window.

    Spark cannot derive a partition filter from a filter on ``ts``; when the
    table carries the partition column, this adds it so that only the window's
    day folders are listed and read.  Tables without the column pass unchanged.
    """
    if column not in df.columns:
        return df
    lo = (as_of - _dt.timedelta(seconds=seconds)).date()
    return df.where(F.col(column).between(F.lit(lo), F.lit(as_of.date())))



def count_at_most(values: str, value: Column) -> Column:
    """How many entries of the sorted array column ``values`` are at most ``value``, by binary search."""
    size = F.size(values)

    def halve(s: Column, _: Column) -> Column:
        middle = F.greatest(F.floor((s["low"] + s["high"] + 1) / 2).cast("int"), F.lit(1))
        right = F.try_element_at(values, middle) <= value
        return F.struct(F.when(right, middle).otherwise(s["low"]).alias("low"), F.when(right, s["high"]).otherwise(middle - 1).alias("high"))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(size + 1)).cast("int"))
    return F.aggregate(steps, F.struct(F.lit(0).alias("low"), size.alias("high")), halve)["low"]
