"""Ordered computations per key without putting a whole key into one task.

Running counts and previous/next values along an order are computed inside
(key, bucket) partitions, where a bucket is a slice of the order (a day of
time, a block of line numbers).  What crosses bucket boundaries is carried by
a small table of per-bucket summaries (one row per key and bucket), whose own
window per key holds one row per bucket only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_count(df: DataFrame, keys: list[str], order: list[str], flag: Column, bucket: Column,
                  name: str, inclusive: bool = True) -> DataFrame:
    """Add ``name``: flagged rows of the key up to this row in ``order`` (this row included when ``inclusive``).

    ``bucket`` must be non-decreasing along ``order``.
    """
    return running_sum(df, keys, order, F.coalesce(flag, F.lit(False)).cast("long"), bucket, name, inclusive)


def running_sum(df: DataFrame, keys: list[str], order: list[str], amount: Column, bucket: Column,
                name: str, inclusive: bool = True) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the key's rows up to this one in ``order``."""
    d = df.withColumn("_bk", bucket).withColumn("_fl", amount)
    end = 0 if inclusive else -1
    part = Window.partitionBy(*keys, "_bk")
    w = part.orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumn("_local", F.coalesce(F.sum("_fl").over(w), F.lit(0))).withColumn("_tot", F.sum("_fl").over(part))
    # Bucket totals come from the same window partitioning, so their branch reuses its shuffle.
    totals = d.select(*keys, "_bk", "_tot").dropDuplicates([*keys, "_bk"])
    wb = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bk", F.coalesce(F.sum("_tot").over(wb), F.lit(0)).alias("_off"))
    return d.join(offsets, [*keys, "_bk"]).withColumn(name, F.col("_off") + F.col("_local")).drop(
        "_bk", "_fl", "_local", "_tot", "_off")


def running_max(df: DataFrame, keys: list[str], order: list[str], value: Column, bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the key up to this row in ``order``; nulls are skipped."""
    d = df.withColumn("_bk", bucket).withColumn("_v", value)
    part = Window.partitionBy(*keys, "_bk")
    w = part.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_in", F.max("_v").over(w)).withColumn("_top", F.max("_v").over(part))
    tops = d.select(*keys, "_bk", "_top").dropDuplicates([*keys, "_bk"])
    wb = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = tops.select(*keys, "_bk", F.max("_top").over(wb).alias("_earlier"))
    return d.join(earlier, [*keys, "_bk"]).withColumn(name, F.greatest("_in", "_earlier")).drop(
        "_bk", "_v", "_in", "_top", "_earlier")


def previous_value(df: DataFrame, keys: list[str], order: list[str], value: str, bucket: Column, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the key in ``order`` (null for the first)."""
    d = df.withColumn("_bk", bucket)
    part = Window.partitionBy(*keys, "_bk")
    w = part.orderBy(*order)
    d = (d.withColumn("_prev", F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
         .withColumn("_last", F.max_by(value, F.struct(*order)).over(part)))
    last = d.select(*keys, "_bk", "_last").dropDuplicates([*keys, "_bk"])
    wb = Window.partitionBy(*keys).orderBy("_bk")
    carry = last.select(*keys, "_bk", F.lag("_last").over(wb).alias("_carry"))
    d = d.join(carry, [*keys, "_bk"])
    return d.withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))).drop(
        "_bk", "_prev", "_first", "_last", "_carry")


def next_after(df: DataFrame, keys: list[str], ts: str, candidate: Column, value: Column, bucket: Column, name: str,
               order: list[str] | None = None) -> DataFrame:
    """Add ``name``: the smallest ``value`` of candidate rows of the key with ``ts`` strictly later than this row's.

    ``value`` must be ordered like ``ts`` (for example ``struct(ts, id)``).  With
    ``order`` (a total row order such as ``["ts", "id"]``), "later" means later
    in that order, so rows tied on ``ts`` count when they come after.
    """
    d = df.withColumn("_bk", bucket).withColumn("_cand", F.when(candidate, value))
    # Rows run from last to first: a frame that starts with the partition grows by one row at a time.
    if order is None:
        w = Window.partitionBy(*keys, "_bk").orderBy((-F.unix_micros(ts)).asc_nulls_last()).rangeBetween(Window.unboundedPreceding, -1)
    else:
        w = Window.partitionBy(*keys, "_bk").orderBy(*map(F.desc, order)).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.min("_cand").over(w)).withColumn("_f", F.min("_cand").over(Window.partitionBy(*keys, "_bk")))
    firsts = d.select(*keys, "_bk", "_f").dropDuplicates([*keys, "_bk"])
    wb = Window.partitionBy(*keys).orderBy(F.desc("_bk")).rowsBetween(Window.unboundedPreceding, -1)
    later = firsts.select(*keys, "_bk", F.min("_f").over(wb).alias("_later"))
    d = d.join(later, [*keys, "_bk"])
    return d.withColumn(name, F.coalesce("_in", "_later")).drop("_bk", "_cand", "_in", "_f", "_later")
