"""Exact interpolated percentiles without a per-group in-memory value map.

Percentile ``p`` of ``n`` sorted values ``v[0..n-1]`` is the linear
interpolation at position ``p * (n - 1)``.  Values are first counted per
(group, value) with map-side partial aggregation.  The rank of each distinct
value is its cumulative count within the group: it is computed inside
(group, band) partitions, where the bands cut the group's distinct values at
their approximate quantiles (a bounded-memory sketch), and the totals of the
group's lower bands are added.  A group holding most of the values is thus
sorted by as many tasks as it has bands.  A final grouped aggregate picks the
two values around each position and interpolates; the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BANDS = 100


def exact_percentiles(df: DataFrame, keys: list[str], value: Column, ps: tuple[float, ...], names: list[str],
                      bands: int = BANDS) -> DataFrame:
    """One row per group: ``names[i]`` is the exact percentile ``ps[i]`` of ``value`` (nulls ignored)."""
    gk = list(keys) or ["_g"]
    v = df.select(*keys, value.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if not keys:
        v = v.withColumn("_g", F.lit(0))
    hist = v.groupBy(*gk, "_v").agg(F.count("*").alias("_c"))
    cuts = [i / bands for i in range(1, bands)]
    # Cut at quantiles of the distinct values: the windows below sort distinct values.
    bounds = hist.groupBy(*gk).agg(F.percentile_approx("_v", cuts, 1000).alias("_cuts"))
    h, b = hist.alias("h"), bounds.alias("b")
    hist = h.join(b, [F.col(f"h.{k}").eqNullSafe(F.col(f"b.{k}")) for k in gk]).select("h.*", "b._cuts")
    # Band = number of cut points at or below the value: non-decreasing in the value.
    hist = hist.withColumn("_bk", F.size(F.filter("_cuts", lambda c: c <= F.col("_v")))).drop("_cuts")
    part = Window.partitionBy(*gk, "_bk")
    hist = hist.withColumn("_local", F.coalesce(F.sum("_c").over(part.orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)),
                                                F.lit(0))).withColumn("_tot", F.sum("_c").over(part))
    totals = hist.select(*gk, "_bk", "_tot").dropDuplicates([*gk, "_bk"])
    lower = Window.partitionBy(*gk).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*gk, "_bk", F.coalesce(F.sum("_tot").over(lower), F.lit(0)).alias("_off"),
                            F.sum("_tot").over(Window.partitionBy(*gk)).alias("_n"))
    h, o = hist.alias("h"), offsets.alias("o")
    hist = h.join(o, [F.col(f"h.{k}").eqNullSafe(F.col(f"o.{k}")) for k in [*gk, "_bk"]]).select(
        "h.*", (F.col("o._off") + F.col("h._local")).alias("_before"), "o._n")
    # Ranks [_before, _before + _c) hold this value.
    aggs = []
    for p, name in zip(ps, names):
        pos = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)

        def covers(r: Column) -> Column:
            return (F.col("_before") <= r) & (r < F.col("_before") + F.col("_c"))

        aggs += [F.max(F.when(covers(lo), F.col("_v"))).alias(f"{name}_lo"), F.max(F.when(covers(hi), F.col("_v"))).alias(f"{name}_hi"),
                 F.max(pos - lo).alias(f"{name}_f")]
    a = hist.groupBy(*gk).agg(*aggs)
    return a.select(*keys, *[
        (F.col(f"{n}_lo") + F.col(f"{n}_f") * (F.col(f"{n}_hi") - F.col(f"{n}_lo"))).alias(n) for n in names
    ])
