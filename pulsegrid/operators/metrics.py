"""Metric time series: summaries, rollups, latest values, percentiles and trends.

Input is the narrow sample table ``(id, component, metric_name, metric_value,
metric_unit, ts, labels)``.  Components and names are used as stored; samples
with a null value are ignored and repeated rows count each time unless an
operator says otherwise.  Every aggregate is a hash aggregate with a map-side
partial step, so a hot series costs one partial row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.expr import (
    DEFAULT_AS_OF,
    days_covering,
    hour_floor,
    pct,
    trailing,
    ts_lit,
    whole_seconds,
)
from pulsegrid.functions.labels import label, parse_labels
from pulsegrid.functions.ordered import next_after, running_count
from pulsegrid.functions.quantiles import exact_percentiles
from pulsegrid.sources.tables import read_table, table_job
from pulsegrid.functions.sqlref import normalise_module

DAY = 86400
HOUR = 3600
WEEK = 7 * DAY

SERIES = ["component", "metric_name"]


def valued(samples: DataFrame) -> DataFrame:
    return samples.where(F.col("metric_value").isNotNull())


def _stats(value: str = "metric_value") -> list:
    v = F.col(value)
    return [
        F.avg(v.cast("double")).alias("avg_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.count(v).alias("samples"),
    ]


def collapse_repeats(samples: DataFrame) -> DataFrame:
    """Rows that repeat an id are copies; keep one of each."""
    return samples.dropDuplicates(["id"])


def series(samples: DataFrame, component: str | None, name: str) -> DataFrame:
    cond = F.col("metric_name") == name
    if component is not None:
        cond = cond & (F.col("component") == component)
    return valued(samples).where(cond)


# --------------------------------------------------------------------------- summaries


def metrics_summary(samples: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = DAY) -> DataFrame:
    """Per component and metric over the trailing window: avg, min, max, count, last time."""
    samples = days_covering(samples, as_of, window)
    return (
        valued(samples)
        .where(trailing("ts", as_of, window))
        .groupBy(*SERIES)
        .agg(*_stats(), F.max("ts").alias("last_ts"))
    )


METRICS_SUMMARY_SQL = """
SELECT component, metric_name, avg(metric_value::DOUBLE) AS avg_value, min(metric_value) AS min_value,
       max(metric_value) AS max_value, count(metric_value) AS samples, max(ts) AS last_ts
FROM metric_samples
WHERE metric_value IS NOT NULL
  AND ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY component, metric_name
"""


def latest_metric(samples: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = HOUR) -> DataFrame:
    """Newest value and labels per series in the window; ties on ts go to the greatest id."""
    samples = days_covering(samples, as_of, window)
    newest = F.max_by(
        F.struct("metric_value", "labels", "ts"), F.struct("ts", "id")
    )
    return (
        valued(samples)
        .where(trailing("ts", as_of, window))
        .groupBy(*SERIES)
        .agg(newest.alias("n"))
        .select(*SERIES, "n.metric_value", "n.labels", "n.ts")
    )


LATEST_METRIC_SQL = """
SELECT component, metric_name, arg_max_null(metric_value, (ts, id)) AS metric_value,
       arg_max_null(labels, (ts, id)) AS labels, max(ts) AS ts
FROM metric_samples
WHERE metric_value IS NOT NULL
  AND ts > TIMESTAMPTZ '2024-03-31 23:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY component, metric_name
"""

SNAPSHOT_METRICS = [
    "cpu_usage_percent",
    "memory_usage_percent",
    "disk_usage_percent",
    "db_connections_active",
    "service_availability",
    "cache_hit_rate_percent",
]


def latest_snapshot(samples: DataFrame, names: list[str] = SNAPSHOT_METRICS) -> DataFrame:
    """One wide row per component: each named metric's own latest value and the newest time.

    A single grouped aggregate with one conditional ``max_by`` per name replaces
    the per-metric correlated subqueries of a row store.
    """
    s = valued(samples).where(F.col("metric_name").isin(names))
    aggs = [
        F.max_by("metric_value", F.when(F.col("metric_name") == n, F.struct("ts", "id"))).alias(n)
        for n in names
    ]
    return s.groupBy("component").agg(*aggs, F.max("ts").alias("newest_ts"))


LATEST_SNAPSHOT_SQL = """
SELECT component,
       arg_max(metric_value, (ts, id)) FILTER (WHERE metric_name = 'cpu_usage_percent') AS cpu_usage_percent,
       arg_max(metric_value, (ts, id)) FILTER (WHERE metric_name = 'memory_usage_percent') AS memory_usage_percent,
       arg_max(metric_value, (ts, id)) FILTER (WHERE metric_name = 'disk_usage_percent') AS disk_usage_percent,
       arg_max(metric_value, (ts, id)) FILTER (WHERE metric_name = 'db_connections_active') AS db_connections_active,
       arg_max(metric_value, (ts, id)) FILTER (WHERE metric_name = 'service_availability') AS service_availability,
       arg_max(metric_value, (ts, id)) FILTER (WHERE metric_name = 'cache_hit_rate_percent') AS cache_hit_rate_percent,
       max(ts) AS newest_ts
FROM metric_samples
WHERE metric_value IS NOT NULL
  AND metric_name IN ('cpu_usage_percent', 'memory_usage_percent', 'disk_usage_percent', 'db_connections_active',
                      'service_availability', 'cache_hit_rate_percent')
GROUP BY component
"""


def with_ratio(snapshot: DataFrame, name: str, num: str, den: str) -> DataFrame:
    """Derived ratio ``100 * num / den``, 0 when the denominator is not positive."""
    return snapshot.withColumn(
        name,
        F.when(F.col(den) > 0, F.col(num).cast("double") * 100.0 / F.col(den).cast("double")).otherwise(0.0),
    )


def hourly_rollup(samples: DataFrame) -> DataFrame:
    """Avg, min, max and count per series and UTC clock hour over all history."""
    return (
        valued(samples)
        .groupBy(*SERIES, hour_floor("ts").alias("hour"))
        .agg(*_stats())
    )


HOURLY_ROLLUP_SQL = """
SELECT component, metric_name, date_trunc('hour', ts) AS hour, avg(metric_value::DOUBLE) AS avg_value,
       min(metric_value) AS min_value, max(metric_value) AS max_value, count(*) AS samples
FROM metric_samples WHERE metric_value IS NOT NULL
GROUP BY 1, 2, 3
"""


def rollup_metrics(samples: DataFrame, periods: tuple[str, ...] = ("day", "week")) -> DataFrame:
    """Avg, min, max and count per series for several periods in one scan.

    Each sample is tagged with its bucket for every period (``date_trunc``; weeks
    start on Monday) and the tagged rows are aggregated together.
    """
    buckets = F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "ts").alias("bucket_start")) for p in periods])
    return (
        valued(samples)
        .select(*SERIES, "metric_value", F.explode(buckets).alias("b"))
        .groupBy(*SERIES, "b.period", "b.bucket_start")
        .agg(*_stats())
    )


WEEKLY_ROLLUP_SQL = """
SELECT component, metric_name, p.period, date_trunc(p.period, ts) AS bucket_start,
       avg(metric_value::DOUBLE) AS avg_value, min(metric_value) AS min_value, max(metric_value) AS max_value,
       count(*) AS samples
FROM metric_samples, (VALUES ('day'), ('week')) AS p(period)
WHERE metric_value IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def metric_percentiles(
    samples: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    ps: tuple[float, ...] = (0.5, 0.95, 0.99),
    window: int = WEEK,
) -> DataFrame:
    """Exact interpolated percentiles (position ``p*(n-1)``) with avg, min, max and count.

    Percentiles come from a distributed (series, value) histogram rather than a
    per-series value map, so a hot series costs a sort of its distinct values.
    """
    samples = days_covering(samples, as_of, window)
    v = F.col("metric_value").cast("double")
    names = [f"p{int(round(p * 100))}" for p in ps]
    s = valued(samples).where(trailing("ts", as_of, window))
    q = exact_percentiles(s, SERIES, F.col("metric_value"), ps, names)
    stats = s.groupBy(*SERIES).agg(
        F.avg(v).alias("avg_value"), F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.count(v).alias("samples"))
    return q.join(stats, SERIES).select(*SERIES, *names, "avg_value", "min_value", "max_value", "samples")


METRIC_PERCENTILES_SQL = """
SELECT component, metric_name,
       quantile_cont(metric_value::DOUBLE, 0.5) AS p50, quantile_cont(metric_value::DOUBLE, 0.95) AS p95,
       quantile_cont(metric_value::DOUBLE, 0.99) AS p99, avg(metric_value::DOUBLE) AS avg_value,
       min(metric_value)::DOUBLE AS min_value, max(metric_value)::DOUBLE AS max_value, count(*) AS samples
FROM metric_samples
WHERE metric_value IS NOT NULL
  AND ts > TIMESTAMPTZ '2024-03-25 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY 1, 2
"""


def approx_quantiles(samples: DataFrame, ps: tuple[float, ...] = (0.5, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate daily quantiles per series (rank error at most n/accuracy), exact count."""
    v = F.col("metric_value").cast("double")
    names = [f"p{int(round(p * 100))}" for p in ps]
    return (
        valued(samples)
        .groupBy(*SERIES, F.to_date("ts").alias("day"))
        .agg(F.percentile_approx(v, [float(p) for p in ps], accuracy).alias("ps"), F.count(v).alias("samples"))
        .select(*SERIES, "day", *[F.col("ps")[i].alias(n) for i, n in enumerate(names)], "samples")
    )


def metric_by_label(
    samples: DataFrame,
    name: str = "tile_generation_time_ms",
    key: str = "zoom",
    as_of: dt.datetime = DEFAULT_AS_OF,
    window: int = WEEK,
) -> DataFrame:
    """Avg and count per value of one label; samples without the label are dropped."""
    samples = days_covering(samples, as_of, window)
    return (
        valued(samples)
        .where((F.col("metric_name") == name) & trailing("ts", as_of, window))
        .select(label(parse_labels("labels"), key).alias(key), "metric_value")
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.avg(F.col("metric_value").cast("double")).alias("avg_value"), F.count("*").alias("samples"))
    )


METRIC_BY_LABEL_SQL = """
WITH s AS (
  SELECT metric_value, string_split(coalesce(labels, ''), ',') AS items FROM metric_samples
  WHERE metric_value IS NOT NULL AND metric_name = 'tile_generation_time_ms'
    AND ts > TIMESTAMPTZ '2024-03-25 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
z AS (SELECT metric_value, list_filter(items, lambda x: strpos(x, '=') > 0 AND trim(split_part(x, '=', 1)) = 'zoom') AS hits FROM s)
SELECT trim(substr(hits[-1], strpos(hits[-1], '=') + 1)) AS zoom, avg(metric_value::DOUBLE) AS avg_value, count(*) AS samples
FROM z WHERE len(hits) > 0
GROUP BY 1
"""


def metric_series(
    samples: DataFrame,
    component: str = "wms",
    name: str = "tile_generation_time_ms",
    require: str = "zoom",
    columns: tuple[str, ...] = ("zoom", "layer"),
    as_of: dt.datetime = DEFAULT_AS_OF,
    window: int = DAY,
) -> DataFrame:
    """Samples of one series in the window that carry a label, with labels spread into columns."""
    samples = days_covering(samples, as_of, window)
    s = (
        samples.where((F.col("component") == component) & (F.col("metric_name") == name) & trailing("ts", as_of, window))
        .withColumn("m", parse_labels("labels"))
        .where(F.map_contains_key("m", require))
    )
    return s.select("id", "ts", "metric_value", *[label(F.col("m"), c).alias(c) for c in columns])


METRIC_SERIES_SQL = """
WITH s AS (
  SELECT id, ts, metric_value, string_split(coalesce(labels, ''), ',') AS items FROM metric_samples
  WHERE component = 'wms' AND metric_name = 'tile_generation_time_ms'
    AND ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
z AS (SELECT id, ts, metric_value,
             list_filter(items, lambda x: strpos(x, '=') > 0 AND trim(split_part(x, '=', 1)) = 'zoom') AS zs,
             list_filter(items, lambda x: strpos(x, '=') > 0 AND trim(split_part(x, '=', 1)) = 'layer') AS ls FROM s)
SELECT id, ts, metric_value, trim(substr(zs[-1], strpos(zs[-1], '=') + 1)) AS zoom,
       CASE WHEN len(ls) > 0 THEN trim(substr(ls[-1], strpos(ls[-1], '=') + 1)) END AS layer
FROM z WHERE len(zs) > 0
"""


# --------------------------------------------------------------------------- trends and rates


def cache_and_error_rates(samples: DataFrame, component: str = "wms") -> DataFrame:
    """Hourly request sum, mean error rate and truncated mean cache-hit rate of one component."""
    n, v = F.col("metric_name"), F.col("metric_value")
    return (
        samples.where((F.col("component") == component) & F.col("ts").isNotNull())
        .groupBy(hour_floor("ts").alias("hour"))
        .agg(
            F.coalesce(F.sum(F.when(n == "request_count", v)), F.lit(0)).cast("decimal(38,6)").alias("requests"),
            F.avg(F.when(n == "error_rate_percent", v.cast("double"))).alias("avg_error_rate"),
            F.avg(F.when(n == "cache_hit_rate_percent", v.cast("double"))).cast("long").alias("cache_hit_pct"),
        )
    )


CACHE_AND_ERROR_RATES_SQL = """
SELECT date_trunc('hour', ts) AS hour,
       coalesce(sum(metric_value) FILTER (WHERE metric_name = 'request_count'), 0)::DECIMAL(38,6) AS requests,
       avg(metric_value::DOUBLE) FILTER (WHERE metric_name = 'error_rate_percent') AS avg_error_rate,
       trunc(avg(metric_value::DOUBLE) FILTER (WHERE metric_name = 'cache_hit_rate_percent'))::BIGINT AS cache_hit_pct
FROM metric_samples WHERE component = 'wms' AND ts IS NOT NULL
GROUP BY 1
"""


def metric_trend(samples: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, component: str = "api", window: int = WEEK) -> DataFrame:
    """Wide hourly table: request and error sums (0 when absent) and mean response time."""
    samples = days_covering(samples, as_of, window)
    n, v = F.col("metric_name"), F.col("metric_value")
    return (
        valued(samples)
        .where((F.col("component") == component) & trailing("ts", as_of, window))
        .groupBy(hour_floor("ts").alias("hour"))
        .agg(
            F.coalesce(F.sum(F.when(n == "request_count", v)), F.lit(0)).cast("decimal(38,6)").alias("requests"),
            F.coalesce(F.sum(F.when(n == "error_count", v)), F.lit(0)).cast("decimal(38,6)").alias("errors"),
            F.avg(F.when(n == "response_time_ms", v.cast("double"))).alias("avg_response_ms"),
        )
    )


METRIC_TREND_SQL = """
SELECT date_trunc('hour', ts) AS hour,
       coalesce(sum(metric_value) FILTER (WHERE metric_name = 'request_count'), 0)::DECIMAL(38,6) AS requests,
       coalesce(sum(metric_value) FILTER (WHERE metric_name = 'error_count'), 0)::DECIMAL(38,6) AS errors,
       avg(metric_value::DOUBLE) FILTER (WHERE metric_name = 'response_time_ms') AS avg_response_ms
FROM metric_samples
WHERE component = 'api' AND metric_value IS NOT NULL
  AND ts > TIMESTAMPTZ '2024-03-25 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY 1
"""


def period_over_period(samples: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, period: int = DAY) -> DataFrame:
    """Percent change of each series' mean in the last period against the one before, in one scan."""
    samples = days_covering(samples, as_of, 2 * period)
    v = F.col("metric_value").cast("double")
    cur = trailing("ts", as_of, period)
    prev = trailing("ts", as_of - dt.timedelta(seconds=period), period)
    agg = (
        valued(samples)
        .where(cur | prev)
        .groupBy(*SERIES)
        .agg(F.avg(F.when(cur, v)).alias("current_value"), F.avg(F.when(prev, v)).alias("previous_value"))
        .where(F.col("current_value").isNotNull())
    )
    c, p = F.col("current_value"), F.col("previous_value")
    fallback = (
        F.when(F.col("metric_name").endswith("_ms"), F.lit(0.0))
        .when(c > 0, F.lit(100.0))
        .otherwise(F.lit(0.0))
    )
    return agg.withColumn(
        "change_pct", F.when(p > 0, F.round(100.0 * (c - p) / p, 2)).otherwise(fallback)
    )


PERIOD_OVER_PERIOD_SQL = """
WITH a AS (
  SELECT component, metric_name,
         avg(metric_value::DOUBLE) FILTER (WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00') AS current_value,
         avg(metric_value::DOUBLE) FILTER (WHERE ts <= TIMESTAMPTZ '2024-03-31 00:00:00+00') AS previous_value
  FROM metric_samples
  WHERE metric_value IS NOT NULL
    AND ts > TIMESTAMPTZ '2024-03-30 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  GROUP BY 1, 2)
SELECT *, CASE WHEN previous_value > 0 THEN round(100 * (current_value - previous_value) / previous_value, 2)
               WHEN metric_name LIKE '%\\_ms' ESCAPE '\\' THEN 0.0
               WHEN current_value > 0 THEN 100.0 ELSE 0.0 END AS change_pct
FROM a WHERE current_value IS NOT NULL
"""

AVAILABILITY_METRICS = ["service_availability", "daemon_status", "etl_status", "export_status"]


def availability(samples: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, names: list[str] = AVAILABILITY_METRICS,
                 window: int = WEEK) -> DataFrame:
    """Up checks, total checks and 100 x mean of each 0/1 series, weighted by sample."""
    samples = days_covering(samples, as_of, window)
    v = F.col("metric_value")
    return (
        valued(samples)
        .where(F.col("metric_name").isin(names) & trailing("ts", as_of, window))
        .groupBy(*SERIES)
        .agg(
            F.count_if(v == 1).alias("up"),
            F.count(v).alias("total"),
            (F.avg(v.cast("double")) * 100.0).alias("availability_pct"),
        )
    )


AVAILABILITY_SQL = """
SELECT component, metric_name, count(*) FILTER (WHERE metric_value = 1) AS up, count(*) AS total,
       100 * avg(metric_value::DOUBLE) AS availability_pct
FROM metric_samples
WHERE metric_value IS NOT NULL
  AND metric_name IN ('service_availability', 'daemon_status', 'etl_status', 'export_status')
  AND ts > TIMESTAMPTZ '2024-03-25 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY 1, 2
"""


def outage_intervals(samples: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, component: str = "wms",
                     name: str = "service_availability", window: int = WEEK) -> DataFrame:
    """Outages of a 0/1 series: a 0 that is first or follows a 1, to the next 1 or ``as_of``.

    The previous value and the next 1 are found inside (series, hour)
    partitions and carried across hours by one per-hour summary row (the
    hour's last value and first 1), so no task sorts more than one hour of a
    series.
    """
    samples = days_covering(samples, as_of, window)
    s = collapse_repeats(series(samples, component, name).where(trailing("ts", as_of, window)))
    up = F.when(F.col("metric_value") == 0, 0).otherwise(1)
    s = s.select(*SERIES, "ts", "id", up.alias("up"), hour_floor("ts").alias("_hr"))
    up_ts = F.when(F.col("up") == 1, F.col("ts"))
    part = Window.partitionBy(*SERIES, "_hr")
    w, back = part.orderBy("ts", "id"), part.orderBy(F.desc("ts"), F.desc("id"))
    s = s.select(*SERIES, "_hr", "ts", "up", F.lag("up").over(w).alias("_prev"), (F.row_number().over(w) == 1).alias("_first"),
                 F.min(up_ts).over(back.rowsBetween(Window.unboundedPreceding, -1)).alias("_next"),
                 F.max_by("up", F.struct("ts", "id")).over(part).alias("_last"), F.min(up_ts).over(part).alias("_first_up"))
    # One row per (series, hour) carries the previous hour's last value and the first 1 of any later hour.
    hours = s.select(*SERIES, "_hr", "_last", "_first_up").dropDuplicates([*SERIES, "_hr"])
    wb = Window.partitionBy(*SERIES).orderBy("_hr")
    carry = hours.select(*SERIES, "_hr", F.lag("_last").over(wb).alias("_prev_hour"),
                         F.min("_first_up").over(
                             Window.partitionBy(*SERIES).orderBy(F.desc("_hr")).rowsBetween(Window.unboundedPreceding, -1)).alias("_later_up"))
    s = s.join(carry, [*SERIES, "_hr"]).select(
        "ts", "up", F.when(F.col("_first"), F.col("_prev_hour")).otherwise(F.col("_prev")).alias("prev"),
        F.coalesce("_next", "_later_up").alias("next_up"))
    starts = s.where((F.col("up") == 0) & (F.col("prev").isNull() | (F.col("prev") == 1)))
    end = F.coalesce(F.col("next_up"), ts_lit(as_of))
    return starts.select(
        F.col("ts").alias("outage_start"), end.alias("outage_end"), whole_seconds(end, F.col("ts")).alias("seconds")
    )


OUTAGE_INTERVALS_SQL = """
WITH s AS (
  SELECT DISTINCT ON (id) id, ts, CASE WHEN metric_value = 0 THEN 0 ELSE 1 END AS up
  FROM metric_samples
  WHERE component = 'wms' AND metric_name = 'service_availability' AND metric_value IS NOT NULL
    AND ts > TIMESTAMPTZ '2024-03-25 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
o AS (SELECT *, lag(up) OVER (ORDER BY ts, id) AS prev FROM s),
st AS (SELECT * FROM o WHERE up = 0 AND (prev IS NULL OR prev = 1))
SELECT outage_start, outage_end, floor(epoch(outage_end) - epoch(outage_start))::BIGINT AS seconds
FROM (SELECT st.ts AS outage_start,
             coalesce((SELECT min(s2.ts) FROM s s2 WHERE s2.up = 1 AND (s2.ts, s2.id) > (st.ts, st.id)),
                      TIMESTAMPTZ '2024-04-01 00:00:00+00') AS outage_end
      FROM st)
"""


def breach_windows(samples: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, component: str = "wms",
                   trigger: str = "error_rate_percent", observed: str = "tile_generation_time_ms",
                   threshold: float = 5.0, window: int = WEEK) -> DataFrame:
    """Mean of an observed metric from each breaching trigger sample to the next one.

    Triggers and observed samples pass once in time order, and every observed sample counts for the last
    trigger before it.  The triggers before an hour are carried in, so a long series is spread over its hours.
    """
    samples = days_covering(samples, as_of, window)
    trig = collapse_repeats(
        series(samples, component, trigger).where(trailing("ts", as_of, window) & (F.col("metric_value") > threshold))
    )
    trig = next_after(trig, SERIES, "ts", F.lit(True), F.col("ts"), hour_floor("ts"), "next_ts", order=["ts", "id"])
    trig = trig.select("ts", "id", F.struct(
        F.col("ts").alias("breach_start"), F.coalesce("next_ts", ts_lit(as_of)).alias("breach_end"), F.col("metric_value").alias("trigger_value")).alias("breach"))
    seen = series(samples, component, observed).where(F.col("ts") < ts_lit(as_of)).select("ts", "id", F.col("metric_value").cast("double").alias("seen"))
    rows = trig.unionByName(seen, allowMissingColumns=True).withColumns({"k": F.lit(1), "later": F.col("breach").isNull()})
    rows = running_count(rows, ["k"], ["ts", "later", "id"], ~F.col("later"), hour_floor("ts"), "n").where("n > 0")
    w = rows.groupBy("n").agg(F.max("breach").alias("breach"), F.avg("seen").alias("observed_avg"), F.count("seen").alias("samples"))
    return w.select("breach.*", "observed_avg", "samples")


BREACH_WINDOWS_SQL = """
WITH t AS (
  SELECT DISTINCT ON (id) id, ts, metric_value FROM metric_samples
  WHERE component = 'wms' AND metric_name = 'error_rate_percent' AND metric_value > 5
    AND ts > TIMESTAMPTZ '2024-03-25 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
iv AS (SELECT id, ts AS breach_start,
              coalesce(lead(ts) OVER (ORDER BY ts, id), TIMESTAMPTZ '2024-04-01 00:00:00+00') AS breach_end,
              metric_value AS trigger_value FROM t)
SELECT breach_start, breach_end, trigger_value, avg(o.metric_value::DOUBLE) AS observed_avg,
       count(o.metric_value) AS samples
FROM iv LEFT JOIN metric_samples o
  ON o.component = 'wms' AND o.metric_name = 'tile_generation_time_ms' AND o.metric_value IS NOT NULL
 AND o.ts >= iv.breach_start AND o.ts < iv.breach_end
GROUP BY 1, 2, 3, iv.id
"""


def align_series(samples: DataFrame, left: tuple[str, str] = ("wms", "response_time_ms"),
                 right: tuple[str, str] = ("wms", "error_rate_percent")) -> DataFrame:
    """Hourly means of two series paired by hour; only hours where both exist."""
    v = F.col("metric_value").cast("double")
    is_l = (F.col("component") == left[0]) & (F.col("metric_name") == left[1])
    is_r = (F.col("component") == right[0]) & (F.col("metric_name") == right[1])
    return (
        valued(samples)
        .where(is_l | is_r)
        .groupBy(hour_floor("ts").alias("hour"))
        .agg(F.avg(F.when(is_l, v)).alias("left_mean"), F.avg(F.when(is_r, v)).alias("right_mean"))
        .where(F.col("left_mean").isNotNull() & F.col("right_mean").isNotNull())
    )


ALIGN_SERIES_SQL = """
SELECT date_trunc('hour', ts) AS hour,
       avg(metric_value::DOUBLE) FILTER (WHERE metric_name = 'response_time_ms') AS left_mean,
       avg(metric_value::DOUBLE) FILTER (WHERE metric_name = 'error_rate_percent') AS right_mean
FROM metric_samples
WHERE component = 'wms' AND metric_value IS NOT NULL AND metric_name IN ('response_time_ms', 'error_rate_percent')
GROUP BY 1 HAVING left_mean IS NOT NULL AND right_mean IS NOT NULL
"""


def threshold_breaches(samples: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, name: str = "tile_generation_time_ms",
                       limit: float = 2000, window: int = DAY) -> DataFrame:
    """Samples strictly above a limit in the window, with the excess."""
    samples = days_covering(samples, as_of, window)
    v = F.col("metric_value")
    lim = F.lit(limit).cast("decimal(24,6)")
    return (
        valued(samples)
        .where((F.col("metric_name") == name) & trailing("ts", as_of, window) & (v > lim))
        .select("id", "component", "ts", "metric_value", (v - lim).cast("decimal(24,6)").alias("excess"))
    )


THRESHOLD_BREACHES_SQL = """
SELECT id, component, ts, metric_value, (metric_value - 2000)::DECIMAL(24,6) AS excess
FROM metric_samples
WHERE metric_name = 'tile_generation_time_ms' AND metric_value > 2000
  AND ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""

RESOURCE_LIMITS = {"cpu_usage_percent": 80, "memory_usage_percent": 85, "disk_usage_percent": 90}


def utilization_summary(samples: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, component: str = "infrastructure",
                        limits: dict[str, float] = RESOURCE_LIMITS, window: int = WEEK) -> DataFrame:
    """Min, max, avg and samples strictly above each metric's limit."""
    samples = days_covering(samples, as_of, window)
    lim = None
    for name, value in limits.items():
        cond = F.col("metric_name") == name
        lim = F.when(cond, F.lit(value)) if lim is None else lim.when(cond, F.lit(value))
    v = F.col("metric_value")
    return (
        valued(samples)
        .where((F.col("component") == component) & F.col("metric_name").isin(list(limits)) & trailing("ts", as_of, window))
        .groupBy("metric_name")
        .agg(
            F.min(v).alias("min_value"),
            F.max(v).alias("max_value"),
            F.avg(v.cast("double")).alias("avg_value"),
            F.count_if(v.cast("double") > lim).alias("above"),
            F.count(v).alias("samples"),
        )
    )


UTILIZATION_SUMMARY_SQL = """
SELECT metric_name, min(metric_value) AS min_value, max(metric_value) AS max_value,
       avg(metric_value::DOUBLE) AS avg_value,
       count(*) FILTER (WHERE metric_value > CASE metric_name WHEN 'cpu_usage_percent' THEN 80
                                                     WHEN 'memory_usage_percent' THEN 85 ELSE 90 END) AS above,
       count(*) AS samples
FROM metric_samples
WHERE component = 'infrastructure' AND metric_value IS NOT NULL
  AND metric_name IN ('cpu_usage_percent', 'memory_usage_percent', 'disk_usage_percent')
  AND ts > TIMESTAMPTZ '2024-03-25 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY 1
"""


def peak_periods(samples: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, component: str = "infrastructure",
                 names: tuple[str, ...] = ("cpu_usage_percent", "memory_usage_percent", "disk_usage_percent"),
                 k: int = 10, window: int = WEEK) -> DataFrame:
    """Hours ranked by the mean of the metrics' hourly maxima; incomplete hours are dropped."""
    samples = days_covering(samples, as_of, window)
    aliases = [n.replace("_usage_percent", "_max") for n in names]
    hourly = (
        valued(samples)
        .where((F.col("component") == component) & F.col("metric_name").isin(list(names)) & trailing("ts", as_of, window))
        .groupBy(hour_floor("ts").alias("hour"))
        .agg(*[F.max(F.when(F.col("metric_name") == n, F.col("metric_value"))).alias(a) for n, a in zip(names, aliases)])
        .dropna(subset=aliases)
    )
    score = sum(F.col(a).cast("double") for a in aliases) / float(len(aliases))
    top = hourly.withColumn("score", score).orderBy(F.desc("score"), F.asc("hour")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), F.asc("hour"))).cast("int"))


PEAK_PERIODS_SQL = """
WITH h AS (
  SELECT date_trunc('hour', ts) AS hour,
         max(metric_value) FILTER (WHERE metric_name = 'cpu_usage_percent') AS cpu_max,
         max(metric_value) FILTER (WHERE metric_name = 'memory_usage_percent') AS memory_max,
         max(metric_value) FILTER (WHERE metric_name = 'disk_usage_percent') AS disk_max
  FROM metric_samples
  WHERE component = 'infrastructure' AND metric_value IS NOT NULL
    AND ts > TIMESTAMPTZ '2024-03-25 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  GROUP BY 1),
s AS (SELECT *, (cpu_max::DOUBLE + memory_max::DOUBLE + disk_max::DOUBLE) / 3 AS score FROM h
      WHERE cpu_max IS NOT NULL AND memory_max IS NOT NULL AND disk_max IS NOT NULL)
SELECT *, row_number() OVER (ORDER BY score DESC, hour)::INTEGER AS rank FROM s
ORDER BY score DESC, hour LIMIT 10
"""


def cyclic_profile(samples: DataFrame, name: str = "service_availability") -> DataFrame:
    """Checks, failures (value 0) and failure pct per UTC hour of day; all 24 hours present."""
    v = F.col("metric_value")
    agg = (
        valued(samples)
        .where(F.col("metric_name") == name)
        .groupBy(F.hour("ts").alias("hour_of_day"))
        .agg(F.count(v).alias("checks"), F.count_if(v == 0).alias("failures"))
    )
    hours = samples.sparkSession.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    return (
        hours.join(F.broadcast(agg), "hour_of_day", "left")
        .select(
            "hour_of_day",
            F.coalesce("checks", F.lit(0)).cast("long").alias("checks"),
            F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
        )
        .withColumn("failure_pct", F.coalesce(pct(F.col("failures"), F.col("checks")), F.lit(0.0)))
    )


CYCLIC_PROFILE_SQL = """
WITH a AS (
  SELECT hour(ts) AS hour_of_day, count(*) AS checks, count(*) FILTER (WHERE metric_value = 0) AS failures
  FROM metric_samples WHERE metric_name = 'service_availability' AND metric_value IS NOT NULL GROUP BY 1)
SELECT h.hour_of_day::INTEGER AS hour_of_day, coalesce(checks, 0) AS checks, coalesce(failures, 0) AS failures,
       coalesce(round(100.0 * failures / nullif(checks, 0), 2), 0.0) AS failure_pct
FROM range(24) h(hour_of_day) LEFT JOIN a ON a.hour_of_day = h.hour_of_day
"""


def check_coverage(samples: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                   names: tuple[str, ...] = ("data_quality_score", "validation_status"), window: int = WEEK) -> DataFrame:
    """Distinct UTC days with a sample, and the mean value, per series."""
    samples = days_covering(samples, as_of, window)
    return (
        valued(samples)
        .where(F.col("metric_name").isin(list(names)) & trailing("ts", as_of, window))
        .groupBy(*SERIES)
        .agg(F.countDistinct(F.to_date("ts")).alias("days"), F.avg(F.col("metric_value").cast("double")).alias("avg_value"))
    )


CHECK_COVERAGE_SQL = """
SELECT component, metric_name, count(DISTINCT ts::DATE) AS days, avg(metric_value::DOUBLE) AS avg_value
FROM metric_samples
WHERE metric_value IS NOT NULL AND metric_name IN ('data_quality_score', 'validation_status')
  AND ts > TIMESTAMPTZ '2024-03-25 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY 1, 2
"""


def capacity_forecast(samples: DataFrame, component: str = "infrastructure", name: str = "disk_usage_percent",
                      limit: float = 90.0, horizons: tuple[int, ...] = (30, 90)) -> DataFrame:
    """Linear projection of a usage series from its daily means, with peak and p95.

    Daily means and raw samples are unioned and reduced by one global aggregate,
    so that the two levels of aggregation need no join; p95 is a scalar subquery
    over the value histogram.
    """
    s = series(samples, component, name).select(F.to_date("ts").alias("day"), F.col("metric_value").cast("double").alias("v"))
    daily = s.groupBy("day").agg(F.avg("v").alias("m")).select(F.col("m"), F.lit(None).cast("double").alias("v"))
    raw = s.select(F.lit(None).cast("double").alias("m"), "v")
    p95 = exact_percentiles(s, [], F.col("v"), (0.95,), ["p95"]).scalar()
    one = daily.unionByName(raw).agg(
        F.avg("m").alias("level"),
        ((F.max("m") - F.min("m")) / F.count("m")).alias("growth"),
        F.max("v").alias("peak"),
    ).withColumn("p95", p95)
    lv, g = F.col("level"), F.col("growth")
    return one.select(
        "level", "growth",
        *[(lv + F.lit(h) * g).alias(f"projection_{h}") for h in horizons],
        F.when(g != 0, (F.lit(limit) - lv) / g).alias("days_to_limit"),
        "peak", "p95",
    )


CAPACITY_FORECAST_SQL = """
WITH s AS (SELECT ts::DATE AS day, metric_value::DOUBLE AS v FROM metric_samples
           WHERE component = 'infrastructure' AND metric_name = 'disk_usage_percent' AND metric_value IS NOT NULL),
d AS (SELECT day, avg(v) AS m FROM s GROUP BY 1),
a AS (SELECT avg(m) AS level, (max(m) - min(m)) / count(*) AS growth FROM d),
b AS (SELECT max(v) AS peak, quantile_cont(v, 0.95) AS p95 FROM s)
SELECT level, growth, level + 30 * growth AS projection_30, level + 90 * growth AS projection_90,
       CASE WHEN growth != 0 THEN (90 - level) / growth END AS days_to_limit, peak, p95
FROM a, b
"""


def validation_board(samples: DataFrame, name: str = "validation_status", key: str = "check") -> DataFrame:
    """Latest status of each validation check named by a label."""
    s = (
        valued(samples)
        .where(F.col("metric_name") == name)
        .withColumn("check_name", label(parse_labels("labels"), key))
        .where(F.col("check_name").isNotNull())
    )
    latest = s.groupBy("check_name").agg(
        F.max_by("metric_value", F.struct("ts", "id")).alias("last_value"), F.max("ts").alias("last_run")
    )
    v = F.col("last_value")
    status = F.when(v == 1, "passed").when(v == 0, "failed").when(v == 2, "running").otherwise("unknown")
    return latest.select("check_name", status.alias("status"), "last_value", "last_run")


VALIDATION_BOARD_SQL = """
WITH s AS (
  SELECT id, ts, metric_value, string_split(coalesce(labels, ''), ',') AS items FROM metric_samples
  WHERE metric_value IS NOT NULL AND metric_name = 'validation_status'),
c AS (SELECT id, ts, metric_value,
             list_filter(items, lambda x: strpos(x, '=') > 0 AND trim(split_part(x, '=', 1)) = 'check') AS hits FROM s),
k AS (SELECT trim(substr(hits[-1], strpos(hits[-1], '=') + 1)) AS check_name, id, ts, metric_value FROM c WHERE len(hits) > 0),
r AS (SELECT check_name, metric_value, max(ts) OVER (PARTITION BY check_name) AS last_run,
             row_number() OVER (PARTITION BY check_name ORDER BY ts DESC, id DESC) AS rn FROM k)
SELECT check_name,
       CASE WHEN metric_value = 1 THEN 'passed' WHEN metric_value = 0 THEN 'failed' WHEN metric_value = 2 THEN 'running'
            ELSE 'unknown' END AS status,
       metric_value AS last_value, last_run
FROM r WHERE rn = 1
"""


def counter_change(samples: DataFrame, component: str = "api", name: str = "rate_limit_hits_total") -> DataFrame:
    """Reset-aware increase, per-second rate and delta of a counter per clock hour.

    Consecutive pairs are taken within each hour, so the window is partitioned
    by series and hour and never holds more than one hour of one series.
    """
    s = collapse_repeats(series(samples, component, name)).select(
        "ts", "id", F.col("metric_value").cast("double").alias("v"), hour_floor("ts").alias("hour")
    )
    w = Window.partitionBy("hour").orderBy("ts", "id")
    prev = F.lag("v").over(w)
    s = s.withColumn("step", F.when(prev.isNull(), None).when(F.col("v") >= prev, F.col("v") - prev).otherwise(F.col("v")))
    return (
        s.groupBy("hour")
        .agg(
            F.count("*").alias("n"),
            F.sum("step").alias("increase"),
            F.max_by("v", F.struct("ts", "id")).alias("last"),
            F.min_by("v", F.struct("ts", "id")).alias("first"),
        )
        .where(F.col("n") >= 2)
        .select("hour", "increase", (F.col("increase") / 3600.0).alias("rate"), (F.col("last") - F.col("first")).alias("delta"))
    )


COUNTER_CHANGE_SQL = """
WITH s AS (SELECT DISTINCT ON (id) id, ts, metric_value::DOUBLE AS v, date_trunc('hour', ts) AS hour
           FROM metric_samples
           WHERE component = 'api' AND metric_name = 'rate_limit_hits_total' AND metric_value IS NOT NULL),
p AS (SELECT *, lag(v) OVER (PARTITION BY hour ORDER BY ts, id) AS prev FROM s)
SELECT hour, sum(CASE WHEN prev IS NULL THEN NULL WHEN v >= prev THEN v - prev ELSE v END) AS increase,
       sum(CASE WHEN prev IS NULL THEN NULL WHEN v >= prev THEN v - prev ELSE v END) / 3600.0 AS rate,
       arg_max_null(v, (ts, id)) - arg_min_null(v, (ts, id)) AS delta
FROM p GROUP BY hour HAVING count(*) >= 2
"""


def _median(values: Column) -> Column:
    v = F.array_sort(values)
    n = F.size(v)
    return (F.get(v, F.floor((n - 1) / 2).cast("int")) + F.get(v, F.floor(n / 2).cast("int"))) / 2


def metric_anomalies(samples: DataFrame, days: int = 14, least: int = 5, deviations: float = 3.0) -> DataFrame:
    """Hours whose mean leaves the usual range of the series at that time of day.

    An hour is held against the same hour of the ``days`` dates before it: their median, and the median distance
    from it, which 1.4826 turns into a standard deviation for normal values.  Both stand up to single outliers.
    """
    date = F.date_diff(F.to_date("hour"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy(*SERIES, F.hour("hour")).orderBy(date).rangeBetween(-days, -1)
    h = hourly_rollup(samples).select(*SERIES, "hour", "avg_value", F.collect_list("avg_value").over(w).alias("past"))
    h = h.where(F.size("past") >= least).withColumn("usual_value", _median(F.col("past")))
    h = h.withColumn("spread", _median(F.transform("past", lambda x: F.abs(x - F.col("usual_value")))))
    away = F.col("avg_value") - F.col("usual_value")
    return h.where((F.col("spread") > 0) & (F.abs(away) > round(1.4826 * deviations, 4) * F.col("spread"))).select(
        *SERIES, "hour", "avg_value", "usual_value", "spread", F.when(away > 0, "high").otherwise("low").alias("direction"))


METRIC_ANOMALIES_SQL = """
WITH h AS (SELECT component, metric_name, date_trunc('hour', ts) AS hour, avg(metric_value::DOUBLE) AS v
           FROM metric_samples WHERE metric_value IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT h.component, h.metric_name, h.hour, h.v, o.v AS past
      FROM h JOIN h AS o ON h.component = o.component AND h.metric_name = o.metric_name AND hour(h.hour) = hour(o.hour)
       AND date_diff('day', o.hour, h.hour) BETWEEN 1 AND 14),
m AS (SELECT component, metric_name, hour, v, median(past) AS usual, list(past) AS past FROM p GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5),
s AS (SELECT component, metric_name, hour, v, usual, median(abs(x - usual)) AS spread FROM (SELECT *, unnest(past) AS x FROM m) GROUP BY 1, 2, 3, 4, 5)
SELECT component, metric_name, hour, v AS avg_value, usual AS usual_value, spread, CASE WHEN v > usual THEN 'high' ELSE 'low' END AS direction
FROM s WHERE spread > 0 AND abs(v - usual) > 4.4478 * spread
"""


def month_over_month(samples: DataFrame) -> DataFrame:
    """Monthly means per series and the difference from the previous calendar month."""
    monthly = (
        valued(samples)
        .groupBy(*SERIES, F.trunc(F.to_date("ts"), "month").alias("month"))
        .agg(F.avg(F.col("metric_value").cast("double")).alias("avg_value"))
    )
    prev = monthly.select(*SERIES, F.add_months("month", 1).alias("month"), F.col("avg_value").alias("previous_avg"))
    return monthly.join(prev, [*SERIES, "month"], "left").withColumn(
        "difference", F.col("avg_value") - F.col("previous_avg")
    )


MONTH_OVER_MONTH_SQL = """
WITH m AS (SELECT component, metric_name, date_trunc('month', ts)::DATE AS month, avg(metric_value::DOUBLE) AS avg_value
           FROM metric_samples WHERE metric_value IS NOT NULL GROUP BY 1, 2, 3)
SELECT m.component, m.metric_name, m.month, m.avg_value, p.avg_value AS previous_avg, m.avg_value - p.avg_value AS difference
FROM m LEFT JOIN m p ON p.component = m.component AND p.metric_name = m.metric_name
 AND p.month = (m.month - INTERVAL 1 MONTH)::DATE
"""


def baseline_deviation(samples: DataFrame, baselines: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                       window: int = DAY) -> DataFrame:
    """Mean per metric in the window against a ``(metric_name, baseline_value)`` table, as percent change.

    Metrics without a baseline are dropped; a zero baseline gives null.
    """
    cur = (
        valued(samples)
        .where(trailing("ts", as_of, window))
        .groupBy("metric_name")
        .agg(F.avg(F.col("metric_value").cast("double")).alias("current_avg"))
    )
    b = F.col("baseline_value").cast("double")
    return cur.join(baselines, "metric_name").select(
        "metric_name", "current_avg", b.alias("baseline_value"),
        F.round(F.try_divide((F.col("current_avg") - b) * 100.0, b), 2).alias("deviation_pct"),
    )


BASELINE_DEVIATION_SQL = """
WITH cur AS (
  SELECT metric_name, avg(metric_value::DOUBLE) AS current_avg FROM metric_samples
  WHERE metric_value IS NOT NULL AND ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  GROUP BY metric_name),
b AS (
  SELECT metric_name, avg(metric_value::DOUBLE) AS baseline_value FROM metric_samples
  WHERE metric_value IS NOT NULL AND ts > TIMESTAMPTZ '2024-03-24 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-03-31 00:00:00+00'
  GROUP BY metric_name)
SELECT cur.metric_name, current_avg, baseline_value,
       CASE WHEN baseline_value = 0 THEN NULL ELSE round((current_avg - baseline_value) * 100.0 / baseline_value, 2) END AS deviation_pct
FROM cur JOIN b ON cur.metric_name = b.metric_name
"""


def trailing_baselines(samples: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7, skip: int = DAY) -> DataFrame:
    """Baseline per metric: its mean over the ``days`` before the current window."""
    end = as_of - dt.timedelta(seconds=skip)
    return (
        valued(samples)
        .where(trailing("ts", end, days * DAY))
        .groupBy("metric_name")
        .agg(F.avg(F.col("metric_value").cast("double")).alias("baseline_value"))
    )


# Trailing-window presets: alias -> (component, metric, aggregate).
WINDOW_PRESETS = {
    "errors": {"error_rate_avg": ("wms", "error_rate_percent", "avg"), "error_rate_max": ("wms", "error_rate_percent", "max"),
               "api_errors": ("api", "error_count", "sum"), "ingestion_errors": ("ingestion", "error_count", "sum")},
    "cache": {"cache_hit_avg": ("wms", "cache_hit_rate_percent", "avg"), "cache_hit_min": ("wms", "cache_hit_rate_percent", "min")},
    "availability": {"wms_availability": ("wms", "service_availability", "avg"),
                     "api_success_avg": ("api", "success_rate_percent", "avg")},
}
_AGGS = {"avg": F.avg, "min": F.min, "max": F.max, "sum": F.sum}


def window_aggregate(samples: DataFrame, measures: dict[str, tuple[str, str, str]], as_of: dt.datetime = DEFAULT_AS_OF,
                     window: int = HOUR) -> DataFrame:
    """One row: one aggregate per named measure (component, metric, avg|min|max|sum) over the trailing window."""
    samples = days_covering(samples, as_of, window)
    names = {(c, m) for c, m, _ in measures.values()}
    cond = None
    for c, m in names:
        x = (F.col("component") == c) & (F.col("metric_name") == m)
        cond = x if cond is None else cond | x
    s = valued(samples).where(trailing("ts", as_of, window) & cond)
    v = F.col("metric_value").cast("double")
    return s.agg(*[
        _AGGS[fn](F.when((F.col("component") == c) & (F.col("metric_name") == m), v)).alias(alias)
        for alias, (c, m, fn) in measures.items()
    ])


def metric_ratio(samples: DataFrame, num: tuple[str, str], den: tuple[str, str], bucket: str = "hour",
                 complement: bool = False, on_zero: float | None = 0.0, truncate: bool = True) -> DataFrame:
    """Percentage of two summed metrics per bucket: ``100 * num / den`` (or 100 minus it), ``on_zero`` without a denominator.

    With ``truncate`` the percentage is truncated to a whole number (integer
    arithmetic), else a double rounded to 2 places.
    """
    v = F.col("metric_value").cast("double")
    is_n = (F.col("component") == num[0]) & (F.col("metric_name") == num[1])
    is_d = (F.col("component") == den[0]) & (F.col("metric_name") == den[1])
    a = valued(samples).where(is_n | is_d).groupBy(F.date_trunc(bucket, "ts").alias("bucket")).agg(
        F.coalesce(F.sum(F.when(is_n, v)), F.lit(0.0)).alias("numerator"),
        F.coalesce(F.sum(F.when(is_d, v)), F.lit(0.0)).alias("denominator"))
    r = F.when(F.col("denominator") != 0, 100.0 * F.col("numerator") / F.col("denominator"))
    if complement:
        r = 100.0 - r
    r = r.cast("long").cast("double") if truncate else F.round(r, 2)
    return a.withColumn("pct", F.coalesce(r, F.lit(on_zero).cast("double")))


def window_aggregate_report(spark: SparkSession, base: str) -> DataFrame:
    """Error, cache and availability measures over the last hour before 2024-04-01."""
    m = {**WINDOW_PRESETS["errors"], **WINDOW_PRESETS["cache"], **WINDOW_PRESETS["availability"]}
    return window_aggregate(read_table(spark, base, "metric_samples"), m)


def api_error_ratio_report(spark: SparkSession, base: str) -> DataFrame:
    """Hourly API error rate: summed error counts as a truncated percentage of summed request counts, 0 without requests."""
    return metric_ratio(read_table(spark, base, "metric_samples"), ("api", "error_count"), ("api", "request_count"))


API_ERROR_RATIO_SQL = """
SELECT date_trunc('hour', ts) AS bucket,
       coalesce(sum(metric_value::DOUBLE) FILTER (WHERE metric_name = 'error_count'), 0.0) AS numerator,
       coalesce(sum(metric_value::DOUBLE) FILTER (WHERE metric_name = 'request_count'), 0.0) AS denominator,
       coalesce(trunc(100.0 * numerator / nullif(denominator, 0)), 0.0) AS pct
FROM metric_samples WHERE component = 'api' AND metric_name IN ('error_count', 'request_count') AND metric_value IS NOT NULL
GROUP BY 1
"""

WINDOW_AGGREGATE_SQL = """
SELECT avg(metric_value::DOUBLE) FILTER (WHERE component = 'wms' AND metric_name = 'error_rate_percent') AS error_rate_avg,
       max(metric_value::DOUBLE) FILTER (WHERE component = 'wms' AND metric_name = 'error_rate_percent') AS error_rate_max,
       sum(metric_value::DOUBLE) FILTER (WHERE component = 'api' AND metric_name = 'error_count') AS api_errors,
       sum(metric_value::DOUBLE) FILTER (WHERE component = 'ingestion' AND metric_name = 'error_count') AS ingestion_errors,
       avg(metric_value::DOUBLE) FILTER (WHERE component = 'wms' AND metric_name = 'cache_hit_rate_percent') AS cache_hit_avg,
       min(metric_value::DOUBLE) FILTER (WHERE component = 'wms' AND metric_name = 'cache_hit_rate_percent') AS cache_hit_min,
       avg(metric_value::DOUBLE) FILTER (WHERE component = 'wms' AND metric_name = 'service_availability') AS wms_availability,
       avg(metric_value::DOUBLE) FILTER (WHERE component = 'api' AND metric_name = 'success_rate_percent') AS api_success_avg
FROM metric_samples
WHERE metric_value IS NOT NULL AND ts > TIMESTAMPTZ '2024-03-31 23:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND ((component = 'wms' AND metric_name IN ('error_rate_percent', 'cache_hit_rate_percent', 'service_availability'))
    OR (component = 'api' AND metric_name IN ('error_count', 'success_rate_percent'))
    OR (component = 'ingestion' AND metric_name = 'error_count'))
"""


# --------------------------------------------------------------------------- table-level jobs


metrics_summary_report = table_job(metrics_summary, ["metric_samples"])


latest_metric_report = table_job(latest_metric, ["metric_samples"])


latest_snapshot_report = table_job(latest_snapshot, ["metric_samples"])


hourly_rollup_report = table_job(hourly_rollup, ["metric_samples"])


weekly_rollup_report = table_job(rollup_metrics, ["metric_samples"])


metric_percentiles_report = table_job(metric_percentiles, ["metric_samples"])


approx_quantiles_report = table_job(approx_quantiles, ["metric_samples"])


metric_by_label_report = table_job(metric_by_label, ["metric_samples"])


metric_series_report = table_job(metric_series, ["metric_samples"])


cache_and_error_rates_report = table_job(cache_and_error_rates, ["metric_samples"])


metric_trend_report = table_job(metric_trend, ["metric_samples"])


period_over_period_report = table_job(period_over_period, ["metric_samples"])


availability_report = table_job(availability, ["metric_samples"])


outage_intervals_report = table_job(outage_intervals, ["metric_samples"])


breach_windows_report = table_job(breach_windows, ["metric_samples"])


align_series_report = table_job(align_series, ["metric_samples"])


threshold_breaches_report = table_job(threshold_breaches, ["metric_samples"])


utilization_summary_report = table_job(utilization_summary, ["metric_samples"])


peak_periods_report = table_job(peak_periods, ["metric_samples"])


cyclic_profile_report = table_job(cyclic_profile, ["metric_samples"])


check_coverage_report = table_job(check_coverage, ["metric_samples"])


capacity_forecast_report = table_job(capacity_forecast, ["metric_samples"])


validation_board_report = table_job(validation_board, ["metric_samples"])


counter_change_report = table_job(counter_change, ["metric_samples"])


metric_anomalies_report = table_job(metric_anomalies, ["metric_samples"])
month_over_month_report = table_job(month_over_month, ["metric_samples"])


def baseline_deviation_report(spark: SparkSession, base: str) -> DataFrame:
    samples = read_table(spark, base, "metric_samples")
    return baseline_deviation(samples, trailing_baselines(samples))


normalise_module(globals())
