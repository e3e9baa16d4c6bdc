"""Component health from metric samples, its history, heartbeats and the overall status.

Health at an instant ``e`` looks at each metric's latest sample in
``(e - 24h, e]``.  For a timeline of evaluations the samples are first reduced
to one latest sample per (component, metric, clock hour); each such hourly row
then feeds the evaluations whose window covers its hour.  The expansion is over
the hourly aggregate, never over raw samples.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.expr import DEFAULT_AS_OF, days_covering, hour_ceil, trailing, ts_lit
from pulsegrid.sources.tables import read_table, table_job
from pulsegrid.functions.sqlref import normalise_module

COMPONENTS = ["ingestion", "analytics", "wms", "api", "data", "infrastructure"]
HOUR = 3600
DAY = 86400


def _components(spark: SparkSession, components: list[str]) -> DataFrame:
    return spark.createDataFrame([(c,) for c in components], "component string")


def hourly_latest(samples: DataFrame, components: list[str] = COMPONENTS) -> DataFrame:
    """Latest non-null sample per (component, metric, hour bucket ``(h - 1h, h]``)."""
    s = samples.where(F.col("metric_value").isNotNull() & F.col("component").isin(components) & F.col("ts").isNotNull())
    return s.groupBy("component", "metric_name", hour_ceil("ts").alias("bucket")).agg(
        F.max(F.struct("ts", "id", "metric_value")).alias("l")
    )


def health_timeline(samples: DataFrame, start: dt.datetime, end: dt.datetime, step_hours: int = 1,
                    components: list[str] = COMPONENTS, window_hours: int = 24) -> DataFrame:
    """Status of every component at each evaluation time ``start, start + step, ..., end``.

    In order: degraded if a metric named like error or failure has latest value
    > 0; down if an availability metric has latest value < 1; unknown if the
    component has no sample in the last hour; else healthy.
    """
    return timeline_from_hourly(hourly_latest(samples, components), start, end, step_hours, components, window_hours)


def timeline_from_hourly(h: DataFrame, start: dt.datetime, end: dt.datetime, step_hours: int = 1,
                         components: list[str] = COMPONENTS, window_hours: int = 24) -> DataFrame:
    """:func:`health_timeline` from hourly latest samples ``(component, metric_name, bucket, l)``."""
    spark = h.sparkSession
    start_us = int((start - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    step_us = step_hours * 3600 * 1_000_000
    n = int((end - start).total_seconds() // (step_hours * 3600))
    b_us = F.unix_micros("bucket")
    # Evaluations e with bucket <= e < bucket + window: indexes k with start + k*step in that range.
    lo = F.greatest(F.lit(0), F.ceil((b_us - F.lit(start_us)) / F.lit(step_us)).cast("long"))
    hi = F.least(F.lit(n), F.floor((b_us + F.lit(window_hours * 3600 * 1_000_000 - 1) - F.lit(start_us)) / F.lit(step_us)).cast("long"))
    e = h.where(hi >= lo).select("*", F.explode(F.sequence(lo, hi)).alias("k"))
    e = e.withColumn("as_of", F.timestamp_micros(F.lit(start_us) + F.col("k") * F.lit(step_us)))
    latest = e.groupBy("component", "as_of", "metric_name").agg(F.max("l").alias("l"))
    name = F.lower("metric_name")
    v = F.col("l.metric_value")
    per = latest.groupBy("component", "as_of").agg(
        F.bool_or((name.contains("error") | name.contains("failure")) & (v > 0)).alias("degraded"),
        F.bool_or(name.contains("availability") & (v < 1)).alias("down"),
        F.max(F.col("l.ts")).alias("last_sample"),
    )
    grid = _components(spark, components).select(
        "component", F.explode(F.sequence(F.lit(0), F.lit(n))).alias("k")
    ).select("component", F.timestamp_micros(F.lit(start_us) + F.col("k") * F.lit(step_us)).alias("as_of"))
    g = grid.join(per, ["component", "as_of"], "left")
    recent = F.col("last_sample") > F.col("as_of") - F.expr("INTERVAL 1 HOUR")
    status = (
        F.when(F.coalesce("degraded", F.lit(False)), "degraded")
        .when(F.coalesce("down", F.lit(False)), "down")
        .when(~F.coalesce(recent, F.lit(False)), "unknown")
        .otherwise("healthy")
    )
    return g.select("component", "as_of", status.alias("status"), "last_sample")


def component_health(samples: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, components: list[str] = COMPONENTS) -> DataFrame:
    """Health of each component at ``as_of``, any time, from its metrics in the 24 hours before it."""
    recent = days_covering(samples, as_of, DAY).where(
        trailing("ts", as_of, DAY) & F.col("metric_value").isNotNull() & F.col("component").isin(components))
    latest = recent.groupBy("component", "metric_name", ts_lit(as_of).alias("bucket")).agg(F.max(F.struct("ts", "id", "metric_value")).alias("l"))
    t = timeline_from_hourly(latest, as_of, as_of, 1, components)
    return t.select("component", "status", "last_sample")


COMPONENT_HEALTH_SQL = """
WITH s AS (SELECT * FROM metric_samples WHERE metric_value IS NOT NULL
             AND component IN ('ingestion', 'analytics', 'wms', 'api', 'data', 'infrastructure')
             AND ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
l AS (SELECT component, metric_name, arg_max_null(metric_value, (ts, id)) AS v FROM s GROUP BY 1, 2),
f AS (SELECT component, bool_or((contains(lower(metric_name), 'error') OR contains(lower(metric_name), 'failure')) AND v > 0) AS degraded,
             bool_or(contains(lower(metric_name), 'availability') AND v < 1) AS down FROM l GROUP BY 1),
t AS (SELECT component, max(ts) AS last_sample FROM s GROUP BY 1),
c(component) AS (VALUES ('ingestion'), ('analytics'), ('wms'), ('api'), ('data'), ('infrastructure'))
SELECT c.component, CASE WHEN coalesce(degraded, false) THEN 'degraded' WHEN coalesce(down, false) THEN 'down'
                         WHEN NOT coalesce(last_sample > TIMESTAMPTZ '2024-03-31 23:00:00+00', false) THEN 'unknown'
                         ELSE 'healthy' END AS status, last_sample
FROM c LEFT JOIN f USING (component) LEFT JOIN t USING (component)
"""


def merge_health(evaluations: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Fold ordered health evaluations ``(component, as_of, status)`` into health table rows.

    Healthy sets last_success and resets error_count; any other status keeps
    last_success and adds one.  Equivalently: last_success is the latest healthy
    evaluation and error_count counts evaluations after it.  Re-running an
    evaluation already folded (same component and time) changes nothing.
    """
    ev = evaluations.dropDuplicates(["component", "as_of"])
    if previous is not None:
        p = previous.select("component", F.col("last_check").alias("as_of"), "status", "last_success", "error_count")
        ev = ev.join(p.select("component", F.col("as_of").alias("prev_check")), "component", "left").where(
            F.col("prev_check").isNull() | (F.col("as_of") > F.col("prev_check"))).drop("prev_check")
    a = ev.groupBy("component").agg(
        F.max_by("status", "as_of").alias("status"), F.max("as_of").alias("last_check"),
        F.max(F.when(F.col("status") == "healthy", F.col("as_of"))).alias("last_success_new"),
    )
    cnt = ev.join(a.select("component", "last_success_new"), "component").groupBy("component").agg(
        F.count_if(F.col("last_success_new").isNull() | (F.col("as_of") > F.col("last_success_new"))).alias("new_errors"))
    m = a.join(cnt, "component")
    if previous is None:
        return m.select("component", "status", "last_check", F.col("last_success_new").alias("last_success"),
                        F.col("new_errors").cast("int").alias("error_count"))
    prev = previous.select("component", F.col("status").alias("p_status"), F.col("last_check").alias("p_check"),
                           F.col("last_success").alias("p_success"), F.col("error_count").alias("p_errors"))
    j = prev.join(m, "component", "full")
    return j.select(
        "component",
        F.coalesce("status", "p_status").alias("status"),
        F.coalesce("last_check", "p_check").alias("last_check"),
        F.coalesce("last_success_new", "p_success").alias("last_success"),
        F.when(F.col("status").isNull(), F.col("p_errors"))
        .when(F.col("last_success_new").isNotNull(), F.col("new_errors"))
        .otherwise(F.coalesce("p_errors", F.lit(0)) + F.col("new_errors")).cast("int").alias("error_count"),
    )


def health_history_merge(samples: DataFrame, start: dt.datetime = dt.datetime(2024, 3, 2),
                         end: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily evaluations from ``start`` to ``end`` folded into the component health table."""
    t = health_timeline(samples, start, end, step_hours=24)
    return merge_health(t.select("component", "as_of", "status"))


def heartbeat_health(samples: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, prefix: str = "daemon",
                     components: list[str] = COMPONENTS, healthy_within: int = 300, degraded_within: int = HOUR) -> DataFrame:
    """Healthy if a matching metric arrived within 5 minutes, degraded within an hour, else down."""
    s = samples.where(F.col("metric_name").startswith(prefix) & (F.col("ts") <= ts_lit(as_of)) & F.col("component").isin(components))
    last = s.groupBy("component").agg(F.max("ts").alias("last_heartbeat"))
    c = _components(samples.sparkSession, components)
    j = c.join(last, "component", "left")
    age = F.unix_micros(ts_lit(as_of)) - F.unix_micros("last_heartbeat")
    st = F.when(age < healthy_within * 1_000_000, "healthy").when(age < degraded_within * 1_000_000, "degraded").otherwise("down")
    return j.select("component", "last_heartbeat", F.coalesce(st, F.lit("down")).alias("status"))


HEARTBEAT_HEALTH_SQL = """
WITH c(component) AS (VALUES ('ingestion'), ('analytics'), ('wms'), ('api'), ('data'), ('infrastructure')),
l AS (SELECT component, max(ts) AS last_heartbeat FROM metric_samples
      WHERE starts_with(metric_name, 'daemon') AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY 1)
SELECT c.component, last_heartbeat,
       CASE WHEN epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch(last_heartbeat) < 300 THEN 'healthy'
            WHEN epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch(last_heartbeat) < 3600 THEN 'degraded' ELSE 'down' END AS status
FROM c LEFT JOIN l USING (component)
"""


def overall_health(health: DataFrame) -> DataFrame:
    """Counts per status and one overall status: down, else degraded, else unknown if all are, else healthy."""
    s = F.col("status")
    a = health.agg(*[F.count_if(s == x).alias(x) for x in ("healthy", "degraded", "down", "unknown")], F.count("*").alias("n"))
    overall = (
        F.when(F.col("down") > 0, "down").when(F.col("degraded") > 0, "degraded")
        .when(F.col("unknown") == F.col("n"), "unknown").otherwise("healthy")
    )
    return a.select("healthy", "degraded", "down", "unknown", overall.alias("overall"))


OVERALL_HEALTH_SQL = COMPONENT_HEALTH_SQL.rstrip() .replace("SELECT c.component, CASE", "SELECT c.component AS component, CASE", 1)
OVERALL_HEALTH_SQL = "WITH h AS (" + OVERALL_HEALTH_SQL + """)
SELECT count(*) FILTER (WHERE status = 'healthy') AS healthy, count(*) FILTER (WHERE status = 'degraded') AS degraded,
       count(*) FILTER (WHERE status = 'down') AS down, count(*) FILTER (WHERE status = 'unknown') AS unknown,
       CASE WHEN down > 0 THEN 'down' WHEN degraded > 0 THEN 'degraded' WHEN unknown = count(*) THEN 'unknown' ELSE 'healthy' END AS overall
FROM h
"""


component_health_report = table_job(component_health, ["metric_samples"])


health_history_merge_report = table_job(health_history_merge, ["metric_samples"])


heartbeat_health_report = table_job(heartbeat_health, ["metric_samples"])


def overall_health_report(spark: SparkSession, base: str) -> DataFrame:
    return overall_health(component_health(read_table(spark, base, "metric_samples")))


def _timeline_sql(start: str, end: str, step: str) -> str:
    return f"""
e AS (SELECT unnest(generate_series(TIMESTAMPTZ '{start}', TIMESTAMPTZ '{end}', INTERVAL {step})) AS as_of),
s AS (SELECT * FROM metric_samples WHERE metric_value IS NOT NULL
        AND component IN ('ingestion', 'analytics', 'wms', 'api', 'data', 'infrastructure')),
l AS (SELECT e.as_of, s.component, s.metric_name, arg_max_null(s.metric_value, (s.ts, s.id)) AS v, max(s.ts) AS mts
      FROM e JOIN s ON s.ts > e.as_of - INTERVAL 24 HOUR AND s.ts <= e.as_of GROUP BY 1, 2, 3),
f AS (SELECT as_of, component,
             bool_or((contains(lower(metric_name), 'error') OR contains(lower(metric_name), 'failure')) AND v > 0) AS degraded,
             bool_or(contains(lower(metric_name), 'availability') AND v < 1) AS down, max(mts) AS last_sample
      FROM l GROUP BY 1, 2),
c(component) AS (VALUES ('ingestion'), ('analytics'), ('wms'), ('api'), ('data'), ('infrastructure')),
h AS (SELECT c.component, e.as_of,
             CASE WHEN coalesce(degraded, false) THEN 'degraded' WHEN coalesce(down, false) THEN 'down'
                  WHEN NOT coalesce(last_sample > e.as_of - INTERVAL 1 HOUR, false) THEN 'unknown' ELSE 'healthy' END AS status
      FROM c CROSS JOIN e LEFT JOIN f ON f.component = c.component AND f.as_of = e.as_of)
"""


HEALTH_HISTORY_MERGE_SQL = "WITH " + _timeline_sql("2024-03-02 00:00:00+00", "2024-04-01 00:00:00+00", "1 DAY") + """
, m AS (SELECT component, arg_max_null(status, as_of) AS status, max(as_of) AS last_check,
               max(as_of) FILTER (WHERE status = 'healthy') AS last_success FROM h GROUP BY 1)
SELECT m.component, m.status, m.last_check, m.last_success,
       (SELECT count(*) FROM h WHERE h.component = m.component AND (m.last_success IS NULL OR h.as_of > m.last_success))::INTEGER AS error_count
FROM m
"""

HOURLY_HEALTH_SQL = "WITH " + _timeline_sql("2024-03-01 01:00:00+00", "2024-04-01 00:00:00+00", "1 HOUR") + """
SELECT component, as_of AS as_of_hour, status FROM h
"""


def hourly_health(samples: DataFrame, start: dt.datetime = dt.datetime(2024, 3, 1, 1), end: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Status of each component at every clock hour from ``start`` to ``end``."""
    t = health_timeline(samples, start, end, step_hours=1)
    return t.select("component", F.col("as_of").alias("as_of_hour"), "status")


normalise_module(globals())
