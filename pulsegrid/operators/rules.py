"""Alert rules over metric series: fixed thresholds on latest values, and sustained conditions.

Rules are small literal tables evaluated per row with higher-order array
functions or joined by series key; a rule set never multiplies rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.expr import DEFAULT_AS_OF, MICROS, ts_lit
from pulsegrid.functions.labels import label, parse_labels
from pulsegrid.functions.ordered import previous_value, running_count, running_sum
from pulsegrid.sources.tables import read_table, table_job
from pulsegrid.functions.sqlref import normalise_module

# Fixed thresholds on latest values: (component, metric, comparison, threshold, level).
THRESHOLD_RULES = [
    ("infrastructure", "cpu_usage_percent", ">", 80, "warning"),
    ("infrastructure", "cpu_usage_percent", ">", 95, "critical"),
    ("infrastructure", "memory_usage_percent", ">", 85, "warning"),
    ("infrastructure", "memory_usage_percent", ">", 95, "critical"),
    ("infrastructure", "disk_usage_percent", ">", 90, "warning"),
    ("infrastructure", "disk_usage_percent", ">", 95, "critical"),
    ("infrastructure", "swap_usage_percent", ">", 50, "warning"),
    ("wms", "error_rate_percent", ">", 5, "warning"),
    ("wms", "tile_generation_time_ms", ">", 5000, "warning"),
    ("wms", "cache_hit_rate_percent", "<", 80, "warning"),
    ("wms", "service_availability", "<", 1, "critical"),
    ("ingestion", "data_quality_score", "<", 95, "warning"),
    ("ingestion", "daemon_status", "=", 0, "critical"),
    ("ingestion", "last_update_age_seconds", ">", 3600, "warning"),
    ("data", "backup_age_seconds", ">", 86400, "warning"),
    ("data", "integrity_failures_count", ">", 0, "warning"),
]
LEVEL_RANK = {"info": 1, "warning": 2, "critical": 3}


def rules_frame(spark: SparkSession, rules=THRESHOLD_RULES) -> DataFrame:
    return spark.createDataFrame(
        [(c, m, op, float(t), lv, LEVEL_RANK[lv]) for c, m, op, t, lv in rules],
        "component string, metric_name string, op string, threshold double, alert_level string, rank int",
    )


def latest_values(samples: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Latest non-null sample per series over all history (ties on ts to the greatest id)."""
    s = samples.where(F.col("metric_value").isNotNull())
    return s.groupBy("component", "metric_name", *by).agg(
        F.max_by(F.struct("metric_value", "ts"), F.struct("ts", "id")).alias("l")
    ).select("component", "metric_name", *by, "l.metric_value", "l.ts")


def threshold_alerts(samples: DataFrame, rules=THRESHOLD_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """One alert candidate per series whose latest value breaks a rule; the highest level wins.

    Latest values (one row per series) meet the rule table in a broadcast
    equi-join on the series key.  Columns in ``by`` tell series of one metric apart.
    """
    lv = latest_values(samples, by)
    r = rules_frame(samples.sparkSession, rules)
    j = lv.join(F.broadcast(r), ["component", "metric_name"])
    v = F.col("metric_value").cast("double")
    t = F.col("threshold")
    hit = F.when(F.col("op") == ">", v > t).when(F.col("op") == "<", v < t).when(F.col("op") == "=", v == t).otherwise(F.lit(False))
    f = j.where(hit)
    return f.groupBy("component", "metric_name", *by).agg(
        F.first("metric_value").alias("metric_value"), F.first("ts").alias("ts"),
        F.max_by("alert_level", "rank").alias("alert_level"),
    )


THRESHOLD_ALERTS_SQL = """
WITH l AS (SELECT component, metric_name, arg_max_null(metric_value, (ts, id)) AS metric_value, max(ts) AS ts
           FROM metric_samples WHERE metric_value IS NOT NULL GROUP BY 1, 2),
r(component, metric_name, op, threshold, alert_level, rank) AS (VALUES
  ('infrastructure', 'cpu_usage_percent', '>', 80, 'warning', 2), ('infrastructure', 'cpu_usage_percent', '>', 95, 'critical', 3),
  ('infrastructure', 'memory_usage_percent', '>', 85, 'warning', 2), ('infrastructure', 'memory_usage_percent', '>', 95, 'critical', 3),
  ('infrastructure', 'disk_usage_percent', '>', 90, 'warning', 2), ('infrastructure', 'disk_usage_percent', '>', 95, 'critical', 3),
  ('infrastructure', 'swap_usage_percent', '>', 50, 'warning', 2), ('wms', 'error_rate_percent', '>', 5, 'warning', 2),
  ('wms', 'tile_generation_time_ms', '>', 5000, 'warning', 2), ('wms', 'cache_hit_rate_percent', '<', 80, 'warning', 2),
  ('wms', 'service_availability', '<', 1, 'critical', 3), ('ingestion', 'data_quality_score', '<', 95, 'warning', 2),
  ('ingestion', 'daemon_status', '=', 0, 'critical', 3), ('ingestion', 'last_update_age_seconds', '>', 3600, 'warning', 2),
  ('data', 'backup_age_seconds', '>', 86400, 'warning', 2), ('data', 'integrity_failures_count', '>', 0, 'warning', 2))
SELECT l.component, l.metric_name, any_value(l.metric_value) AS metric_value, any_value(l.ts) AS ts,
       arg_max_null(r.alert_level, r.rank) AS alert_level
FROM l JOIN r USING (component, metric_name)
WHERE (r.op = '>' AND l.metric_value > r.threshold) OR (r.op = '<' AND l.metric_value < r.threshold)
   OR (r.op = '=' AND l.metric_value = r.threshold)
GROUP BY 1, 2
"""


def condition_episodes(samples: DataFrame, condition: Column, hold_seconds: int | Column,
                       keys: tuple[str, ...] = ("component", "metric_name")) -> DataFrame:
    """Maximal runs of consecutive samples where ``condition`` holds, per series.
    Runs are numbered by a running count of off samples kept per (series, day),
    so a long series is spread over its days; runs are then plain groups.

    ``pending_since`` is the run's first sample, ``fired_at`` the first sample at
    least ``hold_seconds`` (a number or a column) after it (null if the run is
    shorter), ``ended_at`` the first sample after the run (null if it is still
    open).  Repeated rows (same id) collapse to one.
    """
    hold = hold_seconds if isinstance(hold_seconds, Column) else F.lit(hold_seconds)
    s = samples.dropDuplicates([*keys, "id"]).select(
        *keys, "ts", "id", F.coalesce(condition, F.lit(False)).alias("on"), (hold * F.lit(MICROS)).cast("long").alias("hold_us"))
    # Running count of off samples, per (series, day) with a carried offset.
    s = running_count(s, list(keys), ["ts", "id"], ~F.col("on"), F.to_date("ts"), "offs")
    # Each run's rows share 'offs'; the off sample closing it carries offs + 1.
    s = s.withColumn("run", F.when(F.col("on"), F.col("offs")).otherwise(F.col("offs") - 1))
    starts = s.where("on").groupBy(*keys, "run").agg(F.min("ts").alias("start"))
    s = s.join(starts, [*keys, "run"], "left")
    held = F.col("on") & (F.unix_micros("ts") - F.unix_micros("start") >= F.col("hold_us"))
    a = s.groupBy(*keys, "run").agg(
        F.min("start").alias("pending_since"),
        F.min(F.when(held, F.col("ts"))).alias("fired_at"),
        F.min(F.when(~F.col("on"), F.col("ts"))).alias("ended_at"),
        F.count_if("on").alias("samples"),
    )
    return a.where(F.col("samples") > 0).drop("run")


def sustained_alerts(samples: DataFrame, component: str = "wms", name: str = "error_rate_percent",
                     threshold: float = 5.0, hold_seconds: int = 900) -> DataFrame:
    """Episodes where a series stays above a threshold, with pending, fired and end times."""
    s = samples.where((F.col("component") == component) & (F.col("metric_name") == name) & F.col("metric_value").isNotNull())
    e = condition_episodes(s, F.col("metric_value") > threshold, hold_seconds)
    return e.select("pending_since", "fired_at", "ended_at", "samples")


# Sustained rules: (rule, component, metric, comparison, threshold, hold seconds, level).
SUSTAINED_RULES = [
    ("map_error_rate", "wms", "error_rate_percent", ">", 5, 900, "warning"),
    ("map_cache_low", "wms", "cache_hit_rate_percent", "<", 80, 600, "warning"),
    ("disk_high", "infrastructure", "disk_usage_percent", ">", 85, 600, "warning"),
    ("quality_low", "ingestion", "data_quality_score", "<", 85, 600, "warning"),
]


def rule_matches(samples: DataFrame, rules=SUSTAINED_RULES) -> DataFrame:
    """Samples paired with the rules on their series: ``(rule, component, metric_name, id, ts, on, hold_seconds)``.

    Rules are a literal array filtered per row, so each sample meets only its own
    series' rules; this is stateless and works on streams too.
    """
    arr = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(c).alias("c"), F.lit(m).alias("m"), F.lit(op).alias("op"),
                             F.lit(float(t)).alias("t"), F.lit(h).alias("hold"), F.lit(lv).alias("level"))
                    for r, c, m, op, t, h, lv in rules])
    s = samples.where(F.col("metric_value").isNotNull())
    mine = F.filter(arr, lambda r: (r["c"] == F.col("component")) & (r["m"] == F.col("metric_name")))
    x = s.select("component", "metric_name", "id", "ts", F.col("metric_value").cast("double").alias("v"), F.explode(mine).alias("r"))
    op, t, v = F.col("r.op"), F.col("r.t"), F.col("v")
    on = F.when(op == ">", v > t).when(op == "<", v < t).when(op == "=", v == t).otherwise(F.lit(False))
    return x.select(F.col("r.rule").alias("rule"), "component", "metric_name", "id", "ts", on.alias("on"),
                    F.col("r.hold").alias("hold_seconds"))


def rule_episodes(samples: DataFrame, rules=SUSTAINED_RULES) -> DataFrame:
    """Episodes of every sustained rule on its series."""
    m = rule_matches(samples, rules)
    return condition_episodes(m, F.col("on"), F.col("hold_seconds"), ("rule", "component", "metric_name"))


SUSTAINED_ALERTS_SQL = """
WITH s AS (SELECT DISTINCT ON (id) id, ts, metric_value > 5 AS on_ FROM metric_samples
           WHERE component = 'wms' AND metric_name = 'error_rate_percent' AND metric_value IS NOT NULL),
o AS (SELECT *, sum(CASE WHEN on_ THEN 0 ELSE 1 END) OVER (ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS offs FROM s),
r AS (SELECT *, CASE WHEN on_ THEN offs ELSE offs - 1 END AS run FROM o),
p AS (SELECT *, min(ts) FILTER (WHERE on_) OVER (PARTITION BY run) AS start FROM r)
SELECT min(ts) FILTER (WHERE on_) AS pending_since,
       min(ts) FILTER (WHERE on_ AND ts - start >= INTERVAL 15 MINUTE) AS fired_at,
       min(ts) FILTER (WHERE NOT on_) AS ended_at, count(*) FILTER (WHERE on_) AS samples
FROM p GROUP BY run HAVING count(*) FILTER (WHERE on_) > 0
"""


# Rules over several data checks: (rule, failed checks needed, hold seconds).
COMBINED_RULES = [("any_failed", 1, 300), ("both_failed", 2, 120)]


def combined_rule_alerts(samples: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, checks: tuple[str, ...] = ("MON-001", "MON-002"),
                         rules=COMBINED_RULES) -> DataFrame:
    """Episodes in which enough of the data checks are failed at the same time.

    Each check keeps the state of its latest sample.  Only its changes matter: a
    running sum of them is the number of failed checks at any time, and every rule
    is a threshold on that number.
    """
    check = label(parse_labels("labels"), "check")
    s = samples.where((F.col("component") == "analytics") & (F.col("metric_name") == "validation_status")
                      & F.col("metric_value").isNotNull() & F.col("ts").isNotNull())
    s = s.select(check.alias("check"), "ts", "id", (F.col("metric_value") == 0).cast("int").alias("failed")).where(F.col("check").isin(*checks))
    states = s.groupBy("check", "ts").agg(F.max_by("failed", "id").alias("failed"))
    states = previous_value(states, ["check"], ["ts"], "failed", F.to_date("ts"), "before")
    change = F.col("failed") - F.coalesce("before", F.lit(0))
    changes = states.where(change != 0).groupBy("ts").agg(F.sum(change).alias("change"))
    rule = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(n).alias("needed"), F.lit(h).alias("hold")) for r, n, h in rules])
    c = changes.select("ts", F.col("ts").alias("id"), "change", F.inline(rule))
    c = running_sum(c, ["rule", "hold"], ["ts"], F.col("change"), F.to_date("ts"), "down")
    e = condition_episodes(c, F.col("down") >= F.col("needed"), F.col("hold"), ("rule", "hold"))
    due = F.timestamp_micros(F.unix_micros("pending_since") + F.col("hold") * MICROS)
    fires = (due <= ts_lit(as_of)) & (F.col("ended_at").isNull() | (F.col("ended_at") >= due))
    return e.select("rule", "pending_since", F.when(fires, due).alias("fired_at"), "ended_at")


COMBINED_RULE_ALERTS_SQL = """
WITH s AS (SELECT ts, id, metric_value = 0 AS failed, trim(regexp_extract(labels, '(^|,) *check *=([^,]*)', 2)) AS chk FROM metric_samples
           WHERE component = 'analytics' AND metric_name = 'validation_status' AND metric_value IS NOT NULL),
t AS (SELECT DISTINCT ts FROM s WHERE chk IN ('MON-001', 'MON-002')),
n AS (SELECT ts, coalesce((SELECT arg_max(failed, (s.ts, s.id)) FROM s WHERE chk = 'MON-001' AND s.ts <= t.ts), false)::INTEGER
               + coalesce((SELECT arg_max(failed, (s.ts, s.id)) FROM s WHERE chk = 'MON-002' AND s.ts <= t.ts), false)::INTEGER AS down FROM t),
r(rule, needed, hold) AS (VALUES ('any_failed', 1, INTERVAL 5 MINUTE), ('both_failed', 2, INTERVAL 2 MINUTE)),
o AS (SELECT rule, hold, ts, down >= needed AS on_, lag(down >= needed, 1, false) OVER (PARTITION BY rule ORDER BY ts) AS was FROM n, r),
e AS (SELECT rule, hold, ts AS pending_since, on_, lead(ts) OVER (PARTITION BY rule ORDER BY ts) AS ended_at FROM o WHERE on_ != was)
SELECT rule, pending_since,
       CASE WHEN pending_since + hold <= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND (ended_at IS NULL OR ended_at >= pending_since + hold)
            THEN pending_since + hold END AS fired_at, ended_at
FROM e WHERE on_
"""


combined_rule_alerts_report = table_job(combined_rule_alerts, ["metric_samples"])


threshold_alerts_report = table_job(threshold_alerts, ["metric_samples"])


rule_episodes_report = table_job(rule_episodes, ["metric_samples"])


sustained_alerts_report = table_job(sustained_alerts, ["metric_samples"])


normalise_module(globals())
