"""Dashboard documents: one JSON document per component.

Each document holds the 24-hour metric summaries, the component's health and
its most recent alerts.  The parts are aggregated per component separately
(one row each) and joined on the component key; the recent-alert list is a
``row_number() <= k`` window, which Spark plans as a window group limit, so
only the local top k of each task is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.expr import DEFAULT_AS_OF, trailing
from pulsegrid.operators.health import COMPONENTS, component_health
from pulsegrid.operators.metrics import metrics_summary
from pulsegrid.sources.tables import read_table
from pulsegrid.functions.sqlref import normalise_module

DAY = 86400

METRIC_ITEM = "struct<metric_name:string,avg_value:double,min_value:decimal(24,6),max_value:decimal(24,6),samples:bigint,last_ts:timestamp>"
ALERT_ITEM = "struct<id:string,alert_level:string,alert_type:string,message:string,status:string,created_at:timestamp>"


def dashboard_documents(samples: DataFrame, alerts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                        components: list[str] = COMPONENTS, k: int = 50, window: int = DAY) -> DataFrame:
    """Per component: metric summaries sorted by name, health status and up to k recent alerts."""
    spark = samples.sparkSession
    base = spark.createDataFrame([(c,) for c in components], "component string")
    ms = metrics_summary(samples.where(F.col("component").isin(components)), as_of, window)
    metrics = ms.groupBy("component").agg(
        F.array_sort(F.collect_list(F.struct("metric_name", "avg_value", "min_value", "max_value", "samples", "last_ts"))).alias("metrics"))
    health = component_health(samples, as_of, components).select("component", F.col("status").alias("health"))
    a = alerts.where(F.col("component").isin(components) & trailing("created_at", as_of, window))
    w = Window.partitionBy("component").orderBy(F.desc("created_at"), F.asc("id"))
    top = a.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
    lists = top.groupBy("component").agg(F.array_sort(F.collect_list(F.struct(
        "r", "id", "alert_level", "alert_type", "message", "status", "created_at"))).alias("al"))
    lists = lists.select("component", F.transform("al", lambda x: x.dropFields("r")).alias("alerts"))
    doc = base.join(health, "component", "left").join(metrics, "component", "left").join(lists, "component", "left")
    return doc.select(
        "component", F.coalesce("health", F.lit("unknown")).alias("health"),
        F.coalesce("metrics", F.array().cast(f"array<{METRIC_ITEM}>")).alias("metrics"),
        F.coalesce("alerts", F.array().cast(f"array<{ALERT_ITEM}>")).alias("alerts"),
    )


def write_documents(docs: DataFrame, path: str) -> None:
    """One JSON document per component under ``path/component=<name>/``."""
    docs.repartition("component").write.partitionBy("component").json(path)


def dashboard_documents_report(spark: SparkSession, base: str) -> DataFrame:
    return dashboard_documents(read_table(spark, base, "metric_samples"), read_table(spark, base, "alerts"))


DASHBOARD_DOCUMENTS_SQL = """
WITH c(component) AS (VALUES ('ingestion'), ('analytics'), ('wms'), ('api'), ('data'), ('infrastructure')),
w AS (SELECT * FROM metric_samples WHERE metric_value IS NOT NULL AND component IN (SELECT component FROM c)
        AND ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
s AS (SELECT component, metric_name, avg(metric_value::DOUBLE) AS avg_value, min(metric_value) AS min_value,
             max(metric_value) AS max_value, count(*) AS samples, max(ts) AS last_ts FROM w GROUP BY 1, 2),
m AS (SELECT component, list({'metric_name': metric_name, 'avg_value': avg_value, 'min_value': min_value, 'max_value': max_value,
                              'samples': samples, 'last_ts': last_ts} ORDER BY metric_name) AS metrics FROM s GROUP BY 1),
l AS (SELECT component, metric_name, arg_max_null(metric_value, (ts, id)) AS v FROM w GROUP BY 1, 2),
f AS (SELECT component, bool_or((contains(lower(metric_name), 'error') OR contains(lower(metric_name), 'failure')) AND v > 0) AS degraded,
             bool_or(contains(lower(metric_name), 'availability') AND v < 1) AS down FROM l GROUP BY 1),
t AS (SELECT component, max(ts) AS last_sample FROM w GROUP BY 1),
h AS (SELECT c.component, CASE WHEN coalesce(degraded, false) THEN 'degraded' WHEN coalesce(down, false) THEN 'down'
                               WHEN NOT coalesce(last_sample > TIMESTAMPTZ '2024-03-31 23:00:00+00', false) THEN 'unknown'
                               ELSE 'healthy' END AS health
      FROM c LEFT JOIN f USING (component) LEFT JOIN t USING (component)),
r AS (SELECT *, row_number() OVER (PARTITION BY component ORDER BY created_at DESC, id) AS rn
      FROM alerts WHERE component IN (SELECT component FROM c)
        AND created_at > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND created_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
a AS (SELECT component, list({'id': id, 'alert_level': alert_level, 'alert_type': alert_type, 'message': message, 'status': status,
                              'created_at': created_at} ORDER BY rn) AS alerts FROM r WHERE rn <= 50 GROUP BY 1)
SELECT c.component, h.health, coalesce(m.metrics, []) AS metrics, coalesce(a.alerts, []) AS alerts
FROM c JOIN h USING (component) LEFT JOIN m USING (component) LEFT JOIN a USING (component)
"""


normalise_module(globals())
