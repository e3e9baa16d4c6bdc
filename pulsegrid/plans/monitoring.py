"""The monitoring cycle: logs -> metrics -> threshold alerts -> intake -> routing -> outbox.

One evaluation at ``as_of``: daemon logs are reduced to per-file metric
samples, the samples are checked against thresholds, the resulting alert
candidates are validated and deduplicated against the stored alerts of the
last hour, and the kept ones are routed and written to the outbox.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.expr import DEFAULT_AS_OF, ipct, trailing, ts_lit
from pulsegrid.operators.alerts import alert_intake, outbox_rows, routed_rows
from pulsegrid.operators.logs import ATTEMPT, CYCLE_FAIL, CYCLE_OK, DOWNLOAD_ERROR, DOWNLOADED, ERROR_WORDS
from pulsegrid.operators.rules import threshold_alerts
from pulsegrid.sources.logs import log_records
from pulsegrid.sources.tables import read_table

# Thresholds on the daemon metrics derived from logs: (metric, comparison, threshold, level).
DAEMON_RULES = [
    ("ingestion", "daemon_status", "=", 0, "critical"),
    ("ingestion", "daemon_failed_cycles", ">", 0, "critical"),
    ("ingestion", "daemon_success_rate_percent", "<", 95, "warning"),
    ("ingestion", "daemon_cycle_duration_seconds", ">", 30, "warning"),
    ("ingestion", "log_error_rate_percent", ">", 5, "warning"),
    ("ingestion", "download_success_rate_percent", "<", 95, "warning"),
]


def daemon_metrics(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, prefix: str = "daemon/", window: int = 86400) -> DataFrame:
    """Metric samples of the daemon at ``as_of`` from its logs: one row per file and metric.

    One grouped aggregate over the daemon files gives cycle outcomes and
    durations, the error-keyword rate and the download success rate.
    """
    line = F.col("line")
    ts = F.col("ts")
    in_w = trailing(ts, as_of, window)
    ok = line.rlike(CYCLE_OK)
    bad = ~ok & line.rlike(CYCLE_FAIL)
    dur = F.when(ok, F.regexp_extract(line, CYCLE_OK, 2).try_cast("double"))
    d = logs.where(F.col("file").startswith(prefix) & (ts.isNull() | in_w))
    a = d.groupBy("file").agg(
        F.count_if(in_w & ok).alias("ok"), F.count_if(in_w & bad).alias("bad"),
        F.avg(F.when(in_w, dur)).alias("avg_duration"),
        F.count("*").alias("lines"), F.count_if(line.rlike(ERROR_WORDS)).alias("errors"),
        F.count_if(in_w & line.contains(ATTEMPT)).alias("attempts"), F.count_if(in_w & line.contains(DOWNLOADED)).alias("downloads"),
        F.count_if(in_w & line.contains("download") & line.rlike(DOWNLOAD_ERROR)).alias("download_errors"),
    )
    got = F.least(F.when(F.col("download_errors") == 0, F.col("attempts")).otherwise(F.col("downloads")), F.col("attempts"))
    metrics = F.array(
        F.struct(F.lit("daemon_status").alias("metric_name"),
                 F.when(F.col("ok") + F.col("bad") > 0, F.when(F.col("bad") > 0, 0.0).otherwise(1.0)).alias("v")),
        F.struct(F.lit("daemon_failed_cycles").alias("metric_name"), F.col("bad").cast("double").alias("v")),
        F.struct(F.lit("daemon_success_rate_percent").alias("metric_name"),
                 ipct(F.col("ok"), F.col("ok") + F.col("bad")).cast("double").alias("v")),
        F.struct(F.lit("daemon_cycle_duration_seconds").alias("metric_name"), F.col("avg_duration").alias("v")),
        F.struct(F.lit("log_error_rate_percent").alias("metric_name"), ipct(F.col("errors"), F.col("lines")).cast("double").alias("v")),
        F.struct(F.lit("download_success_rate_percent").alias("metric_name"),
                 F.coalesce(ipct(got, F.col("attempts")), F.lit(100)).cast("double").alias("v")),
    )
    m = a.select("file", F.inline(metrics)).where(F.col("v").isNotNull())
    return m.select(
        F.sha2(F.concat_ws("|", F.col("file"), F.col("metric_name"), F.lit(as_of.isoformat())), 256).alias("id"),
        F.lit("ingestion").alias("component"), "metric_name", F.col("v").cast("decimal(24,6)").alias("metric_value"),
        F.lit(None).cast("string").alias("metric_unit"), ts_lit(as_of).alias("ts"),
        F.concat(F.lit("file="), F.col("file")).alias("labels"),
    )


def cycle_candidates(samples: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, rules=DAEMON_RULES) -> DataFrame:
    """Alert candidates of the cycle, shaped like alert rows."""
    a = threshold_alerts(samples, rules, by=("labels",))  # every daemon file is a series of its own
    msg = F.format_string("%s is %s (%s)", F.col("metric_name"), F.col("metric_value").cast("double").cast("string"), F.col("labels"))
    return a.select(
        F.sha2(F.concat_ws("|", F.col("component"), F.col("metric_name"), F.col("labels"), F.lit(as_of.isoformat())), 256).alias("id"),
        "component", "alert_level", F.col("metric_name").alias("alert_type"), msg.alias("message"),
        F.lit("active").alias("status"), ts_lit(as_of).alias("created_at"), F.lit(None).cast("timestamp").alias("resolved_at"),
        F.create_map().cast("map<string,string>").alias("metadata"),
    )


def monitoring_cycle(logs: DataFrame, alerts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = 3600) -> DataFrame:
    """Outbox rows of one monitoring cycle at ``as_of``."""
    samples = daemon_metrics(logs, as_of)
    cands = cycle_candidates(samples, as_of)
    recent = alerts.where(trailing("created_at", as_of - dt.timedelta(microseconds=1), window))
    pool = recent.select(*cands.columns).unionByName(cands)
    kept = alert_intake(pool, window).join(cands.select("id"), "id", "left_semi")
    routed = routed_rows(kept.withColumn("resolved_at", F.lit(None).cast("timestamp")))
    return outbox_rows(routed.withColumn("alert_level", F.col("lv")))


def monitoring_cycle_report(spark: SparkSession, base: str) -> DataFrame:
    return monitoring_cycle(log_records(read_table(spark, base, "log_lines")), read_table(spark, base, "alerts"))
