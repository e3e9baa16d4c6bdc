"""Continuous reports as Structured Streaming jobs.

Each ``stream_*`` function starts a query over a table read as a stream and
returns when everything available has been processed; its ``*_result``
partner reads the current output.  Restarting a job with the same checkpoint
folder continues where it stopped: the file source and the sinks commit per
micro-batch, and changelog reads take the latest row per key, so a replayed
batch changes nothing.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from pulsegrid.functions.batches import (
    DEDUP_STATE, EPISODE_OUT, EPISODE_STATE, KEPT_OUT, LIMIT_OUT, LIMIT_STATE, dedup_step, episode_step, limit_step)
from pulsegrid.functions.expr import MICROS, alert_level, blank, norm
from pulsegrid.operators.alerts import apply_alert_actions
from pulsegrid.operators.rules import SUSTAINED_RULES, rule_matches
from pulsegrid.operators.traffic import FLOOD_TYPES, LIMITS, decided, events, list_history, live_status, request_limit, valid_events
from pulsegrid.sources.logs import parse_lines
from pulsegrid.sources.tables import read_table
from pulsegrid.streaming.runner import changelog, latest, run_to_end, stream_report, stream_table
from pulsegrid.functions.sqlref import normalise_module

WATERMARK = "6 hours"


# --------------------------------------------------------------------------- log follow


def follow_logs(lines: DataFrame) -> DataFrame:
    """Parsed error and warning records of a stream of log lines."""
    p = parse_lines(lines)
    keep = F.col("level").isin("ERROR", "WARNING", "FATAL") | F.lower("message").rlike("error|failed")
    return p.where(keep).select("file", "line_no", "ts", "level", "source", "message")


def stream_log_follow(spark: SparkSession, base: str, work: str, max_files: int | None = None):
    out = f"{work}/records"
    w = follow_logs(stream_table(spark, base, "log_lines", max_files)).writeStream.format("parquet").option("path", out)
    return run_to_end(w.outputMode("append"), f"{work}/checkpoint")


def log_follow_result(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.parquet(f"{work}/records")


def follow_log_files(spark: SparkSession, path: str, glob: str = "*.log") -> DataFrame:
    """Stream of parsed records from closed (rotated) text log files under ``path``.

    A text stream has no line numbers, so ``line_no`` is null; ``file`` is the
    source file path.  Each file is read once; the checkpoint keeps that across
    restarts.
    """
    raw = (spark.readStream.format("text").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
           .select(F.col("_metadata.file_path").alias("file"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line")))
    return follow_logs(raw)


def stream_log_files(spark: SparkSession, path: str, work: str, glob: str = "*.log"):
    w = follow_log_files(spark, path, glob).writeStream.format("parquet").option("path", f"{work}/records")
    return run_to_end(w.outputMode("append"), f"{work}/checkpoint")


# --------------------------------------------------------------------------- hourly rollups


def rollup_stream(samples: DataFrame, size: str = "1 hour", watermark: str = WATERMARK) -> DataFrame:
    v = samples.where(F.col("metric_value").isNotNull()).withWatermark("ts", watermark)
    return v.groupBy("component", "metric_name", F.window("ts", size).alias("w")).agg(
        F.avg(F.col("metric_value").cast("double")).alias("avg_value"), F.min("metric_value").alias("min_value"),
        F.max("metric_value").alias("max_value"), F.count("metric_value").alias("samples"),
    ).select("component", "metric_name", F.col("w.start").alias("window_start"), "avg_value", "min_value", "max_value", "samples")


def stream_metric_rollups(spark: SparkSession, base: str, work: str, max_files: int | None = None):
    w = changelog(rollup_stream(stream_table(spark, base, "metric_samples", max_files)).writeStream.outputMode("update"),
                  f"{work}/changelog")
    return run_to_end(w, f"{work}/checkpoint")


def metric_rollups_result(spark: SparkSession, work: str) -> DataFrame:
    return latest(spark.read.parquet(f"{work}/changelog"), ["component", "metric_name", "window_start"])


# --------------------------------------------------------------------------- flood windows


def flood_stream(requests: DataFrame, size: str = "60 seconds", min_events: int = 6000, watermark: str = WATERMARK) -> DataFrame:
    e = events(requests).where(F.col("event_type").isin(FLOOD_TYPES)).withWatermark("ts", watermark)
    a = e.groupBy("ip_address", F.window("ts", size).alias("w")).agg(F.count("*").alias("events"))
    return a.where(F.col("events") >= min_events).select(
        "ip_address", F.col("w.start").alias("window_start"), "events", (F.col("events") / 60).cast("long").alias("per_second"))


def stream_flood_detection(spark: SparkSession, base: str, work: str, max_files: int | None = None):
    w = changelog(flood_stream(stream_table(spark, base, "api_requests", max_files)).writeStream.outputMode("update"),
                  f"{work}/changelog")
    return run_to_end(w, f"{work}/checkpoint")


def flood_detection_result(spark: SparkSession, work: str) -> DataFrame:
    return latest(spark.read.parquet(f"{work}/changelog"), ["ip_address", "window_start"])


# --------------------------------------------------------------------------- sustained rule alerts


def rule_episodes_stream(samples: DataFrame, rules=SUSTAINED_RULES) -> DataFrame:
    """Episodes of the sustained rules; state per (rule, series) holds the open run and its pending-since time."""
    m = rule_matches(samples, rules).select(
        "rule", "component", "metric_name", "id", F.unix_micros("ts").alias("ts_us"), "on",
        (F.col("hold_seconds").cast("long") * 1_000_000).alias("hold_us"))
    return m.groupBy("rule", "component", "metric_name").applyInPandasWithState(
        episode_step, EPISODE_OUT, EPISODE_STATE, "update", GroupStateTimeout.NoTimeout)


def stream_rule_alerts(spark: SparkSession, base: str, work: str, max_files: int | None = None):
    w = changelog(rule_episodes_stream(stream_table(spark, base, "metric_samples", max_files)).writeStream.outputMode("update"),
                  f"{work}/changelog")
    return run_to_end(w, f"{work}/checkpoint")


def rule_alerts_result(spark: SparkSession, work: str) -> DataFrame:
    return latest(spark.read.parquet(f"{work}/changelog"), ["rule", "component", "metric_name", "pending_since"])


# --------------------------------------------------------------------------- alert lifecycle


def kept_alerts_stream(alerts: DataFrame, window_seconds: int = 3600) -> DataFrame:
    lv = alert_level("alert_level")
    ok = lv.isNotNull() & ~blank("component") & ~blank("alert_type") & ~blank("message") & F.col("created_at").isNotNull()
    v = alerts.where(ok).select(
        "component", "alert_type", "message", "id", lv.alias("alert_level"), norm("status").alias("start_status"),
        F.unix_micros("created_at").alias("created_us"), F.unix_micros("resolved_at").cast("double").alias("resolved_us"))
    step = partial(dedup_step, window_us=window_seconds * 1_000_000)
    return v.groupBy("component", "alert_type", "message").applyInPandasWithState(
        step, KEPT_OUT, DEDUP_STATE, "append", GroupStateTimeout.NoTimeout)


def stream_alert_lifecycle(spark: SparkSession, base: str, work: str, max_files: int | None = None):
    """Kept alerts (state: open alerts per dedup key) and the raw actions, each into its own table."""
    k = kept_alerts_stream(stream_table(spark, base, "alerts", max_files)).writeStream.format("parquet").outputMode("append")
    run_to_end(k.option("path", f"{work}/kept"), f"{work}/checkpoint-kept")
    a = stream_table(spark, base, "alert_actions", max_files).writeStream.format("parquet").outputMode("append")
    return run_to_end(a.option("path", f"{work}/actions"), f"{work}/checkpoint-actions")


def alert_lifecycle_result(spark: SparkSession, work: str) -> DataFrame:
    """Current state of the kept alerts; actions that arrived before their alert apply too."""
    kept = spark.read.parquet(f"{work}/kept").select("id", "component", "alert_type", "message", "created_at",
                                                     F.col("start_status").alias("status"), "resolved_at")
    return apply_alert_actions(kept.dropDuplicates(["id"]), spark.read.parquet(f"{work}/actions"))


# --------------------------------------------------------------------------- rate limits

#: Seconds of the buckets in which requests are kept together, and cores per share of the identifiers.
LIMIT_BUCKET = 600
SHARE_CORES = 8


def rate_limits_stream(requests: DataFrame, actions: DataFrame, window: int = 60, limits: dict[str, int] = LIMITS,
                       bucket: int = LIMIT_BUCKET, watermark: str = WATERMARK) -> DataFrame:
    """Requests with their list status and the number of earlier ones in the window, put out again when late rows change it.

    State is kept per share of the identifiers and bucket of time, so a busy identifier is spread over its buckets and one
    that falls silent takes no room once the watermark has passed.  A request also goes to the next bucket if it counts there.
    """
    valid = valid_events(requests.where(norm("event_type") == "rate_limit")).withWatermark("ts", watermark)
    r = valid.join(list_history(actions), "ip_address", "left").select(
        "id", "identifier", "ts", F.unix_micros("ts").alias("us"), live_status(F.col("ts")).alias("status"), request_limit(limits).alias("limit"))
    b = F.floor(F.col("us") / (bucket * MICROS)).cast("long")
    reaches = F.floor((F.col("us") + window * MICROS - 1) / (bucket * MICROS)).cast("long")
    r = r.withColumn("bucket", F.explode(F.sequence(b, reaches))).withColumn("own", F.col("bucket") == b)
    shares = max(1, requests.sparkSession.sparkContext.defaultParallelism // SHARE_CORES)
    step = partial(limit_step, window_us=window * MICROS, bucket_us=bucket * MICROS)
    r = r.withColumn("share", F.pmod(F.xxhash64("identifier"), F.lit(shares)))
    return r.groupBy("share", "bucket").applyInPandasWithState(
        step, LIMIT_OUT, LIMIT_STATE, "update", GroupStateTimeout.EventTimeTimeout)


def stream_rate_limits(spark: SparkSession, base: str, work: str, max_files: int | None = None, burst: int = 10):
    """Rate-limit decisions, appended to an audit table as they are made or corrected."""
    s = rate_limits_stream(stream_table(spark, base, "api_requests", max_files), read_table(spark, base, "ip_list_actions"))
    return run_to_end(changelog(decided(s, burst).writeStream.outputMode("update"), f"{work}/changelog"), f"{work}/checkpoint")


def rate_limits_result(spark: SparkSession, work: str) -> DataFrame:
    return latest(spark.read.parquet(f"{work}/changelog"), ["id"])


# --------------------------------------------------------------------------- one-call reports


stream_log_follow_report = stream_report("stream_log_follow", stream_log_follow, log_follow_result)
stream_metric_rollups_report = stream_report("stream_metric_rollups", stream_metric_rollups, metric_rollups_result)
stream_flood_detection_report = stream_report("stream_flood_detection", stream_flood_detection, flood_detection_result)
stream_rule_alerts_report = stream_report("stream_rule_alerts", stream_rule_alerts, rule_alerts_result)
stream_alert_lifecycle_report = stream_report("stream_alert_lifecycle", stream_alert_lifecycle, alert_lifecycle_result)
stream_rate_limits_report = stream_report("stream_rate_limits", stream_rate_limits, rate_limits_result)


# Reference SQL of the final stream results (DuckDB over the same tables).
STREAM_LOG_FOLLOW_SQL = None
STREAM_METRIC_ROLLUPS_SQL = """
SELECT component, metric_name, date_trunc('hour', ts) AS window_start, avg(metric_value::DOUBLE) AS avg_value,
       min(metric_value) AS min_value, max(metric_value) AS max_value, count(*) AS samples
FROM metric_samples WHERE metric_value IS NOT NULL GROUP BY 1, 2, 3
"""
STREAM_FLOOD_DETECTION_SQL = """
SELECT trim(ip_address) AS ip_address, time_bucket(INTERVAL 60 SECOND, ts) AS window_start, count(*) AS events,
       count(*) // 60 AS per_second
FROM api_requests
WHERE lower(trim(event_type)) IN ('rate_limit', 'ddos') AND trim(ip_address) IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 6000
"""


def _stream_sql():
    from pulsegrid.operators.logs import PARSED_SQL
    from pulsegrid.operators.traffic import RATE_LIMIT_DECISIONS_SQL

    follow = PARSED_SQL + """
SELECT file, line_no, ts, level, source, message FROM parsed
WHERE level IN ('ERROR', 'WARNING', 'FATAL') OR regexp_matches(lower(message), 'error|failed')
"""
    return follow, RATE_LIMIT_DECISIONS_SQL


STREAM_LOG_FOLLOW_SQL, STREAM_RATE_LIMITS_SQL = _stream_sql()


normalise_module(globals())
