"""Metric intake, retention and export: the write side of the sample table.

Intake validates and normalises raw samples and appends them to a
day-partitioned table without re-adding stored ids; retention writes a new
version of a table without expired rows; export writes recent samples per
component as JSON lines and CSV.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.expr import DEFAULT_AS_OF, blank, norm, trailing, ts_lit
from pulsegrid.functions.labels import parse_labels
from pulsegrid.sources.derived import append_new
from pulsegrid.sources.tables import read_table
from pulsegrid.functions.sqlref import normalise_module

COMPONENTS = ["ingestion", "analytics", "wms", "api", "data", "infrastructure"]
DAY = 86400

# Unit inferred from the metric-name suffix when the sample carries none.
UNIT_SUFFIXES = [
    ("_percent", "percent"),
    ("_ms", "milliseconds"),
    ("_seconds", "seconds"),
    ("_duration", "seconds"),
    ("_hours", "hours"),
    ("_bytes", "bytes"),
    ("_count", "count"),
    ("_total", "count"),
    ("_found", "count"),
    ("_executable", "count"),
    ("_running", "count"),
    ("_errors", "count"),
    ("_warnings", "count"),
    ("_passes", "count"),
    ("_failures", "count"),
]
# Suffixes of 0/1 series: boolean when the value is 0 or 1, else percent.
FLAG_SUFFIXES = ["_status", "_score"]


def infer_unit(name: Column, value: Column) -> Column:
    u = None
    for suffix, unit in UNIT_SUFFIXES:
        cond = name.endswith(suffix)
        u = F.when(cond, F.lit(unit)) if u is None else u.when(cond, F.lit(unit))
    for suffix in FLAG_SUFFIXES:
        u = u.when(name.endswith(suffix), F.when(value.isin(0, 1), F.lit("boolean")).otherwise(F.lit("percent")))
    return u.otherwise(F.lit(""))


def ingest_metrics(raw: DataFrame, components: list[str] = COMPONENTS) -> tuple[DataFrame, DataFrame]:
    """Split raw samples into stored rows (normalised, labels parsed, unit inferred) and rejected rows."""
    r = raw.dropDuplicates(["id"]).withColumn("comp", norm("component"))
    reason = (
        F.when(~F.coalesce(F.col("comp").isin(components), F.lit(False)), "invalid_component")
        .when(blank("metric_name"), "missing_name")
        .when(F.col("metric_value").isNull(), "missing_value")
        .when(F.col("ts").isNull(), "missing_ts")
    )
    r = r.withColumn("reject_reason", reason)
    unit = F.when(~blank("metric_unit"), F.col("metric_unit")).otherwise(infer_unit(F.col("metric_name"), F.col("metric_value")))
    valid = r.where(F.col("reject_reason").isNull()).select(
        "id", F.col("comp").alias("component"), "metric_name", "metric_value", unit.alias("metric_unit"), "ts",
        parse_labels("labels").alias("metadata"),
    )
    rejected = r.where(F.col("reject_reason").isNotNull()).drop("comp")
    return valid, rejected


def append_samples(valid: DataFrame, path: str) -> None:
    """Append to a table partitioned by UTC day; ids already stored are skipped, so reruns add nothing."""
    append_new(valid, path, ["id"])


# --------------------------------------------------------------------------- retention


def retention_rules(as_of: dt.datetime = DEFAULT_AS_OF, metric_days: int = 90, event_days: int = 90,
                    alert_days: int = 180) -> dict[str, Column]:
    """Predicate of the rows each table drops; a null time never drops a row."""
    return {
        "metric_samples": F.col("ts") < ts_lit(as_of - dt.timedelta(days=metric_days)),
        "api_requests": F.col("ts") < ts_lit(as_of - dt.timedelta(days=event_days)),
        "alerts": (norm("status") == "resolved") & (F.col("created_at") < ts_lit(as_of - dt.timedelta(days=alert_days))),
        "ip_list_actions": (norm("list_type") == "temp_block") & F.col("expires_at").isNotNull()
        & (F.col("expires_at") <= ts_lit(as_of)),
    }


def apply_retention(df: DataFrame, drop: Column) -> tuple[DataFrame, DataFrame]:
    """Kept rows and a one-row ``(dropped, kept)`` count."""
    d = F.coalesce(drop, F.lit(False))
    kept = df.where(~d)
    counts = df.agg(F.count_if(d).alias("dropped"), F.count_if(~d).alias("kept"))
    return kept, counts


def retention_purge(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Dropped and kept rows per table under the retention rules."""
    parts = []
    for name, rule in retention_rules(as_of).items():
        _, c = apply_retention(read_table(spark, base, name), rule)
        parts.append(c.select(F.lit(name).alias("table_name"), "dropped", "kept"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RETENTION_PURGE_SQL = """
SELECT 'metric_samples' AS table_name, count(*) FILTER (WHERE ts < TIMESTAMPTZ '2024-01-02 00:00:00+00') AS dropped,
       count(*) FILTER (WHERE NOT coalesce(ts < TIMESTAMPTZ '2024-01-02 00:00:00+00', false)) AS kept FROM metric_samples
UNION ALL
SELECT 'api_requests', count(*) FILTER (WHERE ts < TIMESTAMPTZ '2024-01-02 00:00:00+00'),
       count(*) FILTER (WHERE NOT coalesce(ts < TIMESTAMPTZ '2024-01-02 00:00:00+00', false)) FROM api_requests
UNION ALL
SELECT 'alerts', count(*) FILTER (WHERE lower(trim(status)) = 'resolved' AND created_at < TIMESTAMPTZ '2023-10-03 00:00:00+00'),
       count(*) FILTER (WHERE NOT coalesce(lower(trim(status)) = 'resolved' AND created_at < TIMESTAMPTZ '2023-10-03 00:00:00+00', false)) FROM alerts
UNION ALL
SELECT 'ip_list_actions', count(*) FILTER (WHERE lower(trim(list_type)) = 'temp_block' AND expires_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
       count(*) FILTER (WHERE NOT coalesce(lower(trim(list_type)) = 'temp_block' AND expires_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00', false))
FROM ip_list_actions
"""


# --------------------------------------------------------------------------- export


def export_metrics(samples: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, components: list[str] = COMPONENTS,
                   window: int = DAY) -> DataFrame:
    """Samples of the window for the listed components, newest first within each component."""
    s = samples.where(F.col("component").isin(components) & trailing("ts", as_of, window))
    return s.select("component", "metric_name", "metric_value", "labels", "ts", "id").orderBy(
        "component", F.desc("ts"), F.asc("id"))


def write_export(exported: DataFrame, path: str) -> None:
    """One folder per component, as JSON lines and as CSV with a header; a large component is split by time."""
    out = exported.repartitionByRange("component", F.desc("ts")).sortWithinPartitions("component", F.desc("ts"), F.asc("id"))
    out.write.partitionBy("component").json(f"{path.rstrip('/')}/json")
    out.write.partitionBy("component").option("header", True).csv(f"{path.rstrip('/')}/csv")


METRIC_EXPORT_SQL = """
SELECT component, metric_name, metric_value, labels, ts, id FROM metric_samples
WHERE component IN ('ingestion', 'analytics', 'wms', 'api', 'data', 'infrastructure')
  AND ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""


def metric_ingest_report(spark: SparkSession, base: str) -> DataFrame:
    return ingest_metrics(read_table(spark, base, "metric_samples"))[0]


def retention_purge_report(spark: SparkSession, base: str) -> DataFrame:
    return retention_purge(spark, base)


def metric_export_report(spark: SparkSession, base: str) -> DataFrame:
    return export_metrics(read_table(spark, base, "metric_samples"))


normalise_module(globals())
