"""Jobs that keep the derived tables: metric samples, security events, IP lists, alerts, component health and dashboards.

Each takes the new input and the folder ``store`` of the derived tables, and may be run again on the same input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.expr import ts_lit
from pulsegrid.operators.alerts import applied_actions, apply_alert_actions
from pulsegrid.operators.dashboard import dashboard_documents, write_documents
from pulsegrid.operators.health import health_timeline, merge_health
from pulsegrid.operators.ingest import apply_retention, ingest_metrics
from pulsegrid.operators.traffic import abuse_response, apply_ip_actions, ingest_security_events, ip_audit_events
from pulsegrid.sources.derived import append_new, current, publish, upsert


def keep_samples(raw: DataFrame, store: str) -> None:
    """Append the valid metric samples to ``metric_samples`` and the others, with their reason, to ``rejected_samples``."""
    valid, rejected = ingest_metrics(raw)
    append_new(valid, f"{store}/metric_samples", ["id"])
    append_new(rejected, f"{store}/rejected_samples", ["id"])


def expire(spark: SparkSession, store: str, as_of: dt.datetime) -> None:
    """Publish the alert states and IP lists without those whose time of retention is over at ``as_of``.

    Event tables need no such job: readers pass over their expired days.
    """
    drop = {
        "alert_states": (F.col("status") == "resolved") & (F.col("resolved_at") < ts_lit(as_of - dt.timedelta(days=180))),
        "ip_lists": (F.col("list_type") == "temp_block") & (F.col("expires_at") <= ts_lit(as_of)),
    }
    for name, rule in drop.items():
        if (state := current(spark, f"{store}/{name}")) is not None:
            publish(apply_retention(state, rule)[0], f"{store}/{name}")


def publish_dashboards(samples: DataFrame, alerts: DataFrame, store: str, as_of: dt.datetime) -> None:
    """Bring the component health table up to ``as_of``, then write one JSON document per component."""
    keep_health(samples, store, as_of, as_of)
    write_documents(dashboard_documents(samples, alerts, as_of), f"{store}/dashboards/{as_of:%Y%m%d%H%M}")


def keep_security_events(requests: DataFrame, store: str) -> None:
    """Append the valid events to ``security_events`` and the others, with their reason, to ``rejected_events``."""
    valid, rejected = ingest_security_events(requests)
    append_new(valid, f"{store}/security_events", ["id"])
    append_new(rejected, f"{store}/rejected_events", ["id"])


def keep_ip_lists(actions: DataFrame, store: str) -> None:
    """Publish ``ip_lists`` as all ``actions`` leave it, and append their block and unblock events to ``ip_audit``."""
    publish(apply_ip_actions(actions), f"{store}/ip_lists")
    append_new(ip_audit_events(actions), f"{store}/ip_audit", ["id"])


def respond_to_abuse(requests: DataFrame, actions: DataFrame, store: str, start: dt.datetime, end: dt.datetime) -> None:
    """Run the hourly abuse check from ``start`` to ``end`` and append what follows from each finding.

    That is a temporary block in ``block_actions``, an abuse event in ``ip_audit`` and a warning in
    ``alert_candidates``, which alert intake takes up.
    """
    name = F.concat(F.lit("abuse-"), F.col("ip_address"), F.date_format("blocked_at", "-yyyyMMddHH"))
    found = abuse_response(requests, actions, start, end).select(name.alias("id"), "*")
    why = F.concat_ws(", ", "reasons")
    block = found.select("id", "ip_address", F.lit("add").alias("action"), F.lit("temp_block").alias("list_type"), why.alias("reason"),
                         F.col("blocked_at").alias("ts"), "expires_at", F.lit("abuse-check").alias("actor"))
    event = found.select("id", F.lit("abuse").alias("event_type"), "ip_address", F.col("blocked_at").alias("ts"))
    message = F.format_string("%s blocked for %d minutes: %s", F.col("ip_address"), F.col("minutes"), why)
    alert = found.select("id", F.lit("api").alias("component"), F.lit("warning").alias("alert_level"), F.lit("abuse_block").alias("alert_type"),
                         message.alias("message"), F.lit("active").alias("status"), F.col("blocked_at").alias("created_at"))
    append_new(block, f"{store}/block_actions", ["id"])
    append_new(event, f"{store}/ip_audit", ["id"])
    append_new(alert, f"{store}/alert_candidates", ["id"], "created_at")


def keep_alert_states(alerts: DataFrame, actions: DataFrame, store: str) -> None:
    """Update ``alert_states`` for the given alerts and append the actions that changed one to ``alert_audit``."""
    upsert(apply_alert_actions(alerts, actions), f"{store}/alert_states", ["id"])
    append_new(applied_actions(alerts, actions), f"{store}/alert_audit", ["id", "action"])


def keep_health(samples: DataFrame, store: str, start: dt.datetime, end: dt.datetime, step_hours: int = 24) -> None:
    """Fold the health evaluations from ``start`` to ``end`` into ``component_health`` and append changes of status to ``health_changes``.

    Evaluations that the table already holds count once.
    """
    spark = samples.sparkSession
    seen = health_timeline(samples, start, end, step_hours).select("component", "as_of", "status")
    before = current(spark, f"{store}/component_health")
    known = seen if before is None else seen.unionByName(before.select("component", F.col("last_check").alias("as_of"), "status"))
    previous = F.lag("status").over(Window.partitionBy("component").orderBy("as_of"))
    changes = known.dropDuplicates(["component", "as_of"]).withColumn("previous", previous).where(~F.col("status").eqNullSafe(F.col("previous")))
    if before is not None:  # the first row of a component is the one already told
        changes = changes.where(F.col("previous").isNotNull())
    append_new(changes, f"{store}/health_changes", ["component", "as_of"], time="as_of")
    publish(merge_health(seen, before), f"{store}/component_health")
