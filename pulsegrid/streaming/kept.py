"""Streams that keep tables up to date: component health, dashboard summaries and the alert desk.

Each micro-batch first stores what is new, then works out again only what the new
rows can change, and appends the rows that differ from those already told.  The
current table is the latest row per key.  A batch that is repeated after a failure
finds nothing left to add, so no change and no notice is written twice.

What happens when nothing arrives is part of every step: the newest event time of
the whole stream is the clock, so a component that falls silent becomes unknown, and
an alert that nobody answers escalates, as soon as anything else moves on.  The
``settle_*`` functions do the same for a given time, for streams that are idle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.expr import DEFAULT_AS_OF, MICROS, hour_ceil, ts_lit
from pulsegrid.functions.sqlref import normalise_module
from pulsegrid.operators.alerts import DEDUP_KEY, ESCALATION_MINUTES, alert_intake, apply_alert_actions
from pulsegrid.operators.health import COMPONENTS, HOURLY_HEALTH_SQL, timeline_from_hourly
from pulsegrid.operators.incidents import escalation_rounds
from pulsegrid.sources.derived import append_new, stored
from pulsegrid.sources.tables import SCHEMAS
from pulsegrid.streaming.runner import latest, run_to_end, shared_dir, stream_report, stream_table

HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 3, 1)


def _store(rows: DataFrame, path: str, batch_id: int, time: str) -> None:
    """Append the rows of a micro-batch under the UTC day of ``time``."""
    rows.withColumns({"_batch": F.lit(batch_id).cast("long"), "_day": F.to_date(time)}).write.mode("append").partitionBy("_day").parquet(path)


def _stored(spark: SparkSession, path: str, first: dt.datetime | None = None, last: dt.datetime | None = None) -> DataFrame | None:
    """Stored rows of the days from ``first`` to ``last``, or None before the first micro-batch."""
    rows = stored(spark, path)
    return rows if rows is None or first is None else rows.where(F.col("_day").between(F.lit(first.date()), F.lit(last.date())))


def _append_changed(rows: DataFrame, path: str, key: list[str], time: str, first: dt.datetime | None = None, last: dt.datetime | None = None) -> None:
    """Append the rows that differ from the latest ones stored for their ``key`` (of the days between two times)."""
    old, number = _stored(rows.sparkSession, path), 0
    if old is not None:
        number = 1 + old.agg(F.max("_batch")).first()[0]
        told = latest(_stored(rows.sparkSession, path, first, last), key).select(*rows.columns)
        same = reduce(Column.__and__, [F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}")) for c in rows.columns])
        rows = rows.alias("r").join(told.alias("t"), same, "left_anti")
    _store(rows, path, number, time)


# --------------------------------------------------------------------------- component health


HOURS = "component string, metric_name string, bucket timestamp, l struct<ts:timestamp,id:string,metric_value:decimal(24,6)>"


def settle_component_health(spark: SparkSession, work: str, first: dt.datetime, until: dt.datetime) -> None:
    """Tell the health of every component at the full hours from ``first`` to ``until`` where it is new or differs.

    Changes from one hour to the next are appended to ``health_changes``, each once.
    """
    hourly = _stored(spark, f"{work}/hours", first - DAY, until)
    hourly = spark.createDataFrame([], HOURS) if hourly is None else latest(hourly, ["component", "metric_name", "bucket"])
    t = timeline_from_hourly(hourly, first, until, 1).select("component", F.col("as_of").alias("as_of_hour"), "status")
    _append_changed(t, f"{work}/health", ["component", "as_of_hour"], "as_of_hour", first, until)
    told = latest(_stored(spark, f"{work}/health", first - HOUR, until), ["component", "as_of_hour"])
    before = F.lag("status").over(Window.partitionBy("component").orderBy("as_of_hour"))
    changes = told.select("component", "as_of_hour", "status", before.alias("previous")).where(~F.col("status").eqNullSafe(F.col("previous")))
    known = F.col("previous").isNotNull() | (F.col("as_of_hour") == ts_lit(first))
    append_new(changes.where(known & (F.col("as_of_hour") >= ts_lit(first))), f"{work}/health_changes", ["component", "as_of_hour", "status"], "as_of_hour")


def stream_component_health(spark: SparkSession, base: str, work: str, max_files: int | None = None, components: list[str] = COMPONENTS,
                            start: dt.datetime = START + HOUR):
    """Keep the latest sample per component, metric and hour, and tell every component's health for each full hour."""
    shared_dir(spark)

    def step(batch: DataFrame, batch_id: int) -> None:
        s = batch.where(F.col("metric_value").isNotNull() & F.col("component").isin(components) & F.col("ts").isNotNull())
        new = s.groupBy("component", "metric_name", hour_ceil("ts").alias("bucket")).agg(F.max(F.struct("ts", "id", "metric_value")).alias("l")).checkpoint()
        first, last = new.agg(F.min("bucket"), F.max("bucket")).first()
        if first is None:
            return
        old = _stored(batch.sparkSession, f"{work}/hours", first, last)
        if old is not None:  # a late sample may be older than the one that is known
            old = latest(old, ["component", "metric_name", "bucket"]).select(*new.columns)
            new = new.unionByName(old.join(new, ["component", "metric_name", "bucket"], "left_semi")).groupBy(
                "component", "metric_name", "bucket").agg(F.max("l").alias("l"))
        _store(new, f"{work}/hours", batch_id, "bucket")
        newest = _stored(batch.sparkSession, f"{work}/hours").agg(F.max("bucket")).first()[0]
        told = _stored(batch.sparkSession, f"{work}/health")
        told = told.agg(F.max("as_of_hour")).first()[0] if told is not None else None
        first = max(start, min(first, told + HOUR) if told else start)
        settle_component_health(batch.sparkSession, work, first, max(newest, first))

    return run_to_end(stream_table(spark, base, "metric_samples", max_files).writeStream.foreachBatch(step), f"{work}/checkpoint")


def component_health_result(spark: SparkSession, work: str, start: dt.datetime = START + HOUR, end: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Health per component and hour; hours after the newest sample are told first."""
    told = _stored(spark, f"{work}/health")
    first = start if told is None else told.agg(F.max("as_of_hour")).first()[0] + HOUR
    if first <= end:
        settle_component_health(spark, work, first, end)
    return latest(_stored(spark, f"{work}/health", start, end), ["component", "as_of_hour"]).where(
        F.col("as_of_hour").between(ts_lit(start), ts_lit(end))).select("component", "as_of_hour", "status")


# --------------------------------------------------------------------------- dashboard summaries

PANE = dt.timedelta(minutes=15)
LATE = dt.timedelta(hours=6)


def summaries_from_panes(panes: DataFrame, first: dt.datetime, last: dt.datetime, window: dt.timedelta = DAY, pane: dt.timedelta = PANE) -> DataFrame:
    """Trailing summaries of every series at the end of each pane from ``first`` to ``last``.

    ``panes`` hold sum, count, minimum, maximum and last time per series and pane, so a sample is read once however
    many summaries it counts in.  A series has a row as long as its window holds a sample.
    """
    series = ["component", "metric_name"]
    step = F.expr(f"INTERVAL {int(pane.total_seconds())} SECONDS")
    width = int((window - pane).total_seconds())
    ends = F.sequence(F.greatest("pane", ts_lit(first)), F.least(F.col("pane") + F.expr(f"INTERVAL {width} SECONDS"), ts_lit(last)), step)
    reach = F.col("pane") + F.expr(f"INTERVAL {width} SECONDS") >= ts_lit(first)
    # One probe per series and end of a pane; panes of one day share most of theirs.
    probes = panes.where(reach & (F.col("pane") <= ts_lit(last))).select(*series, F.explode(ends).alias("pane")).distinct()
    rows = probes.withColumn("probe", F.lit(True)).unionByName(panes.withColumn("probe", F.lit(False)), allowMissingColumns=True)
    w = Window.partitionBy(*series).orderBy(F.unix_seconds("pane")).rangeBetween(-width, 0)
    n = F.sum("n").over(w)
    found = rows.select(*series, F.col("pane").alias("as_of"), "probe", (F.sum("total").over(w).cast("double") / n).alias("avg_value"), F.min("low").over(w).alias("min_value"),
                        F.max("high").over(w).alias("max_value"), n.alias("samples"), F.max("last_ts").over(w).alias("last_ts"))
    return found.where("probe").select("as_of", *series, "avg_value", "min_value", "max_value", "samples", "last_ts")


def settle_dashboard_metrics(spark: SparkSession, work: str, until: dt.datetime, start: dt.datetime = START + PANE) -> None:
    """Append the summaries up to ``until`` that are not there yet; they are complete and never change again."""
    done = stored(spark, f"{work}/summaries")
    done = done.agg(F.max("as_of")).first()[0] if done is not None else None
    first = done + PANE if done else start
    if first <= until and stored(spark, f"{work}/panes") is not None:
        panes = _stored(spark, f"{work}/panes", first - DAY, until).dropDuplicates(["_batch", "component", "metric_name", "pane"])
        panes = panes.groupBy("component", "metric_name", "pane").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.max("last_ts").alias("last_ts"))
        append_new(summaries_from_panes(panes, first, until), f"{work}/summaries", ["as_of", "component", "metric_name"], "as_of")


def stream_dashboard_metrics(spark: SparkSession, base: str, work: str, max_files: int | None = None, late: dt.timedelta = LATE):
    """Add up samples in panes of a quarter hour and append each 24-hour summary once no sample of it can be ``late`` any more."""

    def step(batch: DataFrame, batch_id: int) -> None:
        v = F.col("metric_value")
        pane = F.timestamp_micros(F.ceil(F.unix_micros("ts") / F.lit(PANE // dt.timedelta(microseconds=1))).cast("long") * F.lit(PANE // dt.timedelta(microseconds=1)))
        new = batch.where(v.isNotNull() & F.col("ts").isNotNull()).groupBy("component", "metric_name", pane.alias("pane")).agg(
            F.sum(v).alias("total"), F.count(v).alias("n"), F.min(v).alias("low"), F.max(v).alias("high"), F.max("ts").alias("last_ts"))
        _store(new, f"{work}/panes", batch_id, "pane")
        panes = _stored(batch.sparkSession, f"{work}/panes")
        if panes is not None:
            closed = panes.agg(F.max("last_ts")).first()[0] - late
            settle_dashboard_metrics(batch.sparkSession, work, closed - (closed - dt.datetime(1970, 1, 1)) % PANE)

    samples = stream_table(spark, base, "metric_samples", max_files)
    return run_to_end(samples.writeStream.foreachBatch(step), f"{work}/checkpoint")


def dashboard_metrics_result(spark: SparkSession, work: str, end: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """All summaries up to ``end``, after which nothing more is expected."""
    settle_dashboard_metrics(spark, work, end)
    return spark.read.parquet(f"{work}/summaries").where(F.col("as_of") <= ts_lit(end)).drop("day")


STREAM_DASHBOARD_METRICS_SQL = """
WITH s AS (SELECT * FROM metric_samples WHERE metric_value IS NOT NULL),
t AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-01 00:15:00+00', TIMESTAMPTZ '2024-04-01 00:00:00+00', INTERVAL 15 MINUTE)) AS as_of)
SELECT as_of, component, metric_name, sum(metric_value)::DOUBLE / count(*) AS avg_value, min(metric_value) AS min_value, max(metric_value) AS max_value,
       count(*) AS samples, max(ts) AS last_ts
FROM s JOIN t ON ts <= as_of AND ts > as_of - INTERVAL 24 HOUR GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------- alert desk

DESK = ("id string, created_at timestamp, status string, acknowledged_by string, acknowledged_at timestamp, resolved_by string, "
        "resolved_at timestamp, level int, first_escalated_at timestamp, last_escalated_at timestamp, kept boolean")


def settle_alert_desk(spark: SparkSession, work: str, now: dt.datetime, touched: DataFrame | None = None) -> None:
    """Bring up to ``now`` the alerts that share their key with ``touched``, and all that can still escalate.

    Every level that an alert reaches puts one notice into the outbox.
    """
    alerts, actions, told = (_stored(spark, f"{work}/{n}") for n in ("alerts", "actions", "desk"))
    if alerts is None:
        return
    actions = spark.createDataFrame([], SCHEMAS["alert_actions"]) if actions is None else actions
    keys = [] if touched is None else [touched.select(*DEDUP_KEY)]
    if told is not None:
        waiting = latest(told, ["id"]).where(f"kept AND status = 'active' AND level < {len(ESCALATION_MINUTES)}")
        keys.append(alerts.join(waiting.select("id"), "id", "left_semi").select(*DEDUP_KEY))
    if keys:
        same = [F.col(f"a.{c}").eqNullSafe(F.col(f"k.{c}")) for c in DEDUP_KEY]
        alerts = alerts.alias("a").join(reduce(DataFrame.union, keys).distinct().alias("k"), reduce(Column.__and__, same), "left_semi")
    alerts = alerts.drop("_batch", "_day").dropDuplicates(["id"]).checkpoint()
    kept = alert_intake(alerts).select("id", F.lit(True).alias("kept"))
    rounds = escalation_rounds(alerts, actions, end=now).drop("alert_level")
    rows = alerts.select("id", "created_at").join(apply_alert_actions(alerts, actions), "id").join(kept, "id", "left").join(rounds, "id", "left")
    rows = rows.na.fill({"kept": False, "level": 0}).select(*[c.split()[0] for c in DESK.split(", ")]).checkpoint()
    _append_changed(rows, f"{work}/desk", ["id"], "created_at")
    notices = rows.where("kept AND level > 0").select("id", "created_at", F.explode(F.sequence(F.lit(1), F.col("level"))).alias("level"))
    append_new(notices, f"{work}/outbox", ["id", "level"], "created_at")


def stream_alert_desk(spark: SparkSession, base: str, work: str, max_files: int | None = None):
    """Keep the state of every alert from the streams of alerts and of responses, in whatever order they arrive.

    Repeats are told apart per component, type and message, so a micro-batch works out again the alerts that share
    these with a new alert or with one that was answered.
    """
    shared_dir(spark)

    def store(name: str, time: str):
        def step(batch: DataFrame, batch_id: int) -> None:
            s = batch.sparkSession
            _store(batch, f"{work}/{name}", batch_id, time)
            clocks = [t.agg(F.max(c)).first()[0] for n, c in (("alerts", "created_at"), ("actions", "ts")) if (t := _stored(s, f"{work}/{n}")) is not None]
            alerts = _stored(s, f"{work}/alerts")
            if alerts is not None and any(clocks):
                answered = name == "actions"
                touched = alerts.join(batch.select(F.col("alert_id").alias("id")), "id", "left_semi") if answered else batch
                settle_alert_desk(s, work, max(filter(None, clocks)), touched)

        return step

    for name, table, time in (("actions", "alert_actions", "ts"), ("alerts", "alerts", "created_at")):
        writer = stream_table(spark, base, table, max_files).writeStream.foreachBatch(store(name, time))
        query = run_to_end(writer, f"{work}/checkpoint-{name}")
    return query


def alert_desk_result(spark: SparkSession, work: str, end: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The state at ``end`` of every alert that is no repeat."""
    settle_alert_desk(spark, work, end)
    return latest(_stored(spark, f"{work}/desk"), ["id"]).where("kept").select(
        "id", "status", "acknowledged_by", "acknowledged_at", "resolved_by", "resolved_at", "level", "first_escalated_at", "last_escalated_at")


stream_component_health_report = stream_report("stream_component_health", stream_component_health, component_health_result)
stream_dashboard_metrics_report = stream_report("stream_dashboard_metrics", stream_dashboard_metrics, dashboard_metrics_result)
stream_alert_desk_report = stream_report("stream_alert_desk", stream_alert_desk, alert_desk_result)

STREAM_COMPONENT_HEALTH_SQL = HOURLY_HEALTH_SQL


normalise_module(globals())
