"""Incidents and escalation over the alert history.

Alerts of one component and type that follow each other closely are one
incident.  Escalation runs in rounds: an alert that nobody answers moves up one
level per round once it is old enough for the next level.  ``escalation_rounds``
works out a whole period at once; ``run_escalation_round`` is the job for one
round, which keeps each alert's level in a table of moves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.expr import MICROS, alert_level, norm, ts_lit, whole_seconds
from pulsegrid.functions.ordered import previous_value, running_max
from pulsegrid.functions.sqlref import normalise_module
from pulsegrid.operators.alerts import ESCALATION_MINUTES, distinct_alerts
from pulsegrid.sources.tables import path_exists, table_job

LEVELS = ("info", "warning", "critical")
MOVES = "id string, alert_level string, level int, round_at timestamp"


def responses(alert_actions: DataFrame) -> DataFrame:
    """Acknowledge and resolve actions as ``(id, responded_at, resolves)``, copies removed."""
    word = norm("action")
    return alert_actions.where(word.isin("acknowledge", "resolve") & F.col("alert_id").isNotNull()).select(
        F.col("alert_id").alias("id"), F.col("ts").alias("responded_at"), (word == "resolve").alias("resolves")).distinct()


def incident_log(alerts: DataFrame, alert_actions: DataFrame, gap_seconds: int = 900) -> DataFrame:
    """One row per incident: alerts of a component and type at most ``gap_seconds`` after one another.

    An incident is known by its first alert's time, which is carried along the
    order day by day, so a type with very many alerts is spread over its days.
    Alerts without a time belong to no incident.
    """
    rank = F.array_position(F.array(*map(F.lit, LEVELS)), alert_level("alert_level"))
    a = distinct_alerts(alerts).where(F.col("created_at").isNotNull()).select(
        # As one struct the two names compare as equal when both are null.
        F.struct("component", "alert_type").alias("kind"), "id", "created_at", rank.cast("int").alias("rank"),
        F.coalesce(norm("status") == "resolved", F.lit(False)).alias("closed"))
    day = F.to_date("created_at")
    a = previous_value(a, ["kind"], ["created_at", "id"], "created_at", day, "before")
    opens = F.col("before").isNull() | (F.unix_micros("created_at") - F.unix_micros("before") > gap_seconds * MICROS)
    a = running_max(a, ["kind"], ["created_at", "id"], F.when(opens, F.col("created_at")), day, "started_at")
    answered = a.join(responses(alert_actions), "id", "left").groupBy("id", "kind", "started_at", "created_at", "rank", "closed").agg(
        F.min(F.when(F.col("responded_at") >= F.col("started_at"), F.col("responded_at"))).alias("responded_at"),
        F.coalesce(F.bool_or("resolves"), F.lit(False)).alias("resolved"))
    i = answered.groupBy("kind", "started_at").agg(
        F.max("created_at").alias("last_alert_at"), F.count("*").alias("alerts"), F.max("rank").alias("rank"),
        F.min("responded_at").alias("first_response_at"), F.count_if(F.col("closed") | F.col("resolved")).alias("resolved"))
    return i.select(
        "kind.component", "kind.alert_type", "started_at", "last_alert_at", "alerts",
        F.get(F.array(*map(F.lit, LEVELS)), F.col("rank") - 1).alias("worst_level"), "first_response_at",
        whole_seconds(F.col("first_response_at"), F.col("started_at")).alias("response_seconds"), "resolved")


CLEAN_LEVEL = "CASE lower(trim(alert_level)) WHEN 'error' THEN 'critical' ELSE lower(trim(alert_level)) END"

INCIDENT_LOG_SQL = f"""
WITH a AS (SELECT DISTINCT ON (id) id, component, alert_type, created_at, lower(trim(status)) AS status,
                  list_position(['info', 'warning', 'critical'], {CLEAN_LEVEL}) AS rank FROM alerts),
g AS (SELECT *, lag(created_at) OVER (PARTITION BY component, alert_type ORDER BY created_at, id) AS before FROM a),
n AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR created_at - before > INTERVAL 15 MINUTE)
               OVER (PARTITION BY component, alert_type ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS incident FROM g),
s AS (SELECT *, min(created_at) OVER (PARTITION BY component, alert_type, incident) AS started_at FROM n),
r AS (SELECT alert_id, ts, lower(trim(action)) AS action FROM alert_actions WHERE lower(trim(action)) IN ('acknowledge', 'resolve')),
p AS (SELECT s.*, (SELECT min(ts) FROM r WHERE r.alert_id = s.id AND ts >= s.started_at) AS responded_at,
             coalesce(status = 'resolved', false) OR EXISTS (SELECT 1 FROM r WHERE r.alert_id = s.id AND action = 'resolve') AS done FROM s)
SELECT component, alert_type, started_at, max(created_at) AS last_alert_at, count(*) AS alerts,
       ['info', 'warning', 'critical'][max(nullif(rank, 0))] AS worst_level, min(responded_at) AS first_response_at,
       floor(epoch(min(responded_at)) - epoch(started_at))::BIGINT AS response_seconds, count(*) FILTER (WHERE done) AS resolved
FROM p GROUP BY component, alert_type, incident, started_at
"""


def escalating(alerts: DataFrame, alert_actions: DataFrame, minutes: tuple[int, ...], warning_factor: int) -> DataFrame:
    """Active critical and warning alerts with the ages of their levels in minutes and the time of their first answer."""
    level = alert_level("alert_level")
    a = distinct_alerts(alerts).where((norm("status") == "active") & level.isin("critical", "warning")).select(
        "id", level.alias("alert_level"), "created_at",
        F.when(level == "critical", F.array(*map(F.lit, minutes))).otherwise(
            F.array(*[F.lit(m * warning_factor) for m in minutes])).alias("ages"))
    return a.join(responses(alert_actions).groupBy("id").agg(F.min("responded_at").alias("left_at")), "id", "left")


def escalation_rounds(alerts: DataFrame, alert_actions: DataFrame, start: dt.datetime = dt.datetime(2024, 3, 1),
                      end: dt.datetime = dt.datetime(2024, 4, 1), every: int = 15,
                      minutes: tuple[int, ...] = ESCALATION_MINUTES, warning_factor: int = 2) -> DataFrame:
    """Levels that alerts reach in the rounds from ``start`` to ``end``, ``every`` so many minutes.

    No round is replayed: an alert reaches a level in the first round at which it
    is old enough, but at least one round after the level before, and only while
    nobody has acknowledged or resolved it.
    """
    step = every * 60 * MICROS
    first = F.unix_micros(ts_lit(start))

    def round_after(us: Column) -> Column:
        return first + F.greatest(F.ceil((us - first) / F.lit(step)), F.lit(0)) * F.lit(step)

    e = escalating(alerts, alert_actions, minutes, warning_factor).where(F.col("created_at").isNotNull())
    rounds = []
    for i in range(len(minutes)):
        old_enough = round_after(F.unix_micros("created_at") + F.get("ages", F.lit(i)).cast("long") * 60 * MICROS)
        e = e.withColumn(f"r{i}", F.greatest(old_enough, F.col(f"r{i - 1}") + step) if i else old_enough)
        rounds.append(F.col(f"r{i}"))
    open_until = F.coalesce(F.unix_micros("left_at"), F.lit((1 << 63) - 1))
    held = F.filter(F.array(*rounds), lambda r: (r <= F.unix_micros(ts_lit(end))) & (r < open_until))
    return e.withColumn("held", held).where(F.size("held") > 0).select(
        "id", "alert_level", F.size("held").alias("level"), F.timestamp_micros(F.array_min("held").cast("long")).alias("first_escalated_at"),
        F.timestamp_micros(F.array_max("held").cast("long")).alias("last_escalated_at"))


ESCALATION_ROUNDS_SQL = f"""
WITH rounds AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-01 00:00:00+00', TIMESTAMPTZ '2024-04-01 00:00:00+00', INTERVAL 15 MINUTE)) AS round_at),
a AS (SELECT id, {CLEAN_LEVEL} AS alert_level, created_at, if({CLEAN_LEVEL} = 'critical', [15, 30, 60], [30, 60, 120]) AS ages,
             (SELECT min(ts) FROM alert_actions x WHERE x.alert_id = d.id AND lower(trim(action)) IN ('acknowledge', 'resolve')) AS left_at
      FROM (SELECT DISTINCT ON (id) * FROM alerts) d
      WHERE lower(trim(status)) = 'active' AND {CLEAN_LEVEL} IN ('critical', 'warning')),
o AS (SELECT id, alert_level, ages, round_at, floor((epoch(round_at) - epoch(created_at)) / 60) AS age
      FROM a JOIN rounds ON round_at >= created_at AND (left_at IS NULL OR round_at < left_at)),
m1 AS (SELECT id, alert_level, min(round_at) AS round_at FROM o WHERE age >= ages[1] GROUP BY ALL),
m2 AS (SELECT o.id, o.alert_level, min(o.round_at) AS round_at FROM o JOIN m1 ON o.id = m1.id AND o.round_at > m1.round_at WHERE age >= ages[2] GROUP BY ALL),
m3 AS (SELECT o.id, o.alert_level, min(o.round_at) AS round_at FROM o JOIN m2 ON o.id = m2.id AND o.round_at > m2.round_at WHERE age >= ages[3] GROUP BY ALL)
SELECT id, alert_level, count(*)::INTEGER AS level, min(round_at) AS first_escalated_at, max(round_at) AS last_escalated_at
FROM (FROM m1 UNION ALL FROM m2 UNION ALL FROM m3) GROUP BY ALL
"""


def escalation_moves(alerts: DataFrame, alert_actions: DataFrame, moves: DataFrame, at: dt.datetime,
                     minutes: tuple[int, ...] = ESCALATION_MINUTES, warning_factor: int = 2) -> DataFrame:
    """Alerts that move up in the round ``at``, given the ``moves`` of the rounds before it."""
    now = ts_lit(at)
    levels = moves.where(F.col("round_at") < now).groupBy("id").agg(F.max("level").alias("level"))
    e = escalating(alerts, alert_actions, minutes, warning_factor).join(levels, "id", "left")
    level = F.coalesce("level", F.lit(0))
    age = F.floor(whole_seconds(now, F.col("created_at")) / 60)
    still_open = F.col("left_at").isNull() | (F.col("left_at") > now)
    return e.where(still_open & (age >= F.get("ages", level))).select(
        "id", "alert_level", (level + 1).cast("int").alias("level"), now.alias("round_at"))


def run_escalation_round(alerts: DataFrame, alert_actions: DataFrame, path: str, at: dt.datetime, **rules) -> None:
    """Run one round and append its moves to the table at ``path``; a repeated round adds nothing."""
    spark = alerts.sparkSession
    stored = spark.read.schema(MOVES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], MOVES)
    moved = escalation_moves(alerts, alert_actions, stored, at, **rules)
    known = stored.where(F.col("round_at") == ts_lit(at)).select("id")
    moved.join(known, "id", "left_anti").write.mode("append").parquet(path)


incident_log_report = table_job(incident_log, ["alerts", "alert_actions"])


escalation_rounds_report = table_job(escalation_rounds, ["alerts", "alert_actions"])


normalise_module(globals())
