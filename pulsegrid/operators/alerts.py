"""Alert intake, deduplication, lifecycle, routing, escalation and the outbox.

Alerts are an append-only log plus derived state: candidates are validated
and deduplicated, actions (acknowledge, resolve) are folded into the current
state, and routing and escalation produce outbox rows.  Nothing is sent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.ordered import next_after
from pulsegrid.functions.expr import DEFAULT_AS_OF, alert_level, blank, norm, trailing, ts_lit, whole_seconds
from pulsegrid.sources.derived import append_new
from pulsegrid.sources.tables import read_table, table_job
from pulsegrid.streaming.runner import shared_dir
from pulsegrid.functions.sqlref import normalise_module

MINUTE = 60
HOUR = 3600
DAY = 86400

DEDUP_KEY = ["component", "alert_type", "message"]


def distinct_alerts(alerts: DataFrame) -> DataFrame:
    """Rows repeating an id are copies; keep one."""
    return alerts.dropDuplicates(["id"])


# --------------------------------------------------------------------------- intake


def validate_alerts(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split candidates into valid rows (level normalised, status active) and rejected rows with a reason."""
    c = distinct_alerts(candidates).withColumn("level_n", alert_level("alert_level"))
    reason = (
        F.when(F.col("level_n").isNull(), "invalid_level")
        .when(blank("component"), "missing_component")
        .when(blank("alert_type"), "missing_type")
        .when(blank("message"), "missing_message")
    )
    c = c.withColumn("reject_reason", reason)
    valid = c.where(F.col("reject_reason").isNull()).select(
        "id", "component", F.col("level_n").alias("alert_level"), "alert_type", "message", "created_at", "resolved_at",
        F.lit("active").alias("status"),
    )
    rejected = c.where(F.col("reject_reason").isNotNull()).drop("level_n")
    return valid, rejected


def dedup_next(valid: DataFrame, window_us: int) -> tuple[DataFrame, DataFrame]:
    """Next-kept pointers and chain heads for :func:`deduplicate_alerts`.

    If ``k`` is the last kept alert of its key, the next kept one is the first
    later alert (in ``(created, id)`` order) created at or after
    ``min(k.created + window, k.resolved)``: until then ``k`` is active and
    young enough to suppress, and every older kept alert already is not.
    A head is an alert whose predecessor of the same key was created at least
    a window before it (or that has none); it is always kept.  Both come from
    one as-of lookup over the alerts and one probe per alert, run in (key,
    window-sized bucket) partitions.
    """
    t, r = F.col("t"), F.col("r")
    thr = F.when(r.isNull(), t + window_us).otherwise(F.least(t + window_us, r))
    none_s = F.lit(None).cast("string")
    rows = valid.select("_k", t.alias("_at"), F.lit(2).alias("_kind"), "id", none_s.alias("_of"))
    ahead = valid.select("_k", thr.alias("_at"), F.lit(1).alias("_kind"), none_s.alias("id"), F.col("id").alias("_of"))
    u = rows.unionByName(ahead)
    # For a row: its successor.  For a probe at x: the first alert created at or after x.
    u = next_after(u, ["_k"], "_at", F.col("_kind") == 2, F.struct("_at", "id"), F.floor(F.col("_at") / window_us),
                   "_n", order=["_at", "_kind", "id"])
    shared_dir(valid.sparkSession)
    u = u.select("_kind", "_at", "id", "_of", "_n").checkpoint()
    succ = u.where(F.col("_kind") == 2).select("id", F.col("_n").alias("succ"))
    first = u.where(F.col("_kind") == 1).select(F.col("_of").alias("id"), F.col("_n").alias("ge"))
    nxt = F.when(F.col("succ").isNotNull() & F.col("ge").isNotNull(), F.greatest("succ", "ge"))
    jump = succ.join(first, "id").select("id", nxt["id"].alias("nid")).where(F.col("nid").isNotNull())
    # Not a head: the successor of an alert created less than a window before it.
    followers = u.where((F.col("_kind") == 2) & (F.col("_n._at") - F.col("_at") < window_us)).select(F.col("_n.id").alias("id"))
    heads = u.where(F.col("_kind") == 2).select("id").join(followers, "id", "left_anti")
    return jump, heads


def deduplicate_alerts(valid: DataFrame, window: int = HOUR) -> DataFrame:
    """Drop a candidate when a kept, still active alert with the same key is younger than the window.

    The kept alerts of a key form a chain: each kept alert points to the next
    one (:func:`dedup_next`), and the chains start at heads.  The chains are
    followed by pointer doubling: after round i the kept set holds the first
    2^i alerts of every chain and the jump table maps an alert to the one
    2^i steps on, so a chain of n kept alerts takes about log2(n) rounds.
    Every join is on the alert id, so one key with a large share of the
    alerts spreads over all tasks like any other; each round is
    checkpointed to the shared checkpoint folder.  Alerts without a
    creation time are kept.
    """
    window_us = window * 1_000_000
    v = valid.select("id", F.to_json(F.struct(*DEDUP_KEY)).alias("_k"), F.unix_micros("created_at").alias("t"),
                     F.unix_micros("resolved_at").alias("r"))
    timeless = v.where(F.col("t").isNull()).select("id")
    jump, heads = dedup_next(v.where(F.col("t").isNotNull()), window_us)
    kept = heads.checkpoint()
    n = kept.count()
    jump = jump.checkpoint()
    while not jump.isEmpty():
        step = kept.join(jump, "id").select(F.col("nid").alias("id"))
        grown = kept.unionByName(step).distinct().checkpoint()
        m = grown.count()
        if m == n:
            break
        kept, n = grown, m
        jump = jump.alias("a").join(jump.alias("b"), F.col("a.nid") == F.col("b.id")).select(
            F.col("a.id").alias("id"), F.col("b.nid").alias("nid")).checkpoint()
    return valid.join(kept.unionByName(timeless), "id", "left_semi")


def alert_intake(candidates: DataFrame, window: int = HOUR) -> DataFrame:
    """Validated, deduplicated alerts with status active."""
    valid, _ = validate_alerts(candidates)
    kept = deduplicate_alerts(valid, window)
    return kept.select("id", "component", "alert_level", "alert_type", "message", "created_at", "status")


def append_alerts(kept: DataFrame, path: str) -> None:
    """Append kept alerts to the alert table; reruns add nothing, and only the days of the new alerts are read."""
    append_new(kept, path, ["id"], "created_at")


# --------------------------------------------------------------------------- lifecycle


def apply_alert_actions(alerts: DataFrame, actions: DataFrame, flags: bool = False) -> DataFrame:
    """Fold acknowledge and resolve actions into each alert's current state.

    Transitions are monotone (active -> acknowledged -> resolved, or active ->
    resolved), so the result depends only on the first acknowledge and the
    first resolve in ``(ts, action, actor)`` order: acknowledge applies when the
    alert starts active and it comes before the first resolve; resolve applies
    unless the alert starts resolved.  One grouped aggregate over the actions,
    one join to the alerts.  ``flags`` adds whether a resolve applied, which an
    action without an actor does not show otherwise.
    """
    a = distinct_alerts(alerts).select("id", norm("status").alias("start"), "resolved_at")
    act = (
        actions.select(F.col("alert_id").alias("id"), norm("action").alias("action"), "actor", "ts")
        .where(F.col("action").isin("acknowledge", "resolve"))
        .dropDuplicates(["id", "action", "actor", "ts"])
    )
    order = F.struct("ts", "action", "actor")
    first = act.groupBy("id").agg(
        F.min(F.when(F.col("action") == "acknowledge", order)).alias("ack"),
        F.min(F.when(F.col("action") == "resolve", order)).alias("res"),
    )
    j = a.join(first, "id", "left")
    start = F.col("start")
    ack_ok = (start == "active") & F.col("ack").isNotNull() & (F.col("res").isNull() | (F.col("ack") < F.col("res")))
    res_ok = start.isin("active", "acknowledged") & F.col("res").isNotNull()
    status = F.when(res_ok, "resolved").when(ack_ok, "acknowledged").otherwise(start)
    return j.select(
        "id", status.alias("status"),
        F.when(ack_ok, F.col("ack.actor")).alias("acknowledged_by"), F.when(ack_ok, F.col("ack.ts")).alias("acknowledged_at"),
        F.when(res_ok, F.col("res.actor")).alias("resolved_by"),
        F.when(res_ok, F.col("res.ts")).otherwise(F.col("resolved_at")).alias("resolved_at"),
        *([F.coalesce(res_ok, F.lit(False)).alias("resolve_applied")] if flags else []),
    )


ALERT_STATE_APPLY_SQL = """
WITH a AS (SELECT DISTINCT ON (id) id, lower(trim(status)) AS start, resolved_at FROM alerts),
x AS (SELECT DISTINCT alert_id AS id, lower(trim(action)) AS action, actor, ts FROM alert_actions
      WHERE lower(trim(action)) IN ('acknowledge', 'resolve')),
f AS (SELECT id, min((ts, action, actor)) FILTER (WHERE action = 'acknowledge') AS ack,
             min((ts, action, actor)) FILTER (WHERE action = 'resolve') AS res FROM x GROUP BY id),
j AS (SELECT a.*, f.ack, f.res,
             start = 'active' AND f.ack IS NOT NULL AND (f.res IS NULL OR f.ack < f.res) AS ack_ok,
             start IN ('active', 'acknowledged') AND f.res IS NOT NULL AS res_ok
      FROM a LEFT JOIN f USING (id))
SELECT id, CASE WHEN res_ok THEN 'resolved' WHEN ack_ok THEN 'acknowledged' ELSE start END AS status,
       CASE WHEN ack_ok THEN ack[3] END AS acknowledged_by, CASE WHEN ack_ok THEN ack[1] END AS acknowledged_at,
       CASE WHEN res_ok THEN res[3] END AS resolved_by, CASE WHEN res_ok THEN res[1] ELSE resolved_at END AS resolved_at
FROM j
"""


def applied_actions(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Audit rows of the actions that changed an alert's state."""
    s = apply_alert_actions(alerts, actions, flags=True)
    ack = s.where(F.col("acknowledged_at").isNotNull()).select(
        "id", F.lit("acknowledge").alias("action"), F.col("acknowledged_by").alias("actor"), F.col("acknowledged_at").alias("ts"))
    res = s.where("resolve_applied").select(
        "id", F.lit("resolve").alias("action"), F.col("resolved_by").alias("actor"), F.col("resolved_at").alias("ts"))
    return ack.unionByName(res)


# --------------------------------------------------------------------------- listings and statistics


def alert_stats(alerts: DataFrame) -> DataFrame:
    """Count and first/last time by component, level (invalid for unknown) and status."""
    a = distinct_alerts(alerts)
    return a.groupBy("component", F.coalesce(alert_level("alert_level"), F.lit("invalid")).alias("alert_level"),
                     norm("status").alias("status")).agg(
        F.count("*").alias("alerts"), F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))


LEVEL_SQL = ("CASE WHEN lower(trim(alert_level)) = 'error' THEN 'critical' "
             "WHEN lower(trim(alert_level)) IN ('critical', 'warning', 'info') THEN lower(trim(alert_level)) END")

ALERT_STATS_SQL = f"""
SELECT component, coalesce({LEVEL_SQL}, 'invalid') AS alert_level, lower(trim(status)) AS status, count(*) AS alerts,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM (SELECT DISTINCT ON (id) * FROM alerts) GROUP BY 1, 2, 3
"""


def group_active_alerts(alerts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = 15 * MINUTE) -> DataFrame:
    """Count and latest time of active alerts by component and level in the window."""
    a = distinct_alerts(alerts).where((norm("status") == "active") & trailing("created_at", as_of, window))
    a = a.withColumn("lv", alert_level("alert_level")).where(F.col("lv").isNotNull())
    return a.groupBy("component", F.col("lv").alias("alert_level")).agg(
        F.count("*").alias("alerts"), F.max("created_at").alias("latest"))


GROUP_ACTIVE_ALERTS_SQL = f"""
SELECT component, {LEVEL_SQL} AS alert_level, count(*) AS alerts, max(created_at) AS latest
FROM (SELECT DISTINCT ON (id) * FROM alerts)
WHERE lower(trim(status)) = 'active' AND created_at > TIMESTAMPTZ '2024-03-31 23:45:00+00'
  AND created_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND {LEVEL_SQL} IS NOT NULL
GROUP BY 1, 2
"""


def list_alerts(alerts: DataFrame, component: str | None = None, status: str | None = None,
                levels: list[str] | None = None, type_like: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF,
                window: int | None = None, k: int | None = None) -> DataFrame:
    """Filtered alerts, newest first; at most k when given."""
    a = distinct_alerts(alerts)
    if component is not None:
        a = a.where(F.col("component") == component)
    if status is not None:
        a = a.where(norm("status") == status)
    if levels is not None:
        a = a.where(alert_level("alert_level").isin(levels))
    if type_like is not None:
        a = a.where(F.col("alert_type").like(type_like))
    if window is not None:
        a = a.where(trailing("created_at", as_of, window))
    a = a.orderBy(F.desc("created_at"), F.asc("id"))
    return a if k is None else a.limit(k)


ACTIVE_CRITICAL_ALERTS_SQL = f"""
SELECT id, component, alert_type, message, created_at FROM (SELECT DISTINCT ON (id) * FROM alerts)
WHERE lower(trim(status)) = 'active' AND {LEVEL_SQL} = 'critical'
  AND created_at > TIMESTAMPTZ '2024-03-25 00:00:00+00' AND created_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
ORDER BY created_at DESC, id
"""


# --------------------------------------------------------------------------- routing and escalation

# Routing rules in file order: (component, level, type, recipient); '*' matches anything.
ROUTES = [
    ("wms", "critical", "*", "maps-oncall"),
    ("api", "*", "rate_limit", "security-team"),
    ("ingestion", "critical", "*", "ingest-oncall"),
    ("*", "*", "disk_usage", "infra-team"),
    ("analytics", "warning", "etl_failure", "data-team"),
]
# Recipient when no route matches; info alerts have none.
LEVEL_DEFAULTS = {"critical": "oncall-primary", "warning": "ops-team"}


def _tier(component: str, level: str, typ: str) -> int:
    if component == "*":
        return 5
    if level != "*" and typ != "*":
        return 1
    if level == "*" and typ != "*":
        return 2
    if level != "*" and typ == "*":
        return 3
    return 4


def _routes_column(routes) -> Column:
    return F.array(*[
        F.struct(F.lit(_tier(c, l, t)).alias("tier"), F.lit(i).alias("ord"), F.lit(c).alias("c"), F.lit(l).alias("l"),
                 F.lit(t).alias("t"), F.lit(r).alias("recipient"))
        for i, (c, l, t, r) in enumerate(routes)
    ])


def routed_rows(alerts: DataFrame, routes=ROUTES, defaults: dict[str, str] = LEVEL_DEFAULTS) -> DataFrame:
    """Active alerts with their normalised level ``lv`` and ``recipient``, all other columns kept."""
    a = distinct_alerts(alerts).where(norm("status") == "active").withColumn("lv", alert_level("alert_level"))
    a = a.where(F.col("lv").isNotNull())
    matches = F.filter(
        _routes_column(routes),
        lambda r: ((r["c"] == "*") | (r["c"] == F.col("component"))) & ((r["l"] == "*") | (r["l"] == F.col("lv")))
        & ((r["t"] == "*") | (r["t"] == F.col("alert_type"))),
    )
    best = F.array_min(F.transform(matches, lambda r: F.struct(r["tier"], r["ord"], r["recipient"])))
    default = None
    for lv, who in defaults.items():
        default = F.when(F.col("lv") == lv, F.lit(who)) if default is None else default.when(F.col("lv") == lv, F.lit(who))
    return a.withColumn("recipient", F.coalesce(best["recipient"], default)).where(F.col("recipient").isNotNull())


def route_alerts(alerts: DataFrame, routes=ROUTES, defaults: dict[str, str] = LEVEL_DEFAULTS) -> DataFrame:
    """Recipient per active alert: the best-tier matching route, earlier routes first, else the level default.

    Routes are a literal array evaluated per row with higher-order functions, so
    no join (and no pair of rows) is formed.
    """
    return routed_rows(alerts, routes, defaults).select("id", F.col("lv").alias("alert_level"), "recipient")


ESCALATION_MINUTES = (15, 30, 60)


def escalate_alerts(alerts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, minutes: tuple[int, ...] = ESCALATION_MINUTES,
                    warning_factor: int = 2, current_level: Column | int = 0) -> DataFrame:
    """Active alerts whose whole-minute age reached the threshold of their next level move up one level.

    ``current_level`` is the level alerts are at: a column of ``alerts``, or one number
    for all.  Warnings use the thresholds times ``warning_factor``; info never
    escalates, nor do alerts at the last level.
    """
    at = F.coalesce(current_level if isinstance(current_level, Column) else F.lit(current_level), F.lit(0)).cast("int")
    a = distinct_alerts(alerts.withColumn("at_level", at)).where(norm("status") == "active").withColumn("lv", alert_level("alert_level"))
    age = F.floor(whole_seconds(ts_lit(as_of), F.col("created_at")) / 60).cast("long")
    following = F.get(F.array(*map(F.lit, minutes)), F.col("at_level"))
    limit = F.when(F.col("lv") == "critical", following).when(F.col("lv") == "warning", following * warning_factor)
    return a.where(age >= limit).select("id", F.col("lv").alias("alert_level"), age.alias("age_minutes"), (F.col("at_level") + 1).alias("new_level"))


ESCALATE_ALERTS_SQL = f"""
SELECT id, {LEVEL_SQL} AS alert_level,
       floor((epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch(created_at)) / 60)::BIGINT AS age_minutes, 1 AS new_level
FROM (SELECT DISTINCT ON (id) * FROM alerts)
WHERE lower(trim(status)) = 'active'
  AND (({LEVEL_SQL} = 'critical' AND floor((epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch(created_at)) / 60) >= 15)
    OR ({LEVEL_SQL} = 'warning' AND floor((epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch(created_at)) / 60) >= 30))
"""

ALERT_ROUTING_SQL = f"""
WITH a AS (SELECT id, component, alert_type, {LEVEL_SQL} AS lv FROM (SELECT DISTINCT ON (id) * FROM alerts)
           WHERE lower(trim(status)) = 'active' AND {LEVEL_SQL} IS NOT NULL),
r(tier, ord, c, l, t, recipient) AS (VALUES (3, 0, 'wms', 'critical', '*', 'maps-oncall'), (2, 1, 'api', '*', 'rate_limit', 'security-team'),
   (3, 2, 'ingestion', 'critical', '*', 'ingest-oncall'), (5, 3, '*', '*', 'disk_usage', 'infra-team'),
   (1, 4, 'analytics', 'warning', 'etl_failure', 'data-team')),
m AS (SELECT a.id, arg_min_null(r.recipient, (r.tier, r.ord)) AS rr FROM a JOIN r
        ON (r.c = '*' OR r.c = a.component) AND (r.l = '*' OR r.l = a.lv) AND (r.t = '*' OR r.t = a.alert_type) GROUP BY a.id)
SELECT a.id, a.lv AS alert_level,
       coalesce(m.rr, CASE a.lv WHEN 'critical' THEN 'oncall-primary' WHEN 'warning' THEN 'ops-team' END) AS recipient
FROM a LEFT JOIN m USING (id)
WHERE coalesce(m.rr, CASE a.lv WHEN 'critical' THEN 'oncall-primary' WHEN 'warning' THEN 'ops-team' END) IS NOT NULL
"""


def _html_escape(c: Column) -> Column:
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for a, b in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


# Chat payload colours by level.
LEVEL_COLOURS = {"critical": "#d32f2f", "warning": "#f9a825", "info": "#1976d2"}


def outbox_rows(routed: DataFrame) -> DataFrame:
    """Outbox rows from routed alerts carrying ``component``, ``alert_type``, ``message``, ``alert_level``, ``recipient``."""
    subject = F.format_string("[%s] %s: %s", F.upper("alert_level"), F.col("component"), F.col("alert_type"))
    colour = None
    for lv, col in LEVEL_COLOURS.items():
        colour = F.when(F.col("alert_level") == lv, col) if colour is None else colour.when(F.col("alert_level") == lv, col)
    email = F.struct(F.lit("email").alias("channel"), _html_escape(F.coalesce("message", F.lit(""))).alias("payload"))
    chat = F.struct(F.lit("chat").alias("channel"), F.to_json(F.struct(
        subject.alias("title"), F.col("message").alias("text"), colour.alias("color"))).alias("payload"))
    channels = F.when(F.col("alert_level") == "critical", F.array(email, chat)).otherwise(F.array(email))
    return routed.select("id", "recipient", "alert_level", subject.alias("subject"), F.explode(channels).alias("c")).select(
        "id", "c.channel", "recipient", "alert_level", "subject", "c.payload")


def notification_outbox(routed: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per routed alert and channel: email always, chat as well for critical alerts.

    Email payloads are HTML-escaped text; chat payloads are JSON built with
    ``to_json``, which escapes quotes and control characters and keeps Unicode.
    """
    a = distinct_alerts(alerts).select("id", "component", "alert_type", "message")
    return outbox_rows(routed.join(a, "id"))


def write_outbox(outbox: DataFrame, alerts: DataFrame, path: str) -> None:
    """Append outbox rows not written before (keyed by id and channel), under the day of their alert."""
    times = distinct_alerts(alerts).select("id", "created_at")
    append_new(outbox.join(times, "id"), path, ["id", "channel"], "created_at")


# --------------------------------------------------------------------------- table-level jobs


alert_intake_report = table_job(alert_intake, ["alerts"])


def alert_state_apply_report(spark: SparkSession, base: str) -> DataFrame:
    return apply_alert_actions(read_table(spark, base, "alerts"), read_table(spark, base, "alert_actions"))


alert_stats_report = table_job(alert_stats, ["alerts"])


group_active_alerts_report = table_job(group_active_alerts, ["alerts"])


alert_routing_report = table_job(route_alerts, ["alerts"])


escalate_alerts_report = table_job(escalate_alerts, ["alerts"])


def active_critical_alerts_report(spark: SparkSession, base: str) -> DataFrame:
    """Active critical alerts of the last 7 days, newest first."""
    a = list_alerts(read_table(spark, base, "alerts"), status="active", levels=["critical"], window=7 * DAY)
    return a.select("id", "component", "alert_type", "message", "created_at")


def notification_outbox_report(spark: SparkSession, base: str) -> DataFrame:
    r = routed_rows(read_table(spark, base, "alerts"))
    return outbox_rows(r.withColumn("alert_level", F.col("lv")))


normalise_module(globals())
