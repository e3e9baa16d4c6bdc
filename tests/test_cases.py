"""Hand-built cases and brute-force checks for the operators whose semantics are sequential or geometric.

All rows below are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pulsegrid.functions.labels import parse_labels
from pulsegrid.operators import alerts, health, logs, notes, rules, traffic
from pulsegrid.sources.logs import parse_lines

T0 = dt.datetime(2024, 3, 31, 12, 0, 0)
ALERT_SCHEMA = ("id string, component string, alert_level string, alert_type string, message string, status string, "
                "created_at timestamp, resolved_at timestamp, metadata map<string,string>")


def minutes(m):
    return T0 + dt.timedelta(minutes=m)


# --------------------------------------------------------------------------- alert deduplication


def brute_dedup(rows, window=3600):
    kept = []
    out = set()
    for r in sorted(rows, key=lambda r: (r[6], r[0])):
        rid, comp, lvl, typ, msg, _, t, res = r[:8]
        drop = any(k[1:4] == (comp, typ, msg) and (t - k[4]).total_seconds() < window and (k[5] is None or k[5] > t)
                   for k in kept)
        if not drop:
            kept.append((rid, comp, typ, msg, t, res))
            out.add(rid)
    return out


def test_dedup_keeps_zero_and_eighty(spark):
    rows = [(f"a{m}", "wms", "warning", "slow", "tile slow", "active", minutes(m), None, {}) for m in (0, 40, 80)]
    df = spark.createDataFrame(rows, ALERT_SCHEMA)
    kept = {r.id for r in alerts.alert_intake(df).collect()}
    assert kept == {"a0", "a80"}


def test_dedup_resolved_alert_does_not_suppress(spark):
    rows = [
        ("r0", "api", "critical", "down", "api down", "resolved", minutes(0), minutes(10), {}),
        ("r1", "api", "ERROR ", "down", "api down", "active", minutes(20), None, {}),
        ("r2", "api", "warning", "down", "api down", "active", minutes(30), None, {}),
        ("r3", "api", "warning", "down", "API down", "active", minutes(31), None, {}),
        ("bad", "api", "urgent", "down", "api down", "active", minutes(32), None, {}),
        ("blank", " ", "warning", "down", "api down", "active", minutes(33), None, {}),
    ]
    df = spark.createDataFrame(rows, ALERT_SCHEMA)
    got = {r.id: r.alert_level for r in alerts.alert_intake(df).collect()}
    assert got == {"r0": "critical", "r1": "critical", "r3": "warning"}


def test_dedup_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        t = minutes(rnd.randrange(0, 600))
        res = None if rnd.random() < 0.6 else t + dt.timedelta(minutes=rnd.randrange(0, 90))
        rows.append((f"id{i:04d}", rnd.choice(["wms", "api"]), "warning", rnd.choice(["x", "y"]), rnd.choice(["m1", "m2"]),
                     "active", t, res, {}))
    df = spark.createDataFrame(rows, ALERT_SCHEMA)
    got = {r.id for r in alerts.alert_intake(df).collect()}
    assert got == brute_dedup(rows)


def test_dedup_hot_key_matches_brute_force(spark):
    """One key repeating every few minutes for days: long kept chains, tied times, resolutions before creation."""
    rnd = random.Random(11)
    rows, m = [], 0
    for i in range(3000):
        m += rnd.choice([0, 0, 1, 2, 3, 5, 8, 13, 61, 200])
        res = None
        if rnd.random() < 0.3:
            res = minutes(m) + dt.timedelta(seconds=rnd.randrange(-600, 5400))
        key = ("wms", "slow", "tile slow") if rnd.random() < 0.9 else ("api", "down", "api down")
        rows.append((f"h{i:05d}", key[0], "warning", key[1], key[2], "active", minutes(m), res, {}))
    df = spark.createDataFrame(rows, ALERT_SCHEMA)
    got = {r.id for r in alerts.alert_intake(df).collect()}
    assert got == brute_dedup(rows)


# --------------------------------------------------------------------------- alert state


def test_alert_actions_apply_in_order(spark):
    a = spark.createDataFrame([
        ("x", "wms", "warning", "t", "m", "active", minutes(0), None, {}),
        ("y", "wms", "warning", "t", "m", "Acknowledged ", minutes(0), None, {}),
        ("z", "wms", "warning", "t", "m", "resolved", minutes(0), minutes(5), {}),
        ("w", "wms", "warning", "t", "m", "active", minutes(0), None, {}),
    ], ALERT_SCHEMA)
    acts = spark.createDataFrame([
        ("x", "resolve", "bob", minutes(10)), ("x", "acknowledge", "ann", minutes(20)),
        ("y", "acknowledge", "ann", minutes(1)), ("y", " RESOLVE", "bob", minutes(2)),
        ("z", "acknowledge", "ann", minutes(9)),
        ("w", "acknowledge", "ann", minutes(3)), ("w", "acknowledge", "cy", minutes(4)), ("w", "escalate", "dan", minutes(5)),
        ("ghost", "resolve", "eve", minutes(1)),
    ], "alert_id string, action string, actor string, ts timestamp")
    got = {r.id: r for r in alerts.apply_alert_actions(a, acts).collect()}
    assert (got["x"].status, got["x"].acknowledged_by, got["x"].resolved_by) == ("resolved", None, "bob")
    assert (got["y"].status, got["y"].acknowledged_by, got["y"].resolved_by) == ("resolved", None, "bob")
    assert (got["z"].status, got["z"].resolved_at) == ("resolved", minutes(5))
    assert (got["w"].status, got["w"].acknowledged_by, got["w"].acknowledged_at) == ("acknowledged", "ann", minutes(3))
    assert "ghost" not in got


def test_routing_tiers_and_defaults(spark):
    a = spark.createDataFrame([
        ("1", "wms", "critical", "disk_usage", "m", "active", minutes(0), None, {}),
        ("2", "api", "info", "rate_limit", "m", "active", minutes(0), None, {}),
        ("3", "data", "warning", "disk_usage", "m", "active", minutes(0), None, {}),
        ("4", "data", "critical", "other", "m", "active", minutes(0), None, {}),
        ("5", "data", "info", "other", "m", "active", minutes(0), None, {}),
        ("6", "analytics", "warning", "etl_failure", "m", "active", minutes(0), None, {}),
    ], ALERT_SCHEMA)
    got = {r.id: r.recipient for r in alerts.route_alerts(a).collect()}
    assert got == {"1": "maps-oncall", "2": "security-team", "3": "infra-team", "4": "oncall-primary", "6": "data-team"}


# --------------------------------------------------------------------------- rate limits

REQ_SCHEMA = ("id string, event_type string, ip_address string, endpoint string, user_agent string, api_key string, "
              "http_status int, request_count int, ts timestamp")
NO_ACTIONS = ("seq bigint, ip_address string, action string, list_type string, reason string, ts timestamp, "
              "expires_at timestamp, actor string")


def test_rate_limit_allow_burst_deny(spark):
    base = dt.datetime(2024, 3, 31, 12, 0, 59)
    rows = [(f"r{i:03d}", "rate_limit", "10.0.0.1", None, "ua", None, 200, 1, base + dt.timedelta(milliseconds=10 * i))
            for i in range(75)]
    df = spark.createDataFrame(rows, REQ_SCHEMA)
    d = {r.id: (r.prior, r.decision) for r in traffic.rate_limit_decisions(df, spark.createDataFrame([], NO_ACTIONS)).collect()}
    assert d["r005"] == (5, "allow")
    assert d["r065"] == (65, "burst")
    assert d["r074"] == (74, "deny")


def brute_priors(rows, window_us=60_000_000):
    out = {}
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    for ident, rs in by.items():
        for r in rs:
            t = r[2]
            out[r[1]] = sum(1 for o in rs if (o[2], o[1]) < (t, r[1]) and (t - o[2]).total_seconds() * 1e6 < window_us)
    return out


def test_trailing_count_matches_brute_force_and_partitions(spark):
    rnd = random.Random(3)
    start = dt.datetime(2024, 3, 31, 12, 0, 0)
    rows = [(rnd.choice(["a", "b", "c"]), f"e{i:04d}", start + dt.timedelta(seconds=rnd.randrange(0, 400), milliseconds=rnd.choice([0, 500])))
            for i in range(1500)]
    df = spark.createDataFrame(rows, "ident string, id string, ts timestamp")
    want = brute_priors(rows)
    for parts in ("1", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        got = {r.id: r.prior for r in traffic.trailing_prior_count(df, "ident", "ts", "id", F.lit(True), 60).collect()}
        assert got == want
    spark.conf.set("spark.sql.shuffle.partitions", "8")


# --------------------------------------------------------------------------- IP lists


def brute_lists(actions, at=None):
    state = {}
    for seq, ip, action, lt, reason, ts, exp, actor in sorted(actions):
        if at is not None and ts > at:
            continue
        ip, action, lt = ip.strip(), action.strip().lower(), (lt or "").strip().lower()
        if action == "add" and lt in ("whitelist", "blacklist", "temp_block"):
            state[ip] = (lt, exp)
        elif action == "remove" and ip in state and state[ip][0] == lt:
            del state[ip]
        elif action == "unblock" and ip in state and state[ip][0] in ("blacklist", "temp_block"):
            del state[ip]
    return state


def random_actions(rnd, n=300):
    out = []
    for s in range(n):
        ts = T0 + dt.timedelta(minutes=rnd.randrange(0, 300))
        lt = rnd.choice(["whitelist", "blacklist", "temp_block", "BlackList ", None])
        exp = ts + dt.timedelta(minutes=rnd.randrange(1, 120)) if rnd.random() < 0.4 else None
        out.append((s, rnd.choice(["1.1.1.1", " 2.2.2.2", "3.3.3.3"]), rnd.choice(["add", "add", "remove", "unblock", "Add", "noop"]),
                    lt, "r", ts, exp, "me"))
    return out


def test_ip_lists_replay(spark):
    acts = random_actions(random.Random(11))
    df = spark.createDataFrame(acts, NO_ACTIONS)
    got = {r.ip_address: r.list_type for r in traffic.apply_ip_actions(df).collect()}
    assert got == {ip: v[0] for ip, v in brute_lists(acts).items()}


def test_ip_status_as_of_each_event(spark):
    rnd = random.Random(5)
    acts = random_actions(rnd)
    evs = [(f"e{i:04d}", "abuse", rnd.choice(["1.1.1.1", "2.2.2.2", "3.3.3.3", "9.9.9.9"]), "/x", "ua", None, 200, 1,
            T0 + dt.timedelta(minutes=rnd.randrange(0, 320), seconds=rnd.randrange(0, 60))) for i in range(500)]
    got = {r.id: r.status for r in traffic.ip_status(spark.createDataFrame(evs, REQ_SCHEMA), spark.createDataFrame(acts, NO_ACTIONS)).collect()}
    for e in evs:
        st = brute_lists(acts, e[8]).get(e[2])
        live = st is not None and (st[1] is None or st[1] > e[8])
        want = "NORMAL" if not live else ("WHITELISTED" if st[0] == "whitelist" else "BLOCKED")
        assert got[e[0]] == want, e


# --------------------------------------------------------------------------- geometry

REGION_SCHEMA = ("id int, name string, updated_at timestamp, min_latitude double, max_latitude double, min_longitude double, "
                 "max_longitude double, rings array<array<struct<lon:double,lat:double>>>")
NOTE_SCHEMA = "id bigint, note_id bigint, created_at timestamp, updated_at timestamp, latitude double, longitude double, country_id int"


def ring(*pts):
    return [{"lon": float(x), "lat": float(y)} for x, y in pts]


def brute_inside(rings, x, y):
    def crosses(r):
        c = False
        n = len(r)
        for i in range(n):
            a, b = r[i], r[i - 1]
            if (a["lat"] > y) != (b["lat"] > y) and x < (b["lon"] - a["lon"]) * (y - a["lat"]) / (b["lat"] - a["lat"]) + a["lon"]:
                c = not c
        return c

    def touches(r):
        for i in range(len(r)):
            a, b = r[i], r[i - 1]
            cross = (b["lon"] - a["lon"]) * (y - a["lat"]) - (b["lat"] - a["lat"]) * (x - a["lon"])
            if cross == 0 and min(a["lon"], b["lon"]) <= x <= max(a["lon"], b["lon"]) and min(a["lat"], b["lat"]) <= y <= max(a["lat"], b["lat"]):
                return True
        return False

    if not rings:
        return False
    if not crosses(rings[0]) or touches(rings[0]):
        return False
    return not any(crosses(h) or touches(h) for h in rings[1:])


def test_polygon_with_hole(spark):
    rings = [ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0)), ring((4, 4), (6, 4), (6, 6), (4, 6), (4, 4))]
    reg = spark.createDataFrame([(1, "sq", T0, 0.0, 10.0, 0.0, 10.0, rings), (2, "none", T0, None, None, None, None, None)], REGION_SCHEMA)
    pts = [(1, 2.0, 2.0, 1), (2, 0.0, 5.0, 1), (3, 5.0, 5.0, 1), (4, 4.0, 5.0, 1), (5, 12.0, 5.0, 1), (6, 5.0, 5.0, 2), (7, 5.0, 95.0, 2)]
    n = spark.createDataFrame([(i, i, T0, None, y, x, c) for i, x, y, c in pts], NOTE_SCHEMA)
    got = {r.id: (r.box_outside, r.polygon_outside) for r in notes.spatial_mismatch(n, reg).collect()}
    assert 1 not in got
    assert got[2] == (False, True)
    assert got[3] == (False, True)
    assert got[4] == (False, True)
    assert got[5] == (True, True)
    assert got[6] == (False, True)
    assert got[7] == (True, True)


def test_polygon_matches_brute_force(spark):
    rnd = random.Random(9)
    rings = [ring((0, 0), (8, 1), (10, 9), (3, 7), (1, 10), (0, 0)), ring((3, 3), (5, 3), (4, 5), (3, 3))]
    reg = spark.createDataFrame([(1, "poly", T0, -90.0, 90.0, -180.0, 180.0, rings)], REGION_SCHEMA)
    pts = [(i, float(rnd.randrange(-2, 12)), float(rnd.randrange(-2, 12))) for i in range(400)]
    n = spark.createDataFrame([(i, i, T0, None, y, x, 1) for i, x, y in pts], NOTE_SCHEMA)
    outside = {r.id for r in notes.spatial_mismatch(n, reg).where("polygon_outside").collect()}
    assert outside == {i for i, x, y in pts if not brute_inside(rings, x, y)}


# --------------------------------------------------------------------------- logs and labels

LINES = [
    ("a.log", 1, "2024-03-31 10:00:00 [ERROR] daemon: Cycle 5 failed: boom"),
    ("a.log", 2, "2024-03-31T10:00:01.123+02:00 - etl.py:run:12 - WARNING - slow: 3 s"),
    ("a.log", 3, "2024-03-31 10:00:02 - INFO - plain"),
    ("a.log", 4, "[2024-03-31 10:00:03] INFO: GET https://x.test/a 200 OK 12 ms"),
    ("a.log", 5, "Mar 7 17:16:58 host-0 CRON[2008]: (notes) CMD (/opt/x.sh)"),
    ("a.log", 6, "Took: 0h:1m:2s"),
    ("a.log", 7, "   at stack.frame(Äpfel.java:1)"),
]


def test_log_layouts(spark):
    df = spark.createDataFrame(LINES, "file string, line_no bigint, line string")
    got = {r.line_no: r for r in parse_lines(df).collect()}
    assert (got[1].ts, got[1].level, got[1].source, got[1].message) == (dt.datetime(2024, 3, 31, 10), "ERROR", "daemon", "Cycle 5 failed: boom")
    assert (got[2].ts, got[2].level, got[2].source, got[2].message) == (dt.datetime(2024, 3, 31, 10, 0, 1), "WARNING", "etl.py:run:12", "slow: 3 s")
    assert (got[3].level, got[3].source) == ("INFO", None)
    assert (got[4].level, got[4].message) == ("INFO", "GET https://x.test/a 200 OK 12 ms")
    assert (got[5].ts, got[5].source, got[5].level, got[5].message) == (dt.datetime(2024, 3, 7, 17, 16, 58), "CRON", None, "(notes) CMD (/opt/x.sh)")
    for n in (6, 7):
        assert got[n].ts is None and got[n].level is None and got[n].message == dict((k, v) for _, k, v in LINES)[n]


def test_api_statuses_are_tokens_not_latencies(spark):
    lines = [
        ("api/x.log", 1, "[2024-03-31 23:30:00] INFO: GET https://x.test/a 200 OK 12 ms"),
        ("api/x.log", 2, "[2024-03-31 23:31:00] WARNING: GET https://x.test/b 404 Not Found"),
        ("api/x.log", 3, "[2024-03-31 23:32:00] ERROR: GET https://x.test/c 500 Internal Server Error 450ms"),
        ("api/x.log", 4, "[2024-03-31 23:33:00] INFO: GET https://x.test/d?bbox=404 201 Created 450 ms"),
    ]
    df = parse_lines(spark.createDataFrame(lines, "file string, line_no bigint, line string"))
    r = logs.api_log_metrics(df).first()
    assert (r.requests, r.client_errors, r.server_errors, r.successes) == (4, 1, 1, 2)


@pytest.mark.parametrize("text,want", [
    (" zoom = 3 ,layer=a,bad,=x,zoom=5", {"zoom": "5", "layer": "a"}),
    (None, {}),
    ("", {}),
    ("a=b=c", {"a": "b=c"}),
])
def test_label_parsing(spark, text, want):
    df = spark.createDataFrame([(text,)], "labels string")
    assert df.select(parse_labels("labels").alias("m")).first().m == want


# --------------------------------------------------------------------------- episodes and health

SAMPLE_SCHEMA = "id string, component string, metric_name string, metric_value decimal(24,6), metric_unit string, ts timestamp, labels string"


def brute_episodes(vals, hold=900):
    out, run = [], None
    for t, i, v in sorted(vals):
        on = v > 5
        if on:
            if run is None:
                run = [t, None, None, 0]
            run[3] += 1
            if run[1] is None and (t - run[0]).total_seconds() >= hold:
                run[1] = t
        elif run is not None:
            run[2] = t
            out.append(tuple(run))
            run = None
    if run is not None:
        out.append(tuple(run))
    return sorted(out)


def test_sustained_episodes_match_brute_force(spark):
    rnd = random.Random(4)
    vals = [(T0 + dt.timedelta(minutes=rnd.randrange(0, 2000)), f"s{i:04d}", rnd.choice([1, 3, 6, 8, 9])) for i in range(300)]
    rows = [(i, "wms", "error_rate_percent", Decimal(v), None, t, None) for t, i, v in vals] + [
        (vals[0][1], "wms", "error_rate_percent", Decimal(vals[0][2]), None, vals[0][0], None)]
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    got = sorted(tuple(r) for r in rules.sustained_alerts(df).collect())
    assert got == brute_episodes(vals)


def test_health_merge_is_idempotent(spark):
    ev = spark.createDataFrame([
        ("wms", T0, "healthy"), ("wms", T0 + dt.timedelta(days=1), "down"), ("wms", T0 + dt.timedelta(days=2), "unknown"),
        ("api", T0, "degraded"),
    ], "component string, as_of timestamp, status string")
    first = health.merge_health(ev)
    rows = {r.component: tuple(r) for r in first.collect()}
    assert rows["wms"][1:] == ("unknown", T0 + dt.timedelta(days=2), T0, 2)
    assert rows["api"][1:] == ("degraded", T0, None, 1)
    again = {r.component: tuple(r) for r in health.merge_health(ev, first).collect()}
    assert again == rows
