"""Incidents, escalation rounds, regions, hosts, probes and files on made-up rows and by brute force."""

import datetime as dt
import gzip
import ipaddress
import os

import pytest
from pyspark.sql import functions as F

from pulsegrid.operators import dbstats, fleet, incidents, notes, rules, traffic
from pulsegrid.plans.traffic_check import over_limit
from pulsegrid.sources.tables import SCHEMAS, read_table

T = dt.datetime(2024, 3, 10, 12, 0)
MIN = dt.timedelta(minutes=1)


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def alerts(spark, rows):
    """Alerts from (id, type, level, status, minutes after T)."""
    return spark.createDataFrame([(i, "api", lv, ty, "m", st, None if m is None else T + m * MIN, None, None) for i, ty, lv, st, m in rows], SCHEMAS["alerts"])


def actions(spark, rows):
    return spark.createDataFrame([(i, a, "ops", T + m * MIN) for i, a, m in rows], SCHEMAS["alert_actions"])


def test_incidents_over_midnight_and_without_a_type(spark):
    late = 12 * 60 - 5  # five minutes to midnight
    a = alerts(spark, [("1", "t", "info", "active", late), ("2", "t", " Error ", "active", late + 15), ("3", "t", None, "active", late + 31),
                       ("4", None, "odd", "Resolved", 0), ("5", None, "warning", "active", 0), ("5", None, "warning", "active", 0), ("6", "t", "info", "active", None)])
    x = actions(spark, [("1", "acknowledge", late - 9), ("2", " RESOLVE", late + 20), ("2", "resolve", late + 40), ("3", "look", late + 32)])
    got = {(r.alert_type, r.started_at): (r.alerts, r.worst_level, r.response_seconds, r.resolved) for r in incidents.incident_log(a, x).collect()}
    assert got == {("t", T + late * MIN): (2, "critical", 1200, 1), ("t", T + (late + 31) * MIN): (1, None, None, 0), (None, T): (2, "warning", None, 1)}


def test_single_rounds_add_up_to_the_whole_period(spark, tmp_path):
    a = alerts(spark, [("old", "t", "critical", "active", -300), ("new", "t", "warning", "active", 7), ("answered", "t", "error", "active", 0),
                       ("closed", "t", "critical", "resolved", 0), ("quiet", "t", "info", "active", 0)])
    x = actions(spark, [("answered", "acknowledge", 30)])
    path = str(tmp_path / "moves")
    rounds = [T + 15 * k * MIN for k in range(5)]
    for at in [*rounds, rounds[2]]:  # one round runs twice
        incidents.run_escalation_round(a, x, path, at)
    moves = spark.read.parquet(path).groupBy("id", "alert_level").agg(
        F.max("level").alias("level"), F.min("round_at").alias("first_escalated_at"), F.max("round_at").alias("last_escalated_at"))
    whole = incidents.escalation_rounds(a, x, rounds[0], rounds[-1])
    assert sorted(moves.collect()) == sorted(whole.collect())
    assert spark.read.parquet(path).count() == 3 + 1 + 1
    assert {r.id: r.level for r in whole.collect()} == {"old": 3, "new": 1, "answered": 1}


def test_checks_failing_together(spark):
    rows = [("MON-001", 0, 0), ("MON-002", 0, 4), ("MON-001", 1, 6), ("MON-002", 1, 8), ("MON-002", 0, 20), ("MON-002", 1, 21), ("MON-003", 0, 30)]
    s = spark.createDataFrame([(str(i), "analytics", "validation_status", None, None, T + m * MIN, f"check={c}", v) for i, (c, v, m) in enumerate(rows)],
                              "id string, component string, metric_name string, x string, metric_unit string, ts timestamp, labels string, metric_value int")
    got = {(r.rule, (r.pending_since - T) // MIN): (r.fired_at and (r.fired_at - T) // MIN, (r.ended_at - T) // MIN) for r in rules.combined_rule_alerts(s).collect()}
    assert got == {("any_failed", 0): (5, 8), ("any_failed", 20): (None, 21), ("both_failed", 4): (6, 6)}


def inside(ring, x, y):
    """Winding of a point by crossings; the tables' points do not lie on edges."""
    hit = False
    for a, b in zip(ring, ring[1:] + ring[:1]):
        if (a.lat > y) != (b.lat > y) and x < (b.lon - a.lon) * (y - a.lat) / (b.lat - a.lat) + a.lon:
            hit = not hit
    return hit


def test_regions_against_every_polygon(spark, base, tmp_path):
    regions = [r for r in read_table(spark, base, "regions").collect() if r.rings]
    table = read_table(spark, base, "notes")
    want = {}
    for n in table.collect():
        if n.latitude is not None and n.longitude is not None:
            new = min((r.id for r in regions if inside(r.rings[0], n.longitude, n.latitude)
                       and not any(inside(h, n.longitude, n.latitude) for h in r.rings[1:])), default=None)
            if new != n.country_id:
                want[n.id] = (n.country_id, new)
    assert want and {r.id: (r.old_region, r.new_region) for r in notes.region_reassignment_report(spark, base).collect()} == want
    notes.write_reassigned(table, read_table(spark, base, "regions"), str(tmp_path / "notes"))
    written = spark.read.parquet(str(tmp_path / "notes"))
    assert written.count() == table.count()
    assert notes.region_reassignment(written, read_table(spark, base, "regions")).count() == 0


def test_narrowest_range_names_the_country(spark, base):
    ranges = [(r.last_ip - r.first_ip, r.country_code.strip().upper(), r.first_ip, r.last_ip)
              for r in read_table(spark, base, "ip_ranges").collect() if r.country_code and r.country_code.strip()]
    known = {}
    out = traffic.geo_policy_report(spark, base).collect()
    for r in out:
        if r.ip_address not in known:
            try:
                n = int(ipaddress.IPv4Address(r.ip_address))
                known[r.ip_address] = min((c for c in ranges if c[2] <= n <= c[3]), default=(0, None))[1]
            except ValueError:
                known[r.ip_address] = None
        assert r.country_code == known[r.ip_address]
        listed = {"WHITELISTED": "allow", "BLOCKED": "deny"}.get(r.list_status)
        assert r.decision == (listed or ("deny" if r.country_code in traffic.BLOCKED_COUNTRIES else "allow"))
    assert len(out) == len({r.id for r in out}) and len(set(known.values())) > 5


def test_host_row(spark):
    procs = [(1, "postgres: writer", 5.0, 10), (2, "postgres_exporter", 50.0, 10), (3, "/bin/bash /opt/ETL.sh", None, 7), (4, "vi ETL.sh.bak", 1.0, 1), (5, None, 1.0, 1)]
    rows = [("h", T, 2, [90.0, 70.0, 106.7, None], 100, 55, 0, 0, 4.5, 3, 4, [("lo", 9, 9), ("wlo1", 1, 2), ("eth0", None, 5)], procs, []),
            ("bare", T, None, [], None, None, None, None, None, None, None, None, None, None)]
    h, bare = fleet.host_utilization(spark.createDataFrame(rows, SCHEMAS["host_samples"])).collect()
    assert (h.cpu_percent, h.memory_pct, h.swap_pct, h.overloaded, h.disk_bytes, h.net_bytes) == (20.0, 55, None, True, 3584, 8)
    assert (h.database_processes, h.database_cpu_percent, h.etl_processes, h.etl_rss_kb) == (1, 5.0, 1, 7)
    assert bare.cpu_percent is None and bare.overloaded is None


def test_probe_words(spark):
    probes = [("up", "api", 200, "service is up", True), ("said ill", "api", 200, '{"status": "unhealthy"}', True), ("lookup", "wms", 302, "lookup failed_over", True),
              ("refused", "wms", 503, None, True), ("away", "api", None, None, False), ("moved", "api", 302, "OK", True)]
    p = spark.createDataFrame([(h, T, c, s, b, r, 5) for h, c, s, b, r in probes],
                              "host string, round_ts timestamp, component string, http_status int, body string, reachable boolean, elapsed_ms bigint")
    got = {r.host: r.status for r in fleet.probe_health(p, by=("host",)).collect()}
    assert got == {"up": "up", "said ill": "degraded", "lookup": "degraded", "refused": "degraded", "away": "down", "moved": "degraded"}


def test_stored_files(spark):
    # Made-up files, some of them damaged on purpose.
    files = [("a/1.json", 10, True, b'{\n "a": 1\n}'), ("a/2.json", 10, True, b'{"a": 1}\n{"a": 2}'), ("a/3.json", 10, True, b'{"a": True}'), ("a/4.json", 0, True, b"{"),
             ("b/1.sql.gz", 3000, True, gzip.compress(b"x" * 99)), ("b/2.sql.gz", 3000, True, gzip.compress(b"x" * 99)[:-9]), ("b/3.sql", 3000, False, None), ("b/4.sql", 3000, True, b"")]
    s = spark.createDataFrame([(p, p[0], T - m * MIN, r, c) for p, m, r, c in files], SCHEMAS["stored_files"])
    got = {r.file_set: (r.files, r.stale, r.stale_files, r.checked, r.failed, r.valid_pct) for r in fleet.stored_file_audit(s, T).collect()}
    assert got == {"a": (4, False, 0, 3, 1, 66), "b": (4, True, 4, 4, 3, 25)}  # the newest file may still be written


def test_latest_index_reading(spark, base):
    newest = {}
    for r in read_table(spark, base, "db_snapshots").where("indexes IS NOT NULL").collect():
        if r.instance not in newest or r.snapshot_ts > newest[r.instance].snapshot_ts:
            newest[r.instance] = r
    want = {(i, x.schemaname, x.indexname): (x.idx_scan, x.size_bytes) for i, r in newest.items() for x in r.indexes}
    got = dbstats.index_usage_report(spark, base).collect()
    assert want and {(r.instance, r.schemaname, r.indexname): (r.idx_scan, r.size_bytes) for r in got} == want
    assert all((r.reason == "never_scanned") == (r.idx_scan == 0) for r in got)


def test_refused_requests_are_counted(spark):
    req = [(str(k), "rate_limit", " 10.0.0.9 " if k % 2 else "10.0.0.9", None, "ua", None, 200, 1, T - dt.timedelta(milliseconds=10 * k)) for k in range(200)]
    req.append(("x", "rate_limit", "10.0.0.8", None, "ua", None, 200, 1, T))
    got = over_limit(spark.createDataFrame(req, SCHEMAS["api_requests"]), spark.createDataFrame([], SCHEMAS["ip_list_actions"]), T).collect()
    assert [(r.ip_address, r.refused) for r in got] == [("10.0.0.9", 200 - traffic.LIMITS["ip"] - 10)]
