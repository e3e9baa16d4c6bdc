"""Operators over inputs the caller supplies (ranges, sessions, locks, files, resets).

All rows and files below are made up for the tests.
"""

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from pulsegrid.operators import dbstats, fleet, notes, traffic
from pulsegrid.operators.logs import upstream_batches
from pulsegrid.sources.logs import log_records
from pulsegrid.sources.tables import read_table

T = dt.datetime(2024, 3, 31, 12, 0, 0)
REQ = ("id string, event_type string, ip_address string, endpoint string, user_agent string, api_key string, "
       "http_status int, request_count int, ts timestamp")


def test_geo_policy(spark):
    ev = spark.createDataFrame([
        ("1", "abuse", "10.0.0.5", "/a", "ua", None, 200, 1, T), ("2", "abuse", "10.1.255.255", "/a", "ua", None, 200, 1, T),
        ("3", "abuse", "192.168.1.1", "/a", "ua", None, 200, 1, T), ("4", "abuse", "2001:db8::1", "/a", "ua", None, 200, 1, T),
        ("5", "abuse", "11.0.0.1", "/a", "ua", None, 200, 1, T),
    ], REQ)
    ranges = spark.createDataFrame([(10 << 24, (10 << 24) + (2 << 16) - 1, "AA"), (11 << 24, (11 << 24) + 255, "BB")],
                                   "first_ip long, last_ip long, country_code string")
    got = {r.id: (r.country_code, r.decision) for r in traffic.geo_policy(ev, ranges, allowed=["AA"], blocked=["CC"]).collect()}
    assert got == {"1": ("AA", "allow"), "2": ("AA", "allow"), "3": (None, "allow"), "4": (None, "allow"), "5": ("BB", "deny")}
    acts = spark.createDataFrame([
        (1, "11.0.0.1", "add", "whitelist", "partner", T - dt.timedelta(hours=1), None, "ops"),
        (2, "10.0.0.5", "add", "blacklist", "abuse", T - dt.timedelta(hours=1), None, "ops"),
        (3, "10.0.0.5", "remove", "blacklist", "appeal", T + dt.timedelta(hours=1), None, "ops"),
    ], "seq long, ip_address string, action string, list_type string, reason string, ts timestamp, expires_at timestamp, actor string")
    listed = {r.id: (r.list_status, r.decision) for r in traffic.geo_policy(ev.unionByName(ev), ranges, allowed=["AA"], actions=acts).collect()}
    assert listed == {"1": ("BLOCKED", "deny"), "2": ("NORMAL", "allow"), "3": ("NORMAL", "allow"), "4": ("NORMAL", "allow"),
                      "5": ("WHITELISTED", "allow")}


def test_reset_counters(spark):
    ev = traffic.events(spark.createDataFrame([
        ("1", "rate_limit", "1.1.1.1", "/a", "ua", None, 200, 1, T), ("2", "rate_limit", "1.1.1.1", "/b", "ua", None, 200, 1, T),
        ("3", "rate_limit", "1.1.1.1", "/a", "ua", None, 200, 1, T + dt.timedelta(hours=1)),
        ("4", "abuse", "1.1.1.1", "/a", "ua", None, 200, 1, T), ("5", "rate_limit", "2.2.2.2", "/a", "ua", None, 200, 1, T),
    ], REQ))
    resets = spark.createDataFrame([("1.1.1.1", "/a", T + dt.timedelta(minutes=5)), ("2.2.2.2", None, T)],
                                   "ip_address string, endpoint string, ts timestamp")
    assert {r.id for r in traffic.reset_counters(ev, resets).collect()} == {"2", "3", "4"}


SESS = ("instance string, snapshot_ts timestamp, pid int, usename string, application_name string, state string, "
        "wait_event_type string, backend_start timestamp, query_start timestamp, query string")
LOCKS = ("instance string, snapshot_ts timestamp, pid int, locktype string, mode string, granted boolean, database bigint, "
         "relation bigint, page int, tuple int, virtualxid string, transactionid bigint, classid bigint, objid bigint, objsubid int")


def test_sessions_and_locks(spark):
    s = spark.createDataFrame([
        ("db", T, 1, "u", "etl", "active", None, T, T - dt.timedelta(seconds=40), "select 1"),
        ("db", T, 2, "u", "etl", "idle", None, T, T - dt.timedelta(seconds=400), "select 2"),
        ("db", T, 3, "u", "api", "idle in transaction", "Lock", T, T - dt.timedelta(seconds=5), "update x"),
    ], SESS)
    lim = spark.createDataFrame([("db", T, 10)], "instance string, snapshot_ts timestamp, max_connections int")
    c = {r.application_name: r for r in dbstats.connection_stats(s, lim, by=["application_name"]).collect()}
    assert (c["etl"].total, c["etl"].active, c["etl"].idle, c["api"].waiting) == (2, 1, 1, 1)
    long = [r.pid for r in dbstats.long_running_sessions(s).collect()]
    assert long == [1, 3]
    locks = spark.createDataFrame([
        ("db", T, 3, "relation", "RowExclusiveLock", False, 5, 77, None, None, None, None, None, None, None),
        ("db", T, 1, "relation", "AccessExclusiveLock", True, 5, 77, None, None, None, None, None, None, None),
        ("db", T, 2, "relation", "AccessShareLock", True, 5, 78, None, None, None, None, None, None, None),
    ], LOCKS)
    waits = [(r.waiting_pid, r.others, r.granted_others, r.blocker_pid) for r in dbstats.lock_waits(locks, s).collect()]
    assert waits == [(3, 1, 1, 1)]
    assert dbstats.lock_summary(locks).count() == 3


def brute_force_waits(locks, sessions):
    """Pair every waiting lock with every other process on the same object, then summarise the pairs."""
    start = {(r.instance, r.snapshot_ts, r.pid): r.query_start for r in sessions}
    ident = dbstats.LOCK_IDENTITY
    out = set()
    for w in locks:
        if w.granted:
            continue
        same = [o for o in locks if (o.instance, o.snapshot_ts) == (w.instance, w.snapshot_ts) and o.pid != w.pid
                and all(getattr(o, c) == getattr(w, c) for c in ident)]
        granted = {o.pid for o in same if o.granted}
        def order(pid):
            t = start.get((w.instance, w.snapshot_ts, pid))
            return (t is None, t or T, pid)
        head = min(granted, key=order) if granted else None
        out.add((w.snapshot_ts, w.pid, w.locktype, w.relation, len({o.pid for o in same}), len(granted), head))
    return out


def test_lock_waits_against_pairs(spark):
    t2 = T + dt.timedelta(minutes=5)
    s = spark.createDataFrame([
        ("db", T, 1, "u", "etl", "active", None, T, T - dt.timedelta(seconds=40), "alter table x"),
        ("db", T, 3, "u", "api", "active", "Lock", T, T - dt.timedelta(seconds=5), "update x"),
        ("db", T, 4, "u", "api", "active", "Lock", T, T - dt.timedelta(seconds=3), "update x"),
        ("db", T, 5, "u", "api", "active", None, T, T - dt.timedelta(seconds=90), "select x"),
        ("db", T, 6, "u", "api", "active", None, T, None, "select x"),
        ("db", t2, 1, "u", "etl", "active", None, T, T - dt.timedelta(seconds=40), "alter table x"),
        ("db", t2, 3, "u", "api", "active", "Lock", T, T - dt.timedelta(seconds=5), "update x"),
    ], SESS)

    def rel(pid, mode, granted, relation, ts=T):
        return ("db", ts, pid, "relation", mode, granted, 5, relation, None, None, None, None, None, None, None)

    def vx(pid, granted, xid, ts=T):
        return ("db", ts, pid, "virtualxid", "ExclusiveLock", granted, None, None, None, None, xid, None, None, None, None)

    locks = spark.createDataFrame([
        rel(1, "AccessExclusiveLock", True, 77), rel(3, "RowExclusiveLock", False, 77), rel(3, "AccessShareLock", True, 77),
        rel(4, "RowExclusiveLock", False, 77), rel(5, "AccessShareLock", True, 77), rel(6, "AccessShareLock", True, 77),
        rel(5, "AccessShareLock", True, 78), rel(6, "RowExclusiveLock", False, 78),
        vx(1, True, "1/9"), vx(4, False, "1/9"), vx(3, False, "3/2"),
        rel(1, "AccessExclusiveLock", True, 77, t2), rel(3, "RowExclusiveLock", False, 77, t2),
        rel(3, "RowExclusiveLock", False, 77, t2),
    ], LOCKS)
    got = {(r.snapshot_ts, r.waiting_pid, r.locktype, r.relation, r.others, r.granted_others, r.blocker_pid)
           for r in dbstats.lock_waits(locks, s).collect()}
    assert got == brute_force_waits(locks.collect(), s.collect())
    assert (T, 3, "relation", 77, 4, 3, 5) in got   # its own granted lock does not count; 5 started first
    assert (T, 3, "virtualxid", None, 0, 0, None) in got
    blocking = dbstats.lock_blocking(locks, s)
    assert blocking.count() == dbstats.lock_waits(locks, s).count()
    r = blocking.where("waiting_pid = 4 AND locktype = 'virtualxid'").first()
    assert (r.blocker_pid, r.mode_locks, r.mode_waiting) == (1, 3, 2)


def test_file_audit_finds_bad_files(spark, tmp_path):
    root = tmp_path / "files"
    (root / "backups").mkdir(parents=True)
    (root / "exports").mkdir(parents=True)
    (root / "backups" / "good.json.gz").write_bytes(gzip.compress(b'{"a": 1}\n{"b": 2}\n'))
    (root / "backups" / "bad.gz").write_bytes(b"not gzip at all")
    (root / "exports" / "bad.json").write_text('{"a": 1}\n{"b": \n')
    (root / "exports" / "empty.csv").write_text("")
    old = dt.datetime(2020, 1, 1).timestamp()
    for p in root.rglob("*.*"):
        os.utime(p, (old, old))
    files = fleet.file_set(fleet.scan_files(spark, str(root)), str(root))
    audited = {os.path.basename(r.path): r.problem for r in fleet.audit_files(files, dt.datetime(2024, 1, 1)).collect()}
    assert audited == {"good.json.gz": None, "bad.gz": "gzip", "bad.json": "json", "empty.csv": "empty"}
    fresh = {r.set: r.stale for r in fleet.file_set_freshness(files, ["set"], dt.datetime(2024, 1, 1)).collect()}
    assert fresh == {"backups": True, "exports": True}


def test_sync_gap_against_python(spark, small):
    logs = log_records(read_table(spark, small, "log_lines"))
    up = upstream_batches(logs).where("ts <= timestamp'2024-04-01 00:00:00'").collect()
    st = [r.created_at for r in read_table(spark, small, "notes").where("created_at <= timestamp'2024-04-01 00:00:00'").collect()]
    r = notes.sync_gap(upstream_batches(logs), read_table(spark, small, "notes")).first()
    newest_up = max(x.newest for x in up if x.newest is not None)
    newest_st = max(st)
    assert (r.newest_upstream, r.newest_stored) == (newest_up, newest_st)
    assert r.gap_seconds == int(abs((newest_up - newest_st).total_seconds()))
    assert r.recent_rows == sum(1 for t in st if t > newest_st - dt.timedelta(hours=1))
