"""Session and lock reports over the database snapshots, recomputed in plain Python."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pulsegrid.operators import dbstats

OBJECT = ["locktype", "database", "relation", "page", "tuple", "virtualxid", "transactionid", "classid", "objid", "objsubid"]


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_sessions_by_application(spark, base):
    want = defaultdict(lambda: [0, 0, 0])
    for snap in spark.read.parquet(f"{base}/db_snapshots.parquet").collect():
        for s in snap.sessions or []:
            w = want[snap.instance, snap.snapshot_ts, s.application_name]
            w[0] += 1
            w[1] += s.wait_event_type is not None
            w[2] += s.state not in (None, "idle") and s.query_start is not None and (snap.snapshot_ts - s.query_start).total_seconds() > 1
    got = {(r.instance, r.snapshot_ts, r.application_name): [r.total, r.waiting, r.long_running or 0]
           for r in dbstats.session_overview_report(spark, base).collect()}
    assert want and got == want


def test_waiting_locks_against_all_pairs(spark, base):
    want, out = defaultdict(int), defaultdict(int)
    for snap in spark.read.parquet(f"{base}/db_snapshots.parquet").collect():
        held = defaultdict(list)
        for k in snap.locks or []:
            held[tuple(k[c] for c in OBJECT)].append(k)
        for locks in held.values():
            for k in locks:
                if not k.granted:
                    others = {o.pid for o in locks if o.pid != k.pid}
                    granting = {o.pid for o in locks if o.pid != k.pid and o.granted}
                    want[snap.instance, snap.snapshot_ts, k.pid, k.locktype, k["mode"], len(others), len(granting)] += 1
    for r in dbstats.lock_blocking_report(spark, base).collect():
        out[r.instance, r.snapshot_ts, r.waiting_pid, r.locktype, r.waiting_mode, r.others, r.granted_others] += 1
        assert (r.blocker_pid is None) == (r.granted_others == 0)
    assert want and out == want
