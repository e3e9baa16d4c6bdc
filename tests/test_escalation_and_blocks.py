"""Escalation levels and list changes on made-up alerts and blocks."""

import datetime as dt

from pyspark.sql import functions as F

from pulsegrid.operators.alerts import escalate_alerts
from pulsegrid.plans.traffic_check import list_changes

NOW = dt.datetime(2024, 4, 1)


def test_alerts_move_up_from_their_own_level(spark):
    ago = lambda m: NOW - dt.timedelta(minutes=m)
    rows = [
        ("first", "critical", 15, 0), ("second", "critical", 30, 1), ("too young", "critical", 29, 1), ("third", "error", 60, 2), ("last", "critical", 900, 3),
        ("slow", "warning", 60, 1), ("slower", "warning", 59, 1), ("quiet", "info", 900, 0), ("new", "critical", 20, None),
    ]
    alerts = spark.createDataFrame(
        [(i, "api", "t", lv, "m", "active", ago(m), at) for i, lv, m, at in rows],
        "id string, component string, alert_type string, alert_level string, message string, status string, created_at timestamp, level int")
    got = {r.id: r.new_level for r in escalate_alerts(alerts, NOW, current_level=F.col("level")).collect()}
    assert got == {"first": 1, "second": 2, "third": 3, "slow": 2, "new": 1}


def test_longest_block_of_an_address_is_listed(spark):
    later = lambda m: NOW + dt.timedelta(minutes=m)
    blocks = [("10.0.0.1", "flood", 1, 15, later(15), "critical"), ("10.0.0.1", "abuse", 9, 60, later(60), "warning"), ("10.0.0.2", "flood", 1, 15, later(15), "critical")]
    found = list_changes(spark.createDataFrame(
        blocks, "ip_address string, finding string, abuse_24h bigint, minutes int, expires_at timestamp, alert_level string"))
    assert {r.ip_address: r.expires_at for r in found.collect()} == {"10.0.0.1": later(60), "10.0.0.2": later(15)}
    assert found.count() == 2
