"""Detectors on made-up traffic that must fire, next to traffic that must not."""

import datetime as dt
from decimal import Decimal

from pulsegrid.operators import metrics, traffic

AS_OF = dt.datetime(2024, 4, 1)
REQ = ("id string, event_type string, ip_address string, endpoint string, user_agent string, api_key string, "
       "http_status int, request_count int, ts timestamp")
ACT = "seq bigint, ip_address string, action string, list_type string, reason string, ts timestamp, expires_at timestamp, actor string"


def burst(ip, n, start, step_ms, kind="ddos", endpoint="/a"):
    return [(f"{ip}-{i}", kind, ip, endpoint, "ua", None, 429, 1, start + dt.timedelta(milliseconds=step_ms * i)) for i in range(n)]


def test_flood_detection_with_allow_list(spark):
    start = AS_OF - dt.timedelta(seconds=59)
    rows = burst("6.6.6.6", 6100, start, 9) + burst("7.7.7.7", 6100, start, 9) + burst("8.8.8.8", 100, start, 9)
    acts = spark.createDataFrame([(1, "7.7.7.7", "add", "whitelist", "partner", AS_OF - dt.timedelta(days=1), None, "ops")], ACT)
    got = {r.ip_address: r.per_second for r in traffic.detect_floods(spark.createDataFrame(rows, REQ), acts).collect()}
    assert got == {"6.6.6.6": 101}


def test_concurrent_sources_flag(spark):
    t = AS_OF - dt.timedelta(seconds=5)
    rows = [(f"c{i}", "rate_limit", f"10.0.{i // 250}.{i % 250}", "/a", "ua", None, 429, 1, t) for i in range(520)]
    rows += [("late", "rate_limit", "10.9.9.9", "/a", "ua", None, 429, 1, t + dt.timedelta(seconds=20))]
    got = {r.window_start: (r.sources, r.flagged) for r in traffic.concurrent_sources(spark.createDataFrame(rows, REQ)).collect()}
    assert sorted(got.values()) == [(1, False), (520, True)]


def test_traffic_anomaly(spark):
    rows = []
    for h in range(1, 30):
        ts = AS_OF - dt.timedelta(hours=h, minutes=-1)
        rows += [(f"q{h}-{i}", "abuse", "5.5.5.5", "/a", "ua", None, 200, 1, ts) for i in range(2)]
        rows += [(f"n{h}-{i}", "abuse", "4.4.4.4", "/a", "ua", None, 200, 1, ts) for i in range(2)]
    rows += [(f"spike{i}", "abuse", "5.5.5.5", "/a", "ua", None, 200, 1, AS_OF - dt.timedelta(minutes=30)) for i in range(40)]
    got = {r.ip_address: (r.current, r.baseline) for r in traffic.traffic_anomalies(spark.createDataFrame(rows, REQ)).collect()}
    assert got == {"5.5.5.5": (42, 3)}


def test_threshold_breaches_and_utilization(spark):
    s = spark.createDataFrame([
        ("a", "wms", "tile_generation_time_ms", Decimal("2500"), None, AS_OF - dt.timedelta(hours=1), None),
        ("b", "wms", "tile_generation_time_ms", Decimal("2000"), None, AS_OF - dt.timedelta(hours=1), None),
        ("c", "infrastructure", "cpu_usage_percent", Decimal("81"), None, AS_OF - dt.timedelta(hours=2), None),
        ("d", "infrastructure", "cpu_usage_percent", Decimal("79"), None, AS_OF - dt.timedelta(hours=2), None),
    ], "id string, component string, metric_name string, metric_value decimal(24,6), metric_unit string, ts timestamp, labels string")
    assert [(r.id, float(r.excess)) for r in metrics.threshold_breaches(s).collect()] == [("a", 500.0)]
    u = metrics.utilization_summary(s).first()
    assert (u.metric_name, u.above, u.samples) == ("cpu_usage_percent", 1, 2)


def test_flood_detection_matches_reference_sql_when_it_fires(spark, tmp_path):
    """Floods, a whitelisted flood, an expired and a removed whitelist, checked against the reference SQL."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    from tests.compare import assert_same, duck

    start = AS_OF - dt.timedelta(seconds=59)
    rows = (burst("6.6.6.6", 6100, start, 9) + burst("7.7.7.7", 6100, start, 9) + burst("8.8.8.8", 100, start, 9)
            + burst(" 9.9.9.9 ", 6500, start, 9, kind=" RATE_LIMIT") + burst("5.5.5.5", 6100, start, 9)
            + burst("4.4.4.4", 7000, start - dt.timedelta(minutes=5), 1))
    acts = [
        (1, "7.7.7.7", "add", "whitelist", "partner", AS_OF - dt.timedelta(days=1), None, "ops"),
        (2, "9.9.9.9", "add", "whitelist", "partner", AS_OF - dt.timedelta(days=2), AS_OF - dt.timedelta(days=1), "ops"),
        (3, "5.5.5.5", "add", "whitelist", "partner", AS_OF - dt.timedelta(days=2), None, "ops"),
        (4, "5.5.5.5", "remove", "whitelist", "ended", AS_OF - dt.timedelta(days=1), None, "ops"),
    ]
    req_cols = ["id", "event_type", "ip_address", "endpoint", "user_agent", "api_key", "http_status", "request_count", "ts"]
    req_types = [pa.string()] * 6 + [pa.int32(), pa.int32(), pa.timestamp("us")]
    act_cols = ["seq", "ip_address", "action", "list_type", "reason", "ts", "expires_at", "actor"]
    act_types = [pa.int64()] + [pa.string()] * 4 + [pa.timestamp("us"), pa.timestamp("us"), pa.string()]
    for name, data, cols, types in [("api_requests", rows, req_cols, req_types), ("ip_list_actions", acts, act_cols, act_types)]:
        table = pa.table({c: pa.array([r[i] for r in data], type=t) for i, (c, t) in enumerate(zip(cols, types))})
        pq.write_table(table, str(tmp_path / f"{name}.parquet"))
    got = traffic.flood_detection_report(spark, str(tmp_path))
    assert {r.ip_address for r in got.collect()} == {"6.6.6.6", "9.9.9.9", "5.5.5.5"}
    assert_same(got, duck(str(tmp_path)), traffic.FLOOD_DETECTION_SQL)
