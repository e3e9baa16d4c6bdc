"""Metric and security-event intake against row-by-row Python, and approximate reports against exact ones."""

import re

from pyspark.sql import functions as F

from pulsegrid.operators import ingest, metrics, traffic
from pulsegrid.sources.tables import read_table

VALID = {"ingestion", "analytics", "wms", "api", "data", "infrastructure"}
SUFFIX = [("_percent", "percent"), ("_ms", "milliseconds"), ("_seconds", "seconds"), ("_duration", "seconds"),
          ("_hours", "hours"), ("_bytes", "bytes")] + [(s, "count") for s in (
              "_count", "_total", "_found", "_executable", "_running", "_errors", "_warnings", "_passes", "_failures")]


def py_labels(text):
    out = {}
    for item in (text or "").split(","):
        if "=" not in item:
            continue
        k, v = item.split("=", 1)
        if k.strip():
            out.pop(k.strip(), None)
            out[k.strip()] = v.strip()
    return out


def py_unit(name, value, unit):
    if unit is not None and unit.strip():
        return unit
    for s, u in SUFFIX:
        if name.endswith(s):
            return u
    if name.endswith("_status") or name.endswith("_score"):
        return "boolean" if value in (0, 1) else "percent"
    return ""


def test_metric_intake_row_by_row(spark, odd):
    raw = read_table(spark, odd, "metric_samples")
    valid, rejected = ingest.ingest_metrics(raw)
    got = {r.id: r for r in valid.collect()}
    want = {}
    for r in raw.collect():
        comp = (r.component or "").strip().lower()
        if comp in VALID and r.metric_name and r.metric_name.strip() and r.metric_value is not None and r.ts is not None:
            want[r.id] = (comp, py_unit(r.metric_name, r.metric_value, r.metric_unit), py_labels(r.labels))
    assert set(got) == set(want)
    for i, (comp, unit, labels) in want.items():
        assert (got[i].component, got[i].metric_unit, got[i].metadata) == (comp, unit, labels)
    ids = {r.id for r in raw.collect()}
    assert {r.id for r in rejected.collect()} == ids - set(want)


IPV4 = re.compile(r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$")
IPV6 = re.compile(r"^[0-9A-Fa-f]{0,4}(:[0-9A-Fa-f]{0,4}){1,7}$")


def test_security_event_ip_validation(spark, odd):
    raw = read_table(spark, odd, "api_requests")
    valid, _ = traffic.ingest_security_events(raw)
    got = {r.id for r in valid.collect()}
    want = set()
    for r in raw.collect():
        ip = r.ip_address.strip() if r.ip_address is not None else None
        et = (r.event_type or "").strip().lower()
        ok_ip = ip is not None and ((IPV4.match(ip) and all(int(o) <= 255 for o in ip.split("."))) or IPV6.match(ip))
        if et in ("rate_limit", "ddos", "abuse", "block", "unblock") and ok_ip and r.ts is not None:
            want.add(r.id)
    assert got == want


def test_approx_quantiles_within_rank_bounds(spark, small):
    s = read_table(spark, small, "metric_samples")
    approx = {(r.component, r.metric_name, r.day): r for r in metrics.approx_quantiles(s).collect()}
    vals = {}
    for r in s.where(F.col("metric_value").isNotNull()).select("component", "metric_name", F.to_date("ts").alias("day"),
                                                                 F.col("metric_value").cast("double").alias("v")).collect():
        vals.setdefault((r.component, r.metric_name, r.day), []).append(r.v)
    for k, vs in vals.items():
        vs.sort()
        n = len(vs)
        a = approx[k]
        assert a.samples == n
        for q, got in ((0.5, a.p50), (0.95, a.p95), (0.99, a.p99)):
            ranks = [i for i, x in enumerate(vs) if x == got]
            assert ranks and any(abs((i + 1) - q * n) <= 0.01 * n + 1 for i in ranks)


def test_approx_sources_within_five_percent(spark, small):
    r = read_table(spark, small, "api_requests")
    approx = {(x.hour, x.endpoint): x.sources for x in traffic.approx_distinct_sources(r).collect()}
    exact = r.withColumn("ip", F.trim("ip_address")).where(F.col("ip").isNotNull()).groupBy(
        F.date_trunc("hour", "ts").alias("hour"), "endpoint").agg(F.countDistinct("ip").alias("n"))
    for x in exact.collect():
        assert abs(approx[(x.hour, x.endpoint)] - x.n) <= max(1, 0.05 * x.n)
