"""Derived tables hold what the operators compute, however often and in however many parts a job runs."""

import datetime as dt
import json

from pyspark.sql import functions as F

from pulsegrid.operators import alerts, health, ingest, traffic
from pulsegrid.plans import upkeep
from pulsegrid.sources.derived import append_new, current, expired_days, publish, retained
from pulsegrid.sources.tables import read_table


def rows(df, *columns):
    return sorted(map(str, (df.select(*columns) if columns else df).collect()))


def same(got, want):
    assert want.count() and rows(got, *want.columns) == rows(want, *want.columns)


def test_events_come_once(spark, odd, tmp_path):
    requests = read_table(spark, odd, "api_requests")
    valid, rejected = traffic.ingest_security_events(requests)
    for part in (requests.where("hash(id) % 2 = 0"), requests, requests):
        upkeep.keep_security_events(part, str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/security_events"), "id") == rows(valid, "id")
    assert rows(spark.read.parquet(f"{tmp_path}/rejected_events"), "id", "reject_reason") == rows(rejected, "id", "reject_reason")


def test_lists_follow_the_actions(spark, small, tmp_path):
    actions = read_table(spark, small, "ip_list_actions")
    for part in (actions.where("seq % 2 = 0"), actions, actions):
        upkeep.keep_ip_lists(part, str(tmp_path))
    same(current(spark, f"{tmp_path}/ip_lists"), traffic.apply_ip_actions(actions))
    assert spark.read.parquet(f"{tmp_path}/ip_audit").count() == traffic.ip_audit_events(actions).select("id").distinct().count()


def test_alert_states_in_two_parts(spark, small, tmp_path):
    a, x = read_table(spark, small, "alerts"), read_table(spark, small, "alert_actions")
    for part in (a.where("created_at < '2024-03-15'"), a.where("created_at >= '2024-03-10'"), a):
        upkeep.keep_alert_states(part, x, str(tmp_path))
    same(current(spark, f"{tmp_path}/alert_states"), alerts.apply_alert_actions(a, x))
    same(spark.read.parquet(f"{tmp_path}/alert_audit"), alerts.applied_actions(a, x))


def test_health_in_two_runs(spark, small, tmp_path):
    samples = read_table(spark, small, "metric_samples")
    day = lambda d: dt.datetime(2024, 3, d)
    for first, last in ((2, 12), (10, 31), (10, 31)):
        upkeep.keep_health(samples, str(tmp_path), day(first), day(last))
    same(current(spark, f"{tmp_path}/component_health"), health.health_history_merge(samples, day(2), day(31)))
    status = {}
    told = 0
    for r in health.health_timeline(samples, day(2), day(31), 24).orderBy("as_of").collect():
        told += status.get(r.component) != r.status
        status[r.component] = r.status
    assert spark.read.parquet(f"{tmp_path}/health_changes").count() == told


def test_unfinished_version_is_not_read(spark, tmp_path):
    path = str(tmp_path / "state")
    assert current(spark, path) is None
    publish(spark.range(3), path)
    publish(current(spark, path).where(F.col("id") > 0), path)
    (tmp_path / "state" / "v-2" / "_SUCCESS").unlink()
    assert current(spark, path).count() == 3
    publish(spark.range(1), path)
    assert current(spark, path).count() == 1


def test_samples_and_rejected_ones(spark, odd, tmp_path):
    raw = read_table(spark, odd, "metric_samples")
    valid, rejected = ingest.ingest_metrics(raw)
    for part in (raw.limit(300), raw):
        upkeep.keep_samples(part, str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/metric_samples"), "id") == rows(valid, "id")
    assert rows(spark.read.parquet(f"{tmp_path}/rejected_samples"), "id", "reject_reason") == rows(rejected, "id", "reject_reason")


def test_old_rows_expire_without_a_copy(spark, tmp_path):
    times = [None, *(dt.datetime(2024, 3, d, h) for d in (1, 2, 3) for h in (0, 9, 23))]
    path = str(tmp_path / "events")
    append_new(spark.createDataFrame(list(enumerate(times)), "id int, ts timestamp"), path, ["id"])
    cutoff = dt.datetime(2024, 3, 2, 9)
    kept = retained(spark, path, cutoff)
    assert {r.ts for r in kept.collect()} == {t for t in times if t is None or t >= cutoff}
    assert "PartitionFilters: [(" in kept._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in expired_days(spark, path, cutoff).collect()] == [(dt.date(2024, 3, 1), f"{path}/day=2024-03-01")]


def test_states_expire(spark, tmp_path):
    now = dt.datetime(2024, 4, 1)
    ago = lambda days: now - dt.timedelta(days=days)
    publish(spark.createDataFrame([(1, "resolved", ago(181)), (2, "resolved", ago(179)), (3, "active", None)], "id int, status string, resolved_at timestamp"),
            f"{tmp_path}/alert_states")
    publish(spark.createDataFrame([(1, "temp_block", ago(0)), (2, "temp_block", ago(-1)), (3, "temp_block", None), (4, "blacklist", ago(9))],
                                  "id int, list_type string, expires_at timestamp"), f"{tmp_path}/ip_lists")
    upkeep.expire(spark, str(tmp_path), now)
    assert {r.id for r in current(spark, f"{tmp_path}/alert_states").collect()} == {2, 3}
    assert {r.id for r in current(spark, f"{tmp_path}/ip_lists").collect()} == {2, 3, 4}


def test_dashboards_follow_the_health_table(spark, small, tmp_path):
    samples, a = read_table(spark, small, "metric_samples"), read_table(spark, small, "alerts")
    now = dt.datetime(2024, 4, 1)
    upkeep.publish_dashboards(samples, a, str(tmp_path), now)
    health_of = {r.component: r.status for r in current(spark, f"{tmp_path}/component_health").collect()}
    files = list((tmp_path / "dashboards" / "202404010000").rglob("*.json"))
    documents = {f.parent.name.removeprefix("component="): json.loads(f.read_text()) for f in files}
    assert len(files) == 6 and {c: d["health"] for c, d in documents.items()} == health_of
    assert any(d["metrics"] for d in documents.values()) and any(d["alerts"] for d in documents.values())


def test_abuse_is_answered_once(spark, odd, tmp_path):
    requests, actions = read_table(spark, odd, "api_requests"), read_table(spark, odd, "ip_list_actions")
    day = lambda d: dt.datetime(2024, 3, d)
    found = traffic.abuse_response(requests, actions, day(2), day(4))
    for _ in range(2):
        upkeep.respond_to_abuse(requests, actions, str(tmp_path), day(2), day(4))
    for name in ("block_actions", "ip_audit", "alert_candidates"):
        assert spark.read.parquet(f"{tmp_path}/{name}").count() == found.count() > 0
    blocks = spark.read.parquet(f"{tmp_path}/block_actions")
    assert rows(blocks.select("ip_address", F.col("ts").alias("blocked_at"), "expires_at")) == rows(found.select("ip_address", "blocked_at", "expires_at"))
    valid, rejected = alerts.validate_alerts(spark.read.parquet(f"{tmp_path}/alert_candidates").withColumn("resolved_at", F.lit(None).cast("timestamp")))
    assert rejected.isEmpty() and valid.count() == found.count()
