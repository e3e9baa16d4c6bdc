"""Sinks append without duplicating stored rows, so a rerun adds nothing."""

from pulsegrid.operators import alerts, ingest
from pulsegrid.sources.tables import read_table


def test_metric_append_is_idempotent(spark, small, tmp_path):
    valid, _ = ingest.ingest_metrics(read_table(spark, small, "metric_samples"))
    path = str(tmp_path / "samples")
    ingest.append_samples(valid, path)
    ingest.append_samples(valid, path)
    stored = spark.read.parquet(path)
    assert stored.count() == valid.count() == stored.select("id").distinct().count()
    assert "day" in stored.columns


def test_outbox_and_alert_appends_are_idempotent(spark, small, tmp_path):
    a = read_table(spark, small, "alerts")
    kept = alerts.alert_intake(a)
    alerts.append_alerts(kept, str(tmp_path / "alerts"))
    alerts.append_alerts(kept, str(tmp_path / "alerts"))
    assert spark.read.parquet(str(tmp_path / "alerts")).count() == kept.count()
    out = alerts.notification_outbox(alerts.route_alerts(a), a)
    alerts.write_outbox(out, a, str(tmp_path / "outbox"))
    alerts.write_outbox(out, a, str(tmp_path / "outbox"))
    assert spark.read.parquet(str(tmp_path / "outbox")).count() == out.count()


def test_day_partitions_are_pruned(spark, small, tmp_path):
    from pulsegrid.operators import metrics
    from tests.compare import rows_of_spark

    valid, _ = ingest.ingest_metrics(read_table(spark, small, "metric_samples"))
    path = str(tmp_path / "by_day")
    ingest.append_samples(valid, path)
    stored = spark.read.parquet(path)
    out = metrics.metrics_summary(stored)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    want = metrics.metrics_summary(stored.drop("day"))
    assert sorted(rows_of_spark(out)) == sorted(rows_of_spark(want))
