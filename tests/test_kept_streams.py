"""Streams that keep tables: results equal the batch operators over all rows, whatever the order of arrival, and nothing is told twice."""

import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulsegrid.operators import alerts, health, incidents, metrics
from pulsegrid.sources.tables import SCHEMAS, read_table
from pulsegrid.streaming import kept
from tests.compare import rows_of_spark

T0 = dt.datetime(2024, 3, 1)


def same(a, b):
    assert sorted(map(repr, rows_of_spark(a))) == sorted(map(repr, rows_of_spark(b)))


@pytest.fixture()
def arriving(tmp_path):
    """Puts a share of a table's rows, shuffled, into the folder that the stream reads."""

    def place(source, name, share, shares):
        t = pq.read_table(os.path.join(source, f"{name}.parquet"))
        rows = list(range(t.num_rows))
        random.Random(7).shuffle(rows)
        os.makedirs(tmp_path / f"{name}.parquet", exist_ok=True)
        pq.write_table(t.take(rows[share::shares]), tmp_path / f"{name}.parquet" / f"{share}.parquet")
        return str(tmp_path)

    return place


def test_silence_is_told_once(spark, tmp_path):
    """The map service falls silent at 03:10; the API keeps the clock running, and one of its samples comes late."""
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    row = lambda i, c, h, v=1, m="load": (f"{i}", c, m, Decimal(v), None, at(h), None)
    batches = [
        [row(1, "wms", 0.5), row(2, "wms", 1.5), row(3, "wms", 3.1), row(4, "api", 0.2), row(5, "api", 2.5, 1, "error_count")],
        [row(6, "api", 4.5, 0, "error_count"), row(7, "api", 5.5)],
        [row(8, "api", 7.9), row(9, "wms", 1.9, 0, "availability"), row(1, "wms", 0.5)],
    ]
    base, work = str(tmp_path / "in"), str(tmp_path / "work")
    for b in batches:
        spark.createDataFrame(b, SCHEMAS["metric_samples"]).coalesce(1).write.mode("append").parquet(f"{base}/metric_samples.parquet")
        kept.stream_component_health(spark, base, work)
        kept.stream_component_health(spark, base, work)  # nothing new
    end = at(10)
    for _ in range(2):
        got = kept.component_health_result(spark, work, end=end)
        want = health.health_timeline(read_table(spark, base, "metric_samples"), at(1), end)
        same(got, want.select("component", F.col("as_of").alias("as_of_hour"), "status"))
    told = spark.read.parquet(f"{work}/health_changes").where("component = 'wms'").orderBy("as_of_hour", "status").collect()
    assert [(r.as_of_hour.hour, r.status) for r in told if r.status == "unknown"] == [(3, "unknown"), (5, "unknown")]
    assert (2, "down") in {(r.as_of_hour.hour, r.status) for r in told}  # told when the late sample came


def test_summaries_are_appended_once(spark, small, arriving, tmp_path):
    work = str(tmp_path / "work")
    for i in range(3):
        base = arriving(small, "metric_samples", i, 3)
        # Rows are shuffled over the month, so any of them may still come until all are there.
        kept.stream_dashboard_metrics(spark, base, work, late=dt.timedelta(days=40))
    got = kept.dashboard_metrics_result(spark, work).cache()
    samples = read_table(spark, small, "metric_samples")
    for end in (T0 + dt.timedelta(minutes=15), dt.datetime(2024, 3, 9, 11, 45), dt.datetime(2024, 4, 1)):
        same(got.where(F.col("as_of") == F.lit(end)).drop("as_of"), metrics.metrics_summary(samples, end))
    assert got.count() == got.dropDuplicates(["as_of", "component", "metric_name"]).count()
    assert got.count() == kept.dashboard_metrics_result(spark, work).count()


def test_summaries_close_behind_the_newest_sample(spark, tmp_path):
    base, work = str(tmp_path / "in"), str(tmp_path / "work")
    for hour in (1, 9, 5, 30):  # the third comes four hours late
        row = (f"{hour}", "api", "load", Decimal(hour), None, T0 + dt.timedelta(hours=hour), None)
        spark.createDataFrame([row], SCHEMAS["metric_samples"]).coalesce(1).write.mode("append").parquet(f"{base}/metric_samples.parquet")
        kept.stream_dashboard_metrics(spark, base, work)
    closed = spark.read.parquet(f"{work}/summaries")
    assert closed.agg(F.max("as_of")).first()[0] == T0 + dt.timedelta(hours=24)
    for r in closed.collect():
        hours = [h for h in (1, 9, 5) if T0 + dt.timedelta(hours=h) <= r.as_of]
        assert (r.samples, r.avg_value) == (len(hours), sum(hours) / len(hours))


def test_alert_desk_in_any_order(spark, odd, arriving, tmp_path):
    work = str(tmp_path / "work")
    for i in range(2):
        base = arriving(odd, "alert_actions", i, 2)
        base = arriving(odd, "alerts", 1 - i, 2)
        kept.stream_alert_desk(spark, base, work)
    got = kept.alert_desk_result(spark, work).cache()
    notices = spark.read.parquet(f"{work}/outbox")
    count = notices.count()
    a, actions = read_table(spark, odd, "alerts"), read_table(spark, odd, "alert_actions")
    want = alerts.apply_alert_actions(a, actions).join(alerts.alert_intake(a).select("id"), "id", "left_semi")
    want = want.join(incidents.escalation_rounds(a, actions).drop("alert_level"), "id", "left").na.fill(0, ["level"])
    same(got, want.select(*got.columns))
    assert count == notices.select("id", "level").distinct().count() >= got.agg(F.sum("level")).first()[0] > 0
    kept.alert_desk_result(spark, work)
    assert spark.read.parquet(f"{work}/outbox").count() == count


def test_streams_of_empty_and_growing_tables(spark, small, tmp_path):
    """An empty first file of each table leaves nothing behind; later rows count as ever."""
    base, work = tmp_path / "in", str(tmp_path / "work")
    for name in ("metric_samples", "alerts", "alert_actions"):
        table = pq.read_table(os.path.join(small, f"{name}.parquet"))
        os.makedirs(base / f"{name}.parquet")
        pq.write_table(table.slice(0, 0), base / f"{name}.parquet" / "0.parquet")
    starts = (kept.stream_component_health, kept.stream_dashboard_metrics, kept.stream_alert_desk)
    for start in starts:
        start(spark, str(base), f"{work}/{start.__name__}")
    told = kept.component_health_result(spark, f"{work}/stream_component_health", end=T0 + dt.timedelta(hours=2))
    assert {r.status for r in told.collect()} == {"unknown"} and told.count() == 12
    pq.write_table(pq.read_table(os.path.join(small, "alerts.parquet")), base / "alerts.parquet" / "1.parquet")
    kept.stream_alert_desk(spark, str(base), f"{work}/stream_alert_desk")
    assert kept.alert_desk_result(spark, f"{work}/stream_alert_desk").count() == alerts.alert_intake(read_table(spark, small, "alerts")).count()
