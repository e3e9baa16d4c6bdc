"""Gauges of job logs and exported samples on made-up rows."""

import datetime as dt

from pulsegrid.operators import ingest, logs


def test_last_reported_gauges(spark):
    at = lambda m: dt.datetime(2024, 3, 31, 10, m)
    lines = [
        "processing 12 countries with 4 parallel threads", "30 users processed, 70 pending", "progress 30 percent complete",
        "completed successfully in 9 seconds", "100 users processed, 0 pending", "failed to refresh mart: disk full",
    ]
    rows = [("datamart/a.log", i, at(i), t) for i, t in enumerate(lines)] + [("etl/b.log", 1, at(1), lines[0]), ("export/c.log", 1, at(1), "exportCSV started")]
    got = {r.file: r for r in logs.log_gauges(spark.createDataFrame(rows, "file string, line_no bigint, ts timestamp, line string")).collect()}
    assert set(got) == {"datamart/a.log", "export/c.log"}
    a, c = got["datamart/a.log"], got["export/c.log"]
    assert (a.countries, a.parallelism, a.users_processed, a.users_pending, a.progress_pct, a.records, a.last_update) == (12, 4, 100, 0, 30, None, at(3))
    assert tuple(c)[1:] == (None,) * 7


def test_export_keeps_every_sample(spark, tmp_path):
    rows = [(c, "m", float(i), None, dt.datetime(2024, 3, 31, 10, i), f"{c}{i}") for c in ("api", "wms") for i in range(40)]
    samples = spark.createDataFrame(rows, "component string, metric_name string, metric_value double, labels string, ts timestamp, id string")
    ingest.write_export(ingest.export_metrics(samples), str(tmp_path))
    ids = sorted(r[-1] for r in rows)
    assert sorted(r.id for r in spark.read.json(f"{tmp_path}/json").collect()) == ids
    assert sorted(r.id for r in spark.read.option("header", True).csv(f"{tmp_path}/csv").collect()) == ids
