"""The command-line runner and the as_of keyword of table-level reports."""

import datetime as dt

from pulsegrid.__main__ import main, reports
from pulsegrid.operators import metrics
from pulsegrid.sources.tables import read_table
from tests.compare import rows_of_spark


def test_reports_take_as_of(spark, small):
    at = dt.datetime(2024, 3, 20)
    got = metrics.metrics_summary_report(spark, small, as_of=at)
    want = metrics.metrics_summary(read_table(spark, small, "metric_samples"), as_of=at)
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(want))
    assert sorted(rows_of_spark(got)) != sorted(rows_of_spark(metrics.metrics_summary_report(spark, small)))


def test_runner_writes_reports(spark, small, tmp_path, capsys):
    assert "metrics_summary" in reports() and "rate_limit_decisions" in reports()
    assert main(["--list"]) == 0
    out = tmp_path / "reports"
    assert main(["--tables", small, "--out", str(out), "--as-of", "2024-03-20T00:00:00", "hourly_rollup", "security_stats"]) == 0
    assert spark.read.parquet(str(out / "hourly_rollup")).count() > 0
    assert (out / "security_stats").exists()
