"""Saved SQL reports over registered tables, run for a time range.

A report is Spark SQL text with named parameters (``:start``, ``:end`` and
any others); the tables are registered as temporary views under their names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.sources.tables import read_table
from pulsegrid.functions.sqlref import normalise_module

SAVED_REPORTS = {
    # Alerts raised per component and level in the range, with their first and last time.
    "alert_activity": """
        SELECT component, lower(trim(alert_level)) AS alert_level, count(*) AS alerts,
               min(created_at) AS first_at, max(created_at) AS last_at
        FROM alerts WHERE created_at > :start AND created_at <= :end
        GROUP BY component, lower(trim(alert_level))
    """,
    # Hourly failed runs and their mean duration per job in the range.
    "run_failures": """
        SELECT job_name, date_trunc('hour', execution_time) AS hour, count(*) AS failures,
               avg(duration_seconds) AS avg_duration
        FROM job_runs
        WHERE lower(trim(status)) IN ('failed', 'error') AND execution_time > :start AND execution_time <= :end
        GROUP BY job_name, date_trunc('hour', execution_time)
    """,
}


def run_report(spark: SparkSession, sql: str, tables: dict[str, DataFrame], start: dt.datetime, end: dt.datetime,
               **params) -> DataFrame:
    """Register the tables as views and run ``sql`` with ``start``, ``end`` and extra named parameters."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args={"start": start, "end": end, **params})


def run_report_report(spark: SparkSession, base: str) -> DataFrame:
    """The alert activity report of March 2024."""
    tables = {n: read_table(spark, base, n) for n in ("alerts", "job_runs")}
    return run_report(spark, SAVED_REPORTS["alert_activity"], tables, dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1))


RUN_REPORT_SQL = """
SELECT component, lower(trim(alert_level)) AS alert_level, count(*) AS alerts, min(created_at) AS first_at, max(created_at) AS last_at
FROM alerts WHERE created_at > TIMESTAMPTZ '2024-03-01 00:00:00+00' AND created_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY 1, 2
"""


normalise_module(globals())
