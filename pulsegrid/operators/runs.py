"""Job-run history: summaries, last success, failures, cadence and recovery.

Input is ``(run_id, job_name, execution_time, status, duration_seconds,
records_processed, error_message)``.  Statuses are trimmed and lower-cased:
``success`` is a success, ``failed`` and ``error`` are failures, ``running`` is
running, and anything else only counts in totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.expr import (
    DEFAULT_AS_OF,
    MICROS,
    hour_floor,
    pct,
    status_kind,
    trailing,
    ts_lit,
    whole_seconds,
)
from pulsegrid.functions.ordered import next_after, previous_value
from pulsegrid.functions.quantiles import exact_percentiles
from pulsegrid.sources.tables import read_table, table_job
from pulsegrid.functions.sqlref import normalise_module

HOUR = 3600
DAY = 86400
WEEK = 7 * DAY
MONTH = 30 * DAY

W30 = "execution_time > TIMESTAMPTZ '2024-03-02 00:00:00+00' AND execution_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00'"
W7 = "execution_time > TIMESTAMPTZ '2024-03-25 00:00:00+00' AND execution_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00'"
W1 = "execution_time > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND execution_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00'"
KIND = ("CASE WHEN lower(trim(status)) = 'success' THEN 'success' "
        "WHEN lower(trim(status)) IN ('failed', 'error') THEN 'failure' "
        "WHEN lower(trim(status)) = 'running' THEN 'running' ELSE 'other' END")


def classify(runs: DataFrame) -> DataFrame:
    return runs.withColumn("kind", status_kind("status"))


def _in(runs: DataFrame, as_of: dt.datetime, window: int | None) -> DataFrame:
    r = classify(runs)
    return r if window is None else r.where(trailing("execution_time", as_of, window))


def run_summary(runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = MONTH) -> DataFrame:
    """Runs, successes, failures and duration statistics per UTC day."""
    d = F.col("duration_seconds")
    return (
        _in(runs, as_of, window)
        .groupBy(F.to_date("execution_time").alias("day"))
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("kind") == "success").alias("successes"),
            F.count_if(F.col("kind") == "failure").alias("failures"),
            F.avg(d.cast("double")).alias("avg_duration"),
            F.min(d).alias("min_duration"),
            F.max(d).alias("max_duration"),
        )
    )


RUN_SUMMARY_SQL = f"""
SELECT execution_time::DATE AS day, count(*) AS runs, count(*) FILTER (WHERE {KIND} = 'success') AS successes,
       count(*) FILTER (WHERE {KIND} = 'failure') AS failures, avg(duration_seconds::DOUBLE) AS avg_duration,
       min(duration_seconds) AS min_duration, max(duration_seconds) AS max_duration
FROM job_runs WHERE {W30} GROUP BY 1
"""


def last_success(runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, stale: int = 3600, critical: int = 7200) -> DataFrame:
    """Last success per job, its duration, age and overdue status (severest band first)."""
    s = classify(runs).where(F.col("kind") == "success")
    last = s.groupBy("job_name").agg(
        F.max_by(F.struct("execution_time", "duration_seconds"), F.struct("execution_time", "run_id")).alias("l")
    )
    age = whole_seconds(ts_lit(as_of), F.col("l.execution_time"))
    return last.select(
        "job_name", F.col("l.execution_time").alias("last_success"), F.col("l.duration_seconds").alias("duration_seconds"),
        age.alias("age_seconds"),
    ).withColumn(
        "status",
        F.when(F.col("age_seconds") > critical, "CRITICAL").when(F.col("age_seconds") > stale, "STALE").otherwise("OK"),
    )


LAST_SUCCESS_SQL = f"""
SELECT job_name, max(execution_time) AS last_success, arg_max_null(duration_seconds, (execution_time, run_id)) AS duration_seconds,
       floor(epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch(max(execution_time)))::BIGINT AS age_seconds,
       CASE WHEN age_seconds > 7200 THEN 'CRITICAL' WHEN age_seconds > 3600 THEN 'STALE' ELSE 'OK' END AS status
FROM job_runs WHERE {KIND} = 'success' GROUP BY 1
"""


def recent_failures(runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = DAY) -> DataFrame:
    """Failed runs in the window, newest first."""
    return (
        _in(runs, as_of, window)
        .where(F.col("kind") == "failure")
        .select("run_id", "job_name", "execution_time", "error_message", "duration_seconds", "records_processed")
        .orderBy(F.desc("execution_time"), F.asc("run_id"))
    )


RECENT_FAILURES_SQL = f"""
SELECT run_id, job_name, execution_time, error_message, duration_seconds, records_processed
FROM job_runs WHERE {KIND} = 'failure' AND {W1} ORDER BY execution_time DESC, run_id
"""


def duration_trend(runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = WEEK) -> DataFrame:
    """Hourly duration statistics and mean records of successful runs per job."""
    d = F.col("duration_seconds")
    return (
        _in(runs, as_of, window)
        .where(F.col("kind") == "success")
        .groupBy("job_name", hour_floor("execution_time").alias("hour"))
        .agg(
            F.count("*").alias("runs"),
            F.avg(d.cast("double")).alias("avg_duration"),
            F.min(d).alias("min_duration"),
            F.max(d).alias("max_duration"),
            F.avg(F.col("records_processed").cast("double")).alias("avg_records"),
        )
    )


DURATION_TREND_SQL = f"""
SELECT job_name, date_trunc('hour', execution_time) AS hour, count(*) AS runs, avg(duration_seconds::DOUBLE) AS avg_duration,
       min(duration_seconds) AS min_duration, max(duration_seconds) AS max_duration,
       avg(records_processed::DOUBLE) AS avg_records
FROM job_runs WHERE {KIND} = 'success' AND {W7} GROUP BY 1, 2
"""

SUCCESS_WINDOWS = (("1h", HOUR), ("24h", DAY), ("7d", WEEK))


def success_rates(runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, windows=SUCCESS_WINDOWS) -> DataFrame:
    """Totals and success pct for overlapping windows from one scan; every window gives a row."""
    r = classify(runs)
    longest = max(w for _, w in windows)
    r = r.where(trailing("execution_time", as_of, longest))
    aggs = []
    for name, w in windows:
        inside = trailing("execution_time", as_of, w)
        aggs += [F.count_if(inside).alias(f"t_{name}"), F.count_if(inside & (F.col("kind") == "success")).alias(f"s_{name}")]
    wide = r.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("window"), F.col(f"t_{name}").alias("total"), F.col(f"s_{name}").alias("successes"))
        for name, _ in windows
    ])
    return wide.select(F.inline(rows)).withColumn("success_pct", pct(F.col("successes"), F.col("total")))


SUCCESS_RATES_SQL = f"""
SELECT w AS "window", count(r.run_id) AS total, count(r.run_id) FILTER (WHERE {KIND} = 'success') AS successes,
       round(100.0 * successes / nullif(total, 0), 2) AS success_pct
FROM (VALUES ('1h', INTERVAL 1 HOUR), ('24h', INTERVAL 24 HOUR), ('7d', INTERVAL 7 DAY)) v(w, len)
LEFT JOIN job_runs r ON r.execution_time > TIMESTAMPTZ '2024-04-01 00:00:00+00' - v.len
                    AND r.execution_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY w
"""


def runs_by_status(runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = WEEK) -> DataFrame:
    """Per job and normalised status: count, avg and max duration, last run."""
    d = F.col("duration_seconds")
    return (
        runs.where(trailing("execution_time", as_of, window))
        .groupBy("job_name", F.lower(F.trim("status")).alias("status"))
        .agg(
            F.count("*").alias("runs"),
            F.avg(d.cast("double")).alias("avg_duration"),
            F.max(d).alias("max_duration"),
            F.max("execution_time").alias("last_run"),
        )
    )


RUNS_BY_STATUS_SQL = f"""
SELECT job_name, lower(trim(status)) AS status, count(*) AS runs, avg(duration_seconds::DOUBLE) AS avg_duration,
       max(duration_seconds) AS max_duration, max(execution_time) AS last_run
FROM job_runs WHERE {W7} GROUP BY 1, 2
"""


def running_jobs(runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, limit: int = 3600) -> DataFrame:
    """Runs still running at ``as_of`` with elapsed seconds and a long-running flag."""
    el = whole_seconds(ts_lit(as_of), F.col("execution_time"))
    return (
        classify(runs)
        .where((F.col("kind") == "running") & (F.col("execution_time") <= ts_lit(as_of)))
        .select("run_id", "job_name", "execution_time", el.alias("elapsed_seconds"))
        .withColumn("long_running", F.col("elapsed_seconds") > limit)
    )


RUNNING_JOBS_SQL = f"""
SELECT run_id, job_name, execution_time,
       floor(epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch(execution_time))::BIGINT AS elapsed_seconds,
       elapsed_seconds > 3600 AS long_running
FROM job_runs WHERE {KIND} = 'running' AND execution_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""


def run_throughput(runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = WEEK) -> DataFrame:
    """Records per second of each run with a record count; null for zero or missing duration."""
    d = F.col("duration_seconds")
    return (
        runs.where(trailing("execution_time", as_of, window) & F.col("records_processed").isNotNull())
        .select(
            "run_id", "job_name", "records_processed", "duration_seconds",
            F.when(d != 0, F.col("records_processed").cast("double") / d.cast("double")).alias("records_per_second"),
        )
    )


RUN_THROUGHPUT_SQL = f"""
SELECT run_id, job_name, records_processed, duration_seconds,
       CASE WHEN duration_seconds != 0 THEN records_processed::DOUBLE / duration_seconds END AS records_per_second
FROM job_runs WHERE {W7} AND records_processed IS NOT NULL
"""


def missing_runs(runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, job: str = "etl_incremental",
                 every: int = HOUR, window: int = WEEK) -> DataFrame:
    """Expected slots (both ends included) whose clock hour has no successful run."""
    spark = runs.sparkSession
    n = window // every
    slots = spark.range(n + 1).select(
        (ts_lit(as_of - dt.timedelta(seconds=window)) + F.make_dt_interval(secs=F.col("id") * every)).alias("slot")
    )
    ok = (
        classify(runs)
        .where((F.col("job_name") == job) & (F.col("kind") == "success"))
        .select(hour_floor("execution_time").alias("slot"))
        .distinct()
    )
    missing = slots.join(ok, "slot", "left_anti")
    return missing.select("slot", F.floor(whole_seconds(ts_lit(as_of), F.col("slot")) / 3600).cast("long").alias("hours_ago"))


MISSING_RUNS_SQL = f"""
SELECT slot, (floor(epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch(slot)) / 3600)::BIGINT AS hours_ago
FROM (SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-25 00:00:00+00', TIMESTAMPTZ '2024-04-01 00:00:00+00', INTERVAL 1 HOUR)) AS slot) s
WHERE NOT EXISTS (SELECT 1 FROM job_runs r WHERE r.job_name = 'etl_incremental' AND {KIND} = 'success'
                  AND r.execution_time >= s.slot AND r.execution_time < s.slot + INTERVAL 1 HOUR)
"""


def run_cadence(runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, expected: int = 900) -> DataFrame:
    """Gaps between consecutive successes per job, deviation from the expected gap, silence flag.

    Consecutive pairs are found per (job, day), with the last success of the
    previous day carried in from a per-day summary, so a dominant job is spread
    over as many tasks as it has days.
    """
    s = classify(runs).where(F.col("kind") == "success").select("job_name", "execution_time", "run_id")
    g = previous_value(s, ["job_name"], ["execution_time", "run_id"], "execution_time", F.to_date("execution_time"), "prev")
    g = g.withColumn("gap", (F.unix_micros("execution_time") - F.unix_micros("prev")) / 1e6)
    agg = g.groupBy("job_name").agg(
        F.count("*").alias("n"), F.avg("gap").alias("avg_gap"), F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"), F.max("execution_time").alias("last"),
    ).where(F.col("n") >= 2)
    dev = ((F.col("avg_gap") - expected) * 100.0 / expected).cast("long")
    silent = (F.unix_micros(ts_lit(as_of)) - F.unix_micros("last")) > 2 * expected * 1_000_000
    return agg.select("job_name", "avg_gap", "min_gap", "max_gap", dev.alias("deviation_pct"), silent.alias("silent"))


RUN_CADENCE_SQL = f"""
WITH s AS (SELECT job_name, execution_time,
                  (epoch_us(execution_time) - epoch_us(lag(execution_time) OVER (PARTITION BY job_name ORDER BY execution_time, run_id))) / 1e6 AS gap
           FROM job_runs WHERE {KIND} = 'success')
SELECT job_name, avg(gap) AS avg_gap, min(gap) AS min_gap, max(gap) AS max_gap,
       trunc(100.0 * (avg(gap) - 900) / 900)::BIGINT AS deviation_pct,
       (epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(max(execution_time))) / 1e6 > 1800 AS silent
FROM s GROUP BY 1 HAVING count(*) >= 2
"""


def error_summary(runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = MONTH) -> DataFrame:
    """Failures, distinct messages and duration range per UTC day."""
    d = F.col("duration_seconds")
    return (
        _in(runs, as_of, window)
        .where(F.col("kind") == "failure")
        .groupBy(F.to_date("execution_time").alias("day"))
        .agg(
            F.count("*").alias("failures"),
            F.countDistinct("error_message").alias("distinct_messages"),
            F.min(d).alias("min_duration"),
            F.max(d).alias("max_duration"),
        )
    )


ERROR_SUMMARY_SQL = f"""
SELECT execution_time::DATE AS day, count(*) AS failures, count(DISTINCT error_message) AS distinct_messages,
       min(duration_seconds) AS min_duration, max(duration_seconds) AS max_duration
FROM job_runs WHERE {KIND} = 'failure' AND {W30} GROUP BY 1
"""


def top_run_errors(runs: DataFrame, k: int = 10, prefix: int = 50) -> DataFrame:
    """Most frequent failure messages by their first characters."""
    d = F.col("duration_seconds")
    agg = (
        classify(runs)
        .where((F.col("kind") == "failure") & F.col("error_message").isNotNull())
        .groupBy(F.substring("error_message", 1, prefix).alias("prefix"))
        .agg(
            F.count("*").alias("failures"),
            F.max("execution_time").alias("last_seen"),
            F.avg(d.cast("double")).alias("avg_duration"),
            F.max(d).alias("max_duration"),
            F.sum("records_processed").alias("records"),
        )
    )
    return agg.orderBy(F.desc("failures"), F.asc("prefix")).limit(k)


TOP_RUN_ERRORS_SQL = f"""
SELECT left(error_message, 50) AS prefix, count(*) AS failures, max(execution_time) AS last_seen,
       avg(duration_seconds::DOUBLE) AS avg_duration, max(duration_seconds) AS max_duration,
       sum(records_processed)::BIGINT AS records
FROM job_runs WHERE {KIND} = 'failure' AND error_message IS NOT NULL
GROUP BY 1 ORDER BY failures DESC, prefix LIMIT 10
"""


def failure_rate_by_hour(runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = WEEK) -> DataFrame:
    """Successes, failures and failure pct per UTC hour of day."""
    agg = (
        _in(runs, as_of, window)
        .where(F.col("kind").isin("success", "failure"))
        .groupBy(F.hour("execution_time").alias("hour_of_day"))
        .agg(F.count_if(F.col("kind") == "success").alias("successes"), F.count_if(F.col("kind") == "failure").alias("failures"))
    )
    return agg.withColumn("failure_pct", pct(F.col("failures"), F.col("successes") + F.col("failures")))


FAILURE_RATE_BY_HOUR_SQL = f"""
SELECT hour(execution_time)::INTEGER AS hour_of_day, count(*) FILTER (WHERE {KIND} = 'success') AS successes,
       count(*) FILTER (WHERE {KIND} = 'failure') AS failures,
       round(100.0 * failures / (successes + failures), 2) AS failure_pct
FROM job_runs WHERE {KIND} IN ('success', 'failure') AND {W7} GROUP BY 1
"""


def recovery_times(runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = MONTH) -> DataFrame:
    """Each failure in the window with the same job's next success (strictly later) and the seconds between.

    A forward as-of match per (job, day): the minimum over a range frame that
    starts one microsecond after the row (successes at the same instant do not
    count), else the first success of a later day from a per-day summary.
    """
    r = classify(runs).where(F.col("kind").isin("success", "failure"))
    r = next_after(r, ["job_name"], "execution_time", F.col("kind") == "success", F.struct("execution_time", "run_id"),
                   F.to_date("execution_time"), "nxt")
    f = r.where((F.col("kind") == "failure") & trailing("execution_time", as_of, window))
    rec = F.col("nxt.execution_time")
    return f.select(
        "run_id", "job_name", F.col("execution_time").alias("failed_at"), rec.alias("recovered_at"),
        whole_seconds(rec, F.col("execution_time")).alias("seconds"),
    )


RECOVERY_TIMES_SQL = f"""
SELECT f.run_id, f.job_name, f.execution_time AS failed_at, min(s.execution_time) AS recovered_at,
       floor(epoch(min(s.execution_time)) - epoch(f.execution_time))::BIGINT AS seconds
FROM job_runs f LEFT JOIN job_runs s
  ON s.job_name = f.job_name AND lower(trim(s.status)) = 'success' AND s.execution_time > f.execution_time
WHERE lower(trim(f.status)) IN ('failed', 'error')
  AND f.execution_time > TIMESTAMPTZ '2024-03-02 00:00:00+00' AND f.execution_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY 1, 2, 3
"""


def run_activity_summary(runs: DataFrame) -> DataFrame:
    """Runs, distinct jobs, active days and first/last run, per load mode and overall.

    Runs on the last UTC date with runs are the incremental load; earlier runs
    the initial load.  Runs are first reduced to one row per day and job, so
    the last-day lookup runs over that small table.
    """
    daily = runs.groupBy(F.to_date("execution_time").alias("day"), "job_name").agg(
        F.count("*").alias("rows"), F.min("execution_time").alias("first_at"), F.max("execution_time").alias("last_at")
    )
    daily = daily.withColumn("last_day", F.max("day").over(Window.partitionBy()))
    mode = F.when(F.col("day") == F.col("last_day"), "incremental").otherwise("initial")
    tagged = daily.withColumn("mode", F.explode(F.array(mode, F.lit("all"))))
    return tagged.groupBy("mode").agg(
        F.sum("rows").alias("rows"),
        F.countDistinct("job_name").alias("jobs"),
        F.countDistinct("day").alias("active_days"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


RUN_ACTIVITY_SUMMARY_SQL = """
WITH r AS (SELECT *, CASE WHEN execution_time::DATE = (SELECT max(execution_time::DATE) FROM job_runs)
                          THEN 'incremental' ELSE 'initial' END AS m FROM job_runs),
t AS (SELECT m AS mode, * FROM r UNION ALL SELECT 'all' AS mode, * FROM r)
SELECT mode, count(*) AS rows, count(DISTINCT job_name) AS jobs, count(DISTINCT execution_time::DATE) AS active_days,
       min(execution_time) AS first_at, max(execution_time) AS last_at
FROM t GROUP BY mode
"""


def run_throughput_span(runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Successful runs per second over first-to-last and first-to-as_of, and hours covered."""
    s = classify(runs).where((F.col("kind") == "success") & (F.col("execution_time") <= ts_lit(as_of)))
    a = s.groupBy("job_name").agg(F.count("*").alias("runs"), F.min("execution_time").alias("f"), F.max("execution_time").alias("l"))
    span_last = (F.unix_micros("l") - F.unix_micros("f")) / 1e6
    span_asof = (F.unix_micros(ts_lit(as_of)) - F.unix_micros("f")) / 1e6
    return a.select(
        "job_name", "runs",
        F.when(span_last != 0, F.col("runs") / span_last).otherwise(0.0).alias("rate_last"),
        F.when(span_asof != 0, F.col("runs") / span_asof).otherwise(0.0).alias("rate_asof"),
        (span_last / 3600.0).alias("hours_covered"),
    )


RUN_THROUGHPUT_SPAN_SQL = """
WITH a AS (SELECT job_name, count(*) AS runs, epoch(max(execution_time)) - epoch(min(execution_time)) AS sl,
                  epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch(min(execution_time)) AS sa
           FROM job_runs WHERE lower(trim(status)) = 'success' AND execution_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
           GROUP BY 1)
SELECT job_name, runs, CASE WHEN sl != 0 THEN runs / sl ELSE 0.0 END AS rate_last,
       CASE WHEN sa != 0 THEN runs / sa ELSE 0.0 END AS rate_asof, sl / 3600.0 AS hours_covered
FROM a
"""


def _job(fn):
    return table_job(fn, ['job_runs'])


run_summary_report = _job(run_summary)
last_success_report = _job(last_success)
recent_failures_report = _job(recent_failures)
duration_trend_report = _job(duration_trend)
success_rates_report = _job(success_rates)
runs_by_status_report = _job(runs_by_status)
running_jobs_report = _job(running_jobs)
run_throughput_report = _job(run_throughput)
missing_runs_report = _job(missing_runs)
run_cadence_report = _job(run_cadence)
error_summary_report = _job(error_summary)
top_run_errors_report = _job(top_run_errors)
failure_rate_by_hour_report = _job(failure_rate_by_hour)
recovery_times_report = _job(recovery_times)
run_activity_summary_report = _job(run_activity_summary)
run_throughput_span_report = _job(run_throughput_span)


LOADS = {
    "facts": ("etl_incremental", "etl_full_load"),
    "datamart_countries": ("datamart_countries",),
    "datamart_users": ("datamart_users",),
    "datamart_global": ("datamart_global",),
}


def warehouse_freshness(job_runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Age and freshness band of the facts and of each mart, from their last successful load, and of the marts together.

    The facts are due every hour, the marts every day.  One conditional aggregate
    over the runs gives every last load; each object has its row even without one.
    """
    job, at = F.col("job_name"), F.col("execution_time")
    runs = job_runs.where((status_kind("status") == "success") & (at <= ts_lit(as_of)) & job.isin([j for js in LOADS.values() for j in js]))
    last = runs.agg(*[F.max(F.when(job.isin(*jobs), at)).alias(name) for name, jobs in LOADS.items()])
    rows = last.select(F.inline(F.array(*[F.struct(F.lit(n).alias("object"), F.col(n).alias("last_update")) for n in LOADS])))
    age, facts = F.col("age_seconds"), F.col("object") == "facts"
    band = (F.when(age.isNull(), None)
            .when(facts, F.when(age > 7200, "STALE").when(age > 3600, "WARNING").otherwise("FRESH"))
            .when(age > 90000, "GAP").when(age > 86400, "OBSOLETE").otherwise("FRESH"))
    rows = rows.withColumn("age_seconds", whole_seconds(ts_lit(as_of), F.col("last_update"))).withColumn("band", band)
    marts = rows.where(~facts).agg(
        F.max("age_seconds").alias("age_seconds"), F.avg("age_seconds").alias("mean_age_seconds"),
        F.count_if(F.col("band").isin("GAP", "OBSOLETE")).alias("stale"))
    return rows.unionByName(marts.withColumn("object", F.lit("marts")), allowMissingColumns=True).select(
        "object", "last_update", "age_seconds", "band", "mean_age_seconds", "stale")


WAREHOUSE_FRESHNESS_SQL = """
WITH o(object, job) AS (VALUES ('facts', 'etl_incremental'), ('facts', 'etl_full_load'), ('datamart_countries', 'datamart_countries'),
                               ('datamart_users', 'datamart_users'), ('datamart_global', 'datamart_global')),
l AS (SELECT object, max(execution_time) AS last_update
      FROM o LEFT JOIN job_runs r ON r.job_name = o.job AND lower(trim(r.status)) = 'success'
                                 AND r.execution_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY 1),
g AS (SELECT *, floor(epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch(last_update))::BIGINT AS age FROM l),
b AS (SELECT *, CASE WHEN age IS NULL THEN NULL
                     WHEN object = 'facts' THEN CASE WHEN age > 7200 THEN 'STALE' WHEN age > 3600 THEN 'WARNING' ELSE 'FRESH' END
                     WHEN age > 90000 THEN 'GAP' WHEN age > 86400 THEN 'OBSOLETE' ELSE 'FRESH' END AS band FROM g)
SELECT object, last_update, age AS age_seconds, band, NULL::DOUBLE AS mean_age_seconds, NULL::BIGINT AS stale FROM b
UNION ALL
SELECT 'marts', NULL, max(age), NULL, avg(age), count(*) FILTER (WHERE band IN ('GAP', 'OBSOLETE')) FROM b WHERE object != 'facts'
"""


warehouse_freshness_report = table_job(warehouse_freshness, ["job_runs"])


LAG_STEPS = (("process_api_notes",), ("etl_incremental", "etl_full_load"), ("datamart_countries",))


def note_to_mart_lag(notes: DataFrame, job_runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                     steps: tuple[tuple[str, ...], ...] = LAG_STEPS) -> DataFrame:
    """How long notes take from creation into the database, the facts and the country mart, per day of creation.

    Each step is the first successful run of its jobs after the step before it.  The runs are chained once, from the
    last step back, so a note only looks up the run that loaded it.  Notes older than the first load are left out.
    """
    runs = classify(job_runs).where((F.col("kind") == "success") & (F.col("execution_time") <= ts_lit(as_of)))
    step = F.coalesce(*[F.when(F.col("job_name").isin(*names), i) for i, names in enumerate(steps)])
    runs = runs.select(F.lit(1).alias("k"), F.col("execution_time").alias("ts"), step.alias("step")).where("step IS NOT NULL").distinct()
    day = F.to_date("ts")
    runs = next_after(runs, ["k"], "ts", F.col("step") == 2, F.col("ts"), day, "mart_at")
    runs = next_after(runs, ["k"], "ts", F.col("step") == 1, F.struct("ts", "mart_at"), day, "facts")
    loads = runs.where("step = 0").select("k", "ts", F.struct(F.col("ts").alias("at"), F.col("facts.ts").alias("facts_at"), "facts.mart_at").alias("load"))
    first = loads.agg(F.min("ts")).first()[0]
    created = notes.where(F.col("created_at").between(F.lit(first).cast("timestamp"), ts_lit(as_of))).select(F.lit(1).alias("k"), F.col("created_at").alias("ts"))
    n = next_after(created.unionByName(loads, allowMissingColumns=True), ["k"], "ts", F.col("load").isNotNull(), F.col("load"), F.date_trunc("hour", "ts"), "seen")
    n = n.where("load IS NULL").select(day.alias("day"), "ts", "seen.*")
    took = lambda a, b: F.unix_micros(b) - F.unix_micros(a)
    mean = lambda a, b: F.sum(took(a, b)) / F.count(took(a, b)) / MICROS  # whole microseconds add up exactly
    total = took("ts", "mart_at") / MICROS
    means = n.groupBy("day").agg(
        F.count(F.lit(1)).alias("notes"), F.count("mart_at").alias("visible"), mean("ts", "at").alias("load_seconds"),
        mean("at", "facts_at").alias("facts_seconds"), mean("facts_at", "mart_at").alias("mart_seconds"))
    return means.join(exact_percentiles(n, ["day"], total, (0.95,), ["total_p95"]), "day", "left")


NOTE_TO_MART_LAG_SQL = """
WITH r AS (SELECT DISTINCT job_name, execution_time AS done_at FROM job_runs
           WHERE lower(trim(status)) = 'success' AND execution_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
l AS (SELECT done_at FROM r WHERE job_name = 'process_api_notes'),
f AS (SELECT DISTINCT done_at FROM r WHERE job_name IN ('etl_incremental', 'etl_full_load')),
m AS (SELECT done_at FROM r WHERE job_name = 'datamart_countries'),
n AS (SELECT created_at::DATE AS day, created_at AS c FROM notes
      WHERE created_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND created_at >= (SELECT min(done_at) FROM l)),
a AS (SELECT n.*, l.done_at AS l FROM n ASOF LEFT JOIN l ON n.c < l.done_at),
b AS (SELECT a.*, f.done_at AS f FROM a ASOF LEFT JOIN f ON a.l < f.done_at),
c AS (SELECT b.*, m.done_at AS m FROM b ASOF LEFT JOIN m ON b.f < m.done_at)
SELECT day, count(*) AS notes, count(m) AS visible, sum(epoch_us(l) - epoch_us(c))::DOUBLE / count(l) / 1e6 AS load_seconds,
       sum(epoch_us(f) - epoch_us(l))::DOUBLE / count(f) / 1e6 AS facts_seconds, sum(epoch_us(m) - epoch_us(f))::DOUBLE / count(m) / 1e6 AS mart_seconds,
       quantile_cont((epoch_us(m) - epoch_us(c)) / 1e6, 0.95) AS total_p95
FROM c GROUP BY 1
"""


note_to_mart_lag_report = table_job(note_to_mart_lag, ["notes", "job_runs"])


normalise_module(globals())
