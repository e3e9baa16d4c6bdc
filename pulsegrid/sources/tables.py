"""Typed scans of the monitoring tables.

Each table is read with an explicit schema, so that nothing is inferred and a
projection reaches the Parquet scan as a pruned ``ReadSchema``.
"""

from __future__ import annotations

import datetime as dt
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "api_requests": (
        "id string, event_type string, ip_address string, endpoint string, user_agent string, "
        "api_key string, http_status int, request_count int, ts timestamp"
    ),
    "metric_samples": (
        "id string, component string, metric_name string, metric_value decimal(24,6), "
        "metric_unit string, ts timestamp, labels string"
    ),
    "alerts": (
        "id string, component string, alert_level string, alert_type string, message string, "
        "status string, created_at timestamp, resolved_at timestamp, metadata map<string,string>"
    ),
    "alert_actions": "alert_id string, action string, actor string, ts timestamp",
    "ip_list_actions": (
        "seq bigint, ip_address string, action string, list_type string, reason string, "
        "ts timestamp, expires_at timestamp, actor string"
    ),
    "job_runs": (
        "run_id bigint, job_name string, execution_time timestamp, status string, "
        "duration_seconds int, records_processed bigint, error_message string"
    ),
    "log_lines": "file string, line_no bigint, line string",
    "service_logs": "file string, line_no bigint, line string",
    "notes": (
        "id bigint, note_id bigint, created_at timestamp, updated_at timestamp, latitude double, "
        "longitude double, country_id int"
    ),
    "regions": (
        "id int, name string, updated_at timestamp, min_latitude double, max_latitude double, "
        "min_longitude double, max_longitude double, rings array<array<struct<lon:double,lat:double>>>"
    ),
    "table_stats": (
        "instance string, snapshot_ts timestamp, schemaname string, tablename string, "
        "total_bytes bigint, heap_bytes bigint, n_live_tup bigint, n_dead_tup bigint, "
        "seq_scan bigint, idx_scan bigint, last_vacuum timestamp, last_analyze timestamp"
    ),
    "statement_stats": (
        "instance string, snapshot_ts timestamp, query string, calls bigint, "
        "total_exec_time double, mean_exec_time double, max_exec_time double, "
        "shared_blks_hit bigint, shared_blks_read bigint"
    ),
    "db_snapshots": (
        "instance string, snapshot_ts timestamp, max_connections int, commits bigint, rollbacks bigint, deadlocks bigint, "
        "blks_hit bigint, blks_read bigint, "
        "sessions array<struct<pid:bigint,usename:string,application_name:string,state:string,wait_event_type:string,"
        "backend_start:timestamp,query_start:timestamp,query:string>>, "
        "locks array<struct<pid:bigint,locktype:string,mode:string,granted:boolean,database:string,relation:string,page:bigint,"
        "tuple:bigint,virtualxid:string,transactionid:bigint,classid:bigint,objid:bigint,objsubid:bigint>>, "
        "indexes array<struct<schemaname:string,tablename:string,indexname:string,idx_scan:bigint,size_bytes:bigint>>"
    ),
    "host_samples": (
        "host string, round_ts timestamp, cores int, cpu_idle_percent array<double>, mem_total_kb bigint, mem_used_kb bigint, "
        "swap_total_kb bigint, swap_used_kb bigint, load_1m double, sectors_read bigint, sectors_written bigint, "
        "interfaces array<struct<name:string,rx_bytes:bigint,tx_bytes:bigint>>, "
        "processes array<struct<pid:bigint,command:string,cpu_percent:double,rss_kb:bigint>>, "
        "probes array<struct<component:string,http_status:int,body:string,reachable:boolean,elapsed_ms:bigint>>"
    ),
    "stored_files": "path string, file_set string, modified_at timestamp, readable boolean, content binary",
    "ip_ranges": "first_ip bigint, last_ip bigint, country_code string",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC: every bucket in the reports is a UTC clock bucket."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the session's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan ``{base}/{name}.parquet`` with the table's declared schema."""
    prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, base).alerts``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = prepare(spark)
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def table_job(fn: Callable[..., DataFrame], tables: list[str], adapt: Callable[[DataFrame], DataFrame] | None = None):
    """A report over the tables of one folder: ``run(spark, base, as_of=None)``.

    The tables are read in order (the first one through ``adapt`` when given)
    and passed to ``fn``; ``as_of`` is passed on when given and ``fn`` takes it.
    """
    takes_as_of = "as_of" in inspect.signature(fn).parameters

    def run(spark: SparkSession, base: str, as_of: dt.datetime | None = None) -> DataFrame:
        dfs = [read_table(spark, base, t) for t in tables]
        if adapt is not None:
            dfs[0] = adapt(dfs[0])
        if as_of is not None and takes_as_of:
            return fn(*dfs, as_of=as_of)
        return fn(*dfs)

    run.__name__ = fn.__name__ + "_report"
    run.__doc__ = fn.__doc__
    return run
