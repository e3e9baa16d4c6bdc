"""File sets, hosts and service probes.

File sets come from the ``binaryFile`` source (path, size, mtime, content);
host and probe samples are collected rows.  Integrity checks that need
decompression or a strict JSON parser run in Python workers over Arrow
batches (``mapInPandas``); everything else is grouped aggregation.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.batches import AUDIT_OUT, audit_batches
from pulsegrid.functions.expr import DEFAULT_AS_OF, ipct, ts_lit, whole_seconds
from pulsegrid.sources.tables import read_table, table_job


def _uri(p: str) -> str:
    return re.sub(r"^file:///", "file:/", p)


def scan_files(spark: SparkSession, path: str, glob: str = "*", content: bool = True) -> DataFrame:
    """File inventory ``(path, modificationTime, length[, content])`` of a folder tree.

    The file source plans no split for a zero-length file, so such files are
    taken from the source's own file listing and added with empty content; an
    audit must see them to fail them.
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(path)
    listed = spark.createDataFrame([(_uri(p),) for p in df.inputFiles()], "path string")
    empty_paths = [r.path for r in listed.join(df.select("path"), "path", "left_anti").collect()]
    if empty_paths:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        rows = []
        for p in empty_paths:
            hp = jvm.org.apache.hadoop.fs.Path(p)
            st = hp.getFileSystem(conf).getFileStatus(hp)
            rows.append((p, dt.datetime.fromtimestamp(st.getModificationTime() / 1000.0, dt.timezone.utc).replace(tzinfo=None),
                         int(st.getLen()), bytearray()))
        extra = spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")
        df = df.unionByName(extra)
    return df if content else df.drop("content")


def file_set(files: DataFrame, root: str) -> DataFrame:
    """Add ``set``: the first folder under ``root`` holding each file, and ``kind``: its extension."""
    rel = F.regexp_replace("path", r"^.*?" + root.rstrip("/").replace(".", r"\.") + "/", "")
    return files.withColumn("rel", rel).withColumn("set", F.regexp_extract("rel", r"^([^/]+)/", 1)).withColumn(
        "kind", F.lower(F.regexp_extract("path", r"\.([A-Za-z0-9]+)$", 1)))


def file_set_freshness(files: DataFrame, by: list[str], as_of: dt.datetime = DEFAULT_AS_OF, max_age: int = 86400) -> DataFrame:
    """Per set: files, bytes, newest file, newest and oldest age and a stale flag."""
    a = files.groupBy(*by).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes"),
        F.max_by("path", "modificationTime").alias("newest_file"), F.max("modificationTime").alias("newest"),
        F.min("modificationTime").alias("oldest"))
    return a.withColumn("newest_age", whole_seconds(ts_lit(as_of), F.col("newest"))).withColumn(
        "oldest_age", whole_seconds(ts_lit(as_of), F.col("oldest"))).withColumn("stale", F.col("newest_age") > max_age)


def stale_files(files: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, max_age: int = 86400, by: tuple[str, ...] = ()) -> DataFrame:
    """Files older than the limit, with whole hours of age and of excess."""
    age = whole_seconds(ts_lit(as_of), F.col("modificationTime"))
    return files.withColumn("age", age).where(F.col("age") > max_age).select(
        *by, "path", "modificationTime", (F.col("age") / 3600).cast("long").alias("age_hours"),
        ((F.col("age") - max_age) / 3600).cast("long").alias("excess_hours"))


def audit_files(files: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, settle_seconds: int = 60) -> DataFrame:
    """Integrity of each file: readable and non-empty; gzip must decompress; JSON must be well formed.

    Files younger than ``settle_seconds`` may still be written and are skipped.
    """
    f = files.select("path", "length", "modificationTime", "content")
    young = F.unix_micros(ts_lit(as_of)) - F.unix_micros("modificationTime") < settle_seconds * 1_000_000
    checked = f.where(~young).mapInPandas(audit_batches, AUDIT_OUT)
    return checked


def audit_summary(audited: DataFrame, by: list[str]) -> DataFrame:
    """Checked and failed files and valid ipct per group."""
    a = audited.groupBy(*by).agg(F.count("*").alias("checked"), F.count_if(~F.col("ok")).alias("failed"))
    return a.withColumn("valid_pct", ipct(F.col("checked") - F.col("failed"), F.col("checked")))


# --------------------------------------------------------------------------- hosts

# Commands of each process family; names that only look alike (postgres_exporter, ETL.sh.bak) belong to none.
FAMILIES = {
    "database": r"^(\S*/)?postgres(:|\s|$)",
    "etl": r"(^|[\s/])ETL\.sh(\s|$)",
    "tiles": r"(^|[\s/])tiles\.py(\s|$)",
    "web": r"^(\S*/)?nginx(:|\s|$)",
}


def host_utilization(samples: DataFrame, families: dict[str, str] = FAMILIES) -> DataFrame:
    """Per host and round: CPU, memory, swap, load, disk and network use, and the totals of each process family.

    CPU is 100 less the mean of the idle readings within 0 to 100; a host is
    overloaded when its load exceeds twice its cores; disk sectors have 512 bytes;
    the loopback interface does not count.  Each row is worked out by itself.
    """
    def total(items: Column, value) -> Column:
        return F.aggregate(items, F.lit(0).cast("double"), lambda acc, x: acc + F.coalesce(value(x).cast("double"), F.lit(0.0)))

    idle = F.filter("cpu_idle_percent", lambda v: v.between(0, 100))
    outside = F.filter("interfaces", lambda i: F.coalesce(i["name"] != "lo", F.lit(True)))
    use = []
    for name, pattern in families.items():
        mine = F.filter("processes", lambda p: p["command"].rlike(pattern))
        use += [F.size(mine).alias(f"{name}_processes"), total(mine, lambda p: p["cpu_percent"]).alias(f"{name}_cpu_percent"),
                total(mine, lambda p: p["rss_kb"]).cast("long").alias(f"{name}_rss_kb")]
    return samples.select(
        "host", "round_ts", (100 - F.try_divide(total(idle, lambda v: v), F.size(idle))).alias("cpu_percent"),
        ipct(F.col("mem_used_kb"), F.col("mem_total_kb")).alias("memory_pct"), ipct(F.col("swap_used_kb"), F.col("swap_total_kb")).alias("swap_pct"),
        "load_1m", (F.col("load_1m") > 2 * F.col("cores")).alias("overloaded"),
        ((F.col("sectors_read") + F.col("sectors_written")) * 512).alias("disk_bytes"),
        total(outside, lambda i: F.coalesce(i["rx_bytes"], F.lit(0)) + F.coalesce(i["tx_bytes"], F.lit(0))).cast("long").alias("net_bytes"), *use)


def process_utilization(processes: DataFrame, families: dict[str, str]) -> DataFrame:
    """Per host, round and process family (first matching command pattern): CPU, memory and count."""
    fam = None
    for name, pattern in families.items():
        c = F.col("command").rlike(pattern)
        fam = F.when(c, F.lit(name)) if fam is None else fam.when(c, F.lit(name))
    p = processes.withColumn("family", fam).where(F.col("family").isNotNull())
    return p.groupBy("host", "round_ts", "family").agg(
        F.sum("cpu_percent").alias("cpu_percent"), F.sum("rss_kb").alias("rss_kb"), F.count("*").alias("processes"))


# --------------------------------------------------------------------------- probes

# Whole words: neither 'lookup' nor 'updated' says that a service is up.
UNHEALTHY = r"(?i)(?<!\p{L})(unhealthy|error|down|fail(ed|ure)?)(?!\p{L})"
HEALTHY = r"(?i)(?<!\p{L})(healthy|ok|up)(?!\p{L})"


def probe_health(probes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Probe results per component and round turned into up/degraded/down with body keyword health.

    Columns in ``by``, such as the probing host, tell rounds apart.

    HTTP 2xx/3xx is up (the API needs 200).  Negative words are tested first as
    whole words, so 'unhealthy' never reads as healthy.  A failing component is
    down when unreachable, degraded when reachable, unknown with no probe.
    """
    st = F.col("http_status")
    up = F.when(F.col("component") == "api", st == 200).otherwise(st.between(200, 399))
    body = F.when(F.col("body").rlike(UNHEALTHY), "unhealthy").when(F.col("body").rlike(HEALTHY), "healthy").otherwise("unknown")
    p = probes.withColumn("up", F.coalesce(up, F.lit(False))).withColumn("body_health", body)
    a = p.groupBy(*by, "component", "round_ts").agg(
        F.count("*").alias("checks"), F.count_if(~F.col("up")).alias("failures"), F.bool_and("up").alias("all_up"),
        F.bool_or(F.col("reachable")).alias("reachable"), F.count_if(F.col("body_health") == "unhealthy").alias("unhealthy_bodies"),
        F.avg("elapsed_ms").alias("avg_elapsed_ms"))
    status = (F.when(F.col("checks") == 0, "unknown").when(F.col("all_up") & (F.col("unhealthy_bodies") == 0), "up")
              .when(F.col("reachable"), "degraded").otherwise("down"))
    return a.withColumn("status", status)


# --------------------------------------------------------------------------- table-level jobs


def stored_file_audit(stored: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per file set: files, bytes, ages, late files and the outcome of the integrity checks.

    Only the workers that check contents receive them; the other figures need sizes and times alone.
    """
    files = stored.select(
        "path", "file_set", F.col("modified_at").alias("modificationTime"), F.coalesce(F.length("content"), F.lit(0)).cast("long").alias("length"),
        F.when(F.col("readable"), F.col("content")).alias("content"))
    fresh = file_set_freshness(files.drop("content"), ["file_set"], as_of)
    late = stale_files(files.drop("content"), as_of, by=("file_set",)).groupBy("file_set").agg(F.count("*").alias("stale_files"))
    found = audit_summary(audit_files(files, as_of).join(files.select("path", "file_set"), "path"), ["file_set"])
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return fresh.join(late, "file_set", "left").join(found, "file_set", "left").select(
        "file_set", "files", "bytes", "newest_file", "newest_age", "oldest_age", "stale", zero("stale_files"), zero("checked"), zero("failed"),
        "valid_pct")


file_set_audit_report = table_job(stored_file_audit, ["stored_files"])


host_utilization_report = table_job(host_utilization, ["host_samples"])


def probe_health_report(spark: SparkSession, base: str) -> DataFrame:
    """State of the map service and the API as each host saw them, per round."""
    samples = read_table(spark, base, "host_samples")
    return probe_health(samples.select("host", "round_ts", F.inline("probes")), by=("host",))
