"""Database statistics over collected snapshots of many instances.

``table_stats`` holds one row per (instance, snapshot, schema, table) and
``statement_stats`` one row per (instance, snapshot, query text).  Reports that
look at "the latest snapshot" take it per instance: the per-instance maximum
is a tiny aggregate joined back on ``(instance, snapshot_ts)``, which adaptive
execution turns into a broadcast once its real size is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.expr import pct, whole_seconds
from pulsegrid.sources.tables import read_table, table_job
from pulsegrid.functions.sqlref import normalise_module

TABLE_KEY = ["instance", "snapshot_ts", "schemaname", "tablename"]
STATEMENT_KEY = ["instance", "snapshot_ts", "query"]


def latest_per_instance(df: DataFrame) -> DataFrame:
    newest = df.groupBy("instance").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return df.join(newest, ["instance", "snapshot_ts"], "left_semi")


def tables_latest(table_stats: DataFrame) -> DataFrame:
    return latest_per_instance(table_stats.dropDuplicates(TABLE_KEY))


def statements_latest(statement_stats: DataFrame) -> DataFrame:
    return latest_per_instance(statement_stats.dropDuplicates(STATEMENT_KEY))


LATEST_TABLES = """
WITH t AS (SELECT DISTINCT * FROM table_stats),
l AS (SELECT * FROM t WHERE (instance, snapshot_ts) IN (SELECT (instance, max(snapshot_ts)) FROM t GROUP BY instance))
"""
LATEST_STATEMENTS = """
WITH t AS (SELECT DISTINCT * FROM statement_stats),
l AS (SELECT * FROM t WHERE (instance, snapshot_ts) IN (SELECT (instance, max(snapshot_ts)) FROM t GROUP BY instance))
"""


def table_sizes(table_stats: DataFrame) -> DataFrame:
    """Total, heap and index bytes and bytes per live row in each instance's latest snapshot."""
    t = tables_latest(table_stats)
    return t.select(
        "instance", "schemaname", "tablename", "total_bytes", "heap_bytes",
        (F.col("total_bytes") - F.col("heap_bytes")).alias("index_bytes"),
        F.when(F.col("n_live_tup") != 0, F.col("total_bytes") / F.col("n_live_tup")).otherwise(0.0).alias("bytes_per_row"),
    ).orderBy(F.desc("total_bytes"), "instance", "schemaname", "tablename")


TABLE_SIZES_SQL = LATEST_TABLES + """
SELECT instance, schemaname, tablename, total_bytes, heap_bytes, total_bytes - heap_bytes AS index_bytes,
       CASE WHEN n_live_tup != 0 THEN total_bytes / n_live_tup ELSE 0.0 END AS bytes_per_row
FROM l
"""


def storage_rollup(table_stats: DataFrame) -> DataFrame:
    """Bytes, table count and largest table per instance and schema in the latest snapshot."""
    t = tables_latest(table_stats)
    return t.groupBy("instance", "schemaname").agg(
        F.sum("total_bytes").alias("total_bytes"),
        F.count("*").alias("tables"),
        F.min_by("tablename", F.struct(-F.col("total_bytes"), F.col("tablename"))).alias("largest_table"),
    )


STORAGE_ROLLUP_SQL = LATEST_TABLES + """
SELECT instance, schemaname, sum(total_bytes)::BIGINT AS total_bytes, count(*) AS tables,
       arg_min_null(tablename, (-total_bytes, tablename)) AS largest_table
FROM l GROUP BY 1, 2
"""


def partition_sizes(table_stats: DataFrame, parent: str = "facts") -> DataFrame:
    """Size of each ``parent_YYYY`` partition with its year, and count and total per schema."""
    t = tables_latest(table_stats).where(F.col("tablename").startswith(parent + "_"))
    yr = F.regexp_extract("tablename", rf"^{parent}_(\d{{4}})", 1)
    w = Window.partitionBy("instance", "schemaname")
    return t.select(
        "instance", "schemaname", "tablename",
        F.when(yr != "", yr).otherwise("unknown").alias("year"),
        "total_bytes",
        F.count("*").over(w).alias("partitions"),
        F.sum("total_bytes").over(w).cast("long").alias("total_partition_bytes"),
    )


PARTITION_SIZES_SQL = LATEST_TABLES + """
SELECT instance, schemaname, tablename,
       CASE WHEN regexp_matches(tablename, '^facts_[0-9]{4}') THEN substr(tablename, 7, 4) ELSE 'unknown' END AS year,
       total_bytes, count(*) OVER (PARTITION BY instance, schemaname) AS partitions,
       (sum(total_bytes) OVER (PARTITION BY instance, schemaname))::BIGINT AS total_partition_bytes
FROM l WHERE starts_with(tablename, 'facts_')
"""


def table_bloat(table_stats: DataFrame) -> DataFrame:
    """Dead-row pct by both definitions, with last vacuum and analyze."""
    t = tables_latest(table_stats)
    live, dead = F.col("n_live_tup"), F.col("n_dead_tup")
    return t.select(
        "instance", "schemaname", "tablename",
        pct(dead, live + dead).alias("dead_pct_total"),
        F.when(live == 0, 0.0).otherwise(pct(dead, live)).alias("dead_pct_live"),
        "last_vacuum", "last_analyze",
    )


TABLE_BLOAT_SQL = LATEST_TABLES + """
SELECT instance, schemaname, tablename,
       round(100.0 * n_dead_tup / nullif(n_live_tup + n_dead_tup, 0), 2) AS dead_pct_total,
       CASE WHEN n_live_tup = 0 THEN 0.0 ELSE round(100.0 * n_dead_tup / n_live_tup, 2) END AS dead_pct_live,
       last_vacuum, last_analyze
FROM l
"""


def scan_mix(table_stats: DataFrame) -> DataFrame:
    """Sequential and index scans as pct of all scans per table; null idx_scan counts as 0."""
    t = tables_latest(table_stats)
    seq, idx = F.col("seq_scan"), F.coalesce(F.col("idx_scan"), F.lit(0))
    return t.select(
        "instance", "schemaname", "tablename",
        pct(seq, seq + idx).alias("seq_pct"), pct(idx, seq + idx).alias("idx_pct"),
    )


SCAN_MIX_SQL = LATEST_TABLES + """
SELECT instance, schemaname, tablename,
       round(100.0 * seq_scan / nullif(seq_scan + coalesce(idx_scan, 0), 0), 2) AS seq_pct,
       round(100.0 * coalesce(idx_scan, 0) / nullif(seq_scan + coalesce(idx_scan, 0), 0), 2) AS idx_pct
FROM l
"""


def _cache_pct(hit: str, read: str):
    return pct(F.col(hit), F.col(hit) + F.col(read))


def statement_ranking(statement_stats: DataFrame, k: int = 10, preview: int = 100) -> DataFrame:
    """Top statements by mean time per instance's latest snapshot, with preview and cache pct.

    ``row_number() <= k`` is planned as a window group limit, so each task keeps
    only its local top k per instance before the shuffle.
    """
    s = statements_latest(statement_stats)
    w = Window.partitionBy("instance").orderBy(F.desc("mean_exec_time"), F.asc("query"))
    return (
        s.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "instance", F.col("rank").cast("int").alias("rank"), F.substring("query", 1, preview).alias("preview"),
            "calls", "mean_exec_time", "max_exec_time", _cache_pct("shared_blks_hit", "shared_blks_read").alias("cache_pct"),
        )
    )


STATEMENT_RANKING_SQL = LATEST_STATEMENTS + """
SELECT instance, rank::INTEGER AS rank, preview, calls, mean_exec_time, max_exec_time, cache_pct FROM (
  SELECT instance, row_number() OVER (PARTITION BY instance ORDER BY mean_exec_time DESC, query) AS rank,
         left(query, 100) AS preview, calls, mean_exec_time, max_exec_time,
         round(100.0 * shared_blks_hit / nullif(shared_blks_hit + shared_blks_read, 0), 2) AS cache_pct
  FROM l) WHERE rank <= 10
"""


def slow_statement_totals(statement_stats: DataFrame, slow_ms: float = 1000.0) -> DataFrame:
    """Count, calls, summed and maximum time, and mean of statements slower than the limit."""
    s = statement_stats.dropDuplicates(STATEMENT_KEY).where(F.col("mean_exec_time") > slow_ms)
    return s.groupBy("instance", "snapshot_ts").agg(
        F.count("*").alias("statements"), F.sum("calls").alias("calls"), F.sum("total_exec_time").alias("total_time"),
        F.max("max_exec_time").alias("max_time"), F.avg("mean_exec_time").alias("avg_mean_time"),
    )


SLOW_STATEMENT_TOTALS_SQL = """
SELECT instance, snapshot_ts, count(*) AS statements, sum(calls)::BIGINT AS calls, sum(total_exec_time) AS total_time,
       max(max_exec_time) AS max_time, avg(mean_exec_time) AS avg_mean_time
FROM (SELECT DISTINCT * FROM statement_stats) WHERE mean_exec_time > 1000 GROUP BY 1, 2
"""

LATENCY_EDGES = (100, 500, 1000, 5000)


def latency_histogram(statement_stats: DataFrame, edges: tuple[float, ...] = LATENCY_EDGES) -> DataFrame:
    """Statements, calls and mean time per band of mean latency; upper edges are exclusive."""
    s = statements_latest(statement_stats)
    m = F.col("mean_exec_time")
    band = F.when(m < edges[0], f"<{edges[0]}")
    for lo, hi in zip(edges, edges[1:]):
        band = band.when(m < hi, f"{lo}-{hi}")
    band = band.otherwise(f">={edges[-1]}")
    return s.groupBy("instance", band.alias("band")).agg(
        F.count("*").alias("statements"), F.sum("calls").alias("calls"), F.avg("mean_exec_time").alias("avg_mean_time")
    )


LATENCY_HISTOGRAM_SQL = LATEST_STATEMENTS + """
SELECT instance, CASE WHEN mean_exec_time < 100 THEN '<100' WHEN mean_exec_time < 500 THEN '100-500'
                      WHEN mean_exec_time < 1000 THEN '500-1000' WHEN mean_exec_time < 5000 THEN '1000-5000'
                      ELSE '>=5000' END AS band,
       count(*) AS statements, sum(calls)::BIGINT AS calls, avg(mean_exec_time) AS avg_mean_time
FROM l GROUP BY 1, 2
"""


def statement_cache_activity(statement_stats: DataFrame) -> DataFrame:
    """Block hits, reads and cache-hit pct per instance and snapshot."""
    s = statement_stats.dropDuplicates(STATEMENT_KEY)
    a = s.groupBy("instance", "snapshot_ts").agg(
        F.sum("shared_blks_hit").alias("blks_hit"), F.sum("shared_blks_read").alias("blks_read")
    )
    return a.withColumn("cache_pct", _cache_pct("blks_hit", "blks_read"))


STATEMENT_CACHE_ACTIVITY_SQL = """
SELECT instance, snapshot_ts, sum(shared_blks_hit)::BIGINT AS blks_hit, sum(shared_blks_read)::BIGINT AS blks_read,
       round(100.0 * sum(shared_blks_hit) / nullif(sum(shared_blks_hit) + sum(shared_blks_read), 0), 2) AS cache_pct
FROM (SELECT DISTINCT * FROM statement_stats) GROUP BY 1, 2
"""


def statement_growth(statement_stats: DataFrame) -> DataFrame:
    """Calls and time added between consecutive snapshots per statement; a drop is a restart."""
    s = statement_stats.dropDuplicates(STATEMENT_KEY)
    w = Window.partitionBy("instance", "query").orderBy("snapshot_ts")
    pc, pt = F.lag("calls").over(w), F.lag("total_exec_time").over(w)
    g = s.select("instance", "query", "snapshot_ts", "calls", "total_exec_time", pc.alias("pc"), pt.alias("pt"))
    c, t = F.col("calls"), F.col("total_exec_time")
    return g.where(F.col("pc").isNotNull()).select(
        "instance", "query", "snapshot_ts",
        F.when(c - F.col("pc") >= 0, c - F.col("pc")).otherwise(c).alias("added_calls"),
        F.when(t - F.col("pt") >= 0, t - F.col("pt")).otherwise(t).alias("added_time"),
    )


STATEMENT_GROWTH_SQL = """
WITH s AS (SELECT DISTINCT * FROM statement_stats),
g AS (SELECT *, lag(calls) OVER w AS pc, lag(total_exec_time) OVER w AS pt FROM s
      WINDOW w AS (PARTITION BY instance, query ORDER BY snapshot_ts))
SELECT instance, query, snapshot_ts, CASE WHEN calls - pc >= 0 THEN calls - pc ELSE calls END AS added_calls,
       CASE WHEN total_exec_time - pt >= 0 THEN total_exec_time - pt ELSE total_exec_time END AS added_time
FROM g WHERE pc IS NOT NULL
"""


def _tables(fn):
    return table_job(fn, ['table_stats'])


def _statements(fn):
    return table_job(fn, ['statement_stats'])


table_sizes_report = _tables(table_sizes)
storage_rollup_report = _tables(storage_rollup)
partition_sizes_report = _tables(partition_sizes)
table_bloat_report = _tables(table_bloat)
scan_mix_report = _tables(scan_mix)
statement_ranking_report = _statements(statement_ranking)
slow_statement_totals_report = _statements(slow_statement_totals)
latency_histogram_report = _statements(latency_histogram)
statement_cache_activity_report = _statements(statement_cache_activity)
statement_growth_report = _statements(statement_growth)


# --------------------------------------------------------------------------- indexes, sessions and locks

INDEX_KEY = ["instance", "snapshot_ts", "schemaname", "tablename", "indexname"]


def index_usage(indexes: DataFrame, order: str = "scans", k: int | None = None) -> DataFrame:
    """Indexes of each instance's latest snapshot ranked by fewest scans or largest size, with per-table counts."""
    i = latest_per_instance(indexes.dropDuplicates(INDEX_KEY))
    key = [F.asc("idx_scan"), F.desc("size_bytes")] if order == "scans" else [F.desc("size_bytes"), F.asc("idx_scan")]
    w = Window.partitionBy("instance").orderBy(*key, F.asc("schemaname"), F.asc("tablename"), F.asc("indexname"))
    per_table = Window.partitionBy("instance", "schemaname", "tablename")
    r = i.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        r = r.where(F.col("rank") <= k)
    return r.select(
        "instance", "schemaname", "tablename", "indexname", "idx_scan", "size_bytes", "rank",
        F.count("*").over(per_table).alias("table_indexes"), F.sum("size_bytes").over(per_table).alias("table_index_bytes"),
    )


def unused_indexes(indexes: DataFrame, max_scans: int = 0, rare_scans: int = 10, min_bytes: int = 1 << 20) -> DataFrame:
    """Indexes never scanned, or scanned fewer than ``rare_scans`` times while larger than ``min_bytes``."""
    i = latest_per_instance(indexes.dropDuplicates(INDEX_KEY))
    s, b = F.coalesce(F.col("idx_scan"), F.lit(0)), F.col("size_bytes")
    never = s <= max_scans
    rare = (s < rare_scans) & (b > min_bytes)
    return i.where(never | rare).select(
        "instance", "schemaname", "tablename", "indexname", "idx_scan", "size_bytes",
        F.when(never, "never_scanned").otherwise("rarely_scanned").alias("reason"))


def unused_index_totals(indexes: DataFrame, **kw) -> DataFrame:
    u = unused_indexes(indexes, **kw)
    return u.groupBy("instance", "reason").agg(F.count("*").alias("indexes"), F.sum("size_bytes").alias("bytes"))


def connection_stats(sessions: DataFrame, limits: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Total, active, idle, idle-in-transaction and waiting sessions per snapshot, against the connection limit."""
    st = F.col("state")
    keys = ["instance", "snapshot_ts"] + (by or [])
    a = sessions.groupBy(*keys).agg(
        F.count("*").alias("total"), F.count_if(st == "active").alias("active"), F.count_if(st == "idle").alias("idle"),
        F.count_if(st == "idle in transaction").alias("idle_in_transaction"),
        F.count_if(F.col("wait_event_type").isNotNull()).alias("waiting"),
    )
    j = a.join(limits.select("instance", "snapshot_ts", "max_connections"), ["instance", "snapshot_ts"], "left")
    return j.withColumn("pct_of_max", pct(F.col("total"), F.col("max_connections")))


def long_running_sessions(sessions: DataFrame, min_seconds: int = 1, k: int = 10,
                          states: tuple[str, ...] | None = None) -> DataFrame:
    """Non-idle sessions whose query runs longer than ``min_seconds`` at the snapshot, longest first (top k per snapshot)."""
    run = (F.unix_micros("snapshot_ts") - F.unix_micros("query_start")) / 1e6
    s = sessions.where(F.col("state") != "idle") if states is None else sessions.where(F.col("state").isin(list(states)))
    s = s.withColumn("seconds", run).where(F.col("seconds") > min_seconds)
    w = Window.partitionBy("instance", "snapshot_ts").orderBy(F.desc("seconds"), F.asc("pid"))
    return s.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "instance", "snapshot_ts", "pid", "usename", "application_name", "state", "seconds", F.substring("query", 1, 100).alias("query"))


def lock_summary(locks: DataFrame) -> DataFrame:
    """Locks per snapshot by type, mode, relation and granted flag."""
    return locks.groupBy("instance", "snapshot_ts", "locktype", "mode", "relation", "granted").agg(F.count("*").alias("locks"))


LOCK_IDENTITY = ["locktype", "database", "relation", "page", "tuple", "virtualxid", "transactionid", "classid", "objid", "objsubid"]


def lock_object(locks: DataFrame) -> Column:
    """One exact key per lock object: the lock type and nine nullable identity columns.

    ``to_json`` leaves null fields out and names the others, so two rows get
    the same key exactly when their identity columns are null-safely equal.
    """
    return F.to_json(F.struct(*[locks[c] for c in LOCK_IDENTITY]))


def lock_waits(locks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each waiting lock with the processes that may block it.

    A waiting lock may be blocked by every other process with a lock on the
    same object, granted or not.  Instead of one row per (waiter, other) pair,
    which grows with the square of the processes queued on a busy object, each
    waiting lock gets exact counts of those processes (``others``) and of the
    ones holding a granted lock (``granted_others``), plus the head blocker:
    the granted holder whose query started first (lowest pid on ties),
    excluding the waiter itself.  Every step is an aggregate or a join on
    ``(instance, snapshot_ts, object[, pid])``; the head blocker comes from a
    row-number limit of 2 per object, which Spark applies before the shuffle.
    """
    snap = ["instance", "snapshot_ts"]
    obj = snap + ["object"]
    lk = locks.withColumn("object", lock_object(locks))
    procs = lk.groupBy(*obj, "pid").agg(F.max(F.col("granted").cast("int")).alias("holds"))
    per_obj = procs.groupBy(*obj).agg(F.count("*").alias("procs"), F.sum("holds").alias("holders"))
    s = sessions.select(*snap, "pid", "usename", "query", "query_start")
    holders = procs.where(F.col("holds") == 1).join(s, snap + ["pid"], "left")
    w = Window.partitionBy(*obj).orderBy(F.asc_nulls_last("query_start"), "pid")
    held = F.struct("pid", "usename", "query", "query_start")
    top = holders.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 2).groupBy(*obj).agg(
        F.max(F.when(F.col("rn") == 1, held)).alias("h1"), F.max(F.when(F.col("rn") == 2, held)).alias("h2"))
    waiting = lk.where(~F.col("granted")).select(*obj, "pid", "locktype", "mode", "relation")
    j = (waiting.join(procs, obj + ["pid"], "left").join(per_obj, obj, "left").join(top, obj, "left")
         .join(s.select(*snap, "pid", F.col("usename").alias("waiting_user"), F.col("query").alias("waiting_query"),
                        F.col("query_start").alias("waiting_since")), snap + ["pid"], "left"))
    head = F.when(F.col("h1.pid") != F.col("pid"), F.col("h1")).otherwise(F.col("h2"))
    return j.select(
        *snap, F.col("pid").alias("waiting_pid"), "locktype", F.col("mode").alias("waiting_mode"), "relation",
        "waiting_user", "waiting_query", "waiting_since",
        (F.col("procs") - 1).alias("others"), (F.col("holders") - F.coalesce(F.col("holds"), F.lit(0))).alias("granted_others"),
        head["pid"].alias("blocker_pid"), head["usename"].alias("blocker_user"), head["query"].alias("blocker_query"),
        head["query_start"].alias("blocker_since"))


def connection_usage(snapshots: DataFrame) -> DataFrame:
    """Daily mean and peak of active sessions per instance, against its mean connection limit."""
    active = F.size(F.filter("sessions", lambda x: F.coalesce(x["state"] == "active", F.lit(False)))).cast("long")
    a = snapshots.groupBy("instance", F.to_date("snapshot_ts").alias("day")).agg(
        F.avg(active).alias("avg_active"), F.max(active).alias("peak_active"), F.avg("max_connections").alias("avg_limit"))
    usage = F.when(F.col("avg_limit") > 0, 100 * F.col("avg_active") / F.col("avg_limit")).otherwise(0.0)
    return a.withColumn("usage_pct", usage)


CONNECTION_USAGE_SQL = """
WITH s AS (SELECT instance, snapshot_ts::DATE AS day, len(list_filter(sessions, lambda x: coalesce(x.state = 'active', false))) AS active, max_connections
           FROM db_snapshots),
a AS (SELECT instance, day, avg(active) AS avg_active, max(active) AS peak_active, avg(max_connections) AS avg_limit FROM s GROUP BY 1, 2)
SELECT *, CASE WHEN avg_limit > 0 THEN 100 * avg_active / avg_limit ELSE 0 END AS usage_pct FROM a
"""


def database_activity(snapshots: DataFrame) -> DataFrame:
    """What each instance did between consecutive snapshots: commits, rollbacks, deadlocks and the cache-hit share.

    Counters grow until they are reset; after a reset the value itself is what was added.
    """
    counters = ["commits", "rollbacks", "deadlocks", "blks_hit", "blks_read"]
    w = Window.partitionBy("instance").orderBy("snapshot_ts")
    s = snapshots.select("instance", "snapshot_ts", *counters).dropDuplicates(["instance", "snapshot_ts"])
    s = s.select("*", F.lag("snapshot_ts").over(w).alias("before"), *[F.lag(c).over(w).alias(f"{c}_before") for c in counters])
    added = {c: F.when(F.col(c) >= F.col(f"{c}_before"), F.col(c) - F.col(f"{c}_before")).when(F.col(f"{c}_before").isNotNull(), F.col(c))
             for c in counters}
    return s.where(F.col("before").isNotNull()).select(
        "instance", "snapshot_ts", whole_seconds(F.col("snapshot_ts"), F.col("before")).alias("seconds"),
        *[added[c].alias(c) for c in ("commits", "rollbacks", "deadlocks")],
        pct(added["rollbacks"], added["commits"] + added["rollbacks"]).alias("rollback_pct"),
        pct(added["blks_hit"], added["blks_hit"] + added["blks_read"]).alias("cache_hit_pct"))


DATABASE_ACTIVITY_SQL = """
WITH s AS (SELECT DISTINCT ON (instance, snapshot_ts) * FROM db_snapshots),
d AS (SELECT instance, snapshot_ts, floor(epoch(snapshot_ts) - epoch(lag(snapshot_ts) OVER w))::BIGINT AS seconds,
             commits - lag(commits) OVER w AS c, rollbacks - lag(rollbacks) OVER w AS r, deadlocks - lag(deadlocks) OVER w AS k,
             blks_hit - lag(blks_hit) OVER w AS h, blks_read - lag(blks_read) OVER w AS m, commits, rollbacks, deadlocks, blks_hit, blks_read
      FROM s WINDOW w AS (PARTITION BY instance ORDER BY snapshot_ts)),
a AS (SELECT instance, snapshot_ts, seconds, if(c < 0, commits, c) AS commits, if(r < 0, rollbacks, r) AS rollbacks,
             if(k < 0, deadlocks, k) AS deadlocks, if(h < 0, blks_hit, h) AS hit, if(m < 0, blks_read, m) AS missed
      FROM d WHERE seconds IS NOT NULL)
SELECT instance, snapshot_ts, seconds, commits, rollbacks, deadlocks,
       round(100.0 * rollbacks / nullif(commits + rollbacks, 0), 2) AS rollback_pct, round(100.0 * hit / nullif(hit + missed, 0), 2) AS cache_hit_pct
FROM a
"""


def session_report(sessions: DataFrame, limits: DataFrame) -> DataFrame:
    """Sessions by state and application against the limit, with the longest-running non-idle query of each group."""
    c = connection_stats(sessions, limits, by=["application_name"])
    seconds = (F.unix_micros("snapshot_ts") - F.unix_micros("query_start")) / 1e6
    busy = sessions.where(F.col("state") != "idle").withColumn("seconds", seconds).where("seconds > 1")
    keys = ["instance", "snapshot_ts", "application_name"]
    long = busy.groupBy(*keys).agg(F.max("seconds").alias("longest_seconds"), F.count("*").alias("long_running")).alias("l")
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"l.{k}")) for k in keys]
    return c.alias("c").join(long, same, "left").select("c.*", "longest_seconds", "long_running")


def lock_blocking(locks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Waiting locks with their possible blockers, and the lock counts of their (type, mode, relation) group."""
    key = ["instance", "snapshot_ts", "locktype", "mode", "relation"]
    counts = locks.groupBy(*key).agg(F.count("*").alias("mode_locks"), F.count_if(~F.col("granted")).alias("mode_waiting"))
    waits = lock_waits(locks, sessions).withColumnRenamed("waiting_mode", "mode").alias("w")
    c = counts.alias("c")
    j = waits.join(c, [F.col(f"w.{k}").eqNullSafe(F.col(f"c.{k}")) for k in key], "left")
    return j.select("w.*", F.col("c.mode_locks"), F.col("c.mode_waiting")).withColumnRenamed("mode", "waiting_mode")


normalise_module(globals())


def _opened(snapshots: DataFrame, column: str) -> DataFrame:
    """The structs of a list column of the database snapshots, one row each."""
    return snapshots.select("instance", "snapshot_ts", F.inline(column))


connection_usage_report = table_job(connection_usage, ["db_snapshots"])
database_activity_report = table_job(database_activity, ["db_snapshots"])


def index_usage_report(spark: SparkSession, base: str) -> DataFrame:
    """Indexes of each instance's latest reading by fewest scans, with the reason where one looks unused."""
    snapshots = read_table(spark, base, "db_snapshots")
    indexes = _opened(snapshots.where(F.col("indexes").isNotNull()), "indexes")  # read about once a day
    unused = unused_indexes(indexes).select("instance", "schemaname", "tablename", "indexname", "reason")
    return index_usage(indexes).join(unused, ["instance", "schemaname", "tablename", "indexname"], "left")


def session_overview_report(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of every database snapshot against its connection limit, with the long-running ones."""
    snapshots = read_table(spark, base, "db_snapshots")
    return session_report(_opened(snapshots, "sessions"), snapshots.select("instance", "snapshot_ts", "max_connections"))


def lock_blocking_report(spark: SparkSession, base: str) -> DataFrame:
    """Waiting locks of every database snapshot with the processes that may block them."""
    snapshots = read_table(spark, base, "db_snapshots")
    return lock_blocking(_opened(snapshots, "locks"), _opened(snapshots, "sessions"))
