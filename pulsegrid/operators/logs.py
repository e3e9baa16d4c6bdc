"""Log analytics over parsed log records.

Every report is a job over the whole line table grouped by file (or by a key
taken from the text), filtered by event time, never by a count of trailing
lines.  Averages and rates that monitoring reports as whole numbers are
truncated integers (``ipct``).  Patterns are matched with ``rlike`` /
``regexp_extract`` inside the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.expr import DEFAULT_AS_OF, ipct, trailing, ts_lit, whole_seconds
from pulsegrid.functions.ordered import running_sum
from pulsegrid.sources.logs import log_records
from pulsegrid.sources.tables import read_table, table_job
from pulsegrid.functions.sqlref import normalise_module

HOUR = 3600
DAY = 86400

# DuckDB form of the log layouts, shared by the reference SQL of the log reports.
PARSED_SQL = r"""
WITH src AS (SELECT file, line_no, line FROM log_lines),
m AS (
  SELECT *, '(?s)^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:[.,]\d+)?(?:Z|[+-]\d{2}:?\d{2})? \[([^\]]+)\] (.+?): (.*)$' AS rb,
         '(?s)^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:[.,]\d+)?(?:Z|[+-]\d{2}:?\d{2})? - (?:(\S+:\S+:\d+) - )?(\w+) - (.*)$' AS rd,
         '(?s)^\[(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:[.,]\d+)?(?:Z|[+-]\d{2}:?\d{2})?\] (\w+): (.*)$' AS rt,
         '(?s)^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) CRON\[(\d+)\]: (.*)$' AS rc
  FROM src),
k AS (SELECT *, regexp_matches(line, rb) AS b, regexp_matches(line, rd) AS d, regexp_matches(line, rt) AS t,
             regexp_matches(line, rc) AS c FROM m),
parsed AS (
  SELECT file, line_no,
    CASE WHEN b THEN try_strptime(regexp_extract(line, rb, 1) || ' ' || regexp_extract(line, rb, 2), '%Y-%m-%d %H:%M:%S')
         WHEN d THEN try_strptime(regexp_extract(line, rd, 1) || ' ' || regexp_extract(line, rd, 2), '%Y-%m-%d %H:%M:%S')
         WHEN t THEN try_strptime(regexp_extract(line, rt, 1) || ' ' || regexp_extract(line, rt, 2), '%Y-%m-%d %H:%M:%S')
         WHEN c THEN try_strptime('2024 ' || regexp_extract(line, rc, 1) || ' ' || regexp_extract(line, rc, 2) || ' '
                                  || regexp_extract(line, rc, 3), '%Y %b %d %H:%M:%S') END AS ts,
    CASE WHEN b THEN regexp_extract(line, rb, 3) WHEN d THEN regexp_extract(line, rd, 4)
         WHEN t THEN regexp_extract(line, rt, 3) END AS level,
    CASE WHEN b THEN regexp_extract(line, rb, 4) WHEN d THEN nullif(regexp_extract(line, rd, 3), '')
         WHEN c THEN 'CRON' END AS source,
    CASE WHEN b THEN regexp_extract(line, rb, 5) WHEN d THEN regexp_extract(line, rd, 5)
         WHEN t THEN regexp_extract(line, rt, 4) WHEN c THEN regexp_extract(line, rc, 6) ELSE line END AS message,
    line
  FROM k)
"""

ASOF = "TIMESTAMP '2024-04-01 00:00:00'"
IN_24H = f"ts > {ASOF} - INTERVAL 24 HOUR AND ts <= {ASOF}"
IN_1H = f"ts > {ASOF} - INTERVAL 1 HOUR AND ts <= {ASOF}"


def _num(c: Column | str, pattern: str, group: int = 1, kind: str = "long") -> Column:
    """Number captured by ``pattern``, null when the line does not match."""
    c = F.col(c) if isinstance(c, str) else c
    v = F.regexp_extract(c, pattern, group)
    return F.when(c.rlike(pattern), v.try_cast(kind))


def _first_num(c: Column, patterns: list[str], kind: str = "long") -> Column:
    return F.coalesce(*[_num(c, p, 1, kind) for p in patterns])


def under(*prefixes: str) -> Column:
    """Lines of the files under any of the folders."""
    return F.exists(F.array(*map(F.lit, prefixes)), lambda p: F.col("file").startswith(p)) if len(prefixes) > 1 else F.col("file").startswith(prefixes[0])


def in_window(as_of: dt.datetime, seconds: int) -> Column:
    return trailing("ts", as_of, seconds)


# --------------------------------------------------------------------------- ingest and search


def log_ingest(log_lines: DataFrame) -> DataFrame:
    """Parsed records: one row per input line, undated lines kept."""
    return log_records(log_lines)


LOG_INGEST_SQL = PARSED_SQL + "SELECT file, line_no, ts, level, source, message, line FROM parsed"


def search_logs(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, since: int = DAY,
                levels: tuple[str, ...] = ("ERROR", "WARNING"), pattern: str = "fail", n: int = 100) -> DataFrame:
    """Lines in ``[as_of - since, as_of]`` (undated pass) of the given levels matching a pattern; the last n."""
    ts = F.col("ts")
    timed = ts.isNull() | ((ts >= ts_lit(as_of - dt.timedelta(seconds=since))) & (ts <= ts_lit(as_of)))
    hit = logs.where(timed & F.col("level").isin(list(levels)) & F.lower("message").contains(pattern.lower()))
    last = hit.orderBy(F.desc("ts"), F.desc("file"), F.desc("line_no")).limit(n)
    return last.select("file", "line_no", "ts", "level", "message").orderBy("ts", "file", "line_no")


SEARCH_LOGS_SQL = PARSED_SQL + f"""
SELECT * FROM (SELECT file, line_no, ts, level, message FROM parsed
  WHERE (ts IS NULL OR (ts >= {ASOF} - INTERVAL 24 HOUR AND ts <= {ASOF})) AND level IN ('ERROR', 'WARNING')
    AND contains(lower(message), 'fail')
  ORDER BY ts DESC, file DESC, line_no DESC LIMIT 100) ORDER BY ts, file, line_no
"""


# --------------------------------------------------------------------------- levels and errors


def log_level_stats(logs: DataFrame) -> DataFrame:
    """Lines and DEBUG/INFO/WARNING/ERROR counts per file, plus a TOTAL row (one rollup)."""
    lv = F.col("level")
    r = logs.rollup("file").agg(
        F.grouping("file").alias("g"),
        F.count("*").alias("lines"),
        *[F.count_if(lv == n).alias(n.lower()) for n in ("DEBUG", "INFO", "WARNING", "ERROR")],
    )
    return r.select(F.when(F.col("g") == 1, "TOTAL").otherwise(F.col("file")).alias("file"),
                    "lines", "debug", "info", "warning", "error")


LOG_LEVEL_STATS_SQL = PARSED_SQL + """
SELECT coalesce(file, 'TOTAL') AS file, count(*) AS lines, count(*) FILTER (WHERE level = 'DEBUG') AS debug,
       count(*) FILTER (WHERE level = 'INFO') AS info, count(*) FILTER (WHERE level = 'WARNING') AS warning,
       count(*) FILTER (WHERE level = 'ERROR') AS error
FROM parsed GROUP BY ROLLUP (file)
"""


def top_log_errors(logs: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent ERROR messages with the layout prefix removed."""
    return (
        logs.where(F.col("level") == "ERROR")
        .groupBy(F.trim("message").alias("message"))
        .agg(F.count("*").alias("occurrences"))
        .orderBy(F.desc("occurrences"), F.asc("message"))
        .limit(k)
    )


TOP_LOG_ERRORS_SQL = PARSED_SQL + """
SELECT trim(message) AS message, count(*) AS occurrences FROM parsed WHERE level = 'ERROR'
GROUP BY 1 ORDER BY occurrences DESC, message LIMIT 10
"""

ERROR_WORDS = r"ERROR|error|failed|failure"
WARNING_WORDS = r"WARNING|warning"


def log_error_rate(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = DAY, max_rate: int = 5) -> DataFrame:
    """Error and warning keyword lines as ipct of all lines per file; spike on the last hour."""
    ts = F.col("ts")
    w = logs.where(ts.isNull() | in_window(as_of, window))
    err = F.col("line").rlike(ERROR_WORDS)
    warn = F.col("line").rlike(WARNING_WORDS)
    last = ts.isNull() | in_window(as_of, HOUR)
    a = w.groupBy("file").agg(
        F.count("*").alias("lines"), F.count_if(err).alias("e"), F.count_if(warn).alias("wn"),
        F.count_if(last).alias("lh"), F.count_if(last & err).alias("lhe"),
    )
    return a.select(
        "file", "lines", ipct(F.col("e"), F.col("lines")).alias("error_pct"),
        ipct(F.col("wn"), F.col("lines")).alias("warning_pct"),
        F.coalesce(ipct(F.col("lhe"), F.col("lh")) > 2 * max_rate, F.lit(False)).alias("spike"),
    )


LOG_ERROR_RATE_SQL = PARSED_SQL + f"""
, a AS (SELECT file, count(*) AS lines, count(*) FILTER (WHERE regexp_matches(line, 'ERROR|error|failed|failure')) AS e,
          count(*) FILTER (WHERE regexp_matches(line, 'WARNING|warning')) AS wn,
          count(*) FILTER (WHERE ts IS NULL OR ({IN_1H})) AS lh,
          count(*) FILTER (WHERE (ts IS NULL OR ({IN_1H})) AND regexp_matches(line, 'ERROR|error|failed|failure')) AS lhe
   FROM parsed WHERE ts IS NULL OR ({IN_24H}) GROUP BY file)
SELECT file, lines, (100 * e) // lines AS error_pct, (100 * wn) // lines AS warning_pct,
       coalesce(CASE WHEN lh > 0 THEN (100 * lhe) // lh END > 10, false) AS spike
FROM a
"""


def log_error_patterns(logs: DataFrame, k: int = 5, width: int = 50) -> DataFrame:
    """Per file: error, fatal and warning counts, error ipct and the top error signatures."""
    line = F.col("line")
    fatal = line.contains("FATAL")
    error = ~fatal & line.contains("ERROR")
    warn = line.contains("WARN")
    counts = logs.groupBy("file").agg(
        F.count("*").alias("lines"), F.count_if(error).alias("errors"), F.count_if(fatal).alias("fatals"),
        F.count_if(warn).alias("warnings"),
    )
    sig = F.substring(F.trim(F.regexp_extract(line, r"(?:ERROR|FATAL)([^:]*)", 1)), 1, width)
    sigs = logs.where(fatal | error).groupBy("file", sig.alias("sig")).agg(F.count("*").alias("n"))
    w = Window.partitionBy("file").orderBy(F.desc("n"), F.asc("sig"))
    top = sigs.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
    lists = top.groupBy("file").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("r", "sig"))), lambda s: s["sig"]).alias("signatures")
    )
    return counts.join(lists, "file", "left").select(
        "file", "lines", "errors", "fatals", "warnings",
        ipct(F.col("errors") + F.col("fatals"), F.col("lines")).alias("error_pct"),
        F.coalesce("signatures", F.array().cast("array<string>")).alias("signatures"),
    )


LOG_ERROR_PATTERNS_SQL = PARSED_SQL + """
, c AS (SELECT file, count(*) AS lines,
          count(*) FILTER (WHERE NOT contains(line, 'FATAL') AND contains(line, 'ERROR')) AS errors,
          count(*) FILTER (WHERE contains(line, 'FATAL')) AS fatals, count(*) FILTER (WHERE contains(line, 'WARN')) AS warnings
   FROM parsed GROUP BY file),
s AS (SELECT file, left(trim(regexp_extract(line, '(?:ERROR|FATAL)([^:]*)', 1)), 50) AS sig, count(*) AS n
      FROM parsed WHERE contains(line, 'FATAL') OR contains(line, 'ERROR') GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY file ORDER BY n DESC, sig) AS r FROM s),
l AS (SELECT file, list(sig ORDER BY r) AS signatures FROM r WHERE r <= 5 GROUP BY file)
SELECT c.file, lines, errors, fatals, warnings, (100 * (errors + fatals)) // lines AS error_pct,
       coalesce(signatures, []::VARCHAR[]) AS signatures
FROM c LEFT JOIN l USING (file)
"""


# --------------------------------------------------------------------------- API request logs

REQUEST = r"\b(GET|POST|PUT|DELETE)\s+https?://"
STATUS_TOKEN = r"(?<!\S){c}(?!\S)(?!\s+ms\b)"


def api_log_metrics(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = HOUR, prefix: str = "api/") -> DataFrame:
    """Requests, outcomes, throttles and mean latency of API request lines in the window.

    A status is a standalone three-digit token that is not a measurement
    (``450ms`` and ``450 ms`` are latencies, not statuses).  Flags are
    independent per line.
    """
    line = F.col("line")
    r = logs.where(under(prefix) & in_window(as_of, window) & line.rlike(REQUEST))
    ok2xx = line.contains("200 OK") | line.rlike(STATUS_TOKEN.format(c="(?:201|202|204)")) | line.contains("success") | line.contains("completed")
    fail = line.contains("failed") | line.contains("error") | line.contains("ERROR")
    timeout = line.contains("timeout") | line.contains("timed out") | line.contains("TIMEOUT")
    c4 = line.rlike(STATUS_TOKEN.format(c=r"4\d\d"))
    c5 = line.rlike(STATUS_TOKEN.format(c=r"5\d\d"))
    thr = line.contains("rate limit") | line.contains("429") | line.contains("too many requests")
    ms = _num(line, r"(\d+(?:\.\d+)?)\s*ms\b", 1, "double")
    a = r.agg(
        F.count("*").alias("requests"), F.count_if(ok2xx).alias("successes"), F.count_if(fail).alias("failures"),
        F.count_if(timeout).alias("timeouts"), F.count_if(c4).alias("client_errors"), F.count_if(c5).alias("server_errors"),
        F.count_if(thr).alias("throttles"), F.avg(ms).alias("avg_ms"),
    )
    return a.withColumn("success_pct", F.coalesce(ipct(F.col("successes"), F.col("requests")), F.lit(100).cast("long")))


API_CALL = r"(?:GET|POST|PUT|DELETE) https?://"
NEWEST_RECORD = r'created_at: "(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})"'


def api_log_volumes(logs: DataFrame, prefix: str = "api/") -> DataFrame:
    """Requests, bytes and records of the API request logs per hour, with the newest record they report."""
    line = F.col("line")
    call = line.rlike(API_CALL)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    newest = F.try_to_timestamp(F.regexp_extract(line, NEWEST_RECORD, 1), F.lit("yyyy-MM-dd HH:mm:ss"))
    a = logs.where(under(prefix) & F.col("ts").isNotNull()).groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count_if(call).alias("requests"), total(F.when(call, _num(line, r"(\d+) bytes"))).alias("bytes"),
        total(_num(line, r"(\d+) notes")).alias("records"), F.max(newest).alias("newest_record"))
    return a.select("hour", "requests", F.round(F.col("requests") / 60, 2).alias("per_minute"), "bytes", "records", "newest_record")


API_LOG_VOLUMES_SQL = PARSED_SQL + r"""
, a AS (SELECT date_trunc('hour', ts) AS hour, regexp_matches(line, '(GET|POST|PUT|DELETE) https?://') AS call,
               try_cast(regexp_extract(line, '(\d+) bytes', 1) AS BIGINT) AS bytes, try_cast(regexp_extract(line, '(\d+) notes', 1) AS BIGINT) AS notes,
               try_strptime(regexp_extract(line, 'created_at: "(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})"', 1), '%Y-%m-%d %H:%M:%S') AS newest
        FROM parsed WHERE file LIKE 'api/%' AND ts IS NOT NULL)
SELECT hour, count(*) FILTER (WHERE call) AS requests, round(count(*) FILTER (WHERE call) / 60, 2) AS per_minute,
       coalesce(sum(bytes) FILTER (WHERE call), 0)::BIGINT AS bytes, coalesce(sum(notes), 0)::BIGINT AS records, max(newest) AS newest_record
FROM a GROUP BY 1
"""


def new_log_messages(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = DAY) -> DataFrame:
    """Log messages as patterns, with every number as ``#``: how many lines and files have each, and whether it is new.

    A pattern is new when its first dated line falls into the window before ``as_of``.
    """
    a = logs.groupBy(F.substring_index("file", "/", 1).alias("folder"), "level", F.regexp_replace("message", "[0-9]+", "#").alias("pattern")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("file").alias("files"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return a.withColumn("is_new", F.coalesce(trailing("first_ts", as_of, window), F.lit(False)))


NEW_LOG_MESSAGES_SQL = PARSED_SQL.replace("FROM log_lines)", "FROM log_lines UNION ALL SELECT file, line_no, line FROM service_logs)", 1) + f"""
SELECT split_part(file, '/', 1) AS folder, level, regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS lines,
       count(DISTINCT file) AS files, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(min(ts) > {ASOF} - INTERVAL 24 HOUR AND min(ts) <= {ASOF}, false) AS is_new
FROM parsed GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------- daemon cycles

CYCLE_OK = r"Cycle (\d+) completed successfully in (\d+) seconds"
CYCLE_FAIL = r"Cycle (\d+) (?:failed|error)"


def daemon_cycle_stats(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = DAY, prefix: str = "daemon/") -> DataFrame:
    """Per daemon file: last cycle, duration statistics, successes, failures and success share.

    The last duration is that of the latest successful cycle, also when a failed one came later.
    """
    line = F.col("line")
    ok = line.rlike(CYCLE_OK)
    bad = ~ok & line.rlike(CYCLE_FAIL)
    c = logs.where(under(prefix) & in_window(as_of, window) & (ok | bad)).select(
        "file", "ts", "line_no", ok.alias("ok"),
        F.when(ok, _num(line, CYCLE_OK, 1)).otherwise(_num(line, CYCLE_FAIL, 1)).alias("cycle"),
        F.when(ok, _num(line, CYCLE_OK, 2)).alias("duration"),
    )
    d = F.col("duration")
    a = c.groupBy("file").agg(
        F.max_by("cycle", F.struct("ts", "line_no")).alias("last_cycle"),
        F.max_by("duration", F.when(F.col("ok"), F.struct("ts", "line_no"))).alias("last_duration"),
        F.avg(d.cast("double")).alias("avg_duration"), F.min(d).alias("min_duration"), F.max(d).alias("max_duration"),
        F.count_if("ok").alias("successes"), F.count_if(~F.col("ok")).alias("failures"),
    )
    return a.select(
        "file", "last_cycle", "last_duration", "avg_duration", "min_duration", "max_duration", "successes", "failures",
        ipct(F.col("successes"), F.col("successes") + F.col("failures")).alias("success_pct"),
    )


DAEMON_CYCLE_STATS_SQL = PARSED_SQL + f"""
, c AS (SELECT file, ts, line_no, regexp_matches(line, 'Cycle (\\d+) completed successfully in (\\d+) seconds') AS ok,
          CASE WHEN regexp_matches(line, 'Cycle (\\d+) completed successfully in (\\d+) seconds')
               THEN regexp_extract(line, 'Cycle (\\d+) completed successfully in (\\d+) seconds', 1)
               ELSE regexp_extract(line, 'Cycle (\\d+) (?:failed|error)', 1) END::BIGINT AS cycle,
          CASE WHEN regexp_matches(line, 'Cycle (\\d+) completed successfully in (\\d+) seconds')
               THEN regexp_extract(line, 'Cycle (\\d+) completed successfully in (\\d+) seconds', 2)::BIGINT END AS duration
   FROM parsed WHERE starts_with(file, 'daemon/') AND {IN_24H}
     AND (regexp_matches(line, 'Cycle (\\d+) completed successfully in (\\d+) seconds') OR regexp_matches(line, 'Cycle (\\d+) (?:failed|error)')))
SELECT file, arg_max_null(cycle, (ts, line_no)) AS last_cycle, arg_max(duration, (ts, line_no)) FILTER (WHERE ok) AS last_duration,
       avg(duration::DOUBLE) AS avg_duration, min(duration) AS min_duration, max(duration) AS max_duration,
       count(*) FILTER (WHERE ok) AS successes, count(*) FILTER (WHERE NOT ok) AS failures,
       (100 * successes) // nullif(successes + failures, 0) AS success_pct
FROM c GROUP BY file
"""

NOTES_TOTAL = r"(\d+) notes processed"
NOTES_NEW = r"(\d+) new notes"
NOTES_UPDATED = r"(\d+) updated notes"
COMMENTS = r"Processed (\d+) comments"
UPLOAD_NOTES = r"\|\s*(\d+)\s*\|\s*Uploaded new notes"
UPLOAD_COMMENTS = r"\|\s*(\d+)\s*\|\s*Uploaded new comments"
NOTES_BEFORE = r"\|\s*(\d+)\s*\|\s*current notes - before"
NOTES_AFTER = r"\|\s*(\d+)\s*\|\s*current notes - after"
COMMENTS_BEFORE = r"\|\s*(\d+)\s*\|\s*current comments - before"
COMMENTS_AFTER = r"\|\s*(\d+)\s*\|\s*current comments - after"
CYCLE_END = rf"{CYCLE_OK}|{CYCLE_FAIL}"
CYCLE_OK_SECONDS = r"Cycle \d+ completed successfully in (\d+) seconds"
# Lines per block when numbering cycle segments.
LINE_BLOCK = 100_000


CYCLE_START = r"Cycle (\d+) started"
#: Folders of the daemons that load notes in cycles.
DAEMONS = ("daemon/", "loader/")


def cycle_volumes(logs: DataFrame, prefixes: tuple[str, ...] = DAEMONS) -> DataFrame:
    """Notes (total, new, updated), comments and notes per second for every daemon cycle.

    Explicit counts are summed within the cycle; upload table rows add to them;
    without either, after minus before snapshots are used, and a falling count adds
    nothing.  A positive new + updated overrides the total.  A cycle without an end
    line has no end time, duration or speed.

    A cycle begins with a start line, where the daemon writes one, and ends with an
    end line, so one that never ended does not leave its lines to the next.  Only lines
    with a number or a mark are kept, without their text; cycles are numbered per block
    of lines with a carried offset, which spreads a long file over several tasks.
    """
    line = F.col("line")
    numbers = {
        "total": NOTES_TOTAL, "new": NOTES_NEW, "upd": NOTES_UPDATED, "comments": COMMENTS, "up_notes": UPLOAD_NOTES, "up_comments": UPLOAD_COMMENTS,
        "nb": NOTES_BEFORE, "na": NOTES_AFTER, "cb": COMMENTS_BEFORE, "ca": COMMENTS_AFTER, "duration": CYCLE_OK_SECONDS,
    }
    t = logs.where(under(*prefixes)).select(
        "file", "ts", "line_no", line.rlike(CYCLE_END).alias("is_end"), line.rlike(CYCLE_START).alias("is_start"),
        _first_num(line, [CYCLE_OK, CYCLE_FAIL, CYCLE_START]).alias("cycle"), *[_num(line, p).alias(n) for n, p in numbers.items()])
    t = t.where(F.col("is_end") | F.col("is_start") | F.coalesce(*numbers).isNotNull())
    end = F.col("is_end").cast("long")
    t = running_sum(t, ["file"], ["line_no"], end + F.col("is_start").cast("long"), (F.col("line_no") / LINE_BLOCK).cast("long"), "segment")
    t = t.withColumn("segment", F.col("segment") - end)
    a = t.groupBy("file", "segment").agg(
        F.max("cycle").alias("cycle"),
        F.max(F.when(F.col("is_end"), F.col("ts"))).alias("ended_at"),
        F.max(F.col("duration")).alias("duration"),
        F.sum("total").alias("total"), F.sum("new").alias("new"), F.sum("upd").alias("upd"),
        F.sum("comments").alias("comments"), F.sum("up_notes").alias("up_notes"), F.sum("up_comments").alias("up_comments"),
        F.min_by("nb", F.when(F.col("nb").isNotNull(), F.col("line_no"))).alias("nb"),
        F.max_by("na", F.when(F.col("na").isNotNull(), F.col("line_no"))).alias("na"),
        F.min_by("cb", F.when(F.col("cb").isNotNull(), F.col("line_no"))).alias("cb"),
        F.max_by("ca", F.when(F.col("ca").isNotNull(), F.col("line_no"))).alias("ca"),
    ).where(F.col("cycle").isNotNull())
    explicit = F.when(F.col("total").isNotNull() | F.col("up_notes").isNotNull(),
                      F.coalesce("total", F.lit(0)) + F.coalesce("up_notes", F.lit(0)))
    snapshot = F.when(F.col("na").isNotNull() & F.col("nb").isNotNull(), F.greatest(F.col("na") - F.col("nb"), F.lit(0)))
    notes = F.coalesce(explicit, snapshot, F.lit(0))
    nu = F.coalesce("new", F.lit(0)) + F.coalesce("upd", F.lit(0))
    notes = F.when(nu > 0, nu).otherwise(notes)
    c_explicit = F.when(F.col("comments").isNotNull() | F.col("up_comments").isNotNull(),
                        F.coalesce("comments", F.lit(0)) + F.coalesce("up_comments", F.lit(0)))
    c_snap = F.when(F.col("ca").isNotNull() & F.col("cb").isNotNull(), F.greatest(F.col("ca") - F.col("cb"), F.lit(0)))
    out = a.select(
        "file", "cycle", "ended_at", "duration", notes.cast("long").alias("notes"),
        F.coalesce(F.col("new"), F.col("up_notes"), snapshot, F.lit(0)).cast("long").alias("new_notes"), F.coalesce("upd", F.lit(0)).cast("long").alias("updated_notes"),
        F.coalesce(c_explicit, c_snap, F.lit(0)).cast("long").alias("comments"),
    )
    return out.withColumn("notes_per_second", F.when(F.col("duration") > 0, F.col("notes") / F.col("duration")))


# --------------------------------------------------------------------------- ETL logs

FACTS = [r"Processed (\d+) facts", r"(\d+) facts processed"]
NEW_FACTS = [r"(\d+) new facts"]
UPDATED_FACTS = [r"(\d+) updated facts"]
DIMENSIONS = [r"Updated (\d+) dimensions", r"(\d+) dimensions updated"]


def etl_volumes(logs: DataFrame, prefix: str = "etl/") -> DataFrame:
    """Facts processed, new and updated facts and dimensions updated per ETL file and day."""
    line = F.col("line")
    t = logs.where(under(prefix) & F.col("ts").isNotNull()).select(
        "file", F.to_date("ts").alias("day"),
        _first_num(line, FACTS).alias("facts"), _first_num(line, NEW_FACTS).alias("new_facts"),
        _first_num(line, UPDATED_FACTS).alias("updated_facts"), _first_num(line, DIMENSIONS).alias("dimensions"),
    ).where(F.coalesce("facts", "new_facts", "updated_facts", "dimensions").isNotNull())
    return t.groupBy("file", "day").agg(*[F.sum(c).cast("long").alias(c) for c in ("facts", "new_facts", "updated_facts", "dimensions")])


ETL_VOLUMES_SQL = PARSED_SQL + """
, t AS (SELECT file, ts::DATE AS day,
          coalesce(try_cast(nullif(regexp_extract(line, 'Processed (\\d+) facts', 1), '') AS BIGINT),
                   try_cast(nullif(regexp_extract(line, '(\\d+) facts processed', 1), '') AS BIGINT)) AS facts,
          try_cast(nullif(regexp_extract(line, '(\\d+) new facts', 1), '') AS BIGINT) AS new_facts,
          try_cast(nullif(regexp_extract(line, '(\\d+) updated facts', 1), '') AS BIGINT) AS updated_facts,
          coalesce(try_cast(nullif(regexp_extract(line, 'Updated (\\d+) dimensions', 1), '') AS BIGINT),
                   try_cast(nullif(regexp_extract(line, '(\\d+) dimensions updated', 1), '') AS BIGINT)) AS dimensions
   FROM parsed WHERE starts_with(file, 'etl/') AND ts IS NOT NULL)
SELECT file, day, sum(facts)::BIGINT AS facts, sum(new_facts)::BIGINT AS new_facts, sum(updated_facts)::BIGINT AS updated_facts,
       sum(dimensions)::BIGINT AS dimensions
FROM t WHERE coalesce(facts, new_facts, updated_facts, dimensions) IS NOT NULL GROUP BY 1, 2
"""

TIMING = r"\[TIMING\] Stage: (.+?) - Duration: (\d+(?:\.\d+)?) seconds"
FINISHED = r"FINISHED __(\w+) IN"
TOOK = r"^Took: (\d+)h:(\d+)m:(\d+)s"


def stage_timings(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = DAY) -> DataFrame:
    """Mean duration per stage and its slowest occurrence, from one-line and two-line timings.

    A two-line timing pairs a FINISHED line with the very next line of the same
    file, as an equi-join on ``(file, line_no + 1)``.
    """
    line = F.col("line")
    one = logs.where(in_window(as_of, window) & line.rlike(TIMING)).select(
        F.trim(F.regexp_extract(line, TIMING, 1)).alias("stage"),
        F.round(F.regexp_extract(line, TIMING, 2).cast("double")).alias("seconds"),
    )
    fin = logs.where(in_window(as_of, window) & line.rlike(FINISHED)).select(
        "file", (F.col("line_no") + 1).alias("next_no"),
        F.regexp_replace(F.regexp_extract(line, FINISHED, 1), "_", " ").alias("stage"),
    )
    took = logs.where(line.rlike(TOOK)).select(
        F.col("file").alias("tfile"), F.col("line_no").alias("tno"),
        (F.regexp_extract(line, TOOK, 1).cast("long") * 3600 + F.regexp_extract(line, TOOK, 2).cast("long") * 60
         + F.regexp_extract(line, TOOK, 3).cast("long")).cast("double").alias("seconds"),
    )
    two = fin.join(took, (fin.file == took.tfile) & (fin.next_no == took.tno)).select("stage", "seconds")
    u = one.unionByName(two)
    return u.groupBy("stage").agg(
        F.count("*").alias("occurrences"), F.avg("seconds").alias("avg_seconds"), F.max("seconds").cast("long").alias("max_seconds")
    )


STAGE_TIMINGS_SQL = PARSED_SQL + f"""
, one AS (SELECT trim(regexp_extract(line, '\\[TIMING\\] Stage: (.+?) - Duration: (\\d+(?:\\.\\d+)?) seconds', 1)) AS stage,
            round(regexp_extract(line, '\\[TIMING\\] Stage: (.+?) - Duration: (\\d+(?:\\.\\d+)?) seconds', 2)::DOUBLE) AS seconds
     FROM parsed WHERE {IN_24H} AND regexp_matches(line, '\\[TIMING\\] Stage: (.+?) - Duration: (\\d+(?:\\.\\d+)?) seconds')),
fin AS (SELECT file, line_no + 1 AS nx, replace(regexp_extract(line, 'FINISHED __(\\w+) IN', 1), '_', ' ') AS stage
        FROM parsed WHERE {IN_24H} AND regexp_matches(line, 'FINISHED __(\\w+) IN')),
took AS (SELECT file, line_no, (regexp_extract(line, '^Took: (\\d+)h:(\\d+)m:(\\d+)s', 1)::BIGINT * 3600
                + regexp_extract(line, '^Took: (\\d+)h:(\\d+)m:(\\d+)s', 2)::BIGINT * 60
                + regexp_extract(line, '^Took: (\\d+)h:(\\d+)m:(\\d+)s', 3)::BIGINT)::DOUBLE AS seconds
         FROM parsed WHERE regexp_matches(line, '^Took: (\\d+)h:(\\d+)m:(\\d+)s')),
u AS (SELECT * FROM one UNION ALL SELECT fin.stage, took.seconds FROM fin JOIN took ON took.file = fin.file AND took.line_no = fin.nx)
SELECT stage, count(*) AS occurrences, avg(seconds) AS avg_seconds, max(seconds)::BIGINT AS max_seconds FROM u GROUP BY 1
"""

VALIDATION = r"(MON-00[12])"


def log_validations(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = DAY) -> DataFrame:
    """Last status, issues and duration per validation id, and passes as ipct of its lines."""
    line = F.col("line")
    status = F.when(line.rlike("PASS|SUCCESS"), "PASS").when(line.rlike("FAIL|ERROR"), "FAIL")
    v = logs.where(in_window(as_of, window) & line.rlike(VALIDATION)).select(
        F.regexp_extract(line, VALIDATION, 1).alias("validation_id"), "ts", "file", "line_no", status.alias("status"),
        _num(line, r"(\d+) issues").alias("issues"), _num(line, r"(\d+(?:\.\d+)?) seconds", 1, "double").alias("seconds"),
    )
    a = v.groupBy("validation_id").agg(
        F.max_by(F.struct("status", "issues", "seconds"), F.struct("ts", "file", "line_no")).alias("l"),
        F.count("*").alias("lines"), F.count_if(F.col("status") == "PASS").alias("passes"),
    )
    return a.select("validation_id", "l.status", "l.issues", "l.seconds", "lines",
                    ipct(F.col("passes"), F.col("lines")).alias("pass_pct"))


LOG_VALIDATIONS_SQL = PARSED_SQL + f"""
, v AS (SELECT regexp_extract(line, '(MON-00[12])', 1) AS validation_id, ts, file, line_no,
          CASE WHEN regexp_matches(line, 'PASS|SUCCESS') THEN 'PASS' WHEN regexp_matches(line, 'FAIL|ERROR') THEN 'FAIL' END AS status,
          try_cast(nullif(regexp_extract(line, '(\\d+) issues', 1), '') AS BIGINT) AS issues,
          try_cast(nullif(regexp_extract(line, '(\\d+(?:\\.\\d+)?) seconds', 1), '') AS DOUBLE) AS seconds
   FROM parsed WHERE {IN_24H} AND regexp_matches(line, 'MON-00[12]'))
SELECT validation_id, arg_max_null(status, (ts, file, line_no)) AS status, arg_max_null(issues, (ts, file, line_no)) AS issues,
       arg_max_null(seconds, (ts, file, line_no)) AS seconds, count(*) AS lines,
       (100 * count(*) FILTER (WHERE status = 'PASS')) // count(*) AS pass_pct
FROM v GROUP BY 1
"""

MODE_WORDS = r"initial load|Initial load|Initial Load|INITIAL LOAD|incremental|Incremental|INCREMENTAL"
INITIAL_WORDS = r"initial load|Initial load|Initial Load|INITIAL LOAD"
RUN_DONE = r"completed successfully in (\d+) seconds"


def load_mode(logs: DataFrame, prefix: str = "etl/", max_facts: int = 100000, max_seconds: int = 3600) -> DataFrame:
    """Initial or incremental load per ETL file: keyword (confidence 100), else volume and duration (70)."""
    line = F.col("line")
    e = logs.where(under(prefix))
    kw = line.rlike(MODE_WORDS)
    a = e.groupBy("file").agg(
        F.max_by(line.rlike(INITIAL_WORDS), F.when(kw, F.col("line_no"))).alias("kw_initial"),
        F.sum(F.when(F.col("ts").isNotNull(), _first_num(line, FACTS))).alias("facts"),
        F.sum(_num(line, RUN_DONE)).alias("seconds"),
    )
    by_volume = (F.coalesce(F.col("facts"), F.lit(0)) > max_facts) | (F.coalesce(F.col("seconds"), F.lit(0)) > max_seconds)
    mode = F.when(F.col("kw_initial").isNotNull(), F.when(F.col("kw_initial"), "initial").otherwise("incremental")).otherwise(
        F.when(by_volume, "initial").otherwise("incremental"))
    conf = F.when(F.col("kw_initial").isNotNull(), 100).otherwise(70).cast("int")
    return a.select("file", mode.alias("mode"), conf.alias("confidence"))


LOAD_MODE_SQL = PARSED_SQL + """
, a AS (SELECT file,
          arg_max_null(regexp_matches(line, 'initial load|Initial load|Initial Load|INITIAL LOAD'), line_no)
            FILTER (WHERE regexp_matches(line, 'initial load|Initial load|Initial Load|INITIAL LOAD|incremental|Incremental|INCREMENTAL')) AS kw,
          sum(CASE WHEN ts IS NOT NULL THEN coalesce(try_cast(nullif(regexp_extract(line, 'Processed (\\d+) facts', 1), '') AS BIGINT),
                   try_cast(nullif(regexp_extract(line, '(\\d+) facts processed', 1), '') AS BIGINT)) END) AS facts,
          sum(try_cast(nullif(regexp_extract(line, 'completed successfully in (\\d+) seconds', 1), '') AS BIGINT)) AS seconds
   FROM parsed WHERE starts_with(file, 'etl/') GROUP BY file)
SELECT file, CASE WHEN kw IS NOT NULL THEN CASE WHEN kw THEN 'initial' ELSE 'incremental' END
                  WHEN coalesce(facts, 0) > 100000 OR coalesce(seconds, 0) > 3600 THEN 'initial' ELSE 'incremental' END AS mode,
       (CASE WHEN kw IS NOT NULL THEN 100 ELSE 70 END)::INTEGER AS confidence
FROM a
"""


# --------------------------------------------------------------------------- mart and export jobs

JOB_DONE = r"completed successfully|finished successfully"
JOB_SECONDS = r"in (\d+) seconds"


def job_log_summary(logs: DataFrame, prefixes: tuple[str, ...] = ("datamart/", "export/")) -> DataFrame:
    """Starts, successes, success ipct, last success and duration statistics per job log."""
    line = F.col("line")
    cond = None
    for p in prefixes:
        cond = under(p) if cond is None else cond | under(p)
    ok = line.rlike(JOB_DONE)
    d = F.when(ok, _num(line, JOB_SECONDS))
    t = logs.where(cond).select("file", "ts", "line_no", line.contains("started").alias("start"), ok.alias("ok"), d.alias("d"))
    a = t.groupBy("file").agg(
        F.count_if("start").alias("starts"), F.count_if("ok").alias("successes"),
        F.max_by(F.struct("ts", "d"), F.when(F.col("ok"), F.struct("ts", "line_no"))).alias("last"),
        F.avg(F.col("d").cast("double")).alias("avg_duration"), F.min("d").alias("min_duration"),
        F.max("d").alias("max_duration"), F.sum("d").alias("total_duration"),
    )
    return a.select(
        "file", "starts", "successes", ipct(F.col("successes"), F.col("starts")).alias("success_pct"),
        F.col("last.ts").alias("last_success"), F.col("last.d").alias("last_duration"),
        "avg_duration", "min_duration", "max_duration", F.col("total_duration").cast("long").alias("total_duration"),
    )


JOB_LOG_SUMMARY_SQL = PARSED_SQL + """
, t AS (SELECT file, ts, line_no, contains(line, 'started') AS st, regexp_matches(line, 'completed successfully|finished successfully') AS ok,
          CASE WHEN regexp_matches(line, 'completed successfully|finished successfully')
               THEN try_cast(nullif(regexp_extract(line, 'in (\\d+) seconds', 1), '') AS BIGINT) END AS d
   FROM parsed WHERE starts_with(file, 'datamart/') OR starts_with(file, 'export/'))
SELECT file, count(*) FILTER (WHERE st) AS starts, count(*) FILTER (WHERE ok) AS successes,
       (100 * successes) // nullif(starts, 0) AS success_pct,
       arg_max_null(ts, (ts, line_no)) FILTER (WHERE ok) AS last_success, arg_max_null(d, (ts, line_no)) FILTER (WHERE ok) AS last_duration,
       avg(d::DOUBLE) AS avg_duration, min(d) AS min_duration, max(d) AS max_duration, sum(d)::BIGINT AS total_duration
FROM t GROUP BY file
"""

#: Progress phrases of the mart and export jobs.
GAUGES = {
    "countries": r"processing (\d+) countries",
    "parallelism": r"with (\d+) parallel threads",
    "users_processed": r"(\d+) users processed",
    "users_pending": r"users processed, (\d+) pending",
    "progress_pct": r"progress (\d+) percent",
    "records": r"(\d+) records",
}
LAST_UPDATE = r"last update (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})"


def log_gauges(logs: DataFrame, prefixes: tuple[str, ...] = ("datamart/", "export/", "marts/"), gauges: dict[str, str] = GAUGES) -> DataFrame:
    """Last reported value per job log for each named gauge pattern, and the last update.

    The last update is the one the job reports or, where it reports none, the time of its last completed run.
    """
    line = F.col("line")
    last = lambda value: F.max_by(value, F.when(value.isNotNull(), F.col("line_no")))
    reported = F.try_to_timestamp(F.regexp_extract(line, LAST_UPDATE, 1), F.lit("yyyy-MM-dd HH:mm:ss"))
    completed = F.max(F.when(line.contains("completed successfully"), F.col("ts")))
    return logs.where(under(*prefixes)).groupBy("file").agg(
        *[last(_num(line, pattern)).alias(name) for name, pattern in gauges.items()], F.coalesce(last(reported), completed).alias("last_update"))


# --------------------------------------------------------------------------- map tiles, cron, checkers, downloads

HTTP_VERB = r"(?i)\b(GET|POST|PUT|DELETE)\b"


def access_log_rates(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = HOUR, prefix: str = "wms/") -> DataFrame:
    """Error lines as ipct of request lines; cache hits as ipct of hits + misses."""
    low = F.lower("line")
    t = logs.where(under(prefix) & in_window(as_of, window))
    err_words = low.rlike("error|exception|failed|failure")
    has_hit, has_miss, has_err = low.contains("hit"), low.contains("miss"), low.contains("error")
    a = t.agg(
        F.count_if(F.col("line").rlike(HTTP_VERB)).alias("requests"), F.count_if(err_words).alias("errors"),
        F.count_if(has_hit & ~has_miss & ~has_err).alias("hits"), F.count_if(has_miss & ~has_hit & ~has_err).alias("misses"),
    )
    return a.select("requests", "errors", "hits", "misses", ipct(F.col("errors"), F.col("requests")).alias("error_pct"),
                    ipct(F.col("hits"), F.col("hits") + F.col("misses")).alias("cache_hit_pct"))


ACCESS_LOG_RATES_SQL = PARSED_SQL + f"""
, a AS (SELECT count(*) FILTER (WHERE regexp_matches(line, '(?i)\\b(GET|POST|PUT|DELETE)\\b')) AS requests,
          count(*) FILTER (WHERE regexp_matches(lower(line), 'error|exception|failed|failure')) AS errors,
          count(*) FILTER (WHERE contains(lower(line), 'hit') AND NOT contains(lower(line), 'miss') AND NOT contains(lower(line), 'error')) AS hits,
          count(*) FILTER (WHERE contains(lower(line), 'miss') AND NOT contains(lower(line), 'hit') AND NOT contains(lower(line), 'error')) AS misses
   FROM parsed WHERE starts_with(file, 'wms/') AND {IN_1H})
SELECT *, (100 * errors) // nullif(requests, 0) AS error_pct, (100 * hits) // nullif(hits + misses, 0) AS cache_hit_pct FROM a
"""

CRON_CMD = r"CMD \((.*)\)\s*$"


def schedule_adherence(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = DAY, prefix: str = "cron/",
                       frequent: str = "processAPINotes.sh", frequent_runs: int = 96, frequent_gap: int = 1800,
                       daily_gap: int = 90000) -> DataFrame:
    """Cron runs per script in the window, shortfall against the schedule, time since last run, gap flag."""
    c = logs.where(under(prefix) & (F.col("source") == "CRON") & F.col("message").rlike(CRON_CMD) & (F.col("ts") <= ts_lit(as_of)))
    c = c.select(F.regexp_extract("message", CRON_CMD, 1).alias("script"), "ts")
    a = c.groupBy("script").agg(F.count_if(in_window(as_of, window)).alias("runs"), F.max("ts").alias("last"))
    is_freq = F.col("script").endswith(frequent)
    expected = F.when(is_freq, frequent_runs).otherwise(1)
    limit = F.when(is_freq, frequent_gap).otherwise(daily_gap)
    since = whole_seconds(ts_lit(as_of), F.col("last"))
    return a.select(
        "script", "runs", F.greatest(F.lit(0), expected - F.col("runs")).cast("long").alias("shortfall"),
        since.alias("since_last"), (since > limit).alias("gap"),
    )


SCHEDULE_ADHERENCE_SQL = PARSED_SQL + f"""
, c AS (SELECT regexp_extract(message, 'CMD \\((.*)\\)\\s*$', 1) AS script, ts FROM parsed
   WHERE starts_with(file, 'cron/') AND source = 'CRON' AND regexp_matches(message, 'CMD \\((.*)\\)\\s*$') AND ts <= {ASOF})
SELECT script, count(*) FILTER (WHERE {IN_24H}) AS runs,
       greatest(0, CASE WHEN ends_with(script, 'processAPINotes.sh') THEN 96 ELSE 1 END - runs)::BIGINT AS shortfall,
       floor(epoch({ASOF}) - epoch(max(ts)))::BIGINT AS since_last,
       since_last > CASE WHEN ends_with(script, 'processAPINotes.sh') THEN 1800 ELSE 90000 END AS gap
FROM c GROUP BY script
"""

PASS_MARK = "PASS|✓"
FAIL_MARK = "FAIL|✗"
WARN_MARK = "WARNING|⚠"
TOOL_ERRORS = r"exit code: 127|exit code: 3|command not found|syntax error|does not exist|ERROR:"


def check_report_summary(logs: DataFrame, prefix: str = "checks/", penalty: int = 10) -> DataFrame:
    """Per checker report: pass, fail and warning lines, tool errors and the resulting score."""
    line = F.col("line")
    a = logs.where(under(prefix)).groupBy("file").agg(
        F.count_if(line.rlike(PASS_MARK)).alias("passes"), F.count_if(line.rlike(FAIL_MARK)).alias("fail_lines"),
        F.count_if(line.rlike(WARN_MARK)).alias("warnings"), F.count_if(line.rlike(TOOL_ERRORS)).alias("tool_errors"),
    )
    failures = F.greatest(F.lit(0), F.col("fail_lines") - F.col("tool_errors")).cast("long")
    return a.withColumn("failures", failures).withColumn(
        "score", F.when(F.col("failures") > 0, 100 - penalty).otherwise(100).cast("int"))


CHECK_REPORT_SUMMARY_SQL = PARSED_SQL + """
, a AS (SELECT file, count(*) FILTER (WHERE regexp_matches(line, 'PASS|✓')) AS passes,
          count(*) FILTER (WHERE regexp_matches(line, 'FAIL|✗')) AS fail_lines,
          count(*) FILTER (WHERE regexp_matches(line, 'WARNING|⚠')) AS warnings,
          count(*) FILTER (WHERE regexp_matches(line, 'exit code: 127|exit code: 3|command not found|syntax error|does not exist|ERROR:')) AS tool_errors
   FROM parsed WHERE starts_with(file, 'checks/') GROUP BY file)
SELECT *, greatest(0, fail_lines - tool_errors)::BIGINT AS failures,
       (CASE WHEN greatest(0, fail_lines - tool_errors) > 0 THEN 90 ELSE 100 END)::INTEGER AS score
FROM a
"""

ATTEMPT = "getNewNotesFromApi"
DOWNLOADED = "Successfully downloaded notes from API"
DOWNLOAD_ERROR = r"error|failed|exception|timeout|connection refused|HTTP [45]\d\d"


def download_success(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = DAY, prefix: str = "daemon/") -> DataFrame:
    """Download attempts, successes (capped at attempts) and success ipct."""
    line = F.col("line")
    t = logs.where(under(prefix) & in_window(as_of, window))
    a = t.agg(
        F.count_if(line.contains(ATTEMPT)).alias("attempts"), F.count_if(line.contains(DOWNLOADED)).alias("ok"),
        F.count_if(line.contains("download") & line.rlike(DOWNLOAD_ERROR)).alias("error_lines"),
    )
    succ = F.least(F.when(F.col("error_lines") == 0, F.col("attempts")).otherwise(F.col("ok")), F.col("attempts"))
    return a.select("attempts", succ.alias("successes"), "error_lines").withColumn(
        "success_pct", F.coalesce(ipct(F.col("successes"), F.col("attempts")), F.lit(100).cast("long")))


DOWNLOAD_SUCCESS_SQL = PARSED_SQL + f"""
, a AS (SELECT count(*) FILTER (WHERE contains(line, 'getNewNotesFromApi')) AS attempts,
          count(*) FILTER (WHERE contains(line, 'Successfully downloaded notes from API')) AS ok,
          count(*) FILTER (WHERE contains(line, 'download') AND regexp_matches(line, 'error|failed|exception|timeout|connection refused|HTTP [45]\\d\\d')) AS error_lines
   FROM parsed WHERE starts_with(file, 'daemon/') AND {IN_24H})
SELECT attempts, least(CASE WHEN error_lines = 0 THEN attempts ELSE ok END, attempts) AS successes, error_lines,
       coalesce((100 * least(CASE WHEN error_lines = 0 THEN attempts ELSE ok END, attempts)) // nullif(attempts, 0), 100) AS success_pct
FROM a
"""


def absence_alerts(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, silent_after: int = DAY,
                   cycle_every: int = 300, download_every: int = HOUR, daemon: str = "daemon/") -> DataFrame:
    """Expected log sources with no recent evidence: silent files, missing cycles and missing downloads."""
    line = F.col("line")
    cyc = line.rlike(rf"Cycle \d+ completed successfully|Cycle \d+ failed")
    dl = line.contains(DOWNLOADED)
    past = F.col("ts") <= ts_lit(as_of)
    a = logs.groupBy("file").agg(
        F.max("ts").alias("last"),
        F.max(F.when(cyc & past, F.col("ts"))).alias("last_cycle"),
        F.max(F.when(dl & past, F.col("ts"))).alias("last_download"),
    )
    is_d = under(daemon)
    silent = F.col("last").isNull() | (F.col("last") <= ts_lit(as_of - dt.timedelta(seconds=silent_after)))
    no_cyc = is_d & ~F.coalesce(trailing("last_cycle", as_of, cycle_every), F.lit(False))
    no_dl = is_d & ~F.coalesce(trailing("last_download", as_of, download_every), F.lit(False))
    cands = F.array(
        F.struct(silent.alias("fire"), F.lit("log_silent").alias("alert_type"), F.lit("warning").alias("alert_level"),
                 F.col("last").alias("last_seen")),
        F.struct(no_cyc.alias("fire"), F.lit("cycle_missing").alias("alert_type"), F.lit("critical").alias("alert_level"),
                 F.col("last_cycle").alias("last_seen")),
        F.struct(no_dl.alias("fire"), F.lit("download_missing").alias("alert_type"), F.lit("warning").alias("alert_level"),
                 F.col("last_download").alias("last_seen")),
    )
    return a.select("file", F.inline(cands)).where("fire").drop("fire")


ABSENCE_ALERTS_SQL = PARSED_SQL + f"""
, a AS (SELECT file, max(ts) AS last,
          max(ts) FILTER (WHERE ts <= {ASOF} AND regexp_matches(line, 'Cycle \\d+ completed successfully|Cycle \\d+ failed')) AS last_cycle,
          max(ts) FILTER (WHERE ts <= {ASOF} AND contains(line, 'Successfully downloaded notes from API')) AS last_download
   FROM parsed GROUP BY file)
SELECT file, 'log_silent' AS alert_type, 'warning' AS alert_level, last AS last_seen FROM a
 WHERE last IS NULL OR last <= {ASOF} - INTERVAL 24 HOUR
UNION ALL
SELECT file, 'cycle_missing', 'critical', last_cycle FROM a
 WHERE starts_with(file, 'daemon/') AND NOT coalesce(last_cycle > {ASOF} - INTERVAL 5 MINUTE, false)
UNION ALL
SELECT file, 'download_missing', 'warning', last_download FROM a
 WHERE starts_with(file, 'daemon/') AND NOT coalesce(last_download > {ASOF} - INTERVAL 1 HOUR, false)
"""

ANALYZE = "ANALYZE"
SKIPPED = r"SKIPPED|[Ss]kipped"
OPTIMIZED = r"optimi[sz]ed"
SAVED = r"saved (\d+(?:\.\d+)?) seconds"
SEQUENCE_SYNC = r"(?i)sequence.*sync|sync.*sequence"
VALIDATED = r"FINISHED __VALIDATE"
TOOK = r"^Took: (\d+)h:(\d+)m:(\d+)s"


def validation_times(logs: DataFrame) -> DataFrame:
    """Mean seconds of the validations of each file that took any time.

    A ``Took:`` line gives the duration of the step named on the line before it, so both meet under one line number.
    """
    line = F.col("line")
    named = line.rlike(VALIDATED)
    seconds = _num(line, TOOK, 1) * 3600 + _num(line, TOOK, 2) * 60 + _num(line, TOOK, 3)
    steps = logs.where(named | line.rlike(TOOK)).groupBy("file", (F.col("line_no") + named.cast("int")).alias("at")).agg(
        F.bool_or(named).alias("named"), F.max(seconds).alias("seconds"))
    return steps.where(F.col("named") & (F.col("seconds") > 0)).groupBy("file").agg(F.avg("seconds").alias("mean_validation_seconds"))


def optimization_stats(logs: DataFrame, prefixes: tuple[str, ...] = DAEMONS) -> DataFrame:
    """Statistics-cache hits and misses, skipped and optimised checks, sequence syncs and time saved per daemon file.

    An ANALYZE line that names neither a hit nor a miss, such as a refresh, counts as
    neither.  Time saved is the skipped checks times the mean time of a validation,
    plus stated savings.
    """
    line = F.col("line")
    t = logs.where(under(*prefixes))
    cache = lambda word: F.count_if(line.contains(ANALYZE) & F.lower(line).rlike(rf"\b{word}\b"))
    a = t.groupBy("file").agg(
        cache("hit").alias("cache_hits"), cache("miss").alias("cache_misses"),
        F.count_if(line.rlike(SKIPPED)).alias("skipped"), F.count_if(line.rlike(OPTIMIZED)).alias("optimized"),
        F.count_if(line.rlike(SEQUENCE_SYNC)).alias("sequence_syncs"), F.sum(_num(line, SAVED, 1, "double")).alias("stated_savings"))
    return a.join(validation_times(t), "file", "left").select(
        "file", "cache_hits", "cache_misses", ipct(F.col("cache_hits"), F.col("cache_hits") + F.col("cache_misses")).alias("hit_pct"),
        "skipped", "optimized", "sequence_syncs",
        (F.col("skipped") * F.coalesce("mean_validation_seconds", F.lit(0.0)) + F.coalesce("stated_savings", F.lit(0.0))).alias("seconds_saved"))


ETL_OK = r"ETL.*?(?:completed successfully|finished) in (\d+) seconds"
ETL_FAIL = r"ETL.*?(?:failed|error|FATAL)"
ETL_NUMBER = r"Execution (\d+)"


def etl_run_stats(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, window: int = DAY, prefix: str = "etl/") -> DataFrame:
    """Per ETL log over the window: last execution number and duration, duration statistics, outcomes and run rates.

    Runs per hour are ``n div (span div 3600 + 1)`` over the span of the runs (0
    without a span); runs in the last hour are counted as well.
    """
    line = F.col("line")
    ok = line.rlike(ETL_OK)
    bad = ~ok & line.rlike(ETL_FAIL)
    t = logs.where(under(prefix) & in_window(as_of, window) & (ok | bad)).select(
        "file", "ts", "line_no", ok.alias("ok"), _num(line, ETL_NUMBER).alias("execution"),
        F.when(ok, _num(line, ETL_OK)).alias("duration"))
    d = F.col("duration")
    a = t.groupBy("file").agg(
        F.max_by(F.struct("execution", "duration"), F.struct("ts", "line_no")).alias("last"),
        F.avg(d.cast("double")).alias("avg_duration"), F.min(d).alias("min_duration"), F.max(d).alias("max_duration"),
        F.count_if("ok").alias("successes"), F.count_if(~F.col("ok")).alias("failures"),
        F.count("*").alias("runs"), ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 1_000_000).cast("long").alias("span"),
        F.count_if(in_window(as_of, HOUR)).alias("runs_last_hour"),
    )
    per_hour = F.when(F.col("span") > 0, (F.col("runs") / (F.floor(F.col("span") / 3600) + 1)).cast("long")).otherwise(0)
    return a.select(
        "file", F.col("last.execution").alias("last_execution"), F.col("last.duration").alias("last_duration"),
        "avg_duration", "min_duration", "max_duration", "successes", "failures",
        ipct(F.col("successes"), F.col("runs")).alias("success_pct"), per_hour.alias("runs_per_hour"), "runs_last_hour")


ETL_RUN_STATS_SQL = PARSED_SQL + f"""
, t AS (SELECT file, ts, line_no, regexp_matches(line, 'ETL.*?(?:completed successfully|finished) in (\\d+) seconds') AS ok,
          try_cast(nullif(regexp_extract(line, 'Execution (\\d+)', 1), '') AS BIGINT) AS execution,
          CASE WHEN regexp_matches(line, 'ETL.*?(?:completed successfully|finished) in (\\d+) seconds')
               THEN regexp_extract(line, 'ETL.*?(?:completed successfully|finished) in (\\d+) seconds', 1)::BIGINT END AS duration
   FROM parsed WHERE starts_with(file, 'etl/') AND {IN_24H}
     AND regexp_matches(line, 'ETL.*?(?:completed successfully|finished) in (\\d+) seconds|ETL.*?(?:failed|error|FATAL)'))
SELECT file, arg_max_null(execution, (ts, line_no)) AS last_execution, arg_max(duration, (ts, line_no)) FILTER (WHERE ok) AS last_duration,
       avg(duration::DOUBLE) AS avg_duration, min(duration) AS min_duration, max(duration) AS max_duration,
       count(*) FILTER (WHERE ok) AS successes, count(*) FILTER (WHERE NOT ok) AS failures,
       (100 * count(*) FILTER (WHERE ok)) // count(*) AS success_pct,
       CASE WHEN (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 > 0
            THEN count(*) // ((epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 // 3600 + 1) ELSE 0 END AS runs_per_hour,
       count(*) FILTER (WHERE {IN_1H}) AS runs_last_hour
FROM t GROUP BY file
"""

RECEIVED = r"received (\d+) notes, created_at: \"([0-9: -]+)\""


def upstream_batches(logs: DataFrame, prefix: str = "api/") -> DataFrame:
    """API response lines: ``(ts, records, newest)`` with the newest record time the upstream reported."""
    line = F.col("line")
    r = logs.where(under(prefix) & line.rlike(RECEIVED))
    return r.select("ts", F.regexp_extract(line, RECEIVED, 1).cast("long").alias("records"),
                    F.try_to_timestamp(F.regexp_extract(line, RECEIVED, 2), F.lit("yyyy-MM-dd HH:mm:ss")).alias("newest"))


# --------------------------------------------------------------------------- table-level jobs


def _logs(fn):
    return table_job(fn, ['log_lines'], adapt=log_records)


def _all_logs(fn):
    """A report over the lines of both log tables."""

    def run(spark: SparkSession, base: str) -> DataFrame:
        lines = read_table(spark, base, "log_lines").unionByName(read_table(spark, base, "service_logs"))
        return fn(log_records(lines))

    run.__doc__ = fn.__doc__
    return run


def log_ingest_report(spark: SparkSession, base: str) -> DataFrame:
    return log_ingest(read_table(spark, base, "log_lines"))


search_logs_report = _logs(search_logs)
log_level_stats_report = _logs(log_level_stats)
top_log_errors_report = _logs(top_log_errors)
log_error_rate_report = _logs(log_error_rate)
log_error_patterns_report = _logs(log_error_patterns)
api_log_metrics_report = _logs(api_log_metrics)
api_log_volumes_report = _logs(api_log_volumes)
daemon_cycle_stats_report = _logs(daemon_cycle_stats)
cycle_volumes_report = _all_logs(cycle_volumes)
new_log_messages_report = _all_logs(new_log_messages)
etl_volumes_report = _logs(etl_volumes)
stage_timings_report = _logs(stage_timings)
log_validations_report = _logs(log_validations)
load_mode_report = _logs(load_mode)
job_log_summary_report = _logs(job_log_summary)
log_gauges_report = _all_logs(log_gauges)
access_log_rates_report = _logs(access_log_rates)
schedule_adherence_report = _logs(schedule_adherence)
check_report_summary_report = _logs(check_report_summary)
download_success_report = _logs(download_success)
absence_alerts_report = _logs(absence_alerts)
optimization_stats_report = _all_logs(optimization_stats)
etl_run_stats_report = _logs(etl_run_stats)


normalise_module(globals())
