"""Schema-on-read parsing of log lines.

Four layouts are recognised, in priority order::

    TS [LEVEL] source: msg
    TS - [file:function:line - ]LEVEL - msg
    [TS] LEVEL: msg
    MMM d HH:mm:ss host CRON[pid]: msg          (cron syslog, no year)

``TS`` is ``yyyy-MM-dd HH:mm:ss`` with a space or ``T``; fractions and offsets
are ignored and the time is read as UTC.  Any other line (stack continuations,
``Took:`` lines) keeps a null time, level and source, and the whole line as its
message.  Parsing is a projection of ``rlike`` / ``regexp_extract`` calls, so it
runs inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.ordered import running_count
from pulsegrid.sources.tables import prepare

TS = r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:[.,]\d+)?(?:Z|[+-]\d{2}:?\d{2})?"
BRACKET = rf"(?s)^{TS} \[([^\]]+)\] (.+?): (.*)$"
DASHED = rf"(?s)^{TS} - (?:(\S+:\S+:\d+) - )?(\w+) - (.*)$"
BRACKET_TS = rf"(?s)^\[{TS}\] (\w+): (.*)$"
CRON = r"(?s)^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) CRON\[(\d+)\]: (.*)$"

# Cron syslog lines carry no year.
CRON_YEAR = 2024

LOG_COLUMNS = ["file", "line_no", "ts", "level", "source", "message", "line"]


def _ts(date: Column, time: Column) -> Column:
    return F.try_to_timestamp(F.concat_ws(" ", date, time), F.lit("yyyy-MM-dd HH:mm:ss"))


def parse_lines(lines: DataFrame, cron_year: int = CRON_YEAR) -> DataFrame:
    """``(file, line_no, line)`` to ``(file, line_no, ts, level, source, message, line)``."""
    line = F.col("line")
    x = F.regexp_extract
    b = line.rlike(BRACKET)
    d = line.rlike(DASHED)
    bt = line.rlike(BRACKET_TS)
    c = line.rlike(CRON)
    cron_ts = F.try_to_timestamp(
        F.concat_ws(" ", F.lit(str(cron_year)), x(line, CRON, 1), x(line, CRON, 2), x(line, CRON, 3)),
        F.lit("yyyy MMM d HH:mm:ss"),
    )
    ts = (
        F.when(b, _ts(x(line, BRACKET, 1), x(line, BRACKET, 2)))
        .when(d, _ts(x(line, DASHED, 1), x(line, DASHED, 2)))
        .when(bt, _ts(x(line, BRACKET_TS, 1), x(line, BRACKET_TS, 2)))
        .when(c, cron_ts)
    )
    level = (
        F.when(b, x(line, BRACKET, 3)).when(d, x(line, DASHED, 4)).when(bt, x(line, BRACKET_TS, 3))
    )
    dashed_src = x(line, DASHED, 3)
    source = (
        F.when(b, x(line, BRACKET, 4))
        .when(d, F.when(dashed_src != "", dashed_src))
        .when(c, F.lit("CRON"))
    )
    message = (
        F.when(b, x(line, BRACKET, 5)).when(d, x(line, DASHED, 5)).when(bt, x(line, BRACKET_TS, 4))
        .when(c, x(line, CRON, 6)).otherwise(line)
    )
    return lines.select(
        "file", "line_no", ts.alias("ts"), level.alias("level"), source.alias("source"), message.alias("message"), "line"
    )


def log_records(log_lines: DataFrame) -> DataFrame:
    """Parsed records of a line table, one per row: filters on the records reach the scan."""
    return parse_lines(log_lines)


def read_log_files(spark: SparkSession, path: str, glob: str = "*.log", root: str | None = None) -> DataFrame:
    """Read a tree of text log files into ``(file, line_no, line)`` in line order per file.

    The text source has no line number: lines are ordered inside each file by the
    split offset and a monotonically increasing id taken straight after the
    scan.  ``file`` is the path relative to ``root`` (default: ``path``).
    """
    prepare(spark)
    raw = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(path)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("mid"),
            F.col("value").alias("line"),
        )
    )
    prefix = (root or path).rstrip("/") + "/"
    rel = F.regexp_replace(F.regexp_replace("path", "^file:", ""), "^" + _quote(prefix.replace("file:", "")), "")
    # Line numbers count within each (file, block) and add the line counts of the file's
    # earlier blocks, so a large file is numbered by as many tasks as it has blocks.
    numbered = running_count(raw, ["path"], ["block", "mid"], F.lit(True), F.col("block"), "line_no")
    return numbered.select(rel.alias("file"), F.col("line_no").cast("long").alias("line_no"), "line")


def _quote(s: str) -> str:
    import re

    return re.escape(s)


def write_parsed(records: DataFrame, path: str, mode: str = "append") -> None:
    """Write parsed records as a table partitioned by file."""
    records.write.mode(mode).partitionBy("file").parquet(path)
