"""Raw log files: line numbering per file on read, and following rotated files as a stream.

The log lines below are made up for the tests.
"""

from pulsegrid.operators import dbstats, fleet
from pulsegrid.sources.logs import read_log_files
from pulsegrid.streaming import jobs

A = ["2024-03-31 10:00:00 [INFO] daemon: Cycle 1 completed successfully in 5 seconds",
     "2024-03-31 10:00:01 [ERROR] daemon: Cycle 2 failed",
     "   continuation line"]
B = [f"[2024-03-31 11:00:{i:02d}] WARNING: GET https://x.test/a 500 error" for i in range(50)]


def write(root, rel, lines):
    p = root / rel
    p.parent.mkdir(parents=True, exist_ok=True)
    p.write_text("\n".join(lines) + "\n")


def test_read_log_files_numbers_lines_across_blocks(spark, tmp_path):
    """A file read as many splits is numbered in line order across them."""
    lines = [f"2024-03-31 12:{i // 60:02d}:{i % 60:02d} [INFO] etl: row {i} " + "x" * (i % 37) for i in range(3000)]
    write(tmp_path, "etl/big.log", lines)
    write(tmp_path, "daemon/a.log", A)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_log_files(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path / "etl")).rdd.getNumPartitions() > 10
        got = {(r.file, r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [got[("etl/big.log", i + 1)] for i in range(3000)] == lines
    assert len(got) == 3003


def test_read_log_files_numbers_lines_in_order(spark, tmp_path):
    write(tmp_path, "daemon/a.log", A)
    write(tmp_path, "api/b.log", B)
    df = read_log_files(spark, str(tmp_path))
    got = {(r.file, r.line_no): r.line for r in df.collect()}
    assert got[("daemon/a.log", 3)] == "   continuation line"
    assert [got[("api/b.log", i + 1)] for i in range(50)] == B
    assert len(got) == 53


def test_follow_rotated_files(spark, tmp_path):
    logs = tmp_path / "logs"
    work = str(tmp_path / "work")
    write(logs, "daemon/a.log", A)
    jobs.stream_log_files(spark, str(logs), work)
    write(logs, "api/b.log", B)
    jobs.stream_log_files(spark, str(logs), work)
    out = jobs.log_follow_result(spark, work)
    assert out.count() == 51
    assert out.where("level = 'ERROR'").count() == 1


def test_process_and_activity(spark):
    import datetime as dt

    t = dt.datetime(2024, 3, 31)
    # Made-up process samples and database counters.
    p = spark.createDataFrame([("h", t, 1, "postgres: writer", 5.0, 100), ("h", t, 2, "postgres: wal", 2.0, 50),
                               ("h", t, 3, "python etl.py", 30.0, 900), ("h", t, 4, "bash", 1.0, 1)],
                              "host string, round_ts timestamp, pid int, command string, cpu_percent double, rss_kb long")
    fam = {r.family: (r.cpu_percent, r.processes) for r in fleet.process_utilization(p, {"db": "^postgres", "etl": "etl"}).collect()}
    assert fam == {"db": (7.0, 2), "etl": (30.0, 1)}
    s = spark.createDataFrame([("db", t, 100, 1, 0, 910, 90), ("db", t + dt.timedelta(hours=1), 103, 2, 0, 90, 100)],
                              "instance string, snapshot_ts timestamp, commits long, rollbacks long, deadlocks long, blks_hit long, blks_read long")
    # The hits were reset in between: 90 of them and 10 reads are new.
    got = dbstats.database_activity(s).first()
    assert (got.seconds, got.commits, got.rollback_pct, got.cache_hit_pct) == (3600, 3, 25.0, 90.0)
