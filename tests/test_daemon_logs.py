"""Cycle volumes, gauges and savings recomputed from made-up lines and, line by line, from the log tables."""

import os
import re
from collections import defaultdict

import pytest

from pulsegrid.operators import logs
from pulsegrid.sources.logs import log_records
from pulsegrid.sources.tables import SCHEMAS, read_table


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def lines_of(spark, base, *folders):
    found = defaultdict(list)
    for table in ("log_lines", "service_logs"):
        for r in read_table(spark, base, table).orderBy("file", "line_no").collect():
            if r.file.startswith(folders):
                found[r.file].append(r.line)
    return found


def records(spark, lines, file="loader/a.log"):
    return log_records(spark.createDataFrame([(file, i + 1, t) for i, t in enumerate(lines)], SCHEMAS["log_lines"]))


def test_volumes_of_each_kind_of_cycle(spark):
    at = "2024-03-01 00:00:00 [INFO] loader: "
    row = "2024-03-01 00:00:00.000100+00 |  "
    lines = [
        at + "Cycle 1 started", at + "9 notes processed, 4 new notes, 3 updated notes", at + "Processed 5 comments", at + "Cycle 1 completed successfully in 2 seconds",
        at + "Cycle 2 started", row + "8 | Uploaded new notes",  # this cycle has no end line
        at + "Cycle 3 started", row + "100 | current notes - before", row + "7 | current comments - before", row + "130 | current notes - after",
        row + "6 | current comments - after", at + "Cycle 3 completed successfully in 10 seconds", at + "Cycle 4 started", at + "Cycle 4 failed: disk full",
    ]
    got = {r.cycle: (r.duration, r.notes, r.new_notes, r.updated_notes, r.comments, r.notes_per_second) for r in logs.cycle_volumes(records(spark, lines)).collect()}
    assert got == {1: (2, 7, 4, 3, 5, 3.5), 2: (None, 8, 8, 0, 0, None), 3: (10, 30, 30, 0, 0, 3.0), 4: (None, 0, 0, 0, 0, None)}


def test_last_duration_is_that_of_the_last_success(spark):
    at = "2024-03-31 %s:00:00 [INFO] daemon: Cycle "
    lines = [at % "09" + "3 completed successfully in 9 seconds", at % "10" + "4 completed successfully in 7 seconds", at % "11" + "5 failed: disk full"]
    stats = logs.daemon_cycle_stats(records(spark, lines, "daemon/a.log").union(records(spark, lines[2:], "daemon/b.log")))
    got = {r.file: (r.last_cycle, r.last_duration, r.avg_duration, r.successes, r.failures, r.success_pct) for r in stats.collect()}
    assert got == {"daemon/a.log": (5, 7, 8.0, 2, 1, 66), "daemon/b.log": (5, None, None, 0, 1, 0)}


def test_every_cycle_of_the_tables_is_there(spark, base):
    want = defaultdict(int)
    for file, lines in lines_of(spark, base, "daemon/", "loader/").items():
        running = False
        for t in lines:
            if re.search(r"Cycle \d+ started", t):
                want[file] += 1
                running = True
            elif re.search(r"Cycle \d+ (completed successfully in|failed|error)", t):
                want[file] += not running
                running = False
    got = defaultdict(int)
    for r in logs.cycle_volumes_report(spark, base).collect():
        got[r.file] += 1
        assert r.notes >= 0 and r.comments >= 0
    assert want and got == want


def test_savings_against_the_lines(spark, base):
    want = {}
    for file, lines in lines_of(spark, base, "daemon/", "loader/").items():
        took = [[int(n) for n in re.findall(r"\d+", b)] for a, b in zip(lines, lines[1:]) if "FINISHED __VALIDATE" in a and b.startswith("Took: ")]
        took = [h * 3600 + m * 60 + s for h, m, s in took if h or m or s]
        skipped = sum("SKIPPED" in t for t in lines)
        saved = sum(int(n) for t in lines for n in re.findall(r"saved (\d+) seconds", t))
        want[file] = (sum("ANALYZE" in t and " hit" in t for t in lines), sum("ANALYZE" in t and " miss" in t for t in lines), skipped,
                      round(skipped * (sum(took) / len(took) if took else 0) + saved, 6))
    got = {r.file: (r.cache_hits, r.cache_misses, r.skipped, round(r.seconds_saved, 6)) for r in logs.optimization_stats_report(spark, base).collect()}
    assert any(v[3] for v in want.values()) and got == want


def test_gauges_against_the_lines(spark, base):
    patterns = {"countries": r"processing (\d+) countries", "users_pending": r"users processed, (\d+) pending", "progress_pct": r"progress (\d+) percent", "records": r"(\d+) records"}
    got = {r.file: r for r in logs.log_gauges_report(spark, base).collect()}
    for file, lines in lines_of(spark, base, "datamart/", "export/", "marts/").items():
        for name, p in patterns.items():
            found = [int(m[1]) for t in lines if (m := re.search(p, t))]
            assert got[file][name] == (found[-1] if found else None)
        told = [m[1] for t in lines if (m := re.search(r"last update (\S+ \S+)", t))]
        assert not told or str(got[file].last_update) == told[-1]
