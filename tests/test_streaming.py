"""Streams equal their batch twins across several micro-batches and a restart from the checkpoint."""

import os
import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest

from pulsegrid.operators import alerts, metrics, traffic
from pulsegrid.sources.logs import log_records
from pulsegrid.sources.tables import read_table
from pulsegrid.streaming import jobs
from tests.compare import rows_of_spark


def split_table(src_base, dst_base, name, parts):
    """Copy a table, in event-time order, into ``parts`` files; return the file paths (not yet placed).

    The generated files are not in time order; staging them by time gives the
    in-time arrival that a stream must reproduce exactly.
    """
    t = pq.read_table(os.path.join(src_base, f"{name}.parquet"))
    key = "ts" if "ts" in t.column_names else None
    if key:
        t = t.sort_by([(key, "ascending")])
    os.makedirs(os.path.join(dst_base, f"{name}.parquet"), exist_ok=True)
    step = (t.num_rows + parts - 1) // parts
    staged = os.path.join(dst_base, "_staged", name)
    os.makedirs(staged, exist_ok=True)
    paths = []
    for i in range(parts):
        p = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def place(dst_base, name, paths):
    for p in paths:
        shutil.copy(p, os.path.join(dst_base, f"{name}.parquet", os.path.basename(p)))


def same(a, b):
    assert sorted(map(repr, rows_of_spark(a))) == sorted(map(repr, rows_of_spark(b)))


@pytest.fixture()
def staged(tmp_path, small):
    return str(tmp_path / "tables"), small


def test_rollups_restart(spark, staged, tmp_path):
    dst, src = staged
    files = split_table(src, dst, "metric_samples", 4)
    work = str(tmp_path / "work")
    place(dst, "metric_samples", files[:2])
    jobs.stream_metric_rollups(spark, dst, work, max_files=1)
    place(dst, "metric_samples", files[2:])
    jobs.stream_metric_rollups(spark, dst, work, max_files=1)
    got = jobs.metric_rollups_result(spark, work).withColumnRenamed("window_start", "hour")
    want = metrics.hourly_rollup(read_table(spark, src, "metric_samples"))
    same(got.select(*want.columns), want)


def test_rate_limits_restart(spark, staged, tmp_path):
    dst, src = staged
    files = split_table(src, dst, "api_requests", 3)
    shutil.copy(os.path.join(src, "ip_list_actions.parquet"), os.path.join(dst, "ip_list_actions.parquet"))
    work = str(tmp_path / "work")
    place(dst, "api_requests", files[:1])
    jobs.stream_rate_limits(spark, dst, work, max_files=1)
    place(dst, "api_requests", files[1:])
    jobs.stream_rate_limits(spark, dst, work, max_files=1)
    got = jobs.rate_limits_result(spark, work)
    want = traffic.rate_limit_decisions(read_table(spark, src, "api_requests"), read_table(spark, src, "ip_list_actions"))
    same(got, want)


def test_log_follow_restart_counts_each_row_once(spark, staged, tmp_path):
    dst, src = staged
    files = split_table(src, dst, "log_lines", 3)
    work = str(tmp_path / "work")
    place(dst, "log_lines", files[:2])
    jobs.stream_log_follow(spark, dst, work, max_files=1)
    place(dst, "log_lines", files[2:])
    jobs.stream_log_follow(spark, dst, work, max_files=1)
    got = jobs.log_follow_result(spark, work)
    want = jobs.follow_logs(log_records(read_table(spark, src, "log_lines")))
    same(got, want)


def test_alert_lifecycle_equals_batch(spark, small):
    got = jobs.stream_alert_lifecycle_report(spark, small)
    a = read_table(spark, small, "alerts")
    kept = alerts.alert_intake(a).select("id")
    want = alerts.apply_alert_actions(a, read_table(spark, small, "alert_actions")).join(kept, "id", "left_semi")
    same(got.select(*want.columns), want)


def test_rule_episodes_equal_batch(spark, small):
    from pulsegrid.operators import rules

    got = jobs.stream_rule_alerts_report(spark, small)
    want = rules.rule_episodes(read_table(spark, small, "metric_samples"))
    same(got.select(*want.columns), want)
    assert got.select("rule").distinct().count() > 1


class KeyState:
    """State of one key between calls of a step."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_alerts_of_one_key_across_batches():
    from pulsegrid.functions import batches

    state, nan = KeyState(), float("nan")
    columns = ["created_us", "id", "alert_level", "start_status", "resolved_us"]

    def step(*rows):
        frames = [pd.DataFrame([r], columns=columns) for r in rows]
        return list(batches.dedup_step(("api", "slow", "m"), frames, state, 100))

    def kept(*rows):
        return [r for out in step(*rows) for r in out.values.tolist()]

    first = kept((20, "b", "info", "active", nan), (10, "a", "info", "active", 15.0), (20, None, "info", "active", nan), (10, "a", "info", "resolved", nan))
    assert [(r[0], r[7]) for r in first] == [("a", "active"), ("b", "active")]
    assert first[0][1:5] == ["api", "info", "slow", "m"] and first[0][8] == pd.Timestamp(15, unit="us")
    # Copies and alerts beside an open one put out nothing, not even an empty frame.
    assert step((20, "b", "info", "active", nan), (119, "c", "info", "active", nan)) == []
    assert [r[0] for r in kept((120, "d", "info", "active", nan))] == ["d"]
