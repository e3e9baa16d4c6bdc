"""Counter resets and country ranges against replays of made-up events and addresses."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from pulsegrid.operators import traffic

T0 = dt.datetime(2024, 3, 1)


def test_prior_counts_restart_at_a_reset(spark):
    rng = random.Random(3)
    at = lambda: T0 + dt.timedelta(seconds=rng.choice([rng.randint(0, 400), 60 * rng.randint(0, 6), 61]), microseconds=rng.choice([0, 0, 1]))
    requests = [(f"{i:04}", rng.choice(["a", "a", "a", "b"]), at()) for i in range(900)]
    resets = [(rng.choice("abc"), at()) for _ in range(25)] + [("a", requests[0][2]), ("a", requests[0][2])]
    minute = dt.timedelta(seconds=60)
    want = {}
    for i, ip, t in requests:
        gone = max((r for k, r in resets if k == ip and r <= t), default=dt.datetime.min)
        want[i] = sum(k == ip and (s, j) < (t, i) and s > t - minute and s > gone for j, k, s in requests)
    found = traffic.prior_since_reset(spark.createDataFrame(requests, "id string, ip_address string, ts timestamp"),
                                      spark.createDataFrame(resets, "ip_address string, ts timestamp"))
    assert {r.id: r.prior for r in found.collect()} == want and max(want.values()) > 60


def test_resets_count_across_spans_of_windows(spark):
    rng = random.Random(6)
    edge = 10 * traffic.SPAN  # seconds of a span of windows of 10 s
    at = lambda: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=edge * rng.randint(-1, 2) + rng.randint(-12, 12), microseconds=rng.choice([0, 0, 1]))
    requests = [(f"{i:03}", rng.choice(["a", "a", "b", None]), at()) for i in range(500)]
    resets = [(rng.choice(["a", "b", None]), at()) for _ in range(12)]
    resets += resets[:3]
    want = {}
    for i, ip, t in requests:
        gone = max((r for k, r in resets if k == ip and r <= t), default=dt.datetime.min)
        want[i] = sum(k == ip and (s, j) < (t, i) and s > max(t - dt.timedelta(seconds=10), gone) for j, k, s in requests)
    found = traffic.prior_since_reset(spark.createDataFrame(requests, "id string, ip_address string, ts timestamp"),
                                      spark.createDataFrame(resets, "ip_address string, ts timestamp"), 10)
    assert sorted((r.id, r.prior) for r in found.collect()) == sorted(want.items()) and max(want.values()) > 20


def test_counts_since_a_reset_take_one_shuffle_after_copies_are_dropped(spark, small):
    plan = traffic.rate_limit_resets_report(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(ip_address#", plan)) == 1
    assert len(re.findall(r"Sort \[ip_address#", plan)) == 1


def test_prior_counts_across_spans_of_windows(spark):
    rng = random.Random(5)
    edge = 10 * traffic.SPAN  # seconds of a span of windows of 10 s
    epoch = dt.datetime(1970, 1, 1)
    at = lambda: epoch + dt.timedelta(seconds=edge * rng.randint(-2, 2) + rng.choice([0, rng.randint(-12, 12)]), microseconds=rng.choice([0, 0, 1]))
    rows = [(f"{i:03}", rng.choice(["a", "a", "b", None]), at() if i % 40 else None, rng.choice([True, True, False, None])) for i in range(600)]
    df = spark.createDataFrame(rows, "id string, k string, ts timestamp, counted boolean")
    near = lambda s, t: s == t if None in (s, t) else t - dt.timedelta(seconds=10) < s <= t
    want = {i: sum(bool(c) and k == key and near(s, t) and (s or epoch, j) < (t or epoch, i) for j, k, s, c in rows) for i, key, t, _ in rows}
    found = traffic.trailing_prior_count(df, "k", "ts", "id", F.col("counted"), 10)
    assert found.columns == [*df.columns, "prior"]
    assert sorted((r.id, r.prior) for r in found.collect()) == sorted(want.items()) and max(want.values()) > 20


def test_rate_limits_look_for_copies_twice_and_sort_identifiers_once(spark, small):
    plan = traffic.rate_limit_decisions_report(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(id#\d+, \d+\)", plan)) == 2
    assert len(re.findall(r"Sort \[identifier#", plan)) == 1


@pytest.mark.parametrize("sent", [10**6, 5])
def test_narrowest_range_names_the_country(spark, sent):
    rng = random.Random(4)
    ranges = [(0, 2**32 - 1, "qm"), (5, 4, "XX"), (2**24, 2**26, None), (2**24, 2**26, " ")]
    for _ in range(400):
        first = rng.randrange(2**32)
        ranges.append((first, min(2**32 - 1, first + rng.choice([0, 1, 300, 2**16, 2**22])), rng.choice([" qn", "QO", "XA", None])))
    ranges += [(a, a + 5, "XB") for a, *_ in ranges[4:60]] + [(2**31, 2**31 + 2**20 - 1, "XC")]
    ranges = [r for r in ranges if r[1] < 2**32][1:]  # some addresses lie in no range
    ends = [e + d for a, b, _ in ranges for e in (a, b) for d in (-1, 0, 1)]
    numbers = [n for n in {*rng.sample(ends, 900), 0, 2**32 - 1, 2**31, 2**31 + 2**20} if 0 <= n < 2**32] + [None]
    named = [(b - a, c.strip().upper(), a, b) for a, b, c in ranges if c and c.strip() and a <= b]
    want = {n: min((r for r in named if r[2] <= n <= r[3]), default=(0, None))[1] if n is not None else None for n in numbers}
    df = spark.createDataFrame([(n,) for n in numbers], "n bigint")
    table = spark.createDataFrame(ranges, "first_ip bigint, last_ip bigint, country_code string")
    assert dict(map(tuple, traffic.with_country(df, table, "n", sent_ranges=sent).collect())) == want
    assert len({*want.values()}) > 5
