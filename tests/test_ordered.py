"""The bucketed ordered helpers equal plain per-key windows, for any bucket size."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulsegrid.functions.ordered import next_after, previous_value, running_count
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def data(spark):
    rnd = random.Random(21)
    rows = [(rnd.choice(["a", "b", "c"]), i, rnd.randrange(0, 5000), rnd.random() < 0.3) for i in range(2000)]
    return spark.createDataFrame(rows, "k string, id int, t long, f boolean").withColumn(
        "ts", F.timestamp_seconds("t"))


@pytest.mark.parametrize("size", [7, 100, 100000])
def test_running_count(data, size):
    got = running_count(data, ["k"], ["t", "id"], F.col("f"), (F.col("t") / size).cast("long"), "n")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = data.withColumn("n", F.sum(F.col("f").cast("long")).over(w))
    assert sorted(rows_of_spark(got.select("id", "n"))) == sorted(rows_of_spark(want.select("id", "n")))


@pytest.mark.parametrize("size", [7, 100000])
def test_previous_value(data, size):
    got = previous_value(data, ["k"], ["t", "id"], "id", (F.col("t") / size).cast("long"), "p")
    want = data.withColumn("p", F.lag("id").over(Window.partitionBy("k").orderBy("t", "id")))
    assert sorted(rows_of_spark(got.select("id", "p"))) == sorted(rows_of_spark(want.select("id", "p")))


@pytest.mark.parametrize("size", [7, 100000])
def test_next_after(data, size):
    got = next_after(data, ["k"], "ts", F.col("f"), F.struct("ts", "id"), (F.col("t") / size).cast("long"), "n")
    w = Window.partitionBy("k").orderBy(F.unix_micros("ts")).rangeBetween(1, Window.unboundedFollowing)
    want = data.withColumn("n", F.min(F.when(F.col("f"), F.struct("ts", "id"))).over(w))
    assert sorted(rows_of_spark(got.select("id", "n"))) == sorted(rows_of_spark(want.select("id", "n")))


@pytest.mark.parametrize("size", [7, 100000])
def test_next_after_in_row_order(data, size):
    """With a row order, rows tied on the time count when they come later in that order."""
    pos = F.struct("t", "id")
    got = next_after(data, ["k"], "ts", F.col("f"), pos, (F.col("t") / size).cast("long"), "n", order=["t", "id"])
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(1, Window.unboundedFollowing)
    want = data.withColumn("n", F.first(F.when(F.col("f"), pos), ignorenulls=True).over(w))
    assert sorted(rows_of_spark(got.select("id", "n"))) == sorted(rows_of_spark(want.select("id", "n")))


@pytest.mark.parametrize("bands", [1, 3, 100, 5000])
def test_exact_percentiles_match_numpy(spark, bands):
    import numpy as np

    from pulsegrid.functions.quantiles import exact_percentiles

    rnd = random.Random(8)
    rows = [(rnd.choice(["a", "b", "c", "d"]), float(rnd.choice(range(0, 40))) if rnd.random() > 0.05 else None) for _ in range(3000)]
    rows += [("a", rnd.gauss(0, 1000)) for _ in range(2000)]
    rows.append(("single", 7.0))
    df = spark.createDataFrame(rows, "k string, v double")
    ps, names = (0.0, 0.5, 0.95, 0.99, 1.0), ["p0", "p50", "p95", "p99", "p100"]
    got = {r.k: tuple(r[n] for n in names) for r in exact_percentiles(df, ["k"], F.col("v"), ps, names, bands=bands).collect()}
    for k in {r[0] for r in rows}:
        vals = np.array([v for kk, v in rows if kk == k and v is not None])
        want = tuple(float(np.percentile(vals, q * 100, method="linear")) for q in ps)
        assert got[k] == pytest.approx(want)
    whole = exact_percentiles(df, [], F.col("v"), (0.5,), ["p50"], bands=bands).first().p50
    assert whole == pytest.approx(float(np.percentile(np.array([v for _, v in rows if v is not None]), 50, method="linear")))


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_list_change_points_equal_whole_ip_window(spark, request, folder):
    """The per-(IP, day) replay with carried maxima equals one running window over each IP's actions."""
    from pulsegrid.operators import traffic
    from pulsegrid.sources.tables import read_table

    acts = read_table(spark, request.getfixturevalue(folder), "ip_list_actions")
    a = traffic._actions(acts)
    w = Window.partitionBy("ip_address").orderBy(F.unix_micros("ts")).rangeBetween(Window.unboundedPreceding, 0)
    e = traffic._entry_from_state()
    want = a.select("ip_address", "ts", *traffic._list_state_aggs(w)).select(
        "ip_address", F.col("ts").alias("point_ts"), F.struct(e.isNotNull().alias("has"), e.alias("entry")).alias("state")
    ).dropDuplicates(["ip_address", "point_ts"])
    got = traffic.list_change_points(acts)
    assert sorted(map(str, rows_of_spark(got))) == sorted(map(str, rows_of_spark(want)))


def test_outage_intervals_against_python(spark):
    """Outages of a 0/1 series with tied times and runs across many hours, recomputed in Python."""
    import datetime as dt
    import decimal
    import math

    from pulsegrid.operators import metrics

    as_of = dt.datetime(2024, 4, 1)
    rnd = random.Random(5)
    rows, t = [], as_of - dt.timedelta(days=3)
    for i in range(1500):
        t += dt.timedelta(seconds=rnd.choice([0, 0, 30, 200, 1800, 5000]))
        if t >= as_of:
            break
        up = rnd.random() < (0.2 if (i // 40) % 2 else 0.9)
        rows.append((f"s{rnd.randrange(10**6):06d}-{i}", "wms", "service_availability", decimal.Decimal(1 if up else 0), None, t, None))
    df = spark.createDataFrame(rows, "id string, component string, metric_name string, metric_value decimal(24,6), "
                                     "metric_unit string, ts timestamp, labels string")
    got = sorted((r.outage_start, r.outage_end, r.seconds) for r in metrics.outage_intervals(df, as_of).collect())
    order = sorted(rows, key=lambda r: (r[5], r[0]))
    want = []
    for i, r in enumerate(order):
        if r[3] == 0 and (i == 0 or order[i - 1][3] == 1):
            end = next((x[5] for x in order[i + 1:] if x[3] == 1), as_of)
            want.append((r[5], end, math.floor((end - r[5]).total_seconds())))
    assert got == sorted(want) and len(want) > 5


def test_one_busy_bucket_grows_in_proportion(spark):
    """Every row of one key in one bucket: next values and trailing counts stay right and take one pass."""
    from pulsegrid.operators.traffic import trailing_prior_count

    rows = spark.range(60_000).select(F.lit("k").alias("k"), F.col("id"), F.timestamp_micros(F.col("id") * 500).alias("ts"))
    later = next_after(rows, ["k"], "ts", F.col("id") % 100 == 0, F.struct("ts", "id"), F.lit(0), "n", order=["ts", "id"])
    assert later.where("n.id != (id div 100 + 1) * 100").count() == 0
    prior = trailing_prior_count(rows, "k", "ts", "id", F.lit(True), 10)
    assert prior.where("prior != least(id, 19999)").count() == 0
